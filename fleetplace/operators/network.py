"""Inter-region latency: expected bands, probe statistics and shortest paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.calendar import day_of
from fleetplace.functions.numeric import is_finite, null_to_zero, all_not_null
from fleetplace.runtime import RollingTable, broadcast_if_small
from fleetplace.schemas import LINK_KEY

# Assumed intra-region latency.
SAME_REGION_MS = 2.0
QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def is_valid_probe() -> Column:
    """Return true for successful probes with both regions non-null. Failed probes report NaN or -1."""
    return (
        all_not_null(*LINK_KEY) & (F.col("latency_ms") >= 0) & is_finite("latency_ms")
    )


def mirror_bands(bands: DataFrame) -> DataFrame:
    """Add the reverse direction of each band where missing, setting ``origin`` to ``forward`` or ``reverse``."""
    forward = bands.select(*LINK_KEY, "min_ms", "max_ms")
    reverse = forward.toDF("region2", "region1", "min_ms", "max_ms").join(
        forward.select(*LINK_KEY), LINK_KEY, "anti"
    )
    return forward.withColumn("origin", F.lit("forward")).unionByName(
        reverse.withColumn("origin", F.lit("reverse"))
    )


def complete_pair_matrix(
    bands: DataFrame, regions: DataFrame, same_region_ms: float = SAME_REGION_MS
) -> DataFrame:
    """Return the expected band for each directed pair in ``regions`` with one in either direction, plus self-pairs."""
    intra_region = regions.select(
        *(F.col("region").alias(key_col) for key_col in LINK_KEY),
        *(F.lit(float(same_region_ms)).alias(bound) for bound in ("min_ms", "max_ms")),
        F.lit("self").alias("origin"),
    )
    inter_region = mirror_bands(bands).filter(F.col("region1") != F.col("region2"))
    for key_col in LINK_KEY:
        inter_region = inter_region.join(
            regions.select(F.col("region").alias(key_col)), key_col, "semi"
        )
    return intra_region.unionByName(inter_region)


def probe_coverage(
    latency: DataFrame, bands: DataFrame, regions: DataFrame
) -> DataFrame:
    """Report the probe count, mean latency, last probe time and status of every pair with an expected band."""
    measured = (
        latency.filter(is_valid_probe())
        .groupBy(*LINK_KEY)
        .agg(
            F.count("*").alias("samples"),
            F.avg("latency_ms").alias("avg_latency_ms"),
            F.max("timestamp").alias("last_probed_at"),
        )
    )
    mean = F.col("avg_latency_ms")
    status = (
        F.when(mean.isNull(), "unprobed")
        .when(mean > F.col("max_ms"), "slower")
        .when(mean < F.col("min_ms"), "faster")
        .otherwise("as_expected")
    )
    expected = complete_pair_matrix(bands, regions)
    return expected.join(measured, LINK_KEY, "left").withColumns(
        {"samples": null_to_zero("samples"), "status": status}
    )


def join_probes_to_bands(latency: DataFrame, bands: DataFrame) -> DataFrame:
    """Inner join valid, timestamped inter-region probes to their band, falling back to the reverse direction."""
    probes = latency.filter(
        is_valid_probe()
        & all_not_null("timestamp")
        & (F.col("region1") != F.col("region2"))
    )
    return probes.join(broadcast_if_small(mirror_bands(bands)), LINK_KEY)


def latency_band_breaches(latency: DataFrame, bands: DataFrame) -> DataFrame:
    """Count the probes outside the expected band per inter-region link and day, and report the largest excess."""
    latency_ms = F.col("latency_ms")
    return (
        join_probes_to_bands(latency, bands)
        .groupBy(*LINK_KEY, day_of().alias("day"))
        .agg(
            F.count("*").alias("samples"),
            F.count_if(latency_ms > F.col("max_ms")).alias("above_band"),
            F.count_if(latency_ms < F.col("min_ms")).alias("below_band"),
            F.greatest(F.max(latency_ms - F.col("max_ms")), F.lit(0.0)).alias(
                "worst_excess_ms"
            ),
        )
    )


def approx_latency_percentiles(
    latency: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median and tail latency of every directed pair using mergeable, bounded-size sketches."""
    percentiles = F.percentile_approx(
        "latency_ms", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        latency.filter(is_valid_probe())
        .groupBy(*LINK_KEY)
        .agg(
            F.count("*").alias("samples"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def relay_latency(latency: DataFrame) -> DataFrame:
    """Find the lowest-latency route per region pair and day, allowing multi-hop routes.

    Probes are first averaged per day and link. Each iteration then self-joins the best routes, doubling the
    maximum hop count. Any prefix of a shortest path is also a shortest path, so the search has converged
    once no route reaches the hop limit.
    """
    is_link = (
        is_valid_probe()
        & (F.col("latency_ms") > 0)
        & (F.col("region1") != F.col("region2"))
    )
    links = (
        latency.filter(is_link & all_not_null("timestamp"))
        .groupBy(day_of().alias("day"), *LINK_KEY)
        .agg(F.avg("latency_ms").alias("best_latency_ms"))
        .withColumns({"hops": F.lit(1), "direct_latency_ms": F.col("best_latency_ms")})
    )
    route_table = RollingTable()
    routes, max_hops = route_table.replace(links), 1
    while not routes.filter(F.col("hops") >= max_hops).isEmpty():
        routes = route_table.replace(_relax_routes(routes))
        max_hops = 2 * max_hops
    return routes


def _relax_routes(routes: DataFrame) -> DataFrame:
    """Self-join routes on a relay region and keep the fastest existing or combined route per day and region pair."""
    segments = routes.select("day", *LINK_KEY, "best_latency_ms", "hops")
    candidate_routes = (
        segments.toDF("day", "region1", "relay", "first_ms", "first_hops")
        .join(
            segments.toDF("day", "relay", "region2", "second_ms", "second_hops"),
            ["day", "relay"],
        )
        .filter(F.col("region1") != F.col("region2"))
        .select(
            "day",
            *LINK_KEY,
            (F.col("first_ms") + F.col("second_ms")).alias("best_latency_ms"),
            (F.col("first_hops") + F.col("second_hops")).alias("hops"),
        )
    )
    return (
        routes.unionByName(candidate_routes, allowMissingColumns=True)
        .groupBy("day", *LINK_KEY)
        .agg(
            F.min(F.struct("best_latency_ms", "hops")).alias("best"),
            F.max("direct_latency_ms").alias("direct_latency_ms"),
        )
        .select("day", *LINK_KEY, "best.*", "direct_latency_ms")
    )

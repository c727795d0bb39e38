"""Rule-based placement: a random baseline (the control) and the standard recommendation.

``demand`` and ``outbound`` are the results of ``features.mean_demand`` and ``features.outbound_latency``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetplace.functions.hashing import DEFAULT_SEED, random_choice, random_subset
from fleetplace.functions.literals import name_array
from fleetplace.functions.numeric import is_true
from fleetplace.operators.regions import region_names
from fleetplace.schemas import PLACEMENT_PLANS

CONTROL = "control"
TREATMENT = "treatment"

# Region counts for critical and non-critical services, and the counts that the control plan samples from.
CRITICAL_REGIONS = 2
OTHER_REGIONS = 3
CONTROL_REGION_COUNTS = (2, 3, 4)


def target_region_count(
    k_critical: int = CRITICAL_REGIONS, k_other: int = OTHER_REGIONS
) -> Column:
    """Return a service's target number of regions based on its ``latency_critical`` flag."""
    return F.when(F.col("latency_critical"), k_critical).otherwise(k_other)


def top_regions_per_service(demand: DataFrame, k: int = OTHER_REGIONS) -> DataFrame:
    """Return each service's top ``k`` regions by mean request volume, ranked from 1 with ties broken by name."""
    rank_window = Window.partitionBy("service_id").orderBy(
        F.desc("avg_requests"), "region"
    )
    return (
        demand.withColumn("region_rank", F.row_number().over(rank_window))
        .filter(F.col("region_rank") <= k)
        .select("service_id", "region_rank", "region", "avg_requests")
    )


def lowest_latency_regions(outbound: DataFrame, k: int = CRITICAL_REGIONS) -> DataFrame:
    """Return the ``k`` regions with the lowest mean outbound latency, with ties broken by name."""
    return outbound.orderBy("avg_outbound_latency", "region").limit(k)


def outbound_latency_ranking(
    outbound: DataFrame, k: int = CRITICAL_REGIONS
) -> DataFrame:
    """Rank all regions by mean outbound latency and flag the ``k`` selected for critical services."""
    # An unpartitioned window is safe here because the input has only one row per region.
    rank = F.row_number().over(Window.orderBy("avg_outbound_latency", "region"))
    return outbound.withColumn("latency_rank", rank).withColumn(
        "is_selected", F.col("latency_rank") <= k
    )


def baseline_plan(
    services: DataFrame,
    regions: DataFrame,
    region_counts: Sequence[int] = CONTROL_REGION_COUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a random number of regions for each service, returning one row per service with sorted ``regions``."""
    sample_size = random_choice(
        F.lit(list(region_counts)), seed, "control size", "service_id"
    )
    sampled = random_subset(
        name_array(region_names(regions)),
        sample_size,
        seed,
        "control regions",
        "service_id",
    )
    return services.select("service_id", F.sort_array(sampled).alias("regions")).select(
        "service_id",
        F.lit(CONTROL).alias("strategy"),
        F.size("regions").alias("num_regions"),
        "regions",
    )


def with_random_fallback(
    plan: DataFrame, services: DataFrame, regions: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each service's sorted ``regions``. Services missing from the plan get random ones and ``is_fallback``."""
    fallback = random_subset(
        name_array(region_names(regions)),
        OTHER_REGIONS,
        seed,
        "fallback regions",
        "service_id",
    )
    planned_regions = plan.groupBy("service_id").agg(
        F.collect_set("region").alias("regions")
    )
    return services.join(planned_regions, "service_id", "left").select(
        "service_id",
        F.col("regions").isNull().alias("is_fallback"),
        F.sort_array(F.coalesce("regions", fallback)).alias("regions"),
    )


def explode_plan(plan: DataFrame) -> DataFrame:
    """Explode a plan's ``regions`` array into one row per service and region."""
    return plan.withColumn("region", F.explode("regions")).select(
        *PLACEMENT_PLANS.names
    )


def recommend_plan(
    services: DataFrame,
    demand: DataFrame,
    outbound: DataFrame,
    fallback_regions: DataFrame | None = None,
    k_critical: int = CRITICAL_REGIONS,
    k_other: int = OTHER_REGIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Recommend regions for every service, ranked best first by ``slot``. Cost is not considered.

    ``rule`` records how regions were selected: ``latency`` (lowest outbound latency) for critical services,
    and ``traffic`` (the service's highest request volume) for the rest. ``score`` is the mean used for ranking.
    Non-critical services without traffic use ``fallback``: a random sample of ``fallback_regions``. They are
    omitted if no fallback regions are given.
    """
    top_by_latency = lowest_latency_regions(outbound, k_critical).agg(
        collect_ranked_regions("avg_outbound_latency", "avg_outbound_latency")
    )
    top_by_traffic = (
        top_regions_per_service(demand, k_other)
        .groupBy("service_id")
        .agg(collect_ranked_regions("region_rank", "avg_requests").alias("busiest"))
    )
    fallback_names = name_array(
        [] if fallback_regions is None else region_names(fallback_regions)
    )
    fallback = F.transform(
        random_subset(fallback_names, k_other, seed, "fallback regions", "service_id"),
        lambda region: _ranked_region_struct(F.lit(None), region, F.lit(None)),
    )
    is_critical = is_true("latency_critical")
    has_traffic = F.col("busiest").isNotNull()
    return (
        services.join(top_by_traffic, "service_id", "left")
        .select(
            "service_id",
            F.when(is_critical, "latency")
            .when(has_traffic, "traffic")
            .otherwise("fallback")
            .alias("rule"),
            F.when(is_critical, top_by_latency.scalar())
            .otherwise(F.coalesce("busiest", fallback))
            .alias("picks"),
        )
        .select("service_id", "rule", F.posexplode("picks").alias("position", "pick"))
        .select(
            "service_id",
            (F.col("position") + 1).alias("slot"),
            "pick.region",
            F.lit(TREATMENT).alias("strategy"),
            "rule",
            "pick.score",
        )
    )


def _ranked_region_struct(sort_key: Column, region: Column, score: Column) -> Column:
    return F.struct(
        sort_key.cast("double").alias("order"),
        region.alias("region"),
        score.cast("double").alias("score"),
    )


def collect_ranked_regions(sort_col: str, score_col: str) -> Column:
    """Return an aggregate expression that collects regions and their scores into an array sorted by ``sort_col``."""
    return F.sort_array(
        F.collect_list(
            _ranked_region_struct(F.col(sort_col), F.col("region"), F.col(score_col))
        )
    )

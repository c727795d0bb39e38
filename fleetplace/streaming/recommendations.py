"""The recommended placement plan, updated incrementally from traffic counts and latency probes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetplace.functions.numeric import all_not_null
from fleetplace.plans.rules import (
    lowest_latency_regions,
    collect_ranked_regions,
    top_regions_per_service,
)
from fleetplace.runtime import broadcast_if_small
from fleetplace.schemas import DEPLOYMENT_KEY
from fleetplace.sources.versioned import KeyedTable, LayeredTable
from fleetplace.streaming.live import LiveTable


class Recommendations(LiveTable):
    """The regions that ``rules.recommend_plan`` assigns to each service in ``services``, given all data so far.

    One table holds running totals of requests per service and region, and of latency per region under a null
    ``service_id``. The plan table likewise stores each service's highest-traffic regions, plus a null-key row with
    the lowest-latency regions shared by all latency-critical services. A micro-batch therefore recomputes only the
    services it contains, and a probe that affects every critical service updates a single row.
    """

    name = "recommendations"
    _SUMS = "service_id bigint, region string, amount double, samples bigint"
    _PLAN = "service_id bigint, picks array<struct<order: double, region: string, score: double>>"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        services: DataFrame,
        interval: str | None = None,
    ):
        super().__init__(spark, output_dir, interval)
        self._services = services
        self._sums = LayeredTable(
            spark, f"{self.path}/sums", self._SUMS, _aggregate_totals
        )
        self._plan = KeyedTable(
            spark, f"{self.path}/plan", StructType.fromDDL(self._PLAN), "service_id"
        )

    def start(self, traffic_df: DataFrame, latency_df: DataFrame) -> StreamingQuery:
        """Start the streaming query over traffic counts and latency probes."""
        requests_df = traffic_df.filter(
            all_not_null(*DEPLOYMENT_KEY, "requests")
        ).select(*DEPLOYMENT_KEY, F.col("requests").cast("double").alias("amount"))
        probes_df = latency_df.filter(
            all_not_null("region1", "latency_ms") & ~F.isnan("latency_ms")
        ).select(F.col("region1").alias("region"), F.col("latency_ms").alias("amount"))
        return self._start(
            requests_df.unionByName(probes_df, allowMissingColumns=True).withColumn(
                "samples", F.lit(1)
            )
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sums.add(batch_df, batch_id)
        affected_services_df = broadcast_if_small(
            batch_df.select("service_id").distinct()
        )
        demand_df = self._sums.read(affected_services_df).select(
            *DEPLOYMENT_KEY, _mean_amount("avg_requests")
        )
        outbound_df = (
            self._sums.read()
            .filter(~all_not_null("service_id"))
            .select("region", _mean_amount("avg_outbound_latency"))
        )
        top_traffic_df = (
            top_regions_per_service(demand_df)
            .groupBy("service_id")
            .agg(_ranked_picks("region_rank", "avg_requests"))
        )
        lowest_latency_df = lowest_latency_regions(outbound_df).agg(
            _ranked_picks("avg_outbound_latency", "avg_outbound_latency")
        )
        self._plan.add(
            top_traffic_df.unionByName(lowest_latency_df, allowMissingColumns=True),
            batch_id,
        )

    def read(self) -> DataFrame:
        plan_df = self._plan.read()
        lowest_latency_picks = (
            plan_df.filter(~all_not_null("service_id")).select("picks").scalar()
        )
        picks = F.when(F.col("latency_critical"), lowest_latency_picks).otherwise(
            F.col("picks")
        )
        return (
            self._services.join(plan_df, "service_id", "left")
            .withColumn("picks", picks)
            .select("service_id", F.posexplode("picks").alias("position", "pick"))
            .select(
                "service_id",
                (F.col("position") + 1).alias("slot"),
                "pick.region",
                "pick.score",
            )
        )


def _aggregate_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DEPLOYMENT_KEY).agg(
        F.sum("amount").alias("amount"), F.sum("samples").alias("samples")
    )


def _mean_amount(output_col: str) -> Column:
    return (F.col("amount") / F.col("samples")).alias(output_col)


def _ranked_picks(order_col: str, score_col: str) -> Column:
    return collect_ranked_regions(order_col, score_col).alias("picks")

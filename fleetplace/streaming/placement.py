"""Live tables built from the stream of daily placement records."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetplace.functions.calendar import (
    SECONDS_PER_HOUR,
    add_hours,
    day_of,
    epoch_seconds,
)
from fleetplace.functions.numeric import is_true, all_not_null
from fleetplace.operators.placements import filter_latest_day
from fleetplace.schemas import DEPLOYMENT_KEY
from fleetplace.sources.versioned import LayeredTable
from fleetplace.streaming.live import LiveTable


class CurrentPlacement(LiveTable):
    """Each service's current placement: its regions on its latest day, with their last reported instance counts.

    Records for a newer day remove the regions a service no longer runs in. Late records for older days are ignored.
    """

    name = "current_placement"
    _SCHEMA = "service_id bigint, region string, timestamp timestamp_ntz, instances bigint, day date"

    @cached_property
    def _deployments(self) -> LayeredTable:
        return LayeredTable(
            self.spark, f"{self.path}/deployments", self._SCHEMA, _get_latest_records
        )

    def start(self, placement_df: DataFrame) -> StreamingQuery:
        """Start the streaming query over placement records."""
        valid_df = placement_df.filter(all_not_null(*DEPLOYMENT_KEY, "timestamp"))
        return self._start(
            valid_df.select(
                *DEPLOYMENT_KEY, "timestamp", "instances", day_of().alias("day")
            )
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._deployments.add(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._deployments.read().select(*DEPLOYMENT_KEY, "day", "instances")


class ErrorIncidents(LiveTable):
    """Each service's high-error records, sessionized into incidents with at most ``max_gap_hours`` between records.

    Incidents are stored as time intervals. A late record can extend one or merge two, regardless of their age.
    """

    name = "error_incidents"
    _SCHEMA = (
        "service_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "bad_rows bigint, regions array<string>, max_error_rate double"
    )

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        interval: str | None = None,
        max_gap_hours: int = 36,
    ):
        super().__init__(spark, output_dir, interval)
        self._max_gap_hours = max_gap_hours
        self._incidents = LayeredTable(
            spark, f"{self.path}/incidents", self._SCHEMA, self._join_close_spans
        )

    def start(
        self, placement_df: DataFrame, tolerated_rate: float = 0.05
    ) -> StreamingQuery:
        """Start the streaming query over placement records. Error rates above 1 are dropped as invalid readings."""
        error_rate = F.col("error_rate")
        high_error_df = placement_df.filter(
            all_not_null("service_id", "timestamp")
            & (error_rate > tolerated_rate)
            & (error_rate <= 1)
        )
        return self._start(
            high_error_df.select(*DEPLOYMENT_KEY, "timestamp", error_rate)
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Records in a time bucket no wider than the maximum gap belong to the same incident. Pre-aggregating them
        # bounds each service's window partition by the number of buckets rather than the number of records.
        time_bucket = F.floor(
            epoch_seconds() / (self._max_gap_hours * SECONDS_PER_HOUR)
        )
        intervals_df = batch_df.groupBy("service_id", time_bucket.alias("slot")).agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("bad_rows"),
            F.collect_set("region").alias("regions"),
            F.max("error_rate").alias("max_error_rate"),
        )
        self._incidents.add(intervals_df.drop("slot"), batch_id)

    def read(self) -> DataFrame:
        return self._incidents.read().select(
            "service_id",
            "started_at",
            "ended_at",
            "bad_rows",
            F.size("regions").cast("long").alias("num_regions"),
            "max_error_rate",
        )

    def _join_close_spans(self, intervals_df: DataFrame) -> DataFrame:
        service_window = Window.partitionBy("service_id").orderBy("started_at")
        prev_max_end = F.max("ended_at").over(
            service_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = is_true(
            F.col("started_at") <= add_hours(prev_max_end, F.lit(self._max_gap_hours))
        )
        return (
            intervals_df.withColumn("is_first", ~is_within_gap)
            .withColumn("incident", F.count_if("is_first").over(service_window))
            .groupBy("service_id", "incident")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("bad_rows").alias("bad_rows"),
                F.array_distinct(F.flatten(F.collect_list("regions"))).alias("regions"),
                F.max("max_error_rate").alias("max_error_rate"),
            )
        )


def _get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each deployment, keeping only those from the service's latest day."""
    latest_df = records.groupBy(*DEPLOYMENT_KEY).agg(
        F.max(F.struct("timestamp", "instances")).alias("last")
    )
    return filter_latest_day(
        latest_df.select(*DEPLOYMENT_KEY, "last.*").withColumn("day", day_of())
    )

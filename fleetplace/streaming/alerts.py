"""Alerts on the stream of latency probes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetplace.functions.calendar import week_start
from fleetplace.functions.numeric import all_not_null
from fleetplace.operators.network import is_valid_probe, mirror_bands
from fleetplace.schemas import LINK_KEY
from fleetplace.sources.versioned import PartitionedTable
from fleetplace.streaming.live import LiveTable


class LatencyAlerts(LiveTable):
    """Alerts for sliding windows in which a link's mean latency exceeds its limit.

    The limit is the upper bound of the link's latency band, or the default if it has none. A late probe can raise or
    withdraw an alert for a past window, so the table stores totals for all windows and flags those over the limit.
    """

    name = "latency_alerts"
    _SCHEMA = (
        "region1 string, region2 string, window_start timestamp_ntz, samples bigint, "
        "total_ms double, avg_latency_ms double, limit_ms double, is_alert boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        bands_df: DataFrame,
        interval: str | None = None,
        default_limit_ms: float = 100.0,
    ):
        super().__init__(spark, output_dir, interval)
        self._bands = mirror_bands(bands_df)
        self._default_limit_ms = default_limit_ms
        self._windows = PartitionedTable(
            spark, f"{self.path}/alerts", self._SCHEMA, week_start("window_start")
        )

    def start(
        self, latency_df: DataFrame, window: str = "6 hours", slide: str = "3 hours"
    ) -> StreamingQuery:
        """Start the streaming query over latency probes."""
        probes_df = latency_df.filter(
            is_valid_probe() & all_not_null("timestamp")
        ).select(
            *LINK_KEY,
            F.window("timestamp", window, slide)["start"].alias("window_start"),
            F.lit(1).alias("samples"),
            F.col("latency_ms").alias("total_ms"),
        )
        return self._start(probes_df)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._windows.accumulate(batch_df, self._judge_windows, batch_id)

    def read(self) -> DataFrame:
        return self._windows.read().filter("is_alert").drop("total_ms", "is_alert")

    def _judge_windows(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*LINK_KEY, "window_start")
            .agg(F.sum("samples").alias("samples"), F.sum("total_ms").alias("total_ms"))
            .join(self._bands, LINK_KEY, "left")
            .withColumn("avg_latency_ms", F.col("total_ms") / F.col("samples"))
            .withColumn("limit_ms", F.coalesce("max_ms", F.lit(self._default_limit_ms)))
            .withColumn("is_alert", F.col("avg_latency_ms") > F.col("limit_ms"))
        )

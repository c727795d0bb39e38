"""Alerts for links that have stopped reporting probes.

Each link has state with an event-time timeout. Spark's built-in event-time timeouts require a watermark, which drops
late rows, but a probe that arrives days late must still withdraw its alert. State is therefore stored in the
``spells`` table as *sessions*: periods in which no gap between a link's probes exceeds the tolerance. An alert is the
gap after a session, so the table grows with the number of alerts and links rather than the number of probes.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetplace.functions.calendar import day_of, epoch_seconds
from fleetplace.functions.numeric import all_not_null
from fleetplace.operators.network import is_valid_probe
from fleetplace.runtime import materialized, create_small_df
from fleetplace.schemas import LINK_KEY
from fleetplace.sources.files import Folder
from fleetplace.sources.tables import table_path, write_table
from fleetplace.sources.versioned import PartitionedTable
from fleetplace.streaming.live import LiveTable

DEFAULT_TOLERATED_MINUTES = 120.0
DEFAULT_SILENT_PERCENT = 80

_ALERT_KEY = [*LINK_KEY, "last_seen_at"]
_REGION_DIRECTION_KEY = ["region", "direction"]
_SETTINGS_FILE = "settings.json"


class SilentLinks(LiveTable):
    """Alerts for periods in which a link reported no valid probe for more than ``tolerated_minutes``.

    The current event time is the latest probe across all links, so alerts fire while a link is still silent. Sessions
    are partitioned by ``resumed_at`` day, and a micro-batch rewrites only the days from its earliest probe onward.
    """

    name = "silent_links"
    _SILENCE = "region1 string, region2 string, last_seen_at timestamp_ntz, resumed_at timestamp_ntz"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        interval: str | None = None,
        tolerated_minutes: float = DEFAULT_TOLERATED_MINUTES,
    ):
        super().__init__(spark, output_dir, interval)
        self._tolerated_seconds = Decimal(str(tolerated_minutes)) * 60
        schema = f"{self._SILENCE}, silent_minutes double, first_seen_at timestamp_ntz, is_alert boolean"
        self._spells = PartitionedTable(
            spark, f"{self.path}/spells", schema, _epoch_day("resumed_at")
        )

    def start(self, latency_df: DataFrame) -> StreamingQuery:
        """Start the streaming query over probes. The first run fixes the tolerance, as sessions omit tolerated gaps."""
        table_folder = Folder(self.spark, self.path)
        settings = {"tolerated_seconds": float(self._tolerated_seconds)}
        if not table_folder.contains(_SETTINGS_FILE):
            table_folder.publish_json(_SETTINGS_FILE, settings)
        if (stored_settings := table_folder.read_json(_SETTINGS_FILE)) != settings:
            raise ValueError(
                f"{self.path} was begun with {stored_settings}; another tolerance needs another folder."
            )
        return self._start(
            latency_df.filter(is_valid_probe() & all_not_null("timestamp")).select(
                *LINK_KEY, "timestamp"
            )
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self._spells.version
        if version.includes(batch_id):
            return
        with materialized(self._condense(batch_df)) as new_df:
            first_day = new_df.agg(F.min(_epoch_day("first_seen_at"))).first()[0]
            if first_day is None:
                return
            affected_partitions = {
                day for day in version.folders if day == "null" or int(day) >= first_day
            }
            existing_df = self._spells.read(affected_partitions)
            with materialized(
                self._join_up(existing_df.select(*new_df.columns).union(new_df))
            ) as updated_df:
                notices_df = _diff_alerts(existing_df, updated_df).withColumn(
                    "batch_id", F.lit(batch_id).cast("long")
                )
                write_table(notices_df, f"{self.path}/notices", str(batch_id))
                self._spells.rewrite(version, updated_df, affected_partitions, batch_id)

    def read(self) -> DataFrame:
        """Return open and closed alerts. Open alerts have no ``resumed_at`` and are measured up to the latest probe."""
        return self._spells.read().filter("is_alert").drop("first_seen_at", "is_alert")

    def notices(self) -> DataFrame:
        """Return on-call notifications: one row per alert ``change``, with the ``batch_id`` that produced it.

        An alert is raised, and may then be closed, shortened by a late probe, or withdrawn.
        """
        schema = f"{self._SILENCE}, change string, batch_id bigint"
        version = self._spells.version
        if not version.number:
            return create_small_df(self.spark, [], schema)
        notices_df = self.spark.read.schema(schema).parquet(
            table_path(f"{self.path}/notices", "*")
        )
        return notices_df.filter(F.col("batch_id") <= version.last_batch)

    def silent_regions(self, min_percent: int = DEFAULT_SILENT_PERCENT) -> DataFrame:
        """Roll up link alerts into periods when at least ``min_percent`` of a region's known links were silent.

        Each ``direction`` is evaluated separately: outbound-only silence suggests a prober failure, while silence in
        both directions suggests a regional outage. A link is known from its first probe onward. As with link alerts,
        only periods longer than the tolerance are reported. Open alerts have no ``ended_at``.
        """
        sessions_df = self._spells.read()
        region_window = Window.partitionBy(*_REGION_DIRECTION_KEY).orderBy("moment")
        is_down = 100 * F.col("silent") >= min_percent * F.col("known")
        ended_at = F.min(F.when(~is_down, F.col("moment"))).over(
            Window.partitionBy(*_REGION_DIRECTION_KEY).orderBy(F.desc("moment"))
        )
        silent_seconds = _seconds_between(
            F.col("began_at"), F.coalesce("ended_at", "now")
        )
        return (
            _compute_link_deltas(sessions_df)
            .withColumns(
                {
                    col_name: F.sum(col_name).over(region_window)
                    for col_name in ("known", "silent")
                }
            )
            .withColumn("ended_at", ended_at)
            .filter(is_down)
            .groupBy(*_REGION_DIRECTION_KEY, "ended_at")
            .agg(
                F.min("moment").alias("began_at"),
                F.max("silent").alias("silent"),
                F.max("known").alias("known"),
            )
            .withColumn("now", sessions_df.agg(F.max("last_seen_at")).scalar())
            .filter(silent_seconds > self._tolerated_seconds)
            .withColumn("silent_minutes", silent_seconds.cast("double") / 60)
            .select(
                *_REGION_DIRECTION_KEY,
                "began_at",
                "ended_at",
                "silent_minutes",
                "silent",
                "known",
            )
            .withColumnsRenamed({"silent": "most_silent_links", "known": "known_links"})
        )

    def _condense(self, probes_df: DataFrame) -> DataFrame:
        """Keep each link's first and last probe per time bucket to avoid skew. Buckets are too short to hide alerts."""
        bucket_seconds = int(self._tolerated_seconds / 2)
        time_bucket = (
            F.floor(epoch_seconds() / bucket_seconds)
            if bucket_seconds > 0
            else F.col("timestamp")
        )
        bounds = F.min("timestamp").alias("first_seen_at"), F.max("timestamp").alias(
            "last_seen_at"
        )
        return (
            probes_df.groupBy(*LINK_KEY, time_bucket.alias("slot"))
            .agg(*bounds)
            .drop("slot")
        )

    def _join_up(self, intervals_df: DataFrame) -> DataFrame:
        """Merge intervals that overlap or are within the tolerance into sessions, and measure the gap after each."""
        link_window = Window.partitionBy(*LINK_KEY).orderBy(
            "first_seen_at", "last_seen_at"
        )
        prev_last_seen = F.max("last_seen_at").over(
            link_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        max_event_time = intervals_df.agg(F.max("last_seen_at")).scalar()
        silent_seconds = _seconds_between(
            F.col("last_seen_at"), F.coalesce("resumed_at", max_event_time)
        )
        return (
            intervals_df.withColumn(
                "gap", _seconds_between(prev_last_seen, F.col("first_seen_at"))
            )
            .withColumn(
                "spell",
                F.count_if(F.col("gap") > self._tolerated_seconds).over(link_window),
            )
            .groupBy(*LINK_KEY, "spell")
            .agg(
                F.min("first_seen_at").alias("first_seen_at"),
                F.max("last_seen_at").alias("last_seen_at"),
            )
            .withColumn("resumed_at", F.lead("first_seen_at").over(link_window))
            .withColumn("silent_minutes", silent_seconds.cast("double") / 60)
            .withColumn("is_alert", silent_seconds > self._tolerated_seconds)
        )


def _compute_link_deltas(sessions_df: DataFrame) -> DataFrame:
    """Return the net change in ``known`` and ``silent`` link counts per region, direction and ``moment``."""

    def build_delta(event_time: Column, known: int, silent: int) -> Column:
        return F.struct(
            event_time.alias("moment"),
            F.lit(known).alias("known"),
            F.lit(silent).alias("silent"),
        )

    # Each session adds 1 to the known count until the next one starts. Only a link's last session can lack an alert.
    deltas = F.array(
        build_delta(F.col("first_seen_at"), 1, 0),
        build_delta(F.when(F.col("is_alert"), F.col("last_seen_at")), 0, 1),
        build_delta(F.col("resumed_at"), -1, -1),
    )
    region_by_direction = F.create_map(
        F.lit("outbound"), "region1", F.lit("inbound"), "region2"
    )
    return (
        sessions_df.select(*LINK_KEY, F.inline(deltas))
        .filter(all_not_null("moment"))
        .select("*", F.explode(region_by_direction).alias("direction", "region"))
        .groupBy(*_REGION_DIRECTION_KEY, "moment")
        .agg(F.sum("known").alias("known"), F.sum("silent").alias("silent"))
    )


def _diff_alerts(existing_df: DataFrame, updated_df: DataFrame) -> DataFrame:
    previous_alerts_df = existing_df.filter("is_alert").select(
        *_ALERT_KEY, F.struct("resumed_at").alias("was")
    )
    change_type = (
        F.when(F.col("was").isNull(), "raised")
        .when(F.col("is_alert").isNull(), "withdrawn")
        .when(F.col("was.resumed_at").isNull() & all_not_null("resumed_at"), "closed")
        .when(F.col("resumed_at") < F.col("was.resumed_at"), "shortened")
    )
    joined_df = updated_df.filter("is_alert").join(
        previous_alerts_df, _ALERT_KEY, "full"
    )
    return joined_df.select(
        *_ALERT_KEY, "resumed_at", change_type.alias("change")
    ).filter(all_not_null("change"))


def _seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(20, 6)")


def _epoch_day(timestamp_col: str) -> Column:
    return F.unix_date(day_of(timestamp_col))

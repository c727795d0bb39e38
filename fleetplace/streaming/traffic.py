"""Live tables fed by the stream of hourly request counts."""

import math
from collections import Counter
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from fleetplace.functions.calendar import (
    SECONDS_PER_HOUR,
    day_of,
    epoch_seconds,
    hour_start,
    week_start,
)
from fleetplace.functions.numeric import all_not_null
from fleetplace.runtime import MAX_BROADCAST_ROWS, run_concurrently, create_small_df
from fleetplace.schemas import DEPLOYMENT_KEY, TRAFFIC_PATTERNS
from fleetplace.sources.files import Folder
from fleetplace.sources.replacement import replace_path
from fleetplace.sources.versioned import LayeredTable, PartitionedTable
from fleetplace.streaming.live import LiveTable

# Rows per ingest task: enough to avoid small files, but few enough to deduplicate in memory.
_FEWEST_ROWS_PER_TASK = 100_000
_MOST_ROWS_PER_TASK = 750_000


class TrafficIngest(LiveTable):
    """Ingest each distinct valid traffic row exactly once into a plain Parquet table partitioned by ``day``.

    Duplicates can arrive arbitrarily late, so stateful deduplication would keep the whole table in the state
    store. Instead, each batch is deduplicated against the stored rows for the hours it covers. This also makes
    batches idempotent: rows written before an interruption are dropped as duplicates on replay.
    """

    name = "traffic_ingest"
    _SCHEMA = StructType([*TRAFFIC_PATTERNS, StructField("day", DateType())])

    def start(self, traffic: DataFrame) -> StreamingQuery:
        """Start the streaming query over traffic rows."""
        return self._start(traffic)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_valid = all_not_null(*DEPLOYMENT_KEY, "requests", "timestamp") & (
            F.col("requests") >= 0
        )
        invalid_df = batch.filter(~is_valid)
        run_concurrently(
            self.spark,
            lambda: self._append_unseen(
                batch.filter(is_valid).withColumn("day", day_of())
            ),
            lambda: replace_path(
                self.spark,
                f"{self.path}/quarantine",
                f"batch={batch_id}",
                invalid_df.write.parquet,
            ),
        )

    def read(self) -> DataFrame:
        return self._read_partitions("rows", self._SCHEMA)

    def quarantined(self) -> DataFrame:
        """Return rows with a null key or a null or negative request count, including duplicates."""
        return self._read_partitions("quarantine", TRAFFIC_PATTERNS)

    def _append_unseen(self, valid_df: DataFrame) -> None:
        self._unseen(valid_df).write.parquet(f"{self.path}/rows", "append", "day")

    def _unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows not yet stored, using one shuffle to both deduplicate and cluster by day."""
        agg_exprs = F.count("*").alias("size"), F.approx_count_distinct(
            F.xxhash64(*df.columns), 0.15
        ).alias("unique")
        hourly_stats = (
            df.groupBy("day", _clock_hour().alias("clock_hour"))
            .agg(*agg_exprs)
            .collect()
        )
        late_hours, busy_hours = _split_hours_for_broadcast(hourly_stats)
        existing_df = self._stored_like(df, late_hours, busy_hours)
        # Late hours only contribute duplicates of incoming rows. These add no groups, so exclude them from sizing.
        sizes = Counter(
            dict(
                self._stored_days(busy_hours)
                .filter(_is_in_hours(busy_hours))
                .groupBy("day")
                .count()
                .collect()
            )
        )
        # Duplicates of a row all hash to one task, so deduplicate heavily skewed hours map-side first.
        skewed_hours = {
            row.clock_hour
            for row in hourly_stats
            if row.size > 2 * row.unique + _FEWEST_ROWS_PER_TASK
        }
        for row in hourly_stats:
            sizes[row.day] += row.unique if row.clock_hour in skewed_hours else row.size
        is_skewed = _clock_hour().isin(skewed_hours)
        incoming_df = (
            df.filter(~is_skewed).unionByName(df.filter(is_skewed).distinct())
            if skewed_hours
            else df
        )
        # One aggregation drops both duplicates within the batch and rows that are already stored.
        return (
            existing_df.withColumn("is_stored", F.lit(True))
            .unionByName(incoming_df.withColumn("is_stored", F.lit(False)))
            .transform(_repartition_by_day, sizes, df.columns)
            .groupBy("task", *df.columns)
            .agg(F.max("is_stored").alias("is_stored"))
            .filter(~F.col("is_stored"))
            .select(*df.columns)
        )

    def _stored_like(
        self, valid_df: DataFrame, late_hours: list[Row], busy_hours: list[Row]
    ) -> DataFrame:
        """Return the stored rows that the batch may duplicate, using one scan and no shuffle.

        Candidates are all rows in the batch's busy hours, plus rows whose hash matches a late-arriving row.
        The hash is only a prefilter: rows are compared on all columns afterwards.
        """
        row_hash = F.xxhash64(*TRAFFIC_PATTERNS.names)
        late_hashes = F.broadcast(
            valid_df.filter(_is_in_hours(late_hours)).select(row_hash)
        )
        return self._stored_days(late_hours + busy_hours).filter(
            _is_in_hours(busy_hours) | row_hash.isin(late_hashes)
        )

    def _stored_days(self, hours: list[Row]) -> DataFrame:
        return self._read_partitions(
            "rows", self._SCHEMA, {f"day={row.day}" for row in hours}
        )

    def _read_partitions(
        self, table: str, schema: StructType, partitions: set[str] | None = None
    ) -> DataFrame:
        """Read all partitions, or only the named partition folders. Files in pruned partitions are not listed."""
        folder = Folder(self.spark, f"{self.path}/{table}")
        paths = [
            f"{folder.path}/{name}"
            for name in folder.names("*=*")
            if partitions is None or name in partitions
        ]
        if not paths:
            return create_small_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", folder.path)
            .parquet(*paths)
            .select(*schema.names)
        )


class RegionTraffic(LiveTable):
    """Aggregate requests and cost per region and hour. Late-arriving rows update their event-time hour."""

    name = "region_traffic"
    _SCHEMA = (
        "region string, hour_start timestamp_ntz, samples bigint, "
        "total_requests bigint, max_requests bigint, cost double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        regions: DataFrame,
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        self._prices = regions.select("region", "cost_per_request")
        self._hours = PartitionedTable(
            spark, f"{self.path}/hours", self._SCHEMA, week_start("hour_start")
        )

    def start(self, traffic: DataFrame) -> StreamingQuery:
        """Start the streaming query over traffic rows."""
        counts_df = traffic.filter(
            all_not_null("region", "requests", "timestamp")
        ).select(
            "region",
            hour_start().alias("hour_start"),
            F.lit(1).alias("samples"),
            F.col("requests").alias("total_requests"),
            F.col("requests").alias("max_requests"),
        )
        return self._start(counts_df)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.accumulate(batch, self._priced_hours, batch_id)

    def read(self) -> DataFrame:
        return self._hours.read()

    def _priced_hours(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy("region", "hour_start")
            .agg(
                F.sum("samples").alias("samples"),
                F.sum("total_requests").alias("total_requests"),
                F.max("max_requests").alias("max_requests"),
            )
            .join(self._prices, "region", "left")
            .withColumn("cost", F.col("total_requests") * F.col("cost_per_request"))
        )


class InstanceLoad(LiveTable):
    """Track daily requests per running instance for each deployment.

    The two streams are unioned and aggregated into one table instead of joined, so either side can arrive
    arbitrarily late. This also prevents duplicate placement records from inflating the traffic totals.
    """

    name = "instance_load"
    _SCHEMA = "service_id bigint, region string, day date, total_requests bigint, instances bigint"

    @cached_property
    def _days(self) -> LayeredTable:
        return LayeredTable(
            self.spark, f"{self.path}/days", self._SCHEMA, _aggregate_daily_load
        )

    def start(self, traffic: DataFrame, placement: DataFrame) -> StreamingQuery:
        """Start the streaming query over traffic rows and placement records."""
        counts_df = traffic.filter(all_not_null("requests")).withColumnRenamed(
            "requests", "total_requests"
        )
        combined_df = counts_df.unionByName(
            placement.filter(F.col("instances") > 0), allowMissingColumns=True
        )
        valid_df = combined_df.filter(all_not_null(*DEPLOYMENT_KEY, "timestamp"))
        return self._start(
            valid_df.select(
                *DEPLOYMENT_KEY, day_of().alias("day"), "total_requests", "instances"
            )
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._days.add(batch, batch_id)

    def read(self) -> DataFrame:
        matched_df = self._days.read().filter(
            all_not_null("total_requests", "instances")
        )
        return matched_df.withColumn(
            "requests_per_instance", F.col("total_requests") / F.col("instances")
        )


def _clock_hour() -> Column:
    return F.floor(epoch_seconds() / SECONDS_PER_HOUR)


def _is_in_hours(hours: list[Row]) -> Column:
    return _clock_hour().isin([row.clock_hour for row in hours])


def _split_hours_for_broadcast(hours: list[Row]) -> tuple[list[Row], list[Row]]:
    """Split a batch's hours into the smallest (late data), which together fit the broadcast limit, and the rest."""
    hours = sorted(hours, key=lambda row: row.size)
    num_late = sum(
        running_total <= MAX_BROADCAST_ROWS
        for running_total in accumulate(row.size for row in hours)
    )
    return hours[:num_late], hours[num_late:]


def _repartition_by_day(rows: DataFrame, sizes: Counter, keys: list[str]) -> DataFrame:
    """Repartition evenly using the row count per ``day``, adding the partition id as ``task``.

    Days map to consecutive offset ranges that are split into equal partitions, so a large day spans several
    tasks and a small day produces one file. Rows with equal keys are co-located.
    """
    spark = rows.sparkSession
    days = sorted(sizes)
    total_rows = max(sizes.total(), 1)
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_rows // _FEWEST_ROWS_PER_TASK
    )
    num_tasks = max(math.ceil(total_rows / _MOST_ROWS_PER_TASK), parallelism)
    lengths = [sizes[day] for day in days]
    ranges_df = create_small_df(
        spark,
        zip(days, lengths, accumulate(lengths), strict=True),
        "day date, length long, stop long",
    )
    offset = F.col("stop") - 1 - F.pmod(F.xxhash64(*keys), "length")
    task = (offset / math.ceil(total_rows / num_tasks)).cast("int").alias("task")
    return (
        rows.join(F.broadcast(ranges_df), "day")
        .select(*rows.columns, task)
        .repartitionById(num_tasks, F.col("task"))
    )


def _aggregate_daily_load(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DEPLOYMENT_KEY, "day").agg(
        F.sum("total_requests").alias("total_requests"),
        F.max("instances").alias("instances"),
    )

"""Stored traffic statistics, updated incrementally from each delivery without rereading the history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetplace.functions.numeric import all_not_null
from fleetplace.runtime import create_small_df
from fleetplace.schemas import DEPLOYMENT_KEY
from fleetplace.sources.delivery import parse_valid_rows
from fleetplace.sources.replacement import replace_path
from fleetplace.sources.versioned import LayeredTable

# ``squares`` is the sum of squared deviations from the mean. Unlike a raw sum of squares, it can be merged
# without catastrophic cancellation when counts are large and their variance is small.
_MOMENTS_SCHEMA = (
    "service_id bigint, region string, samples bigint, new_samples bigint, "
    "total double, squares double, max_requests bigint"
)


class TrafficStatistics:
    """Count, mean, standard deviation and maximum of requests per deployment, with a ledger of applied files."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._moments = LayeredTable(
            spark, f"{folder}/traffic_moments", _MOMENTS_SCHEMA, _merge_moments
        )
        self._ledger_path = f"{folder}/applied_files"

    @property
    def has_history(self) -> bool:
        """Whether ``store_history`` has completed in this folder."""
        return self._moments.exists

    def store_history(self, traffic: DataFrame) -> None:
        """Initialize the statistics from historical traffic."""
        if self.has_history:
            raise ValueError(
                "These statistics have a history already; use a new folder to start again."
            )
        self._announce(create_small_df(self._spark, [], "file_name string"))
        self._moments.replace(
            _moments(traffic).withColumn("new_samples", F.lit(0).cast("long"))
        )

    def apply(self, lines: DataFrame) -> None:
        """Update the statistics with a delivery's traffic files, skipping files that were already applied."""
        if not self.has_history:
            raise ValueError("Store the history before applying a delivery.")
        incoming_files_df = (
            lines.filter(F.col("table_name") == "traffic_patterns")
            .select("file_name")
            .distinct()
        )
        new_files_df = self._announce(
            incoming_files_df.join(self.applied_files(), "file_name", "anti")
        )
        if not new_files_df.isEmpty():
            new_moments_df = _moments(
                parse_valid_rows(
                    lines.join(new_files_df, "file_name", "semi"), "traffic_patterns"
                )
            )
            self._moments.add(
                new_moments_df.withColumn("new_samples", F.col("samples"))
            )

    def applied_files(self) -> DataFrame:
        """Return the ``file_name`` of every delivered file included in the statistics."""
        ledger_df = self._spark.read.schema("file_name string, version bigint").parquet(
            self._ledger_path
        )
        return ledger_df.filter(
            F.col("version") <= self._moments.version.number
        ).select("file_name")

    def read(self) -> DataFrame:
        """Return the current statistics. ``new_samples`` counts the rows that came from deliveries."""
        samples = F.col("samples")
        return self._moments.read().select(
            *DEPLOYMENT_KEY,
            "samples",
            "new_samples",
            (F.col("total") / samples).alias("avg_requests"),
            F.sqrt(F.try_divide("squares", samples - 1)).alias("std_requests"),
            "max_requests",
        )

    def _announce(self, files_df: DataFrame) -> DataFrame:
        """Record files in the ledger under the next version. They count as applied only once it is published."""
        next_partition = f"version={self._moments.version.number + 1}"
        path = replace_path(
            self._spark, self._ledger_path, next_partition, files_df.write.parquet
        )
        return self._spark.read.schema(files_df.schema).parquet(path)


def _moments(traffic: DataFrame) -> DataFrame:
    return (
        traffic.filter(all_not_null(*DEPLOYMENT_KEY, "requests"))
        .groupBy(*DEPLOYMENT_KEY)
        .agg(
            F.count("*").alias("samples"),
            F.sum(F.col("requests").cast("double")).alias("total"),
            (F.var_pop("requests") * F.count("*")).alias("squares"),
            F.max("requests").alias("max_requests"),
        )
    )


def _merge_moments(parts: DataFrame) -> DataFrame:
    """Merge a few partial moments per deployment, adding the within-group and between-group sums of squares."""
    deployment_window = Window.partitionBy(*DEPLOYMENT_KEY)
    mean_delta = F.col("total") / F.col("samples") - F.sum("total").over(
        deployment_window
    ) / F.sum("samples").over(deployment_window)
    return (
        parts.withColumn("squares", F.col("squares") + F.col("samples") * mean_delta**2)
        .groupBy(*DEPLOYMENT_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("samples", "new_samples", "total", "squares")
            ),
            F.max("max_requests").alias("max_requests"),
        )
    )

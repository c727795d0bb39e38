"""Storage layout of the base tables, optimized for lookups by service, region pair or date.

Fact tables are partitioned by day, so date filters prune partitions. Within a day, files are range-partitioned and
sorted by the lookup key, so Parquet statistics can skip the files, row groups and pages that do not contain the key.
No separate index is maintained.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplace.functions.calendar import day_of
from fleetplace.functions.numeric import null_to_zero, all_not_null, total
from fleetplace.runtime import run_concurrently, union_all
from fleetplace.schemas import BASE_TABLES, LINK_KEY
from fleetplace.sources.replacement import replacing
from fleetplace.sources.tables import load_tables, resolve_read_path, table_path

LOOKUP_KEYS = {
    table: LINK_KEY if table == "regional_latency" else ["service_id"]
    for table in BASE_TABLES
}

_ROW_GROUP_BYTES = 2**23


@dataclass(frozen=True)
class LookupTables:
    """The four base tables stored in a folder that any job can read as a ``Fleet``."""

    spark: SparkSession
    folder: str

    def store(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite the stored tables with all input rows and register each table as a temporary view.

        No table is replaced until all are written.
        """
        with replacing(self.spark, self.folder) as staging_dir:
            run_concurrently(
                self.spark,
                *(
                    partial(_write_lookup_table, df, staging_dir, name)
                    for name, df in tables.items()
                ),
            )
        return load_tables(self.spark, self.folder, tables)

    def of_service(
        self,
        table: str,
        service_id: int,
        start_date: date | None = None,
        end_date: date | None = None,
    ) -> DataFrame:
        """Return a service's rows from a table, optionally within an inclusive date range."""
        return self._find(
            table, F.col("service_id") == service_id, start_date, end_date
        )

    def of_link(
        self,
        region1: str,
        region2: str,
        start_date: date | None = None,
        end_date: date | None = None,
    ) -> DataFrame:
        """Return the latency probes from ``region1`` to ``region2``, optionally within an inclusive date range."""
        matches_link = (F.col("region1") == region1) & (F.col("region2") == region2)
        return self._find("regional_latency", matches_link, start_date, end_date)

    def daily_contents(self) -> DataFrame:
        """Count total rows, null-key rows, distinct keys and maximum rows per key, by ``table_name`` and ``day``."""
        key_counts_df = union_all(
            self._read(table)
            .groupBy("day", *keys)
            .count()
            .select(
                F.lit(table).alias("table_name"),
                "day",
                all_not_null(*keys).alias("has_key"),
                "count",
            )
            for table, keys in LOOKUP_KEYS.items()
        )
        return key_counts_df.groupBy("table_name", "day").agg(
            F.sum("count").alias("row_count"),
            total("count", where=~F.col("has_key")).alias("keyless_rows"),
            F.count_if("has_key").alias("num_keys"),
            null_to_zero(F.max(F.when(F.col("has_key"), F.col("count")))).alias(
                "max_key_rows"
            ),
        )

    def _read(self, table: str) -> DataFrame:
        """Read a table with its ``day`` partition column, which is null for the service catalog."""
        path = resolve_read_path(self.spark, self.folder, table)
        return self.spark.read.schema(
            f"{BASE_TABLES[table].toDDL()}, day date"
        ).parquet(path)

    def _find(
        self,
        table: str,
        key_filter: Column,
        start_date: date | None,
        end_date: date | None,
    ) -> DataFrame:
        df = self._read(table).filter(key_filter)
        if start_date:
            df = df.filter(F.col("day") >= start_date.isoformat())
        if end_date:
            df = df.filter(F.col("day") <= end_date.isoformat())
        return df.drop("day")


def _write_lookup_table(rows: DataFrame, folder: str, table: str) -> None:
    partition_columns = {"day": day_of()} if "timestamp" in rows.columns else {}
    sort_keys = [*partition_columns, *LOOKUP_KEYS[table]]
    # The row hash lets a range boundary fall within a key, so a hot service is split across adjacent files.
    sorted_df = (
        rows.withColumns(partition_columns)
        .repartitionByRange(*sort_keys, F.xxhash64(*rows.columns))
        .sortWithinPartitions(*sort_keys)
    )
    sorted_df.write.partitionBy(*partition_columns).option(
        "parquet.block.size", _ROW_GROUP_BYTES
    ).parquet(table_path(folder, table))

"""Named Parquet tables in a folder. Table ``services`` is the file or folder ``services.parquet``."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplace import schemas
from fleetplace.runtime import run_concurrently, union_all
from fleetplace.sources.csv_files import read_lines
from fleetplace.sources.files import Folder, list_files
from fleetplace.sources.replacement import resolve_current_path, replacing


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{folder}/{name}.parquet"


def resolve_read_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of a table's last committed version, even if a replacement is in progress or has failed."""
    return resolve_current_path(spark, folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored table, applying its predefined schema if it has one."""
    path = resolve_read_path(spark, folder, name)
    if name not in schemas.TABLES:
        return spark.read.parquet(path)
    # Drop the column that partition discovery adds to tables partitioned by day.
    return spark.read.schema(schemas.TABLES[name]).parquet(path).drop("day")


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table, atomically replacing any existing one, and return the stored table."""
    return write_tables(rows.sparkSession, {name: rows}, folder)[name]


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write several tables concurrently and return the stored tables. No table is replaced until all are written."""
    with replacing(spark, folder) as staging_dir:
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, table_path(staging_dir, name))
                for name, df in tables.items()
            ),
        )
    return {
        name: spark.read.schema(df.schema).parquet(table_path(folder, name))
        for name, df in tables.items()
    }


def load_tables(
    spark: SparkSession, folder: str, names: Iterable[str] = tuple(schemas.BASE_TABLES)
) -> dict[str, DataFrame]:
    """Read stored tables and register each as a temporary view under its table name."""
    tables = {name: read_table(spark, folder, name) for name in names}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def _table_property(name: str) -> property:
    return property(
        lambda fleet: read_table(fleet.spark, fleet.folder, name),
        doc=f"The {name} table.",
    )


@dataclass(frozen=True)
class Fleet:
    """Lazy access to one fleet's tables. Only the tables that a job uses need to exist in the folder."""

    spark: SparkSession
    folder: str

    services = _table_property("services")
    traffic = _table_property("traffic_patterns")
    latency = _table_property("regional_latency")
    placement = _table_property("service_placement")
    plans = _table_property("placement_plans")
    regions = _table_property("cloud_regions")
    bands = _table_property("latency_bands")
    reports = _table_property("experiment_reports")
    requirements = _table_property("service_requirements")
    pools = _table_property("capacity_pools")

    @property
    def delivery(self) -> DataFrame:
        """The incoming delivery: the ``csv_lines`` table if present, otherwise the lines of the folder's CSV files."""
        return (
            read_lines(self.spark, self.folder)
            if self._is_raw
            else read_table(self.spark, self.folder, "csv_lines")
        )

    def fingerprint(self, *names: str) -> str:
        """Return a short hash of the path, size and modification time of every file in the named tables.

        ``csv_lines`` refers to the delivery, whether it is a Parquet table or raw CSV files.
        """
        path_overrides = {"csv_lines": self.folder} if self._is_raw else {}
        paths = (
            path_overrides.get(name, resolve_read_path(self.spark, self.folder, name))
            for name in names
        )
        files_df = list_files(self.spark, *paths).distinct()
        return files_df.agg(
            F.hex(F.coalesce(F.bit_xor(F.xxhash64(*files_df.columns)), F.lit(0)))
        ).first()[0]

    @property
    def _is_raw(self) -> bool:
        return not Folder(self.spark, self.folder).contains("csv_lines.parquet")

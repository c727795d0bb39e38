"""Streaming sources for base tables, read from a landing directory or replayed from a stored table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplace.schemas import BASE_TABLES
from fleetplace.sources.files import Folder
from fleetplace.sources.replacement import replacing
from fleetplace.sources.tables import read_table, table_path

DEFAULT_BATCHES = 3
_SPLIT_FILES_MANIFEST = "_cut_files.json"
_FILE_PATH_COLUMN = "_metadata.file_path"


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files under ``path``, using the table's fixed schema."""
    reader = spark.readStream.schema(BASE_TABLES[table]).option(
        "recursiveFileLookup", True
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    landing_dir: str,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream a stored table as a backfill of roughly ``num_batches`` micro-batches, followed by any new files.

    The table is always streamed in place. Micro-batches consist of whole files, so any file with more than one
    batch's share of the rows is split into smaller files under ``landing_dir``, which are read instead of it.
    """
    df = read_table(spark, data_dir, table)
    landing = Folder(spark, table_path(landing_dir, table))
    if not landing.contains(_SPLIT_FILES_MANIFEST):
        landing.publish_json(
            _SPLIT_FILES_MANIFEST,
            _split_large_files(df, landing_dir, table, num_batches),
        )
    # A glob pattern matches the table whether it is a single file or a directory.
    pattern = table_path(data_dir, f"{{{table}}}")
    stream_df = read_parquet_stream(
        spark, pattern, table, _files_per_batch(len(df.inputFiles()), num_batches)
    )
    if large_files := landing.read_json(_SPLIT_FILES_MANIFEST):
        splits_df = read_parquet_stream(
            spark,
            landing.path,
            table,
            _files_per_batch(len(landing.names("*.parquet")), num_batches),
        )
        stream_df = stream_df.filter(
            ~F.col(_FILE_PATH_COLUMN).isin(large_files)
        ).unionByName(splits_df)
    return stream_df


def _split_large_files(
    df: DataFrame, landing_dir: str, table: str, num_batches: int
) -> list[str]:
    """Split oversized files and return their original paths. There are always fewer than ``num_batches`` of them."""
    rows_per_batch = max(math.ceil(df.count() / num_batches), 1)
    row_counts_df = df.select(_FILE_PATH_COLUMN).groupBy("file_path").count()
    large_files = [
        path
        for path, _ in row_counts_df.filter(F.col("count") > rows_per_batch).collect()
    ]
    if large_files:
        writer = df.filter(F.col(_FILE_PATH_COLUMN).isin(large_files)).write.option(
            "maxRecordsPerFile", rows_per_batch
        )
        with replacing(df.sparkSession, landing_dir) as staging_dir:
            writer.parquet(table_path(staging_dir, table))
    return large_files


def _files_per_batch(num_files: int, num_batches: int) -> int:
    """Return the number of files per batch, rounded up unless that would leave the last batch empty."""
    batch_size = math.ceil(num_files / num_batches)
    return max(
        batch_size if batch_size * (num_batches - 1) < num_files else batch_size - 1, 1
    )

"""I/O for CSV files with headers: schema-enforced reads, exports, and raw reads with line numbers."""

import logging
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from fleetplace import schemas
from fleetplace.functions.numeric import nan_to_null
from fleetplace.runtime import materialize
from fleetplace.sources.replacement import resolve_current_path, replace_path

# Quotes are escaped by doubling, backslashes are literal, and leading and trailing whitespace is preserved.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_PLANS = "plans"
_MAX_FOLDER_NAME_LENGTH = 64
# Matches the CSV extension, optionally followed by a compression extension that Spark supports.
_CSV_SUFFIX_PATTERN = r"\.(?i:csv)(?:\.(?:gz|bz2|deflate|lz4|snappy|zst))?"

_log = logging.getLogger(__name__)


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Export ``df`` as ``<name>.csv``, overwriting any previous export, and return the output path.

    The files use the CSV delivery format, with second-precision timestamps. A failed write leaves the previous
    export intact.
    """
    writer = df.write.options(**DIALECT, timestampNTZFormat=_TIMESTAMP_FORMAT)
    return replace_path(df.sparkSession, folder, f"{name}.csv", writer.csv)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Read trusted CSV files with an explicit schema, failing on a header mismatch or a malformed record.

    NaN is read as null. For files that may be malformed, see ``read_lines`` and ``delivery``.
    """
    reader = spark.read.schema(schema).options(
        **DIALECT, mode="FAILFAST", enforceSchema=False, **options
    )
    double_cols = [field.name for field in schema if field.dataType == DoubleType()]
    return reader.csv(path).select(
        *(
            nan_to_null(name).alias(name) if name in double_cols else name
            for name in schema.names
        )
    )


def export_plans(plans: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ``plans`` export with CSV files partitioned by plan, and return the rows read back from it."""
    export_df = plans.select(
        *schemas.PLACEMENT_PLANS.names,
        _sanitize_folder_name(F.col("strategy")).alias("plan"),
    )
    writer = export_df.write.partitionBy("plan").options(**DIALECT, lineSep="\n")
    replace_path(plans.sparkSession, folder, _PLANS, writer.csv)
    return read_plans(plans.sparkSession, folder)


def read_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Read the plans written by ``export_plans``. Plans have no nulls, so empty fields are read as empty strings."""
    options = {"multiLine": True, "lineSep": "\n", "recursiveFileLookup": True}
    return read_csv(
        spark,
        resolve_current_path(spark, folder, _PLANS),
        schemas.PLACEMENT_PLANS,
        **options,
    ).fillna("")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all CSV files under a folder as numbered lines, with the schema of the ``csv_lines`` table.

    ``drop-7/services.csv``, ``services.csv.gz`` and part files in a ``services.csv`` folder all map to table
    ``services``. Non-CSV files are skipped and, except for Parquet files, logged in a warning. Large files are read
    in parallel splits; a line's number is its position in its split plus the line count of the file's earlier splits.
    """
    raw_df = spark.read.text(folder, recursiveFileLookup=True)
    files = raw_df.inputFiles()
    non_csv_files = sorted(
        name for name in files if not re.search(f"{_CSV_SUFFIX_PATTERN}$", name)
    )
    if len(non_csv_files) == len(files):
        raise FileNotFoundError(f"There are no CSV files under {folder}.")
    if skipped := [name for name in non_csv_files if not name.endswith(".parquet")]:
        _log.warning(
            "%d delivered files are not CSV and were not read: %s",
            len(skipped),
            ", ".join(skipped),
        )
    csv_df = raw_df.filter(
        F.col("_metadata.file_name").rlike(f"{_CSV_SUFFIX_PATTERN}$")
    )
    lines = materialize(
        csv_df.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line_text"),
        )
    )
    lines_before = F.sum("num_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    ) - F.col("num_lines")
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(F.count("*").alias("num_lines"), F.min("place").alias("first_place"))
        .select(
            "file_name",
            "split",
            (lines_before - F.col("first_place") + 1).alias("shift"),
        )
    )
    return lines.join(split_offsets, ["file_name", "split"]).select(
        "file_name",
        (F.col("place") + F.col("shift")).alias("line_no"),
        F.regexp_extract(
            "file_name", rf"([^/]+){_CSV_SUFFIX_PATTERN}(/[^/]+)?$", 1
        ).alias("table_name"),
        "line_text",
    )


def _sanitize_folder_name(name: Column) -> Column:
    """Return a filesystem-safe folder name, appending a hash to altered or empty names to avoid collisions."""
    sanitized = F.substring(
        F.regexp_replace(F.lower(name), "[^a-z0-9_-]+", "_"), 1, _MAX_FOLDER_NAME_LENGTH
    )
    return F.when((sanitized == name) & (name != ""), name).otherwise(
        F.concat_ws(".", sanitized, F.md5(name))
    )

"""Validate and load a delivery: CSV files represented as numbered lines, some of which may be malformed.

Each line is validated independently, so a large file is split across tasks like any table, and a malformed line
never fails a job.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fleetplace.functions.csv_fields import parse_field, split_fields, unquote
from fleetplace.functions.literals import typed_literal
from fleetplace.functions.numeric import (
    is_true,
    nan_to_null,
    null_to_zero,
    all_not_null,
)
from fleetplace.runtime import evaluate_once, materialized, run_concurrently, union_all
from fleetplace.schemas import BASE_TABLES, CSV_LINES
from fleetplace.sources.lookups import LookupTables
from fleetplace.sources.tables import write_table

LINE_KEY = ["file_name", "line_no"]
QUARANTINE = "quarantine"
MISMATCHED_HEADERS = "mismatched_headers"

_REJECTED_COLUMNS = [*CSV_LINES.names, "reason", "bad_column"]
_HEADERS = "headers"

_log = logging.getLogger(__name__)


def parse_valid_rows(lines: DataFrame, table: str) -> DataFrame:
    """Parse one table's valid lines into typed rows, keeping ``file_name`` and ``line_no``."""
    validated_df = _parse_and_validate_lines(
        lines.filter(_is_data_line() & (F.col("table_name") == table)), [table]
    )
    return validated_df.filter(F.col("reason").isNull()).select(
        *LINE_KEY, *_typed_columns(table)
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines of all tables, with the ``reason`` and, for invalid values, the first ``bad_column``."""
    return (
        _parse_and_validate_lines(lines.filter(_is_data_line()), BASE_TABLES)
        .filter(all_not_null("reason"))
        .select(*_REJECTED_COLUMNS)
    )


def mismatched_headers(lines: DataFrame) -> DataFrame:
    """Return the files whose header does not match their table's column names and order."""
    expected = _column_names()
    matches = F.transform(split_fields(F.col("line_text")), unquote).eqNullSafe(
        expected
    )
    return lines.filter(
        (F.col("line_no") == 1) & expected.isNotNull() & ~matches
    ).select(
        "file_name",
        "table_name",
        F.col("line_text").alias("found_header"),
        F.array_join(expected, ",").alias("expected_header"),
    )


def get_latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate valid rows, keeping the last one delivered per key. Rows with a null key column are dropped.

    Uses an aggregate instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in (*LINE_KEY, *keys)]
    return (
        df.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*value_columns), F.struct(*LINE_KEY)).alias("latest"))
        .select(*keys, "latest.*")
    )


def quarantine(lines: DataFrame, folder: str) -> DataFrame:
    """Write the rejected lines to the ``quarantine`` table and return the stored table."""
    return write_table(rejected_lines(lines), folder, QUARANTINE)


def load_delivery(
    lines: DataFrame, folder: str, strict_headers: bool = False
) -> DataFrame:
    """Overwrite the four base tables with a delivery and return a load summary.

    Lines are validated and partitioned by destination in a single pass. Invalid lines go to the ``quarantine`` table.
    Files with an unexpected header are listed in ``mismatched_headers`` and loaded by position; with ``strict_headers``
    they fail the load before any base table is modified. The base tables are then registered as temporary views.
    """
    spark = lines.sparkSession
    is_header = F.col("line_no") == 1
    destination = (
        F.when(is_header, _HEADERS)
        .when(all_not_null("reason"), QUARANTINE)
        .otherwise(F.col("table_name"))
    )
    routed_df = _parse_and_validate_lines(
        lines.filter(is_header | _is_data_line()), BASE_TABLES
    ).withColumns(
        {
            "destination": destination,
            "line_text": F.when(is_header | all_not_null("reason"), F.col("line_text")),
        }
    )
    with materialized(routed_df, partition_by="destination") as partitioned_df:

        def filter_by_destination(name: str) -> DataFrame:
            return partitioned_df.filter(F.col("destination") == name)

        def validate_headers() -> None:
            if num_files := write_table(
                mismatched_headers(filter_by_destination(_HEADERS)),
                folder,
                MISMATCHED_HEADERS,
            ).count():
                message = f"{num_files} files have an unexpected header; see {MISMATCHED_HEADERS} in {folder}"
                if strict_headers:
                    raise ValueError(message)
                _log.warning(message)

        tables = {
            table: filter_by_destination(table).select(*_typed_columns(table))
            for table in BASE_TABLES
        }
        steps = [
            partial(LookupTables(spark, folder).store, tables),
            partial(
                write_table,
                filter_by_destination(QUARANTINE).select(*_REJECTED_COLUMNS),
                folder,
                QUARANTINE,
            ),
        ]
        if strict_headers:
            validate_headers()
        else:
            steps.append(validate_headers)
        stored_tables, rejected_df, *_ = run_concurrently(spark, *steps)
    return _summarize_load(stored_tables, rejected_df)


def _is_data_line() -> Column:
    return (F.col("line_no") != 1) & (F.col("line_text") != "")


def _column_names() -> Column:
    """Return the column names of each line's table, or null if the table is unknown."""
    columns_by_table = {table: schema.names for table, schema in BASE_TABLES.items()}
    return typed_literal(columns_by_table, "map<string, array<string>>")[
        F.col("table_name")
    ]


def _parse_and_validate_lines(lines: DataFrame, tables: Iterable[str]) -> DataFrame:
    """Parse lines into typed ``<table>_<column>`` columns and flag invalid ones with ``reason`` and ``bad_column``."""
    max_fields = max(len(BASE_TABLES[table]) for table in tables)
    raw_columns = {
        f"text_{index}": unquote(F.get("fields", index)) for index in range(max_fields)
    }
    parsed_columns, parse_errors = {}, []
    for table in tables:
        matches_table = F.col("table_name") == table
        for raw_value, field in zip(
            map(F.col, raw_columns), BASE_TABLES[table], strict=False
        ):
            parsed_columns[name := f"{table}_{field.name}"] = F.when(
                matches_table, parse_field(raw_value, field.dataType)
            )
            parse_errors.append(
                F.when(
                    F.col(name).isNull() & matches_table & (raw_value != ""), field.name
                )
            )
    is_complete = is_true(F.array_size("fields") == F.array_size(_column_names()))
    reason = (
        F.when(~F.col("table_name").isin(*BASE_TABLES), "unknown_table")
        .when(~F.col("is_complete"), "field_count")
        .when(all_not_null("bad_column"), "bad_value")
    )
    return (
        evaluate_once(lines, fields=split_fields(F.col("line_text")))
        .withColumns(raw_columns)
        .withColumns(parsed_columns)
        .transform(
            evaluate_once,
            bad_column=F.when(is_complete, F.coalesce(*parse_errors)),
            is_complete=is_complete,
        )
        .select(*CSV_LINES.names, reason.alias("reason"), "bad_column", *parsed_columns)
    )


def _typed_columns(table: str) -> list[Column]:
    """Return expressions that select a table's columns from parsed lines, converting NaN to null."""
    return [
        (nan_to_null if field.dataType == DoubleType() else F.col)(
            f"{table}_{field.name}"
        ).alias(field.name)
        for field in BASE_TABLES[table]
    ]


def _summarize_load(
    tables: Mapping[str, DataFrame], rejected_df: DataFrame
) -> DataFrame:
    stats_df = union_all(
        df.agg(F.lit(name).alias("table_name"), *_table_stats_aggregates(df))
        for name, df in tables.items()
    )
    return stats_df.join(
        rejected_df.groupBy("table_name").count(), "table_name", "left"
    ).select(
        "table_name",
        "row_count",
        null_to_zero("count").alias("rejected_lines"),
        "null_cells",
        "first_timestamp",
        "last_timestamp",
    )


def _table_stats_aggregates(df: DataFrame) -> list[Column]:
    timestamp = (
        F.col("timestamp")
        if "timestamp" in df.columns
        else F.lit(None).cast("timestamp_ntz")
    )
    return [
        F.count("*").alias("row_count"),
        sum(F.count_if(F.col(name).isNull()) for name in df.columns).alias(
            "null_cells"
        ),
        F.min(timestamp).alias("first_timestamp"),
        F.max(timestamp).alias("last_timestamp"),
    ]

"""Helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from fleetplace.runtime import create_small_df
from fleetplace.schemas import TABLES
from fleetplace.sources.files import Folder

NAN = float("nan")
INF = float("inf")


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_publish(allowed=0):
    """Simulate a crash between writing and publishing data, after ``allowed`` successful publishes."""
    original_publish = Folder.publish_json
    allowed_calls = iter(range(allowed))

    def publish_or_crash(folder, name, value):
        if next(allowed_calls, None) is None:
            raise SimulatedCrash
        original_publish(folder, name, value)

    with patch.object(Folder, "publish_json", publish_or_crash):
        yield


@contextmanager
def with_settings(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def at(iso_timestamp):
    return datetime.fromisoformat(iso_timestamp)


def table(spark, table_name, rows):
    """Create a DataFrame with the named table's schema from tuples or dicts. Missing dict keys become null."""
    return create_small_df(spark, _as_tuples(table_name, rows), TABLES[table_name])


def write_rows(path, table_name, rows):
    """Write rows to a single Parquet file using the named table's schema."""
    schema = to_arrow_schema(TABLES[table_name])
    records = [
        dict(zip(schema.names, row, strict=True))
        for row in _as_tuples(table_name, rows)
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_fleet(data_dir, **tables):
    """Write all fleet tables and return the directory path. Omitted tables are written empty."""
    for name in TABLES:
        write_rows(Path(data_dir) / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def make_csv_lines(file_name, table_name, *lines):
    """Build the numbered lines of a CSV delivery file, prepending the table's header."""
    header = ",".join(TABLES[table_name].names) if table_name in TABLES else "a,b"
    return [
        (file_name, number, table_name, text)
        for number, text in enumerate([header, *lines], start=1)
    ]


def run_sql(data_dir, query):
    """Run a DuckDB query against the fleet tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def sql_rows(data_dir, query):
    return collect_rows(run_sql(data_dir, query))


def collect_rows(result):
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def assert_rows_equal(actual, expected, ordered=False, tolerance=1e-9):
    """Assert that both inputs have the same rows, including duplicates, comparing floats within ``tolerance``."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    if not ordered:
        actual = sorted(actual, key=_row_sort_key)
        expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def count_rows_per_file(directory):
    """Return the row count of each Parquet part file under a directory."""
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("part-*.parquet")
    }


def physical_plan(df):
    """Return a DataFrame's formatted physical plan as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _as_tuples(table_name, rows):
    columns = TABLES[table_name].names
    return [
        tuple(row.get(column) for column in columns) if isinstance(row, dict) else row
        for row in rows
    ]


def _row_sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected

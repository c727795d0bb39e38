"""Test that table replacement is atomic for readers, regardless of where a failure occurs."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fleetplace.experiments.jobs import placement_ab_test
from fleetplace.sources import jobs
from fleetplace.sources.csv_files import export_plans, read_csv, read_plans, write_csv
from fleetplace.sources.files import Folder
from fleetplace.sources.lookups import LookupTables
from fleetplace.sources.replacement import (
    resolve_current_path,
    list_replaced_tables,
    replacing,
)
from fleetplace.sources.report_files import read_saved_report
from fleetplace.sources.tables import Fleet, read_table, write_table, write_tables
from tests.support import SimulatedCrash, assert_rows_equal, count_rows_per_file


def inject_failure(df):
    return df.filter(
        F.assert_true(F.xxhash64(*df.columns) % 5 != 0, "disk full").isNull()
    )


def test_failed_write_preserves_tables_and_cleans_up(spark, tmp_path):
    write_tables(
        spark, {"one": spark.range(300), "other": spark.range(5)}, str(tmp_path)
    )
    with pytest.raises(Exception, match="disk full"):
        write_tables(
            spark,
            {"one": inject_failure(spark.range(900)), "other": spark.range(6)},
            str(tmp_path),
        )
    assert [
        read_table(spark, str(tmp_path), name).count() for name in ("one", "other")
    ] == [300, 5]
    assert {path.name for path in tmp_path.iterdir()} == {
        "one.parquet",
        "other.parquet",
    }


@pytest.mark.parametrize("moves_allowed", range(4))
def test_crash_at_any_move_preserves_previous_table(spark, tmp_path, moves_allowed):
    folder = str(tmp_path)
    for size in (1, 2):
        write_table(spark.range(size), folder, "numbers")
    with failing_moves(lambda move_index: move_index >= moves_allowed):
        write_table(spark.range(3), folder, "numbers")

    assert read_table(spark, folder, "numbers").count() == 2
    assert [
        spark.read.parquet(path).count() for path in list_replaced_tables(spark, folder)
    ] == [1]
    assert write_table(spark.range(4), folder, "numbers").count() == 4
    assert [
        spark.read.parquet(path).count() for path in list_replaced_tables(spark, folder)
    ] == [1, 2]


@contextmanager
def failing_moves(fails):
    """Fail each move whose zero-based index satisfies ``fails``. To simulate a killed job, fail all later moves too."""
    original_move, move_counter = Folder.move, count()

    def move_or_crash(*args):
        if fails(next(move_counter)):
            raise SimulatedCrash
        original_move(*args)

    with patch.object(Folder, "move", move_or_crash), pytest.raises(SimulatedCrash):
        yield


def store(spark, folder, **values):
    with replacing(spark, str(folder)) as staging_dir:
        for name, value in values.items():
            Folder(spark, staging_dir).write_json(f"{name}/value", value)


def stored(spark, folder):
    table_dirs = {
        name: Folder(spark, resolve_current_path(spark, str(folder), name))
        for name in "abcd"
    }
    return {
        name: table_dir.read_json("value")
        for name, table_dir in table_dirs.items()
        if table_dir.contains("value")
    }


@pytest.mark.parametrize("next_killed_at", range(7))
@pytest.mark.parametrize("killed_at", range(7))
def test_multi_table_replace_is_atomic_across_consecutive_crashes(
    spark, tmp_path, killed_at, next_killed_at
):
    store(spark, tmp_path, a=1, c=1)
    for value, crash_index in ((2, killed_at), (3, next_killed_at)):
        with failing_moves(crash_index.__le__):
            store(spark, tmp_path, a=value, b=value, c=value)
        assert stored(spark, tmp_path) == {"a": 1, "c": 1}
        assert not list_replaced_tables(spark, str(tmp_path))

    store(spark, tmp_path, d=4)
    assert stored(spark, tmp_path) == {"a": 1, "c": 1, "d": 4}
    store(spark, tmp_path, c=5)
    assert stored(spark, tmp_path) == {"a": 1, "c": 5, "d": 4}


@pytest.mark.parametrize("failed", range(7))
def test_single_failed_move_rolls_back_all_tables(spark, tmp_path, failed):
    store(spark, tmp_path, a=1, c=1)
    with failing_moves(failed.__eq__):
        store(spark, tmp_path, a=2, b=2, c=2)
    assert {path.parent.name: path.read_text() for path in tmp_path.rglob("value")} == {
        "a": "1",
        "c": "1",
    }
    assert not list(tmp_path.glob("_draft*"))


def test_new_table_is_not_visible_until_all_tables_commit(spark, tmp_path):
    with failing_moves(lambda move_index: move_index >= 2):
        write_tables(
            spark, {"one": spark.range(1), "other": spark.range(1)}, str(tmp_path)
        )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), "one")


def test_failed_exports_preserve_previous_output(spark, messy_dir, tmp_path):
    folder = str(tmp_path)
    numbers_df = spark.range(300)
    plans_df = Fleet(spark, messy_dir).plans
    path = write_csv(numbers_df, folder, "numbers")
    export_plans(plans_df, folder)
    with pytest.raises(Exception, match="disk full"):
        write_csv(inject_failure(numbers_df), folder, "numbers")
    with pytest.raises(Exception, match="disk full"):
        export_plans(inject_failure(plans_df), folder)
    assert_rows_equal(read_csv(spark, path, numbers_df.schema), numbers_df)
    assert_rows_equal(read_plans(spark, folder), plans_df)


def test_failed_experiment_report_write_preserves_previous_plans(
    spark, messy_dir, sample_dir, tmp_path
):
    folder = str(tmp_path)
    placement_ab_test(spark, messy_dir, folder)
    report = read_saved_report(spark, folder).collect()
    plans = read_plans(spark, folder).collect()
    with patch(
        "fleetplace.experiments.ab_test.write_report", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        placement_ab_test(spark, sample_dir, folder)
    assert read_saved_report(spark, folder).collect() == report
    assert_rows_equal(read_plans(spark, folder), plans)


def test_failed_load_leaves_base_tables_unchanged(
    spark, messy_dir, sample_dir, tmp_path
):
    before = jobs.store_lookup_tables(spark, messy_dir, str(tmp_path)).collect()
    lookups = LookupTables(spark, str(tmp_path))
    incoming = Fleet(spark, sample_dir)
    with pytest.raises(Exception, match="disk full"):
        lookups.store(
            {
                "services": incoming.services,
                "traffic_patterns": inject_failure(incoming.traffic),
            }
        )
    assert_rows_equal(lookups.daily_contents(), before)


@pytest.mark.usefixtures("many_partitions")
def test_daily_partition_is_clustered_by_service_and_splits_hot_key(spark, tmp_path):
    service_id = "if(id % 3 = 0, 500, id % 1000) AS service_id"
    columns = [
        service_id,
        "'a' AS region",
        "0L AS hour",
        "id AS requests",
        "TIMESTAMP_NTZ'2025-03-03' AS timestamp",
    ]
    LookupTables(spark, str(tmp_path)).store(
        {"traffic_patterns": spark.range(60_000).selectExpr(*columns)}
    )

    rows_per_file = count_rows_per_file(tmp_path)
    file_stats = [
        pq.read_metadata(path).row_group(0).column(0).statistics
        for path in rows_per_file
    ]
    files_per_key = {
        key: sum(stats.min <= key <= stats.max for stats in file_stats)
        for key in range(1_000)
    }
    assert len(rows_per_file) == 8 and max(rows_per_file.values()) < 12_000
    assert files_per_key.pop(500) > 2 >= max(files_per_key.values())

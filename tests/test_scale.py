"""Test cluster scalability: hot key salting, broadcast limits, column pruning and shared storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fleetplace import runtime
from fleetplace.definitions import get_job_sql
from fleetplace.operators import jobs as operator_jobs
from fleetplace.operators import traffic
from fleetplace.operators.skew import NO_SALTING, Salting, lookup_join
from fleetplace.plans import jobs as plan_jobs
from tests.support import (
    assert_rows_equal,
    at,
    physical_plan,
    sql_rows,
    table,
    write_fleet,
)


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def shuffles(df):
    return len(re.findall(r"^\(\d+\) Exchange", physical_plan(df), re.MULTILINE))


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize("hot_id", [7, None])
def test_salting_reduces_skew_without_changing_results(spark, hot_id):
    service_id = (
        F.when(F.col("id") % 2 == 0, hot_id)
        .otherwise(F.col("id") % 1000)
        .alias("service_id")
    )
    skewed_df = spark.range(0, 400_000, numPartitions=64).select(service_id)
    lookup_df = (
        spark.range(900)
        .groupBy(F.col("id").alias("service_id"))
        .agg(F.sum(-F.col("id")).alias("detail"))
    )

    unsalted_df = NO_SALTING.join(skewed_df, lookup_df, ["service_id"])
    salted_df = Salting.for_records(skewed_df).join(
        skewed_df, lookup_df, ["service_id"]
    )

    assert_rows_equal(
        *(df.groupBy("service_id", "detail").count() for df in (salted_df, unsalted_df))
    )
    assert (
        largest_partition_share(unsalted_df.filter("detail IS DISTINCT FROM 1")) > 0.5
    )
    assert largest_partition_share(salted_df) < 0.25


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert Salting.for_records(spark.range(50_000).toDF("service_id")) == NO_SALTING


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize(
    ("size", "strategy"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_only_small_dataframes_are_broadcast(spark, size, strategy):
    joined_df = spark.range(100).join(
        runtime.broadcast_if_small(spark.range(size), max_rows=10), "id"
    )
    assert strategy in physical_plan(joined_df)
    assert joined_df.count() == size


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize(("most_rows", "is_shuffled"), [(10, False), (9, True)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, monkeypatch, most_rows, is_shuffled
):
    monkeypatch.setattr("fleetplace.operators.skew.MAX_BROADCAST_ROWS", most_rows)
    skewed_df = spark.range(30_000).select(F.least("id", F.lit(5)).alias("id"))
    joined_df = lookup_join(
        skewed_df, spark.range(10).withColumn("twice", 2 * F.col("id")), "id"
    )
    assert ("SortMergeJoin" in physical_plan(joined_df)) == is_shuffled
    assert_rows_equal(
        joined_df.filter("id >= 4").groupBy("twice").count(), [(8, 1), (10, 29_995)]
    )


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize(
    ("job", "most_shuffles"),
    [
        (operator_jobs.calendar_features, 0),
        (operator_jobs.traffic_features, 1),
        (operator_jobs.project_demand, 1),
        (operator_jobs.traffic_anomalies, 2),
        (operator_jobs.placement_stints, 2),
        (plan_jobs.cost_latency_frontier, 3),
        (plan_jobs.greedy_placement, 3),
    ],
)
def test_partitioning_is_reused(spark, sample_dir, job, most_shuffles):
    assert shuffles(job(spark, sample_dir)) <= most_shuffles


@pytest.mark.usefixtures("large_tables")
@pytest.mark.parametrize(("front_ends", "expected_shuffles"), [(0, 1), (500, 2)])
def test_anomalies_need_second_shuffle_only_for_skewed_hours(
    spark, tmp_path, front_ends, expected_shuffles
):
    daily_requests = list(enumerate([98, 99, 100, -100, 101, 102, 103, 500], start=1))
    keys = [
        (service_id, region)
        for service_id in (*range(20), None)
        for region in ("a", "A", "", None)
    ]
    rows = [
        (*key, None, count, at(f"2025-03-0{day + 1} 02:15"))
        for key in keys
        for day, count in daily_requests
    ]
    rows += [rows[0], (1, "a", 2, None, at("2025-03-10 02:00")), (1, "a", 2, 7, None)]
    rows += [
        (2, "a", 2, 1, at(f"2025-03-09 02:{i % 60:02d}")) for i in range(front_ends)
    ]
    data_dir = write_fleet(tmp_path, traffic_patterns=rows)

    anomalies_df = operator_jobs.traffic_anomalies(spark, data_dir)

    assert shuffles(anomalies_df) == expected_shuffles
    assert_rows_equal(
        anomalies_df, sql_rows(data_dir, get_job_sql(operator_jobs.traffic_anomalies))
    )
    assert traffic._repartition_by_deployment_hour(
        table(spark, "traffic_patterns", rows)
    ).count() < len(keys) * len(daily_requests)


def test_plan_scoring_scans_traffic_once_with_column_pruning(spark, sample_dir):
    plan = physical_plan(plan_jobs.plan_metrics(spark, sample_dir))
    assert re.findall(r"traffic_patterns.parquet\]\n(.*)\n(.*)", plan) == [
        (
            "PushedFilters: [IsNotNull(service_id), IsNotNull(region), IsNotNull(requests)]",
            "ReadSchema: struct<service_id:bigint,region:string,requests:bigint>",
        )
    ]


def test_materialize_truncates_lineage_using_shared_folder(spark):
    files = runtime.materialize(spark.range(3)).inputFiles()
    assert files
    assert all(
        runtime.shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_operator_leaves_only_its_result_in_shared_folder(spark, monkeypatch):
    # Other applications may be using the shared folder, so isolate this test in its own subfolder.
    shared_dir = Path(runtime.create_scratch_folder(spark).removeprefix("file:"))
    monkeypatch.setattr(runtime, "shared_folder", lambda _: str(shared_dir))
    input_df = runtime.materialize(spark.range(3))
    initial_paths = set(shared_dir.iterdir())

    @runtime.releases_scratch
    def double_ids_three_times(df):
        rolling_table = runtime.RollingTable()
        for _ in range(3):
            df = rolling_table.replace(df.withColumn("id", 2 * F.col("id")))
            assert len(set(shared_dir.iterdir()) - initial_paths) == 1
        return df

    assert_rows_equal(double_ids_three_times(input_df), [(0,), (8,), (16,)])
    assert len(set(shared_dir.iterdir()) ^ initial_paths) == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_config(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_SETTING):
        runtime.shared_folder(mock_spark)

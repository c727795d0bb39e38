"""Test that files round-trip unchanged and that merges are idempotent and crash-safe."""

import gzip
import json
import logging
from datetime import date

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetplace import schemas
from fleetplace.definitions import get_job_sql
from fleetplace.runtime import create_small_df
from fleetplace.sources import csv_files, delivery, jobs, merges, report_files
from fleetplace.sources.lookups import LookupTables
from fleetplace.sources.tables import Fleet, read_table
from fleetplace.sources.traffic_statistics import TrafficStatistics
from fleetplace.sources.versioned import KeyedTable, LayeredTable, PartitionedTable
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    make_csv_lines,
    physical_plan,
    sql_rows,
    stopping_before_publish,
    count_rows_per_file,
    table,
    with_settings,
)

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
ids = st.integers(-(2**63), 2**63 - 1)


@few_examples
@given(
    st.lists(
        st.tuples(ids, st.text(alphabet=' ,"\\#a\té🚀', max_size=8)),
        min_size=20,
        max_size=40,
    )
)
@example([(1, '"",' * 50_000)])
def test_parsing_preserves_quoted_service_names(spark, services):
    lines = [
        '{},"{}",,,,,'.format(service_id, name.replace('"', '""'))
        for service_id, name in services
    ]
    df = delivery.parse_valid_rows(
        table(spark, "csv_lines", make_csv_lines("f", "services", *lines)), "services"
    )
    assert_rows_equal(
        df.select("service_id", "service_name"),
        [(service_id, name or None) for service_id, name in services],
    )


@few_examples
@given(
    st.lists(
        st.tuples(ids, *[st.text(alphabet=' ,"\\#aA/\n\ré🚀', max_size=4)] * 2),
        min_size=10,
        max_size=20,
    )
)
@example([(1, "a\r\nb", "x" * 500), (1, "", ""), (2, '""', "strategy")])
def test_plan_export_round_trips(spark, tmp_path_factory, rows):
    folder = tmp_path_factory.mktemp("export")
    assert_rows_equal(
        csv_files.export_plans(table(spark, "placement_plans", rows), str(folder)), rows
    )
    assert len(list(folder.glob("plans/plan=*"))) == len(
        {strategy for _, _, strategy in rows}
    )


def test_export_overwrites_previous_output(spark, tmp_path):
    for rows in ([(1, "a", "old")], [(2, "b", "new")]):
        assert_rows_equal(
            csv_files.export_plans(
                table(spark, "placement_plans", rows), str(tmp_path)
            ),
            rows,
        )
    (part_file,) = tmp_path.glob("plans/*/part-*")
    assert (part_file.parent.name, part_file.read_text()) == (
        "plan=new",
        "service_id,region,strategy\n2,b,new\n",
    )


def test_strict_read_accepts_date_only_timestamps_and_rejects_mismatched_header(
    spark, tmp_path
):
    (tmp_path / "good.csv").write_text(
        "region1,region2,latency_ms,timestamp\na,b,NaN,2025-03-09\n"
    )
    (tmp_path / "swapped.csv").write_text(
        "region2,region1,latency_ms,timestamp\na,b,1,2025-03-09\n"
    )
    (row,) = csv_files.read_csv(
        spark, str(tmp_path / "good.csv"), schemas.REGIONAL_LATENCY
    ).collect()
    assert (row.latency_ms, row.timestamp.isoformat()) == (None, "2025-03-09T00:00:00")
    with pytest.raises(Exception, match="CSV header does not conform"):
        csv_files.read_csv(
            spark, str(tmp_path / "swapped.csv"), schemas.REGIONAL_LATENCY
        ).collect()


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    line_counts = {
        "drop-1/services.csv": 3000,
        "drop-2/services.csv": 1,
        "traffic_patterns.csv/part-0.csv": 700,
    }
    for name, num_lines in line_counts.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(
            "".join(
                f"{line_no}\r\n" if line_no % 9 else "\n"
                for line_no in range(1, num_lines + 1)
            )
        )

    with with_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        lines_df = csv_files.read_lines(spark, str(tmp_path))

    expected = [
        (
            name,
            line_no,
            "services" if "services" in name else "traffic_patterns",
            str(line_no) if line_no % 9 else "",
        )
        for name, num_lines in line_counts.items()
        for line_no in range(1, num_lines + 1)
    ]
    assert_rows_equal(
        lines_df.withColumn("file_name", F.substring_index("file_name", "/", -2)),
        expected,
    )


def test_load_raises_when_folder_has_no_csv_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no CSV files"):
        jobs.load_csv_delivery(spark, str(tmp_path))


def test_load_reads_compressed_csv_and_warns_about_non_csv_files(
    spark, tmp_path, caplog
):
    lines = [
        text
        for *_, text in make_csv_lines(
            "", "traffic_patterns", "1,a,0,5,2025-04-07", "broken"
        )
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/traffic_patterns.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    (tmp_path / "in/services.xlsx").write_text("not a CSV file")

    with caplog.at_level(logging.WARNING):
        summary_df = jobs.load_csv_delivery(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )

    assert_rows_equal(
        summary_df.filter("row_count + rejected_lines > 0").select(
            summary_df.columns[:3]
        ),
        [("traffic_patterns", 1, 1)],
    )
    assert "1 delivered files are not CSV" in caplog.text
    assert "services.xlsx" in caplog.text


def test_strict_load_fails_on_swapped_headers(spark, tmp_path):
    numbered_lines = enumerate(
        ["region2,region1,latency_ms,timestamp", "a,b,1,"], start=1
    )
    lines = [
        ("f", line_no, "regional_latency", text) for line_no, text in numbered_lines
    ]
    with pytest.raises(ValueError, match="unexpected header"):
        delivery.load_delivery(
            table(spark, "csv_lines", lines), str(tmp_path), strict_headers=True
        )
    assert [path.name for path in tmp_path.iterdir()] == ["mismatched_headers.parquet"]


def test_report_parser_rejects_json_injection_and_reads_unquoted_nan_as_null(spark):
    # The first three JSON strings are deliberately malformed.
    cases = {
        "{},null] junk": (False, None),
        '{},{"seal":"0"}] junk': (False, None),
        "{},{}": (False, None),
        '{"seal": [1], "control_metrics": {"strategy": NaN}}': (True, None),
        '{"control_metrics": {"strategy": "NaN"}}': (True, "NaN"),
        json.dumps({"control_metrics": {"strategy": '"NaN"'}}): (True, '"NaN"'),
    }
    reports_df = report_files.parse_archive(
        table(spark, "experiment_reports", enumerate(cases))
    )
    actual_df = (
        report_files.flatten_reports(reports_df)
        .orderBy("report_id")
        .select("is_readable", "control_strategy")
    )
    assert_rows_equal(actual_df, cases.values(), ordered=True)


def test_exported_table_is_a_valid_delivery(spark, messy_dir, tmp_path):
    jobs.export_table_csv(spark, messy_dir, str(tmp_path), "traffic_patterns")
    assert_rows_equal(
        jobs.read_traffic_csv(spark, str(tmp_path)).drop(*delivery.LINE_KEY),
        Fleet(spark, messy_dir).traffic,
    )


def test_load_overwrites_tables_and_reports_mismatched_headers(
    spark, messy_dir, tmp_path, caplog
):
    jobs.load_csv_delivery(spark, messy_dir, str(tmp_path))
    lines = [
        ("odd.csv", 1, "regional_latency", "from,to,ms,when"),
        ("odd.csv", 2, "regional_latency", "a,b,1,"),
    ]

    with caplog.at_level(logging.WARNING):
        delivery.load_delivery(
            table(spark, "csv_lines", lines + make_csv_lines("fine.csv", "services")),
            str(tmp_path),
        )

    assert "1 files have an unexpected header" in caplog.text
    assert [
        row.file_name
        for row in read_table(spark, str(tmp_path), "mismatched_headers").collect()
    ] == ["odd.csv"]
    assert_rows_equal(
        spark.sql("SELECT * FROM regional_latency"), [("a", "b", 1.0, None)]
    )
    assert spark.sql("SELECT * FROM services").isEmpty()
    assert (
        spark.read.parquet(str(tmp_path / "services.parquet")).schema
        == schemas.SERVICES
    )


def test_multiline_json_report_round_trips(spark, tmp_path):
    (tmp_path / "old.json").write_text(
        json.dumps({"improvements": {"cost_reduction_pct": 6.25}}, indent=2)
    )
    report_df = report_files.read_report(spark, str(tmp_path / "old.json"))
    assert report_df.first().improvements.cost_reduction_pct == 6.25
    assert (
        report_files.write_report(report_df, str(tmp_path)).collect()
        == report_df.collect()
    )


def test_report_file_parsing_matches_archive_parsing(spark, tmp_path):
    (tmp_path / "nameless.json").write_text('{"control_metrics": {"strategy": NaN}}')
    assert (
        report_files.read_report(spark, str(tmp_path)).first().control_metrics.strategy
        is None
    )
    # This file is deliberately malformed.
    (tmp_path / "damaged.json").write_text("{} junk")
    with pytest.raises(Exception, match="damaged.json is not one complete JSON object"):
        report_files.read_report(spark, str(tmp_path)).collect()


def test_type_mismatch_nulls_only_the_affected_field(spark):
    report_json = json.dumps(
        {
            "control_metrics": {"total_cost": "high", "avg_latency_ms": 2},
            "improvements": [1],
        }
    )
    reports_df = report_files.parse_archive(
        table(spark, "experiment_reports", [(1, report_json)])
    )
    row = report_files.flatten_reports(reports_df).first()
    assert (row.is_readable, row.control_total_cost, row.control_avg_latency_ms) == (
        True,
        None,
        2.0,
    )


@pytest.mark.parametrize(
    ("job", "stored", "source"),
    [
        (jobs.upsert_service_catalog, merges.stored_catalog, "services"),
        (jobs.merge_placement_corrections, merges.stored_history, "service_placement"),
    ],
)
def test_merge_is_crash_safe_and_idempotent(
    spark, messy_dir, tmp_path, job, stored, source
):
    folder = str(tmp_path)
    initial_df = read_table(spark, messy_dir, source)
    stored(spark, folder).replace(initial_df)

    with stopping_before_publish(), pytest.raises(SimulatedCrash):
        job(spark, messy_dir, folder)
    assert_rows_equal(stored(spark, folder).read(), initial_df)

    expected = sql_rows(messy_dir, get_job_sql(job))
    assert_rows_equal(job(spark, messy_dir, folder), expected)
    job(spark, messy_dir, folder)
    assert_rows_equal(stored(spark, folder).read(), [row[:-1] for row in expected])


def test_statistics_count_each_file_exactly_once(spark, sample_dir, tmp_path):
    fleet = Fleet(spark, sample_dir)
    first_file = (
        fleet.delivery.filter("table_name = 'traffic_patterns'")
        .agg(F.min("file_name"))
        .first()[0]
    )
    TrafficStatistics(spark, str(tmp_path)).store_history(fleet.traffic)

    with stopping_before_publish(), pytest.raises(SimulatedCrash):
        TrafficStatistics(spark, str(tmp_path)).apply(fleet.delivery)
    for lines_df in (
        fleet.delivery.filter(F.col("file_name") == first_file),
        fleet.delivery,
        fleet.delivery,
    ):
        TrafficStatistics(spark, str(tmp_path)).apply(lines_df)

    expected = sql_rows(sample_dir, get_job_sql(jobs.incremental_traffic_features))
    assert_rows_equal(TrafficStatistics(spark, str(tmp_path)).read(), expected)


def test_stddev_is_numerically_stable_for_large_counts(spark, tmp_path):
    statistics = TrafficStatistics(spark, str(tmp_path))
    statistics.store_history(
        table(
            spark, "traffic_patterns", [(1, "a", 0, 10**12 + n, None) for n in (0, 1)]
        )
    )
    statistics.apply(
        table(
            spark,
            "csv_lines",
            make_csv_lines("f", "traffic_patterns", f"1,a,0,{10**12 + 2},"),
        )
    )
    assert_rows_equal(statistics.read(), [(1, "a", 3, 1, 1e12 + 1, 1.0, 10**12 + 2)])


def test_compaction_bounds_layer_count_without_rewriting_base_layer(spark, tmp_path):
    def open_table():
        return LayeredTable(
            spark,
            str(tmp_path),
            "id bigint, n bigint",
            lambda df: df.groupBy("id").agg(sum_expr),
        )

    sum_expr = F.sum("n").alias("n")
    open_table().replace(spark.range(50_000).withColumn("n", F.lit(1)))
    base_layer = open_table().version.folders["0"]
    for batch_id in [*range(9), 8]:
        open_table().add(spark.range(20).withColumn("n", F.lit(1)), batch_id)
        assert len(open_table().version.folders) <= 5

    assert open_table().version.folders["0"] == base_layer
    assert sum(count_rows_per_file(tmp_path).values()) == 50_000 + 9 * 20
    assert_rows_equal(open_table().read(spark.range(19, 21)), [(19, 10), (20, 1)])


def test_keyed_table_returns_latest_row_per_key_across_compacted_layers(
    spark, tmp_path
):
    batches = [
        create_small_df(spark, [(None, i), (i % 2, i)], "id int, turn int")
        for i in range(6)
    ]
    keyed_table = KeyedTable(spark, str(tmp_path), batches[0].schema, "id")
    for batch_df in batches:
        keyed_table.add(batch_df)
    assert_rows_equal(keyed_table.read(), [(None, 5), (0, 4), (1, 5)])


def test_lookups_return_matching_rows_with_pushdown_and_partition_pruning(
    spark, messy_dir, tmp_path
):
    for _ in range(2):
        jobs.store_lookup_tables(spark, messy_dir, str(tmp_path))
    lookups = LookupTables(spark, str(tmp_path))
    week = (date(2025, 3, 3), date(2025, 3, 9))
    cases = {
        "services WHERE service_id = 0": lookups.of_service("services", 0),
        "service_placement WHERE service_id = 1": lookups.of_service(
            "service_placement", 1
        ),
        "traffic_patterns WHERE service_id = 1 AND timestamp::DATE BETWEEN '2025-03-03' AND '2025-03-09'": (
            lookups.of_service("traffic_patterns", 1, *week)
        ),
        "regional_latency WHERE region1 = 'aldor-east-1' AND region2 = 'ALDOR-EAST-1'": (
            lookups.of_link("aldor-east-1", "ALDOR-EAST-1")
        ),
        "traffic_patterns": spark.table("traffic_patterns"),
    }
    for query, actual_df in cases.items():
        assert_rows_equal(actual_df, sql_rows(messy_dir, f"FROM {query}"))

    plan = physical_plan(lookups.of_service("traffic_patterns", 1, *week))
    assert "EqualTo(service_id,1)" in plan
    assert "PartitionFilters: [isnotnull(day" in plan
    for path in count_rows_per_file(tmp_path / "traffic_patterns.parquet"):
        keys = pq.ParquetFile(path).read()["service_id"].drop_null().to_pylist()
        assert keys == sorted(keys)
    in_place_df = jobs.store_lookup_tables(spark, str(tmp_path), str(tmp_path))
    assert_rows_equal(
        in_place_df, sql_rows(messy_dir, get_job_sql(jobs.store_lookup_tables))
    )


class TestPartitionedTable:
    SCHEMA = "day int, amount int"

    def open(self, spark, folder):
        return PartitionedTable(spark, str(folder), self.SCHEMA, F.col("day"))

    def upsert(self, spark, target, *rows, batch_id=None):
        updates_df = create_small_df(spark, rows, self.SCHEMA)
        target.merge(
            updates_df,
            lambda old, new: old.join(new, "day", "anti").unionByName(new),
            batch_id,
        )

    def test_merge_rewrites_only_affected_partitions(self, spark, tmp_path):
        target = self.open(spark, tmp_path)
        self.upsert(spark, target, (1, 10), (2, 20), (None, 30))
        unaffected_files = target.read({"1", "null"}).inputFiles()
        self.upsert(spark, target, (2, 21))
        assert sorted(target.read({"1", "null"}).inputFiles()) == sorted(
            unaffected_files
        )
        assert_rows_equal(
            self.open(spark, tmp_path).read(), [(1, 10), (2, 21), (None, 30)]
        )

    def test_merge_can_empty_a_partition(self, spark, tmp_path):
        target = self.open(spark, tmp_path)
        self.upsert(spark, target, (1, 10), (2, 20))
        target.merge(
            create_small_df(spark, [(1, 0)], self.SCHEMA), lambda old, new: old.limit(0)
        )
        assert_rows_equal(target.read(), [(2, 20)])

    def test_duplicate_batch_id_is_ignored(self, spark, tmp_path):
        self.upsert(spark, self.open(spark, tmp_path), (1, 10), batch_id=0)
        self.upsert(spark, self.open(spark, tmp_path), (1, 99), batch_id=0)
        assert_rows_equal(self.open(spark, tmp_path).read(), [(1, 10)])

    def test_merge_fails_on_concurrent_commit(self, spark, tmp_path):
        def merge_with_concurrent_commit(existing_df, updates_df):
            self.upsert(spark, self.open(spark, tmp_path), (1, 10))
            return updates_df

        with pytest.raises(FileExistsError):
            self.open(spark, tmp_path).merge(
                create_small_df(spark, [(1, 99)], self.SCHEMA),
                merge_with_concurrent_commit,
            )
        assert_rows_equal(self.open(spark, tmp_path).read(), [(1, 10)])

    def test_writer_removes_only_its_own_superseded_versions(self, spark, tmp_path):
        self.upsert(spark, self.open(spark, tmp_path), (1, 0))
        target = self.open(spark, tmp_path)
        for amount in range(1, 4):
            self.upsert(spark, target, (1, amount))
        assert sorted(path.name[:2] for path in tmp_path.glob("v*-*")) == [
            "v1",
            "v3",
            "v4",
        ]
        assert [
            path.rpartition("/")[2][:2] for path in target.superseded_folders()
        ] == ["v1", "v3"]

    def test_merge_rejects_writes_to_unread_partitions(self, spark, tmp_path):
        target = self.open(spark, tmp_path)
        self.upsert(spark, target, (1, 10), (2, 20))
        with pytest.raises(ValueError, match="had not read"):
            target.merge(
                create_small_df(spark, [(1, 0)], self.SCHEMA),
                lambda old, new: new.withColumn("day", F.lit(2)),
            )
        assert_rows_equal(target.read(), [(1, 10), (2, 20)])

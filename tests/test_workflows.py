"""Tests for workflow outputs, resuming the end-to-end pipeline and the CLI."""

from itertools import groupby, product

import pyarrow.parquet as pq
import pytest

from fleetplace import cli
from fleetplace.definitions import get_job_sql
from fleetplace.experiments.ab_test import Experiment
from fleetplace.experiments.jobs import comparison_table
from fleetplace.ml.jobs import model_driven_plan
from fleetplace.ml.models import TreeSettings
from fleetplace.ml.store import LATENCY, STRATEGY, ModelStore
from fleetplace.ml.training import LatencyTraining, StrategyTraining
from fleetplace.operators.jobs import region_latency_stats
from fleetplace.plans.jobs import baseline_plan
from fleetplace.sources.csv_files import read_plans
from fleetplace.sources.report_files import flatten_reports, read_report, report_path
from fleetplace.sources.tables import read_table
from fleetplace.workflows import jobs
from fleetplace.workflows.stages import StagedRun
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    collect_rows,
    sql_rows,
    stopping_before_publish,
    count_rows_per_file,
    write_fleet,
    write_rows,
)

DEMAND_SELECT = "service_id, region, avg(requests)"
OUTBOUND_LATENCY_SELECT = "region1, avg(latency_ms) FILTER (NOT isnan(latency_ms))"


def test_explore_fleet_writes_all_reports_in_sorted_order(spark, sample_dir, tmp_path):
    jobs.explore_fleet(spark, sample_dir, str(tmp_path))
    reports = sorted(tmp_path.glob("*.parquet"))
    assert len(reports) == 8
    for report in reports:
        stored_rows = [
            row
            for part in sorted(report.glob("part-*"))
            for row in collect_rows(pq.read_table(part))
        ]
        assert_rows_equal(
            stored_rows,
            sql_rows(sample_dir, get_job_sql(cli.discover_jobs()[report.stem])),
            ordered=True,
        )


def test_dashboard_writes_latency_stats_and_comparison_tables(
    spark, messy_dir, tmp_path
):
    jobs.refresh_dashboard(spark, messy_dir, str(tmp_path))
    expected_stats = sql_rows(messy_dir, get_job_sql(region_latency_stats))
    assert_rows_equal(
        read_table(spark, str(tmp_path), "region_latency_stats"), expected_stats
    )
    latest_report_sql = f"FROM ({get_job_sql(comparison_table)}) QUALIFY report_id = max(report_id) OVER ()"
    assert_rows_equal(
        read_table(spark, str(tmp_path), "comparison_table"),
        sql_rows(messy_dir, latest_report_sql),
    )


@pytest.fixture
def raw_delivery(sample_dir, tmp_path):
    """Write the sample CSV files and the `cloud_regions` table to a directory and return its path."""
    raw_dir = tmp_path / "raw"
    write_rows(
        raw_dir / "cloud_regions.parquet",
        "cloud_regions",
        sql_rows(sample_dir, "FROM cloud_regions"),
    )
    lines = sql_rows(
        sample_dir,
        "SELECT file_name, line_text FROM csv_lines ORDER BY file_name, line_no",
    )
    for name, rows in groupby(lines, key=lambda line: line[0]):
        (raw_dir / name).parent.mkdir(exist_ok=True)
        (raw_dir / name).write_text(
            "".join(f"{text}\n" for _, text in rows), encoding="utf-8"
        )
    return str(raw_dir)


def test_resumed_run_matches_uninterrupted_run(
    spark, sample_dir, raw_delivery, tmp_path, monkeypatch
):
    uninterrupted = StagedRun(
        spark, sample_dir, str(tmp_path / "unbroken"), TreeSettings(trees=3)
    )
    resumed = StagedRun(
        spark, raw_delivery, str(tmp_path / "resumed"), TreeSettings(trees=3)
    )
    expected = sql_rows(sample_dir, get_job_sql(jobs.run_all_stages))
    assert_rows_equal(uninterrupted.run(), expected)

    with stopping_before_publish(allowed=1), pytest.raises(SimulatedCrash):
        resumed.run()
    # Corrupt the incomplete stage's output. Resuming must replace it without rerunning the completed stage.
    (partial_output,) = tmp_path.glob("resumed/train/latency-*/importance.csv")
    (partial_output / "part-stale.csv").write_text("feature,importance\nstale,1\n")
    monkeypatch.setattr(
        StagedRun, "load", lambda run: pytest.fail("The load stage ran twice.")
    )
    assert_rows_equal(resumed.run(), expected)

    def read_outputs(run):
        yield read_plans(spark, run.folder("compare"))
        yield flatten_reports(read_report(spark, report_path(run.folder("compare"))))
        yield from map(
            ModelStore(spark, run.folder("train")).importances, (LATENCY, STRATEGY)
        )

    for actual_df, expected_df in zip(
        read_outputs(resumed), read_outputs(uninterrupted), strict=True
    ):
        assert_rows_equal(actual_df, expected_df)


def test_compare_stage_rereads_traffic_only_on_resume(spark, tmp_path, monkeypatch):
    counts = [
        (1, "a", 1),
        (1, "a", 1),
        (1, "a", 5),
        (1, "a", None),
        (1, "", -4),
        (2, "a", None),
        (None, "a", 3),
    ]
    traffic = [
        (service_id, region, None, requests, None)
        for service_id, region, requests in [*counts, (3, None, 3)]
    ]
    write_fleet(tmp_path / "load", traffic_patterns=traffic)
    write_rows(tmp_path / "load/catalog.parquet", "services", [])
    demands = []
    run = StagedRun(spark, write_fleet(tmp_path / "in"), str(tmp_path))
    monkeypatch.setattr(
        Experiment,
        "run",
        lambda experiment, folder: demands.append(collect_rows(experiment.demand)),
    )
    for training_cls in (LatencyTraining, StrategyTraining):
        monkeypatch.setattr(training_cls, "run", lambda training, store: None)

    run.compare()
    run.train()
    write_rows(tmp_path / "load/traffic_patterns.parquet", "traffic_patterns", [])
    run.compare()

    resumed_demand, uninterrupted_demand = demands
    assert_rows_equal(resumed_demand, [(1, "a", 7 / 3), (1, "", -4.0)])
    assert_rows_equal(uninterrupted_demand, resumed_demand, tolerance=0)


@pytest.fixture
def stages_run(monkeypatch):
    """Stub out the stages and record each call's stage name and the last character of its input directory."""
    calls = []
    for stage in ("load", "train", "compare"):
        monkeypatch.setattr(
            StagedRun,
            stage,
            lambda run, stage=stage: calls.append(f"{stage} {run.input_dir[-1]}"),
        )
    monkeypatch.setattr(StagedRun, "output_counts", lambda run: None)
    return calls


def test_stages_rerun_after_different_input_writes_to_same_output(
    spark, tmp_path, stages_run
):
    run_a, run_b = (
        StagedRun(spark, write_fleet(tmp_path / name), str(tmp_path / "out"))
        for name in "ab"
    )
    run_a.run()
    run_a.run()
    with stopping_before_publish(), pytest.raises(SimulatedCrash):
        run_b.run()
    run_a.run()

    assert stages_run == [
        "load a",
        "train a",
        "compare a",
        "load b",
        "load a",
        "train a",
        "compare a",
    ]


def test_stages_rerun_when_input_files_or_settings_change(spark, tmp_path, stages_run):
    write_rows(tmp_path / "a/cloud_regions.parquet", "cloud_regions", [])
    for name, num_trees in (
        ("services.csv", 3),
        ("traffic_patterns.csv", 3),
        (None, 3),
        (None, 4),
    ):
        if name:
            (tmp_path / "a" / name).write_text("header\n")
        StagedRun(
            spark,
            str(tmp_path / "a"),
            str(tmp_path / "out"),
            TreeSettings(trees=num_trees),
        ).run()

    assert stages_run == ["load a", "train a", "compare a"] * 2 + [
        "train a",
        "compare a",
    ]


@pytest.mark.usefixtures("few_trees")
def test_ab_test_compares_model_plan_with_control(spark, messy_dir, tmp_path):
    rows = jobs.model_plan_ab_test(spark, messy_dir, str(tmp_path)).collect()

    chosen_df = (
        model_driven_plan(spark, messy_dir)
        .filter("is_chosen")
        .select("service_id", "region")
    )
    assert_rows_equal(
        [
            (row[0], region)
            for row in rows
            if not row.is_fallback
            for region in row.model_regions
        ],
        chosen_df,
    )
    assert {len(row.model_regions) for row in rows if row.is_fallback} == {3}
    baseline_df = baseline_plan(spark, messy_dir).select("service_id", "regions")
    assert_rows_equal([(row[0], row.control_regions) for row in rows], baseline_df)
    arms = ("control", "model")
    plan_rows = [
        (row[0], region, arm)
        for row in rows
        for arm in arms
        for region in row[f"{arm}_regions"]
    ]
    assert_rows_equal(read_plans(spark, str(tmp_path)), plan_rows)

    demand = {
        row[:2]: row[2]
        for row in sql_rows(
            messy_dir, f"SELECT {DEMAND_SELECT} FROM traffic_patterns GROUP BY ALL"
        )
    }
    latency = dict(
        sql_rows(
            messy_dir,
            f"SELECT {OUTBOUND_LATENCY_SELECT} FROM regional_latency GROUP BY ALL",
        )
    )
    prices = dict(
        sql_rows(
            messy_dir, "SELECT region, coalesce(cost_per_request, 0) FROM cloud_regions"
        )
    )
    for row, arm in product(rows, arms):
        region_demand = {
            region: demand.get((row[0], region)) or 0
            for region in row[f"{arm}_regions"]
        }
        weights = {
            region: requests
            for region, requests in region_demand.items()
            if requests > 0 and latency.get(region)
        }
        mean = (
            sum(w * latency[region] for region, w in weights.items())
            / sum(weights.values())
            if weights
            else None
        )
        cost = sum(
            requests * prices[region] for region, requests in region_demand.items()
        )
        assert (row[f"{arm}_latency_ms"], row[f"{arm}_cost"]) == pytest.approx(
            (mean, cost)
        )

    report = read_report(spark, report_path(str(tmp_path))).first()
    assert {row[-6:] for row in rows} == {
        (*report.improvements, *report.statistical_significance)
    }
    costs = [sum(row[f"{arm}_cost"] for row in rows) for arm in arms]
    assert rows[0].cost_reduction_pct == pytest.approx(100 * (1 - costs[1] / costs[0]))


def test_cli_passes_typed_options(spark, messy_dir, tmp_path):
    cli.main(
        [
            "projected_region_cost",
            messy_dir,
            "--start",
            "2030-01-01",
            "--days",
            "1",
            "--save-to",
            str(tmp_path),
        ]
    )
    stored_df = read_table(spark, str(tmp_path), "projected_region_cost")
    assert {row.day.isoformat() for row in stored_df.collect()} == {"2030-01-01"}


@pytest.mark.usefixtures("spark")
def test_cli_prints_result(messy_dir, capsys):
    cli.main(["latency_pivot", messy_dir, "--destinations", "aldor-east-1", "nowhere"])
    assert "aldor_east_1|nowhere|" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_cli_defaults_work_for_any_fleet(tmp_path, capsys):
    probes = [("mars-1", "moon-2", 7.0, None)]
    regions = [("mars-1", None, 0.5, 1.0)]
    services = [(1, "rover", 1, 1.0, True, 5, 0)]
    input_dir = write_fleet(
        tmp_path, regional_latency=probes, cloud_regions=regions, services=services
    )
    cli.main(["latency_pivot", input_dir])
    assert "|region1|moon_2|" in capsys.readouterr().out
    cli.main(["explore_fleet", input_dir])
    assert "pair_latency_summary" in capsys.readouterr().out
    cli.main(["project_demand", input_dir, "--save-to", str(tmp_path / "out")])
    assert sum(count_rows_per_file(tmp_path / "out").values()) == 90 * 24


def test_cli_lists_every_job():
    usage = cli.build_parser().format_help()
    assert all(name in usage for name in cli.discover_jobs())

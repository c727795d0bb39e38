"""Tests for experiment statistics against known values and NumPy reference implementations."""

import json
import math
from collections import defaultdict
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetplace.definitions import expand, get_job_sql
from fleetplace.experiments import jobs
from fleetplace.experiments.bootstrap import bootstrap_mean_gain
from fleetplace.experiments.significance import two_sample_ttest
from fleetplace.functions.student import two_sided_p_value
from fleetplace.plans.jobs import plan_improvements, plan_metrics, recommend_plan
from fleetplace.runtime import create_small_df
from fleetplace.schemas import TABLES
from fleetplace.sources.csv_files import read_plans
from fleetplace.sources.jobs import read_experiment_reports
from tests.support import assert_rows_equal, collect_rows, sql_rows, write_fleet

LATENCIES_CTE = expand("WITH\n-- include experiments/service_latencies_cte\n")


def student_t_p_value(t, dof):
    """Compute the two-sided p-value by numerically integrating Student's t density over the angle atan(t / sqrt(dof))."""
    nodes, weights = np.polynomial.legendre.leggauss(20)
    edges = np.linspace(math.atan(abs(t) / math.sqrt(dof)), math.pi / 2, 801)
    half_width = (edges[1] - edges[0]) / 2
    area = (
        half_width
        * (
            np.cos(edges[:-1, None] + half_width * (nodes + 1)) ** (dof - 1) @ weights
        ).sum()
    )
    p = (
        2
        * area
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )
    return float(p) if p >= 1e-300 else 0.0


def pooled_ttest(first, second):
    """Return the t-statistic, degrees of freedom and p-value, or None for each if the test is undefined."""
    if min(len(first), len(second)) < 2 or len(set(first)) == len(set(second)) == 1:
        return None, None, None
    dof = len(first) + len(second) - 2
    variance = (np.var(first) * len(first) + np.var(second) * len(second)) / dof
    t = float(
        (np.mean(first) - np.mean(second))
        / math.sqrt(variance / len(first) + variance / len(second))
    )
    return t, dof, student_t_p_value(t, dof)


def ttest_row(control, treatment):
    t, dof, p = pooled_ttest(control, treatment)
    means = [fmean(arm) if arm else None for arm in (control, treatment)]
    return len(control), len(treatment), *means, t, dof, p, p is not None and p < 0.05


def group_by_key(rows):
    """Group the last column's values into lists, keyed by the preceding columns."""
    groups = defaultdict(list)
    for *key, value in rows:
        groups[tuple(key)].append(value)
    return groups


@pytest.mark.parametrize(
    ("t", "freedom", "expected"),
    [
        (0.0, 5, 1.0),
        (1.0, 1, 0.5),
        (-math.sqrt(2), 2, 1 - math.sqrt(0.5)),
        (6.493542664285135, 1998, 1.0549336552475258e-10),
        (6.5, 1998, student_t_p_value(6.5, 1998)),
        (30.0, 1998, student_t_p_value(30.0, 1998)),
        (0.001, 10**12, math.erfc(0.001 / math.sqrt(2))),
        (3.0, 10**10, math.erfc(3 / math.sqrt(2))),
        (math.inf, 3, 0.0),
    ],
)
def test_two_sided_p_value(spark, t, freedom, expected):
    (actual,) = (
        spark.range(1).select(two_sided_p_value(F.lit(t), F.lit(freedom))).first()
    )
    assert actual == pytest.approx(expected, rel=1e-6, abs=0)


def test_two_sample_ttest_with_valid_and_degenerate_samples(spark):
    arms = {
        "control": [1, 2, 3, 4, 5],
        "doubled": [2, 4, 6, 8, 10],
        "single": [7],
        "unknown": [None],
    }
    df = create_small_df(
        spark,
        [(arm, x) for arm, values in arms.items() for x in values],
        "arm string, x double",
    )
    expected = [
        ("doubled", 5, 5, 3.0, 6.0, -1.897367, 8, 0.094350, False),
        ("single", 5, 1, 3.0, 7.0, None, None, None, False),
        ("unknown", 5, 0, 3.0, None, None, None, None, False),
    ]
    assert_rows_equal(
        two_sample_ttest(df, "arm", "x", "control"), expected, tolerance=1e-6
    )
    no_control_df = two_sample_ttest(
        df.filter("arm = 'doubled'"), "arm", "x", "control"
    )
    assert_rows_equal(
        no_control_df, [("doubled", 0, 5, None, 6.0, None, None, None, False)]
    )
    zero_variance_df = two_sample_ttest(
        df.withColumn("x", F.length("arm") / 10), "arm", "x", "control"
    )
    assert zero_variance_df.filter(
        "t_statistic IS NOT NULL OR is_significant"
    ).isEmpty()


def test_plan_latency_ttest(spark, fleet_dir):
    arms = group_by_key(
        sql_rows(
            fleet_dir, LATENCIES_CTE + "SELECT strategy, latency_ms FROM latencies"
        )
    )
    treatments = sql_rows(
        fleet_dir,
        "SELECT DISTINCT strategy FROM placement_plans WHERE strategy <> 'incumbent'",
    )
    expected = [
        (*plan, *ttest_row(arms["incumbent",], arms[plan])) for plan in treatments
    ]
    assert_rows_equal(
        jobs.plan_latency_ttest(spark, fleet_dir), expected, tolerance=1e-7
    )


def test_link_congestion_ttest(spark, messy_dir):
    probes_cte = expand(
        "WITH\n-- include operators/calendar_cte\n,\n-- include operators/banded_probes_cte\n"
    )
    daypart_query = """
        SELECT region1, region2, daypart, latency_ms
        FROM probes JOIN (SELECT DISTINCT hour, daypart FROM calendar) ON hour = hour(timestamp)
    """
    arms = group_by_key(sql_rows(messy_dir, probes_cte + daypart_query))
    expected = [
        (*key, *ttest_row(arms.get((*key[:2], "night"), []), values))
        for key, values in arms.items()
        if key[2] != "night"
    ]
    assert_rows_equal(
        jobs.link_congestion_ttest(spark, messy_dir), expected, tolerance=1e-7
    )
    assert any(row[-2] is not None for row in expected)


def test_paired_plan_test(spark, fleet_dir):
    query = "SELECT strategy, latency_critical IS TRUE, gain_ms FROM gains LEFT JOIN services USING (service_id)"
    expected = []
    for key, values in group_by_key(sql_rows(fleet_dir, LATENCIES_CTE + query)).items():
        gains, ttest = np.array(values), (None, None)
        if len(set(values)) > 1:
            t = float(gains.mean() / (gains.std(ddof=1) / math.sqrt(gains.size)))
            ttest = t, student_t_p_value(t, gains.size - 1)
        expected.append(
            (
                *key,
                gains.size,
                int((gains > 0).sum()),
                int((gains < 0).sum()),
                float(gains.mean()),
                *ttest,
            )
        )
    assert_rows_equal(jobs.paired_plan_test(spark, fleet_dir), expected, tolerance=1e-6)


def test_ttest_from_summary(spark, fleet_dir):
    reports_query = get_job_sql(read_experiment_reports)
    means_query = f"SELECT report_id, control_avg_latency_ms, treatment_avg_latency_ms FROM ({reports_query})"
    expected = []
    for report_id, control, treatment in sql_rows(fleet_dir, means_query):
        if None not in (control, treatment):
            std_error = 0.15 * math.hypot(control, treatment) / math.sqrt(1000)
            t = (control - treatment) / std_error if std_error else None
            p = None if t is None else student_t_p_value(t, 1998)
            expected.append(
                (report_id, control, treatment, t, 1998, p, p is not None and p < 0.05)
            )
    assert_rows_equal(jobs.ttest_from_summary(spark, fleet_dir), expected)


@pytest.mark.usefixtures("many_partitions")
def test_latency_shift_tests(spark, fleet_dir):
    query = "SELECT service_id, region, timestamp::DATE, avg_latency_ms FROM service_placement"
    readings = [
        row
        for row in sql_rows(fleet_dir, query)
        if None not in row and math.isfinite(row[3])
    ]
    recent_start = max(day for _, _, day, _ in readings) - timedelta(days=6)
    periods = group_by_key(
        (service, region, day >= recent_start, ms)
        for service, region, day, ms in readings
    )
    results = []
    for deployment in {key[:2] for key in periods}:
        earlier = periods[*deployment, False]
        recent = periods[*deployment, True]
        t, _, p = pooled_ttest(recent, earlier)
        if t is not None:
            results.append(
                (
                    *deployment,
                    len(earlier),
                    len(recent),
                    fmean(earlier),
                    fmean(recent),
                    t,
                    p,
                )
            )
    results.sort(key=lambda row: row[-1])
    scaled_p_values = [
        row[-1] * len(results) / rank for rank, row in enumerate(results, start=1)
    ]
    expected = [
        (*row, min(scaled_p_values[i:]), min(scaled_p_values[i:]) < 0.05)
        for i, row in enumerate(results)
    ]
    assert_rows_equal(
        jobs.latency_shift_tests(spark, fleet_dir), expected, tolerance=1e-7
    )


def reference_bootstrap_interval(gains):
    means = [
        np.random.default_rng(seed).choice(gains, len(gains)).mean()
        for seed in range(3000)
    ]
    return np.quantile(means, [0.025, 0.975])


def test_bootstrap_plan_intervals(spark, fleet_dir):
    gains = group_by_key(
        sql_rows(fleet_dir, LATENCIES_CTE + "SELECT strategy, gain_ms FROM gains")
    )
    actual = jobs.bootstrap_plan_intervals(spark, fleet_dir).collect()

    expected = [(*plan, len(values), fmean(values)) for plan, values in gains.items()]
    assert_rows_equal([row[:3] for row in actual], expected, tolerance=1e-6)
    for row in actual:
        values = gains[row.strategy,]
        assert min(values) <= row.ci_low_ms <= row.ci_high_ms <= max(values)
        if len(values) >= 100:
            low, high = reference_bootstrap_interval(values)
            assert row[3:] == pytest.approx((low, high), abs=(high - low) / 8)
    assert_rows_equal(jobs.bootstrap_plan_intervals(spark, fleet_dir), actual)


def test_grouped_bootstrap_approximates_per_service_bootstrap(spark):
    values = np.random.default_rng(5).lognormal(size=30_000)
    rows = [("plan", service, gain) for service, gain in enumerate(values.tolist())]
    actual = bootstrap_mean_gain(
        create_small_df(
            spark, rows, "strategy string, service_id bigint, gain_ms double"
        )
    ).first()
    low, high = reference_bootstrap_interval(values)
    assert actual[3:] == pytest.approx((low, high), abs=(high - low) / 8)


def test_ab_test_report_matches_metrics_recomputed_from_saved_plans(
    spark, fleet_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    jobs.placement_ab_test(spark, fleet_dir, output_dir, seed=1)
    summary = jobs.placement_ab_test(spark, fleet_dir, output_dir).collect()

    saved_df = read_plans(spark, output_dir)
    assert_rows_equal(
        saved_df.filter("strategy = 'treatment'"),
        recommend_plan(spark, fleet_dir).select(*saved_df.columns),
    )
    tables = {name: sql_rows(fleet_dir, f"FROM {name}") for name in TABLES}
    tables["placement_plans"] = collect_rows(
        saved_df.replace("control", "incumbent", "strategy")
    )
    rescored_dir = write_fleet(tmp_path / "rescored", **tables)
    control, treatment = sorted(sql_rows(rescored_dir, get_job_sql(plan_metrics)))
    (improvements,) = sql_rows(rescored_dir, get_job_sql(plan_improvements))
    arms = group_by_key(
        sql_rows(
            rescored_dir, LATENCIES_CTE + "SELECT strategy, latency_ms FROM latencies"
        )
    )
    t, _, p = pooled_ttest(arms["incumbent",], arms["treatment",])
    assert_rows_equal(
        summary,
        [(*control[1:], *treatment[1:], *improvements[1:], t, p, p < 0.05)],
        tolerance=1e-7,
    )

    (report_file,) = (tmp_path / "out" / "report.json").glob("part-*")
    report = json.loads(report_file.read_text())
    assert list(report) == [
        "control_metrics",
        "treatment_metrics",
        "improvements",
        "statistical_significance",
    ]
    report_values = [
        value
        for section in report.values()
        for name, value in section.items()
        if name != "strategy"
    ]
    assert_rows_equal(summary, [report_values])


def test_ab_test_handles_empty_fleet(spark, empty_dir):
    empty_arm = (0, 0.0, 0.0, 0.0, None, 0.0)
    assert_rows_equal(
        jobs.placement_ab_test(spark, empty_dir),
        [(*empty_arm, *empty_arm, None, None, 0.0, None, None, False)],
    )

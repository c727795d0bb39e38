"""Test that every job with a SQL definition matches its output and uses no cross joins or Python UDFs."""

import re
from datetime import date
from functools import partial

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from fleetplace.cli import discover_jobs
from fleetplace.definitions import get_job_sql
from fleetplace.runtime import run_concurrently
from tests.support import assert_rows_equal, physical_plan, run_sql

# The end-to-end job trains models, which requires real data; the workflow tests check it against its SQL definition.
JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if get_job_sql(job) and name != "run_all_stages"
}
# Job options assumed by the corresponding SQL definitions.
JOB_OPTIONS = {
    "latency_pivot": {
        "destinations": re.findall(
            "region2 = '(.*?)'", get_job_sql(JOBS["latency_pivot"])
        )
    },
    "project_demand": {"start": date(2025, 4, 11), "days": 2},
    "projected_region_cost": {"start": date(2025, 4, 7)},
    "standardize_features": {"train_before": date(2025, 3, 31)},
}
SORTED_REPORTS = {
    "class_distribution",
    "critical_services",
    "high_latency_pairs",
    "latency_pivot",
    "lowest_latency_regions",
    "memory_distribution",
    "pair_latency_summary",
    "peak_hours",
    "placement_summary",
    "region_latency_stats",
    "top_services",
    "traffic_by_region",
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(spark, name, sample_dir, messy_dir, empty_dir):
    # Check the datasets concurrently, each in a separate session because jobs may register views.
    checks = (
        partial(check, spark.newSession(), name, folder)
        for folder in (sample_dir, messy_dir, empty_dir)
    )
    run_concurrently(spark, *checks)


def check(spark, name, data_dir):
    try:
        expected = run_sql(data_dir, get_job_sql(JOBS[name]))

        actual_df = JOBS[name](spark, data_dir, **JOB_OPTIONS.get(name, {}))

        expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
        assert actual_df.schema.simpleString() == expected_schema.simpleString()
        assert_rows_equal(actual_df, expected, ordered=name in SORTED_REPORTS)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(actual_df)
        )
    except Exception as exc:
        exc.add_note(f"on the fleet in {data_dir}")
        raise

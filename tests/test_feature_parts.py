"""Tests that features for multiple subsets of the history are computed in a single scan of the traffic table."""

from pyspark.sql import functions as F

from fleetplace import runtime
from fleetplace.ml import jobs
from fleetplace.ml.datasets import LatencyFeatures
from fleetplace.sources.tables import Fleet
from tests.support import assert_rows_equal, at, write_fleet


def test_subset_features_match_features_of_filtered_input(spark, messy_dir):
    fleet = Fleet(spark, messy_dir)
    predicates = [F.dayofmonth("timestamp") % 3 == 0, F.hour("timestamp") < 9]
    subset_features = LatencyFeatures.within(
        fleet.services, fleet.traffic, fleet.latency, predicates
    )
    for predicate, actual in zip(predicates, subset_features, strict=True):
        expected = LatencyFeatures.of(
            fleet.services,
            fleet.traffic.filter(predicate),
            fleet.latency.filter(predicate),
        )
        assert_rows_equal(actual.traffic_stats, expected.traffic_stats)
        assert_rows_equal(actual.outbound, expected.outbound)


def test_backtest_scans_traffic_once(spark, tmp_path, monkeypatch):
    data_dir = write_fleet(
        tmp_path, service_placement=[(1, "a", at("2025-03-03"), 1, 5.0, 0.0)]
    )
    traffic_reads = []
    original_write = runtime._write_and_reopen

    def spy_write(df, *args):
        traffic_reads.append(
            any("traffic_patterns" in path for path in df.inputFiles())
        )
        return original_write(df, *args)

    monkeypatch.setattr(runtime, "_write_and_reopen", spy_write)
    jobs.backtest_latency_model(spark, data_dir, cutoffs=3)
    assert sum(traffic_reads) == 1

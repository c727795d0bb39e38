"""Shared fixtures for the Spark session and sample data."""

import os
from pathlib import Path

import pytest

from fleetplace.ml.fleet_models import FleetModels
from fleetplace.ml.models import TreeSettings
from fleetplace.session import build_session
from tests import messy_fleet
from tests.support import with_settings, write_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Share the codegen cache across sessions, since compilation dominates runtime on small tables.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "3000",
        # DST starts on 2025-03-09 in this zone, which exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions, as large ones would."""
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def large_tables(spark, many_partitions):
    """Disable automatic broadcast joins to simulate query plans for large tables."""
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def few_trees(monkeypatch):
    """Make jobs train small models, for tests that only cover the surrounding pipeline logic."""
    monkeypatch.setattr(FleetModels, "settings", TreeSettings(trees=3))


@pytest.fixture(scope="session")
def sample_dir():
    """Path to a fleet of 300 services with five weeks of history."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Path to a small fleet with many ties, gaps, duplicates and invalid values."""
    return write_fleet(
        tmp_path_factory.mktemp("messy"), **messy_fleet.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a fleet with empty tables."""
    return write_fleet(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "messy_dir"])
def fleet_dir(request):
    """Parametrize a test over the sample and messy fleets."""
    return request.getfixturevalue(request.param)

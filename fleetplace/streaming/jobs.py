"""Jobs that stream the tables in ``data_dir`` into a live table and return it once all available data is processed.

The table and its checkpoint are stored in ``output_dir``, so rerunning with the same directory resumes the job.
To run continuously, start the live table on ``feeds.read_parquet_stream`` with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetplace.runtime import resolve_output_folder
from fleetplace.sources.tables import Fleet
from fleetplace.streaming.alerts import LatencyAlerts
from fleetplace.streaming.feeds import replay_table
from fleetplace.streaming.live import LiveTable
from fleetplace.streaming.placement import CurrentPlacement, ErrorIncidents
from fleetplace.streaming.recommendations import Recommendations
from fleetplace.streaming.silences import (
    DEFAULT_SILENT_PERCENT,
    DEFAULT_TOLERATED_MINUTES,
    SilentLinks,
)
from fleetplace.streaming.traffic import InstanceLoad, RegionTraffic, TrafficIngest


def stream_traffic_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest traffic counts, quarantining invalid rows and deduplicating redelivered ones."""
    live_table = TrafficIngest(spark, resolve_output_folder(spark, output_dir))
    return _await_and_read(
        live_table,
        live_table.start(_replay_source(live_table, data_dir, "traffic_patterns")),
    )


def stream_region_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate hourly traffic and cost per region."""
    live_table = RegionTraffic(
        spark, resolve_output_folder(spark, output_dir), Fleet(spark, data_dir).regions
    )
    return _await_and_read(
        live_table,
        live_table.start(_replay_source(live_table, data_dir, "traffic_patterns")),
    )


def stream_instance_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the traffic and placement streams to track daily load per instance."""
    live_table = InstanceLoad(spark, resolve_output_folder(spark, output_dir))
    traffic_df = _replay_source(live_table, data_dir, "traffic_patterns")
    placement_df = _replay_source(live_table, data_dir, "service_placement")
    return _await_and_read(live_table, live_table.start(traffic_df, placement_df))


def stream_latency_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when a link's mean latency over a sliding window exceeds its expected band."""
    live_table = LatencyAlerts(
        spark, resolve_output_folder(spark, output_dir), Fleet(spark, data_dir).bands
    )
    return _await_and_read(
        live_table,
        live_table.start(_replay_source(live_table, data_dir, "regional_latency")),
    )


def stream_silent_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerated_minutes: float = DEFAULT_TOLERATED_MINUTES,
) -> DataFrame:
    """Alert when a link stops delivering probes, and close the alert when they resume."""
    live_table = SilentLinks(
        spark,
        resolve_output_folder(spark, output_dir),
        tolerated_minutes=tolerated_minutes,
    )
    return _await_and_read(
        live_table,
        live_table.start(_replay_source(live_table, data_dir, "regional_latency")),
    )


def stream_silent_regions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerated_minutes: float = DEFAULT_TOLERATED_MINUTES,
    min_percent: int = DEFAULT_SILENT_PERCENT,
) -> DataFrame:
    """Raise a single alert when most of a region's inbound or outbound links are silent at once, as in an outage."""
    live_table = SilentLinks(
        spark,
        resolve_output_folder(spark, output_dir),
        tolerated_minutes=tolerated_minutes,
    )
    _await_and_read(
        live_table,
        live_table.start(_replay_source(live_table, data_dir, "regional_latency")),
    )
    return live_table.silent_regions(min_percent)


def stream_current_placement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of each service's current placement."""
    live_table = CurrentPlacement(spark, resolve_output_folder(spark, output_dir))
    return _await_and_read(
        live_table,
        live_table.start(_replay_source(live_table, data_dir, "service_placement")),
    )


def stream_error_incidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerated_rate: float = 0.05,
) -> DataFrame:
    """Group each service's high error rates into incidents as placement records arrive."""
    live_table = ErrorIncidents(spark, resolve_output_folder(spark, output_dir))
    return _await_and_read(
        live_table,
        live_table.start(
            _replay_source(live_table, data_dir, "service_placement"), tolerated_rate
        ),
    )


def stream_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each service's recommended regions as traffic counts and latency probes arrive."""
    live_table = Recommendations(
        spark, resolve_output_folder(spark, output_dir), Fleet(spark, data_dir).services
    )
    traffic_df = _replay_source(live_table, data_dir, "traffic_patterns")
    latency_df = _replay_source(live_table, data_dir, "regional_latency")
    return _await_and_read(live_table, live_table.start(traffic_df, latency_df))


def _replay_source(
    live_table: LiveTable, data_dir: str, source_table: str
) -> DataFrame:
    return replay_table(
        live_table.spark, data_dir, source_table, f"{live_table.path}/landing"
    )


def _await_and_read(live_table: LiveTable, query: StreamingQuery) -> DataFrame:
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return live_table.read()

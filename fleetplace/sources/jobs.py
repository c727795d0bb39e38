"""Jobs that load, merge and export the tables in ``data_dir``.

Jobs write to ``output_dir``, which defaults to a temporary folder that is deleted when the application exits.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetplace import schemas
from fleetplace.runtime import resolve_output_folder
from fleetplace.sources import csv_files, delivery, merges, report_files, tables
from fleetplace.sources.lookups import LookupTables
from fleetplace.sources.tables import Fleet
from fleetplace.sources.traffic_statistics import TrafficStatistics

EXAMPLE_STATEMENT = """
    SELECT latency_critical, count(*) AS num_services, sum(requests) AS total_requests
    FROM services
    LEFT JOIN (SELECT service_id, sum(requests) AS requests FROM traffic_patterns GROUP BY service_id)
        USING (service_id)
    GROUP BY latency_critical
"""


def load_csv_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict_headers: bool = False,
) -> DataFrame:
    """Load a CSV delivery into the four base tables and report what was stored and rejected."""
    return delivery.load_delivery(
        Fleet(spark, data_dir).delivery,
        resolve_output_folder(spark, output_dir),
        strict_headers,
    )


def store_lookup_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four base tables optimized for lookups by service, link or date, and return a daily summary."""
    lookup_tables = LookupTables(spark, resolve_output_folder(spark, output_dir))
    lookup_tables.store(
        {name: tables.read_table(spark, data_dir, name) for name in schemas.BASE_TABLES}
    )
    return lookup_tables.daily_contents()


def read_traffic_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered traffic files into typed rows with their source file name and line number."""
    return delivery.parse_valid_rows(
        Fleet(spark, data_dir).delivery, "traffic_patterns"
    )


def quarantine_csv_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the delivered lines that fail schema validation, each with its rejection reason."""
    return delivery.quarantine(
        Fleet(spark, data_dir).delivery, resolve_output_folder(spark, output_dir)
    )


def upsert_service_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered services into the stored catalog, initializing it from ``services`` on the first run."""
    fleet = Fleet(spark, data_dir)
    catalog = merges.stored_catalog(spark, resolve_output_folder(spark, output_dir))
    if not catalog.exists:
        catalog.replace(fleet.services)
    return merges.upsert_catalog(catalog, fleet.delivery)


def merge_placement_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge delivered placement records into the stored history, which is initialized from ``service_placement``."""
    fleet = Fleet(spark, data_dir)
    history = merges.stored_history(spark, resolve_output_folder(spark, output_dir))
    if not history.exists:
        history.replace(fleet.placement)
    return merges.merge_corrections(history, fleet.delivery)


def incremental_traffic_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored traffic statistics with a delivery; the history is read on the first run only."""
    fleet = Fleet(spark, data_dir)
    statistics = TrafficStatistics(spark, resolve_output_folder(spark, output_dir))
    if not statistics.has_history:
        statistics.store_history(fleet.traffic)
    statistics.apply(fleet.delivery)
    return statistics.read()


def export_plans_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each proposed plan as CSV with a header, and return the rows read back from the export."""
    return csv_files.export_plans(
        Fleet(spark, data_dir).plans, resolve_output_folder(spark, output_dir)
    )


def export_table_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "service_placement",
) -> DataFrame:
    """Export a base table in the CSV delivery format, and return the rows read back from the export."""
    path = csv_files.write_csv(
        tables.read_table(spark, data_dir, table),
        resolve_output_folder(spark, output_dir),
        table,
    )
    return csv_files.read_csv(spark, path, schemas.BASE_TABLES[table])


def read_experiment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of JSON experiment reports into one flat, typed table."""
    return report_files.flatten_reports(
        report_files.parse_archive(Fleet(spark, data_dir).reports)
    )


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the four base tables."""
    return tables.table_row_counts(
        {name: tables.read_table(spark, data_dir, name) for name in schemas.BASE_TABLES}
    )


def query_tables(
    spark: SparkSession, data_dir: str, statement: str = EXAMPLE_STATEMENT
) -> DataFrame:
    """Run a Spark SQL statement over the four base tables. The default aggregates traffic by latency criticality."""
    tables.load_tables(spark, data_dir)
    return spark.sql(statement)

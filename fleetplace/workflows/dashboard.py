"""Metrics for the dashboard's overview, experiment and regional pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.experiments.report import comparison_table
from fleetplace.functions.numeric import as_column, all_not_null
from fleetplace.operators import reports
from fleetplace.operators.features import pair_latency_features
from fleetplace.runtime import materialize, union_all
from fleetplace.schemas import IMPROVEMENTS, LINK_KEY
from fleetplace.sources.report_files import (
    flatten_reports,
    is_json_object,
    parse_archive,
)


def build_dashboard_tables(
    services: DataFrame, latency: DataFrame, archive: DataFrame
) -> dict[str, DataFrame]:
    """Build the dashboard's summary tables, keyed by name."""
    report = materialize(get_latest_report(archive))
    return {
        "panels": panels(services, latency, report),
        "region_latency_stats": reports.region_latency_stats(latency),
        "comparison_table": comparison_table(report),
    }


def get_latest_report(archive: DataFrame) -> DataFrame:
    """Return the latest parseable report in the archive, or an empty DataFrame if there is none."""
    return parse_archive(
        archive.filter(is_json_object("report_json"))
        .orderBy(F.desc("report_id"))
        .limit(1)
    )


def panels(services: DataFrame, latency: DataFrame, report: DataFrame) -> DataFrame:
    """Return chart data in long format (``panel``, ``label``, ``value``), dropping null and NaN values."""
    metrics_df = flatten_reports(report).unpivot(
        [], [*IMPROVEMENTS.names, "p_value"], "figure", "amount"
    )
    panel_dfs = [
        _build_panel(
            "overview", services.groupBy().count(), F.lit("total_services"), "count"
        ),
        _build_panel(
            "memory",
            reports.value_counts(services, "memory_mb"),
            "memory_mb",
            "num_rows",
        ),
        _build_panel(
            "criticality",
            reports.value_counts(services, "latency_critical"),
            "latency_critical",
            "num_rows",
        ),
        _build_panel(
            "top_traffic",
            reports.top_services(services),
            "service_id",
            "traffic_volume_rps",
        ),
        _build_panel(
            "heatmap",
            pair_latency_features(latency),
            F.concat_ws(">", *LINK_KEY),
            "avg_latency",
        ),
        _build_panel("experiment", metrics_df, "figure", "amount"),
    ]
    return union_all(panel_dfs).filter(all_not_null("value") & ~F.isnan("value"))


def _build_panel(
    name: str, df: DataFrame, label_col: Column | str, value_col: str
) -> DataFrame:
    return df.select(
        F.lit(name).alias("panel"),
        as_column(label_col).cast("string").alias("label"),
        F.col(value_col).cast("double").alias("value"),
    )

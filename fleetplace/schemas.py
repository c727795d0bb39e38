"""Explicit schemas for all tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def nullable_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SERVICES = nullable_schema(
    service_id=LongType(),
    service_name=StringType(),
    memory_mb=LongType(),
    cpu_cores=DoubleType(),
    latency_critical=BooleanType(),
    traffic_volume_rps=LongType(),
    dependencies=LongType(),
)
REGIONAL_LATENCY = nullable_schema(
    region1=StringType(),
    region2=StringType(),
    latency_ms=DoubleType(),
    timestamp=TimestampNTZType(),
)
TRAFFIC_PATTERNS = nullable_schema(
    service_id=LongType(),
    region=StringType(),
    hour=LongType(),
    requests=LongType(),
    timestamp=TimestampNTZType(),
)
SERVICE_PLACEMENT = nullable_schema(
    service_id=LongType(),
    region=StringType(),
    timestamp=TimestampNTZType(),
    instances=LongType(),
    avg_latency_ms=DoubleType(),
    error_rate=DoubleType(),
)
PLACEMENT_PLANS = nullable_schema(
    service_id=LongType(), region=StringType(), strategy=StringType()
)
CLOUD_REGIONS = nullable_schema(
    region=StringType(),
    provider=StringType(),
    cost_per_request=DoubleType(),
    demand_factor=DoubleType(),
)
LATENCY_BANDS = nullable_schema(
    region1=StringType(), region2=StringType(), min_ms=DoubleType(), max_ms=DoubleType()
)
CSV_LINES = nullable_schema(
    file_name=StringType(),
    line_no=LongType(),
    table_name=StringType(),
    line_text=StringType(),
)
EXPERIMENT_REPORTS = nullable_schema(report_id=LongType(), report_json=StringType())
SERVICE_REQUIREMENTS = nullable_schema(
    service_id=LongType(),
    latency_budget_ms=DoubleType(),
    min_regions=LongType(),
    instances=LongType(),
)
CAPACITY_POOLS = nullable_schema(
    pool_id=LongType(),
    region=StringType(),
    cpu_cores=DoubleType(),
    memory_mb=LongType(),
)

# Tables that can be loaded from a CSV delivery.
BASE_TABLES = {
    "services": SERVICES,
    "regional_latency": REGIONAL_LATENCY,
    "traffic_patterns": TRAFFIC_PATTERNS,
    "service_placement": SERVICE_PLACEMENT,
}
TABLES = {
    **BASE_TABLES,
    "placement_plans": PLACEMENT_PLANS,
    "cloud_regions": CLOUD_REGIONS,
    "latency_bands": LATENCY_BANDS,
    "csv_lines": CSV_LINES,
    "experiment_reports": EXPERIMENT_REPORTS,
    "service_requirements": SERVICE_REQUIREMENTS,
    "capacity_pools": CAPACITY_POOLS,
}

# Schemas for a saved experiment report and its sections.
PLAN_METRICS = nullable_schema(
    strategy=StringType(),
    total_placement_pairs=LongType(),
    total_requests=DoubleType(),
    avg_latency_ms=DoubleType(),
    total_cost=DoubleType(),
    redundancy_score=DoubleType(),
    critical_services_latency_ms=DoubleType(),
)
IMPROVEMENTS = nullable_schema(
    latency_reduction_pct=DoubleType(),
    cost_reduction_pct=DoubleType(),
    critical_latency_reduction_pct=DoubleType(),
)
SIGNIFICANCE = nullable_schema(
    t_statistic=DoubleType(), p_value=DoubleType(), is_significant=BooleanType()
)
REPORT = nullable_schema(
    control_metrics=PLAN_METRICS,
    treatment_metrics=PLAN_METRICS,
    improvements=IMPROVEMENTS,
    statistical_significance=SIGNIFICANCE,
)

# A deployment is one service in one region.
DEPLOYMENT_KEY = ["service_id", "region"]
# A link is a directed pair of regions.
LINK_KEY = ["region1", "region2"]
# Placement rows with the same key are versions of the same record.
PLACEMENT_KEY = [*DEPLOYMENT_KEY, "timestamp"]

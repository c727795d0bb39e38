"""Data quality checks to run on the base tables before they are used by models and plans."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType

from fleetplace.functions.numeric import nan_to_null, total
from fleetplace.operators.regions import region_names
from fleetplace.runtime import union_all

_REGION_COLUMNS = ("region", "region1", "region2")


def audit(
    services: DataFrame,
    traffic: DataFrame,
    latency: DataFrame,
    placement: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Count the rows in each table that are incomplete, duplicated, invalid or violate referential integrity.

    Returns one row per table and applicable rule, including rules with no violations. Each table is
    scanned once for all of its rules.
    """
    known_regions = region_names(regions)
    traffic_rules = {"hour_mismatch": F.col("hour") != F.hour("timestamp")}
    placement_rules = {"rate_above_one": nan_to_null("error_rate") > 1}
    return union_all(
        [
            _audit_table("services", services, _common_rules(services, known_regions)),
            _audit_table(
                "traffic_patterns",
                traffic,
                _common_rules(traffic, known_regions) | traffic_rules,
                services,
            ),
            _audit_table(
                "regional_latency", latency, _common_rules(latency, known_regions)
            ),
            _audit_table(
                "service_placement",
                placement,
                _common_rules(placement, known_regions) | placement_rules,
                services,
            ),
        ]
    )


def _common_rules(df: DataFrame, known_regions: list[str]) -> dict[str, Column]:
    """Build validation rules from a table's schema. Each predicate is true for rows that violate the rule."""
    columns = [
        nan_to_null(f.name) if f.dataType == DoubleType() else F.col(f.name)
        for f in df.schema
    ]
    numeric_cols = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name != "service_id"
    ]
    rules = {
        "missing_value": _any(col.isNull() for col in columns),
        "negative_value": _any(F.col(name) < 0 for name in numeric_cols),
    }
    if region_cols := [F.col(name) for name in _REGION_COLUMNS if name in df.columns]:
        rules["unknown_region"] = _any(
            col.isNotNull() & ~col.isin(known_regions) for col in region_cols
        )
    return rules


def _audit_table(
    table_name: str,
    df: DataFrame,
    rules: Mapping[str, Column],
    catalog: DataFrame | None = None,
) -> DataFrame:
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    counts = {
        "total_rows": total("copies"),
        "repeated_row": total(F.col("copies") - 1),
        **{
            rule: total("copies", where=is_violation)
            for rule, is_violation in rules.items()
        },
    }
    agg_exprs = [count.alias(rule) for rule, count in counts.items()]
    if catalog is None:
        summary = distinct_rows.agg(*agg_exprs)
    else:
        is_unknown = F.col("service_id").isNotNull() & F.col("is_listed").isNull()
        summary = (
            distinct_rows.groupBy("service_id")
            .agg(*agg_exprs)
            .join(
                catalog.select("service_id", F.lit(True).alias("is_listed")),
                "service_id",
                "left",
            )
            .agg(
                *(total(rule).alias(rule) for rule in counts),
                total("total_rows", where=is_unknown).alias("unknown_service"),
            )
        )
    by_rule = summary.unpivot("total_rows", None, "rule", "violations")
    return by_rule.select(
        F.lit(table_name).alias("table_name"), "rule", "violations", "total_rows"
    )


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)

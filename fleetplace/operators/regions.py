"""Helpers for the table of available regions, the only table that is inherently small.

Jobs that evaluate every region for every service embed the regions as an array literal and explode it per row.
This avoids a join and a shuffle, and keeps each task's work proportional to its number of services.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetplace.functions.literals import typed_literal
from fleetplace.functions.numeric import is_finite

# All public clouds together offer a few hundred regions.
MAX_REGIONS = 2_000


def collect_regions(regions: DataFrame, max_regions: int = MAX_REGIONS) -> list[Row]:
    """Collect a table with one row per ``region``, sorted by name. Raise if it exceeds ``max_regions`` rows."""
    rows = regions.limit(max_regions + 1).collect()
    if len(rows) > max_regions:
        raise ValueError(
            f"Expected a list of regions, but the table has more than {max_regions} rows."
        )
    return sorted(rows, key=lambda row: row.region)


def region_names(regions: DataFrame) -> list[str]:
    """Return the region names in code point order."""
    return [row.region for row in collect_regions(regions.select("region"))]


def filter_priced_regions(regions: DataFrame) -> DataFrame:
    """Return the name and price of each region with a finite ``cost_per_request``."""
    return regions.filter(is_finite("cost_per_request")).select(
        "region", "cost_per_request"
    )


def cross_join_regions(
    df: DataFrame, regions: DataFrame, region_col: str = "region"
) -> DataFrame:
    """Cross join ``df`` with ``regions``, renaming the added ``region`` column to ``region_col``."""
    records = [region.asDict() for region in collect_regions(regions)]
    columns = [
        region_col if column == "region" else column for column in regions.columns
    ]
    return df.select(
        "*",
        F.inline(
            typed_literal(records, f"array<{regions.schema.simpleString()}>")
        ).alias(*columns),
    )

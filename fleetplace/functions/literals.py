"""Array and map literals."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Create a literal of the given type, even if empty. Avoids the per-element JVM calls of ``F.lit``."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def name_array(names: Iterable[str]) -> Column:
    """Create a string array literal from ``names``."""
    return typed_literal(list(names), "array<string>")

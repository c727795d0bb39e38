"""Date and time helpers for ``timestamp_ntz`` columns, and the weekly demand seasonality profile.

``date_trunc`` and ``timestamp_diff`` use the session time zone, which shifts results around daylight
saving transitions. These helpers are independent of the session time zone.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetplace.functions.numeric import as_column

SECONDS_PER_HOUR = 3600
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
_SATURDAY = 5


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: Column | str = "timestamp") -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def add_hours(start: Column | str, hours: Column | str) -> Column:
    """Add ``hours`` to a timestamp or date. Dates are interpreted as midnight."""
    return as_column(start).cast("timestamp_ntz") + as_column(hours) * F.expr(
        "INTERVAL 1 HOUR"
    )


def hour_start(timestamp: Column | str = "timestamp") -> Column:
    """Return the start of the hour as a grouping key. Like any time window, this drops rows with null timestamps."""
    return F.window(timestamp, "1 hour").start


def week_start(timestamp: Column | str = "timestamp") -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(day_of(timestamp), "week")


def epoch_seconds(timestamp: Column | str = "timestamp") -> Column:
    """Return whole wall-clock seconds since 1970-01-01 00:00:00."""
    return (as_column(timestamp) - timestamp_ntz_literal(date(1970, 1, 1))).cast("long")


def is_weekend(timestamp: Column | str = "timestamp") -> Column:
    """Return true for Saturdays and Sundays."""
    return F.weekday(day_of(timestamp)) >= _SATURDAY


@dataclass(frozen=True)
class DemandProfile:
    """Weekly seasonality multipliers for a service's declared base rate. Hour ranges are inclusive."""

    # Business hours run at twice the base rate, nights at about a third, and weekends 30% lower.
    peak_hours: tuple[int, int] = (9, 17)
    night_hours: tuple[int, int] = (22, 6)
    peak: float = 2.0
    night: float = 0.35
    shoulder: float = 1.0
    weekend: float = 0.7

    def daypart(self, timestamp: Column | str = "timestamp") -> Column:
        """Classify a timestamp as ``peak``, ``night`` or ``shoulder``. Returns null for a null timestamp."""
        return self._by_daypart(timestamp, "peak", "night", "shoulder")

    def multiplier(self, timestamp: Column | str = "timestamp") -> Column:
        """Return expected demand as a multiple of the base rate, or null for a null timestamp."""
        daypart_multiplier = self._by_daypart(
            timestamp, self.peak, self.night, self.shoulder
        )
        return daypart_multiplier * F.when(
            is_weekend(timestamp), self.weekend
        ).otherwise(1.0)

    def levels(self) -> list[float]:
        """Return all possible values of ``multiplier`` in ascending order."""
        daypart_multipliers = (self.peak, self.night, self.shoulder)
        return sorted(
            {
                level * scale
                for level in daypart_multipliers
                for scale in (1.0, float(self.weekend))
            }
        )

    def _by_daypart(
        self, timestamp: Column | str, peak: object, night: object, shoulder: object
    ) -> Column:
        hour = F.hour(timestamp)
        return (
            F.when(_in_hour_range(hour, *self.peak_hours), peak)
            .when(_in_hour_range(hour, *self.night_hours), night)
            .when(hour.isNotNull(), shoulder)
        )


DEFAULT_PROFILE = DemandProfile()


def _in_hour_range(hour: Column, start_hour: int, end_hour: int) -> Column:
    """Check whether an hour falls in an inclusive range that may wrap around midnight."""
    return (
        F.pmod(hour - start_hour, HOURS_PER_DAY)
        <= (end_hour - start_hour) % HOURS_PER_DAY
    )

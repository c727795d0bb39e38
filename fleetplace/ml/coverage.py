"""Track prediction interval coverage over time and measure the benefit of daily recalibration.

A conformal margin is valid for data distributed like its calibration set. When latencies drift, a *fixed* margin from
the first window under- or over-covers, while a *rolling* margin from the trailing window adapts. Both are evaluated on
rows later than all their calibration data. Ranks are exact, and no day or region is sorted in a single task.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.calendar import DAYS_PER_WEEK, day_of
from fleetplace.functions.numeric import is_true, all_not_null
from fleetplace.ml.datasets import LATENCY_LABEL
from fleetplace.ml.intervals import DEFAULT_LEVEL, calibrate
from fleetplace.operators.skew import lookup_join
from fleetplace.runtime import materialize

DEFAULT_WINDOW_DAYS = DAYS_PER_WEEK
NEXT_MARGINS = "next_latency_margins"
# A fixed margin is stale when its coverage is more than this many standard errors below the nominal level.
STALE_DEVIATIONS = 3


class RollingCalibration:
    """Daily margins calibrated on the preceding ``window_days``. Evaluation starts after the first full window.

    ``holdout`` contains records excluded from training, with their ``prediction`` and ``copies``. Records with a null
    timestamp are ignored.
    """

    def __init__(
        self,
        holdout: DataFrame,
        level: float = DEFAULT_LEVEL,
        window_days: int = DEFAULT_WINDOW_DAYS,
    ):
        if window_days < 1:
            raise ValueError("The window must hold at least one day.")
        dated = holdout.filter(all_not_null("timestamp")).withColumn("day", day_of())
        self._records = materialize(
            dated.select("day", "region", LATENCY_LABEL, "prediction", "copies")
        )
        first, last = (
            day or date.today()
            for day in self._records.agg(F.min("day"), F.max("day")).first()
        )
        self._level = level
        self._first_day = first + timedelta(window_days)
        self._next_day = last + timedelta(1)
        target_days = F.explode(
            F.array(*(F.date_add("day", offset + 1) for offset in range(window_days)))
        )
        is_in_range = F.col("day").between(
            min(self._first_day, self._next_day), self._next_day
        )
        self._margins = materialize(
            calibrate(
                self._records.withColumn("day", target_days).filter(is_in_range),
                level,
                by=["day"],
            )
        )

    def next_margins(self) -> DataFrame:
        """Return the margins for the day after the last record, in the schema ``intervals.with_intervals`` expects."""
        return self._margins.filter(F.col("day") == self._next_day).drop("day")

    def coverage(self) -> DataFrame:
        """Return the fraction of ``num_rows`` covered by the rolling and fixed margins, per ``day`` and ``region``.

        Null regions and regions with too few rows fall back to the pooled margin; if that is also missing, margin and
        coverage are null. The fixed margin ``is_stale`` if its undercoverage cannot be explained by sampling error in
        that day's rows and the calibration set.
        """
        eval_df = self._records.filter(F.col("day") >= self._first_day).withColumn(
            "cell", F.struct("day", "region")
        )
        cells = self._with_margin(
            eval_df.select("cell").distinct(), F.col("cell.day"), "rolling"
        )
        cells = materialize(self._with_margin(cells, F.lit(self._first_day), "fixed"))

        def coverage_rate(kind: str) -> Column:
            is_covered = F.abs(F.col(LATENCY_LABEL) - F.col("prediction")) <= F.col(
                f"{kind}_margin_ms"
            )
            return (
                F.sum(is_covered.cast("long") * F.col("copies")) / F.sum("copies")
            ).alias(f"{kind}_coverage")

        std_error = F.sqrt(
            self._level
            * (1 - self._level)
            * (1 / F.col("num_rows") + 1 / F.col("fixed_rows"))
        )
        return (
            lookup_join(eval_df, cells, "cell")
            .groupBy(
                "day", "region", "rolling_margin_ms", "fixed_margin_ms", "fixed_rows"
            )
            .agg(
                F.sum("copies").alias("num_rows"),
                coverage_rate("rolling"),
                coverage_rate("fixed"),
            )
            .withColumn(
                "is_stale",
                is_true(
                    F.col("fixed_coverage") < self._level - STALE_DEVIATIONS * std_error
                ),
            )
            .drop("fixed_rows")
        )

    def _with_margin(self, cells: DataFrame, day: Column, kind: str) -> DataFrame:
        """Add the margin and calibration row count for each cell's region on ``day``."""
        row_count = F.col("calibration_rows").alias(f"{kind}_rows")
        margin = F.struct(F.col("margin_ms").alias(f"{kind}_margin_ms"), row_count)
        regional = self._margins.select("day", "region", margin.alias("own"))
        pooled = self._margins.filter(~all_not_null("region")).select(
            "day", margin.alias("pooled")
        )
        keyed = cells.withColumns({"day": day, "region": F.col("cell.region")})
        joined = keyed.join(regional, ["day", "region"], "left").join(
            pooled, "day", "left"
        )
        return joined.withColumn("margin", F.coalesce("own", "pooled")).select(
            *cells.columns, "margin.*"
        )

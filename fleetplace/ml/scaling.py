"""Z-score scaling by population standard deviation. MLlib's scaler uses the sample estimate and is unweighted."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplace.functions.numeric import has_variation, weighted_mean
from fleetplace.sources.files import Folder

_FILE_NAME = "scaler.json"


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and standard deviations. If fitted on empty input, means are None and z-scores are null."""

    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], copies: str | None = None
    ) -> "Scaler":
        """Fit on training rows, optionally weighted by ``copies``. Constant features get a standard deviation of 1."""
        mean = partial(weighted_mean, weight=copies or F.lit(1))
        columns = {name: F.col(name).cast("double") for name in features}

        def aggregate(aggs: dict[str, Column]) -> dict[str, float | None]:
            return (
                train_df.agg(*(expr.alias(name) for name, expr in aggs.items()))
                .first()
                .asDict()
            )

        means = aggregate(
            {
                name: F.when(has_variation(c), mean(c)).otherwise(F.min(c))
                for name, c in columns.items()
            }
        )
        stddevs = aggregate(
            {
                name: F.sqrt(mean((c - F.lit(means[name])) ** 2))
                for name, c in columns.items()
            }
        )
        return cls(means, {name: stddev or 1.0 for name, stddev in stddevs.items()})

    @property
    def features(self) -> list[str]:
        """The feature names, in the order passed to ``fit``."""
        return list(self.means)

    def z_scores(self) -> list[Column]:
        """Return one standardized ``z_<feature>`` column per feature."""
        return [
            ((F.col(name).cast("double") - F.lit(mean)) / self.deviations[name]).alias(
                f"z_{name}"
            )
            for name, mean in self.means.items()
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the fitted statistics for use at inference time."""
        Folder(spark, folder).write_json(_FILE_NAME, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Scaler":
        """Load the scaler saved in ``folder``."""
        return cls(**Folder(spark, folder).read_json(_FILE_NAME))


def standardize(
    df: DataFrame, features: Sequence[str], fit_on: Column
) -> tuple[DataFrame, Scaler]:
    """Replace features with z-scores fitted on rows matching ``fit_on``, and return the result and the scaler."""
    scaler = Scaler.fit(df.filter(fit_on), features)
    return df.select("*", *scaler.z_scores()).drop(*features), scaler

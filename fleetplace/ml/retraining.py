"""Retrain the latency model on newer data and promote it only if it performs better on the latest week."""

import logging
from dataclasses import asdict, astuple, dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.calendar import DAYS_PER_WEEK, day_of, timestamp_ntz_literal
from fleetplace.functions.numeric import is_finite, all_not_null
from fleetplace.ml.datasets import LATENCY_LABEL, LatencyFeatures
from fleetplace.ml.models import (
    DEFAULT_SETTINGS,
    Model,
    TreeSettings,
    fit_latency_model,
)
from fleetplace.ml.store import LATENCY, ModelStore
from fleetplace.runtime import broadcast_if_small, run_concurrently, create_small_df

_TRIALS_SCHEMA = (
    "model string, cutoff_day date, train_rows bigint, test_rows bigint, "
    "baseline_rmse double, rmse double, is_promoted boolean"
)
# Relative tolerance for treating errors as tied, to allow for floating-point summation order.
_TIE_TOLERANCE = 1e-9

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Trial:
    """Test-week metrics for a model trained on data up to and including ``cutoff_day``."""

    model: str
    cutoff_day: date
    train_rows: int
    test_rows: int
    baseline_rmse: float
    rmse: float


def retrain_latency_model(
    placement: DataFrame,
    services: DataFrame,
    traffic: DataFrame,
    latency: DataFrame,
    store: ModelStore,
    settings: TreeSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train models with cutoffs two weeks and one week back, and compare them on the latest week.

    Neither uses labels, traffic counts or probes from after its cutoff. Both are saved with their metrics, and the
    one with the lower RMSE is promoted, with ties going to the older one. An existing champion is kept only if it
    outperforms that challenger on the test rows after the champion's own cutoff. Returns one row per new model.
    """
    spark = placement.sparkSession
    inf_cpu_df = broadcast_if_small(
        services.filter(F.abs("cpu_cores") == float("inf")).select("service_id")
    )
    valid_df = placement.filter(
        all_not_null("timestamp") & is_finite(LATENCY_LABEL)
    ).join(inf_cpu_df, "service_id", "anti")
    last_day = valid_df.agg(day_of(F.max("timestamp"))).first()[0]
    if last_day is None:
        raise ValueError("There are no usable placement records.")
    week = timedelta(days=DAYS_PER_WEEK)
    holdout_df = valid_df.filter(~_is_on_or_before(last_day - week))

    def run_trial(name: str, cutoff: date) -> tuple[Trial, str, Model, DataFrame]:
        within_cutoff = _is_on_or_before(cutoff)
        train_df = valid_df.filter(within_cutoff)
        features = LatencyFeatures.of(
            services, traffic.filter(within_cutoff), latency.filter(within_cutoff)
        ).stored()
        model = fit_latency_model(
            train_df.withColumn("copies", F.lit(1)), features, settings
        )
        train_rows, mean_label = train_df.agg(
            F.count("*"), F.avg(LATENCY_LABEL)
        ).first()
        test_df = features.attach(holdout_df)
        results = (
            model.predict(test_df)
            .agg(F.count("*"), _rmse(F.lit(mean_label)), _rmse(F.col("prediction")))
            .first()
        )
        trial = Trial(name, cutoff, train_rows, *results)
        metrics = asdict(trial) | {"cutoff_day": cutoff.isoformat()}
        return trial, store.save(f"{LATENCY}-{name}", model, metrics), model, test_df

    candidates = run_concurrently(
        spark,
        partial(run_trial, "current", last_day - 2 * week),
        partial(run_trial, "retrained", last_day - week),
    )
    best_trial, model_name, model, test_df = min(
        candidates, key=lambda candidate: candidate[0].rmse
    )
    if store.has(LATENCY) and _beats_challenger(store.load(LATENCY), model, test_df):
        best_trial = None
    if best_trial:
        store.promote(LATENCY, model_name)
    return create_small_df(
        spark,
        [(*astuple(trial), trial is best_trial) for trial, *_ in candidates],
        _TRIALS_SCHEMA,
    )


def _beats_challenger(champion: Model, challenger: Model, test_df: DataFrame) -> bool:
    """Return whether the champion has the lower RMSE on rows after its cutoff, or False if there are no such rows."""
    if champion.cutoff_day is None:
        return False
    unseen_df = test_df.filter(~_is_on_or_before(champion.cutoff_day))
    rmse, new_rmse = (
        m.predict(unseen_df).agg(_rmse(F.col("prediction"))).first()[0]
        for m in (champion, challenger)
    )
    _log.info(
        "After its cutoff, the model in use has an error of %s, against %s.",
        rmse,
        new_rmse,
    )
    return rmse is not None and rmse < new_rmse * (1 - _TIE_TOLERANCE)


def _is_on_or_before(day: date) -> Column:
    return F.col("timestamp") < timestamp_ntz_literal(day + timedelta(days=1))


def _rmse(prediction: Column) -> Column:
    return F.sqrt(F.avg((F.col(LATENCY_LABEL) - prediction) ** 2))

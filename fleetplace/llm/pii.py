"""Detect and redact PII: generators produce candidate spans, and boosted trees classify them.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are always accepted. All
other candidates are scored on format and context features. The trees' margins are calibrated on wordings held out
from training, and each kind gets the threshold at which it reaches a target precision on that holdout set.

Only fitting, on a bounded number of examples, happens outside Spark. Documents are processed entirely with Spark
expressions, in one pass without a shuffle.
"""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplace.functions.hashing import DEFAULT_SEED, random_fraction, random_key
from fleetplace.functions.literals import typed_literal
from fleetplace.functions.numeric import is_true, null_to_zero
from fleetplace.llm.boosting import BoostedTrees, fit_calibration, sigmoid
from fleetplace.llm.expressions import (
    let,
    null_to_empty,
    named_struct,
    running,
    with_struct_fields,
    with_text,
)
from fleetplace.llm.pii_candidates import candidates, candidate_kind
from fleetplace.llm.spans import redact
from fleetplace.sources.files import Folder

MODEL_FILE = "personal_data_model.json"

_CALIBRATION_FRACTION = 0.3


@dataclass(frozen=True)
class PiiModel:
    """A PII classifier: ``trees``, their calibration ``slope`` and ``offset``, and a probability threshold per kind."""

    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: dict[str, float]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a folder, which must not already contain one."""
        Folder(spark, folder).publish_json(MODEL_FILE, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PiiModel":
        """Load a saved model from a folder."""
        saved = Folder(spark, folder).read_json(MODEL_FILE)
        return cls(**saved | {"trees": BoostedTrees(**saved["trees"])})


def fit_pii_model(
    annotated: DataFrame,
    precision: float = 0.97,
    max_examples: int = 100_000,
    seed: int = DEFAULT_SEED,
) -> PiiModel:
    """Train on a random sample of at most ``max_examples`` candidates from texts annotated with ``personal`` spans.

    A candidate is labeled positive if an annotated span has the same kind, start and end. A kind that does not reach
    ``precision`` at any threshold of 0.5 or more gets no threshold, so only its certain matches are accepted. Without
    examples, no kind gets a threshold. If there is a ``wording`` column, texts with the same value all fall on the
    same side of the training/calibration split.
    """
    wording = F.coalesce(
        *(name for name in ("wording", "text") if name in annotated.columns)
    ).alias("wording")
    candidate_rows = annotated.select(
        "text",
        wording,
        "personal",
        F.explode_outer(candidates(null_to_empty("text"))).alias("own"),
    )
    candidate = F.col("own")

    def matches_candidate(span: Column) -> Column:
        return (
            (span["kind"] == candidate_kind(candidate))
            & (span["start"] == candidate["start"])
            & (span["end"] == candidate["end"])
        )

    examples = candidate_rows.filter(candidate.isNotNull()).select(
        random_key(seed, "examples", "text", candidate).alias("draw"),
        candidate_kind(candidate),
        candidate["features"],
        is_true(F.exists("personal", matches_candidate)),
        random_fraction(seed, "calibration", "wording") < _CALIBRATION_FRACTION,
    )
    sample = examples.orderBy("draw").take(max_examples)
    if not sample:
        return PiiModel(BoostedTrees([], 1), 1.0, 0.0, {})
    _, kinds, features, labels, is_held_out = map(np.array, zip(*sample, strict=True))
    trees = BoostedTrees.fit(features[~is_held_out], labels[~is_held_out])
    kinds, margins, labels = (
        kinds[is_held_out],
        trees.margins(features[is_held_out]),
        labels[is_held_out],
    )
    slope, offset = fit_calibration(margins, labels)
    probabilities = sigmoid(slope * margins + offset)
    thresholds = {
        kind: _find_precision_threshold(
            probabilities[kinds == kind], labels[kinds == kind], precision
        )
        for kind in set(kinds)
    }
    return PiiModel(
        trees,
        slope,
        offset,
        {
            str(kind): threshold
            for kind, threshold in sorted(thresholds.items())
            if threshold
        },
    )


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``personal`` column with the PII spans detected in the full ``text`` of each row.

    Each span has ``kind``, ``start``, ``end``, ``is_certain`` and ``probability``. Offsets are in code points, and
    spans are sorted by start, then by generator order. Spans marked ``is_certain`` are always kept and may overlap;
    any other span is dropped if an accepted span contains it. A null or empty text has no spans. Every row is scanned,
    and empty input produces empty output.
    """
    return with_struct_fields(docs, named_struct(personal=_detect_pii_spans(model)))


def redact_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace detected PII in ``text`` with ``[KIND]``, preserving all rows and columns. A null text stays null."""
    return with_text(docs, redact(F.col("text"), _detect_pii_spans(model)))


def _find_precision_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float | None:
    for threshold in np.arange(50, 100) / 100:
        accepted_labels = labels[probabilities >= threshold]
        if len(accepted_labels) and accepted_labels.mean() >= precision:
            return float(threshold)
    return None


def _detect_pii_spans(model: PiiModel) -> Column:
    thresholds = typed_literal(model.thresholds, "map<string, double>")

    def score_candidate(candidate: Column) -> Column:
        log_odds = (
            model.slope * model.trees.margin(candidate["features"]) + model.offset
        )
        probability = F.when(candidate["is_certain"], 1.0).otherwise(
            1 / (1 + F.exp(-log_odds))
        )
        span = named_struct(
            kind=candidate_kind(candidate),
            start=candidate["start"],
            end=candidate["end"],
            is_certain=candidate["is_certain"],
            probability=probability,
        )
        # This field order sorts each span after all spans that contain it.
        return named_struct(
            start=candidate["start"],
            lead=-candidate["end"],
            is_doubtful=~candidate["is_certain"],
            generator=candidate["generator"],
            span=span,
        )

    def is_accepted(candidate: Column) -> Column:
        return ~candidate["is_doubtful"] | (
            candidate["span"]["probability"] >= thresholds[candidate["span"]["kind"]]
        )

    def drop_nested_spans(accepted: Column) -> Column:
        def filter_by_max_end(running_max_ends: Column) -> Column:
            return F.filter(
                accepted,
                lambda candidate, i: ~candidate["is_doubtful"]
                | (
                    candidate["span"]["end"]
                    > null_to_zero(F.get(running_max_ends, i - 1))
                ),
            )

        return let(running(accepted["span"]["end"], F.greatest), filter_by_max_end)

    accepted = F.sort_array(
        F.filter(
            F.transform(candidates(null_to_empty("text")), score_candidate), is_accepted
        )
    )
    keyed_spans = F.transform(
        let(accepted, drop_nested_spans),
        lambda candidate: candidate.dropFields("lead", "is_doubtful"),
    )
    return F.sort_array(keyed_spans)["span"]

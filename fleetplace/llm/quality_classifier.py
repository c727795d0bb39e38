"""A quality classifier: ordinal regression from hashed text features to graded ratings.

The features are word presence, the relative frequencies of word prefixes and of word shapes such as ``Aa,`` or
``A!!``, and repetition rates. Presence features let a single insult count in a text of any length, while frequencies
describe the text's form. The model is fitted on a bounded sample of rated documents. It has a few hundred parameters,
and scoring needs no shuffle.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.hashing import DEFAULT_SEED, random_key
from fleetplace.functions.numeric import all_not_null
from fleetplace.llm.batches import (
    to_list_array,
    sizes_to_segment_ids,
    sorted_distinct,
    split_words,
    hash_strings,
    iter_text_blocks,
)
from fleetplace.llm.expressions import with_struct_fields
from fleetplace.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal

# TOXIC is the lowest grade so that every insult can lower the score. With a middle grade, many insults would overshoot.
TOXIC, JUNK, SOUND = 0, 1, 2
NUM_FEATURES = 2**20

# Features 0 and 1 are the rates of repeated bigrams and of consecutive duplicate words. Hashed feature ranges follow.
_FIRST_SHAPE = 2
_FIRST_BEGINNING = 2**14
_FIRST_WORD = 2**17
_PREFIX_CHARS = 3
# Scale frequencies so that, under regularization, a frequency of 1% counts as much as the presence of a word.
_FREQUENCY_SCALE = 10
_WORD_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"[\p{Lu}\p{Lt}]+", "A"),
    (r"\p{N}+", "9"),
)
_EDGE_PUNCTUATION = """!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»‘’“”¿¡…"""
_SCORES_SCHEMA = "expected_grade double, tail_probability double"


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Map 0/1 labels to a ``grade``: ``TOXIC`` if toxic, ``JUNK`` if low quality, else ``SOUND``; null if unknown."""
    quality, toxic = F.col("quality"), F.col("toxic")
    grade = (
        F.when(toxic == 1, TOXIC)
        .when(quality != 1, JUNK)
        .when((quality == 1) & (toxic == 0), SOUND)
    )
    return labels.select("doc_id", grade.alias("grade"))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 8_000,
    penalty: float = 0.6,
    seed: int = DEFAULT_SEED,
) -> OrdinalModel | None:
    """Fit a model on a random sample of at most ``max_examples`` documents with an integer ``grade`` in ``ratings``.

    Ratings without an id, a grade or a matching document are ignored; returns None if none remain. Duplicate documents
    count once, with their lowest grade. ``penalty`` is the regularization strength, in nats of total log-likelihood
    per unit of weight.
    """
    grades = (
        ratings.filter(all_not_null("doc_id", "grade"))
        .groupBy("doc_id")
        .agg(F.min("grade").cast("long").alias("grade"))
    )
    shuffled_grades = (
        docs.select("doc_id")
        .join(grades, "doc_id")
        .distinct()
        .orderBy(random_key(seed, "ratings", "doc_id"))
    )
    examples = docs.select("doc_id", "text").join(
        F.broadcast(shuffled_grades.limit(max_examples)), "doc_id"
    )

    @F.arrow_udf("columns array<int>, values array<float>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for features in map(text_features, iter_text_blocks(batches)):
            arrays = [
                to_list_array(features.columns, features.sizes),
                to_list_array(features.values, features.sizes),
            ]
            yield pa.StructArray.from_arrays(arrays, ["columns", "values"])

    featurized = (
        with_struct_fields(examples, featurize("text"))
        .drop("text")
        .dropDuplicates(["doc_id"])
    )
    sample = featurized.toArrow().sort_by("doc_id")
    if not len(sample):
        return None
    entries = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("columns", "values")
    )
    features = SparseRows(pc.list_value_length(sample["columns"]).to_numpy(), *entries)
    return fit_ordinal(
        features, sample["grade"].to_numpy(), NUM_FEATURES, penalty / len(sample)
    )


def score_quality(
    docs: DataFrame, model: OrdinalModel | None, min_grade: int = SOUND
) -> DataFrame:
    """Score each full text, adding ``expected_grade`` and ``tail_probability``, i.e. P(grade >= ``min_grade``).

    Null text is scored as empty. Without a model, the grade is null and the probability is 1, so missing ratings never
    cause a document to be rejected. Rows are scored independently, and empty input yields empty output.
    """
    return with_struct_fields(docs, _make_scorer(model, min_grade)("text"))


def select_documents(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: int = SOUND,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to rows whose tail probability is at least ``min_probability``, leaving the columns unchanged."""
    return docs.filter(
        _make_scorer(model, min_grade)("text")["tail_probability"] >= min_probability
    )


def text_features(texts: pa.Array) -> SparseRows:
    """Extract the features of each text as a sparse row with ``NUM_FEATURES`` columns."""
    words, word_counts = split_words(texts)
    word_ids = words.indices.to_numpy().astype(np.int64)
    row_ids = sizes_to_segment_ids(word_counts)
    shapes = words.dictionary
    for pattern, symbol in _WORD_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    normalized_words = pc.utf8_lower(pc.utf8_trim(words.dictionary, _EDGE_PUNCTUATION))

    def hash_to_indices(strings: pa.Array, start: int, stop: int) -> np.ndarray:
        return (
            row_ids * NUM_FEATURES
            + start
            + (hash_strings(strings) % np.uint64(stop - start)).astype(np.int64)[
                word_ids
            ]
        )

    def sqrt_frequencies(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unique_indices, occurrences = np.unique(indices, return_counts=True)
        return unique_indices, _FREQUENCY_SCALE * np.sqrt(
            occurrences / word_counts[unique_indices // NUM_FEATURES]
        )

    radix = len(words.dictionary) + 1
    bigram_keys = ((row_ids[1:] * radix + word_ids[:-1]) * radix + word_ids[1:])[
        row_ids[1:] == row_ids[:-1]
    ]
    bigram_repeats = np.maximum(word_counts - 1, 0) - np.bincount(
        sorted_distinct(bigram_keys) // radix**2, minlength=len(texts)
    )
    adjacent_repeats = np.bincount(
        row_ids[1:][(row_ids[1:] == row_ids[:-1]) & (word_ids[1:] == word_ids[:-1])],
        minlength=len(texts),
    )
    presence_indices = sorted_distinct(
        hash_to_indices(normalized_words, _FIRST_WORD, NUM_FEATURES)
    )
    feature_groups = [
        (
            np.arange(len(texts)) * NUM_FEATURES,
            _FREQUENCY_SCALE * bigram_repeats / np.maximum(word_counts, 1),
        ),
        (
            np.arange(len(texts)) * NUM_FEATURES + 1,
            _FREQUENCY_SCALE * adjacent_repeats / np.maximum(word_counts, 1),
        ),
        sqrt_frequencies(hash_to_indices(shapes, _FIRST_SHAPE, _FIRST_BEGINNING)),
        sqrt_frequencies(
            hash_to_indices(
                pc.utf8_slice_codeunits(normalized_words, 0, _PREFIX_CHARS),
                _FIRST_BEGINNING,
                _FIRST_WORD,
            )
        ),
        (presence_indices, np.ones(len(presence_indices))),
    ]
    flat_indices, values = (
        np.concatenate(arrays) for arrays in zip(*feature_groups, strict=True)
    )
    order = np.argsort(flat_indices, kind="stable")
    sizes = np.bincount(flat_indices // NUM_FEATURES, minlength=len(texts))
    return SparseRows(
        sizes,
        (flat_indices[order] % NUM_FEATURES).astype(np.int32),
        values[order].astype(np.float32),
    )


def _make_scorer(model: OrdinalModel | None, min_grade: int) -> Callable[[str], Column]:
    @F.arrow_udf(_SCORES_SCHEMA)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches):
            if model is None:
                expected_grades = pa.nulls(len(texts), pa.float64())
                tail_probs = np.ones(len(texts))
            else:
                probs = model.probabilities(text_features(texts), NUM_FEATURES)
                expected_grades = probs @ model.grades
                tail_probs = np.clip(probs @ (model.grades >= min_grade), 0, 1)
            yield pa.StructArray.from_arrays(
                [expected_grades, tail_probs], ["expected_grade", "tail_probability"]
            )

    return score

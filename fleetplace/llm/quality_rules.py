"""Quality rules: keep documents whose character and common-word distributions match prose in some language.

Each text is profiled with a histogram of character classes and one of common words. A language's *reference* holds
the typical histograms of its documents, fitted on the whole corpus. A document is kept if it is long enough, is not
mostly repetition, and is within a Jensen-Shannon distance threshold of the nearest reference on both histograms.

Everything is implemented with native Spark expressions. The texts are read twice and never shuffled.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetplace.functions.literals import typed_literal
from fleetplace.functions.numeric import is_true, null_to_zero
from fleetplace.llm.expressions import (
    SPACE,
    WORD,
    array_sum,
    let,
    extract_matches,
    null_to_empty,
    named_struct,
    with_struct_fields,
)
from fleetplace.runtime import materialize

BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MAX_LANGUAGES = 1_000

_SYMBOLS = "#*$%&|<>"
# Character classes other than whitespace, lowercase letters and the catch-all class.
_RARER_CLASSES = {
    "upper case": r"\p{Lu}\p{Lt}",
    "letters without case": r"\p{Lo}\p{Lm}\p{M}",
    "digits": r"\p{N}",
    "punctuation": r""".,;:!?'"()¿¡、。，\p{Pd}\p{Pi}\p{Pf}""",
}
_NUM_CHAR_CLASSES = len(_RARER_CLASSES) + 3
_WINDOW_WORDS = 3
_UNLABELLED = "und"
_REFERENCE_SCHEMA = "struct<lang: string, class_shares: array<double>, words: array<string>, word_shares: array<double>>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    The base rules reject a text with fewer than ``min_words`` words, or with more than ``max_repeat_percent`` of them
    in repeated word trigrams. Histograms of small samples are unreliable, so each distance check applies only from a
    minimum length, and the word distance threshold allows for the sampling noise at the text's length.
    A language gets a reference of ``common_words`` words if at least ``min_reference_documents`` pass the base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.19
    min_chars_for_distance: int = 300
    max_word_distance: float = 0.28
    min_words_for_distance: int = 60
    common_words: int = 20
    min_reference_documents: int = 5


@dataclass(frozen=True)
class LanguageReference:
    """A language's typical relative frequencies: the median per character class and the mean per common word."""

    lang: str
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit language references on ``docs`` (``doc_id``, ``text``, ``lang``) and evaluate each row against them.

    Returns ``doc_id``, the ``BASE_COLUMNS`` and the columns added by ``evaluate_profiles``. Null text is treated as
    empty and fails. Rows with a null language are grouped as a separate language. Duplicate rows are each evaluated,
    but count once in a reference. Ties between common words are broken alphabetically. Other columns are ignored, and
    empty input yields empty output. Texts are never truncated.
    """
    vocabulary = find_common_words(docs, rules.common_words)
    words = {word for lang_words in vocabulary.values() for word in lang_words}
    profiles = materialize(
        profile_documents(docs.select("doc_id", "lang", "text"), sorted(words)).drop(
            "text"
        )
    )
    evaluated = evaluate_profiles(
        profiles, fit_references(profiles, vocabulary, rules), rules
    )
    return evaluated.drop("lang", "class_counts", "common_words", "common_counts")


def find_common_words(docs: DataFrame, top_n: int) -> dict[str, list[str]]:
    """Return the ``top_n`` words by document frequency for each language."""
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words = (
        docs.select(
            _language(),
            F.explode_outer(F.array_distinct(extract_matches("text", WORD))).alias(
                "word"
            ),
        )
        .groupBy("lang", "word")
        .agg(F.count("word").alias("count"))
        .filter(F.col("count") > 0)
        .withColumn("place", rank)
        # Spark applies this limit in every task before the shuffle, so each language's window partition stays small.
        .filter(F.col("place") <= top_n)
        .take(MAX_LANGUAGES * top_n + 1)
    )
    vocabulary = {}
    for row in sorted(top_words, key=lambda row: (row.lang, row.place)):
        vocabulary.setdefault(row.lang, []).append(row.word)
    if len(vocabulary) > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column has more than {MAX_LANGUAGES} values; it should hold language codes."
        )
    return vocabulary


def profile_documents(docs: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Add the ``BASE_COLUMNS``, the ``class_counts``, and the text's ``common_words`` with their ``common_counts``."""
    text = null_to_empty("text")

    def compute_metrics(
        words: Column, rare_chars: Column, common_words: Column, word_chars: Column
    ) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        distinct_words = F.array_sort(F.array_distinct(common_words))
        return named_struct(
            n_words=F.size(words).cast("long"),
            word_chars=word_chars,
            n_symbols=_count_characters(rare_chars, _SYMBOLS),
            n_dup_lines=let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ).cast("long"),
            n_repeat_words=_count_repeated_words(words).cast("long"),
            class_counts=_class_counts(F.length(text), word_chars, rare_chars),
            common_words=distinct_words,
            common_counts=F.transform(
                distinct_words,
                lambda word: F.size(common_words)
                - F.size(F.array_remove(common_words, word)),
            ),
        )

    def build_profile(words: Column) -> Column:
        inputs = named_struct(
            # Prose is mostly lowercase and whitespace, so strip those and count the other classes on the short remainder.
            rarer=F.regexp_replace(text, rf"[\p{{Ll}}{SPACE}]+", ""),
            common=F.filter(words, lambda word: word.isin(*vocabulary)),
            word_chars=F.length(F.array_join(words, "")).cast("long"),
        )
        return let(
            inputs,
            lambda fields: compute_metrics(
                words, fields["rarer"], fields["common"], fields["word_chars"]
            ),
        )

    return with_struct_fields(docs, let(extract_matches(text, WORD), build_profile))


def fit_references(
    profiles: DataFrame,
    vocabulary: Mapping[str, Sequence[str]],
    rules: QualityRules = QualityRules(),
) -> list[LanguageReference]:
    """Fit each language's reference on all distinct profiles that pass the base rules.

    Character frequencies use the median to be robust to junk documents. They are rounded first, so the exact median
    needs at most a thousand counters, however many documents the language has.
    """
    valid_profiles = profiles.filter(~_fails_base_rules(rules) & (F.col("n_words") > 0))
    distinct_profiles = valid_profiles.select(
        _language(), "n_words", "class_counts", "common_words", "common_counts"
    ).distinct()
    lang_words = typed_literal(dict(vocabulary), "map<string, array<string>>")[
        F.col("lang")
    ]
    frequencies = distinct_profiles.select(
        "lang",
        _class_frequencies().alias("classes"),
        _word_frequencies(lang_words).alias("words"),
    )
    medians = [
        F.median(F.round(F.get("classes", i), 3)) for i in range(_NUM_CHAR_CLASSES)
    ]
    means = [F.round(F.avg(F.get("words", i)), 9) for i in range(rules.common_words)]
    lang_stats = frequencies.groupBy("lang").agg(
        F.array(*medians), F.array_compact(F.array(*means)), F.count("*")
    )
    return [
        LanguageReference(
            lang,
            [freq / sum(class_freqs) for freq in class_freqs],
            list(vocabulary[lang]),
            word_freqs,
        )
        for lang, class_freqs, word_freqs, doc_count in sorted(
            lang_stats.filter(F.col("lang").isin(*vocabulary)).collect()
        )
        if doc_count >= rules.min_reference_documents and sum(class_freqs) > 0
    ]


def evaluate_profiles(
    profiles: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add ``base_failed``, ``kept``, and the ``nearest_lang`` with its ``char_distance`` and ``word_distance``.

    The declared language is ignored, so a wrong label never causes a rejection. The last three columns are null if the
    text has no words or there are no references; in that case only the base rules apply.
    """

    def append_other_bin(frequencies: Column) -> Column:
        return let(
            frequencies,
            lambda arr: F.array_append(
                arr, F.greatest(1 - array_sum(arr, "double"), F.lit(0.0))
            ),
        )

    def compute_distances(reference: Column) -> Column:
        return named_struct(
            nearest_lang=reference["lang"],
            char_distance=jensen_shannon_distance(
                _class_frequencies(), reference["class_shares"]
            ),
            word_distance=jensen_shannon_distance(
                append_other_bin(_word_frequencies(reference["words"])),
                append_other_bin(reference["word_shares"]),
            ),
        )

    def find_nearest(candidates: Column) -> Column:
        scored = F.transform(
            candidates,
            lambda x: named_struct(sum=x["char_distance"] + x["word_distance"], to=x),
        )
        return F.array_min(scored)["to"]

    def apply_thresholds(nearest: Column) -> Column:
        sampling_noise = rules.common_words / (
            8 * math.log(2) * F.greatest("n_words", F.lit(1))
        )
        is_char_outlier = (
            array_sum(F.col("class_counts")) >= rules.min_chars_for_distance
        ) & (nearest["char_distance"] > rules.max_char_distance)
        is_word_outlier = (F.col("n_words") >= rules.min_words_for_distance) & (
            nearest["word_distance"]
            > F.sqrt(rules.max_word_distance**2 + sampling_noise)
        )
        base_failed = _fails_base_rules(rules)
        return named_struct(
            base_failed=base_failed,
            kept=~base_failed & ~is_true(is_char_outlier | is_word_outlier),
            **{
                name: nearest[name]
                for name in ("nearest_lang", "char_distance", "word_distance")
            },
        )

    candidates = F.transform(
        typed_literal(list(map(asdict, references)), f"array<{_REFERENCE_SCHEMA}>"),
        compute_distances,
    )
    return with_struct_fields(
        profiles,
        let(F.when(F.col("n_words") > 0, find_nearest(candidates)), apply_thresholds),
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two probability arrays: 0 if equal, 1 if their supports are disjoint."""

    def divergence(p: Column, q: Column) -> Column:
        return sum(
            F.when(prob > 0, prob * F.log2(2 * prob / (p + q)) / 2).otherwise(0.0)
            for prob in (p, q)
        )

    return F.sqrt(
        F.greatest(array_sum(F.zip_with(left, right, divergence), "double"), F.lit(0.0))
    )


def _language() -> Column:
    return F.coalesce("lang", F.lit(_UNLABELLED)).alias("lang")


def _fails_base_rules(rules: QualityRules) -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return (F.col("n_words") < rules.min_words) | is_repetitive


def _count_characters(text: Column, characters: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _class_counts(length: Column, word_chars: Column, rare_chars: Column) -> Column:
    space_and_lower_case = F.array(
        length - word_chars, word_chars - F.length(rare_chars)
    )
    return let(
        F.array(
            *(
                _count_characters(rare_chars, characters)
                for characters in _RARER_CLASSES.values()
            )
        ),
        lambda counts: F.concat(
            space_and_lower_case,
            counts,
            F.array(F.length(rare_chars) - array_sum(counts)),
        ),
    )


def _class_frequencies() -> Column:
    return let(
        array_sum(F.col("class_counts")),
        lambda total: F.transform("class_counts", lambda count: count / total),
    )


def _word_frequencies(words: Column) -> Column:
    def get_frequency(word: Column) -> Column:
        index = F.array_position("common_words", word).cast("int") - 1
        return null_to_zero(F.get("common_counts", index)) / F.col("n_words")

    return F.transform(words, get_frequency)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes equal n-grams adjacent. Their hashes are sorted first, which is cheap; only the few n-grams that
    share a hash are then sorted by their actual words.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_WINDOW_WORDS)]

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - _WINDOW_WORDS + 1, F.lit(0))
    )
    hashed = F.transform(
        first_words,
        lambda _, start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start,
    )
    hash_matches = _find_duplicate_entries(
        hashed, lambda entry: F.shiftright(entry, 32)
    )
    candidate_starts = F.transform(
        hash_matches, lambda entry: F.pmod(entry, 2**32).cast("int")
    )
    candidate_ngrams = F.transform(
        candidate_starts, lambda start: F.concat_ws(" ", *get_ngram(start), start)
    )
    repeated_ngrams = _find_duplicate_entries(
        candidate_ngrams, lambda entry: F.substring_index(entry, " ", _WINDOW_WORDS)
    )
    starts = F.transform(
        repeated_ngrams, lambda entry: F.substring_index(entry, " ", -1).cast("int")
    )
    positions = F.flatten(
        F.transform(starts, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1))
    )
    return F.size(F.array_distinct(positions))


def _find_duplicate_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return all entries with a duplicate key. The entries must sort primarily by that key."""

    def filter_adjacent_duplicates(sorted_entries: Column, keys: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda _, i: F.get(keys, i).isin(F.get(keys, i - 1), F.get(keys, i + 1)),
        )

    return let(
        F.sort_array(entries),
        lambda arr: let(
            F.transform(arr, key_fn), lambda keys: filter_adjacent_duplicates(arr, keys)
        ),
    )

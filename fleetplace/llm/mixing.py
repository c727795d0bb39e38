"""Mix sources to target weights using hash thresholds, without sorting or shuffling any document.

A source's target consists of a number of full passes plus a remainder. Every document has a random key, and the
remainder is filled by the documents whose key is below a threshold. The threshold is found from a histogram of word
counts by source and key prefix. Only the bucket where the cumulative count reaches the remainder is then split by the
next bits, and this repeats until a single document is left.

All budgets use the same keys, so the samples are nested: a smaller mix is a subset of every larger one. Per-source
tables stay distributed, so high-cardinality sources such as web domains are supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetplace.functions.hashing import DEFAULT_SEED, random_key
from fleetplace.functions.literals import typed_literal
from fleetplace.functions.numeric import finite_or_null, null_to_zero, total
from fleetplace.llm.expressions import (
    named_struct,
    temp_column_name,
    with_struct_fields,
    word_count,
)
from fleetplace.operators.ordering import running_sums, with_sort_key
from fleetplace.operators.skew import lookup_join
from fleetplace.runtime import materialize, releases_scratch, union_all

_KEY_BITS = 60
_BUCKET_BITS = 12
_PLAN = ("source_key", "budget", "source_size", "target", "passes")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``source`` and ``size`` (its word count, or 0 for a null text).

    Long texts are not truncated. To mix by tokens instead, pass the other functions a DataFrame with token counts
    as ``size``.
    """
    return materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )


def assign_cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    ordered = materialize(
        with_sort_key(sizes.select("source").distinct(), F.asc_nulls_last("source"))
    )
    weight = F.get(
        typed_literal(list(map(float, cycle)), "array<double>"),
        ((F.col("place") - 1) % len(cycle)).cast("int"),
    )
    return running_sums(ordered, {"place": F.lit(1)}).select(
        "source", weight.alias("weight")
    )


@releases_scratch
def plan_mixes(
    sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_passes: float = 2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the ``source_size``, ``target``, full ``passes`` and key ``threshold`` per source and ``budget``.

    A budget is a multiple of the total corpus size, allocated by weight. Each target is capped at ``max_passes`` times
    its source's size; the excess is redistributed to the other sources, or left unallocated if all are capped. Null is
    treated as a regular source. A source without a positive weight gets no allocation. Documents are never split, so
    each source's sampled size is within half a document of its target.
    """
    weight = F.greatest(total(finite_or_null("weight")), F.lit(0.0)).alias("weight")
    sources = materialize(
        sizes.groupBy(_source_key())
        .agg(total("size").alias("source_size"))
        .join(weights.groupBy(_source_key()).agg(weight), "source_key", "left")
        .fillna(0.0, "weight")
    )
    targets = union_all(
        _compute_source_targets(sources, budget, max_passes)
        for budget in dict.fromkeys(map(float, budgets))
    )
    passes = null_to_zero(F.floor(F.try_divide("target", "source_size")))
    remainders = targets.withColumns(
        {"passes": passes, "wanted": F.col("target") - passes * F.col("source_size")}
    )
    keyed_sizes = sizes.filter(F.col("size") > 0).select(
        _source_key(), _document_key(seed), "size"
    )
    no_remainder = remainders.filter(F.col("wanted") <= 0).select(
        *_PLAN, F.lit(0).cast("long").alias("threshold")
    )
    plan = union_all(
        [
            no_remainder,
            *_find_sampling_thresholds(
                keyed_sizes, remainders.filter(F.col("wanted") > 0)
            ),
        ]
    )
    return plan.withColumn("seed", F.lit(seed))


def assign_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``budget``, ``source_size``, ``target`` and the number of ``copies`` for each row and budget in the plan.

    Rows with the same source and id, including nulls, have the same key and are sampled together. A source missing
    from the plan gets zero copies. Results are deterministic regardless of partitioning. Empty input returns an empty
    result.
    """
    temp_col = temp_column_name(docs)
    plan_col = F.col(f"{temp_col}plan")
    fields = named_struct(
        **{name: plan_col[name] for name in ("budget", "source_size", "target")},
        copies=_copy_count(plan_col),
    )
    return with_struct_fields(_with_plan(docs, plan, temp_col), fields).drop(
        temp_col, f"{temp_col}plan"
    )


def sample_mix(docs: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Sample the mix for one budget in the plan, emitting each row once per copy with its columns unchanged."""
    temp_col = temp_column_name(docs)
    joined = _with_plan(docs, plan.filter(F.col("budget") == budget), temp_col)
    repeats = F.explode(
        F.array_repeat(F.lit(0), _copy_count(F.col(f"{temp_col}plan")).cast("int"))
    )
    return joined.withColumn(temp_col, repeats).drop(temp_col, f"{temp_col}plan")


def _source_key() -> Column:
    return F.xxhash64("source").alias("source_key")


def _document_key(seed: int | Column) -> Column:
    return F.shiftrightunsigned(
        random_key(seed, "mix", "doc_id"), 64 - _KEY_BITS
    ).alias("key")


def _with_plan(docs: DataFrame, plan: DataFrame, join_key: str) -> DataFrame:
    plan_lookup = plan.select(
        F.col("source_key").alias(join_key), F.struct("*").alias(f"{join_key}plan")
    )
    return lookup_join(
        docs.withColumn(join_key, _source_key()), plan_lookup, join_key, "left"
    )


def _copy_count(plan: Column) -> Column:
    return null_to_zero(
        plan["passes"] + (_document_key(plan["seed"]) < plan["threshold"]).cast("long")
    )


def _compute_source_targets(
    sources: DataFrame, budget: float, max_passes: float
) -> DataFrame:
    """Allocate by water-filling: raise the words per unit of weight until uncapped sources use the remaining budget."""
    cap = F.col("source_size") * float(max_passes)
    level = 0.0
    while True:
        is_capped = cap <= level * F.col("weight")
        aggregates = (
            total("source_size"),
            total("source_size", is_capped),
            total("weight", ~is_capped),
        )
        total_size, capped_size, uncapped_weight = sources.agg(*aggregates).first()
        next_level = (
            (budget * total_size - max_passes * capped_size) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_level <= level:
            return sources.withColumns(
                {
                    "budget": F.lit(budget),
                    "target": F.least(cap, level * F.col("weight")),
                }
            )
        level = next_level


def _find_sampling_thresholds(
    keyed_sizes: DataFrame, remainders: DataFrame
) -> list[DataFrame]:
    """Find the keys where cumulative word counts reach ``wanted``. A ``cell`` is a (source, key prefix) bucket."""
    pending = remainders.select(
        *_PLAN, "wanted", _prefix_bucket(F.lit(0).cast("long"), _KEY_BITS)
    )
    resolved = []
    for low_bits in range(_KEY_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        preceding_words = F.sum("words").over(
            Window.partitionBy("cell").orderBy("first_key")
        ) - F.col("words")
        histogram = (
            keyed_sizes.groupBy(
                _prefix_bucket(F.col("key"), low_bits + _BUCKET_BITS),
                F.shiftright("key", low_bits),
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("key").alias("first_key"),
                F.max("key").alias("last_key"),
            )
            .withColumn("before", preceding_words)
        )
        boundaries = materialize(
            histogram.join(pending, "cell")
            .filter(
                (F.col("before") < F.col("wanted"))
                & (F.col("wanted") <= F.col("before") + F.col("words"))
            )
            .select(
                *_PLAN,
                (F.col("wanted") - F.col("before")).alias("wanted"),
                "words",
                "first_key",
                "last_key",
            )
        )
        is_one_document = F.col("first_key") == F.col("last_key")
        threshold = F.col("first_key") + (2 * F.col("wanted") >= F.col("words")).cast(
            "long"
        )
        resolved.append(
            boundaries.filter(is_one_document).select(
                *_PLAN, threshold.alias("threshold")
            )
        )
        pending = boundaries.filter(~is_one_document).select(
            *_PLAN, "wanted", _prefix_bucket(F.col("first_key"), low_bits)
        )
        if pending.isEmpty():
            break
        bucketed = keyed_sizes.select(
            "source_key", "key", "size", _prefix_bucket(F.col("key"), low_bits)
        )
        keyed_sizes = materialize(
            lookup_join(bucketed, pending.select("cell"), "cell", "left_semi").drop(
                "cell"
            )
        )
    return resolved


def _prefix_bucket(key: Column, low_bits: int) -> Column:
    return F.xxhash64("source_key", F.shiftright(key, low_bits)).alias("cell")

"""Exact similarity join within document groups that may be too large for one task, such as a site's templated pages.

Shingles that occur in exactly the same documents are interchangeable, so they collapse into one *feature*, weighted by
shingle count. This reduces a templated page to about a dozen features while keeping all intersection sizes exact.

Oversized groups are split by recursive prefix filtering. With features sorted by ascending document frequency, two
similar documents must share one before either skips more weight than the threshold allows. Each document is therefore
replicated to one subgroup per feature that could be its next match, keeping only the features after that one. Splitting
continues while it reduces shuffle cost, and the remaining groups are compared in pairs of blocks of bounded size.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.numeric import total, has_variation
from fleetplace.llm.batches import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    spans_to_indices,
)
from fleetplace.llm.expressions import named_struct, running
from fleetplace.operators.skew import lookup_join
from fleetplace.runtime import materialize, spread, union_all

# A split must cut the shuffle cost to at most this fraction, which keeps the number of iterations logarithmic.
_MAX_SPLIT_COST_RATIO = 0.9


def is_similar(overlap, union_size, threshold: Fraction):
    """Check the Jaccard threshold for counts given as arrays or columns. Integer arithmetic keeps ties exact."""
    return overlap * threshold.denominator >= union_size * threshold.numerator


def link_groups(
    members: DataFrame, shingles: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return enough edges to connect all components that have similar documents in the same group.

    ``members`` has columns ``group``, ``doc_id``, ``component`` and ``n_shingles``. Ideally the group id is that of its
    *main* component, whose documents need not be compared with each other. ``shingles`` has one row per document and
    ``shingle``, with the document's id and component. Each block contains about ``block_size`` features.
    """
    # ``agreed`` is the feature weight known to be shared by every document in the group.
    initial_cols = {
        "is_main": F.col("component") == F.col("group"),
        "agreed": F.lit(0).cast("long"),
    }
    groups = members.join(_collect_shared_features(shingles), "doc_id").withColumns(
        initial_cols
    )
    leaves = []
    edges = []
    smallest_doc = F.min(F.struct("n_shingles", "component")).alias("smallest")
    while True:
        group_stats = (
            groups.groupBy("group")
            .agg(*_block_counts(block_size), smallest_doc)
            .filter(F.col("cost") > 0)
        )
        with_stats = materialize(lookup_join(groups, materialize(group_stats), "group"))
        oversized = with_stats.filter(F.col("blocks") > 1)
        if (
            oversized.isEmpty()
            or (
                to_split := _select_groups_to_split(oversized, threshold, block_size)
            ).isEmpty()
        ):
            return union_all(
                [*edges, _link_blocks(union_all([*leaves, with_stats]), threshold)]
            )
        leaves.append(lookup_join(with_stats, to_split, "group", "left_anti"))
        parents = lookup_join(oversized, to_split, "group", "left_semi")
        # Two documents that match without sharing another feature also both match the group's smallest document.
        union_size = (
            F.col("n_shingles") + F.col("smallest.n_shingles") - F.col("agreed")
        )
        is_linked = is_similar(F.col("agreed"), union_size, threshold)
        edges.append(
            parents.filter(is_linked).select(
                F.col("component").alias("doc_id"), "smallest.component"
            )
        )
        groups = _explode_subgroups(parents, threshold).drop("parent", "parent_cost")


def _collect_shared_features(shingles: DataFrame) -> DataFrame:
    """Collect each document's ``features`` that also occur in another component."""
    doc_shingles = materialize(shingles)
    doc_set_aggs = F.count("*").alias("holders"), F.bit_xor(F.xxhash64("doc_id")).alias(
        "holders_hash"
    )
    features = materialize(
        doc_shingles.groupBy("shingle")
        .agg(*doc_set_aggs, has_variation("component").alias("is_shared"))
        .filter("is_shared")
        .groupBy("holders", "holders_hash")
        .agg(F.min("shingle").alias("shingle"), F.count("*").alias("weight"))
    )
    sorted_by_frequency = F.sort_array(
        F.collect_list(F.struct("holders", "shingle", "weight"))
    )
    feature_list = F.transform(
        sorted_by_frequency, lambda feature: feature.dropFields("holders")
    ).alias("features")
    return materialize(
        lookup_join(doc_shingles, features, "shingle")
        .groupBy("doc_id")
        .agg(feature_list)
    )


def _block_counts(block_size: int) -> list[Column]:
    """Build group aggregates: ``blocks``, ``outer_blocks`` (outside the main component) and shuffle ``cost``."""
    row_size = F.size("features") + 1
    main_size = total(row_size, where=F.col("is_main"))
    outer_size = total(row_size, where=~F.col("is_main"))
    outer_blocks = F.ceil(outer_size / block_size)
    num_blocks = F.when(
        main_size + outer_size > block_size,
        outer_blocks + F.ceil(main_size / block_size),
    ).otherwise(1)
    cost = main_size.cast("double") * outer_blocks + outer_size.cast(
        "double"
    ) * F.greatest(num_blocks - 1, F.lit(1))
    return [
        num_blocks.alias("blocks"),
        outer_blocks.alias("outer_blocks"),
        F.when(has_variation("component"), cost).otherwise(0).alias("cost"),
    ]


def _select_groups_to_split(
    oversized: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return each ``group`` whose subgroups would have a substantially lower shuffle cost than its own block pairs."""
    return materialize(
        _explode_subgroups(oversized, threshold)
        .groupBy("parent", "parent_cost", "group")
        .agg(*_block_counts(block_size))
        .groupBy(F.col("parent").alias("group"), "parent_cost")
        .agg(F.sum("cost").alias("cost"))
        .filter(F.col("cost") <= _MAX_SPLIT_COST_RATIO * F.col("parent_cost"))
        .select("group")
    )


def _explode_subgroups(df: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each row into one row per feature that could be the next shared with a similar document in its group."""

    def can_meet_threshold(remaining_weight: Column) -> Column:
        bound = F.col("agreed") + remaining_weight
        return is_similar(
            bound,
            F.col("n_shingles") + F.greatest("smallest.n_shingles", bound) - bound,
            threshold,
        )

    suffix_weights = F.reverse(running(F.reverse("features.weight")))
    feature = F.col("features")[F.col("at")]
    return df.select(
        "*",
        F.posexplode(F.filter(suffix_weights, can_meet_threshold)).alias(
            "at", "remaining"
        ),
    ).select(
        F.col("group").alias("parent"),
        F.col("cost").alias("parent_cost"),
        F.xxhash64("group", feature["shingle"]).alias("group"),
        "doc_id",
        "component",
        "is_main",
        "n_shingles",
        (F.col("agreed") + feature["weight"]).alias("agreed"),
        F.slice("features", F.col("at") + 2, F.size("features")).alias("features"),
    )


def _link_blocks(df: DataFrame, threshold: Fraction) -> DataFrame:
    """Find edges with one task per single-block group or block pair, skipping pairs within the main component."""
    num_blocks = F.col("blocks")
    num_outer = F.col("outer_blocks")
    doc_hash = F.xxhash64("doc_id")
    in_main = F.col("is_main") & (num_blocks > 1)
    block = F.when(
        in_main, num_outer + F.pmod(doc_hash, num_blocks - num_outer)
    ).otherwise(F.pmod(doc_hash, num_outer))
    other_blocks = F.sequence(
        F.lit(0), F.when(in_main, num_outer).otherwise(num_blocks) - 1
    )
    task_key = named_struct(
        group=F.col("group"),
        one=F.least("block", "other"),
        another=F.greatest("block", "other"),
    )
    replicated = (
        df.select("*", block.alias("block"), F.explode(other_blocks).alias("other"))
        .filter((F.col("block") != F.col("other")) | (num_blocks == 1))
        .select(task_key.alias("task"), "component", "n_shingles", "agreed", "features")
    )

    def find_task_edges(task_rows: pa.Table) -> pa.Table:
        old_labels = task_rows["component"].to_numpy()
        new_labels = _merge_components(task_rows, threshold)
        return pa.table(
            {
                "doc_id": old_labels[old_labels != new_labels],
                "component": new_labels[old_labels != new_labels],
            }
        )

    return (
        spread(replicated, "task")
        .groupBy("task")
        .applyInArrow(find_task_edges, "doc_id bigint, component bigint")
    )


def _merge_components(table: pa.Table, threshold: Fraction) -> np.ndarray:
    """Return each row's component after merging the components of similar rows under the lowest id.

    Rows in the largest component are not probed, because their edges are found from the other endpoint.
    """
    labels, sizes, base_overlap = (
        table[name].to_numpy().copy() for name in ("component", "n_shingles", "agreed")
    )
    lists = table["features"].combine_chunks()
    counts, (features, weights) = lists.value_lengths().to_numpy(), map(
        np.asarray, lists.flatten().flatten()
    )
    _, feature_ids, doc_freqs = np.unique(
        features, return_inverse=True, return_counts=True
    )
    postings = sizes_to_segment_ids(counts)[np.argsort(feature_ids)]
    posting_offsets = sizes_to_offsets(doc_freqs)
    _, first_rows, component_sizes = np.unique(
        labels, return_index=True, return_counts=True
    )
    largest_component_row = first_rows[component_sizes.argmax()]
    feature_offsets = sizes_to_offsets(counts)
    for row in range(len(table)):
        if labels[row] != labels[largest_component_row]:
            span = slice(feature_offsets[row], feature_offsets[row + 1])
            freqs = doc_freqs[feature_ids[span]]
            matches = postings[
                spans_to_indices(posting_offsets[feature_ids[span]], freqs)
            ]
            overlap = base_overlap + np.bincount(
                matches, np.repeat(weights[span], freqs), len(table)
            ).astype(np.int64)
            linked = np.append(
                labels[is_similar(overlap, sizes[row] + sizes - overlap, threshold)],
                labels[row],
            )
            if linked.min() < linked.max():
                labels[np.isin(labels, linked)] = linked.min()
    return labels

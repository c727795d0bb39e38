"""Build a trie of conversation prefixes to find shared prefixes and the storage saved by deduplicating them.

1. Each turn is reduced to a hash and a size, and gets the 128-bit digest of the prefix it ends. No text is shuffled.
2. A count-min sketch prefilters the digests. A prefix with an estimated count of one has a single member, as do all
   its descendants. These *tails* make up most of a corpus, and their nodes are built within their own partitions.
3. Only the remaining prefixes are shuffled and grouped exactly. Map-side partial aggregation ensures that neither the
   root nor a system prompt shared by every conversation becomes a hot key.

Subtree sums need no recursion. Assign each node to its member with the smallest ID. A conversation's path is then
owned by other conversations down to some depth, and it *owns* the rest. A subtree consists of the nodes that the
members of its root own from that depth on.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.numeric import all_not_null
from fleetplace.llm.count_min import MAX_SKETCH_BYTES, CountMinSketch
from fleetplace.llm.expressions import null_to_empty, named_struct, hash128
from fleetplace.llm.sequences import Sequences, compute_group_digests
from fleetplace.operators.skew import lookup_join
from fleetplace.runtime import materialize, union_all

NODE_KEY_COLUMNS = ["conv_id", "depth"]

_HASH_FIELDS = ("high", "low")


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns, keyed by its smallest member ``conv_id`` and its ``depth``.

    ``nodes`` also has ``parent_conv_id`` (null for the root); ``n_convs``, the member count; ``n_children``;
    ``n_leaves`` and ``saved_bytes``, summed over the node and its descendants, where each node saves the size of its
    last text ``n_convs - 1`` times; ``n_ends`` and ``first_end``, the count and smallest ID of the members that end at
    the node; and the ``turn_hash`` of its last turn. For nodes where multiple conversations end, ``shared_ends`` has
    one row per ending ``member``.
    """

    nodes: DataFrame
    shared_ends: DataFrame

    def ends(self) -> DataFrame:
        """Map each conversation (``member``) to its terminal node. With the node texts, this can reconstruct it."""
        single_ends = self.nodes.filter(F.col("n_ends") == 1).select(
            *NODE_KEY_COLUMNS, F.col("first_end").alias("member")
        )
        return single_ends.unionByName(self.shared_ends)

    def with_texts(self, turns: DataFrame) -> DataFrame:
        """Join each node to the ``role`` and ``text`` of its last turn, using the turns the trie was built from."""
        turn_texts = turns.select(
            "conv_id",
            _turn_hash(),
            *(null_to_empty(name).alias(name) for name in ("role", "text")),
        )
        return self.nodes.join(
            turn_texts.distinct(), ["conv_id", "turn_hash"], "left"
        ).drop("turn_hash")

    def with_end_digests(self) -> DataFrame:
        """Add ``ends_sha256`` to each node: the hash of the ascending, comma-separated IDs of members ending there."""
        has_multiple_ends = F.col("n_ends") > 1
        single_end_id = null_to_empty(F.col("first_end").cast("string"))
        unshared_end_nodes = self.nodes.filter(~has_multiple_ends).withColumn(
            "sha256", F.sha2(single_end_id, 256)
        )
        shared_end_nodes = self.nodes.filter(has_multiple_ends).join(
            compute_group_digests(self.shared_ends, NODE_KEY_COLUMNS, "member"),
            NODE_KEY_COLUMNS,
        )
        return unshared_end_nodes.unionByName(shared_end_nodes).withColumnRenamed(
            "sha256", "ends_sha256"
        )


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    sketch_bytes: int = MAX_SKETCH_BYTES,
) -> PrefixTrie:
    """Build the trie of all conversations in ``turns``. Those listed only in ``conv_ids`` end at the root.

    Turns are ordered by ``turn``, nulls first. Ties are broken deterministically by content, and duplicate rows are
    kept. A null role or text is treated as empty, and texts and conversations may be of any length. Rows with a null
    ``conv_id`` are dropped, and other columns are ignored. Without conversations there is no root.
    ``sketch_bytes`` limits the sketch's broadcast size; it affects shuffle volume but never the result.
    """
    prefixes = materialize(_build_prefixes(turns, conv_ids))
    sketch = CountMinSketch(prefixes, "digest.high", sketch_bytes)
    is_unique = sketch.proves_single("digest.high")
    is_parent_unique = sketch.proves_single("parent.high")
    members = materialize(prefixes.filter(~is_unique))
    groups = materialize(
        members.groupBy("digest", "depth", "bytes_before").agg(
            F.min("conv_id").alias("conv_id"),
            F.bool_and("is_end").alias("is_leaf"),
            F.count_if("is_end").alias("n_ends"),
        )
    )
    has_tail_parent = is_parent_unique & (F.col("depth") > 0)
    tail_roots = materialize(prefixes.filter(is_unique & ~has_tail_parent))
    tail_descendants = _build_tail_nodes(
        prefixes.filter(is_unique & has_tail_parent)
    ).withColumn("parent_conv_id", F.col("conv_id"))

    unlinked_nodes = _build_grouped_nodes(
        members, _compute_node_ownership(groups, tail_roots)
    ).unionByName(_build_tail_nodes(tail_roots))
    parents = groups.select(
        F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    # An ungrouped parent has a single member, so it has the same conv_id as its child.
    parent_conv_id = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    linked_nodes = lookup_join(
        materialize(unlinked_nodes), parents, "parent", "left"
    ).withColumn("parent_conv_id", parent_conv_id)

    ending_members = members.filter("is_end").select(
        "digest", F.col("conv_id").alias("member")
    )
    shared_ends = lookup_join(
        ending_members,
        groups.filter(F.col("n_ends") > 1).select("digest", *NODE_KEY_COLUMNS),
        "digest",
    )
    return PrefixTrie(
        linked_nodes.unionByName(tail_descendants).drop("parent"),
        shared_ends.select(*NODE_KEY_COLUMNS, "member"),
    )


def _build_prefixes(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return one row per conversation and depth, starting at 0, with the prefix's ``digest`` and ``parent`` digest.

    A digest is the XOR of the hashes of each (depth, turn) pair. Unlike a hash chain, it can be computed in blocks,
    so no conversation has to be processed by a single task.
    """
    hashed_turns = turns.filter(all_not_null("conv_id")).select(
        F.col("conv_id").cast("long"),
        "turn",
        _turn_hash(),
        F.octet_length(null_to_empty("text")).alias("size"),
    )
    positional_hash = hash128("depth", "turn_hash")
    cumulative = (
        Sequences.of(hashed_turns, "conv_id", ["turn", "turn_hash"])
        .running({"depth": F.lit(1), "bytes": F.col("size")})
        .running(
            {field: positional_hash[field] for field in _HASH_FIELDS},
            F.bit_xor,
            lambda acc, x: acc.bitwiseXOR(x),
        )
    )
    non_root_prefixes = cumulative.rows.select(
        "conv_id",
        "depth",
        F.struct(*_HASH_FIELDS).alias("digest"),
        named_struct(
            **{
                field: F.col(field).bitwiseXOR(positional_hash[field])
                for field in _HASH_FIELDS
            }
        ).alias("parent"),
        (F.col("depth") == F.col("group_size")).alias("is_end"),
        (F.col("bytes") - F.col("size")).alias("bytes_before"),
        "bytes",
        "turn_hash",
    )
    conv_id_sources = [hashed_turns.select("conv_id", F.lit(False).alias("is_end"))]
    if conv_ids is not None:
        conv_id_sources.append(
            conv_ids.filter(all_not_null("conv_id")).select(
                "conv_id", F.lit(True).alias("is_end")
            )
        )
    zero = F.lit(0).cast("long")
    roots = (
        union_all(conv_id_sources)
        .groupBy("conv_id")
        .agg(F.bool_and("is_end").alias("is_end"))
    )
    zero_digests = dict.fromkeys(
        ["digest", "parent"], named_struct(**dict.fromkeys(_HASH_FIELDS, zero))
    )
    roots = roots.withColumns(
        zero_digests | dict.fromkeys(["depth", "bytes_before", "bytes"], zero)
    )
    return non_root_prefixes.unionByName(roots, allowMissingColumns=True)


def _compute_node_ownership(groups: DataFrame, tail_roots: DataFrame) -> DataFrame:
    """Return, per owning conversation, its first owned node's depth and byte offset, and whether it owns a leaf."""
    columns = ["conv_id", "depth", "bytes_before"]
    owned_nodes = groups.select(*columns, "is_leaf").union(
        tail_roots.select(*columns, F.lit(True))
    )
    return owned_nodes.groupBy("conv_id").agg(
        F.min("depth").alias("owns_from"),
        F.min("bytes_before").alias("bytes_above"),
        F.bool_or("is_leaf").alias("owns_leaf"),
    )


def _build_grouped_nodes(members: DataFrame, ownership: DataFrame) -> DataFrame:
    # If a conversation owns no nodes, all its turns are duplicates, and each of them appears in members.
    conv_stats = (
        members.groupBy("conv_id")
        .agg(F.max("bytes").alias("most"))
        .join(ownership, "conv_id", "left")
    )
    duplicate_bytes = F.coalesce("bytes_above", "most")
    return (
        lookup_join(members, materialize(conv_stats), "conv_id")
        .groupBy("digest", "parent", "depth", "turn_hash")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.count_if(
                ~F.col("is_end") & (F.col("owns_from") <= F.col("depth") + 1)
            ).alias("n_children"),
            F.count_if("owns_leaf").alias("n_leaves"),
            F.sum(F.greatest(duplicate_bytes - F.col("bytes_before"), F.lit(0))).alias(
                "saved_bytes"
            ),
            F.count_if("is_end").alias("n_ends"),
            F.min(F.when(F.col("is_end"), F.col("conv_id"))).alias("first_end"),
        )
        .drop("digest")
    )


def _build_tail_nodes(prefixes: DataFrame) -> DataFrame:
    is_end = F.col("is_end")
    counts = {
        "n_convs": 1,
        "n_children": ~is_end,
        "n_leaves": 1,
        "saved_bytes": 0,
        "n_ends": is_end,
    }
    return prefixes.select(
        *NODE_KEY_COLUMNS,
        "parent",
        "turn_hash",
        *(F.lit(count).cast("long").alias(name) for name, count in counts.items()),
        F.when(is_end, F.col("conv_id")).alias("first_end"),
    )


def _turn_hash() -> Column:
    return hash128(null_to_empty("role"), null_to_empty("text")).alias("turn_hash")

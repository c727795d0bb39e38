"""Store conversations as a prefix trie, which deduplicates shared prefixes, and restore them from it.

The nodes that belong to one conversation form a *branch*, and a path from the root consists of a few branch *segments*.
Paths are resolved by pointer doubling on ids alone, so n forks take log n joins. One final join fetches the texts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplace.llm.expressions import named_struct
from fleetplace.llm.prefix_trie import NODE_KEY_COLUMNS, build_trie
from fleetplace.operators.skew import Salting, lookup_join
from fleetplace.runtime import RollingTable, releases_scratch
from fleetplace.sources.tables import read_table, write_tables

NODES, ENDS = "trie_nodes", "trie_ends"

# Join each branch in blocks of 2**6 nodes, so that a very long conversation is restored across many tasks.
_BLOCK_BITS = 6


def store_conversations(turns: DataFrame, folder: str) -> None:
    """Write the trie nodes with their texts, and each conversation's end node. Rows are handled as in ``build_trie``."""
    trie = build_trie(turns)
    nodes = (
        trie.with_texts(turns)
        .filter(F.col("depth") > 0)
        .select(*NODE_KEY_COLUMNS, "parent_conv_id", "role", "text")
    )
    write_tables(turns.sparkSession, {NODES: nodes, ENDS: trie.ends()}, folder)


def restore_conversations(
    spark: SparkSession, folder: str, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``role`` and ``text`` for all stored conversations, or for those in ``conv_ids``.

    Turns are renumbered in order from 0, and null roles and texts are restored as empty strings. Prefixes shared by
    very many conversations are salted to avoid join skew. An empty archive yields no rows.
    """
    nodes = read_table(spark, folder, NODES)
    ends = read_table(spark, folder, ENDS)
    if conv_ids is not None:
        ends = ends.join(
            conv_ids.select(F.col("conv_id").alias("member")).distinct(),
            "member",
            "semi",
        )
    blocks = F.explode(F.sequence(F.lit(0), F.shiftright("up_to", _BLOCK_BITS)))
    segments = _resolve_path_segments(nodes, ends).withColumn("block", blocks)
    keyed_segments = segments.select(
        "member", "up_to", F.struct("branch", "block").alias("place")
    )
    keyed_nodes = nodes.withColumn(
        "place",
        named_struct(branch=F.col("conv_id"), block=F.shiftright("depth", _BLOCK_BITS)),
    )
    joined = Salting.for_records(keyed_segments, "place").join(
        keyed_segments, keyed_nodes, ["place"], "inner"
    )
    path_nodes = joined.filter(F.col("depth") <= F.col("up_to"))
    return path_nodes.select(
        F.col("member").alias("conv_id"),
        (F.col("depth") - 1).alias("turn"),
        "role",
        "text",
    )


@releases_scratch
def _resolve_path_segments(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Return each ``branch`` on the path of each ``member``, with the path's maximum depth on it as ``up_to``.

    After k iterations, the 2**k deepest segments of every path are resolved, and ``forks`` maps each branch to its
    ancestor 2**k branches up.
    """
    fork_nodes = nodes.filter(
        (F.col("depth") > 1) & (F.col("parent_conv_id") != F.col("conv_id"))
    )
    forks_table = RollingTable()
    segments_table = RollingTable()
    forks = forks_table.replace(
        fork_nodes.selectExpr(
            "conv_id AS branch", "parent_conv_id AS above", "depth - 1 AS up_to"
        )
    )
    segments = ends.select("member", *NODE_KEY_COLUMNS).toDF(
        "member", "branch", "up_to"
    )
    while not forks.isEmpty():
        segments = segments_table.replace(
            segments.union(_join_ancestor_branches(segments["member", "branch"], forks))
        )
        forks = forks_table.replace(
            _join_ancestor_branches(forks["branch", "above"], forks).toDF(
                *forks.columns
            )
        )
    return segments


def _join_ancestor_branches(pairs: DataFrame, forks: DataFrame) -> DataFrame:
    """Join (id, branch) pairs to ``forks``, returning each id with its ancestor branch and fork depth."""
    return lookup_join(pairs.toDF("id", "branch"), forks, "branch").select(
        "id", "above", "up_to"
    )

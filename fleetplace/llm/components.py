"""Large-star/small-star connected components (Kiveris et al., "Connected Components in MapReduce and Beyond")."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplace.operators.skew import lookup_join
from fleetplace.runtime import RollingTable


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``doc_id`` in a two-column edge list with the minimum id connected to it, as ``component``.

    The minimum id of each component has no output row. Duplicate edges, reversed edges and self-loops are allowed.
    The number of iterations is roughly logarithmic in the longest path. Each iteration uses an aggregation with
    map-side combine and skew-aware joins, and is materialized.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("doc_id"), F.least(src, dst).alias("component")
    )
    edges_table = RollingTable()
    min_neighbours_table = RollingTable()
    is_small_star = False
    while True:
        edges = edges_table.replace(
            edges.filter(F.col("doc_id") != F.col("component")).distinct()
        )
        min_neighbours = min_neighbours_table.replace(
            edges.groupBy("doc_id").agg(F.min("component").alias("lowest"))
        )
        two_hop_edges = lookup_join(
            edges,
            min_neighbours.withColumnRenamed("doc_id", "component"),
            "component",
            "left",
        )
        num_edges, has_chains = two_hop_edges.agg(
            F.count("*"), F.count("lowest") > 0
        ).first()
        has_multiple_parents = num_edges > min_neighbours.count()
        if not has_chains and not has_multiple_parents:
            return edges
        # Alternate between small-star, which connects a node's smaller neighbours, and large-star, which shortens chains.
        is_small_star = has_multiple_parents and not (has_chains and is_small_star)
        if is_small_star:
            endpoints = F.explode(F.array("doc_id", "component")).alias("doc_id")
            edges = lookup_join(edges, min_neighbours, "doc_id").select(
                endpoints, F.col("lowest").alias("component")
            )
        else:
            edges = two_hop_edges.select(
                "doc_id", F.coalesce("lowest", "component").alias("component")
            )

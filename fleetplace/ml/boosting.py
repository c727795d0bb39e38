"""Gradient-boosted regression trees with squared loss, trained from histograms aggregated over all examples.

``GBTRegressor`` holds several objects per example and caches new ones for every tree. This module caches examples as
array blocks and runs one job with few tasks per tree level. Binning, gains and tie-breaking follow MLlib, so the trees
match MLlib's and are returned as an MLlib model. For large nodes, only the lower-weight child is aggregated; its
sibling's histogram is derived by subtraction from the parent's.
"""

import json
import math
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplace.ml import histograms
from fleetplace.runtime import create_scratch_folder, create_small_df

cloudpickle.register_pickle_by_value(histograms)

_BIN_EDGE_SAMPLE_SIZE = 10_000
_NODES_PER_PASS = 64
_SUMS_PER_MERGE = 64
# Nodes below this weight are aggregated directly: their splits often tie, and MLlib's rounding breaks the tie.
_MIN_DERIVED_WEIGHT = 50_000
# Likewise for nodes below this fraction of the parent's sum of squares, where subtraction would lose precision.
_MIN_DERIVED_SQUARES = 1e-3
# Recompute predictions from the base blocks after this many trees to keep the RDD lineage short.
_TREES_PER_CHAIN = 10
_SAVED_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


@dataclass(frozen=True)
class _Tree:
    """A tree's ``splits``, their ``gains``, and per-node ``sums``: weighted count, target sum and sum of squares."""

    splits: list[tuple[int, int, int]]
    gains: list[float]
    sums: np.ndarray

    @property
    def means(self) -> np.ndarray:
        return self.sums[:, 1] / self.sums[:, 0]


def find_bin_edges(train_df: DataFrame, bins: int, seed: int) -> list[np.ndarray]:
    """Return the bin edges for each feature. Input columns must be the features, then ``label`` and ``weight``.

    Edges are weighted quantiles of a bounded sample. The JVM sampler is needed to reproduce the sample that MLlib
    draws for the same partitions and seed.
    """
    spark, (count, total_weight) = (
        train_df.sparkSession,
        train_df.agg(F.count("*"), F.sum("weight")).first(),
    )
    fraction = min(max(bins**2, _BIN_EDGE_SAMPLE_SIZE) / count, 1.0)
    if fraction < 1:
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sample_rdd = train_df._jdf.javaRDD().sample(False, fraction, sample_seed)
        train_df = DataFrame(
            spark._jsparkSession.createDataFrame(sample_rdd, train_df._jdf.schema()),
            spark,
        )
    *features, _, weights = (column.to_numpy() for column in train_df.toArrow().columns)
    return [
        _compute_bin_edges(values, weights, fraction * total_weight, min(bins, count))
        for values in features
    ]


def fit_boosted_trees(
    train_df: DataFrame,
    cuts: list[np.ndarray],
    trees: int,
    depth: int,
    step_size: float,
) -> GBTRegressionModel:
    """Fit the first tree to all labels and each subsequent tree to twice the residuals, weighted by ``step_size``."""
    if trees < 1 or depth < 0 or not 0 < step_size <= 1:
        raise ValueError(
            "Boosting needs a tree, a depth of 0 or more, and a step above 0 and up to 1."
        )
    packed = train_df.mapInArrow(
        partial(histograms.pack, cuts), histograms.PACKED_SCHEMA
    )
    base_rdd = packed.rdd.map(partial(histograms.unpack, cuts)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    weights = [1.0, *[step_size] * (trees - 1)]
    cached = [base_rdd]
    fitted = []
    updates = []
    try:
        for weight in weights:
            if fitted:
                rdd, pending = (
                    (cached[-1], updates[-1:])
                    if len(fitted) % _TREES_PER_CHAIN
                    else (base_rdd, updates[:])
                )
                cached.append(
                    rdd.map(partial(histograms.add_trees, pending)).persist(
                        StorageLevel.MEMORY_AND_DISK
                    )
                )
            fitted.append(
                _grow_tree(cached[-1], cuts, depth, factor=2.0 if fitted else 1.0)
            )
            updates.append((fitted[-1].splits, fitted[-1].means * weight))
            if len(cached) > 2:
                cached.pop(1).unpersist()
    finally:
        for blocks in cached:
            blocks.unpersist()
    params = {"impurity": "variance", "maxDepth": depth}
    return _to_mllib_model(
        train_df.sparkSession,
        fitted,
        weights,
        cuts,
        params,
        {"maxIter": trees, "stepSize": step_size},
    )


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, bins: int
) -> np.ndarray:
    """Return edges at midpoints between distinct values. As in MLlib, missing sample weight goes to the value 0."""
    values, weights = values[values != 0], weights[values != 0]
    if (zero_weight := expected_weight - weights.sum()) > 100 * np.finfo(
        float
    ).eps * len(values):
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    cum_weights = np.bincount(inverse, weights).cumsum().tolist()
    if len(midpoints) < bins:
        return midpoints
    edges, target = [], expected_weight / bins
    for midpoint, before, after in zip(
        midpoints, cum_weights[:-1], cum_weights[1:], strict=True
    ):
        if abs(before - target) < abs(after - target):
            edges.append(midpoint)
            target += expected_weight / bins
    return np.array(edges)


def _grow_tree(blocks: RDD, cuts: list[np.ndarray], depth: int, factor: float) -> _Tree:
    bins = max(map(len, cuts)) + 1
    first_splittable = np.argmax([len(edges) > 0 for edges in cuts])
    reduce_depth = max(
        math.ceil(math.log(blocks.getNumPartitions(), _SUMS_PER_MERGE)), 1
    )
    splits = []
    gains = []
    sums = []
    levels = [0]
    queue = [0]
    parent_hists = {}
    while queue:
        nodes, queue = queue[:_NODES_PER_PASS], queue[_NODES_PER_PASS:]
        derived = [
            node for node in nodes if node in parent_hists and _sibling(node) in nodes
        ]
        direct = [node for node in nodes if node not in derived]
        aggregated = blocks.map(
            partial(histograms.sums, splits[:], direct, bins, factor)
        ).treeReduce(add, reduce_depth)
        hists = dict(zip(direct, aggregated, strict=True))
        hists |= {
            node: _subtract_histogram(parent_hists.pop(node), hists[_sibling(node)])
            for node in derived
        }
        for node in nodes:
            left = hists[node].cumsum(axis=-1)
            right = left[..., -1:] - left
            sums = sums or [(left + right)[:, first_splittable, 0]]
            candidate_gains = _compute_split_gains(sums[node], left, right)
            feature, split_bin = divmod(int(candidate_gains.argmax()), bins)
            if candidate_gains.max() <= 0 or levels[node] == depth:
                continue
            splits.append((node, feature, split_bin))
            gains.append(float(candidate_gains.max()))
            for side in (left, right):
                sums.append(side[:, feature, split_bin])
                levels.append(levels[node] + 1)
                if (
                    levels[-1] < depth
                    and abs(_variance(sums[-1])) >= np.finfo(float).eps
                ):
                    queue.append(len(sums) - 1)
            heavier = len(sums) - (2 if sums[-2][0] > sums[-1][0] else 1)
            if (
                sums[heavier][0] >= _MIN_DERIVED_WEIGHT
                and sums[heavier][2] >= _MIN_DERIVED_SQUARES * sums[node][2]
            ):
                parent_hists[heavier] = hists[node]
    return _Tree(splits, gains, np.array(sums))


def _sibling(node: int) -> int:
    return node + 1 if node % 2 else node - 1


def _subtract_histogram(parent: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Subtract a child's (moment, feature, bin) histogram from its parent's, zeroing rounding error in empty bins."""
    return np.where(parent[0] > part[0], parent - part, 0.0)


def _compute_split_gains(
    parent: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the variance reduction of each split, or -inf if either child would be empty."""
    weight = left[0] + right[0]
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            _variance(parent)
            - left[0] / weight * _variance(left)
            - right[0] / weight * _variance(right)
        )
    return np.where((left[0] > 0) & (right[0] > 0), gains, -np.inf)


def _variance(sums: np.ndarray) -> np.ndarray:
    return (sums[2] - sums[1] * sums[1] / sums[0]) / sums[0]


def _to_mllib_model(
    spark: SparkSession,
    trees: list[_Tree],
    weights: list[float],
    cuts: list[np.ndarray],
    of_tree: dict,
    of_all: dict,
) -> GBTRegressionModel:
    """Write the trees and params in MLlib's model format and load them, the only way MLlib accepts prebuilt trees."""

    def build_metadata(name: str, params: dict, **extra: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{name}",
            "uid": name,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "timestamp": 0,
                "paramMap": params,
                "defaultParamMap": {},
                **extra,
            }
        )

    nodes = []
    for tree_id, tree in enumerate(trees):
        internal_nodes = {
            node: (
                gain,
                2 * i + 1,
                2 * i + 2,
                (feature, [float(cuts[feature][split_bin])], -1),
            )
            for i, ((node, feature, split_bin), gain) in enumerate(
                zip(tree.splits, tree.gains, strict=True)
            )
        }
        for node, (mean, sums) in enumerate(
            zip(tree.means.tolist(), tree.sums.tolist(), strict=True)
        ):
            split = internal_nodes.get(node, (-1.0, -1, -1, (-1, [], -1)))
            nodes.append(
                (tree_id, (node, mean, _variance(sums), sums, round(sums[0]), *split))
            )
    tree_metadata = [
        (i, build_metadata("DecisionTreeRegressionModel", of_tree), w)
        for i, w in enumerate(weights)
    ]
    model_metadata = build_metadata(
        "GBTRegressionModel",
        of_tree | of_all,
        numFeatures=len(cuts),
        numTrees=len(trees),
    )
    outputs = {
        "metadata": ([(model_metadata,)], "value string", "text"),
        "treesMetadata": (
            tree_metadata,
            "treeID int, metadata string, weights double",
            "parquet",
        ),
        "data": (nodes, _SAVED_NODES_SCHEMA, "parquet"),
    }
    folder = create_scratch_folder(spark)
    for name, (rows, schema, file_format) in outputs.items():
        create_small_df(spark, rows, schema).coalesce(1).write.save(
            f"{folder}/{name}", file_format
        )
    return GBTRegressionModel.load(folder)

"""Executor-side operations on blocks of training examples for histogram-based gradient boosting.

A *block* is a tuple of the examples' per-feature bin indices, labels, weights and current predictions. A tree's
*splits* are (node, feature, last bin of the left child) tuples; split n creates nodes 2n + 1 and 2n + 2.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

PACKED_SCHEMA = "bins binary, label binary, weight binary"
_ROWS_PER_BLOCK = 50_000


def pack(
    cuts: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin a partition's (features..., label, weight) rows and yield one ``PACKED_SCHEMA`` row per block."""
    if not (batches := list(batches)):
        return
    for batch in (
        pa.Table.from_batches(batches).combine_chunks().to_batches(_ROWS_PER_BLOCK)
    ):
        *features, label, weight = (column.to_numpy() for column in batch.columns)
        bins = np.array(list(map(np.searchsorted, cuts, features)), _bin_dtype(cuts))
        yield pa.record_batch(
            {
                "bins": [bins.tobytes()],
                "label": [label.tobytes()],
                "weight": [weight.tobytes()],
            }
        )


def unpack(cuts: Sequence[np.ndarray], row: Sequence[bytes]) -> tuple:
    """Deserialize a packed row into a block with predictions initialized to zero.

    Integer weights are downcast to the smallest dtype that fits, because every pass reads the block.
    """
    label, weight = map(np.frombuffer, row[1:])
    if np.array_equal(
        downcast_weight := weight.astype(np.min_scalar_type(int(weight.max()))), weight
    ):
        weight = downcast_weight
    return (
        np.frombuffer(row[0], _bin_dtype(cuts)).reshape(len(cuts), -1),
        label,
        weight,
        np.zeros(len(label)),
    )


def add_trees(trees: Sequence[tuple[list, np.ndarray]], block: tuple) -> tuple:
    """Return the block with each tree's output added to its predictions. Trees are (splits, node values) pairs."""
    bins, label, weight, prediction = block
    for splits, node_values in trees:
        prediction = prediction + node_values.take(_assign_rows_to_nodes(bins, splits))
    return bins, label, weight, prediction


def sums(
    splits: list, nodes: Sequence[int], width: int, factor: float, block: tuple
) -> np.ndarray:
    """Build histograms of the target's weighted count, sum and sum of squares, indexed by (node, moment, feature, bin).

    The target is the residual times ``factor``.
    """
    bins, label, weight, prediction = block
    residual, size = label - prediction, len(nodes) * width
    offsets = np.full(2 * len(splits) + 1, size)
    offsets[nodes] = np.arange(0, size, width)
    offsets = offsets.take(_assign_rows_to_nodes(bins, splits))
    if len(active_rows := np.flatnonzero(offsets < size)) < len(offsets):
        bins, weight, residual, offsets = (
            arr.take(active_rows, axis=-1) for arr in (bins, weight, residual, offsets)
        )
    weight, target = weight.astype(float), factor * residual
    moments = weight, weight * target, weight * target * target
    histograms = np.empty((len(nodes), len(moments), len(bins), width))
    for feature, feature_bins in enumerate(bins):
        flat_indices = offsets + feature_bins
        for moment_index, moment in enumerate(moments):
            histograms[:, moment_index, feature] = np.bincount(
                flat_indices, moment, size
            ).reshape(-1, width)
    return histograms


def _assign_rows_to_nodes(bins: np.ndarray, splits: list) -> np.ndarray:
    nodes = np.zeros(bins.shape[1], np.min_scalar_type(2 * len(splits)))
    for split_index, (node, feature, last_left_bin) in enumerate(splits):
        nodes += (nodes == node) * (
            nodes.dtype.type(2 * split_index + 1 - node)
            + (bins[feature] > last_left_bin)
        )
    return nodes


def _bin_dtype(cuts: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, cuts)))

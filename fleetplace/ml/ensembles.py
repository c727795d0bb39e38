"""Array representation of saved boosted trees for staged predictions and Shapley values, which MLlib lacks."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa

# Leaves share most of their path conditions, so the row masks are cached. Each mask takes one byte per row.
_CONDITION_CACHE_SIZE = 512


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble flattened into node arrays, with each tree's root index in ``roots``.

    A row goes ``left`` if its ``feature`` is at most the ``threshold``, and a leaf points to itself. ``value`` is a
    leaf's contribution to the prediction, and ``cover`` counts the training rows that reached a node.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table, tree_weights: Sequence[float]) -> "Ensemble":
        """Build an ensemble from a node table keyed by ``tree`` and ``id``, in which leaves have negative child IDs."""
        nodes = nodes.sort_by([("tree", "ascending"), ("id", "ascending")])
        cols = {name: nodes[name].to_numpy() for name in nodes.column_names}
        roots = np.flatnonzero(cols["id"] == 0)
        left, right = (
            roots[cols["tree"]] + np.where(cols[side] < 0, cols["id"], cols[side])
            for side in ("left", "right")
        )
        value = cols["prediction"] * np.array(tree_weights)[cols["tree"]]
        return cls(
            roots, cols["feature"], cols["threshold"], left, right, value, cols["cover"]
        )

    def staged_predictions(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the cumulative prediction after each tree, with shape (rows, trees)."""
        nodes = np.tile(self.roots, (len(feature_matrix), 1))
        while (self.left[nodes] != nodes).any():
            goes_left = (
                np.take_along_axis(feature_matrix, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(goes_left, self.left[nodes], self.right[nodes])
        return self.value[nodes].cumsum(axis=1)

    def leaves(self) -> Iterator[tuple[float, dict[int, tuple[float, float, float]]]]:
        """Yield each leaf's value and its path, as a map of feature to (lower bound, upper bound, cover fraction)."""
        stack = [(root, {}) for root in self.roots]
        while stack:
            node, path = stack.pop()
            if self.left[node] == node:
                yield self.value[node], path
                continue
            feature = self.feature[node]
            threshold = self.threshold[node]
            low, high, fraction = path.get(feature, (-np.inf, np.inf, 1.0))
            for child, bounds in (
                (self.left[node], (low, min(high, threshold))),
                (self.right[node], (max(low, threshold), high)),
            ):
                stack.append(
                    (
                        child,
                        path
                        | {
                            feature: (
                                *bounds,
                                fraction * self.cover[child] / self.cover[node],
                            )
                        },
                    )
                )


class ShapleyTables:
    """Lookup tables for exact Shapley values. A split on an absent feature weights both branches by training cover.

    The value of a feature coalition is a sum over leaves, and a leaf's term depends only on which of its few path
    conditions a row satisfies. Each leaf's Shapley values are therefore precomputed for every such pattern
    (Yang, "Fast TreeSHAP"), so explaining a row takes one lookup per leaf. ``base`` is the empty coalition's value.

    With a ``team_size`` of 2, the values are pairwise Shapley interaction indices (Grabisch and Roubens): the change
    in one feature's marginal contribution when the other is present.
    """

    def __init__(self, ensemble: Ensemble, team_size: int = 1):
        self.base = 0.0
        self._team_size = team_size
        self._leaves = []
        coalition_tables = {}
        for value, path in ensemble.leaves():
            lower_bounds, upper_bounds, cover_fractions = (
                np.array(list(path.values())).reshape(-1, 3).T
            )
            self.base += float(value * cover_fractions.prod())
            if len(path) not in coalition_tables:
                coalition_tables[len(path)] = _build_coalition_tables(
                    len(path), team_size
                )
            is_member, is_subset, weights = coalition_tables[len(path)]
            payoffs = (
                is_subset
                * value
                * np.where(is_member, 1.0, cover_fractions).prod(axis=1)
            )
            self._leaves.append(
                (
                    list(path),
                    lower_bounds,
                    upper_bounds,
                    np.einsum("ps,sf->fp", payoffs, weights).copy(),
                )
            )

    def contributions(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return each row's per-feature contributions relative to ``base``.

        If ``team_size`` exceeds 1, return one interaction index per feature combination, in lexicographic order.
        """
        columns = np.ascontiguousarray(feature_matrix.T)
        sums = {
            frozenset(group): np.zeros(len(feature_matrix))
            for group in combinations(range(len(columns)), self._team_size)
        }

        @lru_cache(_CONDITION_CACHE_SIZE)
        def evaluate_condition(feature: int, low: float, high: float) -> np.ndarray:
            return ((low < columns[feature]) & (columns[feature] <= high)).view(
                np.uint8
            )

        for features, lower_bounds, upper_bounds, table in self._leaves:
            patterns = np.zeros(
                len(feature_matrix), np.min_scalar_type(2 ** len(features) - 1)
            )
            for condition in zip(
                features[::-1], lower_bounds[::-1], upper_bounds[::-1], strict=True
            ):
                patterns += patterns + evaluate_condition(*condition)
            patterns = patterns.astype(np.intp)
            for group, values_by_pattern in zip(
                combinations(features, self._team_size), table, strict=True
            ):
                sums[frozenset(group)] += values_by_pattern.take(patterns, mode="wrap")
        return np.column_stack(list(sums.values()))


def _build_coalition_tables(
    num_features: int, team_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the membership, subset and per-feature-group Shapley weight matrices, indexed by coalition bitmask."""
    coalitions = np.arange(2**num_features)
    is_member = (coalitions[:, None] >> np.arange(num_features) & 1).astype(bool)
    groups = np.array(
        list(combinations(range(num_features), team_size)), np.intp
    ).reshape(-1, team_size)
    num_in_group = is_member[:, groups].sum(axis=2)
    num_others = num_features - team_size
    denominators = np.array(
        [(num_others + 1) * comb(num_others, size) for size in range(num_others + 1)],
        float,
    )
    weights = (-1) ** (team_size - num_in_group) / denominators[
        is_member.sum(axis=1, keepdims=True) - num_in_group
    ]
    return is_member, (coalitions[:, None] & coalitions) == coalitions, weights

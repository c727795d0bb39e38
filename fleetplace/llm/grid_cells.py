"""Exact nearest-neighbour search over a codebook for integer points, accelerated by a coarse grid.

An entry is dominated in a grid cell, and can be pruned, if its minimum distance to the cell's bounding box exceeds
another entry's maximum distance. The remaining candidates are computed once per cell and cached, and each point is
compared only with the candidates for its cell.
"""

import numpy as np

from fleetplace.llm.batches import run_start_mask

_CACHE_BYTES = 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Cell width, in standard deviations of the entries. Smaller cells have fewer candidates but a lower cache hit rate.
_CELL_WIDTH_STDDEVS = 0.5


class CellCache:
    """Fixed-size, direct-mapped cache of the candidate ``entries`` for recently seen cells.

    Each slot stores its cell's coordinates, so a hash collision causes an eviction and never a false cache hit.
    """

    def __init__(self, entries: np.ndarray, cache_bytes: int = _CACHE_BYTES):
        self._entries = entries
        self._side = (
            max(1, int(_CELL_WIDTH_STDDEVS * entries.std(axis=0).mean()))
            if entries.size
            else 1
        )
        mask_bytes = -(-len(entries) // 8)
        num_slots = max(1, cache_bytes // (entries[0].nbytes + mask_bytes))
        self._cells = np.zeros((num_slots, entries.shape[1]), np.int64)
        # Every cell has at least one candidate, so an all-zero mask marks an empty slot.
        self._masks = np.zeros((num_slots, mask_bytes), np.uint8)
        self.cells_examined = 0

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each point's nearest entry and its squared distance. Ties go to the lowest index."""
        rows, entry_indices = np.nonzero(self.candidates(points))
        distances = _squared_norms(points[rows] - self._entries[entry_indices])
        min_distances = np.minimum.reduceat(
            distances, np.flatnonzero(run_start_mask(rows))
        )
        min_indices = np.flatnonzero(distances == min_distances[rows])
        return (
            entry_indices[min_indices[run_start_mask(rows[min_indices])]],
            min_distances,
        )

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """Return a mask per point of the entries that could be nearest to some location in its cell."""
        cells = points // self._side
        hashes = _hash_cells(cells)
        slots = (hashes >> np.uint64(32)).astype(np.int64) % len(self._cells)
        masks = self._masks[slots]
        misses = np.flatnonzero(
            ~masks.any(axis=1) | (self._cells[slots] != cells).any(axis=1)
        )
        if len(misses):
            misses = misses[np.argsort(hashes[misses])]
            is_first = np.append(
                True, (cells[misses[1:]] != cells[misses[:-1]]).any(axis=1)
            )
            masks[misses] = self._undominated(cells[misses[is_first]])[
                np.cumsum(is_first) - 1
            ]
            to_cache = misses[np.unique(slots[misses], return_index=True)[1]]
            self._cells[slots[to_cache]], self._masks[slots[to_cache]] = (
                cells[to_cache],
                masks[to_cache],
            )
        return np.unpackbits(masks, axis=1, count=len(self._entries)).view(bool)

    def _undominated(self, cells: np.ndarray) -> np.ndarray:
        self.cells_examined += len(cells)
        lower_deltas = (cells * self._side)[:, None] - self._entries
        upper_deltas = lower_deltas + (self._side - 1)
        min_distances = _squared_norms(
            np.maximum(np.maximum(lower_deltas, -upper_deltas), 0)
        )
        max_distances = _squared_norms(np.maximum(-lower_deltas, upper_deltas))
        return np.packbits(
            min_distances <= max_distances.min(axis=1, keepdims=True), axis=1
        )


def _hash_cells(cells: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(cells), np.uint64)
    for coordinates in cells.T.astype(np.uint64):
        hashes = (hashes ^ (hashes >> np.uint64(32)) ^ coordinates) * _HASH_MULTIPLIER
    return hashes


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    """Sum the squares over the last axis, falling back to Python integers if int64 could overflow."""
    max_abs = max(int(differences.max(initial=0)), -int(differences.min(initial=0)))
    if max_abs**2 * differences.shape[-1] >= 2**63:
        return (differences.astype(object) ** 2).sum(axis=-1)
    return np.einsum("...i,...i", differences, differences)

"""Binary quantization of vectors, and a multi-index that finds all codes within a Hamming radius.

Codes are learned by iterative quantization (Gong and Lazebnik), and searched by multi-index hashing (Norouzi,
Punjani and Fleet).
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from fleetplace.llm.batches import sizes_to_offsets, spans_to_indices

_MAX_AXES = 64
_ROTATION_STEPS = 10
# Maximum number of sample vectors used to estimate how much nearest-neighbour distance the projection preserves.
_TRIAL_QUERIES = 256


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes a centred vector as the signs of its principal components under several learned rotations.

    ``visible`` is an approximate upper bound on the ratio of projected to full distance between nearest neighbours.
    """

    mean: np.ndarray
    axes: np.ndarray
    rotations: np.ndarray
    visible: float

    @classmethod
    def fit(cls, sample: np.ndarray, num_rotations: int, seed: int) -> "BinaryCoder":
        """Fit the principal axes, then fit each rotation on its own sample split to minimize quantization error."""
        mean = sample.mean(axis=0)
        rng = np.random.RandomState(seed)
        centred = (sample - mean) / (np.abs(sample - mean).max() or 1)
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, ::-1][:, :_MAX_AXES]
        rotations = []
        for split in np.array_split(centred @ axes, num_rotations):
            rotation = np.linalg.qr(rng.standard_normal((axes.shape[1],) * 2)).Q
            for _ in range(_ROTATION_STEPS if len(split) > len(rotation) else 0):
                u, _, vt = np.linalg.svd(split.T @ np.sign(split @ rotation))
                rotation = u @ vt
            rotations.append(rotation)
        return cls(
            mean,
            axes.copy(),
            np.hstack(rotations),
            _estimate_projection_ratio(np.unique(centred, axis=0), axes),
        )

    def to_bytes(self) -> bytes:
        """Serialize the coder for storage in a binary column."""
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "BinaryCoder":
        """Deserialize a coder written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    @property
    def bits(self) -> int:
        """The code length in bits."""
        return self.rotations.shape[1]

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's bit-packed code and its distance from the mean along the principal axes."""
        components = (vectors - self.mean) @ self.axes
        return np.packbits(components @ self.rotations > 0, axis=1), np.linalg.norm(
            components, axis=1
        )


def hamming_radii(bits: int, miss_rate: float) -> np.ndarray:
    """For each angle in whole degrees, return the Hamming radius exceeded with probability at most ``miss_rate``.

    Each bit differs between two vectors with probability ``angle / 180``.
    """
    flips = np.arange(bits + 1)
    flip_prob = np.arange(181)[:, None] / 180
    binomial_coeffs = np.array([float(math.comb(bits, count)) for count in flips])
    cdf = np.cumsum(
        binomial_coeffs * flip_prob**flips * (1 - flip_prob) ** (bits - flips), axis=1
    )
    return np.minimum((cdf < 1 - miss_rate).sum(axis=1), bits)


class MultiIndex:
    """Index that splits packed codes into substrings of about log2(rows) bits, with one hash table per substring.

    If two codes differ in more than ``t`` bits in each of ``m`` substrings, they differ in ``m * (t + 1)`` or more.
    Probing one more table at one more flipped bit therefore extends the fully searched radius by one. Each column
    of ``postings`` lists the row ids sorted by one substring; pass precomputed postings to skip the sort.
    """

    def __init__(
        self, codes: np.ndarray, bits: int, postings: np.ndarray | None = None
    ):
        self._codes, self._bits = codes, bits
        self._tables = math.ceil(bits / np.clip(round(math.log2(len(codes))), 4, 16))
        width = math.ceil(bits / self._tables)
        self._place_values = np.zeros((bits, self._tables), np.float32)
        for table, bit_positions in enumerate(
            np.array_split(np.arange(bits), self._tables)
        ):
            self._place_values[bit_positions, table] = 2 ** np.arange(
                len(bit_positions)
            )
        self._table_starts = np.arange(self._tables) << width
        values = np.arange(1 << width)
        self._masks = [
            values[np.bitwise_count(values) == num_flips]
            for num_flips in range(width + 1)
        ]

        slots = self._slots(codes)
        self.postings = (
            np.argsort(slots, axis=0, kind="stable").astype(np.int32)
            if postings is None
            else postings
        )
        self._rows = self.postings.T.reshape(-1)
        self._sizes = np.bincount(slots.reshape(-1), minlength=self._tables << width)
        self._starts = sizes_to_offsets(self._sizes)
        self.codes_examined = 0

    def rings(
        self, codes: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query and row indices of all pairs at each Hamming distance, starting from 0.

        Each query is searched up to its entry in ``radii``, which the caller may lower between iterations.
        """
        slots = self._slots(codes)
        num_rows = len(self._codes)
        is_seen = np.zeros(len(codes) * num_rows, bool)
        unseen_counts = np.full(len(codes), num_rows)
        pairs_by_distance = [[np.zeros(0, np.int64)] for _ in range(self._bits + 1)]
        for radius in range(self._bits + 1):
            if radius > radii.max():
                return
            num_flips, table = divmod(radius, self._tables)
            active_queries = np.flatnonzero((radii >= radius) & (unseen_counts > 0))
            probed_slots = slots[active_queries, table, None] ^ self._masks[num_flips]
            sizes = self._sizes[probed_slots]
            candidate_rows = self._rows[
                spans_to_indices(
                    self._starts[probed_slots].reshape(-1), sizes.reshape(-1)
                )
            ]
            pairs = (
                np.repeat(active_queries * num_rows, sizes.sum(axis=1)) + candidate_rows
            )
            pairs = pairs[~is_seen[pairs]]
            is_seen[pairs] = True
            queries, rows = np.divmod(pairs, num_rows)
            unseen_counts -= np.bincount(queries, minlength=len(codes))
            self.codes_examined += len(pairs)
            distances = np.bitwise_count(self._codes[rows] ^ codes[queries]).sum(
                axis=1, dtype=np.int32
            )
            for distance in np.flatnonzero(np.bincount(distances)[: radii.max() + 1]):
                pairs_by_distance[distance].append(pairs[distances == distance])
            pairs_at_radius = np.concatenate(pairs_by_distance[radius])
            yield np.divmod(
                pairs_at_radius[radii[pairs_at_radius // num_rows] >= radius], num_rows
            )

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        return (
            np.unpackbits(codes, axis=1, count=self._bits) @ self._place_values
        ).astype(int) + self._table_starts


def _estimate_projection_ratio(unique_vectors: np.ndarray, axes: np.ndarray) -> float:
    if len(unique_vectors) < 2 or axes.shape[0] == axes.shape[1]:
        return 1.0
    query_indices = np.arange(
        0, len(unique_vectors), math.ceil(len(unique_vectors) / _TRIAL_QUERIES)
    )
    distance_scores = (unique_vectors**2).sum(axis=1) - 2 * unique_vectors[
        query_indices
    ] @ unique_vectors.T
    distance_scores[np.arange(len(query_indices)), query_indices] = np.inf
    diffs = (
        unique_vectors[query_indices] - unique_vectors[distance_scores.argmin(axis=1)]
    )
    ratios = np.linalg.norm(diffs @ axes, axis=1) / np.linalg.norm(diffs, axis=1)
    return float(
        np.fmax(np.quantile(ratios, 0.95), math.sqrt(axes.shape[1] / axes.shape[0]))
    )

"""A count-min sketch (Cormode and Muthukrishnan) that identifies keys guaranteed to be unique in a table.

A key's estimate is the minimum of its counters and never underestimates the true count, so an estimate of one
guarantees uniqueness. Higher counts are irrelevant, so counters saturate at two: a "seen" bit and a "duplicate" bit.

The sketch width grows with the row count, so it is sharded and never held in full on one node. Tasks pre-aggregate
their increments and shuffle them by shard, at four bytes each. Only saturated counters are broadcast, folded into a
bitmap of bounded size. Folding can raise an estimate but never lower it, and unique keys set almost no bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.llm.batches import to_list_array, run_start_mask

MAX_SKETCH_BYTES = 2**25

_NUM_HASHES = 3
# Counters per key and hash function. At this ratio, one in 64 unique keys collides with another key.
_COUNTERS_PER_KEY = 64
_FOLDED_BITS_PER_KEY = 4
# A counter's offset within its shard and the duplicate bit must fit in 32 bits together.
_COUNTERS_PER_SHARD = 2**28
# Number of Arrow batches to pre-aggregate before emitting their increments.
_BATCHES_PER_SEND = 32


class CountMinSketch:
    """Sketch of the 64-bit hashes in column ``key`` of a materialized table. Broadcasts at most ``max_bytes``.

    Detects 99% of unique keys as long as the number of distinct duplicated keys, plus one per 128 rows, is below half
    of ``max_bytes``. Beyond that, recall degrades, but a duplicated key is never reported as unique.
    """

    def __init__(self, df: DataFrame, key: str, max_bytes: int = MAX_SKETCH_BYTES):
        self._shape = shape = _Shape.for_keys(df.count(), max_bytes)
        increments_df = df.select(key).mapInArrow(
            shape.increments, "shard bigint, increments array<int>"
        )
        sharded_df = increments_df.repartition("shard").sortWithinPartitions("shard")
        duplicate_bitmap = np.zeros(
            (_NUM_HASHES * shape.shards_per_hash, shape.folded_bytes), np.uint8
        )
        for shard, folded in sharded_df.mapInArrow(
            shape.add_up, "shard bigint, folded binary"
        ).collect():
            duplicate_bitmap[shard] = np.frombuffer(folded, np.uint8)
        self._again = df.sparkSession.sparkContext.broadcast(
            duplicate_bitmap.reshape(-1)
        )

    def proves_single(self, key: Column | str) -> Column:
        """Return whether the key is guaranteed unique (its estimate is one). Only valid for keys in the sketch."""
        bitmap_broadcast, shape = self._again, self._shape

        @F.arrow_udf("boolean")
        def is_unique(keys: pa.Array) -> pa.Array:
            (shards, offsets), shard_bits = (
                shape.counters_of(keys.to_numpy()),
                8 * shape.folded_bytes,
            )
            return pa.array(
                ~_test_bits(
                    bitmap_broadcast.value, shards * shard_bits + offsets % shard_bits
                ).all(axis=0)
            )

        return is_unique(key)


@dataclass(frozen=True)
class _Shape:
    """Sketch dimensions. Each hash function has its own shards, with ``folds`` counters per folded bitmap bit."""

    shards_per_hash: int
    folds: int
    folded_bytes: int

    @classmethod
    def for_keys(cls, num_keys: int, max_bytes: int) -> "_Shape":
        num_shards = num_keys * _COUNTERS_PER_KEY // _COUNTERS_PER_SHARD + 1
        folded_bytes = max(
            1,
            min(num_keys * _FOLDED_BITS_PER_KEY // 8, max_bytes // _NUM_HASHES)
            // num_shards,
        )
        return cls(
            num_shards,
            num_keys * _COUNTERS_PER_KEY // (8 * folded_bytes * num_shards) + 1,
            folded_bytes,
        )

    def counters_of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each counter's shard and offset within that shard, indexed by hash function and key."""
        shard_size = 8 * self.folded_bytes * self.folds
        width = self.shards_per_hash * shard_size
        hashes = keys.astype(np.uint64)
        counters = []
        for hash_idx in range(_NUM_HASHES):
            counters.append(
                hash_idx * width + (hashes % np.uint64(width)).astype(np.int64)
            )
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
        return np.divmod(np.stack(counters), shard_size)

    def increments(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield counter increments per shard, encoded as ``2 * offset``, plus one if hit more than once."""
        batches = filter(len, batches)
        while keys := [
            batch[0].to_numpy() for batch in islice(batches, _BATCHES_PER_SEND)
        ]:
            shards, offsets = self.counters_of(np.concatenate(keys))
            counters, hits = _count_sorted_values(
                np.sort(shards << 32 | offsets, axis=None)
            )
            shards, sizes = _count_sorted_values(counters >> 32)
            increments = 2 * counters.astype(np.int32) + (hits > 1)
            yield pa.record_batch(
                {"shard": shards, "increments": to_list_array(increments, sizes)}
            )

    def add_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate a stream of increments sorted by shard into one folded bitmap of saturated counters per shard."""
        rows = (
            row
            for batch in batches
            for row in zip(batch["shard"].to_pylist(), batch["increments"], strict=True)
        )
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            seen = np.zeros(self.folds * self.folded_bytes, np.uint8)
            folded = np.zeros(self.folded_bytes, np.uint8)
            for _, increments in shard_rows:
                offsets, is_duplicate = np.divmod(increments.values.to_numpy(), 2)
                _set_bits(
                    folded,
                    offsets[_test_bits(seen, offsets) | (is_duplicate > 0)]
                    % (8 * self.folded_bytes),
                )
                _set_bits(seen, offsets)
            yield pa.record_batch({"shard": [shard], "folded": [folded.tobytes()]})


def _count_sorted_values(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def _test_bits(bitmap: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return (bitmap[offsets >> 3] >> (offsets & 7) & 1).astype(bool)


def _set_bits(bitmap: np.ndarray, offsets: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, offsets >> 3, (1 << (offsets & 7)).astype(np.uint8))

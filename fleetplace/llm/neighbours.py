"""Approximate nearest neighbour search using multi-index hashing, with reranking on the original vectors.

The index is a materialized table, partitioned into shards of bounded size. A shard holds vectors, their binary codes
and the substring tables for those codes, which are built once. Queries stay in a DataFrame and are partitioned into
blocks, and each task searches one shard for one block. A query's Hamming radius expands until any vector closer than
the current k-th neighbour is unlikely to lie outside it, so the radius adapts to the data and recall does not depend
on a tuned constant.

With many shards, each holds few of a query's neighbours and would need a large radius if searched independently. All
shards therefore probe a small radius first, and only unresolved queries continue, with a distance bound taken from
the merged results of all shards.

Distance is undefined between vectors of different dimensions, so each dimension (the ``length`` column) has its own
codes and shards and is searched separately.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from fleetplace.functions.hashing import DEFAULT_SEED, random_fraction
from fleetplace.functions.numeric import is_finite, is_true, all_not_null
from fleetplace.llm.batches import to_list_array, run_start_mask
from fleetplace.llm.binary_codes import BinaryCoder, MultiIndex, hamming_radii
from fleetplace.operators.skew import lookup_join
from fleetplace.runtime import materialize, releases_scratch, create_small_df, spread

PART_VALUES = 2**21

_PAIRS_SCHEMA = "query_id bigint, vec_id bigint, score double"
# Maximum Hamming radius for each pass, as a fraction of the code length.
_RADIUS_FRACTIONS = (1 / 5, 1 / 3, 1)
# A row counts as at least this many components when sizing a shard or block, to cover its code and table entries.
_MIN_ROW_VALUES = 32
# Maximum query-row pairs per probe batch, and maximum vector components per reranking batch.
_BATCH_PAIRS, _BATCH_VALUES = 2**19, 2**16


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index. ``coders`` holds the coder and the number of ``shards`` for each vector ``length``.

    ``rows`` holds the vectors of all shards, each with its ``code`` and ``norm``. A row's ``postings`` are the entries
    at offset ``place`` in its shard's substring tables.
    """

    coders: DataFrame
    rows: DataFrame


def build_index(
    embeddings: DataFrame,
    rotations: int = 2,
    fit_rows: int = 4_096,
    shard_values: int = PART_VALUES,
    seed: int = DEFAULT_SEED,
) -> VectorIndex:
    """Fit a binary coder for each vector length on a sample of at most ``fit_rows`` vectors, then index all vectors.

    A row is skipped if its id is null, or its vector is null, all zeros or has a null or non-finite component. Rows are
    deduplicated, and other columns are ignored. A shard holds about ``shard_values`` vector components.
    """
    vectors, sizes = _partition_vectors(embeddings, shard_values)

    def fit_coder(sample: pa.Table) -> pa.Table:
        coder = BinaryCoder.fit(
            _to_matrix(sample.sort_by("draw")["embedding"][:fit_rows]), rotations, seed
        )
        return pa.table(
            {
                "length": sample["length"][:1],
                "shards": sample["parts"][:1],
                "coder": [coder.to_bytes()],
            }
        )

    def build_postings(coder: BinaryCoder, codes: np.ndarray) -> dict:
        postings = MultiIndex(codes, coder.bits).postings
        postings_array = to_list_array(
            postings.reshape(-1), [postings.shape[1]] * len(codes)
        )
        return {
            "place": np.arange(len(codes), dtype=np.int32),
            "postings": postings_array,
        }

    with_random = vectors.withColumn(
        "draw", random_fraction(seed, "codes", "vec_id", "embedding")
    )
    sample = with_random.filter(F.col("draw") * F.col("count") <= 2 * fit_rows + 100)
    coders = materialize(
        sample.groupBy("length").applyInArrow(
            fit_coder, "length int, shards bigint, coder binary"
        )
    )
    rows = _encode_vectors(
        vectors,
        sizes.join(coders, "length"),
        build_postings,
        "place int, postings array<int>",
    )
    return VectorIndex(coders, materialize(rows.withColumnRenamed("part", "shard")))


@releases_scratch
def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    miss_rate: float = 0.02,
    block_values: int = PART_VALUES,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query (``vec_id``, ``embedding``), excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the Euclidean distance as ``score``. Ties go to the smaller
    id. A query has fewer than ``k`` results only if the index has too few vectors of its length. The probability of
    missing a true neighbour is at most about ``miss_rate``. Queries that ``build_index`` would skip return no rows, as
    does an empty index. Duplicate ids count once, at their minimum distance. A query block holds about ``block_values``
    vector components.
    """

    def get_coder_metadata(coder: BinaryCoder, codes: np.ndarray) -> dict:
        return {
            "bits": np.full(len(codes), coder.bits),
            "visible": np.full(len(codes), coder.visible),
        }

    vectors, sizes = _partition_vectors(queries, block_values)
    encoded = _encode_vectors(
        vectors,
        sizes.join(index.coders, "length"),
        get_coder_metadata,
        "bits bigint, visible double",
    )
    pending = materialize(encoded.drop("part").withColumn("reach", F.lit(np.inf)))
    matches = create_small_df(queries.sparkSession, [], _PAIRS_SCHEMA)
    for fraction in _RADIUS_FRACTIONS:
        ranked = materialize(
            _select_top_k(
                matches.union(
                    _probe_shards(index, pending, k, miss_rate, fraction, block_values)
                ),
                k + 1,
            )
        )
        unresolved = ranked.filter(
            ~all_not_null("vec_id") & (F.col("rank") <= k)
        ).select(F.col("query_id").alias("vec_id"))
        if unresolved.isEmpty():
            break
        bounds = (
            ranked.filter(F.col("rank") > k)
            .select("query_id", "score")
            .toDF("vec_id", "reach")
        )
        pending = materialize(
            pending.drop("reach").join(
                unresolved.join(bounds, "vec_id", "left"), "vec_id"
            )
        )
        matches = ranked.filter(all_not_null("vec_id")).drop("rank")
    return ranked.filter(F.col("rank") <= k)


def _probe_shards(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    miss_rate: float,
    radius_fraction: float,
    block_values: int,
) -> DataFrame:
    """Run ``_Shard.search`` for every query block against every shard with the same vector length."""
    sizes = (
        queries.groupBy("length")
        .count()
        .withColumn("blocks", _partition_count(block_values))
    )
    grid = materialize(
        sizes.join(index.coders, "length").select("length", "blocks", "shards")
    )

    def search_shard(block: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(block) or not len(rows):
            return pa.table({})
        shard = _Shard(rows, block["bits"][0].as_py(), miss_rate)
        step = max(1, _BATCH_PAIRS // len(rows))
        return pa.concat_tables(
            shard.search(block[i : i + step], k, radius_fraction)
            for i in range(0, len(block), step)
        )

    def group_by_task(df: DataFrame, **task_cols: Column) -> GroupedData:
        keys = ["length", "shard", "block"]
        return spread(
            lookup_join(df, grid, "length")
            .withColumns(task_cols)
            .drop("blocks", "shards"),
            *keys,
        ).groupBy(*keys)

    blocks = group_by_task(
        queries,
        block=F.pmod(F.xxhash64("vec_id", "embedding"), "blocks"),
        shard=_explode_range("shards"),
    )
    return blocks.cogroup(
        group_by_task(index.rows, block=_explode_range("blocks"))
    ).applyInArrow(search_shard, _PAIRS_SCHEMA)


def _partition_vectors(
    embeddings: DataFrame, part_values: int
) -> tuple[DataFrame, DataFrame]:
    """Return the valid vectors with their hash partition (``part``), and the ``count`` and ``parts`` per ``length``."""

    def is_valid(vector: Column) -> Column:
        return F.forall(vector, lambda value: is_true(is_finite(value))) & F.exists(
            vector, lambda value: value != 0
        )

    vectors = embeddings.select(
        F.size("embedding").alias("length"), F.col("vec_id").cast("long"), "embedding"
    )
    vectors = vectors.filter(all_not_null("vec_id") & is_valid(F.col("embedding")))
    sizes = materialize(
        vectors.groupBy("length")
        .count()
        .withColumn("parts", _partition_count(part_values))
    )
    partition_id = F.pmod(F.xxhash64("vec_id", "embedding"), F.col("parts"))
    return (
        lookup_join(vectors, sizes, "length")
        .distinct()
        .withColumn("part", partition_id),
        sizes,
    )


def _partition_count(part_values: int) -> Column:
    return F.ceil(
        F.col("count") * F.greatest("length", F.lit(_MIN_ROW_VALUES)) / part_values
    )


def _encode_vectors(
    vectors: DataFrame,
    coders: DataFrame,
    extra_columns_fn: Callable[..., dict],
    extra_schema: str,
) -> DataFrame:
    """Encode each partition, adding ``code``, ``norm`` and the columns from ``extra_columns_fn(coder, codes)``."""
    inputs = vectors.select("length", "part", "vec_id", "embedding")

    def encode(rows: pa.Table, coder_rows: pa.Table) -> pa.Table:
        if not len(rows) or not len(coder_rows):
            return pa.table({})
        coder = BinaryCoder.from_bytes(coder_rows["coder"][0].as_py())
        codes, norms = coder.encode(_to_matrix(rows["embedding"]))
        new_columns = {
            "code": pa.array(map(bytes, codes)),
            "norm": norms,
            **extra_columns_fn(coder, codes),
        }
        return pa.table({name: rows[name] for name in rows.column_names} | new_columns)

    replicated_coders = coders.select(
        "length", _explode_range("parts").alias("part"), "coder"
    )
    cogrouped = inputs.groupBy("length", "part").cogroup(
        replicated_coders.groupBy("length", "part")
    )
    return cogrouped.applyInArrow(
        encode,
        f"{inputs.schema.toNullable().toDDL()}, code binary, norm double, {extra_schema}",
    )


def _explode_range(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        .alias("rank")
    )
    deduped = (
        pairs.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    return deduped.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_matrix(lists: pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    return (
        lists.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(dtype)
        .reshape(len(lists), -1)
    )


def _codes(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["code"].to_numpy()), np.uint8).reshape(
        len(rows), -1
    )


class _Shard:
    def __init__(self, rows: pa.Table, bits: int, miss_rate: float):
        rows = rows.sort_by("place")
        self._ids = rows["vec_id"].to_numpy()
        self._norms = rows["norm"].to_numpy()
        self._vectors = _to_matrix(rows["embedding"])
        self._radii = hamming_radii(bits, miss_rate)
        self._index = MultiIndex(
            _codes(rows), bits, _to_matrix(rows["postings"], np.int32)
        )

    def search(self, batch: pa.Table, k: int, radius_fraction: float) -> pa.Table:
        """Return each query's top ``k`` within distance ``reach``, probing up to ``radius_fraction`` of the code length.

        If that radius was too small, a sentinel row with a null id holds a lower bound on the distance of any missed vector.
        """
        query_ids = batch["vec_id"].to_numpy()
        vectors = _to_matrix(batch["embedding"])
        norms, visible, max_distances = (
            batch[name].fill_null(np.inf).to_numpy()
            for name in ("norm", "visible", "reach")
        )
        max_angle = (
            np.searchsorted(self._radii, radius_fraction * self._radii[-1], "right") - 1
        )
        angles = self._widest_angles(norms, visible * max_distances)
        radii = self._radii[np.minimum(angles, max_angle)]
        queries = np.zeros(0, int)
        ids = np.zeros(0, int)
        distances = np.zeros(0)
        for query_idx, rows in self._index.rings(_codes(batch), radii):
            if len(non_self := np.flatnonzero(self._ids[rows] != query_ids[query_idx])):
                hits = (
                    query_idx[non_self],
                    self._ids[rows[non_self]],
                    self._distances(vectors, query_idx[non_self], rows[non_self]),
                )
                queries, ids, distances = _nearest(
                    *map(np.append, (queries, ids, distances), hits), k
                )
                full_queries = queries[is_kth := _cumcount_sorted(queries) == k - 1]
                required_angles = self._widest_angles(
                    norms[full_queries], visible[full_queries] * distances[is_kth]
                )
                angles[full_queries] = np.minimum(angles[full_queries], required_angles)
                radii[:] = self._radii[np.minimum(angles, max_angle)]
        truncated = np.flatnonzero(angles > max_angle)
        lower_bounds = (
            self._least_distances(norms[truncated], max_angle) / visible[truncated]
        )
        results = [query_ids[queries], ids, distances], [
            query_ids[truncated],
            pa.nulls(len(truncated), pa.int64()),
            lower_bounds,
        ]
        return pa.concat_tables(
            pa.table(columns, ["query_id", "vec_id", "score"]) for columns in results
        )

    def _distances(
        self, vectors: np.ndarray, queries: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        distances = np.empty(len(rows))
        step = max(1, _BATCH_VALUES // vectors.shape[1])
        for chunk in (
            slice(start, start + step) for start in range(0, len(rows), step)
        ):
            distances[chunk] = np.sqrt(
                ((self._vectors[rows[chunk]] - vectors[queries[chunk]]) ** 2).sum(
                    axis=1
                )
            )
        return distances

    def _widest_angles(
        self, norms: np.ndarray, max_distances: np.ndarray
    ) -> np.ndarray:
        """Return each query's maximum angle in degrees, after mean-centring, to a shard vector within ``max_distances``."""
        other_norms = np.clip(
            np.sqrt(np.maximum(norms**2 - max_distances**2, 0)),
            self._norms.min(),
            self._norms.max(),
        )
        denom = 2 * norms * other_norms
        cosines = np.divide(
            norms**2 + other_norms**2 - max_distances**2,
            denom,
            np.full(len(norms), -1.0),
            where=denom > 0,
        )
        return np.ceil(np.degrees(np.arccos(np.clip(cosines, -1, 1)))).astype(int)

    def _least_distances(self, norms: np.ndarray, degrees: int) -> np.ndarray:
        """Invert ``_widest_angles``: lower-bound each query's distance to shard vectors at least ``degrees`` away."""
        parallel = norms * np.cos(np.radians(degrees))
        perpendicular = norms * np.sin(np.radians(degrees))
        return np.hypot(
            np.clip(parallel, self._norms.min(), self._norms.max()) - parallel,
            perpendicular,
        )


def _nearest(
    queries: np.ndarray, ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return each query's ``k`` nearest distinct ids, sorted by query and then by distance."""
    by_id = np.lexsort((distances, ids, queries))
    deduped = by_id[run_start_mask(queries[by_id]) | run_start_mask(ids[by_id])]
    by_distance = deduped[np.lexsort((distances[deduped], queries[deduped]))]
    top_k = by_distance[_cumcount_sorted(queries[by_distance]) < k]
    return queries[top_k], ids[top_k], distances[top_k]


def _cumcount_sorted(sorted_values: np.ndarray) -> np.ndarray:
    """Return the number of preceding equal values for each element of a sorted array."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)

"""Compress embeddings with product quantization: each subvector is encoded as the one-byte index of a centroid.

Components are scaled to integers first, so sums are order-independent and the codes are deterministic.
Codebooks are trained on all vectors with Lloyd's algorithm. Each iteration is a single scan in which every task
assigns subvectors using cached grid cells and emits one partial sum per centroid component. Vectors are never shuffled.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplace.functions.literals import typed_literal
from fleetplace.functions.numeric import is_finite, is_true
from fleetplace.llm.batches import sizes_to_offsets, sizes_to_segment_ids
from fleetplace.llm.expressions import with_struct_fields
from fleetplace.llm.grid_cells import CellCache
from fleetplace.sources.files import Folder

MAX_ENTRIES = 256
# Scaled components are clipped to this magnitude so that their differences always fit in 64 bits.
MAX_COMPONENT = 2**61

# Maximum number of component differences between subvectors and centroids that a task computes at once.
_BLOCK_VALUES = 2**20
_HALF_BITS = 32
_CODEBOOKS_FILE_NAME = "codebooks.json"


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, stored in ``entries`` with shape (subspace, centroid, dimension).

    A component x is quantized to floor(``scale`` * x). Each vector is split into equal-width subvectors, and the last
    ones are zero-padded if its length does not divide evenly. Centroids match the subvector width of the longest
    vector; subvectors of shorter vectors are zero-padded to that width.
    """

    entries: np.ndarray
    scale: int

    @property
    def sha256(self) -> str:
        """SHA-256 of the comma-separated components, used to check that two sets of codes are comparable."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.reshape(-1).tolist())).encode()
        ).hexdigest()

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save to a folder with no existing codebooks, since overwriting them would invalidate earlier codes."""
        payload = {
            "shape": self.entries.shape,
            "components": self.entries.reshape(-1).tolist(),
            "scale": self.scale,
        }
        Folder(spark, folder).publish_json(_CODEBOOKS_FILE_NAME, payload)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Codebooks":
        """Load saved codebooks to decode stored codes or encode new vectors consistently."""
        payload = Folder(spark, folder).read_json(_CODEBOOKS_FILE_NAME)
        return cls(
            np.array(payload["components"], np.int64).reshape(payload["shape"]),
            payload["scale"],
        )


def fit_codebooks(
    embeddings: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Train codebooks with ``rounds`` Lloyd iterations, initialized from the vectors with the smallest ids.

    Means are rounded down, and centroids of empty clusters are unchanged. Null vectors and vectors with a null or
    non-finite component are excluded. Null ids sort last, and rows are not deduplicated. The number of ``entries`` is
    capped at the number of vectors, so an empty table gives empty codebooks. Other columns are ignored.
    """
    if not 0 < entries <= MAX_ENTRIES:
        raise ValueError(
            f"A code has one byte for each part, so a codebook has 1 to {MAX_ENTRIES} entries."
        )
    vectors = embeddings.filter(_is_finite_embedding()).select("vec_id", "embedding")
    width = -(-(vectors.agg(F.max(F.size("embedding"))).first()[0] or 0) // parts)
    initial = (
        vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()
    )
    codebooks = Codebooks(
        _quantize_subvectors(
            initial["embedding"].combine_chunks(), parts, width, scale
        ),
        scale,
    )
    for _ in range(rounds if codebooks.entries.size else 0):
        codebooks = _update_centroids(vectors.select("embedding"), codebooks)
    return codebooks


def compress(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add each vector's ``code`` (one byte per subvector) and ``error`` (sum of squared distances to the centroids).

    Ties go to the lower centroid index, and an error that overflows 64 bits is null. Rows that ``fit_codebooks`` would
    exclude are dropped. The rest are encoded independently, and empty input gives empty output.
    """
    centroids_bc = embeddings.sparkSession.sparkContext.broadcast(codebooks.entries)
    scale = codebooks.scale

    @F.arrow_udf("code binary, error bigint")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, codes, distances in _assign_to_centroids(
            batches, Codebooks(centroids_bc.value, scale)
        ):
            errors = [
                error if error < 2**63 else None
                for error in distances.astype(object).sum(axis=0)
            ]
            fields = [
                pa.array(map(bytes, codes.T.astype(np.uint8)), pa.binary()),
                pa.array(errors, pa.int64()),
            ]
            yield pa.StructArray.from_arrays(fields, ["code", "error"])

    return with_struct_fields(
        embeddings.filter(_is_finite_embedding()), encode("embedding")
    )


def decompress(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Decode each ``code`` into a ``restored`` vector by concatenating its centroids, dequantized to bin midpoints."""
    centroids = typed_literal(
        ((codebooks.entries + 0.5) / codebooks.scale).tolist(),
        "array<array<array<double>>>",
    )

    def lookup_centroid(codebook: Column, subspace: Column) -> Column:
        return codebook[
            F.conv(F.hex(F.substring("code", subspace + 1, 1)), 16, 10).cast("int")
        ]

    return codes.withColumn(
        "restored", F.flatten(F.transform(centroids, lookup_centroid))
    )


def _is_finite_embedding() -> Column:
    return F.forall("embedding", lambda value: is_true(is_finite(value)))


def _update_centroids(vectors: DataFrame, codebooks: Codebooks) -> Codebooks:
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(codebooks.entries)
    scale = codebooks.scale
    shape = codebooks.entries.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Sum the high and low 32 bits of the components separately to avoid overflow.
        high, low, counts = (np.zeros(shape, np.int64) for _ in range(3))
        for points, codes, _ in _assign_to_centroids(
            (b[0] for b in batches), Codebooks(centroids_bc.value, scale)
        ):
            indices = (
                np.arange(counts.size)
                .reshape(shape)[np.arange(shape[0])[:, None], codes]
                .reshape(-1)
            )
            for sums, increments in zip(
                (high, low, counts), (*np.divmod(points.reshape(-1), 2**_HALF_BITS), 1)
            ):
                np.add.at(sums.reshape(-1), indices, increments)
        nonempty = np.flatnonzero(counts)
        totals = pa.array(
            (high.flat[nonempty].astype(object) << _HALF_BITS) + low.flat[nonempty],
            pa.decimal128(38),
        )
        yield pa.record_batch(
            {"place": nonempty, "total": totals, "count": counts.flat[nonempty]}
        )

    partial_sums = vectors.mapInArrow(
        compute_partial_sums, "place bigint, total decimal(38), count bigint"
    )
    new_centroids = codebooks.entries.copy()
    for index, total, count in (
        partial_sums.groupBy("place").sum("total", "count").collect()
    ):
        new_centroids.flat[index] = int(total) // count
    centroids_bc.destroy()
    return replace(codebooks, entries=new_centroids)


def _assign_to_centroids(
    batches: Iterator[pa.ListArray], codebooks: Codebooks
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each block's subvectors, nearest centroid indices and distances, indexed by subspace and vector."""
    parts, num_centroids, width = codebooks.entries.shape
    block_rows = max(1, _BLOCK_VALUES // max(num_centroids * width, 1))
    caches = None
    for vectors in batches:
        for start in range(0, len(vectors), block_rows):
            points = _quantize_subvectors(
                vectors[start : start + block_rows], parts, width, codebooks.scale
            )
            caches = caches or [CellCache(codebook) for codebook in codebooks.entries]
            yield points, *map(
                np.stack, zip(*map(CellCache.nearest, caches, points), strict=True)
            )


def _quantize_subvectors(
    vectors: pa.ListArray, parts: int, width: int, scale: int
) -> np.ndarray:
    """Split and quantize vectors into an integer array of shape (subspace, vector, dimension)."""
    lengths = vectors.value_lengths().to_numpy()
    if lengths.max(initial=0) > parts * width:
        raise ValueError(
            f"These codebooks were fitted on vectors of up to {parts * width} components."
        )
    values = np.clip(
        vectors.flatten().to_numpy().astype(np.float64),
        -MAX_COMPONENT / scale,
        MAX_COMPONENT / scale,
    )
    rows = sizes_to_segment_ids(lengths)
    subspace, dim = np.divmod(
        np.arange(len(values)) - sizes_to_offsets(lengths)[rows],
        -(-lengths // parts)[rows],
    )
    points = np.zeros((parts, len(vectors), width), np.int64)
    points[subspace, rows, dim] = np.floor(values * scale)
    return points

"""Tests that product quantization with grid cell pruning matches a brute-force search."""

from collections import Counter

import numpy as np
import pytest

from fleetplace.llm import jobs
from fleetplace.llm.grid_cells import CellCache
from fleetplace.llm.tables import EMBEDDINGS_SCHEMA
from fleetplace.llm.vector_codes import Codebooks, compress, decompress, fit_codebooks
from fleetplace.runtime import create_small_df
from fleetplace.sources.tables import write_table
from tests.llm.brute_force import find_nearest_centroid, product_quantize, sha256
from tests.llm.corpus import read_sample_column, add_conflicting_columns
from tests.support import INF, NAN, assert_rows_equal


def expected_job_rows(ids, vectors, labels):
    codebooks, codes = product_quantize(vectors)
    label_errors = Counter()
    for label, (_, error) in zip(labels, codes, strict=True):
        label_errors[label] += error
    digest = sha256(",".join(map(str, np.ravel(codebooks))))
    return [
        (key, code.hex(), error, label_errors[label], digest)
        for key, label, (code, error) in zip(ids, labels, codes)
    ]


@pytest.mark.parametrize("memo_bytes", [1, 500, 2**20])
@pytest.mark.parametrize(
    ("width", "reach"), [(0, 1), (1, 40), (2, 3), (4, 100), (12, 100), (3, 2**60)]
)
def test_nearest_centroid_is_exact_with_ties_evictions_and_large_values(
    width, reach, memo_bytes
):
    rng = np.random.default_rng(width)
    centroids = rng.integers(-reach, reach, (21, width))
    cache = CellCache(centroids, memo_bytes)
    for points in rng.integers(-2 * reach, 2 * reach, (3, 200, width)):
        indices, distances = cache.nearest(points)
        assert [*zip(distances, indices)] == [
            find_nearest_centroid(point, centroids.tolist())
            for point in points.tolist()
        ]


def test_cell_cache_prunes_most_centroids_and_reuses_cells():
    points = np.random.default_rng(0).normal(0, 32, (100_000, 4)).astype(np.int64)
    cache = CellCache(points[:64])
    candidate_ratios = [
        cache.candidates(batch).mean() for batch in np.split(points, 25)
    ]
    assert np.mean(candidate_ratios) < 0.25 and cache.cells_examined < 0.2 * len(points)


def test_centroid_means_are_floored_and_unused_centroids_are_unchanged(spark):
    vectors = [[-4.0], [-4.0], [9.5], [-0.5], [6.0]]
    df = create_small_df(spark, enumerate(vectors), EMBEDDINGS_SCHEMA)
    codebooks = fit_codebooks(df, parts=1, entries=3, rounds=1, scale=1)
    assert codebooks.entries.tolist() == [[[-3], [-4], [7]]]
    restored_df = decompress(compress(df, codebooks), codebooks)[
        "code", "error", "restored"
    ]
    assert_rows_equal(
        restored_df,
        [
            *[(b"\1", 0, [-3.5])] * 2,
            (b"\2", 4, [7.5]),
            (b"\0", 4, [-2.5]),
            (b"\2", 1, [7.5]),
        ],
    )
    with pytest.raises(Exception, match="up to 0 components"):
        compress(df, fit_codebooks(df.limit(0))).collect()


@pytest.mark.parametrize(
    "lengths", [[12], [0, 3, 10, 12], [0]], ids=["equal", "mixed", "empty"]
)
def test_quantization_handles_invalid_duplicate_and_variable_length_vectors(
    spark, lengths
):
    rng = np.random.default_rng(1)
    valid = [
        (i - 3, rng.normal(0, 0.02, rng.choice(lengths)).astype(np.float32).tolist())
        for i in range(150)
    ]
    valid += [valid[-1]] * 100 + [
        (500, [2.0**20] * lengths[-1]),
        (None, [0.0] * lengths[-1]),
    ]
    invalid = [
        (-9, None),
        (-8, [1.0, None]),
        (-7, [NAN] * 12),
        (-6, [0.0] * 99 + [-INF]),
    ]
    df = add_conflicting_columns(
        create_small_df(spark, [*invalid, *valid[::-1]], EMBEDDINGS_SCHEMA).repartition(
            5
        ),
        "code",
        "error",
        "place",
    )

    codebooks = fit_codebooks(df, parts=4, entries=9, rounds=3)

    centroids, codes = product_quantize(
        [vector for _, vector in valid], parts=4, entries=9, rounds=3
    )
    assert codebooks.entries.tolist() == centroids
    expected = [(vec_id, *code) for (vec_id, _), code in zip(valid, codes, strict=True)]
    assert_rows_equal(compress(df, codebooks)["vec_id", "code", "error"], expected)


def test_decompressed_vectors_are_close_to_originals(spark, sample_dir):
    df = spark.read.parquet(f"{sample_dir}/embeddings.parquet")
    codebooks = fit_codebooks(df)
    rows = decompress(compress(df, codebooks), codebooks).collect()
    originals, restored = (
        np.array([row[name] for row in rows]) for name in ("embedding", "restored")
    )
    errors = ((np.floor(256 * originals) - np.floor(256 * restored)) ** 2).sum(axis=1)
    assert errors.tolist() == [row.error for row in rows]
    assert ((originals - restored) ** 2).mean() < 0.25 * originals.var()


@pytest.mark.parametrize(
    "rows", [[], [(0, [0.5, -0.25, 3e38]), (1, [-1.0, 0.75, 0.0])]], ids=["none", "two"]
)
def test_saved_codebooks_round_trip_and_cannot_be_overwritten(spark, tmp_path, rows):
    fitted = fit_codebooks(
        create_small_df(spark, rows, EMBEDDINGS_SCHEMA), parts=2, rounds=0, scale=8
    )
    fitted.save(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        Codebooks(fitted.entries + 1, 4).save(spark, str(tmp_path))
    loaded = Codebooks.load(spark, str(tmp_path))
    assert np.array_equal(loaded.entries, fitted.entries) and (
        loaded.scale,
        loaded.sha256,
    ) == (8, fitted.sha256)


def test_embedding_codes_handles_few_rows_null_labels_overflow_and_empty_input(
    spark, tmp_path
):
    def run_job(rows, **options):
        write_table(
            create_small_df(spark, rows, f"{EMBEDDINGS_SCHEMA}, label int"),
            str(tmp_path),
            "embeddings",
        )
        return jobs.embedding_codes(spark, str(tmp_path), **options)

    rows = [
        (i, [(i * dim % 17 - 8) / 16 for dim in range(32)], (None, 7)[i % 2])
        for i in range(10)
    ]
    assert_rows_equal(
        run_job([*rows, (99, None, None)]), expected_job_rows(*zip(*rows, strict=True))
    )
    overflow_df = run_job(
        [(0, [0.0], 1), (1, [1.0], None), (2, [1.0], None), (3, [3e38], 1)],
        entries=1,
        rounds=0,
    )
    assert_rows_equal(
        overflow_df["error", "label_error"],
        [(0, None), (2**16, 2**17), (2**16, 2**17), (None, None)],
    )
    assert run_job([]).isEmpty()


def test_embedding_codes_matches_brute_force(spark, sample_dir):
    vectors, labels = (
        read_sample_column(sample_dir, "embeddings", "vec_id", name)
        for name in ("embedding", "label")
    )
    ids = sorted(vectors)
    expected = expected_job_rows(
        ids, [vectors[key] for key in ids], [labels[key] for key in ids]
    )
    assert_rows_equal(jobs.embedding_codes(spark, sample_dir), expected)

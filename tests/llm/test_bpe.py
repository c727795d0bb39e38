"""Tests that BPE token ids match tiktoken's and decode back to the original text."""

import random
import sys

import pytest
import tiktoken

from fleetplace.llm import bpe, jobs
from fleetplace.runtime import create_small_df
from tests.llm.brute_force import sha256
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    read_sample_column,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


def make_reference_encoder(vocabulary):
    settings = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("plain", **settings).encode_ordinary


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(4)
    fragments = [*" \n\t\r\x0b\x1c\x85\xa0\u2003", "  ", "'s", "'LL", "the", "aa"]
    fragments += ["é", "٣", "²", "7", "🚀", "語", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(200)]
    texts += ["".join(rng.choices("etaoin", k=size)) for size in (255, 256, 257, 5_000)]
    texts += [
        "".join(chr(cp) for cp in range(start, start + 500))
        for start in range(1, 0x3000, 500)
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, start=100)]
    encode = make_reference_encoder(vocabulary)

    encoded_df = bpe.encode(
        add_conflicting_columns(documents(spark, rows), "token_ids", "decoded"),
        vocabulary,
    )

    expected = [(row[0], encode(row[1] or ""), (row[1] or "").encode()) for row in rows]
    assert_rows_equal(
        bpe.decode(encoded_df, vocabulary)["doc_id", "token_ids", "decoded"], expected
    )


def test_character_classes_match_tiktoken_for_all_code_points(spark, vocabulary):
    code_points = [cp for cp in range(sys.maxunicode + 1) if not 0xD800 <= cp < 0xE000]
    starts = range(0, len(code_points), 1_024)
    texts = [
        "".join(f"a{chr(cp)}'s {chr(cp)}1" for cp in code_points[start : start + 1_024])
        for start in starts
    ]
    actual = bpe.encode(documents(spark, enumerate(texts)).repartition(8), vocabulary)[
        "doc_id", "token_ids"
    ].toArrow()
    encode = make_reference_encoder(vocabulary)
    assert [
        doc_id
        for doc_id, ids in zip(*actual.to_pydict().values())
        if ids != encode(texts[doc_id])
    ] == []


def test_merges_leftmost_on_ties_and_supports_non_monotonic_ranks(spark):
    merges = {
        b"aab": 256,
        b"aa": 257,
        b"ba": 258,
        b"abab": 259,
        b"ab": 260,
        b"bbb": 261,
    }
    vocabulary = bpe.Vocabulary(BYTE_VOCABULARY | merges, r"\S+|\s")
    rng = random.Random(5)
    texts = [
        "aaa",
        "bbb",
        "bbbb",
        *("".join(rng.choices("ab", k=size)) for size in [*range(60), 300, 1_000]),
    ]
    actual = bpe.round_trip(documents(spark, enumerate(texts)), vocabulary)[
        "text", "token_ids", "decoded"
    ]
    assert_rows_equal(
        actual,
        [
            (text, make_reference_encoder(vocabulary)(text), text.encode())
            for text in texts
        ],
    )


def test_decode_handles_null_empty_and_invalid_token_ids(spark):
    cases = [
        (None, b""),
        ([], b""),
        ([195], b"\xc3"),
        ([97, 98], b"ab"),
        ([97, None], None),
        ([97, 999], None),
    ]
    df = create_small_df(spark, [(ids,) for ids, _ in cases], "token_ids array<int>")
    assert_rows_equal(
        bpe.decode(df.coalesce(1), bpe.Vocabulary(BYTE_VOCABULARY)), cases
    )


def test_round_trip_handles_empty_input_and_all_null_texts(spark, no_docs):
    assert bpe.round_trip(no_docs, bpe.Vocabulary(BYTE_VOCABULARY)).isEmpty()
    actual = bpe.round_trip(
        documents(spark, [(1, None)]), bpe.Vocabulary(BYTE_VOCABULARY)
    )
    assert_rows_equal(actual["token_ids", "decoded"], [([], b"")])


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_token_digests_job_matches_reference(spark, sample_dir, vocabulary):
    texts = read_sample_column(sample_dir, "documents", "doc_id", "text")
    encode = make_reference_encoder(vocabulary)
    token_ids = {doc_id: encode(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in token_ids.items()
    ]
    assert_rows_equal(jobs.token_digests(spark, sample_dir), expected)

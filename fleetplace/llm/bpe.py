"""Byte-level BPE encoding and decoding, implemented as DuckDB queries that run inside each Spark task.

Text is split into words by the tokenizer's pattern. Each word that the task has not cached is expanded to one row
per byte. A recursive query joins those rows with the merge table and merges each word's leftmost lowest-rank pair,
until no merge applies. Decoding joins the ids with the vocabulary and concatenates the bytes in order. There is no
shuffle, and the only broadcast is the vocabulary, whose size is validated on load.
"""

import base64
import heapq
import os
import re
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplace.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    iter_batch_slices,
    iter_text_blocks,
)
from fleetplace.llm.expressions import with_struct_fields
from fleetplace.llm.split_patterns import MAX_BMP_CODE_POINT, expand_character_classes

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The pre-tokenization pattern used to train the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY = 2**20

# The recursive query rewrites a word once per merge. Above this many bytes, a heap does the same merges much faster.
_MAX_RECURSIVE_WORD_LENGTH = 256
# Per-task memory limits: bytes of text split at once, rows per query, and number of cached words.
_BLOCK_BYTES = 2**22
_ROWS_PER_QUERY = 2**17
_WORD_CACHE_SIZE = 2**20

# Each row holds a token, its position in the word and the next token. A merge's rank is the merged token's id.
BPE_MERGE_SQL = """
WITH RECURSIVE state(word, place, token, follower, is_final) AS (
    SELECT word, place, token, follower, false FROM byte_rows
    UNION ALL
    SELECT
        word,
        CASE WHEN place > best.at THEN place - 1 ELSE place END,
        CASE WHEN place = best.at + 1 THEN best.rank ELSE token END,
        CASE WHEN place = best.at - 1 THEN best.rank ELSE follower END,
        best.at IS NULL
    FROM state
    LEFT JOIN (
        SELECT word, (min(rank * 256 + place) >> 8) AS rank, (min(rank * 256 + place) & 255) AS "at"
        FROM state JOIN merges USING (token, follower)
        WHERE NOT is_final
        GROUP BY word
    ) AS best USING (word)
    WHERE NOT is_final AND place IS DISTINCT FROM best.at
)
SELECT word, token FROM state WHERE is_final ORDER BY word, place
"""

DECODE_TOKENS_SQL = """
SELECT text, if(count(hex) = count(*), unhex(array_to_string(list(hex ORDER BY place), '')), NULL) AS decoded
FROM token_rows LEFT JOIN pieces USING (token)
GROUP BY text
"""


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which are also the token ids, and the pattern that splits text into words."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for each of the 256 bytes."
            )
        if len(self.ranks) > MAX_VOCABULARY or not all(
            0 <= rank < MAX_VOCABULARY for rank in self.ranks.values()
        ):
            raise ValueError(
                f"The vocabulary is broadcast, so its ranks must lie between 0 and {MAX_VOCABULARY}."
            )

    @classmethod
    def load(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a ``.tiktoken`` rank file, defaulting to the multilingual one in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
        ) as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def merge_table(self) -> pa.Table:
        """Return every (``token``, ``follower``) pair that merges into another token, with that token's ``rank``."""
        merges = [
            (self.ranks[piece[:split_pos]], self.ranks[piece[split_pos:]], rank)
            for piece, rank in self.ranks.items()
            for split_pos in range(1, len(piece))
            if piece[:split_pos] in self.ranks and piece[split_pos:] in self.ranks
        ]
        return pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T.copy()),
            ["token", "follower", "rank"],
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column, matching tiktoken without special tokens.

    Null or empty text produces an empty array. Rows are encoded independently and duplicates are preserved. Empty
    input produces empty output.
    """

    def encode_batches(
        codec: _Codec, batches: Iterator[pa.Array]
    ) -> Iterator[dict[str, pa.Array]]:
        return ({"token_ids": ids} for ids in codec.encode(batches))

    return _apply_codec(
        docs, "text", vocabulary, encode_batches, "token_ids array<int>"
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, which is binary because partial text may not be valid UTF-8.

    A null or empty array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """

    def decode_batches(
        codec: _Codec, batches: Iterator[pa.Array]
    ) -> Iterator[dict[str, pa.Array]]:
        return ({"decoded": codec.decode(ids)} for ids in batches)

    return _apply_codec(df, "token_ids", vocabulary, decode_batches, "decoded binary")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute ``decode(encode(docs))`` using one Python worker per task instead of two."""

    def round_trip_batches(
        codec: _Codec, batches: Iterator[pa.Array]
    ) -> Iterator[dict[str, pa.Array]]:
        return (
            {"token_ids": ids, "decoded": codec.decode(ids)}
            for ids in codec.encode(batches)
        )

    return _apply_codec(
        docs,
        "text",
        vocabulary,
        round_trip_batches,
        "token_ids array<int>, decoded binary",
    )


def _apply_codec(
    df: DataFrame, column: str, vocabulary: Vocabulary, transform: Callable, schema: str
) -> DataFrame:
    patterns = expand_character_classes(
        vocabulary.pattern, MAX_BMP_CODE_POINT
    ), expand_character_classes(vocabulary.pattern)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        (vocabulary.ranks, patterns, vocabulary.merge_table())
    )

    @F.arrow_udf(schema)
    def bpe_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(_Codec(*broadcast_vocab.value)) as codec:
            for fields in transform(codec, batches):
                yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return with_struct_fields(df, bpe_udf(column))


class _Codec:
    """Per-task BPE codec that holds the vocabulary in an in-memory DuckDB. It is single-threaded and never spills."""

    def __init__(
        self, ranks: dict[bytes, int], patterns: tuple[str, str], merges: pa.Table
    ):
        self._ranks = ranks
        ids = pa.array(ranks.values(), pa.int32())
        # Seed the cache with the vocabulary: a word that is a token is never split, even if no merges produce it.
        self._known_words = pa.array([*ranks], pa.binary())
        self._known_tokens = to_list_array(ids, np.ones(len(ids), int))
        self._basic_pattern, self._full_pattern = map(re.compile, patterns)
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        # The planner has no size estimates for Arrow or recursive input, so the queries put each join's small side last.
        self._database.execute(
            "SET disabled_optimizers = 'join_order,build_side_probe_side'"
        )
        self._database.from_arrow(merges).create("merges")
        pieces = {"token": ids, "hex": [piece.hex() for piece in ranks]}
        self._database.from_arrow(pa.table(pieces)).create("pieces")

    def close(self) -> None:
        self._database.close()

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        for texts in iter_text_blocks(batches, _BLOCK_BYTES):
            distinct_words, word_ids, counts = self._split_words(texts)
            tokens = self._tokens_of(distinct_words)
            word_offsets = sizes_to_offsets(counts)
            for row_slice in iter_batch_slices(counts, _ROWS_PER_QUERY):
                encoded = tokens.take(
                    word_ids[
                        word_offsets[row_slice.start] : word_offsets[row_slice.stop]
                    ]
                )
                yield pa.ListArray.from_arrays(
                    encoded.offsets.take(sizes_to_offsets(counts[row_slice])),
                    encoded.values,
                )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        sizes = pc.list_value_length(ids).fill_null(0).to_numpy()
        decoded = np.full(len(ids), b"", object)
        for row_slice in iter_batch_slices(sizes, _ROWS_PER_QUERY):
            text_ids = sizes_to_segment_ids(sizes[row_slice]).astype(np.int32)
            token_rows = {
                "text": text_ids,
                "place": np.arange(len(text_ids), dtype=np.int32),
                "token": ids[row_slice].flatten(),
            }
            result = self._query(DECODE_TOKENS_SQL, "token_rows", token_rows)
            decoded[row_slice.start + result["text"].to_numpy()] = result[
                "decoded"
            ].to_numpy()
        return pa.array(decoded, pa.binary())

    def _split(self, text: str) -> list[str]:
        is_bmp_only = len(text.encode("utf-16-le")) == 2 * len(text)
        return (self._basic_pattern if is_bmp_only else self._full_pattern).findall(
            text
        )

    def _split_words(
        self, texts: pa.Array
    ) -> tuple[pa.BinaryArray, pa.Array, np.ndarray]:
        """Return the distinct words, the dictionary index of each occurrence, and the word count of each text."""
        word_lists = pa.chunked_array(
            [
                pa.array(
                    [self._split(text) for text in block.to_pylist()],
                    pa.list_(pa.string()),
                )
                for block in iter_text_blocks([texts], _ROWS_PER_QUERY)
            ]
        )
        words = pc.list_flatten(word_lists).dictionary_encode().combine_chunks()
        return (
            words.dictionary.cast(pa.binary()),
            words.indices,
            pc.list_value_length(word_lists).to_numpy(),
        )

    def _tokens_of(self, words: pa.BinaryArray) -> pa.ListArray:
        """Tokenize distinct words. The cache keeps the earliest words seen, since they include the frequent ones."""
        match_indices = pc.index_in(self._known_words, words)
        is_new = np.ones(len(words), bool)
        is_new[cached_idx := match_indices.drop_null().to_numpy()] = False
        sizes = pc.binary_length(words).to_numpy()
        is_long = sizes > _MAX_RECURSIVE_WORD_LENGTH
        short_idx = np.flatnonzero(is_new & ~is_long)
        long_idx = np.flatnonzero(is_new & is_long)
        long_word_tokens = [
            _bpe_merge_with_heap(word, self._ranks)
            for word in words.take(long_idx).to_pylist()
        ]
        new_tokens = [
            *(
                self._contract(words.take(short_idx[row_slice]))
                for row_slice in iter_batch_slices(sizes[short_idx], _ROWS_PER_QUERY)
            ),
            pa.array(long_word_tokens, pa.list_(pa.int32())),
        ]
        tokens = pa.concat_arrays(
            [self._known_tokens.filter(match_indices.is_valid()), *new_tokens]
        )
        if len(self._known_words) < _WORD_CACHE_SIZE:
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(short_idx), words.take(long_idx)]
            )
            self._known_tokens = pa.concat_arrays([self._known_tokens, *new_tokens])
        return tokens.take(
            np.argsort(np.concatenate([cached_idx, short_idx, long_idx]))
        )

    def _contract(self, words: pa.BinaryArray) -> pa.ListArray:
        sizes = pc.binary_length(words).to_numpy()
        offsets = sizes_to_offsets(sizes)
        word_ids = sizes_to_segment_ids(sizes).astype(np.int32)
        tokens = self._byte_tokens[
            np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        ]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        positions = (np.arange(len(tokens)) - offsets[word_ids]).astype(np.int32)
        byte_rows = {
            "word": word_ids,
            "place": positions,
            "token": tokens,
            "follower": next_tokens,
        }
        result = self._query(BPE_MERGE_SQL, "byte_rows", byte_rows)
        return to_list_array(
            result["token"].to_numpy(), np.bincount(result["word"].to_numpy())
        )

    def _query(self, statement: str, view_name: str, columns: dict) -> pa.Table:
        self._database.register(view_name, pa.table(columns))
        return pa.table(self._database.sql(statement))


def _bpe_merge_with_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply the same merges as ``BPE_MERGE_SQL`` to one very long word. Tokens are indexed by start byte offset."""
    ends = list(range(1, len(word) + 1))
    prev_starts = list(range(-1, len(word)))
    heap = []

    def push_pair(start: int) -> None:
        if (
            start >= 0
            and ends[start] < len(word)
            and (piece := word[start : ends[ends[start]]]) in ranks
        ):
            heapq.heappush(heap, (ranks[piece], start, ends[start], start + len(piece)))

    for start in range(len(word)):
        push_pair(start)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] == middle and ends[middle] == end:
            ends[start], ends[middle], prev_starts[end] = end, None, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end is not None]

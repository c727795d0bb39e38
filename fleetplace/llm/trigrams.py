"""A trigram index over a segment of texts, and Boolean trigram queries derived from regular expressions.

The analysis follows Russ Cox, "Regular Expression Matching with a Trigram Index", using the parse tree from Python's
``re``. Trigrams are three UTF-8 bytes with A-Z lowercased, so one index serves both case-sensitive and case-insensitive
patterns. A query may produce false positives, but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_tree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetplace.llm.batches import sizes_to_offsets, sorted_distinct

# A subpattern that can match more strings than this is not enumerated.
_MAX_EXACT_STRINGS = 16


@dataclass(frozen=True)
class Query:
    """A Boolean query over ``parts``: AND if ``needs_all``, otherwise OR. Each part is a trigram or a subquery."""

    needs_all: bool = True
    parts: frozenset["bytes | Query"] = frozenset()

    @property
    def trigrams(self) -> set[bytes]:
        """All trigrams referenced by the query."""
        return {
            trigram
            for part in self.parts
            for trigram in (part.trigrams if isinstance(part, Query) else [part])
        }


# The query for a pattern with no required trigram.
MATCH_ALL = Query()


def build_trigram_query(pattern: re.Pattern) -> Query:
    """Build a trigram query that every text matching the pattern must satisfy."""
    return _analyze_sequence(
        regex_tree.parse(pattern.pattern, pattern.flags), pattern.flags
    )[0]


class TrigramIndex:
    """An inverted index from each ``wanted`` trigram to its posting list: the sorted indices of texts containing it."""

    def __init__(self, texts: pa.Array, wanted: Iterable[bytes]):
        self._count = len(texts)
        lowercased = pc.ascii_lower(texts)
        offsets = sizes_to_offsets(pc.binary_length(lowercased).to_numpy())
        data = np.frombuffer(lowercased.buffers()[2], np.uint8, offsets[-1]).astype(
            np.int32
        )
        trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        is_wanted = np.zeros(1 << 24, bool)
        is_wanted[[int.from_bytes(trigram) for trigram in wanted]] = True
        positions = np.flatnonzero(is_wanted[trigrams])
        row_ids = np.searchsorted(offsets, positions, "right") - 1
        is_within_text = positions + 3 <= offsets[row_ids + 1]
        self._entries = sorted_distinct(
            (trigrams[positions].astype(np.int64) << 32 | row_ids)[is_within_text]
        )

    def postings(self, trigram: bytes) -> np.ndarray:
        """Return the posting list of an indexed trigram."""
        key = int.from_bytes(trigram) << 32
        start, stop = np.searchsorted(self._entries, [key, key + (1 << 32)])
        return self._entries[start:stop] - key

    def candidates(self, query: Query) -> np.ndarray:
        """Return the indices of texts that satisfy the query: the intersection of postings for AND, the union for OR."""
        posting_lists = [
            self.candidates(part) if isinstance(part, Query) else self.postings(part)
            for part in query.parts
        ]
        if not posting_lists:
            return np.arange(self._count)
        return reduce(
            np.intersect1d if query.needs_all else np.union1d,
            sorted(posting_lists, key=len),
        )


def _and_query(parts: Iterable[bytes | Query]) -> Query:
    return Query(True, frozenset(parts) - {MATCH_ALL})


def _or_query(parts: Iterable[Query]) -> Query:
    alternatives = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in alternatives else Query(False, alternatives)


def _query_from_strings(strings: set[bytes]) -> Query:
    return _or_query(
        _and_query(text[start : start + 3] for start in range(len(text) - 2))
        for text in strings
    )


def _analyze_sequence(
    sequence: Iterable[tuple], flags: int
) -> tuple[Query, set[bytes] | None]:
    """Return the query for a sequence of nodes, and the strings it can match if there are few enough to enumerate."""
    queries, exact_strings, is_exact = [], {b""}, True
    for opcode, value in sequence:
        query, node_strings = _analyze_node(opcode, value, flags)
        if (
            node_strings
            and len(exact_strings) * len(node_strings) <= _MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in node_strings
            }
        else:
            queries += [_query_from_strings(exact_strings), query]
            exact_strings, is_exact = node_strings or {b""}, False
    return _and_query([*queries, _query_from_strings(exact_strings)]), (
        exact_strings if is_exact else None
    )


def _analyze_node(opcode: int, value, flags: int) -> tuple[Query, set[bytes] | None]:
    match opcode:
        case regex_tree.LITERAL:
            return MATCH_ALL, _expand_char_class([(opcode, value)], flags)
        case regex_tree.IN:
            return MATCH_ALL, _expand_char_class(value, flags)
        case regex_tree.AT | regex_tree.ASSERT | regex_tree.ASSERT_NOT:
            return MATCH_ALL, {b""}
        case regex_tree.SUBPATTERN:
            _, added_flags, _, subpattern = value
            return _analyze_sequence(subpattern, flags | added_flags)
        case regex_tree.BRANCH:
            queries, exact_strings = zip(
                *(_analyze_sequence(branch, flags) for branch in value[1]), strict=True
            )
            return _or_query(queries), (
                set().union(*exact_strings) if all(exact_strings) else None
            )
        case (
            regex_tree.MAX_REPEAT | regex_tree.MIN_REPEAT | regex_tree.POSSESSIVE_REPEAT
        ):
            min_repeats, max_repeats, subpattern = value
            query, exact_strings = _analyze_sequence(subpattern, flags)
            if min_repeats == 0:
                return MATCH_ALL, (
                    exact_strings | {b""}
                    if exact_strings and max_repeats == 1
                    else None
                )
            return query, None
    return MATCH_ALL, None


def _expand_char_class(members: Iterable[tuple], flags: int) -> set[bytes] | None:
    """Enumerate a small class, ASCII-lowercased. Return None under Unicode case folding, as the index folds only ASCII."""
    if flags & re.IGNORECASE and flags & re.UNICODE:
        return None
    code_points = []
    for opcode, value in members:
        if opcode is regex_tree.LITERAL:
            code_points.append(value)
        elif opcode is regex_tree.RANGE and value[1] - value[0] < _MAX_EXACT_STRINGS:
            code_points += range(value[0], value[1] + 1)
        else:
            return None
    return {
        chr(code_point).encode(errors="surrogatepass").lower()
        for code_point in code_points
    }

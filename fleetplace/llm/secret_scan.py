"""Find and redact credentials using a trigram inverted index.

Each rule's pattern is compiled into a Boolean query over trigrams. The index is partitioned by document, as in a search
engine: a task indexes its texts segment by segment, intersects the posting lists, and runs each pattern only on its
candidates. Additional rules therefore add little cost, and neither texts nor postings are shuffled. A rule without a
required trigram, such as ``hex``, scans every text.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.llm.batches import iter_text_blocks
from fleetplace.llm.expressions import named_struct, with_struct_fields, with_text
from fleetplace.llm.spans import redact
from fleetplace.llm.trigrams import TrigramIndex, build_trigram_query

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, value_start: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A ``kind`` of secret and its ASCII ``pattern``. A group named ``value`` marks where the secret itself starts."""

    kind: str
    pattern: str


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
_KEY_BEGIN, _KEY_END = (
    f"-----{marker} [A-Z0-9 ]{{0,16}}PRIVATE KEY(?: BLOCK)?-----"
    for marker in ("BEGIN", "END")
)
# Key lines are separated by line breaks, possibly escaped, and by quotes and comment markers in source code.
_KEY_GAP = r"""(?:\\++[nrt]|["'] *+\+|[\s"',#>*\\])"""
_KEY_HEADER = r"(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]*+"
_KEY_LINE = r"[A-Za-z0-9+/=]{32,}+"
# A shorter base64 fragment must be on its own line; otherwise ordinary words would match.
_KEY_REST = r"""[A-Za-z0-9+/=]++(?= *+(?:[\r\n"'\\…]|\.\.\.|\Z))"""
# Match a key from BEGIN to END. If either marker is missing, match the adjacent lines that look like base64.
_PRIVATE_KEY = (
    rf"{_KEY_BEGIN}(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+{_KEY_END}"
    rf"|(?:{_KEY_GAP}*+{_KEY_HEADER})*+(?:{_KEY_GAP}*+{_KEY_LINE})++(?:{_KEY_GAP}++{_KEY_REST})?)"
    rf"|(?<![A-Za-z0-9+/=])(?:{_KEY_LINE}{_KEY_GAP}*+){{1,256}}+(?:[A-Za-z0-9+/=]++{_KEY_GAP}*+)?+{_KEY_END}"
)
# Publicly documented formats of common credentials.
FORMAT_RULES = (
    SecretRule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack", r"\bxox[abeprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("session", r"\bASIA[A-Z2-7]{16}\b"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "bearer", r"(?i)\bauthorization: *(?:bearer|basic) +(?P<value>[\w.~+/=-]{12,})"
    ),
    SecretRule("login", r"://[^\s:/@]+:(?P<value>[^\s/@]+)(?=@)"),
    SecretRule("private_key", _PRIVATE_KEY),
)
RULES = BASE_RULES + FORMAT_RULES
# Shorter values are treated as placeholders or ordinary words. The match is dropped and the search resumes after it.
MIN_VALUE_CHARS = 6


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add the ``secrets`` found in each full ``text``: ``kind``, ``start``, ``end`` and ``value_start``, in code points.

    Matches of one rule are leftmost and non-overlapping; matches of different rules may overlap. Spans are sorted by
    start offset, then by rule order. Null or empty text has no secrets. Every row is scanned, and empty input yields
    empty output.
    """
    return with_struct_fields(docs, named_struct(secrets=_detect_secret_spans(rules)))


def redact_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Replace each secret's value with ``[KIND]``, preserving all rows and columns. Null text stays null."""
    value_spans = F.transform(
        _detect_secret_spans(rules),
        lambda span: span.withField("start", span["value_start"]),
    )
    return with_text(docs, redact(F.col("text"), value_spans))


def _detect_secret_spans(rules: Sequence[SecretRule]) -> Column:
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    compiled_rules = [
        (rule.kind, pattern, build_trigram_query(pattern))
        for rule, pattern in zip(rules, patterns, strict=True)
    ]
    query_trigrams = {
        trigram for _, _, query in compiled_rules for trigram in query.trigrams
    }
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "value_start": pa.int32(),
        }
    )

    @F.arrow_udf(_SPANS_SCHEMA)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for segment in iter_text_blocks(batches):
            index, texts = TrigramIndex(segment, query_trigrams), segment.to_pylist()
            spans = [[] for _ in texts]
            for kind, pattern, query in compiled_rules:
                for row_id in index.candidates(query):
                    spans[row_id] += _find_verified_matches(
                        kind, pattern, texts[row_id]
                    )
            yield pa.array(
                [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans],
                pa.list_(span_type),
            )

    return scan("text")


def _find_verified_matches(
    kind: str, pattern: re.Pattern, text: str
) -> list[tuple[str, int, int, int]]:
    spans = []
    for match in pattern.finditer(text):
        value = match.groupdict().get("value")
        if value is None or len(value) >= MIN_VALUE_CHARS:
            spans.append(
                (kind, *match.span(), match.start(0 if value is None else "value"))
            )
    return spans

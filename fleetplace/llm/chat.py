"""Format conversations for training, with a loss mask, using only native Spark expressions.

A conversation's turns are collected and sorted, adjacent turns with the same role are merged into a message, and the
messages are concatenated::

    <|im_start|>user
    first turn<|im_sep|>second turn<|im_end|>
    <|im_start|>assistant
    reply<|im_end|>

To prevent special token injection, ``<|`` in text is escaped by inserting a backslash between the two characters.
Sequences that already have backslashes there get one more. Roles are URL-encoded. Both encodings are lossless.

Conversations may be of any length. Those too large for one task are first split into parts with a distributed sort
and running sum, so that no collected array is larger than one part.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from fleetplace.llm.expressions import (
    let,
    null_to_empty,
    named_struct,
    running,
    with_struct_fields,
)
from fleetplace.llm.spans import with_excerpts
from fleetplace.operators.ordering import SORT_KEY, running_sums, with_sort_key
from fleetplace.operators.skew import lookup_join
from fleetplace.runtime import materialize

MESSAGE_START = "<|im_start|>"
TURN_SEPARATOR = "<|im_sep|>"
MESSAGE_END = "<|im_end|>\n"

# Per-turn overhead on top of the role and text, so that empty turns also count toward the part size.
_TURN_BYTES = 32
_AUDIT_COUNTS = ("n_turns", "loss_chars", "formatted_chars")
_AUDIT_DIGESTS = {"turns_sha256": "lines", "loss_sha256": "loss"}


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    part_bytes: int = 2**22,
) -> DataFrame:
    """Return each conversation's ``formatted`` text and the ``loss_spans`` covering the text of ``trained_roles``.

    Spans are in code points, end exclusive. Turns are ordered by ``turn``, nulls last, with ties broken by role and
    text; duplicates are preserved. A null role or text is treated as empty, and a null ``conv_id`` is grouped like
    any other id. Other columns are ignored, and empty input produces empty output.

    A conversation of up to ``part_bytes`` produces one row, with ``part`` 0. A longer one is flagged ``is_long`` and
    produces rows of about ``part_bytes`` each. It is split only at turn boundaries, and concatenating the rows in
    ``part`` order gives the full text. If a part starts mid-message, ``open_role`` holds that message's role.
    """
    turn = named_struct(
        is_last=F.col("turn").isNull(),
        turn=F.col("turn"),
        role=null_to_empty("role"),
        text=null_to_empty("text"),
    )
    parts = _with_parts(turns.select("conv_id", turn.alias("turn")), part_bytes)
    grouped_turns = parts.groupBy(*parts.drop("turn").columns).agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )

    def build_segments(message: Column, is_first: Column, is_last: Column) -> Column:
        """Return one segment per turn, holding its escaped text and its leading and trailing markers."""
        header = F.concat(
            F.lit(MESSAGE_START), F.url_encode(message["role"]), F.lit("\n")
        )
        needs_header = ~is_first | F.col("open_role").isNull()
        needs_end = ~is_last | ~F.col("stays_open")
        return F.transform(
            message["texts"],
            lambda text, i: named_struct(
                lead=F.when((i == 0) & needs_header, header).otherwise(TURN_SEPARATOR),
                body=escape(text),
                tail=F.when(
                    (i == F.size(message["texts"]) - 1) & needs_end, MESSAGE_END
                ).otherwise(""),
                is_trained=message["role"].isin(*trained_roles),
            ),
        )

    def render_segments(segments: Column) -> Column:
        def get_loss_span(segment: Column, end_offset: Column) -> Column:
            end = end_offset - F.length(segment["tail"])
            return F.when(
                segment["is_trained"],
                named_struct(start=end - F.length(segment["body"]), end=end),
            )

        def build_output(texts: Column) -> Column:
            spans = F.zip_with(
                segments,
                running(F.transform(texts, lambda text: F.length(text))),
                get_loss_span,
            )
            return named_struct(
                formatted=F.array_join(texts, ""),
                loss_spans=F.filter(spans, lambda span: span.isNotNull()),
            )

        return let(
            F.transform(
                segments, lambda seg: F.concat(seg["lead"], seg["body"], seg["tail"])
            ),
            build_output,
        )

    def build_all_segments(messages: Column) -> Column:
        return F.flatten(
            F.transform(
                messages,
                lambda msg, i: build_segments(msg, i == 0, i == F.size(messages) - 1),
            )
        )

    segments = let(merge_adjacent_turns(F.col("turns")), build_all_segments)
    return with_struct_fields(grouped_turns, let(segments, render_segments)).drop(
        "turns", "stays_open"
    )


def merge_adjacent_turns(turns: Column) -> Column:
    """Merge consecutive turns (``role``, ``text``) with the same role into messages (``role``, ``texts``)."""

    def mark_run_start(turn: Column, i: Column) -> Column:
        return F.when(
            ~turn["role"].eqNullSafe(F.get(turns, i - 1)["role"]), i
        ).otherwise(0)

    def build_message_at_run_end(start: Column, i: Column) -> Column:
        role = F.get(turns, i)["role"]
        message = named_struct(
            role=role, texts=F.slice(turns, start + 1, i - start + 1)["text"]
        )
        return F.when(~role.eqNullSafe(F.get(turns, i + 1)["role"]), message)

    run_starts = running(F.transform(turns, mark_run_start), F.greatest)
    return F.filter(
        F.transform(run_starts, build_message_at_run_end),
        lambda message: message.isNotNull(),
    )


def parse_turns(formatted: Column, open_role: Column | None = None) -> Column:
    """Parse a formatted conversation or part back into its original, unescaped turns (``role``, ``text``)."""
    if open_role is not None:
        header = F.concat(F.lit(MESSAGE_START), F.url_encode(open_role), F.lit("\n"))
        formatted = F.coalesce(
            F.concat(header, F.substr(formatted, F.lit(len(TURN_SEPARATOR) + 1))),
            formatted,
        )

    def parse_message(message: Column) -> Column:
        def extract_turns(header_and_body: Column) -> Column:
            role = F.url_decode(
                F.substr(header_and_body[0], F.lit(len(MESSAGE_START) + 1))
            )
            texts = F.split(header_and_body[1], re.escape(TURN_SEPARATOR))
            return F.transform(
                texts, lambda text: named_struct(role=role, text=unescape(text))
            )

        return let(F.split(message, "\n", 2), extract_turns)

    messages = F.filter(
        F.split(formatted, re.escape(MESSAGE_END)), lambda message: message != ""
    )
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    texts = with_excerpts(
        formatted,
        lambda excerpt: F.transform(
            loss_spans, lambda span: unescape(excerpt(span["start"], span["end"]))
        ),
    )
    return F.array_join(texts, "")


def escape(text: Column) -> Column:
    """Insert a backslash after each ``<`` that is followed by zero or more backslashes and a ``|``."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Remove the backslashes inserted by ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def audit_formatting(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation counts and SHA-256 digests of the turns and loss text from the formatted output alone.

    Partial digests cannot be combined, so the parts of a long conversation are parsed in parallel and then
    streamed through the hash in order.
    """
    output, open_role, loss_spans = map(F.col, ("formatted", "open_role", "loss_spans"))
    parsed = with_struct_fields(
        formatted,
        named_struct(
            turns=parse_turns(output, open_role),
            loss=extract_loss_text(output, loss_spans),
        ),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parts = parsed.withColumns(
        {
            "lines": F.array_join(lines, ""),
            "n_turns": F.size("turns").cast("long"),
            "loss_chars": F.length("loss").cast("long"),
            "formatted_chars": F.length("formatted").cast("long"),
        }
    ).select("conv_id", "part", "is_long", *_AUDIT_COUNTS, *_AUDIT_DIGESTS.values())
    short_audits = (
        parts.where(~F.col("is_long"))
        .withColumns(
            {
                name: F.sha2(source_col, 256)
                for name, source_col in _AUDIT_DIGESTS.items()
            }
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "loss_chars",
            "loss_sha256",
            "formatted_chars",
        )
    )
    schema = to_arrow_schema(short_audits.schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for conv_id, conv_parts in groupby(rows, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_audit_parts(conv_parts)}], schema
            )

    long_parts = (
        parts.where("is_long")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return short_audits.union(
        long_parts.mapInArrow(audit_partition, short_audits.schema)
    )


def _with_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each turn a ``part`` by its start offset, and add ``is_long``, ``open_role`` and ``stays_open``.

    Only long conversations need to be sorted.
    """
    turn_size = (F.octet_length("turn.role") + F.octet_length("turn.text")).cast(
        "long"
    ) + _TURN_BYTES
    # Use the hash as the join key because, unlike the id, it is never null.
    keyed_turns = turns.withColumn("key", F.xxhash64("conv_id"))
    conv_sizes = keyed_turns.groupBy("key").agg(F.sum(turn_size).alias("size"))
    long_keys = materialize(conv_sizes.where(F.col("size") > part_bytes).select("key"))
    part_defaults = {"part": F.lit(0).cast("long"), "is_long": F.lit(False)}
    boundary_defaults = {
        "open_role": F.lit(None).cast("string"),
        "stays_open": F.lit(False),
    }
    short_convs = (
        lookup_join(keyed_turns, long_keys, "key", "left_anti")
        .select(*turns.columns)
        .withColumns(part_defaults | boundary_defaults)
    )
    if long_keys.isEmpty():
        return short_convs
    sorted_turns = materialize(
        with_sort_key(
            lookup_join(keyed_turns, long_keys, "key", "left_semi"), "key", "turn"
        )
    )
    part_cols = {
        "part": F.floor((F.col("reached") - turn_size) / part_bytes),
        "is_long": F.lit(True),
    }
    long_convs = running_sums(
        sorted_turns, {"reached": turn_size}, by=["key"]
    ).withColumns(part_cols)

    window = Window.partitionBy("key").orderBy("part")
    first_role = F.col("first_role")
    last_role = F.col("last_role")
    boundaries = (
        long_convs.groupBy("key", "part")
        .agg(
            F.min_by("turn.role", SORT_KEY).alias("first_role"),
            F.max_by("turn.role", SORT_KEY).alias("last_role"),
        )
        .withColumn(
            "open_role", F.when(F.lag(last_role).over(window) == first_role, first_role)
        )
        .withColumn("stays_open", F.lead(first_role).over(window).eqNullSafe(last_role))
    )
    return short_convs.union(
        long_convs.join(materialize(boundaries), ["key", "part"]).select(
            *short_convs.columns
        )
    )


def _audit_parts(parts: Iterator[dict]) -> dict:
    counts = dict.fromkeys(_AUDIT_COUNTS, 0)
    digests = {name: hashlib.sha256() for name in _AUDIT_DIGESTS}
    for part in parts:
        for name in _AUDIT_COUNTS:
            counts[name] += part[name]
        for name, source_col in _AUDIT_DIGESTS.items():
            digests[name].update(part[source_col].encode())
    return counts | {name: digest.hexdigest() for name, digest in digests.items()}

"""Text spans: arrays of structs with ``kind``, ``start`` and ``end``. Offsets are in code points, end exclusive."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetplace.functions.numeric import null_to_zero
from fleetplace.llm.expressions import let, named_struct, running

_BYTES_PER_CODE_POINT = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def with_excerpts(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(slice_text)``, where ``slice_text(start, end)`` extracts that range of the text.

    ``substring`` scans a string from the start, which is quadratic for many spans. Fixed-width UTF-32 avoids the scan.
    """

    def apply_body(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            span_bytes = F.substring(
                utf32_bytes,
                start * _BYTES_PER_CODE_POINT + 1,
                (end - start) * _BYTES_PER_CODE_POINT,
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

        return body(slice_text)

    return let(F.encode(text, "UTF-32"), apply_body)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``. Overlapping spans are merged under the label of the first."""

    def rebuild_text(
        sorted_spans: Column,
        max_ends: Column,
        slice_text: Callable[[Column, Column], Column],
    ) -> Column:
        def render_gap_and_label(span: Column, i: Column) -> Column:
            previous_end = null_to_zero(F.get(max_ends, i - 1))
            label = F.format_string("[%s]", F.upper(span["kind"]))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), label),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_gap_and_label), ""), suffix
        )

    def redact_sorted_spans(sorted_spans: Column) -> Column:
        redacted_text = let(
            running(sorted_spans["end"], F.greatest),
            lambda max_ends: with_excerpts(
                text,
                lambda slice_text: rebuild_text(sorted_spans, max_ends, slice_text),
            ),
        )
        return F.when(F.size(sorted_spans) > 0, redacted_text).otherwise(text)

    sortable_spans = F.transform(
        spans,
        lambda span: named_struct(
            start=span["start"], end=span["end"], kind=span["kind"]
        ),
    )
    return let(F.sort_array(sortable_spans), redact_sorted_spans)


def span_report_columns(
    spans: Column, base_spans: Column, base_kinds: Sequence[str]
) -> list[Column]:
    """Build audit log columns that record span locations without exposing the matched text.

    The columns are ``n_<kind>`` for each base kind, ``base_sha256`` over the serialized base spans, and all ``spans``,
    serialized as comma-separated ``kind:start:end`` entries.
    """

    def serialize_spans(span_array: Column) -> Column:
        parts = F.transform(
            span_array,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, base_kinds),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]

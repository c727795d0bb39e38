"""Remove boilerplate lines shared by many documents, such as licences, cookie notices and navigation.

Texts are exploded into one narrow row per line: the document key, the position, and a 128-bit hash of the normalised
line. Only these rows are shuffled to compute document frequencies. They are aggregated first by line and document
and then by line, with partial aggregation, so a line that appears in every document does not become a hot key. The
positions to drop are then joined back to the texts, with a broadcast join if they are small enough and otherwise
with a single shuffle of the corpus. Everything runs in the JVM.

Counts are additive across batches, so an incremental pipeline can persist the output of ``count_lines`` and never
reread earlier texts.
"""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.numeric import total
from fleetplace.llm.expressions import (
    let,
    null_to_empty,
    named_struct,
    temp_column_name,
    hash128,
    with_text,
)
from fleetplace.operators.skew import Salting, lookup_join
from fleetplace.runtime import materialize, releases_scratch

MIN_DOCUMENTS = 10

_MAX_BROADCAST_BYTES = 2**24
# Estimated broadcast size of a document's key and of each of its positions.
_KEY_BYTES, _POSITION_BYTES = 96, 4


def drop_shared_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = 1,
    earlier_counts: DataFrame | None = None,
) -> DataFrame:
    """Remove from each ``text`` the lines whose key appears in at least ``min_documents`` documents.

    Lines are split on line feeds and keyed by ``normalize_line``. A key shorter than ``min_chars`` is never dropped, so
    blank lines are preserved. Remaining lines keep their content and order, regardless of text length. Adds or
    overwrites ``n_lines`` (the count before removal) and ``n_dropped``, and keeps ``n_chars`` in sync with the text.

    All rows are preserved. A null or empty text counts as one empty line and is unchanged; a text with every line
    removed becomes empty. Rows with the same ``doc_id`` count as one document, as do rows with a null id and the same
    text. Empty input returns an empty result.

    ``earlier_counts`` is the ``count_lines`` output for any batches of other documents, and is added to the counts.
    """
    positions_col = temp_column_name(docs) + "positions"
    joined = _with_positions(
        docs,
        _find_positions_to_drop(docs, min_documents, min_chars, earlier_counts),
        positions_col,
    )

    def rebuild_text(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions_col
        )
        return F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        )

    counts = {
        "n_lines": F.size(_split_lines()),
        "n_dropped": F.coalesce(F.array_size(positions_col), F.lit(0)),
    }
    with_counts = joined.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    text = F.when(
        F.col(positions_col).isNotNull() & F.col("text").isNotNull(),
        let(_split_lines(), rebuild_text),
    )
    return with_text(with_counts, text.otherwise(F.col("text"))).drop(positions_col)


def count_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return each key's hash (``line``) and document frequency (``documents``), as used by ``drop_shared_lines``."""
    return _count_documents_per_line(_hash_lines(docs, min_chars))


@releases_scratch
def list_shared_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1
) -> DataFrame:
    """Return each ``key`` that ``drop_shared_lines`` would drop, with its ``documents`` and ``n_lines`` counts.

    Each key's text is recovered from a single occurrence, even if millions of documents share the line.
    """
    lines = materialize(_hash_lines(docs, min_chars))
    shared_lines = materialize(
        _count_documents_per_line(lines).filter(F.col("documents") >= min_documents)
    )
    line_stats = materialize(
        lookup_join(lines, shared_lines, "line")
        .groupBy("line", "documents")
        .agg(F.count("*").alias("n_lines"), F.min(F.struct("row", "at")).alias("first"))
    )
    positions = materialize(
        line_stats.select("first.*")
        .groupBy("row")
        .agg(F.collect_set("at").alias("positions"))
    )
    matched_docs = _with_positions(
        docs.select("doc_id", "text"), positions, "positions"
    ).filter(F.col("positions").isNotNull())
    keys = let(
        _split_lines(),
        lambda doc_lines: F.transform(
            "positions", lambda pos: normalize_line(doc_lines[pos])
        ),
    )
    key_lookup = (
        matched_docs.select(F.explode_outer(keys).alias("key"))
        .distinct()
        .withColumn("line", hash128("key"))
    )
    return key_lookup.join(line_stats, "line").select("key", "documents", "n_lines")


def normalize_line(line: Column) -> Column:
    """Trim leading and trailing ASCII whitespace and lowercase A-Z."""
    stripped = _strip_whitespace(line)
    # ``lower`` is many times faster than ``translate``, but would also lowercase non-ASCII letters.
    is_ascii = F.length(line) == F.octet_length(line)
    return F.when(is_ascii, F.lower(stripped)).otherwise(
        F.translate(stripped, ascii_uppercase, ascii_lowercase)
    )


@releases_scratch
def _find_positions_to_drop(
    docs: DataFrame, min_documents: int, min_chars: int, earlier: DataFrame | None
) -> DataFrame:
    """Return the line ``positions`` to drop for each affected ``row``."""
    lines = materialize(_hash_lines(docs, min_chars))
    counts = _count_documents_per_line(lines)
    if earlier is not None:
        all_counts = counts.union(earlier.select(*counts.columns))
        counts = all_counts.groupBy("line").agg(F.sum("documents").alias("documents"))
    shared_lines = materialize(
        counts.filter(F.col("documents") >= min_documents).select("line")
    )
    return (
        lookup_join(lines, shared_lines, "line", "left_semi")
        .groupBy("row")
        .agg(F.collect_set("at").alias("positions"))
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    exploded = docs.select(_row_key().alias("row"), "text").select(
        "row", F.posexplode(_split_lines()).alias("at", "line")
    )
    eligible_lines = exploded.filter(
        F.length(_strip_whitespace(F.col("line"))) >= min_chars
    )
    return eligible_lines.withColumn("line", hash128(normalize_line(F.col("line"))))


def _count_documents_per_line(lines: DataFrame) -> DataFrame:
    doc_id = F.col("row.doc_id")
    doc_count = F.count_distinct(
        doc_id.isNull(), F.coalesce(doc_id, "row.text_hash")
    ).alias("documents")
    return lines.groupBy("line").agg(doc_count)


def _with_positions(
    docs: DataFrame, row_positions: DataFrame, output_col: str
) -> DataFrame:
    """Join each ``row``'s materialized ``positions`` as ``output_col``, by broadcast if small and otherwise by shuffle."""
    join_key = temp_column_name(docs) + "key"
    keyed = docs.withColumn(join_key, _row_key())
    lookup = row_positions.select("row", "positions").toDF(join_key, output_col)
    row_bytes = _KEY_BYTES + _POSITION_BYTES * F.size("positions").cast("long")
    if row_positions.agg(total(row_bytes)).first()[0] <= _MAX_BROADCAST_BYTES:
        return keyed.join(F.broadcast(lookup), join_key, "left").drop(join_key)
    return (
        Salting.for_records(keyed, join_key)
        .join(keyed, lookup, [join_key])
        .drop(join_key)
    )


def _row_key() -> Column:
    """Build a key that distinguishes rows with duplicate or null ids. The struct is never null, so it is safe to join on."""
    return named_struct(
        doc_id=F.col("doc_id").cast("long"), text_hash=F.xxhash64("text")
    )


def _split_lines() -> Column:
    return F.split(null_to_empty("text"), "\n")


def _strip_whitespace(line: Column) -> Column:
    return F.btrim(line, F.lit(whitespace))

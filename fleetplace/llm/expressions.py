"""Row-level column expressions for text processing. None of them requires a shuffle."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.literals import typed_literal

SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"
HOLDOUT_MODULUS = 5


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return F.coalesce(text, F.lit(""))


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Extract all non-overlapping regex matches from left to right. Null text gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Null text counts as zero."""
    return F.regexp_count(null_to_empty(text), F.lit(WORD)).cast("long")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set, used only for evaluation. False for a null id."""
    return (F.crc32(F.col(id_col).cast("string")) % HOLDOUT_MODULUS).eqNullSafe(0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` or a nested lambda references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def named_struct(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def hash128(*cols: Column | str) -> Column:
    """Return a 128-bit hash as a struct of ``high`` and ``low`` halves. Billions of keys would collide in 64 bits."""
    return named_struct(high=F.xxhash64(*cols), low=F.xxhash64(F.lit("low"), *cols))


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def running(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an inclusive prefix scan of an array: by default, the cumulative sum.

    Appending to an array copies it, so a fold would be quadratic. This uses a Hillis-Steele scan instead, which
    doubles the stride on each pass.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(
                i >= stride, combine(F.get(acc, i - stride), x)
            ).otherwise(x),
        )

    strides = typed_literal([2**power for power in range(31)], "array<int>")
    return let(
        values,
        lambda arr: F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(arr)), arr, scan_step
        ),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten an expensive struct expression into columns, replacing any with the same names.

    The struct is wrapped in a generator, so a downstream filter on one field does not re-evaluate it.
    """
    tmp_col = temp_column_name(df)
    tmp_df = df.withColumn(tmp_col, F.explode(F.array(struct)))
    return tmp_df.withColumns(
        {c: F.col(tmp_col)[c] for c in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and, if ``n_chars`` exists, recompute it for rows whose text changed."""
    tmp_col = temp_column_name(docs)
    columns = {"text": F.col(tmp_col)}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(
            F.col(tmp_col) != F.col("text"), F.length(tmp_col)
        ).otherwise(F.col("n_chars"))
    return (
        docs.withColumn(tmp_col, F.explode(F.array(text)))
        .withColumns(columns)
        .drop(tmp_col)
    )


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that cannot collide with any column in ``df``."""
    return "_" * (1 + max(map(len, df.columns)))

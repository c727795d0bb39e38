"""Corpus preprocessing pipeline: quality filtering, deduplication, secret redaction, source mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Its output is
written to Parquet and read back, so losing an executor never recomputes an earlier stage.

    spark-submit corpus_pipeline.py <corpus folder> <output folder>
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplace.llm import bpe, mixing, near_duplicates, quality_classifier, secret_scan
from fleetplace.llm.expressions import null_to_empty
from fleetplace.llm.jobs import MIX_BUDGET, SOURCE_WEIGHTS
from fleetplace.llm.tables import Corpus
from fleetplace.runtime import resolve_output_folder
from fleetplace.session import build_session
from fleetplace.sources.tables import write_table


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out junk and toxic documents using a classifier trained on the corpus labels.

    Keeps all rows if there are no usable labels. Null text is treated as empty, and duplicate rows get the same
    prediction. Text is never truncated, other columns pass through regardless of name, and empty input returns no rows.
    """
    grades = quality_classifier.labels_to_grades(Corpus(spark, sf_dir).labels)
    return quality_classifier.select_documents(
        docs, quality_classifier.fit_quality_model(docs, grades)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity of at least 0.8), keeping the lowest id in each group.

    Rows with no words or a null id are always kept. Other duplicate rows are reduced to one. Text is never
    truncated, other columns pass through regardless of name, and empty input returns no rows.
    """
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with the name of its secret type.

    Keeps all rows, including duplicates, and leaves null or empty text unchanged. Text is never truncated,
    other columns pass through regardless of name, and empty input returns no rows.
    """
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match each source's target weight.

    Upsampled copies keep their id, null counts as its own source, and null or empty text has size 0. Duplicate rows
    get the same sampling decision. Text is never truncated, other columns pass through regardless of name, and
    empty input returns no rows.
    """
    sizes = mixing.compute_document_sizes(docs)
    plan = mixing.plan_mixes(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS), [MIX_BUDGET]
    )
    return mixing.sample_mix(docs, plan, MIX_BUDGET)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` and check that they decode back to the original text.

    Null or empty text produces no tokens, and text is never truncated. Duplicate rows are kept. Only the id,
    language and source columns pass through, and empty input returns no rows.
    """
    return bpe.round_trip(docs, bpe.Vocabulary.load()).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == null_to_empty("text").cast("binary")).alias("round_trips"),
    )


STAGES = [
    ("quality_classifier", keep_sound_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus, write each output under its stage name, and return the final output."""
    docs = Corpus(spark, sf_dir).documents
    folder = resolve_output_folder(spark, output_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), folder, name)
    return docs


if __name__ == "__main__":
    corpus_dir, results_dir = sys.argv[1:]
    run(build_session(), corpus_dir, results_dir)

"""Job entry points that run the corpus operators on a directory of tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetplace.llm import (
    bpe,
    chat,
    language_id,
    line_dedup,
    mixing,
    near_duplicates,
    neighbours,
    pii,
    prefix_trie,
    quality_classifier,
    quality_rules,
    secret_scan,
    vector_codes,
)
from fleetplace.llm.expressions import is_held_out, null_to_empty
from fleetplace.llm.pii_candidates import BASE_GENERATORS
from fleetplace.llm.pii_examples import generate_synthetic_examples
from fleetplace.llm.spans import span_report_columns
from fleetplace.llm.tables import Corpus
from fleetplace.operators.skew import lookup_join
from fleetplace.runtime import materialize

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5


def divergence_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's quality by length, repetition and divergence from the closest language's prose."""
    return quality_rules.apply_quality_rules(Corpus(spark, data_dir).documents)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and predict the language of every document."""
    docs = Corpus(spark, data_dir).documents
    model = language_id.fit_language_model(docs.filter(~is_held_out()))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10, query_stride: int = 100
) -> DataFrame:
    """Index all embeddings and find the nearest neighbours of those whose id is a multiple of ``query_stride``."""
    embeddings = Corpus(spark, data_dir).embeddings
    queries = embeddings.filter(F.col("vec_id") % query_stride == 0)
    return neighbours.nearest_neighbours(
        neighbours.build_index(embeddings), queries, k
    ).orderBy("query_id", "rank")


def quality_grades(
    spark: SparkSession, data_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Train a quality classifier (junk, toxic or clean) on 80% of the labels and score every document."""
    corpus = Corpus(spark, data_dir)
    train_grades = quality_classifier.labels_to_grades(corpus.labels).filter(
        ~is_held_out()
    )
    model = quality_classifier.fit_quality_model(corpus.documents, train_grades)
    return quality_classifier.score_quality(corpus.documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "expected_grade",
        "tail_probability",
        (F.col("tail_probability") >= min_probability).alias("kept"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values."""
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    base_spans = F.filter("secrets", lambda span: span["kind"].isin(kinds))
    findings = secret_scan.find_secrets(Corpus(spark, data_dir).documents)
    return findings.select(
        "doc_id", *span_report_columns(F.col("secrets"), base_spans, kinds)
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    budget: float = MIX_BUDGET,
) -> DataFrame:
    """Compute how many copies of each document to sample, cycling ``weights`` over the sources in name order."""
    sizes = mixing.compute_document_sizes(Corpus(spark, data_dir).documents)
    plan = mixing.plan_mixes(
        sizes, mixing.assign_cyclic_weights(sizes, weights), [budget]
    )
    mixed = mixing.assign_copies(sizes, plan).withColumn(
        "taken", F.col("copies") * F.col("size")
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_digests(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE; report its token count and digests of the ids and text."""
    return bpe.round_trip(
        Corpus(spark, data_dir).documents, bpe.Vocabulary.load(rank_file)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_findings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report the locations of PII in each document without exposing the values.

    Loads the model from ``model_dir`` if given, and otherwise trains one on the built-in synthetic examples.
    """
    model = (
        pii.PiiModel.load(spark, model_dir)
        if model_dir
        else pii.fit_pii_model(generate_synthetic_examples(spark))
    )
    kinds = [generator.kind for generator in BASE_GENERATORS]
    base_spans = F.filter("personal", lambda span: span["is_certain"])
    findings = pii.find_personal_data(Corpus(spark, data_dir).documents, model)
    return findings.select(
        "doc_id", *span_report_columns(F.col("personal"), base_spans, kinds)
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Group exact and near-duplicate documents and flag the first document in each group."""
    docs = Corpus(spark, data_dir).documents
    return near_duplicates.near_duplicate_groups(
        docs, near_duplicates.LinkingConfig(threshold)
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one training text, with the spans of the assistant's messages."""
    return chat.format_conversations(Corpus(spark, data_dir).conversations)


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate shared conversation prefixes into a trie and return its nodes, each with its last turn."""
    turns = Corpus(spark, data_dir).conversations
    return prefix_trie.build_trie(turns).with_texts(turns)


def embedding_codes(
    spark: SparkSession,
    data_dir: str,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
) -> DataFrame:
    """Quantize each embedding to one byte per subvector; report its code, its error and its label's total error."""
    embeddings = Corpus(spark, data_dir).embeddings
    codebooks = vector_codes.fit_codebooks(embeddings, parts, entries, rounds)
    compressed = vector_codes.compress(embeddings, codebooks)
    # Wrap the label in a struct to make the join null-safe. The sum is null on 64-bit overflow.
    codes = materialize(
        compressed.select("vec_id", "code", "error", F.struct("label").alias("label"))
    )
    label_error = F.when(F.count("error") == F.count("*"), F.try_sum("error")).alias(
        "label_error"
    )
    return lookup_join(
        codes, materialize(codes.groupBy("label").agg(label_error)), "label"
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256).alias("codebooks_sha256"),
    )


def line_digests(
    spark: SparkSession, data_dir: str, min_documents: int = line_dedup.MIN_DOCUMENTS
) -> DataFrame:
    """Drop lines duplicated across many documents; report each document's line counts and cleaned text digest."""
    cleaned = line_dedup.drop_shared_lines(
        Corpus(spark, data_dir).documents, min_documents
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )

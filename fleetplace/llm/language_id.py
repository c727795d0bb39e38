"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training pre-aggregates the n-gram counts of labelled texts within each task and sums them by language and bucket, so
the data shuffled and collected scales with the model rather than the corpus. For inference, the log-probability
matrix is broadcast and multiplied in NumPy with each batch of texts, encoded as a sparse matrix of bucket indices.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetplace.functions.numeric import all_not_null
from fleetplace.llm.batches import sizes_to_offsets, iter_batch_slices, iter_text_blocks
from fleetplace.llm.expressions import with_struct_fields

UNDETERMINED = "und"
# Maximum size (languages x buckets) of the matrix that is collected and broadcast: 256 MB.
MAX_MODEL_CELLS = 2**26

_LETTER = r"\p{L}"
_PIECE_CHARS = 2**17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramHashing:
    """Feature hashing of lowercased n-grams of 1 to ``longest`` characters into 2 ** ``bits`` buckets."""

    longest: int = 4
    bits: int = 17

    def sparse_rows(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield parts of the sparse n-gram count matrix as (row indices, row start offsets, bucket indices).

        Long texts are split into chunks that overlap by ``longest - 1`` characters, so each n-gram is counted once.
        """
        overlap = self.longest - 1
        rows, chunks = [], []
        for row, text in enumerate(texts.to_pylist()):
            padded = f"{' ' * overlap}{text.lower()} "
            for start in range(overlap, len(padded), _PIECE_CHARS):
                rows.append(row)
                chunks.append(padded[start - overlap : start + _PIECE_CHARS])
        sizes = np.array([len(chunk) for chunk in chunks])
        for batch in iter_batch_slices(sizes, _PIECE_CHARS):
            code_points = np.frombuffer(
                "".join(chunks[batch]).encode("utf-32-le"), np.uint32
            )
            keep_mask = np.ones(len(code_points), bool)
            keep_mask[
                sizes_to_offsets(sizes[batch])[:-1, None] + np.arange(overlap)
            ] = False
            offsets = sizes_to_offsets(sizes[batch] - overlap)[:-1]
            hashes = np.zeros(len(code_points), np.uint32)
            for _ in range(self.longest):
                hashes = (
                    np.roll(hashes ^ (hashes >> 15), 1) + code_points
                ) * _HASH_MULTIPLIER
                yield np.array(rows[batch]), offsets, (
                    hashes[keep_mask] >> (32 - self.bits)
                ).astype(np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier: ``languages`` in alphabetical order, each with a log prior and log-probability row."""

    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    hashing: NgramHashing


def fit_language_model(
    docs: DataFrame, hashing: NgramHashing = NgramHashing(), smoothing: float = 0.01
) -> LanguageModel:
    """Train on rows with a non-null ``lang`` and at least one letter in ``text``. Rows are not deduplicated.

    A ``smoothing`` fraction of each language's probability mass is spread uniformly over the buckets. Unlike a fixed
    pseudo-count, this does not bias unseen n-grams towards the language with the least training text.
    """
    labelled = docs.filter(all_not_null("lang")).select("lang", "text")
    num_buckets = 1 << hashing.bits
    limit = MAX_MODEL_CELLS // num_buckets
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(limit + 1)
    )
    if len(languages) > limit:
        raise ValueError(
            f"More than {limit} languages do not fit a broadcast with {hashing.bits} bits; use fewer bits."
        )
    # Each language has one extra cell after its buckets, for its document count.
    width = num_buckets + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                lang_counts = counts.setdefault(lang, np.zeros(width, np.int64))
                for texts in iter_text_blocks(
                    [batch["text"].filter(pc.equal(batch["lang"], lang))]
                ):
                    lang_counts[-1] += len(texts)
                    for _, _, bucket_ids in hashing.sparse_rows(texts):
                        lang_counts += np.bincount(bucket_ids, minlength=width)
        for lang, lang_counts in counts.items():
            nonzero = np.flatnonzero(lang_counts)
            yield pa.record_batch(
                {
                    "cell": languages.index(lang) * width + nonzero,
                    "count": lang_counts[nonzero],
                }
            )

    partial_counts = labelled.filter(F.col("text").rlike(_LETTER)).mapInArrow(
        count_ngrams, "cell bigint, count bigint"
    )
    cells = partial_counts.groupBy("cell").sum("count").toArrow()
    counts = np.zeros((len(languages), width), np.float32)
    counts.reshape(-1)[cells[0].to_numpy()] = cells[1].to_numpy()
    nonempty_rows = np.flatnonzero(counts[:, -1])
    ngram_counts = counts[nonempty_rows, :-1]
    doc_counts = counts[nonempty_rows, -1].astype(float)
    probabilities = (1 - smoothing) * ngram_counts / ngram_counts.sum(
        axis=1, keepdims=True
    ) + smoothing / num_buckets
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(
        [languages[row] for row in nonempty_rows],
        log_priors,
        np.log(probabilities),
        hashing,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its posterior probability as ``score``.

    Predicts ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties are broken alphabetically. Rows are scored independently, and empty input gives empty output.
    """
    log_probs_broadcast = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    languages = np.array(model.languages, object)
    log_priors = model.log_priors
    hashing = model.hashing

    def compute_posteriors(texts: pa.Array) -> np.ndarray:
        scores = np.tile(log_priors[:, None], len(texts))
        for rows, offsets, bucket_ids in hashing.sparse_rows(texts):
            for lang_scores, log_probabilities in zip(
                scores, log_probs_broadcast.value, strict=True
            ):
                np.add.at(
                    lang_scores,
                    rows,
                    np.add.reduceat(log_probabilities[bucket_ids], offsets),
                )
        exp_scores = np.exp(scores - scores.max(axis=0))
        return exp_scores / exp_scores.sum(axis=0)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_blocks(batches):
            predictions = np.full(len(texts), UNDETERMINED, object)
            scores = np.zeros(len(texts))
            rows = np.flatnonzero(pc.match_substring_regex(texts, _LETTER))
            if len(rows) and len(languages):
                posteriors = compute_posteriors(texts.take(rows))
                predictions[rows], scores[rows] = languages[
                    posteriors.argmax(axis=0)
                ], posteriors.max(axis=0)
            yield pa.StructArray.from_arrays(
                [pa.array(predictions, pa.string()), scores], ["lang_pred", "score"]
            )

    return with_struct_fields(docs, predict_language("text"))

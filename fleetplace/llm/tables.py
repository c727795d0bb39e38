"""Schemas and readers for the corpus tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetplace.sources.files import Folder
from fleetplace.sources.tables import resolve_read_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# A table below this size has only one or two row groups, which Spark cannot split across cores.
_MAX_UNSPLIT_BYTES = 2**24


@dataclass(frozen=True)
class Corpus:
    """A folder of Parquet tables with at least the columns above. A job requires only those that it reads."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """The documents. A small table is repartitioned across all cores, since each text is expensive to process."""
        df = self._read("documents")
        if (
            Folder(
                self.spark, resolve_read_path(self.spark, self.folder, "documents")
            ).size()
            < _MAX_UNSPLIT_BYTES
        ):
            return df.repartition(self.spark.sparkContext.defaultParallelism)
        return df

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of the documents: ``quality`` and ``toxic``, each 0 or 1."""
        return self._read("labels")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors for similarity search."""
        return self._read("embeddings")

    @property
    def conversations(self) -> DataFrame:
        """One row per turn of a conversation."""
        return self._read("conversations")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(resolve_read_path(self.spark, self.folder, name))

"""Base class for streaming jobs: a checkpoint, an output table and exactly-once micro-batch processing.

Measurements can arrive days late and must still be counted, so no job can set a watermark and Spark's state store
would grow without bound. Running aggregates are instead kept in the output table and updated incrementally.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class LiveTable(ABC):
    """A table in ``output_dir`` maintained by a streaming query that resumes from its checkpoint on restart.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs until it is stopped. Without one, it
    processes all available data and terminates.
    """

    name: str

    def __init__(
        self, spark: SparkSession, output_dir: str, interval: str | None = None
    ):
        self.spark = spark
        self.path = f"{output_dir}/{self.name}"
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the table. Must be idempotent, as the last batch may be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def _start(self, stream_df: DataFrame) -> StreamingQuery:
        """Start a streaming query that passes each micro-batch to ``apply_batch``."""
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        return writer.trigger(**self._trigger).foreachBatch(self.apply_batch).start()

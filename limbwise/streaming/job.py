"""Base class that handles checkpointing and triggers for all streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from limbwise.storage.workspace import resolve_output_path


class StreamJob(ABC):
    """Incrementally updates the tables under ``output``. Late rows are never dropped.

    The checkpoint is stored alongside the tables, so a job with the same ``output`` resumes where
    the previous run stopped. Replaying a micro-batch after a failure is idempotent.
    """

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        self.spark = spark
        self.output = resolve_output_path(spark, output)

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from the output tables."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self.output}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input since the last checkpoint and return the result."""
        self.start(stream).awaitTermination()
        return self.read()

"""Base class for streaming jobs, providing an output directory, checkpointing and two trigger modes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from inkledger.sources.workspace import resolve_output_dir


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints under ``<out_dir>/<name>``.

    A job recreated on the same directory resumes from its checkpoint. Spark then replays the in-progress
    micro-batch with the same rows and batch ID, so :meth:`process` must be idempotent.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None, name: str):
        self.spark = spark
        self.folder = f"{resolve_output_dir(spark, out_dir)}/{name}"

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last micro-batch."""

    def needed(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows and columns that :meth:`process` needs.

        A micro-batch's scan is planned before it reaches :meth:`process`, so predicate pushdown and column
        pruning apply only to filters and projections made here.
        """
        return stream_df

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""
        return {
            "batches": self.needed(stream_df).writeStream.foreachBatch(self.process)
        }

    def follow(self, stream_df: DataFrame, interval: str) -> list[StreamingQuery]:
        """Start processing new input every ``interval``, such as ``"5 minutes"``, until stopped."""
        return self._start(stream_df, processingTime=interval)

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, then stop and return the result."""
        queries = self._start(stream_df, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _start(
        self, stream_df: DataFrame, **trigger_options: object
    ) -> list[StreamingQuery]:
        return [
            writer.trigger(**trigger_options).start(
                checkpointLocation=f"{self.folder}/checkpoints/{name}"
            )
            for name, writer in self.writers(stream_df).items()
        ]

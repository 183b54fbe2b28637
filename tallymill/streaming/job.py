"""Base class that defines the storage location, checkpointing and execution of streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


class StreamingJob(ABC):
    """A job that stores its tables and checkpoint under ``path``. Reuse the path to resume it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    @abstractmethod
    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Must be idempotent, as batches can be replayed."""

    def start(
        self, stream_df: DataFrame, **trigger_options: str | bool
    ) -> StreamingQuery:
        """Start the query, passing any ``trigger_options`` to ``DataStreamWriter.trigger``."""
        writer = stream_df.writeStream.foreachBatch(self.take_in)
        if trigger_options:
            writer = writer.trigger(**trigger_options)
        return writer.start(checkpointLocation=f"{self.path}/checkpoint")

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

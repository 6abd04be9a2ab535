"""Base class for exactly-once streaming jobs with one directory for checkpoints and output."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """Applies each micro-batch to tables under ``folder``, resuming from any checkpoint there.

    After a failure, Spark replays the unfinished micro-batch with the same rows and batch ID.
    Every write is tagged with that ID, so writes that were already committed are skipped.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process available data and stop, or poll at ``trigger_interval``, e.g. '1 minute'."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, str(batch_id))
            )
            .outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def run(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> DataFrame:
        """Start the job, wait for it to terminate and return the stored result."""
        self.start(stream_df, trigger_interval).awaitTermination()
        return self.result()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before ``apply``; a no-op by default."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed micro-batch."""

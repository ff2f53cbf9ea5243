"""Base class for incrementally maintained tables with exactly-once micro-batch processing.

Telemetry can arrive days late and must still be counted, so there is no watermark. Since state
never expires, it is kept in stored tables, and each batch reads only the part that it affects.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyfurrow.sources import folders
from skyfurrow.sources.scratch import scratch_scope

# Reads a table's current snapshot. A plain DataFrame would keep its original file listing.
CurrentTable = Callable[[], DataFrame]


class LiveTable(ABC):
    """A table stored under ``folder`` and updated incrementally by each micro-batch."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self._checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""

    @abstractmethod
    def _update(self, batch: DataFrame, batch_id: int) -> None:
        """Update the table from a batch, using the state stored before ``batch_id``."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch idempotently: a replay completes an interrupted attempt or is a no-op."""
        with scratch_scope():
            self._update(batch, batch_id)

    def follow(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from the last checkpoint.

        ``every`` is a trigger interval such as ``"30 seconds"``. If it is None, the query
        processes the available input and stops.
        """
        spark = stream.sparkSession
        has_tables = folders.glob_paths(spark, f"{folders.escape_glob(self.folder)}/*")
        if has_tables and not folders.exists(spark, self._checkpoint):
            # Batch IDs would restart at 0, so new batches would be mistaken for completed ones.
            raise RuntimeError(f"{self.folder} holds tables but no stream checkpoint")
        writer = self._writer(stream).option("checkpointLocation", self._checkpoint)
        return with_trigger(writer, every).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all currently available input and return the updated table."""
        self.follow(stream).awaitTermination()
        return self.read()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.apply)


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Set a processing-time trigger, or an available-now trigger if ``every`` is None."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )

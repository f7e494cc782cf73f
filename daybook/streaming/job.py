"""Base class for streaming jobs.

The jobs accept arbitrarily late data, so no watermark could evict entries from Spark's state store.
They keep their state in the tables that they maintain instead, where an old month needs no
processing until a late row updates it.
"""

import json
import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from daybook.errors import LoadError
from daybook.sources.files import HadoopFileSystem
from daybook.sources.parquet_table import ParquetTable


class StreamingJob(ABC):
    """A streaming job that incrementally updates the tables in ``folder``.

    The checkpoint is stored in the same folder, so a job restarted on it resumes where it stopped.
    Spark then replays the unfinished micro-batch, so ``apply`` must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._checkpoint = f"{folder}/checkpoint"
        self._id_without_stream = str(uuid.uuid4())

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result of the batches processed so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like ``"1 hour"``, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.writeStream.option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _mark_if_new(self, batch_id: int, table: ParquetTable) -> dict[str, int] | None:
        """Return the progress marker to commit with a batch's sums, or ``None`` if already applied.

        Batch IDs are only meaningful within one checkpoint, so the marker includes the stream ID.
        Raises ``LoadError`` if the table was written by another stream or is ahead of this batch.
        """
        stream_id = self._stream_id()
        progress = table.progress()
        if progress.keys() - {stream_id}:
            raise LoadError(
                f"{table.name} was filled from another checkpoint than this one"
            )
        if batch_id < (last_batch_id := progress.get(stream_id, -1)):
            raise LoadError(
                f"{table.name} holds batch {last_batch_id}, but the checkpoint is at {batch_id}"
            )
        return {stream_id: batch_id} if batch_id > last_batch_id else None

    def _stream_id(self) -> str:
        """Return the checkpoint's query ID, or a per-instance ID if batches are applied directly."""
        fs = HadoopFileSystem(self.spark, self.folder)
        metadata_path = f"{self._checkpoint}/metadata"
        if not fs.exists(metadata_path):
            return self._id_without_stream
        return json.loads(fs.read_text(metadata_path))["id"]

"""Base classes for streaming jobs: file source, checkpointing and table maintenance.

No job uses a watermark: every row must be included, however late it is and however a backlog is
split into micro-batches. Each batch appends its changes or rewrites the affected date partitions.
Spark retries an interrupted batch, so every job's ``apply`` either is idempotent or commits the
batch ID atomically with its output.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.functions.times import HOUR
from tillwatch.sources.inputs import FORMATS, SCHEMAS
from tillwatch.sources.scratch import materialize, temporary_scratch
from tillwatch.sources.tables import StoredTable

MAX_BATCH_BYTES = 64 * 2**30

_BATCHES_PER_CLEANUP = 50
_READER_GRACE_SECONDS = 2 * HOUR


class StreamJob(ABC):
    """A job that streams files from an input directory and maintains tables under ``folder``."""

    input_table: str

    def __init__(self, spark: SparkSession, folder: str, tables: Sequence[StoredTable]):
        self.spark = spark
        self._folder = folder
        self._tables = tables

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the tables. Reapplying the latest batch must be a no-op."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all batches processed so far."""

    def start(
        self,
        inbox: str,
        every_seconds: int | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
        file_format: str = "parquet",
    ) -> StreamingQuery:
        """Stream files from ``inbox``, reading at most ``max_batch_bytes`` per micro-batch."""
        options = FORMATS[file_format] | {"maxBytesPerTrigger": max_batch_bytes}
        schema = SCHEMAS[self.input_table]
        stream = self.spark.readStream.load(inbox, file_format, schema, **options)
        return self.follow(stream, every_seconds)

    def follow(
        self, stream: DataFrame, every_seconds: int | None = None
    ) -> StreamingQuery:
        """Consume any stream with the input table's schema, resuming from the checkpoint.

        Without a trigger interval, the job processes all available data and stops.
        """
        writer = self._writer(stream).option(
            "checkpointLocation", f"{self._folder}/_position"
        )
        if every_seconds:
            writer = writer.trigger(processingTime=f"{every_seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        return writer.foreachBatch(self._on_batch).start()

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream

    def _take(self, batch: DataFrame) -> DataFrame:
        return batch

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch(self.spark):
            self.apply(self._take(batch), batch_id)
        if (batch_id + 1) % _BATCHES_PER_CLEANUP == 0:
            for table in self._tables:
                table.compact()
                table.discard_own_superseded(_READER_GRACE_SECONDS)


class StatefulJob(StreamJob):
    """A job that keeps an aggregation in Spark's state store. Each batch holds the updated rows."""

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Return the running aggregation over the entire input stream."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return self.aggregate(stream).writeStream.outputMode("update")

    def _take(self, batch: DataFrame) -> DataFrame:
        # State is committed only if the batch is fully consumed. Adaptive query execution is
        # disabled in the stream's session, so downstream work uses the job's session.
        return materialize(batch, self.spark)


def is_batch_applied(table: StoredTable, batch_id: int) -> bool:
    """Return whether the table's commit metadata records ``batch_id`` or a later batch."""
    return table.mark("batch", -1) >= batch_id

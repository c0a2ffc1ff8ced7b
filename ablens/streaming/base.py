"""Base classes for streaming jobs: a file source, checkpointing and an idempotent sink."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ablens.session import defaults

# Limit micro-batch input per core so that a failure while processing a backlog costs only minutes of work.
_BATCH_BYTES_PER_CORE = 1 << 30

# For state that grows with the data: store it on executor disks and use changelog checkpointing.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory or glob that is monitored for new files."""

    spark: SparkSession
    path: str
    schema: StructType | str
    format: str = "parquet"
    files_per_batch: int | None = None

    def stream(self) -> DataFrame:
        """Read the files as a streaming DataFrame."""
        if self.files_per_batch:
            rate_limit = {"maxFilesPerTrigger": self.files_per_batch}
        else:
            rate_limit = {
                "maxBytesPerTrigger": _BATCH_BYTES_PER_CORE
                * self.spark.sparkContext.defaultParallelism
            }
        return self.spark.readStream.load(
            self.path, self.format, self.schema, **rate_limit
        )

    def landed(self) -> DataFrame:
        """Read the currently available files as a batch DataFrame."""
        return self.spark.read.load(self.path, self.format, self.schema)


class StreamJob(ABC):
    """Streams a file source into a directory. Restarting with the same directory resumes from the checkpoint."""

    # Default Spark configuration for the query. Values already set on the session take precedence.
    settings: Mapping[str, str] = {}

    def __init__(self, source: FileStreamSource, folder: str):
        self.feed = source
        self.folder = folder
        self.spark = source.spark

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``5 minutes``. If omitted, process available data and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.writer()
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        # A streaming query copies the session configuration when it starts.
        with defaults(self.spark, self.settings):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data and return the stored result."""
        self.start().awaitTermination()
        return self.read()

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the stream writer and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output committed so far."""


class UpdateModeJob(StreamJob):
    """A streaming aggregation that writes the updated rows of each micro-batch."""

    def writer(self) -> DataStreamWriter:
        return (
            self.aggregate().writeStream.outputMode("update").foreachBatch(self._handle)
        )

    @abstractmethod
    def aggregate(self) -> DataFrame:
        """Build the streaming aggregation."""

    @abstractmethod
    def is_stored(self, batch_id: int) -> bool:
        """Return whether a previous run already committed the batch."""

    @abstractmethod
    def store(self, updates: DataFrame, batch_id: int) -> None:
        """Write the updated rows. Implementations must evaluate ``updates`` exactly once."""

    def _handle(self, updates: DataFrame, batch_id: int) -> None:
        if self.is_stored(batch_id):
            # Spark commits state as the rows are consumed, so a replayed batch must still be evaluated.
            updates.write.save(format="noop", mode="append")
        else:
            self.store(updates, batch_id)


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add ``batch_time``. In a stream, ``current_timestamp`` is constant per micro-batch and stable on replay."""
    return stream.withColumn("batch_time", current_timestamp())


def is_new_key() -> Column:
    """Return an aggregate that is true for keys seen only in the current batch. Requires ``with_batch_time``.

    Deduplicates like ``dropDuplicates``, but partial aggregation combines duplicates before the shuffle.
    """
    return F.min("batch_time") == F.max("batch_time")

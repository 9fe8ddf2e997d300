"""Shared streaming utilities: the file source, deduplication and exactly-once table writes.

No job sets a watermark. Rows can arrive months late and must still be counted, so state is retained
indefinitely in RocksDB or Parquet, where it is not limited by executor memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staymetrics.schemas import Table
from staymetrics.session import temporary_settings
from staymetrics.sources.files import FileSystem
from staymetrics.sources.versioned import VersionedTable

_STREAMING = "spark.sql.streaming"
_CLASSES = "org.apache.spark.sql.execution.streaming"
_STATE_PROVIDER = f"{_STREAMING}.stateStore.providerClass"

# Applied unless the session configures its own state store provider.
STATE_SETTINGS = {
    _STATE_PROVIDER: f"{_CLASSES}.state.RocksDBStateStoreProvider",
    f"{_STREAMING}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STREAMING}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STREAMING}.join.stateFormatVersion": "3",
}

# An availableNow run gains nothing from keeping state stores open. Unloading on commit limits an
# executor to one store per core, and without a changelog the next run has nothing to replay.
CATCH_UP_SETTINGS = {
    f"{_STREAMING}.stateStore.unloadOnCommit": "true",
    f"{_STREAMING}.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
}

# On a mounted file system, the default checkpoint manager spawns shell processes for every rename.
MOUNTED_FOLDER_SETTINGS = {
    f"{_STREAMING}.checkpointFileManagerClass": (
        f"{_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

MAX_BYTES_PER_BATCH = 64 * 2**30

# Start streams one at a time, because each temporarily changes the session config on startup.
_START_LOCK = Lock()


def read_file_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from anywhere under the folder, using the table's source schema."""
    FileSystem(spark, folder).make_folder(folder)
    return (
        spark.readStream.schema(table.delivered_schema)
        .options(
            recursiveFileLookup=True,
            maxBytesPerTrigger=max_bytes_per_batch,
            maxFileAge="36500d",
        )
        .parquet(folder)
    )


def aggregate_stream(
    df: DataFrame, group_keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream, adding an ``is_new`` flag for groups first seen in this batch.

    The current timestamp is fixed per batch and checkpointed with its offsets, so a retried batch
    tags its rows with the same value.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    timestamped_df = df.withColumn("_batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*group_keys).agg(*aggregates, is_new.alias("is_new"))


def deduplicate_for_update(df: DataFrame) -> DataFrame:
    """Deduplicate a stream in update output mode, emitting each row in the batch it first appears.

    Unlike streaming ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a
    heavily duplicated row does not cause task skew.
    """
    return aggregate_stream(df, df.columns).filter("is_new").drop("is_new")


def deduplicate_for_append(df: DataFrame) -> DataFrame:
    """Deduplicate a stream that feeds an aggregation or a stream-stream join.

    Neither may follow the aggregation used by :func:`deduplicate_for_update`, so duplicates are
    dropped within each Arrow batch before the shuffle instead.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


def store_batch(table: VersionedTable, batch_df: DataFrame, batch_id: int) -> None:
    """Write a batch idempotently, skipping the write if an interrupted run already committed it."""
    label = f"batch_{batch_id}"
    if table.latest().label == label:
        # Streaming state only advances when the batch is computed, so force it with a no-op write.
        batch_df.write.format("noop").mode("append").save()
    else:
        table.add(batch_df, label)
    table.compact()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains a table in ``folder`` and resumes from its checkpoint there."""

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    @classmethod
    def per_batch(
        cls,
        updates: DataFrame,
        folder: str,
        write_batch: Callable[[DataFrame, int], None],
        read: Callable[[], DataFrame],
    ) -> StreamJob:
        """Create a job that passes each batch's updated rows and batch ID to ``write_batch``."""
        writer = updates.writeStream.outputMode("update").foreachBatch(write_batch)
        return cls(updates.sparkSession, folder, writer, read)

    def start(
        self, state_partitions: int | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start the stream with a trigger, such as ``processingTime="1 minute"``.

        The number of state partitions is fixed on the first start and defaults to the session's
        number of shuffle partitions.
        """
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        settings = self._settings(state_partitions, bool(trigger.get("availableNow")))
        # A stream copies the session config on startup, so the overrides are only needed until then.
        with _START_LOCK, temporary_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(state_partitions, availableNow=True).awaitTermination()

    def _settings(
        self, state_partitions: int | None, available_now: bool
    ) -> dict[str, str]:
        settings = {}
        if not self.spark.conf.get(_STATE_PROVIDER, None):
            settings = STATE_SETTINGS | (CATCH_UP_SETTINGS if available_now else {})
        if (
            FileSystem(self.spark, self.folder)
            .qualified(self.folder)
            .startswith("file:")
        ):
            settings |= MOUNTED_FOLDER_SETTINGS
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        return settings

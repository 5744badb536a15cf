"""Shared sources, sinks and lifecycle management for the streaming jobs.

No job uses a watermark, because late comments must never be dropped. State therefore grows with
the number of distinct keys, so it is stored in RocksDB on executor disks rather than on the heap.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from threadlens import schema
from threadlens.sources.tables import VersionedTable
from threadlens.support import files

# Input bytes per core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that limits micro-batches by ``files_per_batch``, or else by bytes."""
    # By default Spark skips newly arrived files whose modification time is over a week old.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    max_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", max_bytes)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    column_types: schema.ColumnTypes,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet file, or the files that land in a directory, as a streaming DataFrame."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so turn the file name into a glob.
        folder, separator, name = path.rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schema.to_ddl(column_types))
        .parquet(path)
    )


@dataclass(frozen=True)
class StreamJob:
    """A set of unstarted streaming queries and a function that reads their output.

    A job restarted on the same directory resumes from its checkpoint. ``feeders`` are upstream
    queries that produce the input for ``writers``.
    """

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    result: Callable[[], DataFrame]
    feeders: Sequence[DataStreamWriter] = ()

    def start(
        self, state_partitions: int | None = None, **trigger
    ) -> list[StreamingQuery]:
        """Start the queries in the background, passing ``trigger`` to ``DataStreamWriter.trigger``.

        The first run fixes ``state_partitions`` for the lifetime of the checkpoint, so size it for
        the expected state growth. It defaults to ``spark.sql.shuffle.partitions``.
        """
        return self._start([*self.feeders, *self.writers], state_partitions, trigger)

    def catch_up(self, state_partitions: int | None = None) -> DataFrame:
        """Process all available data, stop the queries, and return the stored result."""
        for writers in (self.feeders, self.writers):
            queries = self._start(writers, state_partitions, {"availableNow": True})
            try:
                for query in queries:
                    query.awaitTermination()
            finally:
                for query in queries:
                    query.stop()
        return self.result()

    def alongside(self, other: "StreamJob") -> "StreamJob":
        """Return a copy that also runs the writers of ``other`` but keeps this job's result."""
        return replace(self, writers=[*self.writers, *other.writers])

    def read_as(self, transform: Callable[[DataFrame], DataFrame]) -> "StreamJob":
        """Return a copy that applies ``transform`` whenever its result is read."""
        return replace(self, result=lambda: transform(self.result()))

    def fed_by(
        self, df: DataFrame, folder: str, write_batch: Callable[[DataFrame], None]
    ) -> "StreamJob":
        """Return a copy with an upstream query that calls ``write_batch`` on each batch of ``df``.

        Delivery is at-least-once.
        """
        upstream_writer = _create_checkpointed_writer(df, folder).foreachBatch(
            lambda batch_df, _: write_batch(batch_df)
        )
        return replace(self, feeders=[*self.feeders, upstream_writer])

    def _start(
        self,
        writers: Sequence[DataStreamWriter],
        state_partitions: int | None,
        trigger: dict,
    ) -> list[StreamingQuery]:
        writers = [
            writer.trigger(**trigger) if trigger else writer for writer in writers
        ]
        with _stream_settings(self.spark, state_partitions):
            return [writer.start() for writer in writers]


def append_to(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append ``df`` to the Parquet table in ``folder/table`` with exactly-once semantics."""
    spark, path = df.sparkSession, f"{folder}/table"
    writer = (
        _create_checkpointed_writer(df, folder).format("parquet").option("path", path)
    )
    reader = spark.read.schema(df.schema)
    return StreamJob(
        spark, [writer.partitionBy(*partition_by)], lambda: reader.parquet(path)
    )


def merge_into(
    df: DataFrame,
    folder: str,
    key: Sequence[str] = (),
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamJob:
    """Merge each batch's new and updated rows into a :class:`VersionedTable` at ``folder/table``."""
    table = VersionedTable(df.sparkSession, f"{folder}/table", key)
    writer = _create_checkpointed_writer(df, folder).outputMode("update")
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: table.merge(transform(batch_df), batch_id)
    )
    return StreamJob(df.sparkSession, [writer], table.read)


def merge_counts_into(
    df: DataFrame, folder: str, key: Sequence[str], total: str
) -> StreamJob:
    """Maintain row counts per ``key`` in a :class:`VersionedTable` at ``folder/table``.

    Use this for streams that Spark cannot aggregate in update mode, such as stream-stream joins.
    Each batch appends partial counts in column ``total``; they are summed on read and compaction.
    """

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*key).agg(F.sum(total).alias(total))

    table = VersionedTable(df.sparkSession, f"{folder}/table", combine=sum_counts)
    writer = _create_checkpointed_writer(df.withColumn(total, lit(1)), folder)
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: table.merge(sum_counts(batch_df), batch_id)
    )
    return StreamJob(df.sparkSession, [writer], table.read)


def _create_checkpointed_writer(df: DataFrame, folder: str) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")


@contextmanager
def _stream_settings(
    spark: SparkSession, state_partitions: int | None
) -> Iterator[None]:
    """Temporarily apply defaults for unset configs; each query copies the config when it starts."""
    listing_parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    defaults = {
        **_STATE_SETTINGS,
        listing_parallelism_key: spark.sparkContext.defaultParallelism,
    }
    with _query_start_lock:
        overrides = {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }
        if state_partitions:
            overrides["spark.sql.shuffle.partitions"] = state_partitions
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                spark.conf.unset(name) if value is None else spark.conf.set(name, value)

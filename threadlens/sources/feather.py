"""Feather (Arrow IPC) files as a Spark data source.

After :func:`register_feather`, ``spark.read.format("feather")`` accepts files or directories, and
``df.write.format("feather").mode("append")`` accepts a directory. Paths must be absolute. The
reader supports two options:

- ``columns``: comma-separated column names. No other column is read or decompressed.
- ``bytesPerTask``: files larger than this are split across several tasks by record batch.

Tasks write to a hidden staging directory. Files are committed only after the whole job succeeds,
one per partition regardless of task retries, and a failed job leaves no output behind.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from threadlens.errors import SchemaError
from threadlens.sources.tables import FileFormat
from threadlens.support import files
from threadlens.support.workers import ship_package

FORMAT_NAME = "feather"
BYTES_PER_TASK = 64 * 2**20


def register_feather(spark: SparkSession) -> None:
    """Register ``format("feather")`` with this session for use on the calling thread."""
    ship_package(spark)
    # Spark resolves Python data sources through the active session, which is unset on new threads.
    spark._jvm.org.apache.spark.sql.classic.SparkSession.setActiveSession(
        spark._jsparkSession
    )
    spark.dataSource.register(FeatherSource)


def write_feather(rows: DataFrame, folder: str) -> None:
    """Append one compressed Feather file per partition to ``folder``."""
    register_feather(rows.sparkSession)
    rows.write.save(
        files.qualify_path(rows.sparkSession, folder), FORMAT_NAME, "append"
    )


def read_feather(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | None = None,
    bytes_per_task: int = BYTES_PER_TASK,
) -> DataFrame:
    """Read Feather files or directories; ``paths`` may be relative and may contain glob patterns.

    Every file must match the columns and types of ``schema`` exactly, or the job fails. By default
    the schema is inferred from the first file.
    """
    register_feather(spark)
    matches = (
        files.glob(spark, path) or [files.qualify_path(spark, path)] for path in paths
    )
    read_schema = None if schema is None else schema.toNullable()
    return spark.read.load(
        list(chain(*matches)), FORMAT_NAME, read_schema, bytesPerTask=bytes_per_task
    )


FEATHER = FileFormat(write_feather, read_feather)


class FeatherSource(DataSource):
    """Data source for Feather files. See the module docstring for supported options."""

    @classmethod
    def name(cls) -> str:
        """Return the short name to pass to ``format``."""
        return FORMAT_NAME

    def schema(self) -> StructType:
        """Infer the schema of the selected columns from the first file."""
        for split in self.shares():
            with split.storage.open_input_file(split.path) as stream:
                return _to_spark_schema(
                    pa.ipc.open_file(stream).schema, self._columns(), split.path
                )
        raise FileNotFoundError(f"no Feather file in {self._paths()}")

    def reader(self, schema: StructType) -> DataSourceReader:
        """Create a reader for the files that currently exist."""
        return _FeatherReader(schema, self._columns(), self)

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        """Create a writer for one job.

        Existing data is never deleted, so overwrite mode requires an empty directory.
        """
        filesystem, folder = files.resolve_arrow_path(self.options["path"])
        filesystem.create_dir(folder)
        if overwrite and _list_visible_files(filesystem, folder):
            raise FileExistsError(
                f"{folder} holds files; use Table.replace to replace a table"
            )
        writer = _FeatherWriter(
            filesystem, folder, uuid.uuid4().hex, to_arrow_schema(schema)
        )
        filesystem.create_dir(writer.drafts)
        return writer

    def _paths(self) -> list[str]:
        return json.loads(self.options.get("paths", "null")) or [self.options["path"]]

    def _columns(self) -> list[str] | None:
        return self.options["columns"].split(",") if "columns" in self.options else None

    def shares(self) -> Iterator["_Share"]:
        """Yield one input split per read task."""
        bytes_per_task = int(self.options.get("bytesPerTask", BYTES_PER_TASK))
        for filesystem, path in map(files.resolve_arrow_path, self._paths()):
            for file in _list_visible_files(filesystem, path):
                n_splits = max(math.ceil(file.size / bytes_per_task), 1)
                yield from (
                    _Share(filesystem, file.path, i, n_splits) for i in range(n_splits)
                )


@dataclass
class _Share(InputPartition):
    """One of ``n_shares`` even splits of a file's record batches, planned without opening it."""

    storage: fs.FileSystem
    path: str
    number: int
    n_shares: int

    def batches(self, n_batches: int) -> range:
        return range(
            *(n_batches * i // self.n_shares for i in (self.number, self.number + 1))
        )


@dataclass(frozen=True)
class _FeatherReader(DataSourceReader):
    layout: StructType
    columns: list[str] | None
    source: FeatherSource

    def partitions(self) -> list[_Share]:
        return list(self.source.shares())

    def read(self, partition: _Share | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        with partition.storage.open_input_file(partition.path) as stream:
            file_schema = pa.ipc.open_file(stream).schema
            actual = _to_spark_schema(
                file_schema, self.columns, partition.path
            ).simpleString()
            if actual != (expected := self.layout.simpleString()):
                raise SchemaError(f"{partition.path} holds {actual}, not {expected}")
            field_indices = [
                file_schema.get_field_index(name) for name in self.layout.names
            ]
            reader = pa.ipc.open_file(
                stream, options=pa.ipc.IpcReadOptions(included_fields=field_indices)
            )
            for batch_index in partition.batches(reader.num_record_batches):
                batch = reader.get_batch(batch_index).select(self.layout.names)
                yield batch.cast(to_arrow_schema(self.layout))


@dataclass
class _FeatherCommitMessage(WriterCommitMessage):
    """The staged file, if any, that a successful task attempt wrote for its partition."""

    partition: int
    path: str | None


@dataclass(frozen=True)
class _FeatherWriter(DataSourceArrowWriter):
    storage: fs.FileSystem
    folder: str
    job: str
    layout: pa.Schema

    @property
    def drafts(self) -> str:
        return f"{self.folder}/_drafts-{self.job}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _FeatherCommitMessage:
        context = TaskContext.get()
        first_batch = next(iterator, None)
        # Always write a file for the first partition so that an empty table keeps its schema.
        if first_batch is None and context.partitionId() > 0:
            return _FeatherCommitMessage(context.partitionId(), None)
        path = f"{self.drafts}/{context.taskAttemptId()}"
        options = pa.ipc.IpcWriteOptions(compression="lz4")
        with self.storage.open_output_stream(path, compression=None) as stream:
            with pa.ipc.new_file(stream, self.layout, options=options) as writer:
                for batch in chain(
                    [] if first_batch is None else [first_batch], iterator
                ):
                    writer.write(batch.cast(self.layout))
        return _FeatherCommitMessage(context.partitionId(), path)

    def commit(self, messages: list[_FeatherCommitMessage]) -> None:
        for message in messages:
            if message.path:
                self.storage.move(message.path, self._place_of(message))
        self.storage.delete_dir(self.drafts)

    def abort(self, messages: list[_FeatherCommitMessage | None]) -> None:
        # Spark also calls abort after a partial commit, so remove any files already moved.
        final_paths = [self._place_of(message) for message in messages if message]
        for file in self.storage.get_file_info(final_paths):
            if file.is_file:
                self.storage.delete_file(file.path)
        self.storage.delete_dir(self.drafts)

    def _place_of(self, message: _FeatherCommitMessage) -> str:
        return f"{self.folder}/part-{message.partition:06d}-{self.job}.feather"


def _list_visible_files(filesystem: fs.FileSystem, path: str) -> list[fs.FileInfo]:
    if (file_info := filesystem.get_file_info(path)).is_file:
        return [file_info]
    entries = filesystem.get_file_info(fs.FileSelector(path))
    visible_files = (
        file for file in entries if file.is_file and file.base_name[0] not in "._"
    )
    return sorted(visible_files, key=lambda file: file.path)


def _to_spark_schema(
    file_schema: pa.Schema, columns: list[str] | None, path: str
) -> StructType:
    if missing := [name for name in columns or () if name not in file_schema.names]:
        raise SchemaError(f"{path} lacks the columns {missing}")
    projected_schema = pa.schema(map(file_schema.field, columns or file_schema.names))
    return from_arrow_schema(projected_schema, prefer_timestamp_ntz=True).toNullable()

"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates its lineage, so losing an executor only reruns its active tasks. It also
gives the planner accurate size statistics for choosing between a broadcast and a shuffle join.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from threadlens.support import files
from threadlens.support.buckets import PARQUET_CODEC, read_bucketed, write_bucketed

_run_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope: ContextVar[list["LoopTable"] | None] = ContextVar("scratch_scope", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is deleted when the application exits."""
    return f"{_get_run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str, bucket_by: str | None = None) -> DataFrame:
    """Write ``rows`` to scratch storage and read it back. Joins on ``bucket_by`` won't shuffle it."""
    return LoopTable(label).advance(rows, bucket_by)


class LoopTable:
    """Checkpointed state of an iterative job. Only the latest version is kept in storage."""

    def __init__(self, label: str):
        self._label = label
        self._path: str | None = None
        if (tables := _scope.get()) is not None:
            tables.append(self)

    def advance(self, rows: DataFrame, bucket_by: str | None = None) -> DataFrame:
        """Write and return the next version, invalidating DataFrames returned by earlier calls."""
        spark = rows.sparkSession
        path = new_scratch_path(spark, self._label)
        if bucket_by:
            write_bucketed(rows, path, bucket_by)
        else:
            rows.write.parquet(path, compression=PARQUET_CODEC)
        self.discard(spark)
        self._path = path
        if bucket_by:
            return read_bucketed(spark, path)
        return spark.read.schema(rows.schema).parquet(path)

    def discard(self, spark: SparkSession) -> None:
        """Delete the latest version from storage."""
        if self._path:
            fs, hadoop_path = files.resolve_hadoop_path(spark, self._path)
            fs.delete(hadoop_path, True)
        self._path = None


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in the block on exit. Write results elsewhere."""
    tables: list[LoopTable] = []
    token = _scope.set(tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for table in tables:
            table.discard(spark)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory, if unset, so iterative Spark ML jobs can truncate lineage."""
    with _lock:
        root = _get_checkpoint_root(spark)
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)


def _get_run_folder(spark: SparkSession) -> str:
    with _lock:
        root = _get_checkpoint_root(spark)
        run_key = (spark.sparkContext.applicationId, root)
        if run_key not in _run_folders:
            folder = files.make_folder(spark, f"{root}/threadlens-{uuid.uuid4().hex}")
            fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
            fs.deleteOnExit(hadoop_path)
            _run_folders[run_key] = folder
        return _run_folders[run_key]


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="threadlens-"))
    return sc.getCheckpointDir()

"""Versioned tables that support overwrites, appends and upserts."""

import json
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from threadlens.sources.versions import Part, VersionLog
from threadlens.support.buckets import PARQUET_CODEC, read_bucketed, write_bucketed

# Compact a part with all newer parts once their total size reaches this multiple of its own. This
# keeps write amplification logarithmic, and small changes never rewrite a large table.
COMPACTION_RATIO = 3


class FileFormat(NamedTuple):
    """Functions that write a DataFrame to a new directory and read such directories back."""

    write: Callable[[DataFrame, str], None]
    read: Callable[[SparkSession, Sequence[str], StructType], DataFrame]


PARQUET = FileFormat(
    write=lambda df, folder: df.write.parquet(folder),
    read=lambda spark, folders, schema: spark.read.schema(schema).parquet(*folders),
)


def partitioned_parquet(column: str) -> FileFormat:
    """Return a Parquet format partitioned by ``column``, for overwrite-only tables."""
    options = {"partitionBy": column, "compression": PARQUET_CODEC}
    return FileFormat(
        lambda df, folder: df.write.parquet(folder, **options), PARQUET.read
    )


def bucketed_parquet(key: str) -> FileFormat:
    """Return a Parquet format bucketed by ``key``, for tables that are overwritten or upserted.

    Joins on ``key`` need no shuffle, provided upserts use the same number of shuffle partitions.
    """
    return FileFormat(
        write=lambda df, folder: write_bucketed(df, folder, key),
        read=lambda spark, folders, _: read_bucketed(spark, *folders),
    )


class VersionedTable:
    """A merge-on-read table stored in a versioned directory.

    A merge writes only the changed rows. With a ``key``, they replace existing rows with the same
    key. Without one, they are appended, and ``combine`` can aggregate existing and new rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.versions = VersionLog(spark, path)
        self._key = list(key)
        self._format = file_format
        self._combine = combine

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.versions.current() is not None

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        version = self.versions.latest()
        return self._read(version.parts, version.note)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the new version, read back from storage."""
        with self.versions.publish(df.schema.json()) as folder:
            self._format.write(df, folder)
        return self.read()

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Upsert ``changes``, which must be unique by key, or append them if there is no key.

        Streaming callers pass ``batch_id`` so that replaying a batch after a restart is idempotent.
        """
        current = self.versions.current()
        if (
            current
            and None not in (batch_id, current.batch_id)
            and batch_id <= current.batch_id
        ):
            if batch_id < current.batch_id:
                raise ValueError(
                    f"{self.versions.path} is ahead of this stream's checkpoint"
                )
            # Force evaluation, because streaming state is committed only if the batch is computed.
            changes.write.format("noop").mode("append").save()
            return
        parts, schema_json = (
            (current.parts, current.note) if current else ([], changes.schema.json())
        )
        compaction_start = _find_compaction_start(parts)
        if parts_to_compact := parts[compaction_start:]:
            changes = self._overlay(self._read(parts_to_compact, schema_json), changes)
        with self.versions.publish(
            schema_json, parts[:compaction_start], batch_id
        ) as folder:
            self._format.write(changes, folder)

    def _read(self, parts: Sequence[Part], schema_json: str) -> DataFrame:
        base_folder, *delta_folders = (part.folder for part in parts)
        schema = StructType.fromJson(json.loads(schema_json))
        base_df = self._format.read(self.spark, [base_folder], schema)
        if not delta_folders:
            return base_df
        if not self._key or len(delta_folders) == 1:
            return self._overlay(
                base_df, self._format.read(self.spark, delta_folders, schema)
            )
        delta_dfs = (
            self._format.read(self.spark, [folder], schema).withColumn(
                "_part", lit(index)
            )
            for index, folder in enumerate(delta_folders)
        )
        latest_first_window = Window.partitionBy(*self._key).orderBy(desc("_part"))
        changes = (
            reduce(DataFrame.unionByName, delta_dfs)
            .withColumn("_age", row_number().over(latest_first_window))
            .filter(col("_age") == 1)
            .drop("_part", "_age")
        )
        return self._overlay(base_df, changes)

    def _overlay(self, base_df: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged_df = (
            base_df.join(changes, self._key, "left_anti") if self._key else base_df
        )
        return self._combine(unchanged_df.unionByName(changes)).select(*base_df.columns)


def _find_compaction_start(parts: Sequence[Part]) -> int:
    """Return the index of the oldest part due for compaction, or ``len(parts)`` if none is."""
    newer_bytes = sum(part.n_bytes for part in parts)
    for index, part in enumerate(parts):
        newer_bytes -= part.n_bytes
        if newer_bytes >= COMPACTION_RATIO * part.n_bytes:
            return index
    return len(parts)

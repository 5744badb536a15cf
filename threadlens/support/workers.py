"""Helpers for running NumPy on Arrow batches inside Spark tasks."""

import io
import itertools
import threading
import zipfile
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from threadlens.errors import VectorLengthError
from threadlens.support import files
from threadlens.support.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    sc = spark.sparkContext
    with _lock:
        # A package imported from an archive was already distributed with --py-files.
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        path = f"{new_scratch_path(spark, 'package')}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the input rows in batches of ``batch_size``. Only the last batch may be smaller."""
    buffered, n_buffered = [], 0
    for batch in batches:
        while n_buffered + batch.num_rows >= batch_size:
            n_needed = batch_size - n_buffered
            yield pa.concat_batches([*buffered, batch.slice(0, n_needed)])
            buffered = []
            n_buffered = 0
            batch = batch.slice(n_needed)
        buffered.append(batch)
        n_buffered += batch.num_rows
    if n_buffered:
        yield pa.concat_batches(buffered)


def iter_consecutive_groups(
    batches: Iterable[pa.RecordBatch], key_cols: list[str]
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by non-null ``key_cols``, yielding (key, batch iterator) pairs."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            key_changes = [
                np.array(pc.not_equal(batch[c][1:], batch[c][:-1])) for c in key_cols
            ]
            boundaries = np.flatnonzero(np.any(key_changes, axis=0)) + 1
            for start, stop in itertools.pairwise([0, *boundaries, len(batch)]):
                yield batch[start:stop]

    return itertools.groupby(
        iter_slices(), lambda batch: tuple(batch[c][0].as_py() for c in key_cols)
    )


def to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert ``vectors`` to a NumPy matrix with one row per non-null vector."""
    vectors = vectors.drop_null()
    if (vectors.value_lengths().to_numpy() != width).any():
        raise VectorLengthError(f"expected vectors of length {width}")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow list array with one vector per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )

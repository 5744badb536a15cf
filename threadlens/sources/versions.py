"""Versioned output directories that a rerun can overwrite without deleting data.

Each write goes to a new subdirectory and is committed by a numbered entry in ``_log``. Readers
therefore see the latest committed version, even if a job failed mid-write. Each entry references
all the directories in its version, so reads never have to list the history. Concurrent writes to
the same path are not supported.
"""

import bisect
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from threadlens.support import files


class Part(NamedTuple):
    """The output directory of a single write and its size in bytes."""

    folder: str
    n_bytes: int


@dataclass(frozen=True)
class Version:
    """A committed snapshot: its active ``parts``, oldest first, and its commit metadata."""

    parts: Sequence[Part]
    note: str
    batch_id: int | None

    @property
    def folder(self) -> str:
        """The directory written by this version's commit."""
        return self.parts[-1].folder


@dataclass(frozen=True)
class VersionLog:
    """The commit log of one output path."""

    spark: SparkSession
    path: str

    @contextmanager
    def publish(
        self,
        note: str = "",
        retained_parts: Sequence[Part] = (),
        batch_id: int | None = None,
    ) -> Iterator[str]:
        """Yield a new directory path to write to, and commit it if the block succeeds.

        The new version consists of ``retained_parts`` plus that directory.
        """
        version_number = self._count()
        folder = f"{self.path}/v{version_number:010d}-{uuid.uuid4().hex[:8]}"
        yield folder
        parts = [
            *retained_parts,
            Part(folder, files.get_folder_size(self.spark, folder)),
        ]
        part_sizes = {_basename(part.folder): part.n_bytes for part in parts}
        entry = json.dumps({"parts": part_sizes, "note": note, "batch_id": batch_id})
        files.write_bytes(self.spark, self._entry(version_number), entry.encode())

    def publish_note(self, note: str) -> None:
        """Commit a metadata-only version that contains ``note``."""
        with self.publish(note) as folder:
            files.make_folder(self.spark, folder)

    def current(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        if not (count := self._count()):
            return None
        entry = json.loads(files.read_bytes(self.spark, self._entry(count - 1)))
        parts = [
            Part(f"{self.path}/{name}", size) for name, size in entry["parts"].items()
        ]
        return Version(parts, entry["note"], entry["batch_id"])

    def latest(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError`` if there is none."""
        if version := self.current():
            return version
        raise FileNotFoundError(f"nothing complete has been written to {self.path}")

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer need, for a retention job to delete."""
        if not (version := self.current()):
            return []
        active_names = [_basename(part.folder) for part in version.parts]
        folders = files.glob(self.spark, f"{files.escape_glob(self.path)}/v*-*")
        return [
            f
            for f in folders
            if _basename(f) < active_names[-1] and _basename(f) not in active_names
        ]

    def _entry(self, version_number: int) -> str:
        return f"{self.path}/_log/{version_number:010d}.json"

    def _count(self) -> int:
        """Count the log entries by exponential search, relying on their contiguous numbering."""

        def is_missing(version_number: int) -> bool:
            return not files.is_file(self.spark, self._entry(version_number))

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect.bisect_left(
            range(upper_bound - 1), True, upper_bound // 2, key=is_missing
        )


def _basename(folder: str) -> str:
    return folder.rpartition("/")[2]

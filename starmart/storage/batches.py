"""Atomic appends to a folder of Parquet files.

A batch is written under a hidden name, which Spark's readers skip, and then renamed to
``batch-<number>-<name>``. The rename both makes the rows visible and marks the batch as committed, so a job that
uses deterministic batch names can be restarted at any point without losing or duplicating rows.

Like Spark's default output committer, this requires a file system that renames folders atomically, and it
assumes one writer per folder at a time.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter

from starmart.operators.concurrency import Job, run_concurrently
from starmart.operators.frames import literal_frame
from starmart.storage.paths import ManagedFolder, SharedPath, escape_glob

_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
_BATCH_FOLDER_PATTERN = re.compile(r"batch-(\d+)-(.+)")
_METADATA_FILE = "_note.json"
_BATCH_NUMBER_DIGITS = 9


def batch_name(name: str | None = None) -> str:
    """Validate that ``name`` is safe in a folder name and return it, or generate a unique name if it is None."""
    if name is None:
        return uuid4().hex
    if not _BATCH_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"a batch name may hold only letters, digits, '_', '.' and '-': {name!r}"
        )
    return name


@dataclass(frozen=True)
class Batch:
    """A committed write. Batch numbers increase in commit order."""

    number: int
    name: str
    path: SharedPath

    def note(self) -> dict[str, Any]:
        """Return the metadata committed with this batch."""
        metadata_file = self.path / _METADATA_FILE
        return (
            json.loads(metadata_file.read_text() or "{}")
            if metadata_file.exists()
            else {}
        )


class BatchFolder:
    """The committed batches of one table.

    ``archive_root`` stores the names and metadata of batches whose rows have been rewritten into
    another batch, so that they still count as committed.
    """

    def __init__(self, root: SharedPath, archive_root: SharedPath | None = None):
        self.root = root
        self._rewritten = archive_root
        self._written_here: dict[int, ManagedFolder] = {}

    def batches(self) -> list[Batch]:
        """List all committed batches, oldest first."""
        matches = filter(None, map(_BATCH_FOLDER_PATTERN.fullmatch, self.root.names()))
        return [
            Batch(int(match[1]), match[2], self.root / match[0]) for match in matches
        ]

    def find(self, name: str) -> Batch | None:
        """Return the committed batch with this name, or None. A rewritten batch has number 0 and no rows."""
        pattern = f"{escape_glob(self.root)}/batch-{'?' * _BATCH_NUMBER_DIGITS}-{escape_glob(name)}"
        for location in SharedPath(self.root.spark, pattern).matches():
            match = _BATCH_FOLDER_PATTERN.fullmatch(location.rpartition("/")[2])
            return Batch(int(match[1]), name, self.root / match[0])
        if self._rewritten and (self._rewritten / name).exists():
            return Batch(0, name, self._rewritten / name)
        return None

    def remember_names(self) -> None:
        """Archive the names and metadata of all batches before their rows are rewritten."""
        for batch in self.batches():
            archive_path = self._rewritten / batch.name
            if not archive_path.exists():
                (archive_path / _METADATA_FILE).write_new_text(json.dumps(batch.note()))

    def next_number(self) -> int:
        return max((batch.number for batch in self.batches()), default=0) + 1

    def read(self, schema: str, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read a snapshot of the given batches, by default all committed so far. Later commits are not visible."""
        batches = self.batches() if batches is None else batches
        if not batches:
            return literal_frame(self.root.spark, [], schema)
        return self.root.spark.read.schema(schema).parquet(
            *(str(batch.path) for batch in batches)
        )

    def commit(
        self,
        name: str,
        writer: DataFrameWriter,
        note: Mapping[str, Any] | None = None,
        concurrent_jobs: Sequence[Job] = (),
    ) -> Batch:
        """Write to a hidden folder with ``writer``, then publish it as the next batch.

        ``concurrent_jobs`` run in parallel with the write, and the batch is published only after they all succeed.
        """
        pending_folder = self.root.own_folder("_pending")
        writer = writer.option("compression", "zstd")
        try:
            run_concurrently(
                self.root.spark,
                [lambda: writer.parquet(str(pending_folder)), *concurrent_jobs],
            )
            if note:
                (pending_folder / _METADATA_FILE).write_new_text(json.dumps(note))
            return self.publish(pending_folder, name)
        except Exception:
            pending_folder.remove()
            raise

    def publish(self, pending_folder: SharedPath, name: str) -> Batch:
        """Complete a commit by renaming a fully written hidden folder to its batch name."""
        number = self.next_number()
        target = self.root / f"batch-{number:0{_BATCH_NUMBER_DIGITS}d}-{name}"
        pending_folder.rename_to(target)
        self._written_here[number] = ManagedFolder(target.spark, target.location)
        return Batch(number, name, target)

    def remove_own_batches(self, before: int) -> None:
        """Delete batches numbered below ``before``, but only those written by this instance."""
        for number in [number for number in self._written_here if number < before]:
            self._written_here.pop(number).remove()

"""Task-local buffers and priority queues that spill to disk when they exceed their memory budget."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain
from uuid import uuid4

import numpy as np
from pyarrow.fs import FileSystem, LocalFileSystem

from starmart.llm.arrays import stable_argsort

_SAMPLES_PER_BLOCK = 64


class SpillStorage:
    """Manages one task's spill files in a shared folder.

    Files have unique names and are deleted on exit, so task retries never collide. Each buffer and queue keeps up to
    ``memory_bytes`` in memory, and records are processed in batches of about ``block``.
    """

    def __init__(self, folder_uri: str, memory_bytes: int):
        self._folder_uri = re.sub("^s3a:", "s3:", folder_uri)
        self.memory_bytes = memory_bytes
        self.block = min(max(memory_bytes // 256, 16), 1 << 15)
        self._files: set[str] = set()

    def __enter__(self) -> SpillStorage:
        return self

    def __exit__(self, *_) -> None:
        for path in list(self._files):
            self.release(path)

    @property
    def filesystem(self) -> FileSystem:
        return self._location[0]

    @cached_property
    def _location(self) -> tuple[FileSystem, str]:
        """The file system and folder path, resolved lazily on the first spill."""
        filesystem, folder = FileSystem.from_uri(self._folder_uri)
        return (
            LocalFileSystem(use_mmap=True)
            if isinstance(filesystem, LocalFileSystem)
            else filesystem
        ), folder

    def new_file(self) -> str:
        path = f"{self._location[1]}/spill-{uuid4().hex}"
        self._files.add(path)
        return path

    def release(self, path: str) -> None:
        self._files.remove(path)
        self.filesystem.delete_file(path)


class SpillBuffer:
    """A write-once, read-once sequence of arrays that can be read forwards, backwards or as a single array."""

    def __init__(self, storage: SpillStorage, blocks: Iterable[np.ndarray]):
        self._disk, self._path = storage, None
        self._blocks: list = []
        blocks, buffered_bytes = iter(blocks), 0
        for block in blocks:
            self._blocks.append(block)
            buffered_bytes += block.nbytes
            if buffered_bytes > storage.memory_bytes:
                self._write(blocks)

    def read(self, backwards: bool = False) -> Iterator[np.ndarray]:
        if not backwards:
            self._blocks.reverse()
        if self._path is None:
            while self._blocks:
                yield self._blocks.pop()
            return
        while self._blocks:
            offset, size, dtype, shape = self._blocks.pop()
            with self._disk.filesystem.open_input_file(self._path) as file:
                data = file.read_at(size, offset)
            yield np.frombuffer(data, dtype).reshape(shape)
        self._disk.release(self._path)

    def whole(self, dtype: type) -> np.ndarray:
        """Return the 1-D blocks as a single array, memory-mapped if they were spilled to a mounted file system."""
        if self._path is None:
            return np.concatenate([np.zeros(0, dtype), *self.read()])
        return np.frombuffer(
            self._disk.filesystem.open_input_file(self._path).read_buffer(), dtype
        )

    def _write(self, remaining_blocks: Iterator[np.ndarray]) -> None:
        blocks, self._blocks = chain(self._blocks, remaining_blocks), []
        self._path = self._disk.new_file()
        with self._disk.filesystem.open_output_stream(
            self._path, compression=None
        ) as stream:
            for block in blocks:
                self._blocks.append(
                    (stream.tell(), block.nbytes, block.dtype, block.shape)
                )
                stream.write(block.tobytes())


class SpillingQueue:
    """An external-memory priority queue. Each record is a column of an integer array, with its sort key in row 0.

    Records with equal keys are returned in insertion order. The queue is a list of sorted runs; when the in-memory runs
    exceed the memory budget, they are merged into one run on disk.
    """

    def __init__(self, storage: SpillStorage, sorted_blocks: Iterable[np.ndarray] = ()):
        """Initialize the queue from ``sorted_blocks``, which must be in key order and are consumed lazily."""
        self._disk = storage
        self._stored = [_SortedRun(sorted_blocks)]
        self._held = []

    def push(self, records: np.ndarray) -> None:
        """Add records, which must already be sorted by key."""
        self._held.append(_SortedRun([records]))
        if sum(run.head.nbytes for run in self._held) > self._disk.memory_bytes:
            self._stored.append(
                _SortedRun(SpillBuffer(self._disk, self._merged(self._held)).read())
            )

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield the smallest records in sorted blocks, including records pushed during iteration."""
        return self._merged(self._stored, self._held)

    def _merged(self, *run_groups: list[_SortedRun]) -> Iterator[np.ndarray]:
        while True:
            for group in run_groups:
                group[:] = [run for run in group if run.head.size]
            if not any(run_groups):
                return
            yield _pop_smallest(list(chain(*run_groups)), self._disk.block)


def external_sort(
    storage: SpillStorage, blocks: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    """Sort the records in ``blocks`` by key, spilling to disk as needed."""
    queue = SpillingQueue(storage)
    for records in blocks:
        queue.push(records.take(stable_argsort(records[0]), axis=1))
    return queue.drain()


class _SortedRun:
    """A run of sorted records that keeps the current block (``head``) and one prefetched block in memory."""

    def __init__(self, blocks: Iterable[np.ndarray]):
        self._blocks = (block for block in blocks if block.size)
        self.head, self._next = next(self._blocks, np.zeros(0)), next(
            self._blocks, None
        )

    @property
    def continues(self) -> bool:
        return self._next is not None

    def take(self, count: int) -> np.ndarray:
        records, self.head = self.head[:, :count], self.head[:, count:]
        if not self.head.size and self.continues:
            self.head, self._next = self._next, next(self._blocks, None)
        elif 2 * self.head.nbytes < self.head.base.nbytes:
            # Copy so that consumed records can be freed; a view would retain the whole base array.
            self.head = self.head.copy()
        return records


def _pop_smallest(runs: list[_SortedRun], target_count: int) -> np.ndarray:
    """Remove and return about ``target_count`` of the smallest records. ``runs`` must be ordered oldest first."""
    stride = max(target_count // _SAMPLES_PER_BLOCK, 1)
    sampled_keys = np.sort(
        np.concatenate(
            [run.head[0, stride - 1 : target_count : stride] for run in runs]
        )
    )
    head_max_keys = [run.head[0, -1] for run in runs if run.continues]
    cutoff_key = min(
        [
            *sampled_keys[target_count // stride - 1 :][:1],
            *head_max_keys,
            np.iinfo(np.int64).max - 1,
        ]
    )

    popped_blocks, tie_budget = [], target_count
    for run in runs:
        if run.head[0, 0] > cutoff_key:
            continue
        tie_start, tie_end = (
            run.head[0].searchsorted([cutoff_key, cutoff_key + 1]).tolist()
        )
        n_ties = min(tie_end - tie_start, tie_budget)
        # To keep the merge stable, newer runs may emit records at the cutoff key only once older runs have none left.
        tie_budget = (
            0 if run.continues and tie_end == run.head.shape[1] else tie_budget - n_ties
        )
        popped_blocks.append(run.take(tie_start + n_ties))
    records = np.concatenate(popped_blocks, axis=1)
    return (
        records
        if (records[0, 1:] >= records[0, :-1]).all()
        else records.take(stable_argsort(records[0]), axis=1)
    )

"""NumPy helpers for the work inside a task, where many rows lie end to end in one array."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd multiplier that spreads consecutive numbers evenly.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RaggedArray:
    """Rows of different lengths. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_bytes(cls, texts: pa.Array) -> RaggedArray:
        """The bytes of a string or binary array, with nulls empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """The row that holds each of these positions of ``values``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """0, followed by the running total of ``lengths``."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(
    starts: np.ndarray | int, counts: np.ndarray, step: int = 1
) -> np.ndarray:
    """For each start, ``count`` numbers from there on, ``step`` apart; all in one array."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + np.arange(
        0, step * offsets[-1], step
    )


def repeat_indices(counts: np.ndarray) -> np.ndarray:
    """Each index of ``counts``, as often as it says."""
    return np.repeat(np.arange(len(counts)), counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True at the first value and wherever a value differs from the one before."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of integers. Close keys are narrowed first, which lets NumPy use a radix sort."""
    if len(keys) and keys.max() - (lowest := keys.min()) < 1 << 16:
        keys = (keys - lowest).astype(np.uint16)
    return np.argsort(keys, kind="stable")


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def eight_byte_view(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one little-endian number, with zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class HashIndex:
    """Finds equal values among fixed hashes. A table of their leading bits turns most misses away unsearched."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes).astype(np.int32)
        self._sorted = hashes[self._order]
        bits = max(14, len(hashes).bit_length() + 3)
        self._shift = 8 * hashes.itemsize - bits
        self._present = np.zeros(1 << bits, bool)
        self._present[hashes >> self._shift] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every match, as its position in ``probes`` and its position among the indexed hashes."""
        likely = np.flatnonzero(
            self._present.take((probes >> self._shift).astype(np.intp))
        )
        first = self._sorted.searchsorted(probes[likely], "left")
        counts = self._sorted.searchsorted(probes[likely], "right") - first
        if not counts.any():
            return likely[:0], self._order[:0]
        return np.repeat(likely, counts), self._order[concat_ranges(first, counts)]

"""Counting quotient filter: a compact multiset of fingerprints that supports lossless merging.

The layout follows Pandey, Bender, Johnson and Patro, "A General-Purpose Counting Filter" (2017). A fingerprint's
leading bits (the quotient) are encoded in a bit vector, so only the remainder is stored. Filters are built in bulk and
are immutable, so runs are stored contiguously with no empty slots.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from starmart.llm.arrays import run_start_mask

_HEADER = struct.Struct("<BBQ")


@dataclass(frozen=True)
class CountingQuotientFilter:
    """An immutable multiset of fingerprints, each ``bits`` bits wide.

    ``occupied`` flags the quotients in use. Remainders with the same quotient form a sorted run, whose last slot is
    flagged in ``run_ends``. Only slots flagged in ``counted`` have an entry in ``counters``; the rest have count 1.
    """

    bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    counted: np.ndarray
    remainders: np.ndarray
    counters: np.ndarray

    @classmethod
    def build(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> CountingQuotientFilter:
        """Build a filter from unsigned fingerprints in ascending order, summing the counts of duplicates."""
        run_starts = np.flatnonzero(run_start_mask(fingerprints))
        fingerprints = fingerprints[run_starts]
        counts = np.add.reduceat(counts, run_starts)
        quotient_bits = min(max(len(fingerprints).bit_length(), 1), bits)
        remainder_bits = bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True
        remainders = fingerprints & np.uint64((1 << remainder_bits) - 1)
        run_ends = np.roll(run_start_mask(quotients), -1)
        return cls(
            bits,
            remainder_bits,
            occupied,
            run_ends,
            counts > 1,
            remainders,
            counts[counts > 1],
        )

    @classmethod
    def merge(cls, filters: Sequence[CountingQuotientFilter]) -> CountingQuotientFilter:
        """Merge filters of any size, summing counts. Each is already sorted, so the stable sort only merges runs."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.entries() for cqf in filters), strict=True)
        )
        order = np.argsort(fingerprints, kind="stable")
        return cls.build(fingerprints[order], counts[order], filters[0].bits)

    def __len__(self) -> int:
        return len(self.remainders)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        run_indices = np.cumsum(self.run_ends) - self.run_ends
        quotients = np.flatnonzero(self.occupied).astype(np.uint64)[run_indices]
        counts = np.ones(len(self), np.int64)
        counts[self.counted] = self.counters
        return quotients << self.remainder_bits | self.remainders, counts

    def to_bytes(self) -> bytes:
        flags = np.packbits(
            np.concatenate([self.occupied, self.run_ends, self.counted])
        )
        remainders = (
            self.remainders.astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)[:, : _bytes_for(self.remainder_bits)]
        )
        header = _HEADER.pack(self.bits, self.remainder_bits, len(self))
        return (
            header
            + flags.tobytes()
            + remainders.tobytes()
            + self.counters.astype("<i8").tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        bits, remainder_bits, n_slots = _HEADER.unpack_from(data)
        n_quotients = 1 << (bits - remainder_bits)
        width = _bytes_for(remainder_bits)
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        flags, packed_remainders, counters = np.split(
            body, np.cumsum([_bytes_for(n_quotients + 2 * n_slots), n_slots * width])
        )
        *bit_vectors, _ = np.split(
            np.unpackbits(flags).view(bool), np.cumsum([n_quotients, n_slots, n_slots])
        )
        remainders = np.zeros((n_slots, 8), np.uint8)
        remainders[:, :width] = packed_remainders.reshape(n_slots, width)
        return cls(
            bits,
            remainder_bits,
            *bit_vectors,
            remainders.view("<u8").ravel(),
            counters.view("<i8"),
        )


def _bytes_for(bits: int) -> int:
    return (bits + 7) // 8

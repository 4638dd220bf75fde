"""Executor-side steps of the Jaccard similarity join: set signatures and pairwise comparisons within a tile.

The overlap upper bound is the XOR bitmap filter of Sandes, Teodoro and Melo, "Bitmap Filter" (2020).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from starmart.llm.arrays import RaggedArray, run_start_mask, mix64

CELL_BITS = 20
BAND_BITS = 6


def get_sketch_cells(shingles: np.ndarray) -> np.ndarray:
    """Return each shingle's counter index in the frequency sketch."""
    return (shingles & np.uint64((1 << CELL_BITS) - 1)).view(np.int64)


def build_ordered_sets(
    shingles: RaggedArray, cell_ranks: np.ndarray
) -> list[np.ndarray]:
    """Sort and deduplicate each row's shingles, remapping them bijectively so that the rarest sort first."""
    ranks = cell_ranks[get_sketch_cells(shingles.values)].astype(np.uint64)
    remapped = RaggedArray(
        ranks << (64 - CELL_BITS) | shingles.values >> CELL_BITS, shingles.offsets
    )
    return [members[run_start_mask(members)] for members in map(np.sort, remapped)]


def bitmap(members: np.ndarray) -> np.ndarray:
    """Build a set's XOR bitmap, with two to four bits per member and a minimum of 64 bits.

    A bit is set if an odd number of members hash to it. Sets in the same size band have the same bitmap width.
    """
    width = max(64, 2 << len(members).bit_length())
    counts = np.bincount(
        (members & np.uint64(width - 1)).view(np.int64), minlength=width
    )
    return np.packbits(counts.astype(np.uint8) & 1).view(np.uint64)


def compute_blocking_keys(members: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Compute prefix-filter blocking keys. Any two sets that meet ``threshold`` share at least one key.

    The low bits of a key hold its size band. Band ``b`` covers sizes of bit length ``b``, and a pair is compared in
    the band of its smaller set. Sets that overlap in at least ``k`` members must share one that is not among the last
    ``k - 1`` of either.
    """
    size, (numerator, denominator) = len(members), threshold.as_integer_ratio()
    if size == 0:
        return np.zeros(0, np.int64)
    min_candidate_size = -(-size * numerator // denominator)
    keys = []
    for band in range(min_candidate_size.bit_length(), size.bit_length() + 1):
        candidate_size = max(min_candidate_size, 1 << (band - 1))
        min_overlap = -(
            -(size + candidate_size) * numerator // (numerator + denominator)
        )
        keys.append(
            mix64(members[: size - min_overlap + 1]) << BAND_BITS | np.uint64(band)
        )
    return np.concatenate(keys).view(np.int64)


def find_candidate_groups(
    sizes: np.ndarray, bitmaps: list, labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Group a tile's sets by candidate pairs that have different ``labels`` and pass the bitmap filter.

    Sets in no candidate pair get -1. Otherwise, sets with the same label share a group, since they are already known
    to be connected. ``sizes`` must be sorted in ascending order.
    """
    groups = np.unique(labels, return_inverse=True)[1]
    has_candidate = np.zeros(len(sizes), bool)
    for row, candidates in _iter_bitmap_candidates(sizes, bitmaps, labels, threshold):
        has_candidate[row] = has_candidate[candidates] = True
        merge_mask = np.zeros(len(sizes), bool)
        merge_mask[groups[candidates]] = True
        groups[merge_mask[groups]] = groups[row]
    return np.where(has_candidate, groups, -1)


def compute_component_labels(
    sets: list[np.ndarray], labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum label in each set's connected component, using exact Jaccard matches as edges.

    ``sets`` must be sorted by ascending size. Pairs that are already connected are skipped, so a tile of
    near-duplicates needs only one intersection per set.
    """
    labels = labels.copy()
    sizes = np.array([len(members) for members in sets])
    for row, candidates in _iter_bitmap_candidates(
        sizes, list(map(bitmap, sets)), labels, threshold
    ):
        while len(candidates):
            other = candidates[0]
            if _meets_threshold(
                _intersection_size(sets[row], sets[other]),
                sizes[row] + sizes[other],
                threshold,
            ):
                min_label, max_label = sorted(labels[[row, other]])
                labels[labels == max_label] = min_label
            candidates = candidates[1:][labels[candidates[1:]] != labels[row]]
    return labels


def find_similar_pairs(
    sets: list[np.ndarray], threshold: Fraction
) -> Iterator[tuple[int, int, float]]:
    """Yield the indices and Jaccard similarity of each matching pair. ``sets`` must be sorted by ascending size."""
    sizes = np.array([len(members) for members in sets])
    for row, candidates in _iter_bitmap_candidates(
        sizes, list(map(bitmap, sets)), np.arange(len(sets)), threshold
    ):
        for other in candidates:
            overlap = _intersection_size(sets[row], sets[other])
            total_size = sizes[row] + sizes[other]
            if _meets_threshold(overlap, total_size, threshold):
                yield row, other, overlap / (total_size - overlap)


def _iter_bitmap_candidates(
    sizes: np.ndarray, bitmaps: list, labels: np.ndarray, threshold: Fraction
) -> Iterator[tuple]:
    """Yield each row with its candidates: later rows with a different label that pass the size and bitmap filters.

    Each differing bit implies a member of the symmetric difference, so the Hamming distance gives an upper bound on
    the overlap.
    """
    num_words = len(bitmaps[0])
    folded = np.stack(
        [
            np.bitwise_xor.reduce(row_bitmap.reshape(-1, num_words))
            for row_bitmap in bitmaps
        ]
    )
    ends = np.searchsorted(
        sizes * threshold.numerator, sizes * threshold.denominator, side="right"
    )
    for row in np.flatnonzero(ends > np.arange(len(sizes)) + 1):
        candidates = (
            row + 1 + np.flatnonzero(labels[row + 1 : ends[row]] != labels[row])
        )
        total_sizes = sizes[row] + sizes[candidates]
        hamming_distances = np.bitwise_count(folded[candidates] ^ folded[row]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            _meets_threshold(
                (total_sizes - hamming_distances) // 2, total_sizes, threshold
            )
        ]
        if len(candidates):
            yield row, candidates


def _intersection_size(smaller: np.ndarray, larger: np.ndarray) -> int:
    return np.count_nonzero(
        larger.take(larger.searchsorted(smaller), mode="clip") == smaller
    )


def _meets_threshold(
    overlap: np.ndarray | int, total_size: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )

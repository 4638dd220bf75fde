"""Computes a text's suffix array and longest common prefix (LCP) array by induced sorting in external memory.

The method is SA-IS by Nong, Zhang and Chan (2009), with priority queues in place of the suffix array as in Bingmann,
Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).

A suffix is *L-type* if it is greater than the next suffix, and *S-type* otherwise. An *LMS* (leftmost S-type) suffix
is an S-type suffix directly after an L-type one. The LMS suffixes are sorted by recursing on a text at most half as
long. An ascending pass then induces the order of the L-type suffixes, and a descending pass that of the S-type ones.
Each suffix is queued as a tuple of key, position and LCP with the previous suffix in sort order. The full suffix array
is never materialized; only the text and the LMS positions need random access.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from starmart.llm.arrays import run_start_mask, stable_argsort
from starmart.llm.spill import SpillStorage, SpillingQueue, SpillBuffer, external_sort

_ASCENDING, _DESCENDING = 1, -1
_UNKNOWN = -1
_COMPARE_BATCH_SYMBOLS = 1 << 13


def sort_suffixes_descending(
    text: np.ndarray, storage: SpillStorage
) -> Iterator[np.ndarray]:
    """Yield all suffixes in descending order, as two-row blocks of positions and LCP values.

    Each LCP value is the length of the prefix shared with the previously listed suffix, or 0 for the first.
    """
    if len(text):
        lms_positions = SpillBuffer(
            storage, _find_lms_positions(text, storage.block)
        ).whole(np.int64)
        seeds = (
            _reverse_suffix_order(
                SpillBuffer(storage, _sort_lms_descending(text, lms_positions, storage))
            )
            if len(lms_positions)
            else ()
        )
        yield from (
            tuples[1:]
            for tuples in _induce_both_ways(text, seeds, storage, measure=True)
        )


def _find_lms_positions(text: np.ndarray, block: int) -> Iterator[np.ndarray]:
    """Yield the LMS positions, where the symbol value decreases and its next change is an increase."""
    change_positions = np.zeros(0, np.int64)
    is_decrease = np.zeros(0, bool)
    for start in range(1, len(text), block):
        chunk = text[start - 1 : start + block]
        change_offsets = np.flatnonzero(chunk[1:] != chunk[:-1])
        change_positions = np.concatenate(
            [change_positions[-1:], start + change_offsets]
        )
        is_decrease = np.concatenate(
            [is_decrease[-1:], (chunk[1:] < chunk[:-1])[change_offsets]]
        )
        yield change_positions[np.flatnonzero(is_decrease[:-1] & ~is_decrease[1:])]


def _sort_lms_descending(
    text: np.ndarray, lms_positions: np.ndarray, storage: SpillStorage
) -> Iterator[np.ndarray]:
    """Sort the LMS suffixes by recursing on their substring ranks, and convert the LCP values from ranks to symbols."""
    dtype = np.min_scalar_type(len(lms_positions))
    in_text_order = external_sort(
        storage, _rank_lms_substrings(text, lms_positions, storage)
    )
    reduced_text = SpillBuffer(
        storage, (ranks.astype(dtype) for _, ranks in in_text_order)
    ).whole(dtype)
    prev_position = len(text)
    for indexes, reduced_lcp in sort_suffixes_descending(reduced_text, storage):
        positions = lms_positions[indexes]
        lcp = lms_positions[indexes + reduced_lcp] - positions
        lcp += _common_prefix_lengths(
            text, _shift_right(positions, prev_position) + lcp, positions + lcp
        )
        prev_position = positions[-1]
        yield np.stack([positions, lcp])


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, storage: SpillStorage
) -> Iterator[np.ndarray]:
    """Yield the index and rank of each LMS substring, which spans from one LMS position to the next, inclusive.

    Inducing from LMS suffixes sorted only by their first symbol is enough to sort these substrings.
    """
    chunks = (
        lms_positions[start : start + storage.block]
        for start in range(0, len(lms_positions), storage.block)
    )
    by_symbol = external_sort(
        storage, (np.stack([_keys(text, chunk, _ASCENDING), chunk]) for chunk in chunks)
    )
    prev_rank = len(lms_positions)
    prev_position = len(text)
    prev_length = 0
    for keys, positions in _induce_both_ways(
        text, (tuples[1:] for tuples in by_symbol), storage, measure=False
    ):
        is_lms = (
            (keys & 1 == 0)
            & (_keys(text, positions - 1, _DESCENDING) < keys)
            & (positions > 0)
        )
        positions = positions[np.flatnonzero(is_lms)]
        if len(positions):
            indexes = lms_positions.searchsorted(positions)
            ends = np.where(
                indexes + 1 < len(lms_positions),
                lms_positions.take(indexes + 1, mode="clip"),
                len(text),
            )
            lengths = ends - positions + 1
            lcp = _common_prefix_lengths(
                text, _shift_right(positions, prev_position), positions, lengths
            )
            ranks = prev_rank - np.cumsum(
                (lcp < lengths) | (lengths != _shift_right(lengths, prev_length))
            )
            prev_rank = ranks[-1]
            prev_position = positions[-1]
            prev_length = lengths[-1]
            yield np.stack([indexes, ranks])


def _induce_both_ways(
    text: np.ndarray, seeds: Iterable[np.ndarray], storage: SpillStorage, measure: bool
) -> Iterator[np.ndarray]:
    """Induce all suffix tuples in descending order from ascending LMS seeds. S-type suffixes have even keys."""
    ascending = _induce(text, seeds, _ASCENDING, storage, measure)
    l_suffixes = SpillBuffer(
        storage,
        (
            tuples[1:].take(np.flatnonzero(tuples[0] & 1 == 0), axis=1)
            for tuples in ascending
        ),
    )
    return _induce(
        text, _reverse_suffix_order(l_suffixes), _DESCENDING, storage, measure
    )


def _induce(
    text: np.ndarray,
    seeds: Iterable[np.ndarray],
    direction: int,
    storage: SpillStorage,
    measure: bool,
) -> Iterator[np.ndarray]:
    """Run one induction pass, in which each dequeued suffix enqueues the suffix starting one symbol earlier.

    Seeds have odd keys, so they sort after the induced suffixes with the same first symbol. The tuples include an LCP
    row only if ``measure`` is true.
    """
    queue = SpillingQueue(
        storage,
        (np.vstack([_keys(text, block[0], direction) + 1, block]) for block in seeds),
    )
    if direction == _ASCENDING:
        queue.push(np.array([[2 * int(text[-1])], [len(text) - 1], [0]])[: 2 + measure])
    prev_key = np.iinfo(np.int64).min
    prev_position = len(text)
    for tuples in queue.drain():
        tuples, next_keys = _induce_within_block(text, tuples, direction)
        keys, positions = tuples[:2]
        sources = np.flatnonzero((next_keys >= keys[-1]) & (positions > 0))
        sources = sources[stable_argsort(next_keys[sources])]
        induced = [next_keys[sources], positions[sources] - 1]
        if measure:
            lcp = tuples[2]
            unknown = np.flatnonzero(
                (lcp == _UNKNOWN) | (keys != _shift_right(keys, prev_key))
            )
            lcp[unknown] = _common_prefix_lengths(
                text,
                _shift_right(positions, prev_position)[unknown],
                positions[unknown],
            )
            prev_key, prev_position = keys[-1], positions[-1]
            # The LCP of adjacent suffixes with the same first symbol is 1 plus the minimum LCP between their sources.
            min_lcp = np.minimum.reduceat(np.append(lcp, 0), sources + 1)
            induced.append(
                np.where(run_start_mask(induced[0]), _UNKNOWN, np.roll(min_lcp, 1) + 1)
            )
        queue.push(np.stack(induced))
        yield tuples


def _induce_within_block(
    text: np.ndarray, tuples: np.ndarray, direction: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge in the suffixes induced within a block's key range, and return the block and each tuple's predecessor key.

    If processed one at a time, these suffixes would be enqueued and dequeued before the block's last tuple.
    """
    keys, positions = tuples[:2]
    input_size, last_key = len(keys), keys[-1]
    levels = [tuples]
    sources = [np.arange(input_size)]
    level_start = 0
    while True:
        next_keys = _keys(text, positions - 1, direction)
        inducing = np.flatnonzero(
            (next_keys >= keys) & (next_keys < last_key) & (positions > 0)
        )
        if not len(inducing):
            break
        sources.append(level_start + inducing)
        level_start += len(keys)
        keys = next_keys[inducing]
        positions = positions[inducing] - 1
        levels.append(
            np.stack([keys, positions, np.full(len(keys), _UNKNOWN)][: len(tuples)])
        )
    if len(levels) == 1:
        return tuples, next_keys

    # Within each key, newly induced suffixes sort last, in source order. Ties are resolved by pointer doubling.
    tuples = np.concatenate(levels, axis=1)
    source = np.concatenate(sources)
    order = stable_argsort(tuples[0])
    rank = np.empty(len(source), np.int64)
    is_group_start = run_start_mask(tuples[0][order]) | (
        _shift_right(order, 0) < input_size
    )
    tied = np.arange(len(order))
    while len(tied):
        rank[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))]
        members = order[tied]
        rank_pairs = rank[members] * len(order) + rank[source[members]]
        pair_order = np.argsort(rank_pairs, kind="stable")
        order[tied], is_group_start = members[pair_order], run_start_mask(
            rank_pairs[pair_order]
        )
        source[members] = source[source[members]]
    tuples = tuples.take(order, axis=1)
    return tuples, _keys(text, tuples[1] - 1, direction)


def _reverse_suffix_order(buffer: SpillBuffer) -> Iterator[np.ndarray]:
    """Yield sorted suffixes in reverse, shifting each LCP value so it still refers to the previously listed suffix."""
    carry = 0
    for block in buffer.read(backwards=True):
        if block.size:
            block = block[:, ::-1].copy()
            if len(block) > 1:
                block[1], carry = _shift_right(block[1], carry), block[1, -1]
            yield block


def _common_prefix_lengths(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray | None = None,
) -> np.ndarray:
    """Return the LCP length for each pair of positions, capped at ``limits``."""
    max_lengths = len(text) - np.maximum(left, right)
    max_lengths = max_lengths if limits is None else np.minimum(max_lengths, limits)
    lcp = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    num_compared = 0
    while len(pending):
        width = max(
            min(num_compared, 64),
            min(_COMPARE_BATCH_SYMBOLS // len(pending), 8 * num_compared + 4),
            2,
        )
        offsets = np.arange(num_compared, num_compared + width)[:, None]
        is_equal = text.take(left + offsets, mode="clip") == text.take(
            right + offsets, mode="clip"
        )
        match_lengths = num_compared + np.logical_and.accumulate(is_equal).sum(axis=0)
        lcp[pending] = np.minimum(match_lengths, max_lengths)
        num_compared += width
        active = np.flatnonzero(
            (match_lengths == num_compared) & (max_lengths > num_compared)
        )
        pending = pending[active]
        left = left[active]
        right = right[active]
        max_lengths = max_lengths[active]
    return lcp


def _keys(text: np.ndarray, positions: np.ndarray, direction: int) -> np.ndarray:
    symbols = text.take(positions).astype(np.int64)
    return (symbols if direction == _ASCENDING else -symbols) << 1


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    """Shift ``values`` right by one position, inserting ``fill_value`` at the start."""
    return np.concatenate([[fill_value], values[:-1]])

"""Approximate matching of word sequences using CGK random-walk embeddings and locality-sensitive hashing (LSH).

The embedding is that of Chakraborty, Goldenberg and Koucký, "Streaming Algorithms for Embedding and Computing Edit
Distance in the Low Distance Regime" (2016). At each step the walk emits the current symbol, and advances only if the
random bit for that step and symbol is set. Two walks quickly realign after an edit, so similar sequences have
embeddings with a small Hamming distance, and a random sample of positions is likely to match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

from starmart.llm.arrays import HashIndex, RaggedArray, concat_ranges

_SYMBOL_BITS = 8
_STEP_BITS = 7
_STATE_MASK = (1 << (_STEP_BITS + _SYMBOL_BITS)) - 1
_SAMPLED_POSITIONS = 7
# Minimum item length per size class, in words. Longer windows would contain too many edits for the walks to realign.
_CLASS_LENGTHS = (1, 2, 3, 6, 12, 24, 48)
_TRIALS = 500
_MAX_REPETITIONS = 1_000
_CELLS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class CgkEmbedding:
    """A CGK embedding for fixed-length windows, together with its sampled positions.

    ``moves[step, symbol]`` determines whether the walk advances. ``weights[step, symbol]`` is added to the signature
    when that symbol is emitted at that step: a random value at sampled steps and 0 elsewhere.
    """

    moves: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(cls, window: int, repetition: int) -> CgkEmbedding:
        rng = np.random.default_rng([window, repetition])
        shape = (2 * window, 1 << _SYMBOL_BITS)
        weights = np.zeros(shape, np.int64)
        # Sample one position per segment of the walk, since adjacent positions usually hold the same word.
        for segment in np.array_split(
            np.arange(2 * window), min(_SAMPLED_POSITIONS, 2 * window)
        ):
            weights[rng.choice(segment)] = (
                rng.integers(1 << 62, size=shape[1]) & ~_STATE_MASK
            )
        return cls(rng.integers(2, size=shape).astype(bool), weights)

    def table(self) -> np.ndarray:
        """Build a lookup table of state increments by step and symbol, so a window needs one lookup per symbol.

        The state packs the signature into the bits above the step counter. It stops changing after the final step.
        """
        deltas = np.zeros((len(self.moves) + 1, 1 << _SYMBOL_BITS), np.int64)
        for step in reversed(range(len(self.moves))):
            deltas[step] = (
                self.weights[step]
                + (1 << _SYMBOL_BITS)
                + np.where(self.moves[step], 0, deltas[step + 1])
            )
        return deltas.ravel()


def extract_symbol_windows(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> np.ndarray:
    """Extract the windows at ``starts``, one per column, truncating each word hash to a symbol."""
    return (word_hashes >> (64 - _SYMBOL_BITS)).view(np.int64)[
        np.arange(window)[:, None] + starts
    ]


def compute_signatures(windows: np.ndarray, repetition: int) -> np.ndarray:
    """Hash the sampled positions of each window's embedding."""
    table = _get_embedding_table(len(windows), repetition)
    state = table.take(windows[0])
    for symbols in windows[1:]:
        state += table.take(state & _STATE_MASK | symbols, mode="wrap")
    return (state & ~_STATE_MASK).view(np.uint64) << 2


def compute_substring_distances(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Compute, for each column, the minimum edit distance between its pattern and any substring of its text."""
    positions = np.arange(len(texts) + 1, dtype=np.int32)[:, None]
    costs = np.zeros((len(texts) + 1, texts.shape[1]), np.int32)
    for words in patterns:
        costs[1:] = np.minimum(costs[:-1] + (texts != words), costs[1:] + 1)
        costs[0] += 1
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min(axis=0)


@dataclass(frozen=True)
class EditTolerance:
    """Fuzzy match settings. A match with up to ``edit_rate`` edits per word is found with probability ``recall``."""

    edit_rate: float = 0.1
    recall: float = 0.95

    def __post_init__(self):
        if not (0 <= self.edit_rate <= 0.2 and 0 < self.recall < 1):
            raise ValueError(
                "edit_rate must be from 0 to 0.2, and recall between 0 and 1"
            )

    def edits(self, length: np.ndarray | int) -> np.ndarray:
        return np.floor(np.round(length * self.edit_rate, 9)).astype(np.int64)


@dataclass(frozen=True)
class SizeClass:
    """Search parameters for items in one length range.

    The window is three quarters of the class's minimum item length. Items are indexed at every offset, so probing a
    text every ``stride`` words is enough for one window to fall entirely within each match.
    """

    window: int
    stride: int
    repetitions: int


@cache
def size_class(shortest: int, tolerance: EditTolerance) -> SizeClass:
    """Build the size class starting at ``shortest`` words, with enough repetitions for its worst-case lengths."""
    window = min(-(-3 * shortest // 4), shortest - int(tolerance.edits(shortest)))
    stride = shortest - int(tolerance.edits(shortest)) - window + 1
    lengths = np.arange(shortest, 2 * shortest)
    worst_case_lengths = lengths[
        np.unique(tolerance.edits(lengths), return_index=True)[1]
    ]
    return SizeClass(
        window,
        stride,
        max(
            _estimate_repetitions(int(n), window, stride, tolerance)
            for n in worst_case_lengths
        ),
    )


class ItemIndex:
    """An LSH index of the signatures of all item windows. Items are sequences of word hashes."""

    def __init__(self, items: RaggedArray, tolerance: EditTolerance):
        self._items, self._tolerance = items, tolerance
        self._classes = []
        class_ids = np.searchsorted(_CLASS_LENGTHS, items.lengths, side="right") - 1
        for class_id in np.unique(class_ids[class_ids >= 0]):
            params = size_class(_CLASS_LENGTHS[class_id], tolerance)
            starts = concat_ranges(
                items.starts,
                np.where(class_ids == class_id, items.lengths - params.window + 1, 0),
            )
            windows = extract_symbol_windows(items.values, starts, params.window)
            tables = [
                HashIndex(compute_signatures(windows, repetition))
                for repetition in range(params.repetitions)
            ]
            self._classes.append((params, starts, tables))

    def search(self, texts: RaggedArray) -> list[dict[int, int]]:
        """Return a dict per text mapping each item matched within the tolerance to the minimum edit distance found."""
        matches: list[dict[int, int]] = [{} for _ in range(len(texts))]
        for text_starts, item_starts in self._collisions(texts):
            rows = texts.rows_of(text_starts)
            items = self._items.rows_of(item_starts)
            starts = text_starts - (item_starts - self._items.starts[items])
            for row, item, distance in self._verified(
                texts, *np.unique(np.stack([rows, items, starts]), axis=1)
            ):
                matches[row][item] = min(distance, matches[row].get(item, distance))
        return matches

    def _collisions(
        self, texts: RaggedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield start offsets of text and item windows that collide in any repetition, in batches per size class."""
        for params, item_starts, tables in self._classes:
            counts = (
                np.maximum(texts.lengths - params.window + params.stride, 0)
                // params.stride
            )
            all_starts = concat_ranges(texts.starts, counts, params.stride)
            for starts in np.array_split(
                all_starts, len(all_starts) * params.window // _CELLS_PER_BATCH + 1
            ):
                windows = extract_symbol_windows(texts.values, starts, params.window)
                hits = [
                    table.find(compute_signatures(windows, repetition))
                    for repetition, table in enumerate(tables)
                ]
                text_hits, item_hits = map(np.concatenate, zip(*hits, strict=True))
                yield np.divmod(
                    np.unique(starts[text_hits] << 32 | item_starts[item_hits]), 1 << 32
                )

    def _verified(
        self,
        texts: RaggedArray,
        rows: np.ndarray,
        items: np.ndarray,
        starts: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield the row, item and edit distance of each candidate within the tolerance.

        Each item is compared with the equal-length text span at ``starts``, padded on both sides by the allowed edits.
        """
        lengths = self._items.lengths[items]
        for length in np.unique(lengths).tolist():
            max_edits = int(self._tolerance.edits(length))
            candidates = np.flatnonzero(lengths == length)
            for batch in np.array_split(
                candidates, len(candidates) * length // _CELLS_PER_BATCH + 1
            ):
                patterns = self._items.values[
                    np.arange(length)[:, None] + self._items.starts[items[batch]]
                ]
                positions = (
                    np.arange(-max_edits, length + max_edits)[:, None] + starts[batch]
                )
                in_bounds = (positions >= texts.offsets[rows[batch]]) & (
                    positions < texts.offsets[rows[batch] + 1]
                )
                spans = np.where(
                    in_bounds, texts.values.take(positions, mode="clip"), 0
                )
                # Each item word with no match within max_edits positions costs an edit. This bound prunes most pairs.
                matched = np.zeros(patterns.shape, bool)
                for shift in range(2 * max_edits + 1):
                    matched |= patterns == spans[shift : shift + length]
                passes_filter = length - matched.sum(axis=0) <= max_edits
                if passes_filter.any():
                    distances = compute_substring_distances(
                        patterns[:, passes_filter], spans[:, passes_filter]
                    )
                    results = np.stack(
                        [
                            rows[batch[passes_filter]],
                            items[batch[passes_filter]],
                            distances,
                        ],
                        axis=1,
                    )
                    yield from results[distances <= max_edits].tolist()


@cache
def _get_embedding_table(window: int, repetition: int) -> np.ndarray:
    return CgkEmbedding.draw(window, repetition).table()


def _estimate_repetitions(
    length: int, window: int, stride: int, tolerance: EditTolerance
) -> int:
    """Estimate the repetitions needed for the target recall by simulating random items with the maximum edits.

    The target is raised by two standard errors of the simulation, so the true recall is unlikely to fall short.
    """
    rng = np.random.default_rng(length)
    max_edits = int(tolerance.edits(length))
    items = rng.integers(1 << _SYMBOL_BITS, size=(_TRIALS, length))
    mutated = np.hstack(
        [items, rng.integers(1 << _SYMBOL_BITS, size=(_TRIALS, max_edits + stride))]
    )
    positions = np.arange(mutated.shape[1])
    for _ in range(max_edits):
        edit_pos = rng.integers(length, size=(_TRIALS, 1))
        shift = rng.integers(-1, 2, size=(_TRIALS, 1))
        mutated = np.take_along_axis(
            mutated,
            (positions + shift * (positions >= edit_pos)) % len(positions),
            axis=1,
        )
        mutated = np.where(
            (positions == edit_pos) & (shift <= 0),
            rng.integers(1 << _SYMBOL_BITS),
            mutated,
        )

    starts = rng.integers(stride, size=(_TRIALS, 1)) + np.arange(
        0, length + max_edits - window + 1, stride
    )
    item_windows = items[:, np.arange(length - window + 1)[:, None] + np.arange(window)]
    probe_windows = mutated[
        np.arange(_TRIALS)[:, None, None], starts[:, :, None] + np.arange(window)
    ]
    target_recall = min(
        tolerance.recall
        + 2 * np.sqrt(tolerance.recall * (1 - tolerance.recall) / _TRIALS),
        1,
    )
    for repetition in range(_MAX_REPETITIONS):
        indexed, probes = (
            compute_signatures(np.moveaxis(w, 2, 0), repetition)
            for w in (item_windows, probe_windows)
        )
        missed = ~(indexed[:, :, None] == probes[:, None, :]).any(axis=(1, 2))
        if 1 - missed.sum() / _TRIALS >= target_recall:
            return repetition + 1
        item_windows, probe_windows = item_windows[missed], probe_windows[missed]
    raise ValueError(f"{tolerance} is out of reach with {_MAX_REPETITIONS} repetitions")

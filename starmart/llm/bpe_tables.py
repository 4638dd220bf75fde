"""Byte-pair encoding by dynamic programming over prefixes instead of iterative merging.

A token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that the pair's
concatenated bytes encode to the same two tokens. So among the tokens that end a prefix, exactly one is compatible with
the last token of the preceding prefix. See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).

Tokens are identified by rank in this module: the 256 bytes first, then one token per merge, in merge order.
"""

from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache

import numpy as np

from starmart.llm.arrays import GOLDEN_GAMMA, RaggedArray

NONE = -1

# Below this many pieces, the overhead of a vectorized step outweighs its benefit.
_MIN_PIECES_PER_STEP = 32
_MEMO_BITS = 19


class PairTable:
    """A read-only lookup table from pairs of small integers to integers. Missing keys return ``NONE``."""

    def __init__(self, entries: dict[tuple[int, int], int]):
        packed = sorted(
            (first << 32 | second, value) for (first, second), value in entries.items()
        )
        self._keys, self._values = np.array(
            [*packed, (1 << 62, NONE)], np.int64
        ).T.copy()

    def get_all(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first << 32 | second
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._values[indices], NONE)

    def get(self, first: int, second: int) -> int:
        index = self._keys.searchsorted(key := first << 32 | second)
        return self._values.item(index) if self._keys.item(index) == key else NONE


class MemoCache:
    """A fixed-size, direct-mapped cache that memoizes an element-wise function of two arrays."""

    def __init__(
        self, function: Callable[[np.ndarray, np.ndarray], np.ndarray], dtype: type
    ):
        self._function = function
        self._keys = np.full(1 << _MEMO_BITS, NONE)
        self._values = np.zeros(1 << _MEMO_BITS, dtype)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first << 32 | second
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> (64 - _MEMO_BITS)).view(
            np.int64
        )
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            values[misses] = self._function(first[misses], second[misses])
            inserts = misses[np.unique(slots[misses], return_index=True)[1]]
            self._keys[slots[inserts]], self._values[slots[inserts]] = (
                keys[inserts],
                values[inserts],
            )
        return values


class AhoCorasickAutomaton:
    """An Aho-Corasick automaton over the tokens. Its state is the longest input suffix that is a prefix of a token.

    ``longest[state]`` is the longest token that is a suffix of the input, and ``shorter[token]`` is the next longest.
    """

    def __init__(self, tokens: Sequence[bytes], is_reachable: Sequence[bool]):
        ranks = {token: rank for rank, token in enumerate(tokens) if is_reachable[rank]}
        prefixes = sorted(
            {token[:end] for token in ranks for end in range(len(token) + 1)},
            key=lambda p: (len(p), p),
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        failure_links, longest_matches = [0], [NONE]
        for prefix in prefixes[1:]:
            suffix = prefix[1:]
            while suffix not in states:
                suffix = suffix[1:]
            failure_links.append(states[suffix])
            longest_matches.append(ranks.get(prefix, longest_matches[states[suffix]]))
        self._edges = PairTable(
            {
                (states[prefix[:-1]], prefix[-1]): states[prefix]
                for prefix in prefixes[1:]
            }
        )
        self._fallback = np.array(failure_links)
        self.longest = np.array(longest_matches)
        self.shorter = self.longest[
            self._fallback[[states.get(token, 0) for token in tokens]]
        ]

    def step_all(self, states: np.ndarray, input_bytes: np.ndarray) -> np.ndarray:
        next_states = self._edges.get_all(states, input_bytes)
        unmatched = np.flatnonzero(next_states == NONE)
        if len(unmatched):
            next_states[unmatched] = self.step_all(
                self._fallback[states[unmatched]], input_bytes[unmatched]
            )
        return next_states

    def step(self, state: int, byte: int) -> int:
        while (next_state := self._edges.get(state, byte)) == NONE:
            state = self._fallback.item(state)
        return next_state


class PrefixEncoder:
    """A BPE encoder for pre-tokenized pieces. ``merges`` lists the pairs that form tokens 256, 257 and so on."""

    def __init__(self, merges: Sequence[tuple[int, int]]):
        self.tokens = [bytes([byte]) for byte in range(256)]
        for left, right in merges:
            self.tokens.append(self.tokens[left] + self.tokens[right])
        self._lengths = np.array([len(token) for token in self.tokens])
        self._lefts, self._rights = np.array(
            [*((byte, byte) for byte in range(256)), *merges]
        ).T.copy()
        self._merged = PairTable({pair: rank for rank, pair in enumerate(merges, 256)})

        # A token is unreachable (never emitted) if a lower-rank merge always preempts the merge that forms it.
        is_reachable = self._compatible_all(
            self._lefts, self._rights, np.arange(len(self.tokens))
        ).tolist()
        for rank, (left, right) in enumerate(merges, 256):
            is_reachable[rank] &= is_reachable[left] and is_reachable[right]
        self._automaton = AhoCorasickAutomaton(self.tokens, is_reachable)

    def encode(self, pieces: RaggedArray) -> RaggedArray:
        """Encode the bytes of each piece as token ranks."""
        # Vectorize across pieces, one byte per step. The few longest pieces are encoded individually.
        lengths = pieces.lengths
        by_length = np.argsort(-lengths, kind="stable")
        length_cutoff = (
            lengths[by_length[_MIN_PIECES_PER_STEP]]
            if len(pieces) > _MIN_PIECES_PER_STEP
            else 0
        )
        long_rows, batch_rows = np.split(
            by_length, [np.count_nonzero(lengths > length_cutoff)]
        )

        last_tokens = np.zeros(len(pieces.values), np.int64)
        end_mask = np.zeros(len(pieces.values), bool)
        self._encode_together(
            pieces.values,
            pieces.starts[batch_rows],
            lengths[batch_rows],
            last_tokens,
            end_mask,
        )
        for row in long_rows:
            row_slice = slice(pieces.offsets[row], pieces.offsets[row + 1])
            self._encode_alone(
                pieces[row].tobytes(), last_tokens[row_slice], end_mask[row_slice]
            )
        ends = np.flatnonzero(end_mask)
        return RaggedArray(last_tokens[ends], np.searchsorted(ends, pieces.offsets))

    @cached_property
    def _memos(self) -> tuple[MemoCache, MemoCache]:
        return MemoCache(self._automaton.step_all, np.int64), MemoCache(
            self._compatible_all, bool
        )

    def _encode_together(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        last_tokens: np.ndarray,
        end_mask: np.ndarray,
    ) -> None:
        """Fill ``last_tokens`` for every prefix, then backtrack through each piece to mark its token ends."""
        step, is_compatible = self._memos
        states = np.zeros(len(starts), np.int64)
        for offset, num_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        ):
            positions = starts[:num_active] + offset
            states = step(states[:num_active], data[positions].astype(np.int64))
            tokens = self._automaton.longest[states]
            while len(positions):
                last_tokens[positions] = tokens
                non_initial = np.flatnonzero(self._lengths[tokens] <= offset)
                positions = positions[non_initial]
                tokens = tokens[non_initial]
                incompatible = np.flatnonzero(
                    ~is_compatible(
                        last_tokens[positions - self._lengths[tokens]], tokens
                    )
                )
                positions = positions[incompatible]
                tokens = self._automaton.shorter[tokens[incompatible]]

        positions = starts + lengths - 1
        while len(in_bounds := np.flatnonzero(positions >= starts)):
            positions = positions[in_bounds]
            starts = starts[in_bounds]
            end_mask[positions] = True
            positions = positions - self._lengths[last_tokens[positions]]

    def _encode_alone(
        self, piece: bytes, last_tokens: np.ndarray, end_mask: np.ndarray
    ) -> None:
        step = lru_cache(1 << 16)(self._automaton.step)
        is_compatible = lru_cache(1 << 16)(self._compatible)
        token_len, state = self._lengths.item, 0
        for offset, byte in enumerate(piece):
            state = step(state, byte)
            token = self._automaton.longest.item(state)
            while token_len(token) <= offset and not is_compatible(
                last_tokens.item(offset - token_len(token)), token
            ):
                token = self._automaton.shorter.item(token)
            last_tokens[offset] = token
        position = len(piece) - 1
        while position >= 0:
            end_mask[position] = True
            position -= token_len(last_tokens.item(position))

    def _compatible(self, left: int, right: int) -> bool:
        """Undo merges at the token boundary, highest rank first, and check that no merge across it takes priority."""
        limit = len(self.tokens)
        while not NONE < self._merged.get(left, right) < limit:
            if max(left, right) < 256:
                return True
            if left > right:
                limit, left = left, self._rights.item(left)
            else:
                # Equal-rank merges apply left to right, so a cross-boundary merge takes priority over the right token.
                limit, right = right + 1, self._lefts.item(right)
        return False

    def _compatible_all(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Vectorized version of ``_compatible``. Merges with rank ``limit`` or higher are ignored."""
        limit = np.full(len(left), len(self.tokens)) if limit is None else limit
        result = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            boundary_ranks = self._merged.get_all(left, right)
            is_preempted = (boundary_ranks > NONE) & (boundary_ranks < limit)
            result[pending[is_preempted]] = False
            unresolved = np.flatnonzero(
                ~is_preempted & (np.maximum(left, right) >= 256)
            )
            pending = pending[unresolved]
            left = left[unresolved]
            right = right[unresolved]
            undo_left = left > right
            limit = np.where(undo_left, left, right + 1)
            left = np.where(undo_left, self._rights[left], left)
            right = np.where(undo_left, right, self._lefts[right])
        return result

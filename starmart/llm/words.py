"""Converts batches of text to code points, token hashes and shingle hashes. Null text is treated as empty.

Tokens and shingles are identified by 64-bit hashes. The probability of any collision among a million distinct
values is about one in forty million.
"""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    eight_byte_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

SPACE = ord(" ")
# Kana and Han ideographs are written without spaces, so each character is treated as a token.
_UNSPACED_BLOCKS = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0x20000, 0x323AF))


def hash_whitespace_tokens(texts: pa.Array) -> RaggedArray:
    """Split on ASCII whitespace and hash each token. Only A-Z is lowercased; other characters are unchanged."""
    text_bytes = RaggedArray.from_bytes(texts)
    is_upper = (text_bytes.values - np.uint8(ord("A")) < 26).view(np.uint8)
    return _hash_words(
        RaggedArray(text_bytes.values | (is_upper << 5), text_bytes.offsets)
    )


def hash_alphanumeric_tokens(texts: pa.Array) -> RaggedArray:
    """Hash each alphanumeric token in any script, ignoring case and punctuation."""
    normalised = normalise_code_points(texts, "LMN")
    code_points, offsets = normalised.values, normalised.offsets
    if code_points.max(initial=0) >= _UNSPACED_BLOCKS[0][0]:
        unspaced = np.flatnonzero(
            sum(
                (low <= code_points) & (code_points <= high)
                for low, high in _UNSPACED_BLOCKS
            )
        )
        boundaries = np.union1d(unspaced, unspaced + 1)
        code_points, offsets = np.insert(
            code_points, boundaries, SPACE
        ), offsets + np.searchsorted(boundaries, offsets)
    encoded = [
        str(row.data, "utf-32-le").encode() for row in RaggedArray(code_points, offsets)
    ]
    return _hash_words(RaggedArray.from_bytes(pa.array(encoded, pa.large_binary())))


def normalise_code_points(texts: pa.Array, categories: str) -> RaggedArray:
    """Return lowercased code points, replacing those outside the given major Unicode ``categories`` with spaces."""
    strings = [
        str(row.data, "utf-8", "replace") for row in RaggedArray.from_bytes(texts)
    ]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4").astype(
        np.intp
    )
    table = _get_normalisation_table(categories)
    result = table.take(code_points)
    if not result.all():
        for code_point in np.unique(code_points[result == 0]).tolist():
            is_allowed = unicodedata.category(chr(code_point))[0] in categories
            table[code_point] = (
                ord(_lower_case(chr(code_point))) if is_allowed else SPACE
            )
        result = table.take(code_points)
    return RaggedArray.from_lengths(
        result, np.array([len(string) for string in strings], np.int64)
    )


def shingles(tokens: RaggedArray, width: int) -> RaggedArray:
    """Hash each window of ``width`` consecutive tokens. Shorter rows yield one shingle and empty rows yield none."""
    lengths = tokens.lengths
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    if padding.any():
        tokens = RaggedArray.from_lengths(
            np.insert(tokens.values, np.repeat(tokens.starts, padding), 0),
            lengths + padding,
        )
    hashes = tokens.values
    for offset in range(1, width):
        hashes = hashes[:-1] * GOLDEN_GAMMA + tokens.values[offset:]
    counts = np.maximum(tokens.lengths - width + 1, 0)
    return RaggedArray.from_lengths(
        mix64(hashes[concat_ranges(tokens.starts, counts)]), counts
    )


@cache
def _get_normalisation_table(categories: str) -> np.ndarray:
    """Return the per-process lookup table of normalised code points. It is filled lazily; 0 marks unseen entries."""
    return np.zeros(sys.maxunicode + 1, "<u4")


def _lower_case(character: str) -> str:
    lower = character.casefold()
    return lower if len(lower) == 1 else character.lower()[0]


def _hash_words(text_bytes: RaggedArray) -> RaggedArray:
    data = text_bytes.values
    in_token = np.zeros(len(data) + 2, bool)
    in_token[1:-1] = (data != SPACE) & (data - np.uint8(ord("\t")) > 4)
    is_boundary = in_token[1:] != in_token[:-1]
    is_boundary[text_bytes.offsets] = True
    starts = np.flatnonzero(is_boundary & in_token[1:])
    lengths = np.flatnonzero(is_boundary & in_token[:-1]) - starts

    view = eight_byte_view(data)
    hashes = _hash_parts(view[starts], lengths)
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        part_counts = (lengths[long_idx] - 1) // 8
        tail_hashes = _hash_parts(
            view[concat_ranges(starts[long_idx] + 8, part_counts, 8)],
            concat_ranges(lengths[long_idx] - 8, part_counts, -8),
        )
        hashes[long_idx] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(part_counts)[:-1]
        )
    return RaggedArray(hashes, np.searchsorted(starts, text_bytes.offsets))


def _hash_parts(parts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
    """Hash each token part of up to eight bytes together with its offset from the end of the token."""
    unused_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
    return mix64(
        (parts << unused_bits) + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
    )

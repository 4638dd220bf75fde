"""Byte-level pre-tokenization: splits text into pieces whose boundaries no token can cross.

Letters and digits are pinned to Unicode 16.0 to match the ``tokenizers`` library. The ``regex`` package tracks newer
Unicode versions, and upgrading it must not change a corpus's token ids.
"""

import sys
import unicodedata
from functools import cache

import numpy as np
import regex

# The byte-level pre-tokenizer's pattern.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Letters and digits added in Unicode 15.1 and 16.0, which unicodedata lacks before Python 3.14.
_RECENT_UNICODE_RANGES = """
    1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D40-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E 11390-113B5
    113B7 113D1 113D3 116D0-116E3 11BC0-11BE0 11BF0-11BF9 13460-143FA 16100-1611D 16130-16139 16D40-16D6C 16D70-16D79
    18CFF 1CCF0-1CCF9 1E5D0-1E5ED 1E5F0-1E5FA 2EBF0-2EE5D
""".split()
# Like an unassigned code point, the placeholder is not a letter, a digit or whitespace.
_PLACEHOLDER_CODE_POINT = ord("?")


def pretokenize(text: str) -> list[str]:
    """Split text into words, numbers and symbol runs, each with its leading space, plus the remaining whitespace."""
    if not text.isascii():
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        unassigned = _unassigned_mask().take(code_points)
        if unassigned.any():
            masked = str(
                np.where(unassigned, _PLACEHOLDER_CODE_POINT, code_points)
                .astype("<u4")
                .data,
                "utf-32-le",
            )
            return [
                text[match.start() : match.end()]
                for match in _PRETOKENIZE_PATTERN.finditer(masked)
            ]
    return _PRETOKENIZE_PATTERN.findall(text)


@cache
def _unassigned_mask() -> np.ndarray:
    mask = np.array(
        [
            unicodedata.category(chr(code_point)) == "Cn"
            for code_point in range(sys.maxunicode + 1)
        ]
    )
    for span in _RECENT_UNICODE_RANGES:
        first, _, last = span.partition("-")
        mask[int(first, 16) : int(last or first, 16) + 1] = False
    return mask

"""Content-defined chunking that assigns the same key to identical byte windows.

A window's anchor is the minimum hash of its n-grams, as in Schleimer, Wilkerson and Aiken, "Winnowing" (2003).
It depends only on the window's bytes, and adjacent windows usually share it.
"""

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    run_start_mask,
    eight_byte_view,
    mix64,
    concat_ranges,
)

ANCHOR_RUNS_TYPE = "array<struct<anchor: bigint, first: int, windows: int>>"


def anchor_runs(texts: pa.Array, window: int, gram: int) -> pa.ListArray:
    """Group each text's consecutive windows into runs that share an ``anchor``.

    ``first`` is the offset of a run's first window and ``windows`` is its window count, at most ``window``. Every
    window belongs to exactly one run. If a window occurs twice, even with overlap, at least two runs have its anchor.
    """
    text_bytes = RaggedArray.from_bytes(texts)
    hashes = _hash_ngrams(text_bytes.values, gram)
    anchors = _sliding_minimum(hashes, window - gram + 1)
    is_run_start = run_start_mask(anchors)
    is_run_start[text_bytes.starts[text_bytes.starts < len(anchors)]] = True
    # In periodic text, the minimum can slide out of the window and be replaced by an equal hash. Split such runs once.
    ties = (
        np.flatnonzero((hashes[: len(anchors)] == anchors)[:-1] & ~is_run_start[1:]) + 1
    )
    is_run_start[
        ties[run_start_mask(np.flatnonzero(is_run_start).searchsorted(ties))]
    ] = True
    starts = np.flatnonzero(is_run_start)
    ends = np.minimum(
        np.append(starts, len(anchors))[1:],
        text_bytes.offsets[text_bytes.rows_of(starts) + 1] - window + 1,
    )

    # Drop runs whose windows all cross a text boundary, and split long runs from periodic text into chunks.
    chunk_counts = np.maximum(ends - starts + window - 1, 0) // window
    starts = concat_ranges(starts, chunk_counts, window)
    ends = np.repeat(ends, chunk_counts)
    columns = {
        "anchor": anchors[starts].view(np.int64),
        "first": starts - text_bytes.offsets[text_bytes.rows_of(starts)],
        "windows": np.minimum(ends - starts, window),
    }
    runs = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.ListArray.from_arrays(np.searchsorted(starts, text_bytes.offsets), runs)


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash every n-gram of ``gram`` bytes. Each iteration combines two hashes into the hash of a longer n-gram."""
    span = 8 if gram >= 8 else 1
    hashes = mix64(
        eight_byte_view(data)[: max(len(data) - 7, 0)].copy()
        if gram >= 8
        else data.astype(np.uint64)
    )
    while span < gram:
        step = min(span, gram - span)
        hashes = hashes[:-step] * (GOLDEN_GAMMA + np.uint64(2 * span)) + hashes[step:]
        span += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values

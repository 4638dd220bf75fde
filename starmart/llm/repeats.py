"""Exact substring deduplication across a corpus, using suffix arrays over content-defined shards.

The goal follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022). A *window* is a
substring of ``length`` bytes. Identical windows have the same anchor, so partitioning text fragments by anchor lets
each shard be processed independently. Each shard's suffixes are sorted by external induced sorting, and a window is
repeated if its suffix has a common prefix of at least ``length`` bytes with an adjacent suffix.

Three optimizations limit shard size and skew. An anchor that occurs once cannot be part of a repeat, so its fragment
is not shuffled. Identical fragments are aggregated into one row with a count before the shuffle. Anchors that are still
skewed, such as those at the boundary of a very common passage, are split using longer anchors, down to single windows.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    lit,
)

from starmart.llm.anchors import ANCHOR_RUNS_TYPE, anchor_runs
from starmart.llm.arrays import RaggedArray, run_start_mask, repeat_indices
from starmart.llm.columns import text_bytes
from starmart.llm.induced_sort import sort_suffixes_descending
from starmart.llm.lookups import select_keyed_texts, text_key, join_results
from starmart.llm.spill import SpillStorage, SpillBuffer, external_sort
from starmart.llm.tasks import map_batches, apply_text_udf
from starmart.operators.frames import (
    estimate_size_bytes,
    get_shuffle_partitions,
    union_all,
)
from starmart.operators.joins import KeyBloomFilter, skew_join
from starmart.storage.scratch import (
    freeing_shuffles,
    create_scratch_folder,
    materialize,
    stashed,
)

# Approximate fraction of a window not covered by its anchor, for the initial split and each later one.
_ANCHOR_SLACK = (5 / 8, 1 / 6, 1 / 25, 0)
_MIN_CROWD = 1_000
# Stored fragment bytes per shard. Bounds a sort's memory use outside its queues and the cost of a task retry.
_SHARD_BYTES = 64 << 20
# Terminates each fragment in a shard's text. It is outside the byte range, so no window can match across it.
_SEPARATOR = 256


def remove_repeated_substrings(
    docs: DataFrame, length: int = 200, memory_bytes: int = 32 << 20
) -> DataFrame:
    """Add ``removed_spans`` (byte offsets of the maximal repeated spans) and ``kept`` (the remaining bytes).

    A byte of the UTF-8 ``text`` is removed if it is part of a ``length``-byte substring that also occurs at another
    position, in any row. All occurrences are removed, so no tie-breaking is needed, and a span may split a multi-byte
    character. Duplicate rows count as repeats, and ``doc_id`` may be null or non-unique. Null text is treated as empty,
    text shorter than ``length`` is unchanged, and empty input returns no rows. Existing output columns are replaced.

    Each task uses a few queues and buffers, each of which spills to the shared scratch folder above ``memory_bytes``.
    """
    if length < 1:
        raise ValueError("length must be positive")
    with freeing_shuffles(docs.sparkSession):
        repeated_windows = _find_repeated_windows(
            select_keyed_texts(docs), length, memory_bytes
        )

    def remove_repeats(texts: pa.Array, edges: pa.Array) -> pa.Array:
        return _remove_spans(texts, edges, length)

    remove_udf = arrow_udf(
        remove_repeats, "removed_spans array<struct<start: int, end: int>>, kept binary"
    ).asNondeterministic()
    rows = join_results(docs, repeated_windows, text_key()).select(
        "row", remove_udf(text_bytes("row.text"), "edges").alias("cut")
    )
    output_row = (
        col("row")
        .withField("removed_spans", col("cut.removed_spans"))
        .withField("kept", col("cut.kept"))
    )
    return rows.select(output_row.alias("row")).select("row.*")


def _find_repeated_windows(
    texts: DataFrame, length: int, memory_bytes: int
) -> DataFrame:
    """Return the run boundaries (``edges``) for each text that may contain repeated windows.

    A window is repeated if and only if an odd number of edges are at or before its start offset.
    """
    gram_lengths = sorted({length - int(length * slack) for slack in _ANCHOR_SLACK})
    candidates = _find_shared_anchor_runs(texts, length, gram_lengths[0])
    candidate_texts = (
        KeyBloomFilter(candidates.select(*text_key()))
        .passed(texts)
        .join(candidates, list(text_key()))
    )
    fragments = _build_fragments(
        candidate_texts.withColumns({"first": lit(0), "copies": lit(1)}), length
    )
    shards = max(
        get_shuffle_partitions(texts.sparkSession),
        estimate_size_bytes(fragments) // _SHARD_BYTES,
    )
    unique_runs = _unique_windows(
        _split_skewed_anchors(fragments, length, gram_lengths[1:], shards),
        length,
        shards,
        memory_bytes,
    )

    # Unique runs are contained in candidate runs, so adding their edges flips the parity and excludes them.
    edges = candidates.selectExpr(
        *text_key(),
        "flatten(transform(runs, r -> array(r.first, r.first + r.windows))) edges",
    )
    return materialize(
        edges.union(unique_runs)
        .groupBy(*text_key())
        .agg(flatten(collect_list("edges")).alias("edges"))
    )


def _with_anchor_runs(texts: DataFrame, length: int, gram: int) -> DataFrame:
    find_runs = partial(anchor_runs, window=length, gram=gram)
    return texts.withColumn(
        "runs", apply_text_udf(texts.sparkSession, find_runs, ANCHOR_RUNS_TYPE, 1 << 16)
    )


def _find_shared_anchor_runs(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """Return each text's window ``runs`` whose anchor occurs more than once in the corpus, omitting texts with none."""
    with stashed(_with_anchor_runs(texts, length, gram).drop("text")) as anchored:
        runs = anchored.select(*text_key(), inline("runs"))
        shared_anchors = materialize(
            runs.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        candidates = skew_join(
            KeyBloomFilter(shared_anchors).passed(runs),
            shared_anchors,
            ["anchor"],
            "left_semi",
        )
        return materialize(
            candidates.groupBy(*text_key()).agg(
                expr("collect_set(struct(anchor, first, windows)) AS runs")
            )
        )


def _build_fragments(texts: DataFrame, length: int) -> DataFrame:
    """Extract the text fragment of each run and deduplicate by anchor and text.

    ``id``, ``version`` and ``first`` identify the source location only when ``copies`` is 1.
    """
    schema = "anchor bigint, text binary, copies bigint, id bigint, version bigint, first int"
    fragments = map_batches(texts, partial(_extract_fragments, length=length), schema)
    location_aggs = [F.min(name).alias(name) for name in ("id", "version", "first")]
    return materialize(
        fragments.groupBy("anchor", "text").agg(
            F.sum("copies").alias("copies"), *location_aggs
        )
    )


def _split_skewed_anchors(
    fragments: DataFrame, length: int, gram_lengths: list[int], shards: int
) -> DataFrame:
    """Use longer n-grams to split anchors that have over a quarter of the average fragment count per shard."""
    skew_threshold = max(_MIN_CROWD, fragments.count() // (4 * shards))
    balanced_parts = []
    for gram in gram_lengths:
        # Safe to broadcast: the threshold allows at most four skewed anchors per shard.
        skewed = broadcast(
            materialize(
                fragments.groupBy("anchor")
                .count()
                .filter(col("count") > skew_threshold)
            )
        )
        if skewed.isEmpty():
            break
        balanced_parts.append(fragments.join(skewed, "anchor", "left_anti"))
        fragments = _build_fragments(
            _with_anchor_runs(
                fragments.join(skewed, "anchor", "left_semi"), length, gram
            ),
            length,
        )
    return union_all([*balanced_parts, fragments])


def _unique_windows(
    fragments: DataFrame, length: int, shards: int, memory_bytes: int
) -> DataFrame:
    """Return the text key and the start and end ``edges`` of each run of candidate windows that occur only once."""
    spark = fragments.sparkSession
    # Skip sorting anchors whose fragments are all duplicated, since all of their windows are repeated.
    candidates = KeyBloomFilter(fragments.filter("copies = 1").select("anchor")).passed(
        fragments
    )
    partitioned = candidates.repartition(shards, "anchor")
    partitioned = partitioned.withColumn(
        "fewest", F.min("copies").over(Window.partitionBy("anchor"))
    ).filter("fewest = 1")
    sort_shard = partial(
        _sort_shard,
        length=length,
        folder=create_scratch_folder(spark, "spill").uri(),
        memory_bytes=memory_bytes,
    )
    runs = map_batches(
        partitioned, sort_shard, "id bigint, version bigint, start int, end int"
    )
    return runs.select("id", "version", array("start", "end").alias("edges"))


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[list]:
    for batch in batches:
        texts = RaggedArray.from_bytes(batch["text"])
        runs = batch["runs"].flatten()
        row_indices = repeat_indices(batch["runs"].value_lengths().to_numpy())
        run_offsets = runs.field("first").to_numpy()
        starts = texts.starts[row_indices] + run_offsets
        ends = starts + runs.field("windows").to_numpy() + length - 1
        data = texts.values.tobytes()
        fragments = [
            data[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
        source_columns = [
            batch[name].to_numpy()[row_indices]
            for name in ("copies", "id", "version", "first")
        ]
        yield [
            runs.field("anchor"),
            fragments,
            *source_columns[:-1],
            source_columns[-1] + run_offsets,
        ]


def _sort_shard(
    batches: Iterator[pa.RecordBatch], length: int, folder: str, memory_bytes: int
) -> Iterator[tuple]:
    """Suffix-sort a partition's concatenated fragments and yield runs of unique windows in single-copy fragments."""
    metadata_blocks = [np.zeros((5, 0), np.int64)]

    def iter_symbols() -> Iterator[np.ndarray]:
        for batch in batches:
            fragments = RaggedArray.from_bytes(batch["text"])
            source_columns = [
                batch[name].to_numpy() for name in ("id", "version", "first", "copies")
            ]
            metadata_blocks.append(np.stack([*source_columns, fragments.lengths]))
            yield np.insert(
                fragments.values.astype(np.uint16), fragments.offsets[1:], _SEPARATOR
            )

    with SpillStorage(folder, memory_bytes) as storage:
        text = SpillBuffer(storage, iter_symbols()).whole(np.uint16)
        ids, versions, source_offsets, copies, sizes = np.concatenate(
            metadata_blocks, axis=1
        )
        shard = RaggedArray.from_lengths(text, sizes + 1)
        is_candidate = SpillBuffer(
            storage,
            _iter_window_masks(
                sizes, np.where(copies == 1, sizes - length + 1, 0), storage.block
            ),
        ).whole(bool)
        unmatched = _find_unmatched_suffixes(
            sort_suffixes_descending(text, storage), length
        )
        for (positions,) in external_sort(
            storage, (suffixes[None, is_candidate[suffixes]] for suffixes in unmatched)
        ):
            run_starts = np.flatnonzero(
                run_start_mask(positions - np.arange(len(positions)))
            )
            row_indices = shard.rows_of(positions[run_starts])
            offsets = (
                source_offsets[row_indices]
                + positions[run_starts]
                - shard.starts[row_indices]
            )
            yield ids[row_indices], versions[row_indices], offsets, offsets + np.diff(
                run_starts, append=len(positions)
            )


def _iter_window_masks(
    sizes: np.ndarray, windows: np.ndarray, block: int
) -> Iterator[np.ndarray]:
    """Yield boolean masks over a shard's symbols that select the first ``windows`` positions of each fragment."""
    run_lengths = np.stack([windows, sizes + 1 - windows], axis=1)
    for counts in np.array_split(run_lengths, len(sizes) // block + 1):
        yield np.repeat(np.tile([True, False], len(counts)), counts.ravel())


def _find_unmatched_suffixes(
    blocks: Iterable[np.ndarray], length: int
) -> Iterator[np.ndarray]:
    """Yield positions of sorted suffixes whose longest common prefix (LCP) with each neighbour is below ``length``."""
    pending = np.zeros((2, 0), np.int64)
    for block in blocks:
        positions, lcp = np.concatenate([pending, block], axis=1)
        yield positions[np.flatnonzero((lcp[:-1] < length) & (lcp[1:] < length))]
        pending = block[:, -1:]
    yield pending[0, pending[1] < length]


def _remove_spans(texts: pa.Array, edges: pa.ListArray, length: int) -> pa.StructArray:
    all_edges = RaggedArray.from_lengths(
        edges.flatten().to_numpy(), edges.value_lengths().fill_null(0).to_numpy()
    )
    results = []
    for text, window_edges in zip(
        RaggedArray.from_bytes(texts), all_edges, strict=True
    ):
        spans = _edges_to_byte_spans(window_edges, length) if len(window_edges) else []
        bounds = [0, *chain(*spans), len(text)]
        results.append(
            (spans, b"".join(text[start:end] for start, end in batched(bounds, 2)))
        )
    span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
    return pa.array(
        results, pa.struct({"removed_spans": pa.list_(span_type), "kept": pa.binary()})
    )


def _edges_to_byte_spans(
    window_edges: np.ndarray, length: int
) -> list[tuple[int, int]]:
    """Convert window edges to merged byte spans, ignoring edges that occur an even number of times."""
    values, counts = np.unique(window_edges, return_counts=True)
    spans: list[tuple[int, int]] = []
    for start, end in batched(values[counts % 2 == 1].tolist(), 2):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end + length - 1))
    return spans

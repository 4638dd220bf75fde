"""Exact Jaccard similarity join and clustering of documents by word shingles, using size-banded tiles.

1. Count all shingles in a fixed-size sketch. The counts only order shingles, rarest first, and never affect the result.
2. Block on the rarest shingles: matching sets share one in some size band. All documents with the same blocking key
   join the canopy of the smallest id among them (the leader), so a cluster of near-duplicates is compared once rather
   than once per shared shingle.
3. Split canopies into tiles of bounded size. Within a tile, bitmaps prune pairs before any text is shuffled, and the
   remaining candidates are verified by intersecting sorted arrays.
4. For a canopy that spans several tiles, match within each tile first. Only documents still outside its largest
   component are then compared across tiles, so a very large cluster takes linear work and no match is missed.

Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle width yields one
shingle. A text that is null or has no words yields the empty set and matches nothing. Texts are never truncated.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starmart.llm import bitmap_tiles
from starmart.llm.arrays import RaggedArray, lengths_to_offsets
from starmart.llm.columns import text_bytes
from starmart.llm.lookups import exclude_doc_ids
from starmart.llm.tasks import map_batches, apply_text_udf, iter_slices
from starmart.llm.words import shingles, hash_whitespace_tokens
from starmart.operators.components import connected_components
from starmart.operators.frames import union_all
from starmart.operators.joins import KeyBloomFilter, skew_join
from starmart.storage.scratch import freeing_shuffles, materialize

_CELLS = 1 << bitmap_tiles.CELL_BITS
_SKETCH_PARTS = 1 << 10
_SHINGLES_PER_BLOCK = 1 << 19
_TILES_PER_LEADER = 1 << 10
_CANOPY = ["leader", "band"]
_LINKABLE = "size > 0 AND doc_id IS NOT NULL"


class SimilarityJoinResult(NamedTuple):
    """Matching pairs of distinct shingle sets, and the mapping from documents to those sets.

    ``pairs`` has ``left_id``, ``right_id`` and ``similarity``. ``members`` has one row per document: ``doc_id``,
    ``n_shingles``, ``n_links`` and ``representative_id``, the id under which its set appears in ``pairs``.
    """

    pairs: DataFrame
    members: DataFrame


def similarity_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, block_docs: int = 128
) -> SimilarityJoinResult:
    """Return every matching pair with its exact similarity, using the rules of ``find_similarity_components``.

    Rows with identical shingle sets are represented by their smallest id, so duplicates are never expanded into pairs.
    ``n_links`` counts all other rows that a row matches, including its duplicates. Each row is matched on its own
    text, even if its id is duplicated. A row with a null id or no words has no matches and no representative. The
    number of pairs is quadratic in the size of a near-duplicate cluster, so prefer ``find_similarity_components`` when
    only the clusters are needed.
    """
    with freeing_shuffles(docs.sparkSession):
        return _build_join(docs, width, threshold, block_docs).pairs_and_members()


def find_similarity_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, block_docs: int = 128
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents match if the Jaccard similarity of their sets of ``width``-word shingles is greater than or equal to
    ``threshold``. Rows that share an id are treated as one document with their combined matches, and each gets an
    output row. A null id matches nothing and has a null component. Other columns are ignored, and empty input returns
    no rows. A tile holds at most about twice ``block_docs`` documents, and fewer if they are long.
    """
    with freeing_shuffles(docs.sparkSession):
        return _build_join(docs, width, threshold, block_docs).components()


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows with the smallest ``doc_id`` in each component, and those with a null id, unchanged."""
    components = find_similarity_components(docs, width, threshold)
    return exclude_doc_ids(docs, components.filter("component_id != doc_id"))


@dataclass(frozen=True)
class _JaccardJoin:
    texts: DataFrame
    width: int
    threshold: Fraction
    block_docs: int

    def components(self) -> DataFrame:
        signatures = materialize(self._signatures())
        linkable = signatures.filter(_LINKABLE)
        distinct_sets = materialize(_deduplicate_sets(linkable).drop("copies"))
        members = materialize(self._canopy_members(linkable, distinct_sets))

        representatives = distinct_sets.selectExpr("digest", "doc_id AS dst")
        duplicate_edges = skew_join(
            linkable.selectExpr("doc_id AS src", "digest"), representatives, ["digest"]
        ).select("src", "dst")
        initial_components = connected_components(
            self._links(_build_intra_block_tiles(members)).union(duplicate_edges)
        )
        labelled = _with_labels(signatures.select("doc_id", "size"), initial_components)

        oversized = members.filter("canopy_size > capacity")
        if not oversized.isEmpty():
            merged = connected_components(
                self._links(
                    _build_cross_block_tiles(
                        materialize(_with_labels(oversized, initial_components))
                    )
                )
            )
            labelled = skew_join(
                materialize(labelled), merged.toDF("label", "merged"), ["label"], "left"
            )
            labelled = labelled.withColumn("label", coalesce("merged", "label"))
        return labelled.selectExpr(
            "doc_id", "size AS n_shingles", "label AS component_id"
        )

    def pairs_and_members(self) -> SimilarityJoinResult:
        signatures = materialize(self._signatures())
        linkable = signatures.filter(_LINKABLE)
        distinct_sets = materialize(_deduplicate_sets(linkable))
        # Give each set its own label so that none are treated as already connected and all block pairs are compared.
        canopy_members = materialize(
            self._canopy_members(
                linkable,
                distinct_sets.drop("copies").withColumn("label", xxhash64("digest")),
            )
        )
        schema = "left binary, right binary, similarity double"
        pairs = materialize(
            self._verified(
                _build_cross_block_tiles(canopy_members), _score_tile_pairs, schema
            ).distinct()
        )
        for side in ("left", "right"):
            id_lookup = distinct_sets.selectExpr(
                f"digest AS {side}", f"doc_id AS {side}_id", f"copies AS {side}_copies"
            )
            pairs = materialize(skew_join(pairs, id_lookup, [side]))
        ordered_ids = (
            "least(left_id, right_id) AS left_id",
            "greatest(left_id, right_id) AS right_id",
        )

        matches = pairs.selectExpr(
            "stack(2, left, right_copies, right, left_copies) AS (digest, copies)"
        )
        match_counts = matches.groupBy("digest").agg(F.sum("copies").alias("partners"))
        set_stats = distinct_sets.join(match_counts, "digest", "left").selectExpr(
            "digest",
            "doc_id AS representative_id",
            "copies - 1 + coalesce(partners, 0) AS n_links",
        )
        doc_stats = skew_join(
            linkable.select("doc_id", "size", "digest"),
            materialize(set_stats),
            ["digest"],
        )
        members = union_all(
            [
                doc_stats,
                signatures.filter(f"NOT ({_LINKABLE})").select("doc_id", "size"),
            ]
        )
        return SimilarityJoinResult(
            pairs.selectExpr(*ordered_ids, "similarity"),
            members.selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(n_links, 0) AS n_links",
                "representative_id",
            ),
        )

    @cached_property
    def _cell_ranks(self) -> Broadcast:
        """Broadcast the frequency rank of each sketch cell (4 MB regardless of corpus size)."""
        schema = "part int, counts binary"
        sketches = map_batches(
            self.texts.select("text"),
            partial(_count_shingles, width=self.width),
            schema,
        )
        counts = np.zeros((_SKETCH_PARTS, _CELLS // _SKETCH_PARTS), np.int64)
        for part, buffer in map_batches(
            sketches.repartition("part"), _merge_counts, schema
        ).collect():
            counts[part] = np.frombuffer(buffer, np.int64)
        ranks = np.empty(_CELLS, np.uint32)
        ranks[np.argsort(counts.ravel(), kind="stable")] = np.arange(_CELLS)
        return self.texts.sparkSession.sparkContext.broadcast(ranks)

    def _signatures(self) -> DataFrame:
        signature_fn = partial(
            _compute_signatures,
            width=self.width,
            ranks=self._cell_ranks,
            threshold=self.threshold,
        )
        result_type = "size bigint, digest binary, bitmap binary, keys array<bigint>"
        signature = apply_text_udf(self.texts.sparkSession, signature_fn, result_type)
        return self.texts.select("doc_id", signature.alias("signature")).select(
            "doc_id", "signature.*"
        )

    def _canopy_members(
        self, signatures: DataFrame, distinct_sets: DataFrame
    ) -> DataFrame:
        """Return the members of canopies with multiple distinct sets, with the canopy size and block ``capacity``."""
        doc_keys = signatures.select("doc_id", explode("keys").alias("key"))
        key_counts = doc_keys.groupBy("key").agg(
            F.min("doc_id").alias("leader"), count("*").alias("holders")
        )
        shared_keys = materialize(
            key_counts.filter("holders > 1").select("key", "leader")
        )
        doc_keys = materialize(
            KeyBloomFilter(shared_keys.select("key")).passed(doc_keys)
        )
        band = (
            col("key")
            .bitwiseAND((1 << bitmap_tiles.BAND_BITS) - 1)
            .cast("int")
            .alias("band")
        )
        members = (
            skew_join(doc_keys, shared_keys, ["key"])
            .select("leader", band, "doc_id")
            .distinct()
        )
        members = materialize(members.join(distinct_sets.drop("digest"), "doc_id"))
        canopy_sizes = (
            members.groupBy(*_CANOPY)
            .agg(count("*").alias("canopy_size"))
            .filter("canopy_size > 1")
        )
        capacity = expr(
            f"greatest(2, least({self.block_docs}, shiftright({_SHINGLES_PER_BLOCK}L, band)))"
        )
        return skew_join(members, canopy_sizes, _CANOPY).withColumn(
            "capacity", capacity
        )

    def _links(self, placed: DataFrame) -> DataFrame:
        """Return edges that connect the labels of all matching documents within each ``tile``."""
        return self._verified(placed, _connect_tiles, "src bigint, dst bigint")

    def _verified(
        self, placed: DataFrame, compare_fn: Callable[..., Iterator], result_schema: str
    ) -> DataFrame:
        """Prefilter each ``tile`` by bitmap, then join in the candidates' texts and verify them with ``compare_fn``."""
        prefilter_fn = partial(_prefilter_tiles, threshold=self.threshold)
        schema = "tile binary, doc_id bigint, size bigint, label bigint"
        candidates = materialize(
            map_batches(
                _gather_tiles(placed, "bitmap"), prefilter_fn, schema
            ).distinct()
        )
        candidate_texts = candidates.join(
            KeyBloomFilter(candidates.select("doc_id")).passed(self.texts), "doc_id"
        )
        verify_fn = partial(
            compare_fn,
            width=self.width,
            ranks=self._cell_ranks,
            threshold=self.threshold,
        )
        return map_batches(
            _gather_tiles(candidate_texts, "text"), verify_fn, result_schema
        )


def _build_join(
    docs: DataFrame, width: int, threshold: float, block_docs: int
) -> _JaccardJoin:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    return _JaccardJoin(
        texts, width, Fraction(threshold).limit_denominator(10**6), block_docs
    )


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with its smallest ``doc_id`` and its row count as ``copies``."""
    by_set = signatures.groupBy("digest", "size", "bitmap")
    return by_set.agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))


def _with_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.toDF("doc_id", "label"), "doc_id", "left")
    return labelled.withColumn("label", coalesce("label", "doc_id"))


def _block_id(num_blocks: Column, seed: int = 0) -> Column:
    return pmod(xxhash64("doc_id", "leader", lit(seed)), num_blocks)


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to up to two tiles and the leader to many, so that a cluster's tiles overlap and connect."""
    num_blocks = ceil(col("canopy_size") / col("capacity"))
    member_blocks = array_distinct(
        array(_block_id(num_blocks, 1), _block_id(num_blocks, 2))
    )
    leader_blocks = sequence(lit(0), least(num_blocks, lit(_TILES_PER_LEADER)) - 1)
    block_ids = when(col("doc_id") == col("leader"), leader_blocks).otherwise(
        member_blocks
    )
    assignments = members.withColumn("block", explode(block_ids))
    return assignments.withColumns(
        {"tile": concat_ws("/", *_CANOPY, "block"), "label": col("doc_id")}
    )


def _build_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks in a canopy, skipping pairs entirely within its largest component.

    Blocks of documents outside that component are numbered first.
    """
    component_sizes = members.groupBy(*_CANOPY, "label").count()
    largest = component_sizes.groupBy(*_CANOPY).agg(
        F.max(struct("count", "label")).alias("largest")
    )
    num_outer_blocks = ceil(
        (col("canopy_size") - col("largest.count")) / col("capacity")
    )
    num_inner_blocks = ceil(col("largest.count") / col("capacity"))
    in_largest = col("label") == col("largest.label")
    block_id = when(
        in_largest, num_outer_blocks + _block_id(num_inner_blocks)
    ).otherwise(_block_id(num_outer_blocks))
    partner_blocks = sequence(
        lit(0), num_outer_blocks - 1 + when(in_largest, 0).otherwise(num_inner_blocks)
    )
    assignments = (
        skew_join(members, largest, _CANOPY)
        .filter(num_outer_blocks > 0)
        .withColumn("partner", explode(partner_blocks))
    )
    return assignments.withColumn(
        "tile",
        concat_ws(
            "/", *_CANOPY, least(block_id, "partner"), greatest(block_id, "partner")
        ),
    )


def _gather_tiles(placed: DataFrame, payload: str) -> DataFrame:
    member = struct("size", "doc_id", "label", col(payload).alias("payload"))
    return placed.groupBy("tile").agg(sort_array(collect_list(member)).alias("members"))


def _count_shingles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    counts = np.zeros(_CELLS, np.int64)
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            np.add.at(
                counts,
                bitmap_tiles.get_sketch_cells(
                    shingles(hash_whitespace_tokens(batch["text"][rows]), width).values
                ),
                1,
            )
    parts = counts.reshape(_SKETCH_PARTS, -1)
    nonempty_parts = np.flatnonzero(parts.any(axis=1))
    yield nonempty_parts, [parts[part].tobytes() for part in nonempty_parts]


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, buffer in zip(*batch.to_pydict().values(), strict=True):
            totals[part] = totals.get(part, 0) + np.frombuffer(buffer, np.int64)
    yield list(totals), [total.tobytes() for total in totals.values()]


def _build_shingle_sets(
    texts: pa.Array, width: int, ranks: Broadcast
) -> list[np.ndarray]:
    return bitmap_tiles.build_ordered_sets(
        shingles(hash_whitespace_tokens(texts), width), ranks.value
    )


def _compute_signatures(
    texts: pa.Array, width: int, ranks: Broadcast, threshold: Fraction
) -> pa.StructArray:
    sets = _build_shingle_sets(texts, width, ranks)
    columns = {
        "size": [len(shingle_set) for shingle_set in sets],
        "digest": [xxhash.xxh3_128_digest(shingle_set) for shingle_set in sets],
        "bitmap": [bitmap_tiles.bitmap(shingle_set).tobytes() for shingle_set in sets],
        "keys": [
            bitmap_tiles.compute_blocking_keys(shingle_set, threshold)
            for shingle_set in sets
        ],
    }
    return pa.record_batch(columns).to_struct_array()


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over tiles as tuples of their members' sizes, ids, labels and payloads."""
    members = batch["members"].flatten()
    offsets = lengths_to_offsets(batch["members"].value_lengths().to_numpy())
    numeric_cols = [
        members.field(name).to_numpy() for name in ("size", "doc_id", "label")
    ]
    return zip(
        *(
            RaggedArray(column, offsets)
            for column in (*numeric_cols, members.field("payload"))
        ),
        strict=True,
    )


def _prefilter_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[tuple]:
    """Reduce each tile to the candidate groups that pass the bitmap filter.

    Groups are keyed by a hash of their members, so a group that appears in several canopies is verified only once.
    """
    for batch in batches:
        candidates = []
        for sizes, ids, labels, payloads in _iter_tiles(batch):
            bitmaps = [
                np.frombuffer(buffer, np.uint64) for buffer in payloads.to_pylist()
            ]
            groups = bitmap_tiles.find_candidate_groups(
                sizes, bitmaps, labels, threshold
            )
            for group in set(groups.tolist()) - {-1}:
                members = np.stack([ids, sizes, labels], axis=1)[groups == group]
                group_key = xxhash.xxh3_128_digest(members)
                candidates += [(group_key, *member) for member in members.tolist()]
        if candidates:
            yield map(list, zip(*candidates, strict=True))


def _connect_tiles(
    batches: Iterator[pa.RecordBatch], width: int, ranks: Broadcast, threshold: Fraction
) -> Iterator[tuple]:
    for batch in batches:
        edges = set()
        for _, _, labels, texts in _iter_tiles(batch):
            sets = _build_shingle_sets(texts, width, ranks)
            # A duplicated id joins to all of its texts regardless of size, so drop empty sets and re-sort.
            order = sorted(
                (i for i in range(len(sets)) if len(sets[i])),
                key=lambda i: len(sets[i]),
            )
            new_labels = bitmap_tiles.compute_component_labels(
                [sets[i] for i in order], labels[order], threshold
            )
            edges.update(
                edge
                for edge in zip(labels[order], new_labels, strict=True)
                if edge[0] != edge[1]
            )
        if edges:
            yield map(list, zip(*edges, strict=True))


def _score_tile_pairs(
    batches: Iterator[pa.RecordBatch], width: int, ranks: Broadcast, threshold: Fraction
) -> Iterator[tuple]:
    """Yield each tile's matching pairs as two set digests, in sorted order, and their similarity."""
    for batch in batches:
        for _, _, _, texts in _iter_tiles(batch):
            sets = sorted(
                filter(len, _build_shingle_sets(texts, width, ranks)), key=len
            )
            by_digest = {
                xxhash.xxh3_128_digest(shingle_set): shingle_set for shingle_set in sets
            }
            digests = list(by_digest)
            matches = bitmap_tiles.find_similar_pairs(
                list(by_digest.values()), threshold
            )
            if pairs := [
                (*sorted([digests[left], digests[right]]), similarity)
                for left, right, similarity in matches
            ]:
                yield map(list, zip(*pairs, strict=True))

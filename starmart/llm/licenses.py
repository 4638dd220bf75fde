"""License notice detection: MinHash LSH retrieves candidate templates, and exact shingle containment verifies them.

Texts and templates are compared as 3-word shingles, ignoring case and punctuation. Each template is assigned a level
whose block size, ``2 ** level`` shingles, is roughly the template's length. A window is two consecutive blocks, so
windows overlap by half and every notice fits entirely within one. This gives a lower bound on the Jaccard similarity of
a matching window, which determines the number of LSH bands. No shuffle is required.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    lit,
    sort_array,
    try_element_at,
)

from starmart.llm.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    RaggedArray,
    mix64,
    concat_ranges,
)
from starmart.llm.license_templates import (
    INCLUDES,
    KINDS,
    STANDARD_TEMPLATES,
    LicenseTemplate,
)
from starmart.llm.tasks import apply_text_udf
from starmart.llm.words import hash_alphanumeric_tokens, shingles

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2

_NO_HASH = np.uint32(0xFFFFFFFF)
_MATCHES_TYPE = "array<struct<first_word: int, end_word: int, license: string, kind: string, containment: double>>"
_MATCH_FIELDS = (pa.int32(), pa.int32(), pa.string(), pa.string(), pa.float64())


class LicenseMatch(NamedTuple):
    """A detected license notice, with its word span and the fraction of the template's shingles it contains."""

    first_word: int
    end_word: int
    license: str
    kind: str
    containment: float


@dataclass(frozen=True)
class _Pattern:
    """A template's shingle set. A match requires ``needed`` of its ``shingles`` within ``reach`` consecutive ones."""

    template: LicenseTemplate
    shingles: frozenset[int]
    needed: int
    reach: int

    @property
    def level(self) -> int:
        return max(self.reach - 2, 0).bit_length()

    @property
    def least_similarity(self) -> float:
        return self.needed / ((2 << self.level) + len(self.shingles) - self.needed)


def compute_num_bands(similarity: float, probability: float) -> int:
    """Return the minimum number of LSH bands for sets with this similarity to collide with at least ``probability``."""
    miss_per_band = 1 - similarity**ROWS_PER_BAND
    return math.ceil(math.log(1 - probability, miss_per_band)) if miss_per_band else 1


class TemplateIndex:
    """LSH index that finds, with at least ``probability``, each span that meets the ``containment`` threshold."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        containment: float = 0.8,
        probability: float = 0.999,
    ):
        if not (0 < containment <= 1 and 0 < probability < 1):
            raise ValueError(
                "containment must be above 0 and at most 1, and probability between 0 and 1"
            )
        words = hash_alphanumeric_tokens(
            pa.array([template.text for template in templates], pa.string())
        )
        if (words.lengths < SHINGLE_WORDS).any():
            raise ValueError(f"a template needs at least {SHINGLE_WORDS} words")
        hashes = shingles(words, SHINGLE_WORDS)
        self._patterns = []
        for template, row in zip(templates, hashes, strict=True):
            shingle_set = frozenset(row.tolist())
            min_overlap = math.ceil(round(containment * len(shingle_set), 9))
            self._patterns.append(
                _Pattern(template, shingle_set, min_overlap, len(row) + len(row) // 4)
            )

        # For each band and level, index the signatures of the templates that use that band.
        levels = np.array([pattern.level for pattern in self._patterns], int)
        num_bands = np.array(
            [
                compute_num_bands(pattern.least_similarity, probability)
                for pattern in self._patterns
            ],
            int,
        )
        self._tables: list[dict[int, tuple[np.ndarray, HashIndex]]] = []
        for band in range(num_bands.max(initial=0)):
            permuted = _permute_hashes(hashes.values.astype(np.uint32), band)
            signatures = _band_signatures(
                np.minimum.reduceat(permuted, hashes.starts, axis=1)
            )
            ids_by_level = {
                level: np.flatnonzero((levels == level) & (num_bands > band))
                for level in set(levels[num_bands > band])
            }
            self._tables.append(
                {
                    level: (ids, HashIndex(signatures[ids]))
                    for level, ids in ids_by_level.items()
                }
            )
        self._longest_block = 1 << levels.max(initial=0)

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's matches in position order, resolving overlaps in favour of the most matched shingles."""
        hashes = shingles(hash_alphanumeric_tokens(texts), SHINGLE_WORDS)
        matches_by_text: list[dict[LicenseMatch, int]] = [
            {} for _ in range(len(hashes))
        ]
        for row, start, template_id in set(self._candidates(hashes)):
            pattern = self._patterns[template_id]
            matches_by_text[row].update(
                _verified(
                    pattern,
                    hashes[row][start : start + (2 << pattern.level)].tolist(),
                    start,
                )
            )
        match_type = pa.struct(zip(LicenseMatch._fields, _MATCH_FIELDS, strict=True))
        return pa.array(
            [_select_best_matches(matches) for matches in matches_by_text],
            pa.list_(match_type),
        )

    def _candidates(self, hashes: RaggedArray) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, window start, template index) for each window that collides with a template in a band."""
        # Pad texts to whole blocks so that their windows do not depend on adjacent texts in the batch. Column j of
        # the grid is the j-th block of the largest size, so merging rows pairwise advances to the next level.
        block_size = self._longest_block
        padded_lengths = -(-hashes.lengths // block_size) * block_size
        padded = RaggedArray.from_lengths(
            np.zeros(padded_lengths.sum(), np.uint32), padded_lengths
        )
        padded.values[concat_ranges(padded.starts, hashes.lengths)] = hashes.values
        grid = padded.values.reshape(-1, block_size).T.copy()
        last_columns = padded.offsets[1:][padded_lengths > 0] // block_size - 1

        for band, tables in enumerate(self._tables):
            minhashes = _permute_hashes(grid, band)
            for level in range(max(tables) + 1):
                minhashes = (
                    np.minimum(minhashes[:, ::2], minhashes[:, 1::2])
                    if level
                    else minhashes
                )
                if level not in tables:
                    continue
                next_minhashes = np.empty_like(minhashes)
                next_minhashes[:, :-1], next_minhashes[:, -1, :-1] = (
                    minhashes[:, 1:],
                    minhashes[:, 0, 1:],
                )
                next_minhashes[:, -1, last_columns] = _NO_HASH
                template_ids, index = tables[level]
                windows, hits = index.find(
                    _band_signatures(
                        np.minimum(minhashes, next_minhashes, out=next_minhashes)
                    ).ravel()
                )
                if len(windows):
                    sub_block, column = np.divmod(windows, grid.shape[1])
                    starts = column * block_size + (sub_block << level)
                    rows = padded.rows_of(starts)
                    yield from map(
                        tuple,
                        np.stack(
                            [rows, starts - padded.starts[rows], template_ids[hits]], 1
                        ).tolist(),
                    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    containment: float = 0.8,
    probability: float = 0.999,
) -> DataFrame:
    """Add ``license_matches``, the sorted distinct ``licenses`` and the most restrictive ``license_kind``.

    Existing columns with those names are replaced. Each ``text`` is scanned independently and in full, so duplicate
    rows and empty input need no special handling. A null or empty text has no matches and a null kind. If several
    templates tie on a notice, all are listed.
    """
    index = docs.sparkSession.sparkContext.broadcast(
        TemplateIndex(templates, containment, probability)
    )
    matches = apply_text_udf(
        docs.sparkSession, lambda texts: index.value.search(texts), _MATCHES_TYPE
    )
    kinds = array_intersect(lit(list(KINDS)), col("license_matches.kind"))
    licenses = sort_array(array_distinct("license_matches.license"))
    summary = {"licenses": licenses, "license_kind": try_element_at(kinds, lit(-1))}
    return docs.withColumn("license_matches", matches).withColumns(summary)


def _permute_hashes(hashes: np.ndarray, band: int) -> np.ndarray:
    """Apply each of a band's permutations to the hashes. The padding value 0 always maps to the maximum value."""
    seeds = (
        np.arange(band * ROWS_PER_BAND, (band + 1) * ROWS_PER_BAND, dtype=np.uint64)
        + GOLDEN_GAMMA
    )
    permuted = np.multiply.outer(mix64(seeds).astype(np.uint32) | 1, hashes)
    return np.invert(permuted, out=permuted)


def _band_signatures(minhashes: np.ndarray) -> np.ndarray:
    signatures = minhashes[0] * GOLDEN_GAMMA.astype(np.uint32)
    for row in minhashes[1:]:
        signatures += row
        signatures *= GOLDEN_GAMMA.astype(np.uint32)
    return signatures


def _verified(
    pattern: _Pattern, window: list[int], start: int
) -> Iterator[tuple[LicenseMatch, int]]:
    """Yield each span of the window that meets the containment threshold, with its exact count of matched shingles."""
    hits = [pos for pos, shingle in enumerate(window) if shingle in pattern.shingles]
    for index, first_hit in enumerate(hits[: max(len(hits) - pattern.needed + 1, 0)]):
        span_hits = [pos for pos in hits[index:] if pos < first_hit + pattern.reach]
        count = len({window[pos] for pos in span_hits})
        if count >= pattern.needed:
            span = (start + first_hit, start + span_hits[-1] + SHINGLE_WORDS)
            yield LicenseMatch(
                *span,
                pattern.template.license,
                pattern.template.kind,
                count / len(pattern.shingles),
            ), count


def _select_best_matches(shingle_counts: dict[LicenseMatch, int]) -> list[LicenseMatch]:
    """Drop matches that overlap a better match or an earlier duplicate, or are subsumed by another matched license."""
    best_by_word: dict[int, tuple[tuple, set[str]]] = {}
    selected = []
    for *rank, match in sorted(
        (-count, -match.containment, match) for match, count in shingle_counts.items()
    ):
        span = range(match.first_word, match.end_word)
        overlaps = [best_by_word[pos] for pos in span if pos in best_by_word]
        if all(
            best_rank == rank and match.license not in licenses
            for best_rank, licenses in overlaps
        ):
            selected.append(match)
            for pos in span:
                best_by_word.setdefault(pos, (rank, set()))[1].add(match.license)
    subsumed = {INCLUDES.get(match.license) for match in selected}
    return sorted(match for match in selected if match.license not in subsumed)

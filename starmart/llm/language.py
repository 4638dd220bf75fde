"""Language identification using hyperdimensional profiles.

Follows Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter has a fixed random
vector of +1/-1 values. A trigram vector is the element-wise product of its letter vectors, each rotated by its position
(binding). A text vector is the sum of its trigram vectors (bundling), and a language prototype is the sum of its text
vectors. Trigram counts within a text are log2-scaled so that a repeated line does not dominate the vector.

Cosine similarity grows with text size, and faster for small alphabets than for large ones. Training therefore also
estimates the expected score for each language and size class, and the filter requires a fraction of that score.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from starmart.llm.arrays import GOLDEN_GAMMA, run_start_mask, mix64, repeat_indices
from starmart.llm.columns import text_bytes, temp_column_name
from starmart.llm.tasks import map_batches, apply_text_udf, iter_slices
from starmart.llm.words import SPACE, normalise_code_points

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_POINT_BITS = 21
_SIZE_CLASSES = 16
_TRIGRAMS_PER_BATCH = 512
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained model with one row of ``prototypes`` and ``usual_scores`` (by size class) per language, sorted by name."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    usual_scores: np.ndarray

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's nearest language, cosine score, expected score for its size and ``has_letters`` flag."""
        vectors = encode_texts(texts, self.prototypes.shape[1])
        has_letters = vectors.any(axis=1)
        predictions, (scores, expected_scores) = np.full(
            len(texts), UNDETERMINED, object
        ), np.zeros((2, len(texts)))
        if self.languages:
            vectors = vectors[has_letters]
            norms = np.linalg.norm(vectors, axis=1)
            cosines = (
                vectors
                @ self.prototypes.T
                / np.outer(norms, np.linalg.norm(self.prototypes, axis=1))
            )
            closest = cosines.argmax(axis=1)
            predictions[has_letters] = np.array(self.languages, object)[closest]
            scores[has_letters] = cosines.max(axis=1).clip(0, 1)
            expected_scores[has_letters] = self.usual_scores[
                closest, _assign_size_classes(norms**2 / vectors.shape[1])
            ]
        fields = {
            "lang_pred": predictions,
            "score": scores,
            "usual_score": expected_scores,
            "has_letters": has_letters,
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))


def train_profiles(labelled: DataFrame, dimensions: int = 2048) -> LanguageProfiles:
    """Train one prototype per ``lang`` by summing the vectors of each row's full ``text``.

    Rows with no label or no letters are ignored, and duplicate rows count each time. Tasks emit one partial sum per
    language and size class. The sums are integers, so the result does not depend on partitioning.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")
    examples = labelled.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), text_bytes().alias("text")
    )
    schema = "lang string, size_class int, sums binary"
    partial_sums = map_batches(
        examples, partial(_sum_language_vectors, dimensions=dimensions), schema
    )
    totals = map_batches(
        partial_sums.repartition("lang", "size_class"), _merge_vector_sums, schema
    )
    sums = defaultdict(lambda: np.zeros((_SIZE_CLASSES, dimensions + 2)))
    for language, size_class, buffer in sorted(
        totals.limit(MAX_LANGUAGES * _SIZE_CLASSES + 1).collect()
    ):
        sums[language][size_class] = np.frombuffer(buffer, np.int64)
        _check_language_count(len(sums))
    prototypes = np.array(
        [lang_sums[:, :dimensions].sum(axis=0) for lang_sums in sums.values()]
    ).reshape(-1, dimensions)
    return LanguageProfiles(
        tuple(sums),
        prototypes,
        np.array([_compute_expected_scores(lang_sums) for lang_sums in sums.values()]),
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine similarity, 0 to 1), replacing existing columns with those names.

    Each row is classified independently, using only its full ``text``. Ties go to the first language in sorted order.
    A text that is null or has no letters gets ``und`` and 0, as does every text if ``profiles`` has no languages.
    """
    temp_col = temp_column_name(docs)
    fields = {field: col(temp_col)[field] for field in ("lang_pred", "score")}
    return (
        docs.withColumn(temp_col, _prediction_column(docs.sparkSession, profiles))
        .withColumns(fields)
        .drop(temp_col)
    )


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.05,
    min_fit: float = 1 / 3,
) -> DataFrame:
    """Return the rows whose text contains letters and matches a trained language, unchanged.

    The cosine score must be at least ``min_score``, which is above chance: unrelated 2,048-dimensional vectors score
    about 0.02. It must also be at least ``min_fit`` times the expected score for that language and size, which rejects
    most texts in other languages with the same script. If ``profiles`` has no languages, only texts without letters
    are dropped.
    """
    temp_col = temp_column_name(docs)
    prediction = col(temp_col)
    threshold = greatest(
        min_fit * prediction["usual_score"], lit(min_score if profiles.languages else 0)
    )
    is_known = prediction["has_letters"] & (prediction["score"] >= threshold)
    return (
        docs.withColumn(temp_col, _prediction_column(docs.sparkSession, profiles))
        .filter(is_known)
        .drop(temp_col)
    )


def encode_texts(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Encode each text as the weighted sum of its trigram vectors, or as all zeros if it has no letters."""
    text_of_trigram, trigrams = _extract_trigrams(texts)
    encoded = pa.array(trigrams).dictionary_encode()
    vocab = encoded.dictionary.to_numpy()
    cells = encoded.indices.to_numpy().astype(np.int64) * len(texts) + text_of_trigram
    cells = np.sort(cells.astype(np.min_scalar_type((len(vocab) + 1) * len(texts))))
    run_starts = np.flatnonzero(run_start_mask(cells))
    trigram_ids, text_ids = np.divmod(cells[run_starts].astype(np.int64), len(texts))
    _, log_counts = np.frexp(np.diff(run_starts, append=len(cells)))

    vectors = np.zeros((len(texts), dimensions), np.float32)
    for start in range(0, len(vocab), _TRIGRAMS_PER_BATCH):
        trigram_vectors = encode_trigrams(
            vocab[start : start + _TRIGRAMS_PER_BATCH], dimensions
        )
        block = slice(
            *np.searchsorted(trigram_ids, [start, start + len(trigram_vectors)])
        )
        weights = np.zeros((len(texts), len(trigram_vectors)), np.float32)
        weights[text_ids[block], trigram_ids[block] - start] = log_counts[block]
        nonzero_rows = np.flatnonzero(weights.any(axis=1))
        vectors[nonzero_rows] += weights[nonzero_rows] @ trigram_vectors
    return vectors.astype(float)


def encode_trigrams(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode packed trigrams by binding their letter vectors. A set bit represents -1, so multiplication is XOR."""
    num_words = dimensions // 64
    sign_bits = np.zeros((len(trigrams), num_words), np.uint64)
    for position in range(3):
        letters = (trigrams >> (_POINT_BITS * position)) & ((1 << _POINT_BITS) - 1)
        letter_vectors = mix64(
            (letters[:, None] * num_words + np.arange(num_words)).view(np.uint64)
            * GOLDEN_GAMMA
        )
        sign_bits ^= np.roll(letter_vectors, position, axis=1)
    return (
        1 - 2 * np.unpackbits(sign_bits.view(np.uint8), axis=1).view(np.int8)
    ).astype(np.float32)


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and the packed trigram centred on each letter, with spaces at word boundaries."""
    normalised = normalise_code_points(texts, "L")
    code_points = np.insert(normalised.values, normalised.offsets, SPACE).astype(
        np.int64
    )
    letter_indices = np.flatnonzero(code_points[1:-1] != SPACE)
    packed = (
        code_points[:-2] << 2 * _POINT_BITS
        | code_points[1:-1] << _POINT_BITS
        | code_points[2:]
    )
    return (
        repeat_indices(
            np.diff(
                np.searchsorted(
                    letter_indices, normalised.offsets + np.arange(len(normalised) + 1)
                )
            )
        ),
        packed[letter_indices],
    )


def _assign_size_classes(sizes: np.ndarray) -> np.ndarray:
    """Bucket sizes by powers of two. A text's size is the mean square of its vector, roughly its trigram count."""
    return np.frexp(sizes)[1].clip(0, _SIZE_CLASSES - 1)


def _sum_language_vectors(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[tuple]:
    """Sum text vectors by language and size class, appending the sums of their norms and sizes."""
    sums: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        for rows in iter_slices(batch["text"], _SLICE_BYTES):
            vectors = encode_texts(batch["text"][rows], dimensions)
            norms = np.linalg.norm(vectors, axis=1)
            sizes = norms**2 / dimensions
            keys = zip(
                batch["lang"][rows].to_pylist(),
                _assign_size_classes(sizes).tolist(),
                strict=True,
            )
            for key, terms in zip(
                keys,
                np.column_stack([vectors, norms, sizes]).astype(np.int64),
                strict=True,
            ):
                if terms.any():
                    sums[key] = sums.get(key, 0) + terms
            _check_language_count(len({language for language, _ in sums}))
    yield _as_columns(sums)


def _merge_vector_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    sums: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        for language, size_class, buffer in zip(
            *batch.to_pydict().values(), strict=True
        ):
            sums[language, size_class] = sums.get(
                (language, size_class), 0
            ) + np.frombuffer(buffer, np.int64)
    yield _as_columns(sums)


def _as_columns(sums: Mapping[tuple[str, int], np.ndarray]) -> tuple[list, list, list]:
    return (
        [language for language, _ in sums],
        [size for _, size in sums],
        [total.tobytes() for total in sums.values()],
    )


def _compute_expected_scores(sums: np.ndarray) -> np.ndarray:
    """Compute a language's mean text-to-prototype cosine by size class, excluding each text's own contribution.

    Each class is capped at the score of the next larger one, so heavily duplicated texts cannot inflate the threshold
    for their size. A class with no examples gets the next larger score divided by sqrt(2), the worst case when a text
    is halved.
    """
    vector_sums = sums[:, :-2]
    norm_sums = sums[:, -2]
    size_sums = sums[:, -1]
    prototype = vector_sums.sum(axis=0)
    leave_one_out = (
        vector_sums @ prototype - size_sums * len(prototype)
    ) / np.linalg.norm(prototype)
    scores = (leave_one_out / np.maximum(norm_sums, 1)).clip(0, 1)
    largest_class = np.flatnonzero(norm_sums)[-1]
    scores[largest_class:] = scores[largest_class]
    for size_class in reversed(range(largest_class)):
        next_score = scores[size_class + 1]
        scores[size_class] = (
            min(scores[size_class], next_score)
            if norm_sums[size_class]
            else next_score / np.sqrt(2)
        )
    return scores


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} different values, so it cannot be a column of languages"
        )


def _prediction_column(spark: SparkSession, profiles: LanguageProfiles) -> Column:
    broadcast_profiles = spark.sparkContext.broadcast(profiles)
    result_type = (
        "lang_pred string, score double, usual_score double, has_letters boolean"
    )
    return apply_text_udf(
        spark,
        lambda texts: broadcast_profiles.value.classify(texts),
        result_type,
        _SLICE_BYTES,
    )

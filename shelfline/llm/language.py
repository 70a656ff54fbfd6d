"""Identify languages with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1. A trigram's vector is the product of its
letters' vectors, each rotated by its position. A profile bundles (sums) the trigram vectors of a
text or of a whole language, each weighted by the square root of its count, so that common words
and repeated lines don't dominate.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfline.llm.arrays import (
    lengths_to_offsets,
    factorize,
    map_batches,
    mark_run_starts,
    splitmix64,
    iter_text_chunks,
    sanitize_text,
    with_text_metrics,
)

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2000

_LETTER_BITS = 21
_CHUNK_BYTES = 1 << 19
_TRIGRAMS_AT_ONCE = 1024
# Rare trigram vectors stay uint8, so four times as many fit in the same memory.
_RARE_AT_ONCE = 4 * _TRIGRAMS_AT_ONCE
# Adding a vector individually costs about eight times as much as within a matrix product.
_COMMON_SHARE = 1 / 8
_PREDICTION = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


class Prototypes(NamedTuple):
    """Sorted language labels and their L2-normalized profiles, one row per language."""

    languages: list[str]
    profiles: np.ndarray

    @property
    def chance_score(self) -> float:
        """Cosine similarity that unrelated profiles rarely reach (three standard deviations)."""
        return 3 / self.profiles.shape[1] ** 0.5


def fit_prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> Prototypes:
    """Fit one prototype per `lang` from the full `text` of its documents, skipping null labels.

    Duplicate rows are all counted. `dimensions` must be a multiple of 64. Raises ValueError for
    more than `MAX_LANGUAGES` labels, which bounds the size of the model sent to every task.
    """

    def count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                labels = batch["lang"].slice(offset, len(texts)).dictionary_encode()
                trigrams, codes, lang_ids, counts = _count_trigrams(
                    texts, labels.indices.to_numpy()
                )
                columns = [labels.dictionary.take(lang_ids), trigrams[codes], counts]
                yield pa.record_batch(columns, ["lang", "trigram", "count"])

    def build_partial_profiles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["lang"].dictionary_encode()
            trigrams, codes = factorize(batch["trigram"].to_numpy())
            # Integer weights sum exactly, so the model doesn't depend on the partitioning.
            weights = np.rint(16 * np.sqrt(batch["count"].to_numpy()))
            order = np.argsort(codes)
            entries = codes[order], labels.indices.to_numpy()[order], weights[order]
            sums = _bundle_trigram_vectors(
                trigrams, *entries, len(labels.dictionary), dimensions
            )
            yield pa.record_batch(
                [labels.dictionary, pa.array(list(sums))], ["lang", "profile"]
            )

    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", sanitize_text("text").alias("text")
    )
    counts = map_batches(
        labelled, count_trigrams, "lang string, trigram long, count long"
    )
    counts = counts.groupBy("lang", "trigram").agg(expr("sum(count) AS count"))
    partial_profiles = map_batches(
        counts, build_partial_profiles, "lang string, profile array<double>"
    )
    by_dimension = partial_profiles.selectExpr("lang", "posexplode(profile)").groupBy(
        "lang", "pos"
    )
    profiles = by_dimension.agg(expr("sum(col) AS total")).groupBy("lang")
    profiles = profiles.agg(
        expr("sort_array(collect_list(struct(pos, total))).total AS profile")
    )
    profile_rows = profiles.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values.")
    matrix = np.array([row.profile for row in profile_rows], float).reshape(
        -1, dimensions
    )
    return Prototypes([row.lang for row in profile_rows], _normalize_rows(matrix))


def with_language(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Add `lang_pred`, the nearest prototype to the full `text`, and its cosine similarity `score`.

    Negative similarities are clipped to 0, and ties go to the first language. Null texts and texts
    without letters are `UNDETERMINED` with score 0, as is every text if the model has no languages.
    """
    languages, profiles = prototypes

    def predict(texts: pa.Array) -> tuple[list[str], np.ndarray]:
        if not languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        trigrams, codes, text_ids, counts = _count_trigrams(
            texts, np.arange(len(texts))
        )
        entries = codes, text_ids, np.rint(16 * np.sqrt(counts, dtype=np.float32))
        text_profiles = _bundle_trigram_vectors(
            trigrams, *entries, len(texts), profiles.shape[1]
        )
        similarities = np.round(_normalize_rows(text_profiles) @ profiles.T, 9)
        nearest = zip(similarities.argmax(axis=1), text_profiles.any(axis=1))
        labels = [
            languages[best] if has_letter else UNDETERMINED
            for best, has_letter in nearest
        ]
        return labels, similarities.max(axis=1).clip(0, 1)

    return with_text_metrics(docs, "text", predict, _PREDICTION, _CHUNK_BYTES)


def _count_trigrams(texts: pa.Array, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count trigrams per group, where `group_ids` holds each text's zero-based group index.

    Returns the distinct trigrams and three parallel arrays, sorted by the first: the index into
    the distinct trigrams, the group id, and the count.
    """
    alphabet, letters, lengths = _encode_letters(texts)
    n_letters = len(alphabet)
    n_groups = int(group_ids.max()) + 1
    # Key each occurrence by its flat index in a letter x letter x letter x group array. For most
    # scripts the keys fit in 32 bits, which sort much faster than 64.
    keys = letters[:-2].astype(np.min_scalar_type(n_letters**3 * n_groups))
    keys = ((keys * n_letters + letters[1:-1]) * n_letters + letters[2:]) * n_groups
    keys += np.repeat(group_ids.astype(keys.dtype), lengths)[2:]
    keys, counts = np.unique(keys, return_counts=True)
    trigram_keys, group_ids = np.divmod(keys.astype(np.int64), n_groups)
    is_new = mark_run_starts(trigram_keys)
    a, b, c = alphabet.take(np.unravel_index(trigram_keys[is_new], (n_letters,) * 3))
    trigrams = (a << _LETTER_BITS | b) << _LETTER_BITS | c
    # Consecutive separators occur only at the boundary between two texts.
    in_one_text = (b > 0) | ((a > 0) & (c > 0))
    is_valid = in_one_text[np.cumsum(is_new) - 1]
    return (
        trigrams[in_one_text],
        np.cumsum(is_new[is_valid]) - 1,
        group_ids[is_valid],
        counts[is_valid],
    )


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet, the concatenated texts as indices into it, and each encoded length.

    Letters are lowercased and combining marks are kept. Any run of other characters collapses to
    one separator (0), and each text starts and ends with one. Texts without letters get length 0.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32).astype(
        np.intp
    )
    lengths = list(map(len, padded))
    starts = lengths_to_offsets(lengths)[:-1]
    lowercase_map = np.bincount(code_points)
    is_letter = np.zeros(len(lowercase_map), bool)
    for code in np.flatnonzero(lowercase_map):
        category = unicodedata.category(chr(code))[0]
        lowercase_map[code] = ord(chr(code).lower()[0]) if category in "LM" else 0
        is_letter[code] = category == "L"
    # Code point 0 is not a letter, so the separator comes first in the alphabet.
    alphabet, indices = factorize(lowercase_map)
    letters = indices.astype(np.min_scalar_type(len(alphabet))).take(code_points)
    keep_mask = (letters > 0) | np.roll(letters > 0, 1)
    keep_mask[starts] = True
    keep_mask &= np.repeat(
        np.logical_or.reduceat(is_letter.take(code_points), starts), lengths
    )
    return (
        alphabet,
        letters[keep_mask],
        np.add.reduceat(keep_mask, starts, dtype=np.int32),
    )


def _bundle_trigram_vectors(
    trigrams: np.ndarray,
    codes: np.ndarray,
    group_ids: np.ndarray,
    weights: np.ndarray,
    n_groups: int,
    dimensions: int,
) -> np.ndarray:
    """Sum weighted trigram vectors per group. Entries must be distinct and sorted by code.

    A dense matrix product processes every (group, trigram) pair, even those that never occur, so
    it is used only for common trigrams. Rare ones are added only to the groups that contain them.
    """

    def iter_blocks(
        is_selected: np.ndarray, block_size: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        selected = np.flatnonzero(is_selected)
        positions = np.cumsum(is_selected) - 1
        for offset in range(0, len(selected), block_size):
            block = selected[offset : offset + block_size]
            start, end = np.searchsorted(codes, [block[0], block[-1] + 1])
            rows = start + np.flatnonzero(is_selected[codes[start:end]])
            yield trigrams[block], positions[codes[rows]] - offset, group_ids[
                rows
            ], weights[rows]

    # Initialize as if every component were +1, then subtract twice the weight for each -1.
    profiles = np.outer(np.bincount(group_ids, weights, n_groups), np.ones(dimensions))
    is_common = np.bincount(codes) >= _COMMON_SHARE * n_groups
    for entries in iter_blocks(is_common, _TRIGRAMS_AT_ONCE):
        _subtract_common(profiles, *entries)
    for entries in iter_blocks(~is_common, _RARE_AT_ONCE):
        _subtract_rare_trigrams(profiles, *entries)
    return profiles


def _subtract_common(
    profiles: np.ndarray,
    trigrams: np.ndarray,
    codes: np.ndarray,
    group_ids: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Apply the entries' -1 components to `profiles` in place with one matrix product."""
    weight_matrix = np.zeros((len(profiles), len(trigrams)), weights.dtype)
    weight_matrix[group_ids, codes] = 2 * weights
    profiles -= weight_matrix @ _bind_trigram_vectors(
        trigrams, profiles.shape[1]
    ).astype(weights.dtype)


def _subtract_rare_trigrams(
    profiles: np.ndarray,
    trigrams: np.ndarray,
    codes: np.ndarray,
    group_ids: np.ndarray,
    weights: np.ndarray,
) -> None:
    """Apply the entries' -1 components to `profiles` in place, aggregated by group and weight."""
    vectors = _bind_trigram_vectors(trigrams, profiles.shape[1])
    order = np.lexsort((weights, group_ids))
    codes = codes[order]
    group_ids = group_ids[order]
    weights = weights[order]
    # Split runs so that their counts don't overflow uint8.
    chunk_ids = np.arange(len(codes)) // np.iinfo(np.uint8).max
    starts = np.flatnonzero(mark_run_starts(group_ids, weights, chunk_ids)).tolist()
    for start, end in pairwise([*starts, len(codes)]):
        negative_counts = vectors.take(codes[start:end], axis=0).sum(
            axis=0, dtype=np.uint8
        )
        profiles[group_ids[start]] -= 2 * weights[start] * negative_counts


def _bind_trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return one bit vector per trigram, with 1 for -1 and 0 for +1 so that a product is an XOR."""
    lanes = np.arange(dimensions // 64)
    bound = np.zeros((len(trigrams), len(lanes)), np.int64)
    for position in range(3):
        letters, indices = factorize(
            trigrams >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1
        )
        vectors = splitmix64(letters[:, None] << 32 | lanes)
        bound ^= np.roll(vectors, position, axis=1)[indices]
    return np.unpackbits(bound.view(np.uint8), axis=1)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)

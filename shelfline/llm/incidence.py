"""Build the sparse set-by-shingle incidence matrix, pruned to entries that can produce a match.

Each row is a distinct set and each column a shingle, both identified by 64-bit fingerprints.
Entries are shuffled twice as packed arrays: first by column block, where shingles that occur in
only one set are dropped, and then by row block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, pmod

from shelfline.llm.arrays import (
    lengths_to_offsets,
    factorize,
    hash_texts,
    map_batches,
    release_memory,
    mark_run_starts,
    splitmix64,
    estimate_shuffle_partitions,
    split_words,
    iter_text_chunks,
)

ENTRIES_PER_BLOCK = 1 << 20
# Shuffle size per entry: eight bytes for the shingle plus a little for the key, which repeats.
_ENTRY_BYTES = 10
# A shingle is hot if it occurs in at least this many sets of one chunk. The most frequent ones are
# salted across all column blocks to avoid skew.
_HOT_SHINGLE_THRESHOLD = 4
_MAX_HOT_SHINGLES = 1 << 18

_SHINGLE_STATS_SCHEMA = "is_shingle boolean, id long, fingerprint long, size long"
_CANDIDATE_SCHEMA = (
    "key long, id long, copies long, size long, n_leading int, shared array<long>"
)


class ShingleSets(NamedTuple):
    """Shingle sets for a batch of texts: each set's fingerprint and size, and all their shingles."""

    keys: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray

    def entries(self, seen: set[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the (key, shingle) entries of sets not yet in `seen`, and add their keys to it."""
        is_new = np.zeros(len(self.keys), bool)
        for index, key in enumerate(self.keys.tolist()):
            is_new[index] = key not in seen
            seen.add(key)
        keys = np.repeat(self.keys[is_new], self.sizes[is_new])
        return keys, self.shingles[np.repeat(is_new, self.sizes)]


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Build each text's set of word shingles, lowercasing ASCII. A too-short text is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    # Pad between texts so that a short one is hashed with trailing zeros.
    positions = np.arange(len(words.codes)) + words.owners * shingle_size
    padded = np.zeros(len(positions) + len(texts) * shingle_size, np.int64)
    padded[positions] = hash_texts(words.vocabulary)[words.codes]
    hashes = np.zeros(len(padded) - shingle_size, np.int64)
    for offset in range(shingle_size):
        hashes = splitmix64(hashes + padded[offset : offset + len(hashes)])
    starts = lengths_to_offsets(words.counts + shingle_size)[:-1]
    n_shingles = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + n]) for start, n in zip(starts, n_shingles)
    )
    shingles = np.concatenate(list(sorted_hashes))
    text_idx = np.repeat(np.arange(len(texts)), n_shingles)
    is_first = mark_run_starts(text_idx, shingles)
    shingles = shingles[is_first]
    sizes = np.bincount(text_idx[is_first], minlength=len(texts))
    return ShingleSets(
        np.diff(lengths_to_offsets(shingles)[lengths_to_offsets(sizes)]),
        sizes,
        shingles,
    )


def compute_shingle_stats(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Compute set and hot-shingle statistics in one pass over (`id`, `text`).

    Each text yields a row with its `id` and its set's `fingerprint` and `size`. Each chunk of texts
    also yields a row per hot shingle, flagged by `is_shingle`, with the shingle's `fingerprint` and
    the number of sets in the chunk that contain it as `size`.
    """
    column_names = ["is_shingle", "id", "fingerprint", "size"]

    def compute_batch_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start, chunk in iter_text_chunks(batch["text"]):
                sets = build_shingle_sets(chunk, shingle_size)
                ids = batch["id"].slice(start, len(chunk))
                yield pa.record_batch(
                    [np.zeros(len(ids), bool), ids, sets.keys, sets.sizes], column_names
                )
                shingles, counts = np.unique(sets.entries(seen)[1], return_counts=True)
                hot_idx = np.flatnonzero(counts >= _HOT_SHINGLE_THRESHOLD)
                is_shingle = np.ones(len(hot_idx), bool)
                null_ids = pa.nulls(len(hot_idx), pa.int64())
                yield pa.record_batch(
                    [is_shingle, null_ids, shingles[hot_idx], counts[hot_idx]],
                    column_names,
                )

    return map_batches(texts, compute_batch_stats, _SHINGLE_STATS_SCHEMA)


def find_candidate_sets(
    texts: DataFrame, stats: DataFrame, sets: DataFrame, shingle_size: int, percent: int
) -> DataFrame:
    """Return the `sets` (`key`, `id`, `copies`, `size`) sharing at least `percent` of their shingles.

    No other set can reach that similarity. `shared` lists the shingles also found in other sets,
    rarest first. Two similar sets have a common shingle in their first `n_leading` (prefix filter).
    """
    n_entries = stats.filter("NOT is_shingle").agg(F.sum("size")).first()[0] or 0
    n_blocks = max(
        -(-n_entries // ENTRIES_PER_BLOCK), estimate_shuffle_partitions(texts)
    )
    hot_stats = (
        stats.filter("is_shingle").groupBy("fingerprint").agg(expr("sum(size) AS size"))
    )
    hot_stats = (
        hot_stats.orderBy(desc("size"), "fingerprint")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
    )
    hot_stats = texts.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in hot_stats.columns]
    )

    def to_column_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, chunk in iter_text_chunks(batch["text"]):
                keys, shingles = build_shingle_sets(chunk, shingle_size).entries(seen)
                is_hot = _lookup_indices(hot_stats.value[0], shingles) >= 0
                block_ids = (shingles + keys * is_hot) % n_blocks
                yield _serialize_blocks(block_ids, keys=keys, shingles=shingles)

    def to_row_blocks(block: pa.Table) -> pa.Table:
        entries = _deserialize_column(block, "keys"), _deserialize_column(
            block, "shingles"
        )
        keys, shingles, freq_levels = _find_shared_entries(*entries, *hot_stats.value)
        release_memory()
        return pa.table(
            _serialize_blocks(
                keys % n_blocks, keys=keys, shingles=shingles, levels=freq_levels
            )
        )

    def assemble_block(entries: pa.Table, block_sets: pa.Table) -> pa.Table:
        rows = _assemble_rows(entries, block_sets, percent)
        release_memory()
        return rows

    def group_by_block(entries: DataFrame) -> GroupedData:
        n_partitions = estimate_shuffle_partitions(texts, n_entries * _ENTRY_BYTES)
        return entries.repartition(n_partitions, "block").groupBy("block")

    packed_schema = "block long, keys binary, shingles binary"
    by_column = group_by_block(
        map_batches(texts.select("text"), to_column_blocks, packed_schema)
    )
    by_row = group_by_block(
        by_column.applyInArrow(to_row_blocks, f"{packed_schema}, levels binary")
    )
    sets_by_row = sets.withColumn("block", pmod("key", lit(n_blocks))).groupBy("block")
    return by_row.cogroup(sets_by_row).applyInArrow(assemble_block, _CANDIDATE_SCHEMA)


def _find_shared_entries(
    keys: np.ndarray,
    shingles: np.ndarray,
    hot_shingles: np.ndarray,
    hot_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct entries of shared shingles, grouped by key, with log-scaled frequencies."""
    _, columns = factorize(shingles)
    is_repeated = (np.bincount(columns)[columns] > 1) | (
        _lookup_indices(hot_shingles, shingles) >= 0
    )
    keys = keys[is_repeated]
    shingles = shingles[is_repeated]
    columns = columns[is_repeated]
    _, unique_idx = np.unique(factorize(keys)[1] << 32 | columns, return_index=True)
    keys = keys[unique_idx]
    shingles = shingles[unique_idx]
    columns = columns[unique_idx]
    counts = np.bincount(columns)[columns]
    hot_idx = _lookup_indices(hot_shingles, shingles)
    counts[hot_idx >= 0] = hot_counts[hot_idx[hot_idx >= 0]]
    is_shared = counts > 1
    return (
        keys[is_shared],
        shingles[is_shared],
        (4 * np.log2(counts[is_shared] + 0.5)).astype(np.uint8),
    )


def _assemble_rows(entries: pa.Table, sets: pa.Table, percent: int) -> pa.Table:
    rows = _lookup_indices(sets["key"].to_numpy(), _deserialize_column(entries, "keys"))
    n_shared = np.bincount(rows + 1, minlength=len(sets) + 1)[1:]
    min_overlap = -(-sets["size"].to_numpy() * percent // 100)
    is_candidate = n_shared >= min_overlap
    entry_mask = np.append(is_candidate, False)[rows]
    shingles = _deserialize_column(entries, "shingles")
    freq_levels = _deserialize_column(entries, "levels", np.uint8)
    order = np.lexsort(
        (shingles[entry_mask], freq_levels[entry_mask], rows[entry_mask])
    )
    shared = pa.ListArray.from_arrays(
        lengths_to_offsets(n_shared[is_candidate]), shingles[entry_mask][order]
    )
    prefix_lengths = pa.array((n_shared - min_overlap + 1)[is_candidate], pa.int32())
    candidates = sets.select(["key", "id", "copies", "size"]).filter(
        pa.array(is_candidate)
    )
    return candidates.append_column("n_leading", prefix_lengths).append_column(
        "shared", shared
    )


def _lookup_indices(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's index in `table`, or -1 if it is missing."""
    return pc.index_in(pa.array(values), pa.array(table)).fill_null(-1).to_numpy()


def _serialize_blocks(block_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per block, with its values from each column packed as bytes."""
    unique_ids, codes = factorize(block_ids)
    order = np.argsort(codes.astype(np.min_scalar_type(len(unique_ids))), kind="stable")
    offsets = lengths_to_offsets(np.bincount(codes))
    packed = {"block": unique_ids}
    for name, values in columns.items():
        byte_offsets = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
        buffers = [None, byte_offsets, pa.py_buffer(values[order])]
        packed[name] = pa.Array.from_buffers(pa.binary(), len(unique_ids), buffers)
    return pa.record_batch(packed)


def _deserialize_column(
    table: pa.Table, name: str, dtype: type = np.int64
) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), dtype)

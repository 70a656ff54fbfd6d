"""Find token n-grams that occur on a large fraction of a host's pages, for hosts of any size.

Pages are concatenated into one token stream. All occurrences of an n-gram are adjacent in its
suffix array, so a single scan gives each n-gram's page count. A host is partitioned into shards,
each with its own suffix array, and their counts are aggregated exactly in two passes:

1. Each shard reports the n-grams that reach half the minimum support among its own pages. The
   unreported counts sum to less than half the threshold, so a frequent n-gram's reported counts
   reach at least half of it. This leaves few candidates: at most twice the average number of tokens
   per page, divided by the minimum support.
2. Every shard counts those candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, expr, greatest, lit
from pyspark.sql.types import StructType

from shelfline.llm.arrays import (
    lengths_to_offsets,
    hash_texts,
    map_batches,
    mark_run_starts,
    splitmix64,
    split_words,
)
from shelfline.operators.joins import lookup_join

SHARD_KEY = ["host", "shard"]

_COUNTS_SCHEMA = pa.schema(
    {"host": pa.string(), "least": pa.int64(), "run": pa.int64(), "n": pa.int64()}
)


class TokenStream:
    """Distinct texts concatenated into one token sequence, with one block per line.

    Each block has token 0 on both sides, and each page ends with a unique sentinel token.
    """

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(texts, "\n")
        self.blocks = lines.flatten()
        self.block_pages = lines.value_parent_indices().to_numpy()
        self.words = words = split_words(self.blocks)
        delimiters_before = 2 * words.owners + 1 + self.block_pages[words.owners]
        self.word_places = np.arange(len(words.codes)) + delimiters_before
        lengths = np.bincount(self.block_pages, words.counts + 2).astype(np.int64) + 1
        self.pages = np.repeat(np.arange(len(texts)), lengths)
        self.tokens = np.zeros(len(self.pages), np.int64)
        self.tokens[self.word_places] = words.codes + 1
        self.tokens[np.cumsum(lengths) - 1] = (
            len(words.vocabulary) + 1 + np.arange(len(texts))
        )
        sentinel_hashes = splitmix64(hash_texts(texts))
        self._hashes = np.concatenate(
            [[0], hash_texts(words.vocabulary), sentinel_hashes]
        )

    def runs_at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return fingerprints of the n-grams at `starts`, comparable across streams."""
        hashes = np.append(self._hashes[self.tokens], np.zeros(length, np.int64))
        ngrams = np.zeros(len(starts), np.int64)
        for offset in range(length):
            ngrams = splitmix64(ngrams + hashes[starts + offset])
        return ngrams


def find_frequent_ngrams(
    shards: DataFrame, length: int, min_support: float
) -> DataFrame:
    """Find n-grams of `length` tokens on at least a `min_support` fraction of a host's pages.

    `shards` has `host`, `shard` and `text`. Identical texts count as one page, even across shards,
    and an n-gram must occur on at least two pages. Returns one row per `host` and `shard` with the
    host's `n_pages`, the n-gram fingerprints (`runs`) and their page `counts`. The empty host and
    hosts without frequent n-grams are omitted.
    """
    assignments = _assign_distinct_pages(shards)
    min_pages = greatest(lit(2), ceil(col("n_pages") * min_support))
    assignments = assignments.withColumn("least", min_pages)

    def aggregate_counts(shard_assignments: DataFrame) -> DataFrame:
        schema = "host string, least long, run long, n long"
        counts = map_shards(
            shards, shard_assignments, partial(_count_ngrams, length), schema
        )
        return counts.groupBy("host", "least", "run").agg(expr("sum(n) AS n"))

    candidates = aggregate_counts(assignments).filter("2 * n >= least").groupBy("host")
    candidates = candidates.agg(expr("collect_list(run) AS candidates"))
    frequent = (
        aggregate_counts(lookup_join(assignments, candidates, ["host"]))
        .filter("n >= least")
        .groupBy("host")
    )
    frequent = frequent.agg(expr("collect_list(struct(run, n)) AS found"))
    return lookup_join(assignments, frequent, ["host"]).selectExpr(
        *SHARD_KEY, "n_pages", "found.run AS runs", "found.n AS counts"
    )


def map_shards(
    shards: DataFrame,
    metadata: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each shard and its `metadata` row, if any.

    If `shards` is partitioned by `SHARD_KEY`, all calls within a query reuse its shuffle files.
    """
    cogrouped = shards.groupBy(*SHARD_KEY).cogroup(metadata.groupBy(*SHARD_KEY))
    return cogrouped.applyInArrow(
        lambda shard, shard_metadata: func(shard, shard_metadata), schema
    )


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first `depth` tokens using prefix doubling (Manber and Myers).

    Returns their start positions in order, and a mask of those that differ from the previous suffix
    within that depth. Longer repeats are chains of these shorter ones, so no deeper sort is needed.
    """
    ranks = tokens.astype(np.int64) + 1
    sorted_depth = 1
    while True:
        step = min(sorted_depth, depth - sorted_depth)
        rank_pairs = ranks << 32 | np.append(ranks, np.zeros(step, np.int64))[step:]
        suffixes = np.argsort(rank_pairs)
        is_new_prefix = mark_run_starts(rank_pairs[suffixes])
        sorted_depth += step
        if sorted_depth == depth:
            return suffixes, is_new_prefix
        ranks[suffixes] = np.cumsum(is_new_prefix)


def count_pages_per_ngram(
    tokens: np.ndarray, pages: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one start position and the page count for each distinct n-gram of `length` tokens."""
    suffixes, is_new_prefix = build_suffix_array(tokens, length)
    ngram_pages = np.sort((np.cumsum(is_new_prefix) - 1) << 32 | pages[suffixes])
    return suffixes[is_new_prefix], np.bincount(
        ngram_pages[mark_run_starts(ngram_pages)] >> 32
    )


def _assign_distinct_pages(shards: DataFrame) -> DataFrame:
    """Return, per shard, fingerprints of the `pages` in no earlier shard and the host's `n_pages`."""

    def hash_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(SHARD_KEY).append_column(
                "page", pa.array(hash_texts(batch["text"]))
            )

    page_hashes = map_batches(shards, hash_pages, "host string, shard long, page long")
    # The second grouping set keeps a row for shards that contain only duplicates.
    first_shards = page_hashes.filter("host != ''").groupingSets(
        [["host", "page"], SHARD_KEY], *SHARD_KEY, "page"
    )
    first_shards = first_shards.agg(expr("min(shard) AS first")).selectExpr(
        "host", "first AS shard", "page"
    )
    assignments = first_shards.groupBy(*SHARD_KEY).agg(
        expr("collect_list(page) AS pages")
    )
    host_totals = assignments.groupBy("host").agg(expr("sum(size(pages)) AS n_pages"))
    return lookup_join(assignments, host_totals, ["host"])


def _count_ngrams(length: int, shard: pa.Table, assignment: pa.Table) -> pa.Table:
    """Count `candidates` on the assigned pages, or generate candidates if that column is absent."""
    assigned_pages = pc.list_flatten(assignment["pages"]).to_numpy()
    if not len(assigned_pages):
        return _COUNTS_SCHEMA.empty_table()
    host, n_pages, min_pages = (
        assignment[name][0].as_py() for name in ("host", "n_pages", "least")
    )
    texts = shard["text"].unique()
    stream = TokenStream(texts.filter(np.isin(hash_texts(texts), assigned_pages)))
    starts, counts = count_pages_per_ngram(stream.tokens, stream.pages, length)
    if "candidates" in assignment.column_names:
        is_candidate = np.isin(
            stream.runs_at(starts, length),
            assignment["candidates"][0].values.to_numpy(),
        )
    else:
        can_be_frequent = counts + n_pages - len(assigned_pages) >= min_pages
        is_candidate = can_be_frequent & (
            2 * counts * n_pages >= min_pages * len(assigned_pages)
        )
    ngrams = stream.runs_at(starts[is_candidate], length)
    columns = [
        pa.repeat(host, len(ngrams)),
        pa.repeat(min_pages, len(ngrams)),
        ngrams,
        counts[is_candidate],
    ]
    return pa.table(columns, schema=_COUNTS_SCHEMA)

"""Count byte-level BPE tokens without materializing them."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from shelfline.llm.arrays import lengths_to_offsets, with_text_metrics
from shelfline.llm.segments import SegmentCache, cache_per_worker

_COUNTS_TYPE = pa.struct({"n_bytes": pa.int64(), "n_tokens": pa.int64()})


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for `text`, using a tokenizer saved as JSON.

    No special tokens are added, and any that appear in the text count as one token each. Null or
    empty text has counts of 0. Duplicate rows get identical results. Requires no shuffle. Raises
    ValueError unless the tokenizer is a plain byte-level BPE.
    """
    config_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _validate_byte_level_bpe(json.loads(config_json))
    get_counter = cache_per_worker(
        docs.sparkSession, lambda: _TokenCounter(json.loads(config_json))
    )
    return with_text_metrics(
        docs, "text", lambda texts: get_counter().measure(texts), _COUNTS_TYPE
    )


def count_merges(piece: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to `piece`, starting from single-character symbols.

    The symbols form a linked list, and a heap yields the lowest-ranked pair, leftmost first. A heap
    entry is stale if the pair at its position now has a different rank. Runs in O(n log n) time.
    """
    symbols: list[str | None] = [*piece, None]
    prev_idx = list(range(-1, len(piece)))
    next_idx = list(range(1, len(piece) + 1))
    heap = [
        (ranks[pair], i)
        for i, pair in enumerate(zip(piece, piece[1:]))
        if pair in ranks
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        symbols[left], symbols[right] = symbols[left] + symbols[right], None
        next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
        n_merges += 1
        for first, second in ((prev_idx[left], left), (left, next_idx[left])):
            rank = ranks.get((symbols[first], symbols[second]))
            if rank is not None:
                heappush(heap, (rank, first))
    return n_merges


class _TokenCounter:
    def __init__(self, config: dict):
        merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        special = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._cache = SegmentCache(
            lambda segments: list(map(self._count, segments)), pa.int32()
        )

    def measure(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        counts = self._cache.map(texts)
        prefix_sums = lengths_to_offsets(counts.values.to_numpy())[
            counts.offsets.to_numpy()
        ]
        return pc.binary_length(texts).to_numpy(), np.diff(prefix_sums)

    def _count(self, segment: str) -> int:
        parts = self._special.split(segment)
        count = len(parts) - 1
        for part in parts:
            for piece, _ in self._splitter.pre_tokenize_str(part):
                count += len(piece) - count_merges(piece, self._ranks)
        return count


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
    ]
    for token in config["added_tokens"]:
        unsupported += [*map(token.get, ("single_word", "lstrip", "rstrip"))]
        unsupported += [re.search(r"[\s.,]", token["content"])]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers can be counted.")

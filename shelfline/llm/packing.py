"""Tokenize documents and pack them into training sequences with little padding."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, row_number, when
from tokenizers import Tokenizer

from shelfline.llm.arrays import (
    map_batches,
    estimate_shuffle_partitions,
    iter_text_chunks,
    sanitize_text,
)
from shelfline.llm.segments import SegmentCache, cache_per_worker
from shelfline.llm.window_plan import PackingLayout, plan_windows
from shelfline.sources.scratch import materialize

CONTEXT_LENGTH = 4096
TOKEN_ID_BYTES = 4

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)
# Pieces of equal length are ranked in salted buckets of this many tokens to avoid hot keys.
_TOKENS_PER_PART = 1 << 20


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    context_length: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it only if it exceeds `context_length`.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian unsigned 32-bit
    integers). Null or empty text yields only the EOS token. Every row is a separate document, even
    if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(docs.sparkSession, lambda: _Encoder(tokenizer_json))
    eos_bytes = eos_id.to_bytes(TOKEN_ID_BYTES, "little")

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in iter_text_chunks(batch["text"]):
                encoded = [ids + eos_bytes for ids in get_encoder().encode(texts)]
                yield _split_token_ids(
                    batch["doc_id"].slice(offset), encoded, context_length
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    return map_batches(texts, tokenize_batches, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    context_length: int = CONTEXT_LENGTH,
    depth: int = 3,
    bins: int = 256,
) -> DataFrame:
    """Add each piece's `sequence_id` and `offset` within it, preserving all other columns.

    The planner uses only the histogram of `length` (see `plan_windows`). Each piece is then placed
    by its rank among pieces of the same length. Sequences are numbered from 0 and have no gaps.
    Duplicate rows are placed separately. A length outside 1 to `context_length` raises ValueError.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, context_length), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {context_length}."
        )
    placements = _places(plan_windows(histogram, context_length, depth, bins))
    # Safe to broadcast: the plan has a few layouts per length, so the context length bounds its size.
    placements = broadcast(pieces.sparkSession.createDataFrame(placements))
    ranked = _rank_within_length(pieces, histogram)
    placed = ranked.join(placements, "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return placed.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, context_length: int = CONTEXT_LENGTH
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, piece `offsets` and `ids`.

    A sequence is padded to `context_length` unless its length is a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        expr("sum(length) AS n_tokens"),
        expr("sort_array(collect_list(struct(offset, ids))) AS pieces"),
    )
    n_pads = f"int(if(bit_count(n_tokens) = 1, 0, {context_length} - n_tokens))"
    padding = (
        f"unhex(repeat('{pad_id.to_bytes(TOKEN_ID_BYTES, 'little').hex()}', {n_pads}))"
    )
    token_ids = "unhex(array_join(transform(pieces.ids, ids -> hex(ids)), ''))"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.offset AS offsets",
        f"concat({token_ids}, {padding}) AS ids",
    )


class _Encoder:
    """Tokenizes texts by cached segment, unless a probe shows this differs from full-text encoding."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = SegmentCache(self._each, pa.binary())
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " It's  one of the two,three.\tfour.\n\n5 6\r\n. . ".join(
            ["", *added_tokens, ""]
        )
        self._by_segments = self._joined(pa.array([probe])) == [self._whole(probe)]

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._by_segments:
            return self._joined(texts)
        return [self._whole(text) for text in texts.to_pylist()]

    def _joined(self, texts: pa.Array) -> list[bytes]:
        return pc.binary_join(self._cache.map(texts), b"").to_pylist()

    def _whole(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
        ).tobytes()

    def _each(self, segments: list[str], batch_size: int = 256) -> list[bytes]:
        results = []
        for batch_start in range(0, len(segments), batch_size):
            batch = segments[batch_start : batch_start + batch_size]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoded.ids, "<u4").tobytes()
            offsets = (
                np.searchsorted(encoded.word_ids, range(len(batch) + 1))
                * TOKEN_ID_BYTES
            ).tolist()
            results += [ids[start:end] for start, end in zip(offsets, offsets[1:])]
        return results


def _split_token_ids(
    doc_ids: pa.Array, encoded: list[bytes], context_length: int
) -> pa.RecordBatch:
    token_counts = np.array([len(ids) // TOKEN_ID_BYTES for ids in encoded])
    splits = [
        (row, start)
        for row, count in enumerate(token_counts)
        for start in range(0, count, context_length)
    ]
    rows, starts = np.array(splits).T
    ids = [
        encoded[row][start * TOKEN_ID_BYTES : (start + context_length) * TOKEN_ID_BYTES]
        for row, start in splits
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "start": starts,
            "length": np.minimum(token_counts[rows] - starts, context_length),
            "doc_tokens": token_counts[rows],
            "ids": pa.array(ids, pa.binary()),
        }
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each `piece` with its `length` and zero-based `rank` among pieces of that length."""
    token_counts = [
        length * histogram.get(length, 0)
        for length in range(max(histogram, default=0) + 1)
    ]
    bucket_counts = ", ".join(str(n // _TOKENS_PER_PART + 1) for n in token_counts)
    salt = f"pmod(xxhash64(doc_id, start), array({bucket_counts})[int(length)])"
    salted = pieces.selectExpr("struct(*) AS piece", "length", f"{salt} AS salt")
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    buckets = salted.groupBy("length", "salt").count()
    buckets = buckets.select(
        "length", "salt", (running_count - col("count")).alias("before")
    )
    bucket_window = Window.partitionBy("length", "salt").orderBy(
        "piece.doc_id", "piece.start"
    )
    # Numbering rows first leaves them in the order the join needs, so they are sorted only once.
    partitioned = salted.repartition(
        estimate_shuffle_partitions(pieces, sum(token_counts) * TOKEN_ID_BYTES),
        "length",
        "salt",
    )
    numbered = partitioned.withColumn("number", row_number().over(bucket_window))
    return numbered.join(buckets, ["length", "salt"]).selectExpr(
        "piece", "length", "before + number - 1 AS rank"
    )


def _places(layouts: list[PackingLayout]) -> pa.Table:
    """Build the placement table: one rank range per run of equal-length pieces in each layout."""
    placements, next_rank, sequence_id = [], {}, 0
    for layout in layouts:
        offset = 0
        for length, count in layout.runs:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + count * layout.repeats
            placements.append(
                (length, first_rank, next_rank[length], sequence_id, count, offset)
            )
            offset += length * count
        sequence_id += layout.repeats
    return pa.table(
        dict(
            zip(
                _PLACEMENT_COLUMNS,
                np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T,
            )
        )
    )

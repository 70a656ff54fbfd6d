"""Arrow and NumPy helpers for processing text and grouped rows in size-limited batches."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 2 << 20
CHUNK_ROWS = 2048
# Slightly under two chunks, since the row that exceeds the limit is still included in the batch.
BATCH_BYTES = CHUNK_BYTES * 15 // 8
TASK_BYTES = 256 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_VECTORED_IO_KEY = "parquet.hadoop.vectored.io.enabled"


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts, in their original order."""

    vocabulary: pa.Array
    codes: np.ndarray  # vocabulary index of each word
    owners: np.ndarray  # source text index of each word
    counts: np.ndarray  # word count of each text


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 and converting nulls to empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit to `BATCH_BYTES` unless it is already configured.

    Each task holds several off-heap copies of a batch, in the JVM and in Python. Spark only reads
    the setting at execution time, so it must remain set after the operator returns.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def disable_vectored_reads(spark: SparkSession) -> None:
    """Disable vectored Parquet reads unless explicitly set in the session or Hadoop config.

    On a mounted file system, each thread in a growing pool reads a whole column chunk into an
    off-heap buffer and retains it. A text column chunk is tens of megabytes or more.
    """
    hadoop_value = spark.sparkContext._jsc.hadoopConfiguration().get(_VECTORED_IO_KEY)
    if spark.conf.get(_VECTORED_IO_KEY, hadoop_value) is None:
        spark.conf.set(_VECTORED_IO_KEY, "false")


def release_memory() -> None:
    """Release freed memory to the OS, since Python workers are reused by later stages."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizers allocate through libc, and glibc retains the memory they free.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` over size-limited batches; see `limit_arrow_batch_size`."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    disable_vectored_reads(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def with_text_metrics(
    df: DataFrame,
    column: str,
    compute_metrics: Callable[[pa.Array], Sequence],
    schema: pa.StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema`. `compute_metrics` returns one array per field for each text chunk."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_chunks(batch, chunk_bytes):
                field_arrays = [
                    pa.array(values, f.type)
                    for values, f in zip(compute_metrics(texts), schema)
                ]
                yield pa.StructArray.from_arrays(field_arrays, fields=list(schema))
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    disable_vectored_reads(df.sparkSession)
    struct_col = f"measures_{uuid4().hex}"
    metrics = arrow_udf(process_batches, from_arrow_type(schema))(sanitize_text(column))
    metric_cols = {field.name: col(struct_col)[field.name] for field in schema}
    return df.withColumn(struct_col, metrics).withColumns(metric_cols).drop(struct_col)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, pa.Array]]:
    """Yield (start index, chunk of whole texts). Only single-text chunks can exceed `chunk_bytes`."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        n_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right"))
            - 1
            - start
        )
        size = min(max(n_within_limit, 1), CHUNK_ROWS)
        yield start, texts.slice(start, size).cast(pa.string())
        start += size
    # Python workers are reused across tasks and would otherwise retain their peak chunk memory.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_indices = word_lists.value_parent_indices().to_numpy()
    is_word = codes != encoded.dictionary.index("").as_py()
    text_indices = text_indices[is_word].astype(np.int64)
    counts = np.bincount(text_indices, minlength=len(texts))
    return Words(encoded.dictionary, codes[is_word], text_indices, counts)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each text that is deterministic across machines."""
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64).view(np.int64)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in first-seen order and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the SplitMix64 finalizer."""
    bits = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> 31)).view(np.int64)


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group of rows. The caller is responsible for limiting group size.

    Key columns must be numeric and non-null. Many groups share one Arrow batch, which makes this
    much cheaper than `applyInArrow` when most groups are tiny.
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_group: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending_group, batch])
            starts = np.flatnonzero(
                mark_run_starts(*(batch[name].to_numpy() for name in key_cols))
            )
            results = [func(batch[start:end]) for start, end in zip(starts, starts[1:])]
            pending_group = [batch[starts[-1] :]]
            if results:
                yield pa.concat_batches(results)
        yield from map(func, pending_group)

    sorted_df = df.repartition(
        estimate_shuffle_partitions(df), *key_cols
    ).sortWithinPartitions(*key_cols)
    return map_batches(sorted_df, process_batches, schema)


def estimate_shuffle_partitions(df: DataFrame, n_bytes: int = 0) -> int:
    """Return the configured shuffle partition count or one per `TASK_BYTES`, whichever is larger.

    Adaptive query execution coalesces small but compute-heavy partitions, and never splits
    oversized partitions of an aggregation or window.
    """
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, -(-n_bytes // TASK_BYTES))

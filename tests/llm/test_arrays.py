"""Tests that Arrow batches are bounded in size and no data is lost at batch boundaries."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pytest

from shelfline.llm.arrays import (
    BATCH_BYTES,
    TASK_BYTES,
    limit_arrow_batch_size,
    map_batches,
    map_groups,
    estimate_shuffle_partitions,
    with_text_metrics,
)

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
VECTORED_SETTING = "parquet.hadoop.vectored.io.enabled"


def in_batches(spark, func):
    """Run `func` inside a `map_batches` task and return the numbers it produces."""

    def process_batches(batches):
        for _ in batches:
            yield pa.record_batch({"numbers": [func()]})

    df = spark.range(1, numPartitions=1)
    return map_batches(df, process_batches, "numbers array<long>").collect()[0].numbers


def in_measures(spark, func):
    """Run `func` inside a `with_text_metrics` task and return the numbers it produces."""
    df = spark.range(1, numPartitions=1)
    schema = pa.struct({"numbers": pa.list_(pa.int64())})
    return (
        with_text_metrics(df, "id", lambda _: [[func()]], schema).collect()[0].numbers
    )


def test_batch_size_is_bounded_and_oversized_text_is_not_split(spark):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [list(map(len, batch["text"].to_pylist()))]}
            )

    normal_length = BATCH_BYTES // 10
    oversized_length = 2 * BATCH_BYTES
    df = spark.newSession().range(40, numPartitions=1)
    texts_df = df.selectExpr(
        f"repeat('x', if(id = 0, {oversized_length}, {normal_length})) AS text"
    )
    batches = [
        row.lengths
        for row in map_batches(
            texts_df, get_text_lengths, "lengths array<long>"
        ).collect()
    ]
    assert [length for batch in batches for length in batch] == [
        oversized_length,
        *[normal_length] * 39,
    ]
    assert all(sum(batch[:-1]) < BATCH_BYTES for batch in batches)


def test_preserves_user_configured_batch_size(spark, configure):
    configure({BATCH_SETTING: "12345"})
    limit_arrow_batch_size(spark)
    assert spark.conf.get(BATCH_SETTING) == "12345"


@pytest.mark.parametrize("in_task", [in_batches, in_measures])
@pytest.mark.parametrize("chosen", [False, True])
def test_parquet_vectored_io_is_opt_in(spark, in_task, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(VECTORED_SETTING, "true")
    in_task(session, lambda: [0])
    hadoop_conf = session._jsparkSession.sessionState().newHadoopConf()
    options = session._jvm.org.apache.parquet.HadoopReadOptions.builder(
        hadoop_conf
    ).build()
    assert options.useHadoopVectoredIo() == chosen


@pytest.mark.parametrize("in_task", [in_batches, in_measures])
def test_worker_releases_freed_memory_after_task(spark, in_task):
    cache = spark.sparkContext.broadcast([])

    def get_rss_bytes(pid):
        pages = Path(f"/proc/{pid}/statm").read_text().split()[1]
        return int(pages) * os.sysconf("SC_PAGESIZE")

    def fragment_heap():
        # Trigger Arrow's lazy pandas import now; in a new worker it would happen after the peak.
        pa.array([0])
        blocks = [bytes([n % 256]) * (32 << 10) for n in range(4096)]
        cache.value.extend(blocks[63::64])
        return [os.getpid(), get_rss_bytes(os.getpid())]

    worker_pid, peak_rss = in_task(spark, fragment_heap)
    assert peak_rss - get_rss_bytes(worker_pid) > 100 << 20


def test_shuffle_partitions_scale_with_data_size(spark):
    sizes = [0, 8 * TASK_BYTES, 1000 * TASK_BYTES + 1]
    assert [
        estimate_shuffle_partitions(spark.range(1), n_bytes) for n_bytes in sizes
    ] == [8, 8, 1001]


def test_group_spanning_multiple_batches_is_not_split(spark, configure):
    def get_group_size(group):
        return pa.record_batch({"key": group["key"][:1], "size": [len(group)]})

    configure({BATCH_SETTING: "256"})
    df = spark.range(1000).selectExpr("if(id < 990, 0, id) AS key")
    sizes = map_groups(df, ["key"], get_group_size, "key long, size long").collect()
    assert sorted(sizes) == [(0, 990), *((key, 1) for key in range(990, 1000))]

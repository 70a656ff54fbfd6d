"""Aggregate by key and period, then apply windows across periods, with one shuffle instead of two.

Spark shuffles once to group by key and period, and again for a window over the key. Repartitioning
by key satisfies both, but it shuffles rows before partial aggregation and sends all rows of a key
to one task. Sampling estimates where that would cost more than it saves. The sample only selects
the plan: every row is processed, and the result is the same either way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    desc,
    expr,
    spark_partition_id,
    xxhash64,
)

from shelfline.functions.sql import hash_bucket

_SAMPLE_ONE_IN = 1000
# If partial aggregation halves the rows, two shuffles move no more data than one of the raw rows.
_MAX_REDUCTION = 2
_MIN_TASK_ROWS = 50_000
# A key is hot if it alone would fill a quarter of a partition.
_MIN_KEYS_PER_TASK = 4


def transform_by_period(
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    key: str,
    period: str,
    row_id: str,
) -> DataFrame:
    """Apply a `transform` that groups `df` by `key` and `period`, then uses windows over `key`.

    `period` is a SQL expression, and the `row_id` column identifies rows within a key. These are
    scanned eagerly, so `df` should be cheap to recompute. Null is treated as a regular key.
    """
    conf = df.sparkSession.conf
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    aqe_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    # Allow enough partitions that each gets no more rows than it would after partial aggregation.
    max_partitions = _MAX_REDUCTION * int(
        aqe_partitions or conf.get("spark.sql.shuffle.partitions")
    )
    sizes = _estimate_sizes(df, key, period, row_id).head(
        1 + _MIN_KEYS_PER_TASK * max_partitions
    )
    if not sizes or sizes[0].reduction is None or sizes[0].reduction >= _MAX_REDUCTION:
        return transform(df)

    total, *largest_keys = sizes
    rows_per_partition = max(total.n_rows / max_partitions, _MIN_TASK_ROWS)
    num_partitions = min(
        max(round(total.n_rows / rows_per_partition), parallelism), max_partitions
    )
    hot_key_hashes = [
        size.key_hash
        for size in largest_keys
        if size.n_rows * _MIN_KEYS_PER_TASK > rows_per_partition
    ]
    if not hot_key_hashes:
        return transform(df.repartition(num_partitions, key))
    is_hot = xxhash64(key).isin(hot_key_hashes)
    return transform(df.filter(~is_hot).repartition(num_partitions, key)).unionByName(
        transform(df.filter(is_hot))
    )


def _estimate_sizes(df: DataFrame, key: str, period: str, row_id: str) -> DataFrame:
    """Return size estimates: a grand total row, then one row per sampled key, largest first.

    `n_rows` is estimated from a row-level sample. `reduction`, the mean row count per key, period
    and partition, is estimated from a sample of whole keys; it is null if there are too few.
    Sampling is hash-based because Spark can push a filter below a join, but not `sample`.
    """
    is_row_sampled = f"{hash_bucket(f'{key}, {row_id}', _SAMPLE_ONE_IN)} = 0"
    is_key_sampled = f"{hash_bucket(key, _SAMPLE_ONE_IN)} = 0"
    return (
        df.filter(f"{is_row_sampled} OR {is_key_sampled}")
        .groupBy(xxhash64(key).alias("key_hash"), expr(period), spark_partition_id())
        .agg(
            expr(f"count_if({is_row_sampled}) AS n_drawn"),
            expr(f"sum(1) FILTER (WHERE {is_key_sampled}) AS group_size"),
        )
        .rollup("key_hash")
        .agg(
            expr(f"sum(n_drawn) * {_SAMPLE_ONE_IN} AS n_rows"),
            expr("avg(group_size) AS reduction"),
        )
        .orderBy(desc("n_rows"), asc_nulls_first("key_hash"))
    )

"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may be skewed, to `lookup_df`, which has one row per join key.

    `how` is inner, left, left_semi or left_anti. The join is null-safe.

    Spark broadcasts `lookup_df` if it is small enough. Otherwise adaptive query execution splits
    the skewed partition across tasks, but only if no adjacent aggregation shares the join's
    shuffle. A null-safe comparison hashes differently from the plain key, which prevents that.
    """
    aliases = {name: f"_lookup_{name}" for name in join_keys}
    join_condition = expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
    )
    joined = df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how)
    return joined.drop(*aliases.values())


def filter_by_ids(
    df: DataFrame, ids_df: DataFrame, column: str, n_ranges: int = 64
) -> DataFrame:
    """Keep rows whose integer `column` appears in `ids_df`, which is evaluated several times.

    The IDs are summarized as about `n_ranges` range predicates. These are pushed down to the scan,
    which skips files and row groups between them, so an outlier ID adds only its part of the table.
    """
    bounds = F.min(column), F.max(column)
    min_id, max_id = ids_df.agg(*bounds).first()
    if min_id is None:
        return df.limit(0)
    buckets = ids_df.groupBy(expr(f"{column} DIV {(max_id - min_id) // n_ranges + 1}"))
    ranges = [
        col(column).between(low, high)
        for _, low, high in buckets.agg(*bounds).collect()
    ]
    return lookup_join(
        df.filter(reduce(or_, ranges)), ids_df.select(column), [column], "left_semi"
    )


def attach_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row aggregate to every row; null if the summary is empty.

    The summary is computed once as a scalar subquery, so `df` needs no join or shuffle.
    """
    summary_struct = summary.selectExpr("struct(*)").scalar().alias("_summary")
    return df.select("*", summary_struct).select("*", "_summary.*").drop("_summary")

"""Skew-tolerant window functions over each key's ordered rows.

A window over `PARTITION BY key` sorts all rows of a key in a single task. A `Timeline` instead
splits each hot key into consecutive slices, sampling the boundaries as a range partitioner does.
The window runs within each slice, and one summary row per slice supplies the carry-over values from
earlier and later slices. Sampling only affects the boundaries: every row is processed and the
results are exact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from shelfline.operators.joins import lookup_join
from shelfline.sources.scratch import Scratch, materialize

# Session config for the approximate minimum rows per slice. Keys with fewer rows aren't split.
MIN_SLICE_ROWS = "spark.shelfline.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 10_000
_SAMPLES_PER_SLICE = 8
_SLICES_PER_PARTITION = 8


@dataclass(frozen=True)
class WindowFunction:
    """SQL templates that evaluate a window function of the expression `value` over a timeline."""

    value: str
    in_window: str
    of_slice: str
    with_carry: str


_PRECEDING_FRAME = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_CUMULATIVE_FRAME = "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_UNBOUNDED_FRAME = (
    "OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
)
_COALESCE_CARRY = "coalesce({own}, {carry})"
_ADD_CARRY = "{own} + coalesce({carry}, 0)"


def previous(value: str) -> WindowFunction:
    """Return the last non-null `value` in the key's preceding rows, or null if there is none."""
    slice_agg = "max_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)"
    return WindowFunction(
        value, "last({value}, true) " + _PRECEDING_FRAME, slice_agg, _COALESCE_CARRY
    )


def following(value: str) -> WindowFunction:
    """Return the first non-null `value` in the key's following rows, or null if there is none."""
    slice_agg = "min_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)"
    return WindowFunction(
        value, "lead({value}) IGNORE NULLS OVER ({window})", slice_agg, _COALESCE_CARRY
    )


def sum_before(value: str) -> WindowFunction:
    """Sum a non-null integer `value` over the key's preceding rows (0 if there are none)."""
    return WindowFunction(
        value,
        f"coalesce(sum({{value}}) {_PRECEDING_FRAME}, 0)",
        "sum({value})",
        _ADD_CARRY,
    )


def sum_after(value: str) -> WindowFunction:
    """Sum a non-null integer `value` over the key's following rows (0 if there are none)."""
    return WindowFunction(
        value,
        f"sum({{value}}) {_UNBOUNDED_FRAME} - sum({{value}}) {_CUMULATIVE_FRAME}",
        "sum({value})",
        _ADD_CARRY,
    )


class Timeline:
    """A per-key row ordering, with the slice boundaries used to split hot keys.

    The constructor scans the key columns of `df`, so it should be cheap to re-read. `order` must
    uniquely identify the rows within a key; it sorts ascending with nulls first. If `scratch` is
    given, the small intermediate tables are materialized there and cleaned up with it.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        scratch: Scratch | None = None,
    ):
        self._key = list(key)
        self._order = ", ".join(order)
        self._position = f"struct({self._order})"
        self._materialize = scratch.materialize if scratch else materialize
        conf = df.sparkSession.conf
        aqe_partitions = conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        n_partitions = int(aqe_partitions or conf.get("spark.sql.shuffle.partitions"))
        self._max_slices = n_partitions * _SLICES_PER_PARTITION
        min_slice_rows = int(conf.get(MIN_SLICE_ROWS, str(_DEFAULT_MIN_SLICE_ROWS)))
        self._cuts = self._place_cuts(df, min_slice_rows)

    def add(self, df: DataFrame, **window_funcs: WindowFunction) -> DataFrame:
        """Add one column per window function to the timeline's DataFrame or one derived from it.

        If any keys are split, the result also has `_slice` and `_is_hot`. Keeping these columns
        lets subsequent calls avoid another shuffle.
        """
        if self._cuts is None:
            return self._look_within(df, self._key, window_funcs)
        sliced = df if "_slice" in df.columns else self._slice(df)
        slice_key = [*self._key, "_slice"]
        # Safe to broadcast: there is one row per hot-key slice, and the slice count is bounded.
        carry_values = broadcast(self._materialize(self._carries(sliced, window_funcs)))
        # Partitioning by `_is_hot` lets a later call push its hot-key filter below this window.
        windowed = self._look_within(sliced, [*slice_key, "_is_hot"], window_funcs)
        joined = lookup_join(windowed, carry_values, slice_key, "left")
        final_columns = {
            name: expr(func.with_carry.format(own=name, carry=f"_carry_{name}"))
            for name, func in window_funcs.items()
        }
        return joined.withColumns(final_columns).drop(
            *(f"_carry_{name}" for name in window_funcs)
        )

    def _look_within(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        window_funcs: Mapping[str, WindowFunction],
    ) -> DataFrame:
        window = f"PARTITION BY {', '.join(partition_by)} ORDER BY {self._order}"
        columns = [
            f"{func.in_window.format(value=func.value, window=window)} AS {name}"
            for name, func in window_funcs.items()
        ]
        return df.selectExpr("*", *columns)

    def _place_cuts(self, df: DataFrame, min_slice_rows: int) -> DataFrame | None:
        """Return the sorted slice boundaries for each hot key, or None if there are no hot keys."""
        samples_per_slice = _SAMPLES_PER_SLICE

        def sample(rows_per_slice: float) -> DataFrame:
            return df.sample(min(1.0, samples_per_slice / rows_per_slice), seed=0)

        key_counts = sample(min_slice_rows).groupBy(*self._key).count()
        if key_counts.filter(f"count >= {2 * samples_per_slice}").isEmpty():
            return None
        # Slice size scales with the data. Limiting the sample to twice its expected size puts a
        # hard bound on the slice count.
        positions = sample(max(min_slice_rows, df.count() / self._max_slices))
        positions = positions.selectExpr(*self._key, f"{self._position} AS position")
        boundaries = (
            positions.limit(2 * samples_per_slice * self._max_slices)
            .groupBy(*self._key)
            .agg(expr("sort_array(collect_list(position)) AS positions"))
            .filter(f"size(positions) >= {2 * samples_per_slice}")
            .selectExpr(
                *self._key,
                f"filter(positions, (p, i) -> i > 0 AND i % {samples_per_slice} = 0) AS _cuts",
            )
        )
        boundaries = self._materialize(boundaries)
        return None if boundaries.isEmpty() else boundaries

    def _slice(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, the number of boundaries at or before each row, using binary search."""
        df = lookup_join(df, broadcast(self._cuts), self._key, "left")
        df = df.selectExpr(
            "*",
            "_cuts IS NOT NULL AS _is_hot",
            f"{self._position} AS _position",
            "0 AS _slice",
        )
        for bit in reversed(range((2 * self._max_slices).bit_length())):
            condition = f"get(_cuts, _slice | {2**bit - 1}) <= _position"
            df = df.withColumn(
                "_slice", expr(f"if({condition}, _slice | {2**bit}, _slice)")
            )
        return df.drop("_cuts", "_position")

    def _carries(
        self, sliced: DataFrame, window_funcs: Mapping[str, WindowFunction]
    ) -> DataFrame:
        """Compute carry-over values by applying each window function to per-slice aggregates."""
        agg_exprs = [
            expr(func.of_slice.format(value=func.value, position=self._position)).alias(
                name
            )
            for name, func in window_funcs.items()
        ]
        window = f"PARTITION BY {', '.join(self._key)} ORDER BY _slice"
        carry_exprs = [
            f"{func.in_window.format(value=name, window=window)} AS _carry_{name}"
            for name, func in window_funcs.items()
        ]
        slice_summaries = (
            sliced.filter("_is_hot").groupBy(*self._key, "_slice").agg(*agg_exprs)
        )
        return slice_summaries.selectExpr(*self._key, "_slice", *carry_exprs)

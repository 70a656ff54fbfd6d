"""Tests that Timeline window functions match a brute-force reference, even with split hot keys."""

from __future__ import annotations

from itertools import groupby
from random import Random

import pytest

from shelfline.operators import timeline
from shelfline.operators.timeline import MIN_SLICE_ROWS, Timeline
from tests.support import assert_rows_equal, table

SCHEMA = "key string, day int, id int, value int"


def generate_skewed_rows() -> list[tuple]:
    """Generate rows where a third share a key and day, null is also a hot key and most values are null."""
    rng = Random(0)
    key_days = [("hot", 1)] * 400 + [
        (None, rng.choice([None, 1, 2])) for _ in range(300)
    ]
    key_days += [(f"k{rng.randrange(150)}", rng.randrange(3)) for _ in range(500)]
    ids = rng.sample(range(10_000), len(key_days))
    return [
        (*key_day, n, n if rng.random() < 0.02 else None)
        for key_day, n in zip(key_days, ids)
    ]


def brute_force_window_results(rows: list[tuple]) -> list[tuple]:
    expected = []
    sorted_rows = sorted(
        rows, key=lambda row: (str(row[0]), -1 if row[1] is None else row[1], row[2])
    )
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        group = list(group)
        for index, row in enumerate(group):
            frames = group[:index][::-1], group[index + 1 :]
            nearest = [
                next((r[3] for r in frame if r[3] is not None), None)
                for frame in frames
            ]
            expected.append(
                (row[2], *nearest, *(sum(r[2] for r in frame) for frame in frames))
            )
    return expected


@pytest.mark.parametrize("slice_rows", [8, 10_000])
def test_window_results_match_reference_with_and_without_slicing(
    spark, configure, slice_rows
):
    configure({MIN_SLICE_ROWS: slice_rows})
    rows = generate_skewed_rows()
    window_exprs = {
        "before": timeline.previous("value"),
        "after": timeline.following("value"),
        "sum_before": timeline.sum_before("id"),
        "sum_after": timeline.sum_after("id"),
    }
    df = table(spark, SCHEMA, rows)
    key_timeline = Timeline(df, ["key"], ["day", "id"])
    assert_rows_equal(
        key_timeline.add(df, **window_exprs).select("id", *window_exprs),
        brute_force_window_results(rows),
    )

    filtered_df = key_timeline.add(df, n=timeline.sum_before("1")).filter("id > 7000")
    expected = brute_force_window_results([row for row in rows if row[2] > 7000])
    assert_rows_equal(
        key_timeline.add(filtered_df, **window_exprs).select("id", *window_exprs),
        expected,
    )


def test_hot_key_is_split_into_small_slices_despite_tied_times(spark, configure):
    configure({MIN_SLICE_ROWS: 8})
    df = table(spark, SCHEMA, generate_skewed_rows())
    sliced_df = Timeline(df, ["key"], ["day", "id"]).add(df, n=timeline.sum_before("1"))
    max_slice_rows = (
        sliced_df.groupBy("key", "_slice").count().selectExpr("max(count)").first()[0]
    )
    assert max_slice_rows <= 60


def test_empty_input_returns_no_rows(spark):
    df = table(spark, SCHEMA, [])
    assert (
        Timeline(df, ["key"], ["id"]).add(df, before=timeline.previous("id")).isEmpty()
    )

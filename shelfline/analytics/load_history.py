"""Derive the catalogue's change history from a series of loads without replaying them in turn.

The inputs are the initial books snapshot and the load rows of the accepted batches.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfline.functions.sql import timestamp_literal
from shelfline.operators.batches import (
    ALL_FIELD_BITS,
    LOAD_ORDER,
    to_change_records,
    batch_has_field,
    compute_net_changes,
)
from shelfline.operators.joins import attach_summary
from shelfline.operators.periods import transform_by_period
from shelfline.operators.timeline import Timeline, following, previous, sum_before
from shelfline.schema import FIELDS, LOW_STOCK, VALUE_FIELDS

_LOAD_DATE_EXPR = "to_date(loaded_at)"


def summarize_load_changes(books: DataFrame, load_rows: DataFrame) -> DataFrame:
    """Count the inserted, changed and unchanged rows per batch."""
    _, change_log = _build_change_log(books, load_rows)
    return (
        change_log.filter("batch_id IS NOT NULL")
        .groupBy("batch_id")
        .agg(
            expr("count_if(is_first) AS n_inserted"),
            expr("count_if(NOT is_first AND differs) AS n_changed"),
            expr("count_if(NOT is_first AND NOT differs) AS n_unchanged"),
        )
    )


def build_version_history(books: DataFrame, load_rows: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each book, with versions numbered from 1.

    `valid_from` is null for a version that predates the loads, and `valid_to` for the current one.
    """
    timeline, change_log = _build_change_log(books, load_rows)
    fill_exprs = [
        f"if({batch_has_field(c)}, {c}, {c}_before.value) AS {c}" for c in VALUE_FIELDS
    ]
    versions = change_log.filter("is_first OR differs")
    versions = timeline.add(
        versions, n_earlier=sum_before("1"), valid_to=following("loaded_at")
    )
    return versions.selectExpr(
        "upc",
        "int(n_earlier + 1) AS version_no",
        *fill_exprs,
        "loaded_at AS valid_from",
        "valid_to",
    )


def get_snapshot_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the book fields from `build_version_history` output."""
    as_of_literal = timestamp_literal(as_of)
    is_active = f"coalesce(valid_from <= {as_of_literal}, true) AND coalesce({as_of_literal} < valid_to, true)"
    return history.filter(is_active).select(*FIELDS)


def build_daily_reports(
    books: DataFrame,
    load_rows: DataFrame,
    batches: DataFrame,
    threshold: int = LOW_STOCK,
) -> DataFrame:
    """Build end-of-day price and low-stock reports for each day from the first batch to the last.

    To avoid one row per book per day, states are pre-aggregated by rating and validity interval,
    and only the aggregates are exploded over the date range. Totals never use subtraction, so an
    extreme price leaves no floating-point error behind once it has been corrected.
    """
    is_low_stock = f"stock <= {threshold:d}"
    interval_totals = (
        _build_daily_states(books, load_rows)
        .groupBy("rate", "day", "next_day")
        .agg(
            expr("sum(price) AS price_sum"),
            expr("count(price) AS n_priced"),
            expr(f"count_if({is_low_stock}) AS n_low"),
            expr(f"max(created) FILTER (WHERE {is_low_stock}) AS newest_low"),
        )
    )
    # For intervals with the same start, the segment between two consecutive end dates is covered by
    # exactly those that end later. Each window partition has at most one row per day.
    end_desc_window = "OVER (PARTITION BY rate, day ORDER BY next_day DESC NULLS FIRST)"
    segments = interval_totals.selectExpr(
        "rate",
        f"coalesce(lead(next_day) {end_desc_window}, day) AS begins",
        "next_day - 1 AS ends",
        *(
            f"sum({name}) {end_desc_window} AS {name}"
            for name in ("price_sum", "n_priced", "n_low")
        ),
        f"max(newest_low) {end_desc_window} AS newest_low",
    )
    date_bounds = batches.selectExpr(
        "to_date(min(loaded_at)) AS first_day", "to_date(max(loaded_at)) AS last_day"
    )
    start = "coalesce(begins, first_day)"
    end = "coalesce(ends, last_day)"
    report_date_expr = (
        f"explode(if({start} <= {end}, sequence({start}, {end}), NULL)) AS report_date"
    )
    date_window = "OVER (PARTITION BY report_date)"
    return (
        attach_summary(segments, date_bounds)
        .selectExpr("*", report_date_expr)
        .groupBy("report_date", "rate")
        .agg(
            expr("try_divide(sum(price_sum), sum(n_priced)) AS avg_price"),
            expr(f"sum(sum(n_low)) {date_window} AS qnt_books"),
            expr(f"max(max(newest_low)) {date_window} AS stock_date"),
        )
    )


def _to_initial_load_rows(books: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert stored books to load rows with a null batch id and load time, so they sort first."""
    return books.selectExpr(
        "bigint(NULL) AS batch_id",
        "CAST(NULL AS timestamp_ntz) AS loaded_at",
        f"{ALL_FIELD_BITS} AS carried_bits",
        *FIELDS,
        *extra_cols,
    )


def _build_change_log(
    books: DataFrame, load_rows: DataFrame
) -> tuple[Timeline, DataFrame]:
    """Return the timeline and all writes, with previous field values and change flags."""
    writes = _to_initial_load_rows(books).unionByName(load_rows)
    timeline = Timeline(writes, ["upc"], LOAD_ORDER)
    # Wrap values in a struct to distinguish an explicit null from a field absent from the batch.
    previous_values = {
        f"{name}_before": previous(
            f"if({batch_has_field(name)}, struct({name} AS value), NULL)"
        )
        for name in FIELDS
    }
    has_changes = " OR ".join(
        f"{batch_has_field(c)} AND NOT {c} <=> {c}_before.value" for c in VALUE_FIELDS
    )
    with_previous = timeline.add(writes, **previous_values)
    is_first = "upc_before IS NULL AS is_first"
    return timeline, with_previous.selectExpr(
        "*", is_first, f"{has_changes} AS differs"
    )


def _build_daily_states(books: DataFrame, load_rows: DataFrame) -> DataFrame:
    """Return each book's state between its load dates; `day` is null for the initial state."""
    writes = _to_initial_load_rows(books, "created").unionByName(
        load_rows, allowMissingColumns=True
    )
    return transform_by_period(
        writes,
        _derive_states_from_writes,
        key="upc",
        period=_LOAD_DATE_EXPR,
        row_id="batch_id",
    )


def _derive_states_from_writes(writes: DataFrame) -> DataFrame:
    """Derive daily states for a subset of books, given all writes to those books."""
    changes = to_change_records(writes, f"{_LOAD_DATE_EXPR} AS day", "created")
    # Each window partition has at most one row per day, however often the book is loaded.
    upc_window = "OVER (PARTITION BY upc ORDER BY day)"
    return compute_net_changes(changes, "day", "created").selectExpr(
        "day",
        f"lead(day) {upc_window} AS next_day",
        f"first(coalesce(first_loaded_at, created)) {upc_window} AS created",
        *(
            f"(last({name}, true) {upc_window}).value AS {name}"
            for name in ("rate", "price", "stock")
        ),
    )

"""Price and stock time series from scraped rows, whether or not their batch was loaded.

A product's readings are ordered by scrape time, with row id as the tiebreaker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfline.functions.sql import (
    try_cast_float,
    is_finite,
    seconds_between,
    week_start,
)
from shelfline.operators.periods import transform_by_period
from shelfline.operators.timeline import (
    Timeline,
    following,
    previous,
    sum_after,
    sum_before,
)
from shelfline.schema import LOW_STOCK

READING_ORDER = ("scraped_at", "row_id")
READING_POSITION = f"struct({', '.join(READING_ORDER)})"

_SECONDS_PER_DAY = 24 * 60 * 60
_WEEK_START_EXPR = week_start("scraped_at")


def filter_valid_readings(
    batch_rows: DataFrame, field: str, condition: str | None = None
) -> DataFrame:
    """Return readings that have a UPC and satisfy `condition` (default: `field` is not null)."""
    condition = condition or f"{field} IS NOT NULL"
    return batch_rows.filter(f"upc IS NOT NULL AND ({condition})").select(
        "upc", *READING_ORDER, field
    )


def build_price_periods(batch_rows: DataFrame) -> DataFrame:
    """Build each product's constant-price periods, without gaps or overlaps."""
    readings = filter_valid_readings(batch_rows, "price", is_finite("price"))
    timeline = Timeline(readings, ["upc"], READING_ORDER)
    with_previous = timeline.add(
        readings, previous_price=previous("price"), n_later=sum_after("1")
    )
    periods = timeline.add(
        with_previous.filter("NOT price <=> previous_price"),
        n_earlier_periods=sum_before("1"),
        next_period=following("struct(scraped_at, n_later)"),
    )
    return periods.selectExpr(
        "upc",
        "int(n_earlier_periods + 1) AS period_no",
        "price",
        "previous_price",
        "scraped_at AS valid_from",
        "next_period.scraped_at AS valid_to",
        "n_later - coalesce(next_period.n_later, -1) AS n_readings",
    )


def compute_weekly_price_index(batch_rows: DataFrame) -> DataFrame:
    """Compute a chained price index per category from products seen in consecutive weeks.

    `price_ratio` is the geometric mean of their week-over-week price ratios, and `price_index` is
    100 times its cumulative product. Adding or removing products doesn't affect the index.
    """
    readings = batch_rows.filter(
        f"upc IS NOT NULL AND price > 0 AND {try_cast_float('price')} IS NOT NULL"
    )
    price_changes = transform_by_period(
        readings,
        _compute_weekly_price_changes,
        key="upc",
        period=_WEEK_START_EXPR,
        row_id="row_id",
    )
    weekly_ratios = price_changes.groupBy("category", "week_start").agg(
        expr("count(*) AS n_pairs"), expr("avg(log_ratio) AS log_ratio")
    )
    # Each window partition has at most one row per calendar week.
    return weekly_ratios.selectExpr(
        "* EXCEPT (log_ratio)",
        "exp(log_ratio) AS price_ratio",
        "100 * exp(sum(log_ratio) OVER (PARTITION BY category ORDER BY week_start)) AS price_index",
    )


def compute_stock_movements(batch_rows: DataFrame) -> DataFrame:
    """Infer each product's sales and restocks from the deltas between consecutive stock readings.

    `days_of_cover` is how long the latest stock would last at the observed sales rate.
    """
    readings = filter_valid_readings(
        batch_rows, "stock", f"stock BETWEEN {-(2**31)} AND {2**31 - 1}"
    )
    with_previous = Timeline(readings, ["upc"], READING_ORDER).add(
        readings, before=previous("stock")
    )
    totals = with_previous.groupBy("upc").agg(
        expr("sum(greatest(before - stock, 0)) AS units_sold"),
        expr("sum(greatest(stock - before, 0)) AS units_restocked"),
        expr("count_if(stock > before) AS n_restocks"),
        expr(f"int(max_by(stock, {READING_POSITION})) AS last_stock"),
        expr(f"{seconds_between('min(scraped_at)', 'max(scraped_at)')} AS seconds"),
    )
    elapsed_days = f"nullif(seconds, 0D) / {_SECONDS_PER_DAY}"
    return totals.selectExpr(
        "* EXCEPT (seconds)",
        f"try_divide(last_stock * ({elapsed_days}), units_sold) AS days_of_cover",
    )


def find_low_stock_periods(
    batch_rows: DataFrame, threshold: int = LOW_STOCK
) -> DataFrame:
    """Return each product's periods of consecutive low-stock readings, with the restock time."""
    readings = filter_valid_readings(batch_rows, "stock")
    timeline = Timeline(readings, ["upc"], READING_ORDER)
    # Low-stock readings belong to the same period if they share the same next restock.
    next_restock = following(f"if(stock > {threshold:d}, {READING_POSITION}, NULL)")
    periods = (
        timeline.add(readings, refill=next_restock)
        .filter(f"stock <= {threshold:d}")
        .groupBy("upc", "refill")
        .agg(
            expr(f"min({READING_POSITION}) AS start"),
            expr("count(*) AS n_readings"),
            expr("min(stock) AS min_stock"),
        )
        .select("*", "start.*")
    )
    return timeline.add(periods, n_earlier=sum_before("1")).selectExpr(
        "upc",
        "int(n_earlier + 1) AS spell_no",
        "scraped_at AS low_from",
        "refill.scraped_at AS refilled_at",
        "n_readings",
        "min_stock",
    )


def _compute_weekly_price_changes(readings: DataFrame) -> DataFrame:
    """Compute each product's week-over-week log price ratio, using each week's last price."""
    weekly_prices = readings.groupBy(
        "upc", expr(f"{_WEEK_START_EXPR} AS week_start")
    ).agg(
        expr(
            f"max_by(struct(category, ln(price) AS log_price), {READING_POSITION}) AS last"
        )
    )
    # Each window partition has at most one row per calendar week.
    upc_window = "OVER (PARTITION BY upc ORDER BY week_start)"
    return weekly_prices.selectExpr(
        "last.category",
        "week_start",
        f"last.log_price - lag(last.log_price) {upc_window} AS log_ratio",
        f"lag(week_start) {upc_window} = week_start - 7 AS is_adjacent",
    ).filter("is_adjacent")

"""Estimate the probability that a product is low on stock at its next reading.

Each reading is assigned a state: a stock-level bucket combined with a sales-rate bucket. A state's
probability is the rate at which it was followed by low stock. To handle sparse states, that rate is
smoothed towards the rate for its stock bucket, which is in turn smoothed towards the global rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfline.analytics.readings import READING_ORDER, filter_valid_readings
from shelfline.models.holdout import CODE_IS_HELD_OUT, usage
from shelfline.operators.joins import attach_summary
from shelfline.operators.timeline import (
    Timeline,
    following,
    previous,
    sum_after,
    sum_before,
)
from shelfline.schema import LOW_STOCK
from shelfline.sources.scratch import materialize

# Pseudo-count given to the prior at each level of smoothing.
PRIOR_WEIGHT = 10

# Buckets are log-scaled, and the last bucket of each feature has no upper bound.
_STOCK_BANDS = 19
_PACE_BANDS = 8


def predict_low_stock_risk(df: DataFrame, threshold: int = LOW_STOCK) -> DataFrame:
    """Predict the risk at the last and next reading of each product with at least two readings.

    `backtest_risk` predicts `ended_low` from earlier readings only. Every product's last reading
    is excluded from training, so the backtest has no label leakage even for training products.
    """
    states = materialize(_build_stock_states(df, threshold))
    products = (
        states.filter("n_later <= 1")
        .groupBy("upc", "usage")
        .agg(
            expr("max(next_is_low) AS ended_low"),
            expr("max(state) FILTER (WHERE n_later = 1) AS backtest_state"),
            expr("max(state) FILTER (WHERE n_later = 0) AS last_state"),
        )
        .filter("backtest_state IS NOT NULL")
    )
    return attach_summary(products, _fit_state_risks(states)).selectExpr(
        "upc",
        "usage",
        "ended_low",
        "risks[backtest_state] AS backtest_risk",
        "risks[last_state] AS next_risk",
    )


def _build_stock_states(df: DataFrame, threshold: int) -> DataFrame:
    """Compute each reading's state without lookahead, and label it with the next outcome."""
    readings = filter_valid_readings(df, "stock")
    timeline = Timeline(readings, ["upc"], READING_ORDER)
    transitions = timeline.add(
        readings,
        before=previous("double(stock)"),
        next_is_low=following(f"stock <= {threshold:d}"),
        n_later=sum_after("1"),
    )
    # A stock increase masks any sales, so exclude those intervals from the sales rate.
    transitions = transitions.selectExpr(
        "*",
        "if(before >= stock, 1, 0) AS is_seen",
        "if(before >= stock, before - stock, 0) AS sold",
    )
    totals = timeline.add(
        transitions, n_seen=sum_before("is_seen"), n_sold=sum_before("sold")
    )
    sales_rate = "try_divide(n_sold + sold, n_seen + is_seen)"
    rate_bucket = f"least(coalesce(1 + floor(1.5 * log2({sales_rate} + 1)), 0), {_PACE_BANDS - 1})"
    stock_bucket = (
        f"least(floor(3 * log2(greatest(stock, 0) + 1D)), {_STOCK_BANDS - 1})"
    )
    state = f"int({stock_bucket} * {_PACE_BANDS} + {rate_bucket}) AS state"
    return totals.selectExpr(
        "upc", usage(CODE_IS_HELD_OUT), state, "next_is_low", "n_later"
    )


def _fit_state_risks(states: DataFrame) -> DataFrame:
    """Return one row with a `risks` array indexed by state; all nulls without training products."""
    train_df = states.filter("usage = 'train' AND n_later >= 1")
    all_states = states.sparkSession.range(
        0, _STOCK_BANDS * _PACE_BANDS, numPartitions=1
    )
    # The result has one row per state, observed or not, so its size is small and fixed.
    counts = (
        train_df.unionByName(all_states.toDF("state"), allowMissingColumns=True)
        .groupBy("state")
        .agg(
            expr("count(upc) > 0 AS has_product"),
            expr("count_if(n_later > 1) AS n"),
            expr("count_if(n_later > 1 AND next_is_low) AS n_low"),
        )
    )

    def smooth_rate(prior: str, n_low: str, n: str) -> str:
        return f"({n_low} + {PRIOR_WEIGHT} * {prior}) / ({n} + {PRIOR_WEIGHT})"

    global_rate = smooth_rate("0.5D", "sum(n_low)", "sum(n)")
    global_prior = counts.selectExpr(
        f"if(bool_or(has_product), {global_rate}, NULL) AS overall"
    )
    bucket_window = f"OVER (PARTITION BY state div {_PACE_BANDS})"
    bucket_rate = smooth_rate(
        "overall", f"sum(n_low) {bucket_window}", f"sum(n) {bucket_window}"
    )
    return (
        attach_summary(counts, global_prior)
        .selectExpr("state", f"{smooth_rate(bucket_rate, 'n_low', 'n')} AS risk")
        .selectExpr("sort_array(collect_list(struct(state, risk))).risk AS risks")
    )

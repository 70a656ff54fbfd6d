"""Estimate book prices to detect mispriced titles and impute missing prices.

Log price is modelled as a global mean plus one effect per factor. Each effect is the mean residual
after applying the previous effects, shrunk towards zero for groups with few books.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfline.functions.sql import is_finite
from shelfline.models.holdout import CODE_IS_HELD_OUT, usage
from shelfline.operators.joins import attach_summary, lookup_join
from shelfline.sources.scratch import materialize

FACTORS = (("category",), ("item_type", "rate"))

# Pseudo-count of zero-residual books added when estimating each effect.
SHRINKAGE = 1


def predict_prices(books: DataFrame) -> DataFrame:
    """Predict `expected_price` for each book. Factor levels unseen in training have zero effect."""
    books = books.selectExpr(
        "*", usage(CODE_IS_HELD_OUT, f"price > 0 AND {is_finite('price')}")
    )
    group_stats = materialize(
        books.filter("usage = 'train'")
        .groupBy(*(name for factor in FACTORS for name in factor))
        .agg(expr("count(*) AS n"), expr("avg(ln(price)) AS log_price"))
    )
    intercept = group_stats.selectExpr("sum(n * log_price) / sum(n) AS estimate")
    group_stats, books = attach_summary(group_stats, intercept), attach_summary(
        books, intercept
    )
    for factor in FACTORS:
        effects = group_stats.groupBy(*factor).agg(
            expr(f"sum(n * (log_price - estimate)) / (sum(n) + {SHRINKAGE}) AS effect")
        )
        group_stats, books = (
            _add_effect(df, effects, factor) for df in (group_stats, books)
        )
    return books.selectExpr("upc", "usage", "price", "exp(estimate) AS expected_price")


def _add_effect(
    df: DataFrame, effects: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    joined = lookup_join(df, effects, join_keys, "left")
    return joined.withColumn("estimate", expr("estimate + coalesce(effect, 0D)")).drop(
        "effect"
    )

"""Approximate aggregates from fixed-size sketches, for histories too large to recount or sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_estimate, percentile_approx

from shelfline.functions.sql import is_finite, week_start
from shelfline.schema import TableSpec

PRODUCT_SKETCHES = TableSpec(
    "product_sketches",
    {
        "category": "string",
        "week_start": "date",
        "n_rows": "bigint",
        "sketch": "binary",
    },
    key=("category", "week_start"),
)

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB.
_HLL_LG_CONFIG_K = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

PERCENTILES = (5, 25, 50, 75, 95)


def build_weekly_product_sketches(batch_rows: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of UPCs per category and week."""
    # Hash the UPC first: the sketch skips empty strings, which count as valid codes here.
    return (
        batch_rows.filter("upc IS NOT NULL AND category IS NOT NULL")
        .groupBy("category", expr(f"{week_start('scraped_at')} AS week_start"))
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"hll_sketch_agg(xxhash64(upc), {_HLL_LG_CONFIG_K}) AS sketch"),
        )
    )


def estimate_products_per_week(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct products in each weekly sketch."""
    return sketches.withColumn("approx_products", hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def estimate_products_per_category(sketches: DataFrame) -> DataFrame:
    """Merge weekly sketches to estimate distinct products per category across the given weeks."""
    return sketches.groupBy("category").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_products"),
    )


def estimate_price_quantiles(batch_rows: DataFrame) -> DataFrame:
    """Count finite prices per rating and estimate their quantiles, `p05` to `p95`."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    quantile_exprs = [
        f"quantiles[{index}] AS p{percent:02d}"
        for index, percent in enumerate(PERCENTILES)
    ]
    return (
        batch_rows.filter(is_finite("price"))
        .groupBy("rate")
        .agg(
            expr("count(*) AS n_prices"),
            percentile_approx("price", probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .selectExpr("rate", "n_prices", *quantile_exprs)
    )

"""Reports on the current state of the stored catalogue."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from shelfline.functions.sql import is_finite, text_literal, week_start
from shelfline.operators.joins import attach_summary, lookup_join
from shelfline.operators.timeline import Timeline, following, sum_after, sum_before
from shelfline.schema import FIELDS, LOW_STOCK


def filter_low_stock(books: DataFrame, threshold: int = LOW_STOCK) -> DataFrame:
    """Return books with stock at or below `threshold`. Null stock is excluded."""
    return books.filter(f"stock <= {threshold:d}")


def summarize_low_stock(books: DataFrame, threshold: int = LOW_STOCK) -> DataFrame:
    """Return one row with the count of low-stock books and their latest insert timestamp."""
    return filter_low_stock(books, threshold).selectExpr(
        "count(*) AS qnt_books", "max(created) AS stock_date"
    )


def compute_avg_price_by_rating(books: DataFrame) -> DataFrame:
    """Compute the average price per rating in double precision."""
    return books.groupBy("rate").agg(avg("price").alias("avg_price"))


def build_price_and_stock_report(
    books: DataFrame, threshold: int = LOW_STOCK
) -> DataFrame:
    """Return the average price per rating, with the overall low-stock summary on every row."""
    return attach_summary(
        compute_avg_price_by_rating(books), summarize_low_stock(books, threshold)
    )


def build_dashboard_metrics(books: DataFrame, threshold: int = LOW_STOCK) -> DataFrame:
    """Aggregate price and stock by category and rating, with subtotals and a grand total."""
    grain_expr = "elt(int(grouping_id()) + 1, 'category_rate', 'category', 'rate', 'total') AS grain"
    metrics = books.cube("category", "rate").agg(
        expr(grain_expr),
        expr("count(*) AS n_titles"),
        expr("avg(price) AS avg_price"),
        expr(f"count_if(stock <= {threshold:d}) AS n_low_stock"),
        expr("sum(stock) AS n_copies"),
    )
    return metrics.selectExpr("grain", "* EXCEPT (grain)")


def get_top_books_per_category(books: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N in-stock books per category by rating, then reviews, then lowest price.

    Spark applies the rank limit within each task before the shuffle, so large categories don't
    cause skew.
    """
    rank_expr = """row_number() OVER (
        PARTITION BY category ORDER BY rate DESC, reviews DESC NULLS LAST, price NULLS LAST, upc)"""
    return (
        books.filter("stock > 0 AND rate IS NOT NULL")
        .selectExpr(
            "category", f"{rank_expr} AS place", "upc", "rate", "reviews", "price"
        )
        .filter(f"place <= {top_n:d}")
    )


def compute_weekly_growth(books: DataFrame) -> DataFrame:
    """Count new books per category and week, with a running total per category."""
    return (
        books.filter("created IS NOT NULL")
        .groupBy("category", expr(f"{week_start('created')} AS week_start"))
        .agg(expr("count(*) AS n_new"))
        .selectExpr(
            "*",
            "sum(n_new) OVER (PARTITION BY category ORDER BY week_start) AS n_total",
        )
    )


def find_tax_mismatches(books: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return books where net price plus tax differs from gross price, or any of them is missing."""
    gap_expr = "(double(price_incl_tax) - double(price_excl_tax) - double(tax))"
    return (
        books.selectExpr("upc", f"if({is_finite(gap_expr)}, {gap_expr}, NULL) AS gap")
        .filter(f"gap IS NULL OR abs(gap) > {tolerance}D")
        .selectExpr(
            "upc", "if(gap IS NULL, 'incomplete', 'mismatch') AS problem", "gap"
        )
    )


def find_price_outliers(books: DataFrame, iqr_factor: float = 1.5) -> DataFrame:
    """Return books priced more than `iqr_factor` * IQR outside their category's Q1 to Q3 range."""
    priced_books = books.filter(is_finite("price")).select("upc", "category", "price")
    quartiles = compute_exact_quantiles(
        priced_books, "category", "price", {"q1": 0.25, "q3": 0.75}
    )
    side_expr = f"""CASE WHEN price < q1 - {iqr_factor}D * (q3 - q1) THEN 'low'
                    WHEN price > q3 + {iqr_factor}D * (q3 - q1) THEN 'high' END AS side"""
    return (
        lookup_join(priced_books, quartiles, ["category"])
        .selectExpr("*", side_expr)
        .filter("side IS NOT NULL")
    )


def compute_exact_quantiles(
    df: DataFrame, group_col: str, value_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group. Values must be finite.

    Spark's built-in exact percentile holds all of a group's values in one task's memory. To avoid
    that, values are counted and ranked with a `Timeline`, and each quantile is looked up by rank.
    """
    ranked = Timeline(df, [group_col], [value_col]).add(
        df.groupBy(group_col, value_col).agg(expr("count(*) AS n")),
        n_below=sum_before("n"),
        n_above=sum_after("n"),
        next_value=following(f"double({value_col})"),
    )

    def build_quantile_expr(probability: float) -> str:
        rank = f"{probability}D * (n_below + n + n_above - 1)"
        weight = f"greatest({rank} - (n_below + n - 1), 0D)"
        interpolated = (
            f"{value_col} + {weight} * coalesce(next_value - {value_col}, 0D)"
        )
        return f"max({interpolated}) FILTER (WHERE n_below <= {rank} AND {rank} < n_below + n)"

    quantile_cols = [
        expr(build_quantile_expr(p)).alias(name) for name, p in probabilities.items()
    ]
    return ranked.groupBy(group_col).agg(*quantile_cols)


def profile(
    tables: Mapping[str, DataFrame], columns: Sequence[str] = FIELDS
) -> DataFrame:
    """Compute row, null and exact distinct counts, plus min and max, per table and column.

    Min and max use finite values for numeric columns and lengths for string columns. Each table
    is scanned once, and empty tables are included in the result.
    """
    cells = reduce(
        DataFrame.union,
        (_unpivot_cells(name, df, columns) for name, df in tables.items()),
    )
    value_counts = cells.groupBy("table_name", "column_name", "text", "number").agg(
        expr("sum(n) AS n")
    )
    value_or_length = f"if({is_finite('number')}, number, length(text))"
    is_null = "text IS NULL AND number IS NULL"
    return value_counts.groupBy("table_name", "column_name").agg(
        expr("sum(n) AS n_rows"),
        expr(f"sum(if({is_null}, n, 0)) AS n_null"),
        expr(f"count_if(NOT ({is_null})) AS n_distinct"),
        expr(f"min({value_or_length}) AS min_value"),
        expr(f"max({value_or_length}) AS max_value"),
    )


def _unpivot_cells(table_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per cell (weight 1), plus a placeholder row per column (weight 0)."""
    dtypes = dict(df.dtypes)
    null_exprs = [f"CAST(NULL AS {dtypes[name]})" for name in columns]
    weighted_rows = df.selectExpr(*columns, "1L AS n").union(
        df.sparkSession.range(0, 1, numPartitions=1).selectExpr(*null_exprs, "0L")
    )
    stack_args = [
        (
            f"'{name}', {name}, double(NULL)"
            if dtypes[name] == "string"
            else f"'{name}', string(NULL), double({name})"
        )
        for name in columns
    ]
    return weighted_rows.selectExpr(
        f"{text_literal(table_name)} AS table_name",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, text, number)",
        "n",
    )

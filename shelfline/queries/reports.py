"""Queries for analysts: the saved report, ad hoc SQL, and price and stock analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.analytics import catalog, readings, sketches
from shelfline.plans import reporting
from shelfline.queries.inputs import (
    read_archived_books,
    read_scraped_rows,
    warehouse_naming_books,
    warehouse_with_books,
)
from shelfline.queries.tables import upsert
from shelfline.schema import BOOKS, LOW_STOCK, STAGED_BOOKS
from shelfline.sources.archive import Archive
from shelfline.sources.warehouse import temporary_warehouse

STOCK_VALUE_SQL = """
    SELECT item_type, count(*) AS n_titles, sum(stock) AS n_copies,
           sum(double(price) * stock) AS stock_value
    FROM IDENTIFIER(:books)
    GROUP BY item_type
"""


def catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved report, store it as the table `results` and return the stored rows."""
    with warehouse_naming_books(spark, data_dir) as warehouse:
        return reporting.store_report(warehouse)


def run_saved_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report's saved SQL file against the books table without storing the result."""
    with warehouse_naming_books(spark, data_dir) as warehouse:
        return reporting.run_catalog_report(warehouse)


def store_report_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored report after a later load: first unchanged, then explicitly overwritten."""
    with warehouse_with_books(spark, data_dir) as warehouse:
        reporting.store_report(warehouse)
        warehouse.table(BOOKS).replace(upsert(spark, data_dir))
        existing_report = reporting.store_report(warehouse)
        refreshed_report = reporting.store_report(warehouse, overwrite=True)
    return existing_report.selectExpr("'keep' AS write_mode", "*").union(
        refreshed_report.selectExpr("'overwrite'", "*")
    )


def adhoc_sql(
    spark: SparkSession, data_dir: str, statement: str = STOCK_VALUE_SQL
) -> DataFrame:
    """Run an SQL statement against the books table; defaults to stock value per item type."""
    with warehouse_naming_books(spark, data_dir) as warehouse:
        return reporting.run_sql(warehouse, statement)


def preview_books(spark: SparkSession, data_dir: str, n_rows: int = 10) -> DataFrame:
    """Return up to `n_rows` arbitrary books as a preview."""
    return read_archived_books(spark, data_dir).limit(n_rows)


def low_stock_titles(
    spark: SparkSession, data_dir: str, threshold: int = LOW_STOCK
) -> DataFrame:
    """Return the low-stock titles that need reordering."""
    titles = catalog.filter_low_stock(read_archived_books(spark, data_dir), threshold)
    return titles.select("upc", "category", "rate", "price", "stock", "created")


def low_stock_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the low-stock titles."""
    return catalog.summarize_low_stock(read_archived_books(spark, data_dir)).select(
        "qnt_books"
    )


def low_stock_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest insert timestamp among low-stock titles."""
    return catalog.summarize_low_stock(read_archived_books(spark, data_dir)).select(
        "stock_date"
    )


def avg_price_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average price per rating."""
    return catalog.compute_avg_price_by_rating(read_archived_books(spark, data_dir))


def price_and_stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average price per rating and the low-stock summary directly from the archive."""
    return catalog.build_price_and_stock_report(read_archived_books(spark, data_dir))


def category_rating_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report metrics by category and rating, with subtotals and a grand total."""
    return catalog.build_dashboard_metrics(read_archived_books(spark, data_dir))


def best_books_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated in-stock books per category."""
    return catalog.get_top_books_per_category(read_archived_books(spark, data_dir))


def catalog_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new titles per category and week, with a running total per category."""
    return catalog.compute_weekly_growth(read_archived_books(spark, data_dir))


def tax_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books whose separately scraped net price, tax and gross price don't reconcile."""
    return catalog.find_tax_mismatches(read_archived_books(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each category, often caused by a misplaced decimal point."""
    return catalog.find_price_outliers(read_archived_books(spark, data_dir))


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the books and staging tables side by side to catch a broken scrape before a merge."""
    archive = Archive(spark, data_dir)
    return catalog.profile(
        {spec.name: archive.read(spec) for spec in (BOOKS, STAGED_BOOKS)}
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each product's price was constant."""
    return readings.build_price_periods(read_scraped_rows(spark, data_dir))


def weekly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a like-for-like, week-over-week price index per category."""
    return readings.compute_weekly_price_index(read_scraped_rows(spark, data_dir))


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's sales, restocks and estimated time to stockout."""
    return readings.compute_stock_movements(read_scraped_rows(spark, data_dir))


def low_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's low-stock periods and when it was restocked."""
    return readings.find_low_stock_periods(read_scraped_rows(spark, data_dir))


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products per category, weekly and overall, from stored sketches."""
    with temporary_warehouse(spark) as warehouse:
        weekly_sketches = sketches.build_weekly_product_sketches(
            read_scraped_rows(spark, data_dir)
        )
        stored_sketches = warehouse.table(sketches.PRODUCT_SKETCHES).replace(
            weekly_sketches
        )
    return sketches.estimate_products_per_week(stored_sketches).unionByName(
        sketches.estimate_products_per_category(stored_sketches),
        allowMissingColumns=True,
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of scraped prices per rating over the full history."""
    return sketches.estimate_price_quantiles(read_scraped_rows(spark, data_dir))

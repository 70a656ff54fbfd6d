"""Queries that run a stream over all files in the archive and return its sink table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfline.schema import BOOKS, RESULTS, TableSpec
from shelfline.sources.archive import Archive
from shelfline.sources.warehouse import temporary_warehouse
from shelfline.streaming import books, pages, stock
from shelfline.streaming.runner import Streams


def stream_extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each product page's complete record once, as the pages arrive."""
    return _run_stream_and_read(
        spark, data_dir, pages.extract_records, pages.STREAMED_RECORDS
    )


def stream_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fetch failures per site in ten-minute windows."""
    return _run_stream_and_read(
        spark, data_dir, pages.watch_fetch_errors, pages.FETCH_ERRORS
    )


def stream_links_to_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each listed link to the fetch that followed it within an hour."""
    return _run_stream_and_read(
        spark, data_dir, pages.match_links, pages.LINK_MATCHES
    ).drop("due_at")


def stream_pages_to_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert books directly from product pages, using each book's latest parseable page."""
    return _run_stream_and_read(spark, data_dir, books.pages_to_books, BOOKS)


def stream_load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each batch into the books table as soon as its metadata arrives."""
    return _run_stream_and_read(spark, data_dir, books.batches_to_books, BOOKS)


def stream_catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the price and low-stock report as scraped rows arrive."""
    return _run_stream_and_read(spark, data_dir, stock.keep_report_current, RESULTS)


def stream_low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert each time a product becomes low on stock."""
    alerts = _run_stream_and_read(
        spark, data_dir, stock.raise_low_stock_alerts, stock.LOW_STOCK_ALERTS
    )
    return alerts.filter("NOT is_withdrawn").drop("is_withdrawn")


def _run_stream_and_read(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[[Streams], StreamingQuery],
    spec: TableSpec,
) -> DataFrame:
    # The stream is never restarted, so its partition counts can match the current core count.
    n_cores = spark.sparkContext.defaultParallelism
    partition_counts = {"key_partitions": n_cores, "state_partitions": n_cores}
    with temporary_warehouse(spark) as warehouse:
        start_query(
            Streams(Archive(spark, data_dir), warehouse, **partition_counts)
        ).awaitTermination()
        return warehouse.table(spec).read()

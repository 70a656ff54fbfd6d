"""Shared query inputs: archive table readers and warehouses initialized from an archive."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans.loads import initialize_books_table
from shelfline.plans.reporting import register_archive_table
from shelfline.schema import BATCH_ROWS, BOOKS, FIELDS, PRODUCT_PAGES, STAGED_BOOKS
from shelfline.sources.archive import Archive
from shelfline.sources.warehouse import Warehouse, temporary_warehouse

# Default load timestamp for the staged batch.
LOAD_TIME = datetime(2022, 4, 1)


def read_archived_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the books table from the archive."""
    return Archive(spark, data_dir).read(BOOKS)


def read_staged_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ten fields of the archive's staged rows. Staging timestamps are never merged."""
    return Archive(spark, data_dir).read(STAGED_BOOKS).select(*FIELDS)


def read_scraped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all scraped rows without validating them."""
    return Archive(spark, data_dir).read(BATCH_ROWS)


def product_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all product page fetch attempts, ready for parsing."""
    return Archive(spark, data_dir).read_for_parsing(PRODUCT_PAGES)


@contextmanager
def warehouse_with_books(spark: SparkSession, data_dir: str) -> Iterator[Warehouse]:
    """Yield a temporary warehouse seeded with a copy of the archived books."""
    with temporary_warehouse(spark) as warehouse:
        initialize_books_table(warehouse, Archive(spark, data_dir))
        yield warehouse


@contextmanager
def warehouse_naming_books(spark: SparkSession, data_dir: str) -> Iterator[Warehouse]:
    """Yield a temporary warehouse with the archived books registered for SQL to query in place."""
    with temporary_warehouse(spark) as warehouse:
        register_archive_table(warehouse, Archive(spark, data_dir), BOOKS)
        yield warehouse

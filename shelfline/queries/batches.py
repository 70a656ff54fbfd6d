"""Queries that validate, load and audit scraped batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfline.analytics import assortment, load_history
from shelfline.functions.sql import timestamp_literal
from shelfline.operators import constraints
from shelfline.operators.batches import get_accepted_rows, apply_loads, validate_batches
from shelfline.operators.joins import filter_by_ids
from shelfline.plans import loads, maintenance
from shelfline.queries.inputs import (
    read_archived_books,
    read_scraped_rows,
    warehouse_with_books,
)
from shelfline.schema import BATCH_ROWS, BATCHES, BOOKS, FIELDS
from shelfline.sources.archive import Archive
from shelfline.sources.scratch import Scratch, materialize
from shelfline.sources.warehouse import temporary_warehouse


def conform_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast scraped rows to the books schema and list the columns whose values don't conform."""
    rows = read_scraped_rows(spark, data_dir).select("row_id", *FIELDS)
    return constraints.conform_to_schema(rows, keep=["row_id"])


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys that prevent a batch from loading."""
    return constraints.find_key_violations(
        read_scraped_rows(spark, data_dir), "upc", ["batch_id"], "row_id"
    )


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scraped strings that exceed their column's length limit in the books table."""
    violations = constraints.find_length_violations(
        read_scraped_rows(spark, data_dir), ["row_id", "batch_id"]
    )
    return violations.select(
        "row_id", "column_name", "batch_id", "text_length", "max_length"
    )


def batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each batch can be loaded in full, with the rejection reason if not."""
    verdicts = validate_batches(*_read_batches_and_rows(spark, data_dir))
    return verdicts.select("batch_id", "n_rows", "verdict")


def load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every valid batch in load order and return the books table."""
    with warehouse_with_books(spark, data_dir) as warehouse:
        loads.load_batches(warehouse, *_read_batches_and_rows(spark, data_dir))
        return warehouse.table(BOOKS).read()


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows, quarantine invalid ones and return the books table."""
    with warehouse_with_books(spark, data_dir) as warehouse:
        loads.load_sound_rows(warehouse, *_read_batches_and_rows(spark, data_dir))
        return warehouse.table(BOOKS).read()


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows quarantined during a load, with their raw values and rejection reasons."""
    with warehouse_with_books(spark, data_dir) as warehouse:
        return loads.load_sound_rows(
            warehouse, *_read_batches_and_rows(spark, data_dir)
        )


def append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every valid batch to a typed log table and return that table."""
    with temporary_warehouse(spark) as warehouse:
        loads.log_batches(warehouse, *_read_batches_and_rows(spark, data_dir))
        return warehouse.table(loads.BOOK_LOG).read()


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated and unchanged books for each accepted batch."""
    accepted_rows = materialize(_read_accepted_rows(spark, data_dir))
    return load_history.summarize_load_changes(
        read_archived_books(spark, data_dir), accepted_rows
    )


def book_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the full version history of each book to support point-in-time queries."""
    batches, rows = _read_batches_and_rows(spark, data_dir)
    with temporary_warehouse(spark) as warehouse, Scratch(spark) as scratch:
        verdicts = scratch.materialize(validate_batches(batches, rows))
        accepted_rows = scratch.materialize(get_accepted_rows(verdicts, rows))
        return loads.store_history(
            warehouse, read_archived_books(spark, data_dir), accepted_rows
        )


def books_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2022, 5, 1)
) -> DataFrame:
    """Return the catalogue as of `moment`, inclusive. Batches loaded later are not read."""
    batches, rows = _read_batches_and_rows(spark, data_dir)
    batches = batches.filter(f"loaded_at <= {timestamp_literal(moment)}")
    rows = filter_by_ids(rows, batches, "batch_id")
    accepted_rows = get_accepted_rows(validate_batches(batches, rows), rows)
    return apply_loads(read_archived_books(spark, data_dir), accepted_rows).select(
        *FIELDS
    )


def revert_loads(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2022, 5, 2),
    end: datetime = datetime(2022, 5, 9),
) -> DataFrame:
    """Load all batches, roll back those in a time range and list the deleted or corrected books."""
    batches, rows = _read_batches_and_rows(spark, data_dir)
    with warehouse_with_books(spark, data_dir) as warehouse:
        loads.load_batches(warehouse, batches, rows)
        initial_books = read_archived_books(spark, data_dir)
        return maintenance.roll_back_loads(warehouse, initial_books, rows, start, end)


def report_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price and low-stock report for every day of the load history."""
    books = read_archived_books(spark, data_dir)
    accepted_rows = _read_accepted_rows(spark, data_dir)
    return load_history.build_daily_reports(
        books, accepted_rows, Archive(spark, data_dir).read(BATCHES)
    )


def delisted_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products delisted from a catalogue, which upserts alone would never delete."""
    return assortment.find_delisted_products(*_read_batches_and_rows(spark, data_dir))


def upc_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find UPCs shared by multiple sites, whose loads overwrite each other in the books table."""
    return assortment.find_shared_product_codes(
        *_read_batches_and_rows(spark, data_dir)
    )


def _read_batches_and_rows(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    archive = Archive(spark, data_dir)
    return archive.read(BATCHES), archive.read(BATCH_ROWS)


def _read_accepted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    batches, rows = _read_batches_and_rows(spark, data_dir)
    return get_accepted_rows(materialize(validate_batches(batches, rows)), rows)

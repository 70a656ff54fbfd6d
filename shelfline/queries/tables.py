"""Queries that store the catalogue, read it back and merge one staged batch into it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing, contextmanager, nullcontext
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfline.operators import merge
from shelfline.plans import loads, maintenance
from shelfline.plans.reporting import describe_table
from shelfline.queries.inputs import (
    LOAD_TIME,
    read_archived_books,
    product_fetches,
    read_staged_batch,
    warehouse_with_books,
)
from shelfline.schema import AUDIT_TYPES, BOOKS, FIELDS, RECORD, STAGED_BOOKS
from shelfline.sources.archive import Archive
from shelfline.sources.database import Database, EmbeddedDatabase
from shelfline.sources.scratch import materialize
from shelfline.sources.warehouse import Warehouse, temporary_warehouse


def create_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the books table, rerun initialization and describe the stored schema."""
    with temporary_warehouse(spark) as warehouse:
        loads.initialize_books_table(warehouse).append(
            read_archived_books(spark, data_dir)
        )
        reopened = Warehouse(spark, warehouse.location, warehouse.namespace.name)
        return describe_table(
            reopened, loads.initialize_books_table(reopened).spec.name
        )


def read_books_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full books table by its qualified name."""
    with warehouse_with_books(spark, data_dir) as warehouse:
        return spark.table(warehouse.namespace.qualified(BOOKS.name))


def hand_off_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a batch for the next stage of a job, and read it back as that stage would."""
    with temporary_warehouse(spark) as warehouse:
        warehouse.table(RECORD).replace(read_staged_batch(spark, data_dir))
        return warehouse.table(RECORD).read()


def staging_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and stage a batch with the books schema, return its rows and drop the staging table.

    `has_defaults` indicates that the audit timestamps were populated. Every row has the batch's
    `verdict`. A rejected batch stages nothing and returns a single row with only the reason.
    """
    with temporary_warehouse(spark) as warehouse:
        select_exprs = [
            *FIELDS,
            "created = updated AS has_defaults",
            "'accepted' AS verdict",
        ]
        try:
            staging = loads.stage_batch(warehouse, read_staged_batch(spark, data_dir))
        except loads.BatchRejectedError as error:
            reason_df = spark.range(1).select(
                lit(f"rejected: {error}").alias("verdict")
            )
            empty_df = warehouse.table(STAGED_BOOKS).read().selectExpr(*select_exprs)
            return empty_df.unionByName(reason_df, allowMissingColumns=True)
        staged_df = materialize(spark.table(staging.name).selectExpr(*select_exprs))
        staging.drop()
        return staged_df


def load_batch(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Validate, stage and merge one batch, then return the books table with a `verdict` column.

    The verdict is `accepted` or the rejection reason. A rejected batch leaves the table unchanged.
    """
    with warehouse_with_books(spark, data_dir) as warehouse:
        try:
            loads.load_batch(warehouse, read_staged_batch(spark, data_dir), loaded_at)
            verdict = "accepted"
        except loads.BatchRejectedError as error:
            verdict = f"rejected: {error}"
        return warehouse.table(BOOKS).read().withColumn("verdict", lit(verdict))


def backfill_book_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill title, description and source URL from archived pages and return the books table."""
    with warehouse_with_books(spark, data_dir) as warehouse:
        return maintenance.backfill_details(warehouse, product_fetches(spark, data_dir))


def resume_stopped_load(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Resume a load that was interrupted after staging and return the books table."""
    with warehouse_with_books(spark, data_dir) as warehouse:
        warehouse.table(STAGED_BOOKS).replace(
            Archive(spark, data_dir).read(STAGED_BOOKS)
        )
        loads.resume_load(warehouse, loaded_at)
        return warehouse.table(BOOKS).read()


def upsert(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Return the books with the staged batch upserted, without writing the result."""
    return merge.upsert(
        read_archived_books(spark, data_dir),
        read_staged_batch(spark, data_dir),
        loaded_at,
    )


def audit_times(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Return audit timestamps after the upsert: `loaded_at` for new books, otherwise unchanged."""
    return upsert(spark, data_dir, loaded_at).select("upc", *AUDIT_TYPES)


def upsert_touch_updated(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the staged batch and store the books, setting `updated` only where a value changed."""
    books = read_archived_books(spark, data_dir)
    batch = read_staged_batch(spark, data_dir)
    with temporary_warehouse(spark) as warehouse:
        merged = merge.upsert(books, batch, loaded_at, touch_updated=True)
        return warehouse.table(BOOKS).replace(merged)


def update_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books with price and stock updated from the staged batch, without inserts."""
    batch = read_staged_batch(spark, data_dir).select("upc", "price", "stock")
    return merge.update_matched(read_archived_books(spark, data_dir), batch)


def insert_unmatched(
    spark: SparkSession, data_dir: str, loaded_at: datetime = LOAD_TIME
) -> DataFrame:
    """Append the staged batch's new products to the books table and return them."""
    with warehouse_with_books(spark, data_dir) as warehouse:
        return loads.insert_new_books(
            warehouse, read_staged_batch(spark, data_dir), loaded_at
        )


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging the staged batch would affect each book."""
    return merge.preview(
        read_archived_books(spark, data_dir), read_staged_batch(spark, data_dir)
    )


def copy_into_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Copy the books into a database, by default an embedded one, and read them back."""
    with _database_with_books(spark, data_dir, database) as seeded_db:
        return materialize(seeded_db.read(BOOKS))


def load_into_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    loaded_at: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert the staged batch into a database's copy of the books, and read the result back."""
    batch = merge.with_audit_times(read_staged_batch(spark, data_dir), loaded_at)
    with _database_with_books(spark, data_dir, database) as seeded_db:
        seeded_db.upsert(BOOKS, batch, keep=AUDIT_TYPES)
        return materialize(seeded_db.read(BOOKS))


@contextmanager
def _database_with_books(
    spark: SparkSession, data_dir: str, existing_db: Database | None
) -> Iterator[Database]:
    with (
        nullcontext(existing_db) if existing_db else closing(EmbeddedDatabase(spark))
    ) as database:
        database.create_table(BOOKS)
        if database.count(BOOKS) == 0:
            database.insert(BOOKS, read_archived_books(spark, data_dir))
        yield database

"""Update the books table from streams of product pages or batch notifications.

Loads can arrive out of order, so each stream maintains a ledger table. For every book the stream
has processed, it records which load set each field and whether the stream inserted the book. The
ledger only tracks that stream's loads, so no other job may write the same products while it is in
use.

A stream creates `books` as an incremental table, partitioned like the ledger, so a micro-batch
reads only its products' partitions and writes only their rows. If a batch job already created
`books`, it remains non-incremental and every micro-batch rewrites it in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from shelfline.functions.fields import BOOKSHOP, Layout
from shelfline.operators import batches
from shelfline.operators.constraints import conform_to_schema
from shelfline.operators.extract import with_record
from shelfline.operators.fetches import filter_successful_fetches
from shelfline.operators.joins import filter_by_ids
from shelfline.plans.loads import BATCH_VALIDATION_RESULTS, initialize_books_table
from shelfline.schema import (
    BATCH_ROWS,
    BATCHES,
    BOOKS,
    FIELDS,
    PRODUCT_PAGES,
    TableSpec,
)
from shelfline.streaming.runner import MicroBatch, Streams

STREAMED_VALIDATION_RESULTS = BATCH_VALIDATION_RESULTS.named("streamed_batch_verdicts")
UNUSABLE_PAGES = TableSpec(
    "unusable_pages",
    {
        "fetch_id": "bigint",
        "url": "string",
        "missing_fields": "string",
        "overlong_fields": "string",
        "html": "string",
    },
    key=("fetch_id",),
).incremental()


def pages_to_books(runner: Streams, layout: Layout = BOOKSHOP) -> StreamingQuery:
    """Upsert valid product pages into `books`, keeping the latest page for each product.

    Successful fetches with missing fields or values over the length limit go to `unusable_pages`.
    """
    page_columns = ["fetch_id", "fetched_at", "url", "missing_fields", "html"]
    records_df = with_record(
        filter_successful_fetches(runner.source_for_parsing(PRODUCT_PAGES)), layout
    )
    is_valid = "missing_fields IS NULL AND overlong_fields IS NULL"
    pages_df = (
        conform_to_schema(records_df.select(*page_columns, *FIELDS), keep=page_columns)
        .withColumnRenamed("bad_columns", "overlong_fields")
        .withColumn("html", expr(f"if({is_valid}, NULL, html)"))
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        batch_df = batch.scratch.materialize(batch_df)
        invalid_df = batch_df.filter(f"NOT ({is_valid})").select(
            *UNUSABLE_PAGES.columns
        )
        batch.upsert(batch.warehouse.table(UNUSABLE_PAGES), invalid_df.distinct())
        # Treat each page as a single-row batch with all fields, using fetch time as load time.
        load_rows = batch_df.filter(is_valid).selectExpr(
            "fetch_id AS batch_id",
            "fetched_at AS loaded_at",
            f"{batches.ALL_FIELD_BITS} AS carried_bits",
            *FIELDS,
        )
        _upsert_in_load_order(load_rows, batch, runner.by_product)

    initialize_books_table(
        runner.warehouse, runner.archive, BOOKS.incremental(runner.by_product)
    )
    return runner.start("pages_to_books", pages_df, write_batch)


def batches_to_books(runner: Streams) -> StreamingQuery:
    """Load each batch atomically when its notification arrives. Its rows must already exist.

    All validation results are appended to `streamed_batch_verdicts`.
    """

    def write_batch(notifications_df: DataFrame, batch: MicroBatch) -> None:
        notifications_df = batch.scratch.materialize(notifications_df)
        df = filter_by_ids(
            runner.archive.read(BATCH_ROWS), notifications_df, "batch_id"
        )
        results_df = batch.append(
            STREAMED_VALIDATION_RESULTS, batches.validate_batches(notifications_df, df)
        )
        _upsert_in_load_order(
            batches.get_accepted_rows(results_df, df), batch, runner.by_product
        )

    initialize_books_table(
        runner.warehouse, runner.archive, BOOKS.incremental(runner.by_product)
    )
    return runner.start("batches_to_books", runner.source(BATCHES), write_batch)


def _upsert_in_load_order(
    load_rows: DataFrame, batch: MicroBatch, partitioning: str
) -> None:
    ledger_columns = {**batches.CHANGE_TYPES, "was_inserted": "boolean"}
    ledger_spec = TableSpec(f"{batch.stream}_ledger", ledger_columns, BOOKS.key)
    ledger, books = map(
        batch.warehouse.table, (ledger_spec.incremental(partitioning), BOOKS)
    )

    incoming_df = batch.scratch.materialize(
        batches.compute_net_changes(batches.to_change_records(load_rows))
    )
    ledger_df, books_df = (
        batch.recall_keys(table, incoming_df) for table in (ledger, books)
    )
    changes_df = (
        batches.compute_net_changes(
            incoming_df.unionByName(ledger_df.drop("was_inserted"))
        )
        .join(ledger_df.select("upc", "was_inserted"), "upc", "left")
        .join(books_df.selectExpr("upc", "true AS is_stored"), "upc", "left")
        .withColumn("was_inserted", expr("coalesce(was_inserted, is_stored IS NULL)"))
        .drop("is_stored")
    )
    # Write the ledger first: once in `books`, new rows are indistinguishable from existing ones.
    changes_df = batch.upsert(ledger, changes_df)
    batch.upsert(
        books, batches.apply_changes(books_df, changes_df, is_new="was_inserted")
    )

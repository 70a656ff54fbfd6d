"""Tests that streams match batch results despite restarts and split, late or duplicate input."""

from __future__ import annotations

from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfline.operators.timeline import MIN_SLICE_ROWS
from shelfline.queries.sql import load_sql
from shelfline.schema import BATCH_ROWS, BOOKS, RESULTS
from shelfline.sources.archive import Archive
from shelfline.sources.warehouse import Table
from shelfline.streaming import books, pages, stock
from shelfline.streaming.runner import Streams
from tests.awkward import generate_edge_case_tables, write_archive
from tests.shop import (
    BASE_URL,
    make_batch,
    make_book,
    card,
    fetch,
    make_product_page,
    run,
    make_scraped_row,
)
from tests.support import (
    add_file,
    assert_rows_equal,
    assert_dataframes_equal,
    timestamp_at,
    run_duckdb,
)


@pytest.fixture
def stream_roughly(spark, warehouse, tmp_path, monkeypatch):
    """Stream the edge-case archive in three shuffled parts, restarting the query for each.

    The second micro-batch fails once, just after writing the table `fail_after`. The runner returns
    a function that runs a SQL statement in DuckDB over the full archive to get the expected result.
    """

    def run_stream(start_query, streamed_tables: list[str], fail_after: str):
        tables = generate_edge_case_tables()
        rng = Random(0)
        shuffled_tables = {
            name: rng.sample(tables[name], len(tables[name]))
            for name in streamed_tables
        }
        archive_dir = tmp_path / "archive"
        write_archive(
            archive_dir,
            {name: tables[name] for name in tables if name not in streamed_tables},
        )
        runner = Streams(Archive(spark, str(archive_dir)), warehouse, key_partitions=4)
        original_register = Table.register

        def register_or_fail(table: Table) -> None:
            if table.spec.name == fail_after and 1 in table.notes.values():
                raise OSError("the job is lost")
            original_register(table)

        for part in range(3):
            write_archive(
                archive_dir,
                {name: rows[part::3] for name, rows in shuffled_tables.items()},
            )
            if part == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(Table, "register", register_or_fail)
                    with pytest.raises(
                        StreamingQueryException, match="the job is lost"
                    ):
                        start_query(runner).awaitTermination()
            else:
                start_query(runner).awaitTermination()
        return lambda statement: run_duckdb(statement, archive_dir)

    return run_stream


def test_late_and_duplicate_fetches_count_once_in_their_window(
    stream_roughly, warehouse
):
    run_reference_sql = stream_roughly(
        pages.watch_fetch_errors, ["product_pages"], "fetch_errors"
    )
    windows_df = warehouse.table(pages.FETCH_ERRORS).read()
    assert_dataframes_equal(
        windows_df, run_reference_sql(load_sql("stream_fetch_errors"))
    )


def test_late_batch_does_not_overwrite_newer_batch(stream_roughly, warehouse):
    run_reference_sql = stream_roughly(books.batches_to_books, ["batches"], "books")
    books_table = warehouse.table(BOOKS)
    assert books_table.pending_upserts == 3
    assert_dataframes_equal(
        warehouse.spark.table(books_table.name),
        run_reference_sql(load_sql("load_batches")),
    )
    validation_df = warehouse.table(books.STREAMED_VALIDATION_RESULTS).read()
    validation_df = validation_df.select("batch_id", "n_rows", "verdict")
    assert_dataframes_equal(
        validation_df, run_reference_sql(load_sql("batch_verdicts"))
    )


def test_product_counts_once_under_its_current_rating(stream_roughly, warehouse):
    run_reference_sql = stream_roughly(
        stock.keep_report_current, ["batch_rows"], "scraped_products"
    )
    assert_dataframes_equal(
        warehouse.table(RESULTS).read(),
        run_reference_sql(load_sql("stream_catalog_report")),
    )


@pytest.mark.parametrize(
    ("slice_rows", "fail_after"),
    [(8, "stock_readings"), (10_000, "last_stock_readings")],
)
def test_late_readings_add_update_and_withdraw_alerts(
    stream_roughly, warehouse, configure, slice_rows, fail_after
):
    configure({MIN_SLICE_ROWS: slice_rows})
    run_reference_sql = stream_roughly(
        stock.raise_low_stock_alerts, ["batch_rows"], fail_after
    )
    alerts_df = warehouse.table(stock.LOW_STOCK_ALERTS).read()
    active_df = alerts_df.filter("NOT is_withdrawn").drop("is_withdrawn")
    assert_dataframes_equal(
        active_df, run_reference_sql(load_sql("stream_low_stock_alerts"))
    )
    assert not alerts_df.filter("is_withdrawn").isEmpty()


def make_daily_tables(day_by_id: dict[int, int]) -> dict[str, list]:
    """Build a listing, product page and batch for each ID, deriving product and date from its day."""
    listings, products, batches, rows = [], [], [], []
    for n, day in day_by_id.items():
        listings.append(
            fetch(
                n, card(f"p{day}"), fetched_at=timestamp_at(day, minutes=30 - n // 1000)
            )
        )
        fetch_fields = {
            "url": f"{BASE_URL}p{day}",
            "fetched_at": timestamp_at(day, minutes=50 - n // 1000),
        }
        products.append(fetch(n, make_product_page(f"p{day}"), **fetch_fields))
        batches.append(make_batch(n, day - n // 1000))
        rows.append(
            make_scraped_row(
                n, n, f"p{day}", scraped_at=fetch_fields["fetched_at"], stock=n % 5
            )
        )
    fetches = {"listing_pages": listings, "product_pages": products}
    return fetches | {"batches": batches, "batch_rows": rows}


@pytest.mark.parametrize(
    "start",
    [
        books.pages_to_books,
        books.batches_to_books,
        pages.match_links,
        stock.keep_report_current,
        stock.raise_low_stock_alerts,
    ],
)
def test_small_micro_batch_with_late_row_scans_few_stored_rows(
    spark, warehouse, tmp_path, monkeypatch, start
):
    archive_dir, n_stored = tmp_path / "archive", 100
    static_tables = {
        "crawl_runs": [run(1)],
        "books": [make_book(f"p{day}") for day in range(n_stored)],
    }
    write_archive(
        archive_dir,
        make_daily_tables({day: day for day in range(n_stored)}) | static_tables,
    )
    runner = Streams(
        Archive(spark, str(archive_dir)),
        warehouse,
        key_partitions=32,
        state_partitions=2,
    )
    start(runner).awaitTermination()

    write_archive(archive_dir, make_daily_tables({n_stored: n_stored, 1000: 3}))
    original_scan = Table._scan
    scanned_row_counts = []

    def scan_and_count_rows(table: Table, *args):
        df = original_scan(table, *args)
        if table.spec.name != "report_parts":
            files = (uri.removeprefix("file://") for uri in df.inputFiles())
            scanned_row_counts.append(
                sum(pq.read_metadata(file).num_rows for file in files)
            )
        return df

    monkeypatch.setattr(Table, "_scan", scan_and_count_rows)
    query = start(runner)
    query.awaitTermination()
    assert 0 < max(scanned_row_counts) <= n_stored / 7
    assert all(
        state.numShufflePartitions == 2 for state in query.lastProgress.stateOperators
    )


def test_running_stream_alerts_once_until_restock(spark, warehouse, tmp_path):
    def add_stock_reading(row_id: int, copies: int) -> None:
        add_file(
            tmp_path / "archive",
            BATCH_ROWS,
            [make_scraped_row(row_id, 1, "a", stock=copies)],
        )

    add_stock_reading(1, 2)
    runner = Streams(
        Archive(spark, str(tmp_path / "archive")), warehouse, interval="1 second"
    )
    query = stock.raise_low_stock_alerts(runner)
    try:
        for row_id, copies in ((2, 1), (3, 9), (4, 0)):
            query.processAllAvailable()
            add_stock_reading(row_id, copies)
        query.processAllAvailable()
    finally:
        query.stop()
    alerts_df = warehouse.table(stock.LOW_STOCK_ALERTS).read()
    assert_rows_equal(alerts_df.select("row_id", "previous_stock"), [(1, None), (4, 9)])

"""Tests for archive pruning, detail backfills and load rollbacks on synthetic shop data."""

from __future__ import annotations

import pytest

from shelfline.plans import loads, maintenance
from shelfline.queries import crawls
from shelfline.schema import BATCH_ROWS, BATCHES, BOOKS, PRODUCT_PAGES
from shelfline.sources.archive import Archive
from shelfline.sources.warehouse import Table
from tests.awkward import generate_edge_case_tables, write_archive
from tests.shop import make_batch, make_book, fetch, make_product_page, make_scraped_row
from tests.support import (
    assert_rows_equal,
    assert_dataframes_equal,
    timestamp_at,
    make_df,
)


def test_pruning_preserves_query_results_and_is_idempotent(spark, tmp_path):
    full_dir = write_archive(tmp_path / "whole", generate_edge_case_tables())
    pruned_dir = str(tmp_path / "pruned")
    maintenance.prune_archive(Archive(spark, full_dir), pruned_dir)
    for query in (crawls.paginated_scan, crawls.extract_links, crawls.crawl_catalog):
        assert_dataframes_equal(query(spark, pruned_dir), query(spark, full_dir))
    assert (
        crawls.prune_page_archive(spark, pruned_dir).filter("n_removed > 0").isEmpty()
    )
    with pytest.raises(FileExistsError):
        maintenance.prune_archive(Archive(spark, pruned_dir), full_dir)


def test_backfill_uses_latest_page_and_persists_across_later_loads(spark, warehouse):
    warehouse.table(BOOKS).replace(
        make_df(spark, BOOKS, [make_book("a"), make_book("b"), make_book("A")])
    )
    details_html = (
        '<!-- <h1>no</h1> --><H1> T<i>&amp;</i></H1><p class="description">D\n</p>'
    )
    fetches = [
        fetch(
            1,
            make_product_page("a", after="<h1>older</h1>"),
            fetched_at=timestamp_at(1),
        ),
        fetch(
            2,
            make_product_page("A", price="?", after=details_html),
            fetched_at=timestamp_at(1),
            url="at a",
        ),
        fetch(3, make_product_page("a"), fetched_at=timestamp_at(2), http_status=500),
        fetch(4, make_product_page("b", after=details_html)),
        fetch(5, make_product_page("b", after="<h1>never closed"), url="at b"),
        fetch(6, make_product_page("unknown", after=details_html)),
    ]
    for _ in range(2):
        maintenance.backfill_details(
            warehouse, make_df(spark, PRODUCT_PAGES, fetches * 2)
        )
    rows_df = make_df(spark, BATCH_ROWS, [make_scraped_row(1, 1, "a", stock=1)])
    loads.load_batches(warehouse, make_df(spark, BATCHES, [make_batch(1)]), rows_df)
    assert_rows_equal(
        spark.table("analytics.books").select(
            "upc", "stock", *maintenance.DETAIL_TYPES
        ),
        [
            ("a", 1, " T&", "D\n", "at a"),
            ("b", 7, None, None, "at b"),
            ("A", 7, None, None, None),
        ],
    )


def test_rollback_preserves_later_loads_and_recovers_from_interruption(
    spark, warehouse, monkeypatch
):
    initial_books_df = make_df(
        spark, BOOKS, [make_book("old"), make_book("reset"), make_book("other")]
    )
    batches = [make_batch(1, 1), make_batch(2, 2, ["upc", "stock"])]
    rows = [
        make_scraped_row(n, 1, upc, stock=99)
        for n, upc in enumerate(["old", "reset", "only", "later"])
    ]
    rows += [make_scraped_row(8, 2, "later"), make_scraped_row(9, 2, "reset", stock=1)]
    rows = make_df(spark, BATCH_ROWS, rows)
    warehouse.table(BOOKS).replace(initial_books_df)
    loads.load_batches(warehouse, make_df(spark, BATCHES, batches), rows)

    def roll_back():
        return maintenance.roll_back_loads(
            warehouse, initial_books_df, rows, timestamp_at(1), timestamp_at(2)
        )

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Table, "upsert")
        roll_back()
    columns = ["upc", "price", "stock", "created"]
    old = ("old", 12.5, 7, timestamp_at(-30))
    later = ("later", None, 7, timestamp_at(2))
    changes = [
        (*old, "corrected"),
        (*later, "corrected"),
        ("only", 12.5, 99, timestamp_at(1), "deleted"),
    ]
    for expected_changes in (changes, []):
        assert_rows_equal(roll_back().select(*columns, "change_kind"), expected_changes)
        expected_books = [
            old,
            later,
            ("reset", 12.5, 1, timestamp_at(-30)),
            ("other", 12.5, 7, timestamp_at(-30)),
        ]
        assert_rows_equal(
            spark.table("analytics.books").select(columns), expected_books
        )

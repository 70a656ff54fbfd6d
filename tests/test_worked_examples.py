"""Tests of queries against hand-computed results on small datasets with ties and nulls."""

from __future__ import annotations

import math

import pytest

from shelfline.queries import batches, crawls, reports, tables
from tests.awkward import write_archive
from tests.shop import (
    BASE_URL,
    RECORD,
    SITE,
    make_batch,
    make_book,
    card,
    fetch,
    make_product_page,
    run,
    make_scraped_row,
)
from tests.support import assert_rows_equal, timestamp_at

LOADS = {
    "books": [make_book("a", price=10.0, stock=None)],
    "batches": [
        make_batch(2),
        make_batch(1),
        make_batch(3, 1),
        make_batch(4, 2, ["upc", "rate"]),
        make_batch(5, 3),
    ],
    "batch_rows": [
        make_scraped_row(1, 1, "a", price=20.0, stock=5),
        make_scraped_row(2, 2, "a", price=30.0, stock=1),
        make_scraped_row(3, 3, "a", price=30.0, stock=1),
        make_scraped_row(4, 4, "a", rate=None),
        make_scraped_row(5, 4, "b", rate=5),
        make_scraped_row(6, 5, "a", tax="refused"),
    ],
}


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Return a function that runs a query over an archive built from the given rows."""

    def run_query(query, *args, **rows_by_table):
        return query(
            spark, write_archive(tmp_path_factory.mktemp("rows"), rows_by_table), *args
        )

    return run_query


def make_readings(
    column: str, *readings: tuple[str | None, float, object], **overrides
) -> dict:
    """Build batch rows from (upc, day, value) tuples, assigning ascending IDs in argument order."""
    rows = [
        make_scraped_row(
            n, 1, upc, scraped_at=timestamp_at(day), **{column: value}, **overrides
        )
        for n, (upc, day, value) in enumerate(readings)
    ]
    return {"batch_rows": rows[::-1]}


def test_versions_are_created_only_on_change_and_may_have_zero_duration(ask):
    versions_df = ask(batches.book_versions, **LOADS)
    assert_rows_equal(
        versions_df.select(
            "upc", "version_no", "rate", "price", "valid_from", "valid_to"
        ),
        [
            ("a", 1, 3, 10, None, timestamp_at()),
            ("a", 2, 3, 20, timestamp_at(), timestamp_at()),
            ("a", 3, 3, 30, timestamp_at(), timestamp_at(2)),
            ("a", 4, None, 30, timestamp_at(2), None),
            ("b", 1, 5, None, timestamp_at(2), None),
        ],
    )


@pytest.mark.parametrize(
    ("moment", "books"),
    [
        (timestamp_at(microseconds=-1), [("a", 3, 10)]),
        (timestamp_at(), [("a", 3, 30)]),
        (timestamp_at(9), [("a", None, 30), ("b", 5, None)]),
    ],
)
def test_books_snapshot_before_at_and_after_load_time(ask, moment, books):
    snapshot_df = ask(batches.books_as_of, moment, **LOADS)
    assert not any("shelfline-" in file for file in snapshot_df.inputFiles())
    assert_rows_equal(snapshot_df.select("upc", "rate", "price"), books)


def test_daily_report_includes_days_with_rejected_batches(ask):
    daily_prices = [
        (0, 3, 30),
        (1, 3, 30),
        (2, None, 30),
        (2, 5, None),
        (3, None, 30),
        (3, 5, None),
    ]
    expected = [
        (timestamp_at(day).date(), rate, price, 1, timestamp_at(-30))
        for day, rate, price in daily_prices
    ]
    assert_rows_equal(ask(batches.report_by_day, **LOADS), expected)


def test_reverted_price_starts_new_period(ask):
    prices = [
        ("a", 0, 5.0),
        ("a", 1, math.nan),
        ("a", 1, 5.0),
        ("a", 1, 6.0),
        ("a", 2, None),
    ]
    rows_by_table = make_readings("price", *prices, ("a", 3, 5.0), (None, 0, 1.0))
    assert_rows_equal(
        ask(reports.price_history, **rows_by_table),
        [
            ("a", 1, 5, None, timestamp_at(), timestamp_at(1), 2),
            ("a", 2, 6, 5, timestamp_at(1), timestamp_at(3), 1),
            ("a", 3, 5, 6, timestamp_at(3), None, 1),
        ],
    )


def test_price_index_chains_consecutive_weeks(ask):
    a_prices = [("a", 0, 99.0), ("a", 0, 10.0), ("a", 7, 20.0), ("a", 20.9, 10.0)]
    other_prices = [
        ("b", 6, 1.0),
        ("b", 7, 8.0),
        ("b", 8, 0.0),
        ("c", 0, 1.0),
        ("c", 14, 9.0),
    ]
    index_df = ask(
        reports.weekly_price_index,
        **make_readings("price", *a_prices, *other_prices, category=None),
    )
    assert_rows_equal(
        index_df,
        [
            (None, timestamp_at(7).date(), 2, 4, 400),
            (None, timestamp_at(14).date(), 1, 0.5, 200),
        ],
    )


def test_stock_decreases_count_as_sales_and_increases_as_restocks(ask):
    a_readings = [
        ("a", 0, 9),
        ("a", 1, 4),
        ("a", 1, 10),
        ("a", 2, 2**31),
        ("a", 3, None),
        ("a", 4, 7),
    ]
    rows_by_table = make_readings(
        "stock", *a_readings, ("b", 0, 5), ("b", 0, 3), ("c", 0, 1)
    )
    expected = [
        ("a", 8, 6, 1, 7, 3.5),
        ("b", 2, 0, 0, 3, None),
        ("c", 0, 0, 0, 1, None),
    ]
    assert_rows_equal(ask(reports.stock_movements, **rows_by_table), expected)


def test_null_stock_does_not_end_low_stock_period(ask):
    a_readings = [("a", 0, 2), ("a", 1, None), ("a", 2, 0), ("a", 3, 3), ("a", 3, 1)]
    periods_df = ask(
        reports.low_stock_spells,
        **make_readings("stock", *a_readings, ("b", 0, 3), (None, 0, 0)),
    )
    assert_rows_equal(
        periods_df,
        [
            ("a", 1, timestamp_at(), timestamp_at(3), 2, 0),
            ("a", 2, timestamp_at(3), None, 1, 1),
        ],
    )


def test_only_prices_strictly_outside_iqr_bounds_are_outliers(ask):
    prices = {
        None: [1, 10, 10, 12, 15, math.inf, None],
        "x": [1, 2, 3, 100],
        "alone": [999],
    }
    books = [
        make_book(f"{c}{n}", category=c, price=p)
        for c in prices
        for n, p in enumerate(prices[c])
    ]
    expected = [
        ("None0", None, 1, 10, 12, "low"),
        ("x3", "x", 100, 1.75, 27.25, "high"),
    ]
    assert_rows_equal(ask(reports.price_outliers, books=books), expected)


def test_product_is_delisted_when_missing_from_latest_batch_with_upcs(ask):
    batch_upcs = [
        ["gone", "gone", "back", "late"],
        ["late"],
        ["back"],
        [None],
        ["gone"],
    ]
    pairs = [
        (batch_id, upc) for batch_id, upcs in enumerate(batch_upcs, 1) for upc in upcs
    ]
    input_batches = [
        make_batch(1),
        make_batch(2, 1),
        make_batch(3, 1),
        make_batch(4, 2),
        make_batch(5, 3, base_url="other/"),
    ]
    rows = [make_scraped_row(n, *pair) for n, pair in enumerate(pairs)]
    delisted_df = ask(batches.delisted_books, batches=input_batches, batch_rows=rows)
    assert_rows_equal(
        delisted_df,
        [
            (BASE_URL, "gone", 1, timestamp_at(), 2),
            (BASE_URL, "late", 2, timestamp_at(1), 1),
        ],
    )


def test_upc_conflicts_use_latest_offer_per_site(ask):
    offers = [
        (1, "u", 1.0),
        (1, "u", 5.0),
        (2, "u", 5.0),
        (3, "u", 8.0),
        (2, "u", math.nan),
    ]
    offers += [(9, "u", 0.5), (1, "own", 1.0), (1, None, 1.0), (2, None, 1.0)]
    rows = [
        make_scraped_row(n, b, upc, price=p, scraped_at=timestamp_at())
        for n, (b, upc, p) in enumerate(offers)
    ]
    input_batches = [make_batch(n, site=site) for n, site in enumerate("aBc", 1)]
    conflicts_df = ask(batches.upc_conflicts, batches=input_batches, batch_rows=rows)
    assert_rows_equal(conflicts_df, [("u", 3, 5, 8, "B", "c")])


def test_listing_changes_use_complete_runs_and_recrawl_queue_uses_last_seen_card(ask):
    html_by_run = {
        1: card("a") + card("b") + card("b", "£9") + card(None),
        2: card("a", "n/a"),
        3: card("c") + card("a", "?") + card("c", rating="One"),
    }
    pages = [fetch(n, html, run_id=n) for n, html in html_by_run.items()]
    pages += [fetch(9 + n, "", run_id=n, page_no=2, http_status=404) for n in (1, 3)]
    rows_by_table = {
        "crawl_runs": [run(3), run(2), run(1)],
        "listing_pages": pages,
        "product_pages": [],
    }
    url_a, url_b, url_c = (BASE_URL + name for name in "abc")
    assert_rows_equal(
        ask(crawls.listing_changes, **rows_by_table),
        [(3, url_b, 1, "removed"), (3, url_c, 1, "added")],
    )
    new_entries = [
        (run_id, url, "new", 12.5, 3)
        for run_id, url in ((1, url_a), (1, url_b), (3, url_c))
    ]
    assert_rows_equal(
        ask(crawls.recrawl_queue, **rows_by_table),
        [*new_entries, (2, url_a, "changed", None, 3)],
    )


def test_layout_drift_breaks_baseline_ties_by_smallest_layout(ask):
    def make_page(*headers: str) -> str:
        rows = "".join(
            f"<tr>{name and f'<th>{name}</th>'}<td></td></tr>" for name in headers
        )
        return f'<table class="table table-striped">{rows}</table>'

    pages = [
        make_page(*"abcdefg"),
        make_page(*"abcdefgh"),
        make_page("z", ""),
        make_page("z", ""),
        "no table",
    ]
    fetches = [fetch(n, html) for n, html in enumerate(pages)]
    drift_df = ask(crawls.layout_drift, product_pages=[*fetches, fetches[2]])
    assert_rows_equal(
        drift_df, [(SITE, 1, "z|", "a|b|c|d|e|f|g", 2, timestamp_at(seconds=2))]
    )


def test_page_change_rates_count_only_record_changes_between_parseable_fetches(ask):
    fetches = [
        fetch(1, make_product_page(), run_id=1),
        fetch(2, make_product_page(reviews="8"), run_id=2),
        fetch(3, "unreadable", run_id=2, fetched_at=timestamp_at(seconds=2)),
        fetch(4, make_product_page(reviews="5"), run_id=3),
        fetch(5, make_product_page(reviews="5", after=card("other")), run_id=4),
        fetch(6, None, run_id=4),
    ]
    rates_df = ask(crawls.page_change_rates, product_pages=fetches)
    assert_rows_equal(rates_df, [(f"{BASE_URL}a", 3, 1, timestamp_at(seconds=4))])


@pytest.mark.parametrize(
    ("bad", "reason"),
    [
        (make_book("x" * 40), "bad upc"),
        (make_book("c", price=math.inf), 'bad price at upc "c"'),
        (make_book("b"), 'repeated_key at upc "b"'),
    ],
)
def test_rejected_batch_reports_reason_and_is_not_staged_or_loaded(ask, bad, reason):
    rows_by_table = {"books": [make_book("a")], "staged_books": [make_book("b"), bad]}
    verdict = f"rejected: {reason}"
    assert_rows_equal(
        ask(tables.staging_table, **rows_by_table).select("upc", "verdict"),
        [(None, verdict)],
    )
    assert_rows_equal(
        ask(tables.load_batch, **rows_by_table).select("upc", "verdict"),
        [("a", verdict)],
    )


def test_valid_batch_is_staged_with_defaults_and_staging_is_dropped(
    ask, configure, tmp_path
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    staged_df = ask(tables.staging_table, staged_books=[make_book("a1", created=None)])
    assert_rows_equal(staged_df, [(*RECORD.values(), True, "accepted")])
    (staging_dir,) = tmp_path.glob("*/staged_books")
    assert not list(staging_dir.glob("rows-*"))

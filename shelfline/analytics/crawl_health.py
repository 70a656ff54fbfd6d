"""Crawl health checks: coverage, extraction accuracy, page change rates and retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col

from shelfline.functions.entities import decode_entities
from shelfline.functions.fields import BOOKSHOP, Layout
from shelfline.functions.sql import seconds_between
from shelfline.operators.crawl import Crawl
from shelfline.operators.extract import (
    compute_once,
    parse_cells_with_headers,
    extract_latest_records,
    with_fields,
)
from shelfline.operators.fetches import (
    FETCH_ORDER,
    IS_SUCCESSFUL,
    filter_successful_fetches,
    get_latest_fetches,
)
from shelfline.operators.joins import lookup_join
from shelfline.operators.timeline import Timeline, previous
from shelfline.schema import FIELDS
from shelfline.sources.scratch import materialize

_PAGE_KEY = ["run_id", "url"]


def coverage(crawl: Crawl) -> DataFrame:
    """Count each run's links, links that produced no record (by reason) and unlisted pages."""
    link_counts = crawl.links().groupBy(*_PAGE_KEY).agg(F.expr("count(*) AS n"))
    pages = extract_latest_records(crawl.product_fetches, crawl.layout)
    metric_exprs = {
        "n_links": "n",
        "n_no_url": "if(url IS NULL, n, 0)",
        "n_unfetched": "if(url IS NOT NULL AND fetch_id IS NULL, n, 0)",
        "n_unreadable": "if(missing_fields IS NOT NULL, n, 0)",
        "n_repeated": "if(url IS NOT NULL, n - 1, 0)",
        "n_unlisted": "if(n IS NULL, 1, 0)",
    }
    totals = (
        link_counts.join(pages, _PAGE_KEY, "full_outer")
        .groupBy("run_id")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in metric_exprs.items()))
    )
    return (
        crawl.runs.join(totals, "run_id", "left")
        .selectExpr(
            "run_id", *(f"coalesce({name}, 0) AS {name}" for name in metric_exprs)
        )
        .selectExpr("*", "n_no_url + n_unfetched + n_unreadable = 0 AS passed")
    )


def find_card_page_mismatches(crawl: Crawl) -> DataFrame:
    """Return listing cards whose price or rating differs from the product page, ignoring nulls."""
    page_values = with_fields(
        filter_successful_fetches(crawl.product_fetches),
        ["price", "rate"],
        crawl.layout,
    )
    page_values = page_values.selectExpr(
        *_PAGE_KEY, *FETCH_ORDER, "price AS page_price", "rate AS page_rate"
    )
    comparison_cols = ["card_price", "page_price", "card_rate", "page_rate"]
    return (
        lookup_join(
            crawl.offers(), get_latest_fetches(page_values, _PAGE_KEY), _PAGE_KEY
        )
        .filter("card_price != page_price OR card_rate != page_rate")
        .select("run_id", "page_no", "pos", "url", *comparison_cols)
    )


def compute_page_change_rates(
    fetches: DataFrame, layout: Layout = BOOKSHOP
) -> DataFrame:
    """Count, per URL, the runs that extracted a complete record and how often it changed."""
    complete_records = extract_latest_records(fetches, layout).filter(
        "missing_fields IS NULL"
    )
    record_expr = f"struct({', '.join(FIELDS)}) AS record"
    visits = materialize(complete_records.selectExpr("url", *FETCH_ORDER, record_expr))
    return (
        Timeline(visits, ["url"], FETCH_ORDER)
        .add(visits, before=previous("record"))
        .groupBy("url")
        .agg(
            F.expr("count(*) AS n_visits"),
            F.expr("count_if(record != before) AS n_changes"),
            F.expr(
                "max(fetched_at) FILTER (WHERE record != before) AS last_changed_at"
            ),
        )
    )


def detect_layout_drift(fetches: DataFrame, layout: Layout = BOOKSHOP) -> DataFrame:
    """Return runs where the attribute table headers differ from the site's most common layout.

    Fields are parsed by position, so a shifted or swapped row silently corrupts them.
    """
    cells = F.slice(
        parse_cells_with_headers(col("html"), layout), 1, len(layout.cell_order)
    )
    fetch_layouts = (
        filter_successful_fetches(fetches)
        .select("site", "run_id", *FETCH_ORDER, compute_once(headers=cells["header"]))
        .filter("size(headers) > 0")
        .distinct()
        .withColumn("layout", decode_entities(array_join("headers", "|", "")))
    )
    layout_counts = materialize(
        fetch_layouts.groupBy("site", "run_id", "layout").agg(
            F.expr("count(*) AS n_fetches"), F.expr("min(fetched_at) AS first_seen_at")
        )
    )
    baseline_layouts = (
        layout_counts.groupBy("site", "layout")
        .agg(F.expr("sum(n_fetches) AS n"))
        .groupBy("site")
        .agg(F.expr("min(struct(-n, layout)).layout AS usual_layout"))
    )
    return (
        lookup_join(layout_counts, baseline_layouts, ["site"])
        .filter("layout != usual_layout")
        .select(
            "site", "run_id", "layout", "usual_layout", "n_fetches", "first_seen_at"
        )
    )


def summarize_retry_outcomes(fetches: DataFrame) -> DataFrame:
    """Count each site's pages that succeeded on the first attempt, after retries or never."""
    attempts = fetches.selectExpr(
        "site", *_PAGE_KEY, *FETCH_ORDER, f"{IS_SUCCESSFUL} AS is_good"
    ).distinct()
    page_outcomes = attempts.groupBy("site", *_PAGE_KEY).agg(
        F.expr("count(*) AS n_attempts"),
        F.expr("min(struct(fetched_at, fetch_id, is_good)) AS first_try"),
        F.expr("min(fetched_at) FILTER (WHERE is_good) AS first_good_at"),
    )
    recovery_seconds = seconds_between("first_try.fetched_at", "first_good_at")
    return page_outcomes.groupBy("site").agg(
        F.expr("sum(n_attempts) AS n_attempts"),
        F.expr("count_if(first_try.is_good) AS n_first_try"),
        F.expr(
            "count_if(NOT first_try.is_good AND first_good_at IS NOT NULL) AS n_recovered"
        ),
        F.expr("count_if(first_good_at IS NULL) AS n_lost"),
        F.expr(
            f"avg({recovery_seconds}) FILTER (WHERE NOT first_try.is_good) AS avg_recovery_seconds"
        ),
    )

"""Jobs that extract data from archived pages and store it for downstream steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfline.analytics.assortment import find_pages_to_refetch
from shelfline.functions.fields import BOOKSHOP, Layout
from shelfline.operators.crawl import (
    Crawl,
    find_failed_runs,
    join_links_to_records,
    get_successful_run_records,
)
from shelfline.operators.extract import find_unparseable_pages
from shelfline.schema import EXTRACTED_TYPES, TableSpec
from shelfline.sources.scratch import Scratch
from shelfline.sources.warehouse import Table, Warehouse

_LINK_TYPES = {"run_id": "bigint", "page_no": "int", "pos": "int", "url": "string"}

CRAWLED_RECORDS = TableSpec(
    "crawled_records", _LINK_TYPES | EXTRACTED_TYPES, key=("run_id", "page_no", "pos")
)
FAILED_RUNS = TableSpec(
    "failed_runs",
    _LINK_TYPES | {"lacks": "string", "n_failed_links": "bigint"},
    key=("run_id",),
)
REJECTED_PAGES = TableSpec(
    "rejected_pages",
    {
        "fetch_id": "bigint",
        "run_id": "bigint",
        "url": "string",
        "missing_fields": "string",
        "html": "string",
    },
    key=("fetch_id",),
)
RECRAWL_QUEUE = TableSpec(
    "recrawl_queue",
    {
        "run_id": "bigint",
        "url": "string",
        "reason": "string",
        "card_price": "float",
        "card_rate": "int",
    },
    key=("run_id", "url"),
)


class UnparseablePageError(ValueError):
    """Raised in strict mode when a product page is missing a field."""


def save_crawled_records(warehouse: Warehouse, crawl: Crawl) -> Table:
    """Overwrite and return the `crawled_records` table, which is the input to the load step.

    A run is excluded entirely if any of its links produces no complete record. The `failed_runs`
    table records the run's first failed link and what it is missing.
    """
    records = warehouse.table(CRAWLED_RECORDS)
    with Scratch(warehouse.spark) as scratch:
        link_records = scratch.materialize(join_links_to_records(crawl))
        failed_runs = warehouse.table(FAILED_RUNS).upsert(
            find_failed_runs(link_records)
        )
        records.replace(get_successful_run_records(link_records, failed_runs))
    return records


def quarantine_unparseable_pages(
    warehouse: Warehouse,
    fetches: DataFrame,
    strict: bool = False,
    layout: Layout = BOOKSHOP,
) -> DataFrame:
    """Write pages with missing fields to the `rejected_pages` table and return them.

    If `strict` is set, any such page raises `UnparseablePageError` instead.
    """
    unparseable_pages = find_unparseable_pages(fetches, layout)
    if not strict:
        return warehouse.table(REJECTED_PAGES).replace(unparseable_pages)
    if page := unparseable_pages.drop("html").orderBy("fetch_id").first():
        raise UnparseablePageError(f"{page.url} lacks {page.missing_fields}")
    return warehouse.table(REJECTED_PAGES).replace(unparseable_pages.filter("false"))


def store_recrawl_queue(warehouse: Warehouse, crawl: Crawl) -> DataFrame:
    """Write the product pages to refetch to `recrawl_queue`, a URL table for the fetcher."""
    return warehouse.table(RECRAWL_QUEUE).replace(find_pages_to_refetch(crawl))

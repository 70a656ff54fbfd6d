"""Crawl catalog sites and archive their pages for the catalog job."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    format_string,
    lit,
    monotonically_increasing_id,
)

from shelfline.functions.fields import BOOKSHOP, Layout
from shelfline.operators.crawl import Crawl
from shelfline.operators.joins import lookup_join, filter_by_ids
from shelfline.operators.listings import extract_listing_links
from shelfline.schema import CRAWL_RUNS, LISTING_PAGES, PRODUCT_PAGES, TableSpec
from shelfline.sources.archive import Archive
from shelfline.sources.scratch import Scratch
from shelfline.sources.web import Fetcher, fetch_urls

# Each run writes one row before archiving any data, and another once it is fully archived.
CRAWL_PROGRESS = TableSpec(
    "crawl_progress", {"run_id": "bigint", "is_finished": "boolean"}
)

_INITIAL_BLOCK_SIZE = 4
_MAX_BLOCK_SIZE = 4096


class IncompleteListingError(OSError):
    """Raised when a listing page repeatedly fails with an error other than HTTP 404."""


def crawl_sites(
    runs: DataFrame,
    archive: Archive,
    fetcher: Fetcher | None = None,
    layout: Layout = BOOKSHOP,
    max_pages: int | None = None,
    strict: bool = False,
    listings_only: bool = False,
) -> Crawl:
    """Fetch each run's listing pages up to the first failure, then every linked product page.

    The runs and their pages, including failed ones, are appended to the archive with new fetch IDs.
    The returned crawl covers the entire archive. The call is safe to retry: finished runs are
    skipped, and a run stopped by a failure or by `listings_only` only adds its missing pages.
    Concurrent crawls must not write to the same archive.

    Use `extents` to distinguish a complete listing from one truncated by an error. If `strict` is
    set, a truncated listing raises `IncompleteListingError` before any page is archived. Set
    `max_pages` for sites that respond successfully to every page number.
    """
    fetcher = fetcher or Fetcher()
    with Scratch(archive.spark) as scratch:
        runs = scratch.materialize(
            runs.join(get_finished_runs(archive), "run_id", "left_anti")
        )

        def read_archived(spec: TableSpec) -> DataFrame:
            existing = archive.read_so_far(spec)
            return (
                filter_by_ids(existing, runs, "run_id")
                if archive.has(spec)
                else existing
            )

        archive.append(CRAWL_PROGRESS, runs.withColumn("is_finished", lit(False)))
        archive.append(
            CRAWL_RUNS, runs.join(read_archived(CRAWL_RUNS), "run_id", "left_anti")
        )

        blocks = _fetch_listing_blocks(runs, fetcher, layout, max_pages, scratch)
        listings = _truncate_at_first_failure(reduce(DataFrame.union, blocks), strict)
        listings = listings.join(
            read_archived(LISTING_PAGES), ["run_id", "page_no"], "left_anti"
        )
        _append_fetches(archive, LISTING_PAGES, listings)
        if not listings_only:
            pages = archive.read_runs_for_parsing(LISTING_PAGES, runs)
            links = extract_listing_links(runs, pages, layout).filter("url IS NOT NULL")
            urls = links.select("run_id", "site", "url").distinct()
            urls = urls.join(
                read_archived(PRODUCT_PAGES), ["run_id", "url"], "left_anti"
            )
            _append_fetches(archive, PRODUCT_PAGES, fetch_urls(urls, fetcher))
            archive.append(CRAWL_PROGRESS, runs.withColumn("is_finished", lit(True)))
    return Crawl(
        *map(archive.read_so_far, (CRAWL_RUNS, LISTING_PAGES, PRODUCT_PAGES)), layout
    )


def get_finished_runs(archive: Archive) -> DataFrame:
    """Return the archive's runs, excluding those that a crawl started but did not finish."""
    runs = archive.read_so_far(CRAWL_RUNS)
    if not archive.has(CRAWL_PROGRESS):
        return runs
    progress = (
        archive.read(CRAWL_PROGRESS)
        .groupBy("run_id")
        .agg(expr("max(is_finished) done"))
    )
    return runs.join(progress.filter("NOT done"), "run_id", "left_anti")


def _truncate_at_first_failure(fetches: DataFrame, strict: bool) -> DataFrame:
    failed_fetches = fetches.filter("error IS NOT NULL")
    first_failures = failed_fetches.groupBy("run_id").agg(
        expr("min(page_no) AS stop_page")
    )
    truncated = lookup_join(fetches, first_failures, ["run_id"], "left").filter(
        "stop_page IS NULL OR page_no <= stop_page"
    )
    errors = truncated.filter("error IS NOT NULL AND NOT http_status <=> 404")
    if strict and (page := errors.first()):
        raise IncompleteListingError(f"{page.url}: {page.error}")
    return truncated


def _fetch_listing_blocks(
    runs: DataFrame,
    fetcher: Fetcher,
    layout: Layout,
    max_pages: int | None,
    scratch: Scratch,
) -> Iterator[DataFrame]:
    """Fetch listing pages in blocks, across all runs at once, until no run has more pages.

    The block size doubles each iteration, so a long listing is fetched in parallel in a few passes,
    and the number of requests past its end never greatly exceeds its page count.
    """
    url = concat("base_url", format_string(layout.listing_page, "page_no"))
    offset, block_size = 0, _INITIAL_BLOCK_SIZE
    while True:
        last_page = min(offset + block_size, max_pages or offset + block_size)
        page_no_expr = f"explode(sequence({offset + 1}, {last_page})) AS page_no"
        urls = runs.selectExpr("run_id", "base_url", page_no_expr).withColumn(
            "url", url
        )
        block = scratch.materialize(fetch_urls(urls, fetcher))
        yield block
        runs = (
            block.groupBy("run_id", "base_url")
            .agg(expr("count(error) AS n"))
            .filter("n = 0")
        )
        if last_page == max_pages or runs.isEmpty():
            return
        offset = last_page
        block_size = min(2 * block_size, _MAX_BLOCK_SIZE)


def _append_fetches(archive: Archive, spec: TableSpec, fetches: DataFrame) -> None:
    max_fetch_id = archive.read_so_far(spec).agg(F.max("fetch_id")).first()[0] or 0
    fetch_id = monotonically_increasing_id() + max_fetch_id + 1
    archive.append(spec, fetches.withColumn("fetch_id", fetch_id))

"""Queries that extract and load records from crawl runs and monitor crawl health."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfline.analytics import assortment, crawl_health, link_graph
from shelfline.operators import listings
from shelfline.operators.crawl import Crawl
from shelfline.plans.catalog_job import Stage, run_catalog_job, run_outcomes
from shelfline.plans.extraction import save_crawled_records, store_recrawl_queue
from shelfline.plans.maintenance import prune_archive
from shelfline.queries.inputs import product_fetches
from shelfline.schema import BOOKS, CRAWL_RUNS, LISTING_PAGES, PRODUCT_PAGES, RESULTS
from shelfline.sources.archive import Archive
from shelfline.sources.scratch import scratch_location
from shelfline.sources.warehouse import Warehouse, temporary_warehouse


def catalog_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL job, from archived pages to the stored report, and return the report."""
    return _run_job_and_read(
        spark, data_dir, lambda warehouse: warehouse.table(RESULTS).read()
    )


def crawl_and_load_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each crawl run atomically and return the books table."""
    return _run_job_and_read(spark, data_dir, _read_stored_books)


def catalog_etl_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop and restart the ETL job after each stage, then return the books table.

    Each restart recovers from the previous run's files alone; catalog entries are not preserved.
    """
    location = scratch_location(spark)
    for stage in (Stage.CRAWLED, Stage.STAGED, Stage.PUBLISHED):
        _run_job_and_read(
            spark, data_dir, _read_stored_books, location, stop_after=stage
        )
    return _run_job_and_read(spark, data_dir, _read_stored_books, location)


def crawl_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL job and return each crawl run's load status and any rejection reason."""
    return _run_job_and_read(spark, data_dir, run_outcomes)


def crawl_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one typed record per link for loading, from runs whose linked pages all parse."""
    with temporary_warehouse(spark) as warehouse:
        return save_crawled_records(warehouse, _read_crawl(spark, data_dir)).read()


def prune_page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new archive deduplicated to the best fetch per run and page, and return its pages."""
    pruned = prune_archive(Archive(spark, data_dir), scratch_location(spark))
    columns = [
        "fetch_id",
        "run_id",
        "url",
        "fetched_at",
        "http_status",
        "html",
        "n_removed",
    ]
    listing_pages, product_pages = (
        spark.read.parquet(pruned.path(spec)).selectExpr(f"'{kind}' AS kind", *columns)
        for kind, spec in (("listing", LISTING_PAGES), ("product", PRODUCT_PAGES))
    )
    return listing_pages.union(product_pages)


def paginated_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far each run paginated and whether its listing was complete or truncated."""
    archive = Archive(spark, data_dir)
    pages = listings.select_best_page_attempts(archive.read(LISTING_PAGES))
    return listings.compute_listing_extents(
        archive.read(CRAWL_RUNS).select("run_id"), pages
    )


def flatten_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the markup of every card in each run's listing, preserving order and duplicates."""
    crawl = _read_crawl(spark, data_dir)
    cards = listings.read_listings(
        crawl.runs, crawl.listing_fetches, listings.extract_card_markup()
    )
    return cards.select("run_id", "page_no", "pos", "card")


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every card's product link from each run's listing, up to its first failed page."""
    return (
        _read_crawl(spark, data_dir).links().select("run_id", "page_no", "pos", "url")
    )


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's links, links without a parseable page, and unlinked fetched pages."""
    return crawl_health.coverage(_read_crawl(spark, data_dir))


def card_page_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing cards whose price or rating differs from the linked product page."""
    return crawl_health.find_card_page_mismatches(_read_crawl(spark, data_dir))


def page_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each product page's extracted record changes between runs."""
    return crawl_health.compute_page_change_rates(product_fetches(spark, data_dir))


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs in which a site's attribute table changed in order or length."""
    return crawl_health.detect_layout_drift(product_fetches(spark, data_dir))


def fetch_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's product pages fetched on the first attempt, after retries or never."""
    return crawl_health.summarize_retry_outcomes(
        Archive(spark, data_dir).read(PRODUCT_PAGES)
    )


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect links added to or removed from each catalogue between consecutive complete crawls."""
    return assortment.detect_listing_changes(_read_crawl(spark, data_dir))


def recrawl_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a recrawl queue of product pages with a new link or a changed listing card."""
    with temporary_warehouse(spark) as warehouse:
        return store_recrawl_queue(warehouse, _read_crawl(spark, data_dir))


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every URL reachable through related-product links in each run, with its distance."""
    return link_graph.find_reachable_pages(_read_crawl(spark, data_dir))


def related_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product page's PageRank in the related-product link graph."""
    return link_graph.compute_page_ranks(product_fetches(spark, data_dir))


def product_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group UPCs connected by shared page URLs to identify reissued codes."""
    return link_graph.group_connected_products(product_fetches(spark, data_dir))


def _read_crawl(spark: SparkSession, data_dir: str) -> Crawl:
    return Crawl.read(Archive(spark, data_dir))


def _run_job_and_read(
    spark: SparkSession,
    data_dir: str,
    read_result: Callable[[Warehouse], DataFrame],
    location: str | None = None,
    stop_after: Stage | None = None,
) -> DataFrame:
    with temporary_warehouse(spark, location) as warehouse:
        namespace = warehouse.namespace.name
        run_catalog_job(
            spark, data_dir, warehouse.location, namespace, stop_after=stop_after
        )
        return read_result(warehouse)


def _read_stored_books(warehouse: Warehouse) -> DataFrame:
    return warehouse.table(BOOKS).read()

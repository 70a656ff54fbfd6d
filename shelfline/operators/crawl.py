"""Join each run's listing links to their product pages, and pass or fail the run as a whole."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfline.functions.fields import BOOKSHOP, Layout
from shelfline.operators import listings
from shelfline.operators.extract import extract_latest_records
from shelfline.operators.joins import lookup_join
from shelfline.schema import CRAWL_RUNS, FIELDS, LISTING_PAGES, PRODUCT_PAGES
from shelfline.sources.archive import Archive


@dataclass(frozen=True)
class Crawl:
    """Crawl runs and their listing and product page fetches for a single layout."""

    runs: DataFrame
    listing_fetches: DataFrame
    product_fetches: DataFrame
    layout: Layout = BOOKSHOP

    @classmethod
    def read(cls, archive: Archive, layout: Layout = BOOKSHOP) -> Crawl:
        listings, products = map(
            archive.read_for_parsing, (LISTING_PAGES, PRODUCT_PAGES)
        )
        return cls(archive.read(CRAWL_RUNS), listings, products, layout)

    @classmethod
    def of_runs(
        cls, archive: Archive, runs: DataFrame, layout: Layout = BOOKSHOP
    ) -> Crawl:
        """Read only the given runs. Other runs' pages are never parsed, and most are not read."""
        specs = (LISTING_PAGES, PRODUCT_PAGES)
        return cls(
            runs, *(archive.read_runs_for_parsing(spec, runs) for spec in specs), layout
        )

    def extents(self) -> DataFrame:
        return listings.compute_listing_extents(
            self.runs, listings.select_best_page_attempts(self.listing_fetches)
        )

    def links(self) -> DataFrame:
        return listings.extract_listing_links(
            self.runs, self.listing_fetches, self.layout
        )

    def offers(self) -> DataFrame:
        return listings.extract_listing_offers(
            self.runs, self.listing_fetches, self.layout
        )


def join_links_to_records(crawl: Crawl) -> DataFrame:
    """Join each listing link to the record from the run's latest successful fetch of that URL.

    `lacks` is null for a complete record. Otherwise it is `url`, `page` or the missing fields.
    """
    links = crawl.links().select("run_id", "page_no", "pos", "url")
    records = extract_latest_records(crawl.product_fetches, crawl.layout)
    return lookup_join(links, records, ["run_id", "url"], "left").selectExpr(
        *links.columns,
        *FIELDS,
        """CASE WHEN url IS NULL THEN 'url' WHEN fetch_id IS NULL THEN 'page'
           ELSE missing_fields END AS lacks""",
    )


def find_failed_runs(link_records: DataFrame) -> DataFrame:
    """Return runs with incomplete records, with the failed link count and the first failure."""
    return (
        link_records.filter("lacks IS NOT NULL")
        .groupBy("run_id")
        .agg(
            expr("count(*) AS n_failed_links"),
            expr("min(struct(page_no, pos, url, lacks)) AS first_failed"),
        )
        .select("run_id", "n_failed_links", "first_failed.*")
    )


def get_successful_run_records(
    link_records: DataFrame, failed_runs: DataFrame
) -> DataFrame:
    """Return the records of successful runs. Failed runs are excluded entirely."""
    return lookup_join(
        link_records, failed_runs.select("run_id"), ["run_id"], "left_anti"
    ).drop("lacks")

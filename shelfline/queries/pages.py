"""Queries that extract fields, table cells, elements and markup from individual pages."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.fields import BOOKSHOP
from shelfline.operators import chunks, extract
from shelfline.operators.repair import repair_pages
from shelfline.plans.extraction import quarantine_unparseable_pages
from shelfline.queries.inputs import product_fetches
from shelfline.schema import FIELDS, PAGES, PRODUCT_PAGES
from shelfline.sources.archive import Archive
from shelfline.sources.warehouse import temporary_warehouse


def extract_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ten typed fields from each fetched product page; unparseable fields are null."""
    return _extract_fields(spark, data_dir, FIELDS)


def page_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seven fields of each product page's attribute table, mapped by position."""
    return _extract_fields(spark, data_dir, BOOKSHOP.cell_order)


def page_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the star rating from each product page."""
    return _extract_fields(spark, data_dir, ["rate"])


def page_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the category slug from each product page's breadcrumb."""
    return _extract_fields(spark, data_dir, ["category"])


def page_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the displayed price from each product page."""
    return _extract_fields(spark, data_dir, ["price"])


def page_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UPC and item type from each product page."""
    return _extract_fields(spark, data_dir, ["upc", "item_type"])


def page_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the net price, gross price and tax from each product page."""
    return _extract_fields(spark, data_dir, ["price_excl_tax", "price_incl_tax", "tax"])


def page_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the stock quantity from each product page."""
    return _extract_fields(spark, data_dir, ["stock"])


def page_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the review count from each product page."""
    return _extract_fields(spark, data_dir, ["reviews"])


def extraction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable product pages and list their missing fields."""
    with temporary_warehouse(spark) as warehouse:
        rejects = quarantine_unparseable_pages(
            warehouse, product_fetches(spark, data_dir)
        )
    return rejects.selectExpr(
        "* EXCEPT (html)", "size(split(missing_fields, ',')) AS n_missing"
    )


def table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every cell of each product page's attribute table, with its header."""
    return extract.extract_attribute_cells(product_fetches(spark, data_dir))


def select_elements(
    spark: SparkSession, data_dir: str, tag: str = "li", css_class: str | None = None
) -> DataFrame:
    """Select elements by tag from arbitrary web pages, in order, with their text and first link."""
    return extract.select_elements(
        Archive(spark, data_dir).read_for_parsing(PAGES), tag, css_class
    )


def normalize_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the HTML of every stored product page to a canonical form."""
    return extract.normalize_pages(product_fetches(spark, data_dir))


def repair_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arbitrary web pages as well-formed HTML, with counts of the repairs made."""
    return repair_pages(Archive(spark, data_dir).read_for_parsing(PAGES))


def apply_to_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every product page with a pandas function that runs on chunks in parallel."""

    def compute_fingerprints(chunk: pd.DataFrame) -> pd.DataFrame:
        bodies = chunk["html"].map(str.encode, na_action="ignore")
        return chunk[["fetch_id"]].assign(
            n_bytes=bodies.map(len, na_action="ignore").astype("Int64"),
            digest=bodies.map(
                lambda body: sha256(body).hexdigest(), na_action="ignore"
            ),
        )

    pages = Archive(spark, data_dir).read(PRODUCT_PAGES).select("fetch_id", "html")
    schema = "fetch_id bigint, n_bytes bigint, digest string"
    return chunks.apply_to_chunks(pages, compute_fingerprints, schema)


def _extract_fields(
    spark: SparkSession, data_dir: str, field_names: Sequence[str]
) -> DataFrame:
    return extract.extract_product_records(
        product_fetches(spark, data_dir), field_names
    )

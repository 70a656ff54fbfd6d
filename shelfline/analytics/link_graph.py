"""Graph analytics over related-product links and URLs shared between products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, expr, monotonically_increasing_id

from shelfline.functions.fields import BOOKSHOP, Layout
from shelfline.operators import graph
from shelfline.operators.crawl import Crawl
from shelfline.operators.extract import with_fields
from shelfline.operators.fetches import (
    FETCH_ORDER,
    filter_successful_fetches,
    get_latest_fetches,
)
from shelfline.operators.joins import lookup_join
from shelfline.operators.listings import card_links
from shelfline.sources.scratch import materialize

_PAGE_KEY = ["run_id", "url"]


def find_reachable_pages(crawl: Crawl) -> DataFrame:
    """Return URLs reachable from a run's listing, directly (depth 0) or via related products.

    `has_page` indicates whether the run fetched the URL. Unfetched URLs are included as leaf nodes.
    """
    listed_urls = (
        crawl.links()
        .filter("url IS NOT NULL")
        .selectExpr(*_PAGE_KEY, "0 AS depth")
        .distinct()
    )
    pages = get_latest_fetches(
        _extract_related_links(crawl.product_fetches, crawl.layout, "run_id"), _PAGE_KEY
    )
    urls = materialize(
        listed_urls.join(pages.select(*_PAGE_KEY, "targets"), _PAGE_KEY, "full_outer")
    )
    seed_urls = urls.filter("depth = 0")
    # Most links point to listed pages, whose depth is known. Only the rest need graph traversal.
    links = urls.selectExpr(
        "run_id", "if(depth = 0, NULL, url) AS source", "explode(targets) AS url"
    )
    unlisted_links = lookup_join(
        links, seed_urls.select(*_PAGE_KEY), _PAGE_KEY, "left_anti"
    )
    depths = graph.compute_hop_counts(
        unlisted_links.selectExpr("run_id AS part", "source", "url AS target")
    )
    depths = depths.selectExpr("part AS run_id", "node AS url", "depth")
    discovered_urls = depths.join(
        urls.filter("depth IS NULL").drop("depth"), _PAGE_KEY, "left"
    )
    return seed_urls.unionByName(discovered_urls).selectExpr(
        *_PAGE_KEY, "depth", "targets IS NOT NULL AS has_page"
    )


def compute_page_ranks(fetches: DataFrame, layout: Layout = BOOKSHOP) -> DataFrame:
    """Compute each fetched URL's in-degree, out-degree and PageRank over related-product links.

    Uses each URL's latest successful fetch. Self-links and links to unfetched URLs are ignored.
    """
    pages = get_latest_fetches(_extract_related_links(fetches, layout), ["url"])
    # Every PageRank iteration shuffles the nodes, so replace URLs with compact numeric ids.
    pages = materialize(pages.withColumn("node", monotonically_increasing_id()))
    links = pages.selectExpr("node AS source", "explode(targets) AS url")
    target_ids = pages.selectExpr("url", "node AS target")
    # Each window partition is bounded by the number of cards on a single page.
    edges = materialize(
        lookup_join(links, target_ids, ["url"]).selectExpr(
            "source", "target", "1 / count(*) OVER (PARTITION BY source) AS share"
        )
    )
    endpoints = edges.selectExpr(
        "stack(2, target, 1, 0, source, 0, 1) AS (node, n_in, n_out)"
    )
    return (
        pages.selectExpr(
            "node", "url", "0 AS n_in", "0 AS n_out", f"{graph.BASE_SCORE}D AS score"
        )
        .unionByName(endpoints, allowMissingColumns=True)
        .unionByName(graph.compute_pagerank(edges), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            expr("max(url) AS url"),
            expr("sum(n_in) AS n_in"),
            expr("sum(n_out) AS n_out"),
            expr("max(score) AS score"),
        )
        .drop("node")
    )


def group_connected_products(
    fetches: DataFrame, layout: Layout = BOOKSHOP
) -> DataFrame:
    """Group UPCs into connected components by shared URL, each labelled with its smallest UPC."""
    product_pages = with_fields(
        filter_successful_fetches(fetches), ["upc"], layout
    ).filter("upc IS NOT NULL")
    upc_urls = materialize(product_pages.select("upc", "url").distinct())
    # Link each UPC to its URL's smallest UPC, which needs one edge per UPC instead of one per pair.
    urls = upc_urls.groupBy("url").agg(
        expr("min(upc) AS target"), expr("count(*) AS n_codes")
    )
    edges = lookup_join(
        upc_urls.withColumnRenamed("upc", "source"), urls.filter("n_codes > 1"), ["url"]
    )
    components = graph.find_connected_components(edges, close_by="url")
    upc_groups = (
        upc_urls.selectExpr("upc", "0 AS n_urls")
        .union(urls.selectExpr("target", "1"))
        .groupBy("upc")
        .agg(expr("sum(n_urls) AS n_urls"))
        .join(components.withColumnRenamed("node", "upc"), "upc", "left")
        .selectExpr("upc", "coalesce(root, upc) AS group_upc", "n_urls")
    )
    group_sizes = upc_groups.groupBy("group_upc").agg(
        expr("count(*) AS n_upcs"), expr("sum(n_urls) AS n_urls")
    )
    return lookup_join(upc_groups.drop("n_urls"), group_sizes, ["group_upc"])


def _extract_related_links(
    fetches: DataFrame, layout: Layout, *extra_cols: str
) -> DataFrame:
    """Return successful fetches with their card links as `targets`, excluding self-links."""
    targets = array_except(card_links(layout), expr("array(url, NULL)")).alias(
        "targets"
    )
    return filter_successful_fetches(fetches).select(
        "url", *FETCH_ORDER, *extra_cols, targets
    )

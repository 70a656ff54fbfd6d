"""Product assortment per shop and its changes across batches and crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfline.analytics.readings import READING_ORDER
from shelfline.functions.sql import is_finite
from shelfline.operators.batches import LOAD_ORDER
from shelfline.operators.crawl import Crawl
from shelfline.operators.joins import lookup_join
from shelfline.operators.listings import (
    card_links,
    explode_listing_cards,
    compute_listing_extents,
    select_best_page_attempts,
)
from shelfline.operators.timeline import Timeline, following, previous, sum_after
from shelfline.sources.scratch import materialize

_RUN_ORDER_COLUMNS = ("started_at", "run_id")


def find_delisted_products(batches: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Return previously listed products that are missing from a catalogue's latest batch.

    Batches without any non-null UPC are ignored. `n_missed` counts the batches since the product
    was last seen, which distinguishes a long absence from a single gap.
    """
    offers = batch_rows.filter("upc IS NOT NULL").select("batch_id", "upc")
    product_batches = batches.select("base_url", *LOAD_ORDER).join(
        offers.select("batch_id").distinct(), "batch_id"
    )
    ranked = Timeline(batches, ["base_url"], LOAD_ORDER).add(
        product_batches, n_missed=sum_after("1")
    )
    last_seen_expr = (
        "struct(batch_id AS last_batch_id, loaded_at AS last_loaded_at, n_missed)"
    )
    return (
        lookup_join(offers, ranked, ["batch_id"])
        .groupBy("base_url", "upc")
        .agg(expr(f"min_by({last_seen_expr}, n_missed) AS last_seen"))
        .select("base_url", "upc", "last_seen.*")
        .filter("n_missed > 0")
    )


def find_shared_product_codes(batches: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Return UPCs offered by multiple sites, with the min and max of the sites' latest prices."""
    priced_rows = batch_rows.filter(f"upc IS NOT NULL AND {is_finite('price')}")
    latest_offers = (
        lookup_join(priced_rows, batches.select("batch_id", "site"), ["batch_id"])
        .groupBy("upc", "site")
        .agg(expr(f"max(struct({', '.join(READING_ORDER)}, price)) AS offer"))
    )
    return (
        latest_offers.groupBy("upc")
        .agg(
            expr("count(*) AS n_sites"),
            expr("min(offer.price) AS min_price"),
            expr("max(offer.price) AS max_price"),
            expr("min(struct(offer.price, site)).site AS cheapest_site"),
            expr("max_by(site, offer) AS latest_site"),
        )
        .filter("n_sites > 1")
    )


def detect_listing_changes(crawl: Crawl) -> DataFrame:
    """Return the links `added` to or `removed` from a catalogue since its previous complete crawl.

    A crawl is complete if its listing ended in a 404 with no later pages. Incomplete crawls are
    skipped so that a truncated listing doesn't produce false removals.
    """
    pages = materialize(
        select_best_page_attempts(crawl.listing_fetches, card_links(crawl.layout))
    )
    extents = compute_listing_extents(crawl.runs, pages)
    complete_runs = Timeline(crawl.runs, ["base_url"], _RUN_ORDER_COLUMNS).add(
        extents.filter("stop_reason = 'not_found' AND pages_dropped = 0"),
        run_before=previous("run_id"),
        run_after=following("run_id"),
    )
    # Emit each link twice: as a candidate addition in its run and a candidate removal in the next.
    # A link present in two consecutive runs produces both candidates, which cancel out.
    candidate_changes = explode_listing_cards(complete_runs, pages).selectExpr(
        "base_url || card AS url",
        """stack(2, run_id, run_before, true, run_after, run_id, false)
           AS (run_id, previous_run_id, is_later)""",
    )
    return (
        candidate_changes.filter(
            "url IS NOT NULL AND run_id IS NOT NULL AND previous_run_id IS NOT NULL"
        )
        .groupBy("run_id", "url", "previous_run_id")
        .agg(
            expr(
                """CASE WHEN bool_and(is_later) THEN 'added'
                           WHEN NOT bool_or(is_later) THEN 'removed' END AS change_kind"""
            )
        )
        .filter("change_kind IS NOT NULL")
    )


def find_pages_to_refetch(crawl: Crawl) -> DataFrame:
    """Return each run's links that are `new` or whose card `changed` since last listed."""
    first_card_expr = (
        "min_by(struct(card_price, card_rate), struct(page_no, pos)) AS card"
    )
    offers = crawl.offers().filter("url IS NOT NULL")
    cards = materialize(
        offers.groupBy("url", *_RUN_ORDER_COLUMNS).agg(expr(first_card_expr))
    )
    return (
        Timeline(cards, ["url"], _RUN_ORDER_COLUMNS)
        .add(cards, before=previous("card"))
        .filter("NOT card <=> before")
        .selectExpr(
            "run_id", "url", "if(before IS NULL, 'new', 'changed') AS reason", "card.*"
        )
    )

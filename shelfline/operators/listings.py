"""Parse paginated listings to find where they end and extract their product cards.

A run's listing consists of pages 1, 2, ... up to the first page without a successful fetch. A page
with no cards does not end the listing.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, expr, get, lit, struct, transform

from shelfline.functions import fields, markup
from shelfline.functions.entities import decode_text_array
from shelfline.functions.fields import BOOKSHOP, Layout
from shelfline.operators.fetches import IS_SUCCESSFUL
from shelfline.operators.joins import lookup_join


def extract_card_markup(layout: Layout = BOOKSHOP) -> Column:
    """Extract the inner HTML of each card in the `html` column."""
    return markup.elements(col("html"), layout.card)


@cache
def card_links(layout: Layout = BOOKSHOP) -> Column:
    """Extract the first anchor's href, or null, from each card in the `html` column."""
    return transform(extract_card_markup(layout), markup.first_link)


@cache
def card_offers(layout: Layout = BOOKSHOP) -> Column:
    """Extract `href`, `price` and `rate` from each card in the `html` column."""

    def extract_raw_fields(card: Column) -> Column:
        price, rating = (
            markup.first(card, layout.searches[name]) for name in ("price", "rate")
        )
        texts = array(markup.without_markup(price), rating)
        return concat(array(markup.first_link(card)), decode_text_array(texts))

    def parse_offer(raw_fields: Column) -> Column:
        href, price, rating = (get(raw_fields, index) for index in range(3))
        return struct(
            href.alias("href"),
            fields.parse_money(price, layout).alias("price"),
            fields.parse_rating(rating, layout).alias("rate"),
        )

    return transform(
        transform(extract_card_markup(layout), extract_raw_fields), parse_offer
    )


def select_best_page_attempts(
    fetches: DataFrame, cards: Column | None = None
) -> DataFrame:
    """Select the `best` attempt per run and page `number`: latest successful, otherwise latest.

    Page 1 and the page after each attempted one also get a row, with a null `best` if they were
    never attempted. The first gap in a listing is always among these rows, so it can be found by
    aggregation, without sorting a run's pages in a single task.
    """
    attempts = fetches.filter("page_no >= 1").withColumns(
        {"is_good": expr(IS_SUCCESSFUL), "cards": lit(None) if cards is None else cards}
    )
    candidates = attempts.selectExpr(
        "run_id",
        """stack(3,
            bigint(page_no), struct(is_good, fetched_at, fetch_id, http_status, cards),
            page_no + 1L, NULL,
            1L, NULL
        ) AS (number, attempt)""",
    )
    # Spark would infer this filter for only some consumers, which would prevent shuffle reuse.
    candidates = candidates.filter("run_id IS NOT NULL AND number IS NOT NULL")
    return candidates.groupBy("run_id", "number").agg(expr("max(attempt) AS best"))


def compute_listing_extents(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute each run's stop page, stop reason and number of later pages dropped.

    `stop_reason` is `not_found` for the 404 that normally ends a listing, `error` if the last
    attempt failed in another way, or `unfetched` if there was none. All `runs` columns are kept.
    """
    reason = """CASE WHEN best IS NULL THEN 'unfetched'
                     WHEN best.http_status = 404 THEN 'not_found' ELSE 'error' END AS reason"""
    stop_pages = pages.groupBy("run_id").agg(
        expr(
            f"min(struct(number, {reason})) FILTER (WHERE best.is_good IS NOT TRUE) AS stop"
        ),
        expr("count_if(best.is_good) AS n_good"),
    )
    return runs.join(stop_pages, "run_id", "left").selectExpr(
        "* EXCEPT (stop, n_good)",
        "int(coalesce(stop.number, 1)) AS stop_page",
        "int(coalesce(stop.number - 1, 0)) AS pages_kept",
        "coalesce(n_good - stop.number + 1, 0) AS pages_dropped",
        "coalesce(stop.reason, 'unfetched') AS stop_reason",
    )


def explode_listing_cards(extents: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per `card` in each run's listing; `page_no` and `pos` define the order."""
    listing_pages = lookup_join(pages, extents, ["run_id"]).filter("number < stop_page")
    return listing_pages.selectExpr(
        "* EXCEPT (number, best)",
        "int(number) AS page_no",
        "posexplode(best.cards) AS (pos, card)",
    )


def read_listings(runs: DataFrame, fetches: DataFrame, cards: Column) -> DataFrame:
    """Return the listing cards of all runs. Both uses of `pages` share one scan and one shuffle."""
    pages = select_best_page_attempts(fetches, cards)
    return explode_listing_cards(compute_listing_extents(runs, pages), pages)


def extract_listing_links(
    runs: DataFrame, fetches: DataFrame, layout: Layout = BOOKSHOP
) -> DataFrame:
    """Return each card's `url` (the run's base URL plus its href, or null), keeping duplicates."""
    cards = read_listings(runs, fetches, card_links(layout))
    return cards.selectExpr("* EXCEPT (card)", "base_url || card AS url")


def extract_listing_offers(
    runs: DataFrame, fetches: DataFrame, layout: Layout = BOOKSHOP
) -> DataFrame:
    """Return the rows of `extract_listing_links` with each card's `card_price` and `card_rate`."""
    return read_listings(runs, fetches, card_offers(layout)).selectExpr(
        "* EXCEPT (card)",
        "base_url || card.href AS url",
        "card.price AS card_price",
        "card.rate AS card_rate",
    )

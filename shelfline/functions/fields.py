"""Locate product fields in a shop's pages and parse them into typed values.

The `parse_` functions take decoded text. They return null for a value that is missing, malformed or
too large for its type.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    transform,
    try_element_at,
    when,
)

from shelfline.functions import markup
from shelfline.functions.entities import any_spelling, rewrite_if_contains
from shelfline.functions.markup import Search, Selector
from shelfline.functions.sql import DECIMAL_PATTERN, INTEGER_PATTERN, text_literal
from shelfline.schema import AMOUNT_FIELDS


@dataclass(frozen=True)
class Layout:
    """Extraction settings for shops that share a page layout. Defaults match the bookshop layout."""

    listing_page: str = "page-%d.html"
    card: Selector = Selector("li", class_is="col-xs-6 col-sm-4 col-md-3 col-lg-3")
    attribute_table: Selector = Selector("table", class_is="table table-striped")
    # Attribute table cells are mapped to fields by position; headers are ignored.
    cell_order: tuple[str, ...] = (
        "upc",
        "item_type",
        "price_excl_tax",
        "price_incl_tax",
        "tax",
        "stock",
        "reviews",
    )
    breadcrumb: Selector = Selector("ul", has_class="breadcrumb")
    price: Selector = Selector("p", class_is="price_color")
    title: Selector = Selector("h1")
    description: Selector = Selector("p", class_is="description")
    currency: str = "£"
    rating_class: str = "star-rating "
    rating_words: tuple[str, ...] = ("one", "two", "three", "four", "five")
    around_category: tuple[str, str] = ("/books/", "_")
    around_stock: tuple[str, str] = ("stock (", " available)")

    @property
    def searches(self) -> dict[str, Search]:
        """Searches for the attribute table and the fields outside it, keyed by name."""
        price_selector = replace(self.price, text_prefix=self.currency)
        return {
            "category": Search(self.breadcrumb),
            "rate": Search(Selector(class_prefix=self.rating_class), attribute="class"),
            "price": Search(price_selector, closed_by=("p",)),
            "description": Search(self.description, closed_by=("p",)),
            "table": Search(self.attribute_table),
        }


BOOKSHOP = Layout()


def extract_category(breadcrumb: Column, layout: Layout = BOOKSHOP) -> Column:
    """Extract the raw slug of the first category linked from a breadcrumb."""
    prefix, suffix = map(any_spelling, layout.around_category)
    # Skip ahead to the next character that could start the slug's prefix.
    skip = f"[^&{re.escape(layout.around_category[0][0])}]*"
    slug_pattern = rf"(?s)\A(?>{skip})(?:(?!{prefix}).{skip})*+{prefix}(.*?){suffix}"
    return get(
        regexp_extract_all(
            markup.strip_hidden_markup(breadcrumb), lit(slug_pattern), 1
        ),
        0,
    )


def own_rows(table: Column) -> Column:
    """Return a table's inner HTML with any nested tables flattened to cell text."""
    return markup.flatten_to_text(table, "table")


def extract_cells(html: Column, tag: str = "td") -> Column:
    """Extract the raw text of each cell, in order, from `own_rows` output or one of its rows."""
    cells = markup.elements(html, Selector(tag), closed_by=("td", "th", "tr"))
    return transform(
        cells, lambda cell: rewrite_if_contains("<", cell, markup.without_markup)
    )


def parse_field(name: str, text: Column, layout: Layout = BOOKSHOP) -> Column:
    """Parse `text` with the parser for the named field."""
    if name in AMOUNT_FIELDS:
        return parse_money(text, layout)
    if name == "rate":
        return parse_rating(text, layout)
    if name == "stock":
        return parse_stock(text, layout)
    return parse_count(text) if name == "reviews" else parse_text(text)


def parse_text(text: Column) -> Column:
    """Lowercase the text without trimming it, since padding is significant in product codes."""
    return lower(text)


def parse_rating(classes: Column, layout: Layout = BOOKSHOP) -> Column:
    """Parse the number of stars from a class value like `star-rating Three`."""
    word = regexp_extract(
        classes, rf"\A{re.escape(layout.rating_class)}\s*+(\S++)\s*+\z", 1
    )
    map_entries = ", ".join(
        f"{text_literal(name)}, {n}" for n, name in enumerate(layout.rating_words, 1)
    )
    return try_element_at(expr(f"map({map_entries})"), lower(word))


def parse_money(text: Column, layout: Layout = BOOKSHOP) -> Column:
    """Parse the amount after a leading currency symbol as a 32-bit float."""
    digits = regexp_extract(
        text, rf"\A{re.escape(layout.currency)}\s*+({DECIMAL_PATTERN})\s*+\z", 1
    )
    amount = digits.try_cast("float")
    return when(F.abs(amount) < float("inf"), amount)


def parse_stock(text: Column, layout: Layout = BOOKSHOP) -> Column:
    """Parse the stock quantity from text that ends like `In stock (3 available)`."""
    prefix, suffix = map(re.escape, layout.around_stock)
    digits = regexp_extract(text, rf"{prefix}\s*+({INTEGER_PATTERN})\s*{suffix}\z", 1)
    return digits.try_cast("int")


def parse_count(text: Column) -> Column:
    """Parse the entire string as a 32-bit integer."""
    return regexp_extract(text, rf"\A\s*+({INTEGER_PATTERN})\s*+\z", 1).try_cast("int")

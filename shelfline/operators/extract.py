"""Extract typed records, table cells and elements from DataFrames of HTML pages.

Pages are parsed before any shuffle. Deduplication runs afterwards, on the smaller parsed output.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    get,
    inline,
    posexplode,
    struct,
    transform,
)

from shelfline.functions import fields, markup
from shelfline.functions.entities import decode_text_array, decode_entities
from shelfline.functions.fields import BOOKSHOP, Layout
from shelfline.functions.markup import Selector
from shelfline.functions.normalize import normalized
from shelfline.functions.sql import concat_matching_names
from shelfline.operators.fetches import (
    FETCH_ORDER,
    deduplicate_bodies,
    filter_successful_fetches,
    get_latest_fetches,
)
from shelfline.schema import FIELDS


def compute_once(**columns: Column) -> Column:
    """Wrap expensive columns in a single `select` expression so they are evaluated only once.

    Predicate pushdown inlines a projected expression into every filter that references it, which
    would parse each page repeatedly. Emitting the columns from a generator blocks that pushdown.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def with_fields(
    pages: DataFrame, field_names: Sequence[str] = FIELDS, layout: Layout = BOOKSHOP
) -> DataFrame:
    """Add the given product fields, or `description`, parsed from `html`; null if unparseable."""
    for step in _build_parse_steps(tuple(field_names), layout):
        pages = pages.select("*", step)
    return pages.drop("found", "texts")


def with_record(pages: DataFrame, layout: Layout = BOOKSHOP) -> DataFrame:
    """Add all ten fields and `missing_fields`, which lists the null ones (null if none are)."""
    missing = concat_matching_names({name: f"{name} IS NULL" for name in FIELDS})
    return with_fields(pages, FIELDS, layout).selectExpr(
        "*", f"{missing} AS missing_fields"
    )


def extract_product_records(
    fetches: DataFrame, field_names: Sequence[str] = FIELDS, layout: Layout = BOOKSHOP
) -> DataFrame:
    """Extract the given fields from every successful fetch, one row per `fetch_id`."""
    return (
        with_fields(filter_successful_fetches(fetches), field_names, layout)
        .select("fetch_id", *field_names)
        .distinct()
    )


def extract_latest_records(fetches: DataFrame, layout: Layout = BOOKSHOP) -> DataFrame:
    """Return the record from the latest successful fetch per run and URL, even if incomplete."""
    records = with_record(filter_successful_fetches(fetches), layout)
    key = ("run_id", "url")
    return get_latest_fetches(
        records.select(*key, *FETCH_ORDER, *FIELDS, "missing_fields"), key
    )


def extract_latest_details(fetches: DataFrame, layout: Layout = BOOKSHOP) -> DataFrame:
    """Return `title`, `description` and `source_url` from each UPC's latest successful fetch.

    A text field is null if its element is missing or unclosed, with no fallback to older pages.
    """
    selectors = (layout.title, layout.description)
    matches = array(
        *(get(markup.extract_closed_elements(col("html"), s), 0) for s in selectors)
    )
    pages = with_fields(filter_successful_fetches(fetches), ["upc"], layout).filter(
        "upc IS NOT NULL"
    )
    texts = transform(matches, markup.text_of).alias("texts")
    return get_latest_fetches(
        pages.select("upc", "url", *FETCH_ORDER, texts), ["upc"]
    ).selectExpr(
        "upc", "texts[0] AS title", "texts[1] AS description", "url AS source_url"
    )


def find_unparseable_pages(fetches: DataFrame, layout: Layout = BOOKSHOP) -> DataFrame:
    """Return successful fetches with missing fields, and their HTML, one row per `fetch_id`."""
    return (
        with_record(filter_successful_fetches(fetches), layout)
        .filter("missing_fields IS NOT NULL")
        .select("fetch_id", "run_id", "url", "missing_fields", "html")
        .distinct()
    )


def extract_attribute_cells(fetches: DataFrame, layout: Layout = BOOKSHOP) -> DataFrame:
    """Return one row per attribute table cell of each successful fetch, with its row header."""
    cells = compute_once(cells=parse_cells_with_headers(col("html"), layout))
    tables = filter_successful_fetches(fetches).select("fetch_id", cells).distinct()
    return tables.selectExpr("fetch_id", "posexplode(cells) AS (pos, cell)").select(
        "fetch_id",
        "pos",
        decode_entities(col("cell.header")).alias("header_text"),
        decode_entities(col("cell.text")).alias("cell_text"),
    )


def parse_cells_with_headers(html: Column, layout: Layout = BOOKSHOP) -> Column:
    """Parse the attribute table into an array of (header, text), without decoding entities."""

    def parse_row(row: Column) -> Column:
        header = get(fields.extract_cells(row, "th"), 0)
        return struct(header.alias("header"), fields.extract_cells(row).alias("cells"))

    def pair_cells_with_header(row: Column) -> Column:
        header = row["header"].alias("header")
        return transform(row["cells"], lambda cell: struct(header, cell.alias("text")))

    tables = transform(
        array(markup.first(html, layout.searches["table"])), fields.own_rows
    )
    rows = markup.split_at_tags(get(tables, 0), "tr")
    return flatten(transform(transform(rows, parse_row), pair_cells_with_header))


def select_elements(
    pages: DataFrame, tag: str, css_class: str | None = None, id_column: str = "page_id"
) -> DataFrame:
    """Return one row per matching element, with its position in the page, text and first link.

    An element ends at the next closing tag of the same name. A single-word `css_class` matches any
    of an element's classes; a multi-word value must equal the entire class attribute.
    """
    if css_class and " " in css_class:
        selector = Selector(tag, class_is=css_class)
    else:
        selector = Selector(tag, has_class=css_class)
    matches = posexplode(markup.extract_closed_elements(col("html"), selector)).alias(
        "pos", "element"
    )
    element = col("element")
    return pages.select(id_column, matches).select(
        id_column,
        "pos",
        markup.text_of(element).alias("inner_text"),
        markup.first_link(element).alias("href"),
    )


def normalize_pages(fetches: DataFrame) -> DataFrame:
    """Normalize the HTML of every response body, including error pages, one row per `fetch_id`."""
    return deduplicate_bodies(fetches).select(
        "fetch_id", normalized(col("html")).alias("html")
    )


@cache
def _build_parse_steps(
    field_names: tuple[str, ...], layout: Layout
) -> tuple[Column, Column, Column]:
    """Build three projections: match `html` into `found`, decode into `texts`, parse the fields."""
    non_table_fields = [name for name in field_names if name not in layout.cell_order]
    search_keys = (
        non_table_fields
        if len(non_table_fields) == len(field_names)
        else [*non_table_fields, "table"]
    )
    search = markup.extract_first_matches(
        col("html"), [layout.searches[key] for key in search_keys]
    )
    matches = {key: expr(f"found[{index}]") for index, key in enumerate(search_keys)}

    def extract_text(name: str) -> Column:
        if name == "category":
            return fields.extract_category(matches[name], layout)
        if layout.searches[name].attribute:
            return matches[name]
        return markup.without_markup(matches[name])

    texts = array(*map(extract_text, non_table_fields))
    if "table" in matches:
        cells = fields.extract_cells(fields.own_rows(matches["table"]))
        texts = concat(texts, coalesce(cells, array()))
    field_order = [*non_table_fields, *layout.cell_order]
    parsed = {
        name: fields.parse_field(
            name, expr(f"get(texts, {field_order.index(name)})"), layout
        )
        for name in field_names
    }
    decoded = decode_text_array(texts)
    return (
        compute_once(found=search),
        compute_once(texts=decoded),
        compute_once(**parsed),
    )

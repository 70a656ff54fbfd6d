"""Tests for extracting fields, cells and links from synthetic, deliberately malformed shop pages."""

from __future__ import annotations

from dataclasses import replace

import pytest

from shelfline.functions.fields import BOOKSHOP
from shelfline.functions.markup import Selector
from shelfline.functions.normalize import normalized
from shelfline.operators import extract
from shelfline.operators.crawl import Crawl
from shelfline.plans import extraction
from shelfline.queries import crawls
from shelfline.schema import CRAWL_RUNS, FIELDS, LISTING_PAGES, PRODUCT_PAGES
from tests.shop import (
    BASE_URL,
    CARD_CLASS,
    RECORD,
    card,
    fetch,
    listing_page,
    make_product_page,
    run,
)
from tests.support import assert_rows_equal, make_df, collect_sorted_tuples

NO_TABLE = dict.fromkeys(BOOKSHOP.cell_order)
DECOY_MARKUP = '<p class="price_color">£0.01</p><p class="star-rating One"></p>'
DEPTHS = (4, 50, 20_000)
NESTED_CELL = "A<table><tr><td>B</td></tr></table>C"


def make_nested_markup(depth: int, *tags: str, text: str = "") -> str:
    start_tags = (f"<{tag}>" for tag in tags)
    end_tags = (f"</{tag}>" for tag in reversed(tags))
    return "".join(start_tags) * depth + text + "".join(end_tags) * depth


def make_deep_breadcrumb_page(depth: int) -> str:
    return make_product_page().replace(
        '"breadcrumb">', f'"breadcrumb">{make_nested_markup(depth, "li", "ul")}'
    )


# Pairs of page HTML and the expected field values that differ from the default RECORD.
PAGES = [
    (make_product_page(), {}),
    (
        make_product_page()
        .replace('"', "'")
        .replace("<td", "<TD id=1")
        .replace("class", "CLASS"),
        {},
    ),
    (make_product_page().replace("£", "&pound;").replace("\n", "\r\n"), {}),
    (
        make_product_page()
        .replace("£", "&#163;")
        .replace("</td>", "")
        .replace("</table>", ""),
        {},
    ),
    (
        make_product_page(
            before=f"<!--{DECOY_MARKUP}--><script>'{DECOY_MARKUP}'</script>",
            after=DECOY_MARKUP,
        ),
        {},
    ),
    (
        make_product_page(
            before='<p class="price_color was">£1</p><p class="price_color">$1</p>'
        ),
        {},
    ),
    (
        make_product_page(
            before='<table class="table"><tr><td>other</td></tr></table>'
        ),
        {},
    ),
    (make_product_page(before="<p>filler</p>" * 20_000), {}),
    (make_product_page(price="<b>£</b> 12.50\n", rating="THREE ", reviews=" 004 "), {}),
    (make_product_page(code=" É&amp;<i>B</i> "), {"upc": " é&b "}),
    (make_product_page(slug="Caf&Eacute;"), {"category": "café"}),
    (make_product_page(code="\0\x1f$1\\"), {"upc": "\0\x1f$1\\"}),
    (make_product_page(code="", slug=""), {"upc": "", "category": ""}),
    (
        make_product_page(net="£-3", supply="stock (-1 available)"),
        {"price_excl_tax": -3.0, "stock": -1},
    ),
    (
        make_product_page(price="Â£12.50", after=DECOY_MARKUP),
        {"price": 0.009999999776482582},
    ),
    (make_product_page(price="£12,50", after=DECOY_MARKUP), {"price": None}),
    (make_product_page(rating="Zero", after=DECOY_MARKUP), {"rate": None}),
    *(
        (make_product_page(net=net), {"price_excl_tax": None})
        for net in (" £1", "£1.", "£1e3")
    ),
    (make_product_page(net="£" + "9" * 40), {"price_excl_tax": None}),
    *(
        (make_product_page(reviews=n), {"reviews": None})
        for n in ("", "1.0", "+1", "٣", "2147483648")
    ),
    *(
        (make_product_page(supply=s), {"stock": None})
        for s in ("Out of stock", "stock (1 available)\n")
    ),
    (make_product_page().replace("<td>4</td>", ""), {"reviews": None}),
    (make_product_page().replace("breadcrumb", "crumbs"), {"category": None}),
    (make_product_page().replace("table-striped", "table-striped wide"), NO_TABLE),
    (
        make_product_page(after=DECOY_MARKUP).replace(
            "price_color", "pr&#105;ce_color", 1
        ),
        {},
    ),
    (
        make_product_page()
        .replace("/books/", "/b&#111;oks/")
        .replace("star-", "st&#x61;r-"),
        {},
    ),
    (
        make_product_page().replace(
            '"breadcrumb"', '"top&#32;&#98;readcrumb&Tab;wide"'
        ),
        {},
    ),
    (make_product_page(code=NESTED_CELL), {"upc": "abc"}),
    *((make_deep_breadcrumb_page(depth), {}) for depth in DEPTHS),
    *(
        (
            make_product_page(
                kind=make_nested_markup(n, "table", "tr", "td", text="Books")
            ),
            {},
        )
        for n in DEPTHS
    ),
    (
        make_product_page(
            before=f'<ul class="breadcrumb">{make_nested_markup(5, "ul")}</ul>'
        ),
        {"category": None},
    ),
    ("", dict.fromkeys(FIELDS)),
]


def product_fetches(spark, rows):
    return make_df(spark, PRODUCT_PAGES, rows)


def make_crawl(spark, runs, listings, products=()):
    listings_df = make_df(spark, LISTING_PAGES, listings)
    return Crawl(
        make_df(spark, CRAWL_RUNS, runs), listings_df, product_fetches(spark, products)
    )


@pytest.mark.parametrize(
    "spelling", [lambda html: html, normalized], ids=["raw", "normalised"]
)
def test_extracts_fields_from_edge_case_pages(spark, spelling):
    fetches = [fetch(n, page) for n, (page, _) in enumerate(PAGES)]
    failed_fetches = [
        fetch(100, make_product_page(), http_status=500),
        fetch(101, None),
    ]
    pages_df = product_fetches(spark, [*fetches, fetches[0], *failed_fetches])
    records_df = extract.extract_product_records(
        pages_df.withColumn("html", spelling(pages_df.html))
    )
    assert_rows_equal(
        records_df,
        [(n, *(RECORD | overrides).values()) for n, (_, overrides) in enumerate(PAGES)],
    )


def test_extracts_fields_with_custom_layout(spark):
    layout = replace(
        BOOKSHOP,
        currency="€",
        rating_words=("un", "deux", "trois"),
        attribute_table=Selector("table", has_class="facts"),
    )
    page = (
        make_product_page(rating="Trois")
        .replace("£", "&euro;")
        .replace("table-striped", "facts")
    )
    records_df = extract.extract_product_records(
        product_fetches(spark, [fetch(1, page)]), layout=layout
    )
    assert_rows_equal(records_df, [(1, *RECORD.values())])


def test_cells_use_first_header_in_row(spark):
    page = """<table class="table table-striped">
        <tr><td>a</td><TH>H<b>1</b> </TH><th>H2</th><td class=x> B&lt; </td></tr>
        <tr><td></td></tr><tr><th>no cell</th></tr></table><table><tr><td>other</td></tr></table>"""
    cells_df = extract.extract_attribute_cells(
        product_fetches(spark, [fetch(1, page), fetch(2, "x")])
    )
    assert_rows_equal(
        cells_df, [(1, 0, "H1 ", "a"), (1, 1, "H1 ", " B< "), (1, 2, None, "")]
    )


def test_nested_table_is_included_in_cell_text(spark):
    page = f"""<table class="table table-striped"><tr><th>H</th><td>{NESTED_CELL}</td>
        <td><table><th>1 <<!-- </table> -->b</table></td></tr></table><td>outside</td>"""
    cells_df = extract.extract_attribute_cells(product_fetches(spark, [fetch(1, page)]))
    assert_rows_equal(cells_df, [(1, 0, "H", "ABC"), (1, 1, "H", "1 <b")])


@pytest.mark.parametrize("depth", [4, 50])
def test_cards_end_at_matching_end_tag_at_any_nesting_depth(spark, depth):
    card_prefix = f'<li class="{CARD_CLASS}">{make_nested_markup(depth, "ul", "li")}'
    listing = listing_page(
        f'{card_prefix}<a href="p"></a></li>', f'{card_prefix}</li><a href="next"></a>'
    )
    links_df = make_crawl(spark, [run(1)], [fetch(1, listing)]).links()
    assert_rows_equal(links_df.select("pos", "url"), [(0, f"{BASE_URL}p"), (1, None)])


def test_unparseable_pages_are_quarantined_or_raise_in_strict_mode(spark, warehouse):
    invalid_page = make_product_page(rating="Zero", supply="Out of stock")
    fetches_df = product_fetches(
        spark,
        [fetch(1, make_product_page()), fetch(2, invalid_page), fetch(2, invalid_page)],
    )
    with pytest.raises(
        extraction.UnparseablePageError, match=f"{BASE_URL}a lacks rate,stock"
    ):
        extraction.quarantine_unparseable_pages(warehouse, fetches_df, strict=True)
    assert not warehouse.table(extraction.REJECTED_PAGES).exists

    extraction.quarantine_unparseable_pages(warehouse, fetches_df)
    rejected_df = warehouse.table(extraction.REJECTED_PAGES).read()
    assert_rows_equal(rejected_df, [(2, 1, f"{BASE_URL}a", "rate,stock", invalid_page)])
    valid_df = fetches_df.filter("fetch_id = 1")
    assert extraction.quarantine_unparseable_pages(
        warehouse, valid_df, strict=True
    ).isEmpty()


def test_pagination_stops_at_first_page_without_successful_fetch(spark):
    statuses_by_run = {
        1: [(1, 200), (2, 200), (3, 404)],
        2: [(1, 200), (1, 500), (2, 404), (2, None), (3, 200), (5, 200), (5, 200)],
        3: [(0, 200), (2, 200), (2**31 - 1, 200)],
        4: [],
        9: [(1, 200)],
    }
    attempts = [
        (run_id, *attempt)
        for run_id, pages in statuses_by_run.items()
        for attempt in pages
    ]
    listings = [
        fetch(n, "", run_id=run_id, page_no=page_no, http_status=status)
        for n, (run_id, page_no, status) in enumerate(attempts)
    ]
    extents_df = make_crawl(spark, [run(n) for n in (1, 2, 3, 4)], listings).extents()
    assert_rows_equal(
        extents_df.select(
            "run_id", "stop_page", "pages_kept", "pages_dropped", "stop_reason"
        ),
        [
            (1, 3, 2, 0, "not_found"),
            (2, 2, 1, 2, "error"),
            (3, 1, 0, 2, "unfetched"),
            (4, 1, 0, 0, "unfetched"),
        ],
    )


def test_links_preserve_order_and_duplicates(spark):
    reversed_class_card = card("no").replace(
        CARD_CLASS, " ".join(reversed(CARD_CLASS.split()))
    )
    anchor_without_href = card("no").replace("<a ", "<a name=x></a><a ")
    listings = [
        fetch(1, listing_page(card("older"))),
        fetch(
            2,
            listing_page(
                card("a?x&amp;y"), reversed_class_card, card("../b"), card("../b")
            ),
        ),
        fetch(3, listing_page(), page_no=2),
        fetch(4, listing_page(card(None), anchor_without_href), page_no=3),
        fetch(5, listing_page(card("beyond the gap")), page_no=5),
    ]
    assert_rows_equal(
        make_crawl(spark, [run(1)], listings).links().select("page_no", "pos", "url"),
        [
            (1, 0, f"{BASE_URL}a?x&y"),
            (1, 1, f"{BASE_URL}../b"),
            (1, 2, f"{BASE_URL}../b"),
            (3, 0, None),
            (3, 1, None),
        ],
    )


def test_run_saves_all_records_or_is_reported_as_failed(spark, warehouse):
    links_by_run = {1: ["a", "a"], 2: ["a", None], 3: ["a", "unfetched"], 4: ["broken"]}
    listings = [
        fetch(n, listing_page(*map(card, hrefs)), run_id=n)
        for n, hrefs in links_by_run.items()
    ]
    products = [fetch(n, make_product_page(), run_id=n) for n in links_by_run]
    products += [
        fetch(
            10 + n, make_product_page(reviews="few"), run_id=n, url=f"{BASE_URL}broken"
        )
        for n in links_by_run
    ]
    crawl = make_crawl(spark, [run(n) for n in links_by_run], listings, products)
    records_df = extraction.save_crawled_records(warehouse, crawl).read()
    assert_rows_equal(
        records_df, [(1, 1, pos, f"{BASE_URL}a", *RECORD.values()) for pos in (0, 1)]
    )
    assert_rows_equal(
        warehouse.table(extraction.FAILED_RUNS).read().select("run_id", "url", "lacks"),
        [
            (2, None, "url"),
            (3, f"{BASE_URL}unfetched", "page"),
            (4, f"{BASE_URL}broken", "reviews"),
        ],
    )


def test_flattened_cards_match_links_by_position(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    cards = collect_sorted_tuples(crawls.flatten_cards(spark, data_dir))
    links = collect_sorted_tuples(crawls.extract_links(spark, data_dir))
    assert [row[:3] for row in cards] == [row[:3] for row in links]
    for (*_, card_markup), (*_, url) in zip(cards, links):
        assert url is None or url.split("/")[-2] in card_markup

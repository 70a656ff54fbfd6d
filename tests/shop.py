"""HTML page and table row builders for a fake shop used in tests."""

from __future__ import annotations

from pathlib import Path
from typing import Any

from shelfline.schema import FIELDS
from tests.support import timestamp_at

SITE = "shop.example"
BASE_URL = f"https://{SITE}/catalogue/"
CARD_CLASS = "col-xs-6 col-sm-4 col-md-3 col-lg-3"

# The parsed field values of the default `make_product_page()` page.
RECORD = dict(zip(FIELDS, ("a1", "books", "poetry", 3, 12.5, 10.0, 12.0, 2.0, 7, 4)))


def card(href: str | None, price: str = "£12.50", rating: str = "Three") -> str:
    anchor = "" if href is None else f'<a href="{href}"><img src="c.png" alt=""></a>'
    return (
        f'<li class="{CARD_CLASS}">{anchor}<p class="star-rating {rating}"></p>'
        f'<p class="price_color">{price}</p></li>'
    )


def listing_page(*cards: str) -> str:
    return f"<html><body><ol>{''.join(cards)}</ol></body></html>"


def make_product_page(
    code: str = "A1",
    kind: str = "Books",
    slug: str = "Poetry",
    rating: str = "Three",
    price: str = "£12.50",
    net: str = "£10.00",
    supply: str = "In stock (7 available)",
    reviews: str = "4",
    before: str = "",
    after: str = "",
) -> str:
    cells = {
        "Code": code,
        "Kind": kind,
        "Net": net,
        "Gross": "£12.00",
        "Tax": "£2.00",
        "Supply": supply,
        "Reviews": reviews,
    }
    rows = "\n".join(
        f"<tr><th>{name}</th><td>{text}</td></tr>" for name, text in cells.items()
    )
    return f"""<!DOCTYPE html><html><body>{before}
<ul class="breadcrumb"><li><a href="../category/books_1/index.html">All</a></li>
<li><a href="../category/books/{slug}_9/index.html">Shelf</a></li></ul>
<p class="price_color">{price}</p><p class="star-rating {rating}"></p>
<table class="table table-striped">{rows}</table>{after}</body></html>"""


def write_site(site_dir: Path, links_by_page: dict[int, list[str]]) -> str:
    """Write listing pages and a product page per link starting with `p`; return the base URL."""
    site_dir.mkdir()
    for page_no, links in links_by_page.items():
        pages = {
            link: make_product_page(code=link) for link in links if link.startswith("p")
        }
        pages[f"page-{page_no}.html"] = listing_page(*map(card, links))
        for name, page in pages.items():
            (site_dir / name).write_text(page, encoding="utf-8")
    return f"{site_dir.as_uri()}/"


def run(run_id: int, day: float = 0, base_url: str = BASE_URL) -> dict[str, Any]:
    return {
        "run_id": run_id,
        "site": SITE,
        "base_url": base_url,
        "started_at": timestamp_at(day),
    }


def fetch(fetch_id: int, html: str | None, **columns: Any) -> dict[str, Any]:
    """Build a listing or product fetch row. By default, `fetched_at` increases with `fetch_id`."""
    return {
        "fetch_id": fetch_id,
        "run_id": 1,
        "site": SITE,
        "page_no": 1,
        "url": f"{BASE_URL}a",
        "fetched_at": timestamp_at(seconds=fetch_id),
        "http_status": 200,
        "html": html,
        **columns,
    }


def make_book(upc: str, **columns: Any) -> dict[str, Any]:
    return {
        **RECORD,
        "upc": upc,
        "created": timestamp_at(-30),
        "updated": timestamp_at(-30),
        **columns,
    }


def make_batch(
    batch_id: int, day: float = 0, carried=FIELDS, **columns: Any
) -> dict[str, Any]:
    metadata = {
        "batch_id": batch_id,
        "loaded_at": timestamp_at(day),
        "carried": list(carried),
    }
    return {"site": SITE, "base_url": BASE_URL, **metadata, **columns}


def make_scraped_row(
    row_id: int, batch_id: int, upc: str | None, **columns: Any
) -> dict[str, Any]:
    amounts = {"price_excl_tax": "10.00", "price_incl_tax": "12.00", "tax": "2.00"}
    metadata = {
        "row_id": row_id,
        "batch_id": batch_id,
        "scraped_at": timestamp_at(hours=row_id),
        "upc": upc,
    }
    return {**RECORD, **amounts, **metadata, **columns}

"""A small synthetic test archive with far more edge cases than real data.

The data is skewed toward one product code, URL, batch, category and catalogue. It includes tied
timestamps, out-of-order IDs, duplicate rows, and deliberately corrupted pages and values.
"""

from __future__ import annotations

from math import inf, nan
from pathlib import Path
from random import Random

from shelfline import schema
from tests import shop
from tests.support import Rows, add_file, timestamp_at

_CODES = (
    ["hot"] * 12
    + [f"c{n}" for n in range(20)]
    + ["c1 ", " c1", "C1", "", "é😀", "x" * 25]
)
_CATEGORIES = ["verse"] * 5 + ["Verse", "maps", "", None]
_PRICES = [1.5, 2.25, 2.25, 2.5, 2.5, 3.1, 3.1, 40.0, 0.0, -1.0, None]
_STOCKS = [0, 1, 2, 2, 3, 5, 9, -1, None]
_BASE_URLS = [shop.BASE_URL] * 3 + ["https://other.example/"]
_PATHS = ["hot"] * 4 + list("abcdefgh")


def generate_edge_case_tables(seed: int = 0) -> dict[str, Rows]:
    rng = Random(seed)
    runs = [shop.run(n, rng.randrange(6), rng.choice(_BASE_URLS)) for n in range(1, 31)]
    batches, batch_rows = _generate_batches(rng)
    return {
        "crawl_runs": runs[:-1],
        "listing_pages": _generate_fetches(
            rng, _generate_listing_attempts(rng, runs[1:])
        ),
        "product_pages": _generate_fetches(
            rng, _generate_product_attempts(rng, runs[1:])
        ),
        "batches": batches,
        "batch_rows": batch_rows,
        "books": _generate_books(rng),
        "staged_books": _generate_books(rng),
    }


def write_archive(folder: Path, tables: dict[str, Rows]) -> str:
    for name, rows in tables.items():
        add_file(folder, getattr(schema, name.upper()), rows)
    return str(folder)


def _generate_books(rng: Random) -> Rows:
    codes = rng.sample(sorted(set(_CODES)), 18) + [
        f"b{n}" for n in rng.sample(range(60), 40)
    ]
    return [
        shop.make_book(
            code,
            category=rng.choice(_CATEGORIES),
            rate=rng.choice([1, 3, 3, None]),
            price=rng.choice([*_PRICES, *_PRICES, nan, inf]),
            tax=rng.choice([2.0, 2.0, 2.0, 2.004, 2.5, None, nan]),
            stock=rng.choice(_STOCKS),
            reviews=rng.choice([4, 4, 9, None]),
            created=rng.choice(
                [
                    timestamp_at(-rng.randrange(30), microseconds=7),
                    timestamp_at(-7),
                    None,
                ]
            ),
        )
        for code in codes
    ]


def _generate_batches(rng: Random) -> tuple[Rows, Rows]:
    field_lists = [schema.FIELDS] * 9 + [
        ("upc", "price"),
        ("stock", "upc", "rate"),
        ("upc",),
    ] * 3
    field_lists += [("price",), ("upc", "upc"), ("upc", "colour"), ("upc", None), ()]
    edge_cases = [
        {"upc": None},
        {"upc": "x" * 25 + "  "},
        {"upc": "x" * 26},
        {"category": "é" * 51},
        {"price": 1e40},
        {"price": nan},
        {"tax": "12,50"},
        {"tax": "\t-0.40 "},
        {"stock": 2**31},
    ]
    batches, rows = [], []
    row_ids = iter(rng.sample(range(1000), 1000))
    for batch_id in range(90):
        day = rng.randrange(60) / 2
        base_url = rng.choice(_BASE_URLS)
        fields = rng.choice(field_lists)
        batches.append(
            shop.make_batch(batch_id, day, fields, site=base_url, base_url=base_url)
        )
        codes = rng.choices(_CODES, k=80 if batch_id == 7 else rng.randrange(5))
        for code in codes if batch_id % 7 == 0 else dict.fromkeys(codes):
            values = {
                "scraped_at": timestamp_at(day - rng.randrange(2)),
                "category": rng.choice(_CATEGORIES),
                "rate": rng.choice([1, 3, 3, 3, 5, None]),
                "price": rng.choice(_PRICES),
                "stock": rng.choice(_STOCKS),
            }
            row = shop.make_scraped_row(next(row_ids), batch_id, code, **values)
            rows.append(row | rng.choice(edge_cases) if rng.random() < 0.12 else row)
    return batches[3:], rows


def _generate_card(rng: Random, prefix: str = "") -> str:
    href = None if rng.random() < 0.03 else prefix + rng.choice(_PATHS)
    price = rng.choice(["£12.50"] * 4 + ["£9.99", "sold out"])
    return shop.card(href, price, rng.choice(["Three"] * 5 + ["One", "Zero"]))


def _generate_listing_attempts(rng: Random, runs: Rows) -> Rows:
    attempts = []
    for run in runs:
        n_pages = rng.randrange(4)
        for page_no in [
            *range(1, n_pages + 1),
            *rng.choices(range(-1, n_pages + 1), k=2),
        ]:
            cards = [_generate_card(rng) for _ in range(rng.randrange(3))]
            attempts.append(
                {**run, "page_no": page_no, "html": shop.listing_page(*cards)}
            )
        attempts.append(
            {**run, "page_no": n_pages + 1, "html": "Not found", "http_status": 404}
        )
    return attempts


def _generate_product_attempts(rng: Random, runs: Rows) -> Rows:
    edge_cases = [
        {"rating": "Zero"},
        {"supply": "Out of stock"},
        {"kind": "k" * 26},
        {"price": "$1"},
    ]
    edge_cases += [
        {"kind": "Books" + " " * 30},
        {"slug": "Maps"},
        {"price": "£9.99"},
    ] * 2
    edge_cases += [{"code": code} for code in ("c1", "c2", "c3", "A")]
    attempts = []
    for run in runs:
        for path in _PATHS:
            related_cards = "".join(
                _generate_card(rng, run["base_url"]) for _ in range(rng.randrange(3))
            )
            page_fields = {
                "code": path,
                **(rng.choice(edge_cases) if rng.random() < 0.1 else {}),
            }
            html = shop.make_product_page(after=related_cards, **page_fields)
            if rng.random() < 0.05:
                html = html.replace("<th>Kind</th>", "")
            site = run["base_url"]
            attempts.append({**run, "site": site, "url": site + path, "html": html})
    return attempts


def _generate_fetches(rng: Random, attempts: Rows) -> Rows:
    failures = [{"http_status": status} for status in (500, 503, 429, None)] + [
        {"html": None}
    ]
    fetches = []
    for fetch_id, attempt in zip(rng.sample(range(1000), 1000), attempts):
        fetched_at = attempt["started_at"] + (
            timestamp_at(minutes=30 * rng.randrange(5)) - timestamp_at()
        )
        fetch = shop.fetch(fetch_id, **attempt, fetched_at=fetched_at)
        fetches.append(fetch | rng.choice(failures) if rng.random() < 0.08 else fetch)
    fetches += rng.choices(fetches, k=20)
    rng.shuffle(fetches)
    return fetches

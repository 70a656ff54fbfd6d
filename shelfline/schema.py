"""Schemas, keys and constraints of the tables shared across jobs."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

_VARCHAR = re.compile(r"varchar\((\d+)\)")


@dataclass(frozen=True)
class TableSpec:
    """A table definition: name, columns with their SQL types, key and SQL column defaults.

    `partitioning` is an integer-valued SQL expression that names each row's partition directory.
    """

    name: str
    columns: Mapping[str, str]
    key: Sequence[str] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    partitioning: str = ""
    is_incremental: bool = False

    def data_type(self, column: str) -> str:
        """Return the column's DataFrame type, mapping `varchar(n)` to unbounded `string`."""
        return _VARCHAR.sub("string", self.columns[column])

    def max_length(self, column: str) -> int | None:
        """Return the column's maximum length in code points, or None if it has no limit."""
        varchar_match = _VARCHAR.fullmatch(self.columns[column])
        return int(varchar_match.group(1)) if varchar_match else None

    @property
    def schema(self) -> str:
        """The DataFrame schema as a DDL string."""
        return ", ".join(
            f"{column} {self.data_type(column)}" for column in self.columns
        )

    def named(self, name: str) -> TableSpec:
        """Return a copy of this spec with a different table name."""
        return replace(self, name=name)

    def incremental(self, partitioning: str = "") -> TableSpec:
        """Return a merge-on-read copy of this spec, where upserts write only the incoming rows."""
        return replace(self, partitioning=partitioning, is_incremental=True)


# The ten fields of a product record and their storage types in the catalogue.
FIELD_TYPES = {
    "upc": "varchar(25)",
    "item_type": "varchar(25)",
    "category": "varchar(50)",
    "rate": "int",
    "price": "float",
    "price_excl_tax": "float",
    "price_incl_tax": "float",
    "tax": "float",
    "stock": "int",
    "reviews": "int",
}
AUDIT_TYPES = {"created": "timestamp_ntz", "updated": "timestamp_ntz"}
FIELDS = tuple(FIELD_TYPES)
VALUE_FIELDS = FIELDS[1:]
AMOUNT_FIELDS = tuple(name for name in FIELDS if FIELD_TYPES[name] == "float")

# A title with at most this many copies is low on stock.
LOW_STOCK = 2

RECORD = TableSpec("record", FIELD_TYPES, key=("upc",))

# Types of the record fields as extracted from a page, before length validation.
EXTRACTED_TYPES = {name: RECORD.data_type(name) for name in FIELDS}

BOOKS = TableSpec(
    "books",
    FIELD_TYPES | AUDIT_TYPES,
    key=("upc",),
    defaults=dict.fromkeys(AUDIT_TYPES, "localtimestamp()"),
)

STAGED_BOOKS = BOOKS.named("staged_books")

RESULTS = TableSpec(
    "results",
    {
        "rate": "int",
        "avg_price": "double",
        "qnt_books": "bigint",
        "stock_date": "timestamp_ntz",
    },
)

CRAWL_RUNS = TableSpec(
    "crawl_runs",
    {
        "run_id": "bigint",
        "site": "string",
        "base_url": "string",
        "started_at": "timestamp_ntz",
    },
)

_FETCH_TYPES = {
    "url": "string",
    "fetched_at": "timestamp_ntz",
    "http_status": "int",
    "html": "string",
}

LISTING_PAGES = TableSpec(
    "listing_pages",
    {"fetch_id": "bigint", "run_id": "bigint", "page_no": "int", **_FETCH_TYPES},
)

PRODUCT_PAGES = TableSpec(
    "product_pages",
    {"fetch_id": "bigint", "run_id": "bigint", "site": "string", **_FETCH_TYPES},
)

PAGES = TableSpec("pages", {"page_id": "bigint", "url": "string", "html": "string"})

BATCHES = TableSpec(
    "batches",
    {
        "batch_id": "bigint",
        "site": "string",
        "base_url": "string",
        "loaded_at": "timestamp_ntz",
        "carried": "array<string>",
    },
)

BATCH_ROWS = TableSpec(
    "batch_rows",
    {
        "row_id": "bigint",
        "batch_id": "bigint",
        "scraped_at": "timestamp_ntz",
        "upc": "string",
        "item_type": "string",
        "category": "string",
        "rate": "bigint",
        "price": "double",
        "price_excl_tax": "string",
        "price_incl_tax": "string",
        "tax": "string",
        "stock": "bigint",
        "reviews": "bigint",
    },
)

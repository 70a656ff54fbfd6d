"""Maintenance jobs for an archive and its catalog: prune, backfill and roll back."""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from shelfline.functions.fields import BOOKSHOP, Layout
from shelfline.functions.sql import timestamp_literal
from shelfline.operators.batches import get_accepted_rows, apply_loads
from shelfline.operators.extract import extract_latest_details
from shelfline.operators.fetches import FETCH_ORDER, IS_SUCCESSFUL
from shelfline.operators.joins import lookup_join
from shelfline.plans.live_crawl import CRAWL_PROGRESS
from shelfline.plans.loads import BATCH_VALIDATION_RESULTS
from shelfline.schema import BOOKS, CRAWL_RUNS, LISTING_PAGES, PRODUCT_PAGES, TableSpec
from shelfline.sources.archive import Archive
from shelfline.sources.files import Folder
from shelfline.sources.scratch import Scratch
from shelfline.sources.warehouse import Warehouse

DETAIL_TYPES = {"title": "string", "description": "string", "source_url": "string"}

REVERTED_BOOKS = TableSpec(
    "reverted_books", {**BOOKS.columns, "change_kind": "string"}, BOOKS.key
)

_ROLLBACK_KEY = "withdrawal"


def prune_archive(archive: Archive, target: str) -> Archive:
    """Copy the runs and their pages to a new archive, deduplicated to one fetch per run and page.

    The retained fetch is the one a load would read: the latest successful fetch, falling back to
    the latest attempt. An added `n_removed` column counts the page's dropped rows. The new archive
    is written under a temporary name and renamed once complete. The source archive is not modified.
    """
    parent, _, name = Folder(archive.spark, target).location.rpartition("/")
    folder = Folder(archive.spark, parent)
    temp_name = f"draft-{uuid4().hex}"
    if folder.exists(name):
        raise FileExistsError(target)
    pruned = Archive(archive.spark, folder.path(temp_name))
    for spec, page_key in ((LISTING_PAGES, "page_no"), (PRODUCT_PAGES, "url")):
        dedup_expr = f"max_by(struct(*), struct({IS_SUCCESSFUL}, {', '.join(FETCH_ORDER)})) AS best"
        pages = archive.read(spec).groupBy("run_id", page_key)
        pages = pages.agg(expr(dedup_expr), expr("count(*) - 1 AS n_removed"))
        pruned.write(spec, pages.select("best.*", "n_removed"))
    for spec in filter(archive.has, (CRAWL_RUNS, CRAWL_PROGRESS)):
        pruned.write(spec, archive.read(spec))
    folder.rename(temp_name, name)
    return Archive(archive.spark, target)


def backfill_details(
    warehouse: Warehouse, fetches: DataFrame, layout: Layout = BOOKSHOP
) -> DataFrame:
    """Backfill the `DETAIL_TYPES` columns of each stored book from its latest archived page.

    No books are added or otherwise modified, and later loads preserve these columns.
    """
    books = warehouse.table(BOOKS)
    enriched = (
        books.read()
        .drop(*DETAIL_TYPES)
        .join(extract_latest_details(fetches, layout), "upc", "left")
    )
    return books.add_columns(DETAIL_TYPES, enriched)


def roll_back_loads(
    warehouse: Warehouse,
    initial_books: DataFrame,
    rows: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Roll back the batches loaded into books from `start` (inclusive) to `end` (exclusive).

    Only the books in those batches are recomputed, from `initial_books` (the catalog before any
    loads) and the `rows` of the remaining accepted batches. Returns the `reverted_books` table,
    which holds the new values of `corrected` books and the old values of `deleted` ones. The
    batches are marked `withdrawn`, so repeating the rollback finds nothing to revert.
    """
    books, validation_results, reverted = map(
        warehouse.table, (BOOKS, BATCH_VALIDATION_RESULTS, REVERTED_BOOKS)
    )
    in_period = f"loaded_at >= {timestamp_literal(start)} AND loaded_at < {timestamp_literal(end)}"
    rollback_batches = validation_results.read().filter(
        f"verdict = 'accepted' AND {in_period}"
    )
    rollback_metadata = {
        _ROLLBACK_KEY: f"{in_period} at version {validation_results.version}"
    }
    if reverted.notes != rollback_metadata:
        with Scratch(warehouse.spark) as scratch:
            affected_upcs = scratch.materialize(
                get_accepted_rows(rollback_batches, rows).select("upc").distinct()
            )
            remaining_rows = get_accepted_rows(
                validation_results.read().filter(f"NOT ({in_period})"), rows
            )
            initial, remaining_rows, current = (
                lookup_join(df, affected_upcs, ["upc"], "left_semi")
                for df in (initial_books, remaining_rows, books.read())
            )
            reverted.replace(
                _diff_books(current, apply_loads(initial, remaining_rows)),
                rollback_metadata,
            )

    changes = reverted.read()
    details = books.read().drop(*(name for name in BOOKS.columns if name != "upc"))
    corrected = (
        changes.filter("change_kind = 'corrected'")
        .drop("change_kind")
        .join(details, "upc")
    )
    books.replace(books.read().join(changes, "upc", "left_anti").unionByName(corrected))
    validation_results.upsert(rollback_batches.withColumn("verdict", lit("withdrawn")))
    return changes


def _diff_books(current: DataFrame, rebuilt: DataFrame) -> DataFrame:
    row = f"struct({', '.join(BOOKS.columns)})"
    old = current.selectExpr("upc", f"{row} AS old")
    new = rebuilt.selectExpr("upc", f"{row} AS new")
    change_kind = "nvl2(new, 'corrected', 'deleted') AS change_kind"
    changed = old.join(new, "upc", "left").filter("NOT old <=> new")
    return changed.selectExpr("nvl(new, old) AS book", change_kind).select(
        "book.*", "change_kind"
    )

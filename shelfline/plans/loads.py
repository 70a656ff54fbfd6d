"""Load scraped batches into the stored catalog: validate, stage, merge, publish and clean up."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from shelfline.analytics import load_history
from shelfline.operators import batches as batch_ops
from shelfline.operators import merge
from shelfline.operators.constraints import conform_to_schema, find_key_violations
from shelfline.schema import (
    AUDIT_TYPES,
    BATCH_ROWS,
    BOOKS,
    FIELD_TYPES,
    FIELDS,
    STAGED_BOOKS,
    TableSpec,
)
from shelfline.sources.archive import Archive
from shelfline.sources.warehouse import Table, Warehouse

BATCH_VALIDATION_RESULTS = TableSpec(
    "batch_verdicts",
    {
        "batch_id": "bigint",
        "loaded_at": "timestamp_ntz",
        "carried_bits": "int",
        "n_rows": "bigint",
        "verdict": "string",
        "bad_fields": "string",
    },
    key=("batch_id",),
)
STAGED_ROWS = TableSpec("staged_rows", batch_ops.LOAD_ROW_TYPES)
ROW_VALIDATION_RESULTS = TableSpec(
    "inspected_rows",
    batch_ops.LOAD_ROW_TYPES | {"row_id": "bigint", "reason": "string"},
)
QUARANTINED_ROWS = TableSpec(
    "quarantined_rows", {**BATCH_ROWS.columns, "reason": "string"}, key=("row_id",)
)
BOOK_LOG = TableSpec(
    "book_log",
    {"batch_id": "bigint", **BOOKS.columns},
    ("batch_id", "upc"),
    BOOKS.defaults,
)
BOOK_HISTORY = TableSpec(
    "book_history",
    {"upc": FIELD_TYPES["upc"], "version_no": "int"}
    | FIELD_TYPES
    | {"valid_from": "timestamp_ntz", "valid_to": "timestamp_ntz"},
    key=("upc", "version_no"),
)


class BatchRejectedError(ValueError):
    """Raised when a batch violates a catalog constraint. None of its rows are loaded."""


def initialize_books_table(
    warehouse: Warehouse, archive: Archive | None = None, spec: TableSpec = BOOKS
) -> Table:
    """Create the books table if it doesn't exist, seeding a blank one from the archive's books."""
    books = warehouse.table(spec)
    if books.is_blank and archive is not None and archive.has(BOOKS):
        books.append(archive.read(BOOKS))
        return books
    return books.create()


def load_batch(
    warehouse: Warehouse,
    batch: DataFrame,
    loaded_at: datetime,
    touch_updated: bool = False,
) -> None:
    """Upsert a batch with `upc` and any other fields. If it is invalid, raise without writing."""
    staging = stage_batch(warehouse, batch)
    _merge_staging(warehouse, staging, loaded_at, touch_updated)


def stage_batch(warehouse: Warehouse, batch: DataFrame) -> Table:
    """Validate a batch and overwrite the staging table, whose schema mirrors books."""
    if "upc" not in batch.columns:
        raise BatchRejectedError("the batch has no column upc")
    conformed = conform_to_schema(batch)
    invalid_rows = conformed.filter("bad_columns IS NOT NULL")
    violations = invalid_rows.selectExpr(
        "upc", "'bad ' || bad_columns AS problem"
    ).unionByName(
        find_key_violations(conformed.filter("bad_columns IS NULL")).select(
            "upc", "problem"
        )
    )
    if violation := violations.orderBy("problem", "upc").first():
        message_suffix = "" if violation.upc is None else f' at upc "{violation.upc}"'
        raise BatchRejectedError(violation.problem + message_suffix)
    staging = warehouse.table(STAGED_BOOKS)
    staging.replace(conformed.drop("bad_columns"), notes={"carried": batch.columns})
    return staging


def resume_load(
    warehouse: Warehouse, loaded_at: datetime, touch_updated: bool = False
) -> None:
    """Resume a load interrupted after staging. This is a no-op if there is no staging table."""
    staging = warehouse.table(STAGED_BOOKS)
    if staging.exists:
        _merge_staging(warehouse, staging, loaded_at, touch_updated)


def insert_new_books(
    warehouse: Warehouse, batch: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Append and return the products in a typed batch that aren't already in books."""
    books = warehouse.table(BOOKS)
    return books.append(merge.unmatched_rows(books.read(), batch, loaded_at))


def load_batches(
    warehouse: Warehouse, batches: DataFrame, rows: DataFrame
) -> DataFrame:
    """Upsert batches in load order, each one atomically, and return the rejected batches.

    The books table is written once, regardless of the number of batches. All validation results are
    stored in the `batch_verdicts` table.
    """
    validation_results = warehouse.table(BATCH_VALIDATION_RESULTS).upsert(
        batch_ops.validate_batches(batches, rows)
    )
    staging = warehouse.table(STAGED_ROWS)
    staged_rows = staging.replace(batch_ops.get_accepted_rows(validation_results, rows))
    _publish_and_drop(
        warehouse, staging, partial(batch_ops.apply_loads, load_rows=staged_rows)
    )
    return validation_results.filter("verdict != 'accepted'")


def load_sound_rows(
    warehouse: Warehouse, batches: DataFrame, rows: DataFrame
) -> DataFrame:
    """Upsert all valid rows and return the rejected rows.

    Rejected rows are stored unmodified in the `quarantined_rows` table with the rejection reason,
    so one invalid row doesn't fail its entire batch.
    """
    staging = warehouse.table(ROW_VALIDATION_RESULTS)
    validated = batch_ops.mark_superseded(
        staging.replace(batch_ops.validate_rows(batches, rows))
    )
    rejections = validated.filter("reason IS NOT NULL").select("row_id", "reason")
    quarantined = warehouse.table(QUARANTINED_ROWS).upsert(
        rows.join(rejections, "row_id")
    )
    valid_rows = validated.filter("reason IS NULL")
    _publish_and_drop(
        warehouse, staging, partial(batch_ops.apply_loads, load_rows=valid_rows)
    )
    return quarantined


def log_batches(warehouse: Warehouse, batches: DataFrame, rows: DataFrame) -> DataFrame:
    """Append valid batches to the `book_log` table and return the rejected batches.

    Batches already in the log are skipped, so the job is idempotent.
    """
    log = warehouse.table(BOOK_LOG)
    if not log.is_blank:
        batches = batches.join(
            log.read().select("batch_id").distinct(), "batch_id", "left_anti"
        )
    validation_results = warehouse.table(BATCH_VALIDATION_RESULTS).upsert(
        batch_ops.validate_batches(batches, rows)
    )
    audit_columns = [f"loaded_at AS {name}" for name in AUDIT_TYPES]
    accepted_rows = batch_ops.get_accepted_rows(validation_results, rows)
    log.append(accepted_rows.selectExpr("batch_id", *FIELDS, *audit_columns))
    return validation_results.filter("verdict != 'accepted'")


def store_history(
    warehouse: Warehouse, books: DataFrame, load_rows: DataFrame
) -> DataFrame:
    """Rebuild the `book_history` table from the initial books snapshot and all loaded rows."""
    return warehouse.table(BOOK_HISTORY).replace(
        load_history.build_version_history(books, load_rows)
    )


def _merge_staging(
    warehouse: Warehouse, staging: Table, loaded_at: datetime, touch_updated: bool
) -> None:
    batch = staging.read().select(*staging.notes.get("carried", FIELDS))
    merge_func = partial(
        merge.upsert, batch=batch, loaded_at=loaded_at, touch_updated=touch_updated
    )
    _publish_and_drop(warehouse, staging, merge_func)


def _publish_and_drop(
    warehouse: Warehouse, staging: Table, merge_func: Callable[[DataFrame], DataFrame]
) -> None:
    """Publish the merged books, then drop the staging table.

    The merge is idempotent, so it is safe to retry if the job stops between the two steps.
    """
    books = warehouse.table(BOOKS)
    books.replace(merge_func(books.read()))
    staging.drop()

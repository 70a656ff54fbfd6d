"""Validate scraped batches in bulk and upsert them as if they were loaded sequentially.

Load rows share the `LOAD_ROW_TYPES` schema: the batch ID and load time, which together define the
load order, a bitmask of the fields present in the batch, and the conformed fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfline.functions.sql import concat_matching_names
from shelfline.operators.constraints import conform_to_schema
from shelfline.operators.joins import lookup_join
from shelfline.schema import (
    AUDIT_TYPES,
    EXTRACTED_TYPES,
    FIELD_TYPES,
    FIELDS,
    VALUE_FIELDS,
)

LOAD_ROW_TYPES = {
    "batch_id": "bigint",
    "loaded_at": "timestamp_ntz",
    "carried_bits": "int",
    **FIELD_TYPES,
}
LOAD_ORDER = ("loaded_at", "batch_id")

# Change record for one book: its first load time and, per field, the load that set it, if any.
CHANGE_TYPES = {"upc": FIELD_TYPES["upc"], "first_loaded_at": "timestamp_ntz"} | {
    name: f"struct<loaded_at: timestamp_ntz, batch_id: bigint, value: {EXTRACTED_TYPES[name]}>"
    for name in VALUE_FIELDS
}

_FIELD_BITS = {name: 1 << position for position, name in enumerate(FIELDS)}
ALL_FIELD_BITS = sum(_FIELD_BITS.values())


def batch_has_field(name: str) -> str:
    """Return a SQL predicate that checks whether a load row's batch includes the field."""
    return f"(carried_bits & {_FIELD_BITS[name]} != 0)"


def validate_batches(batches: DataFrame, rows: DataFrame) -> DataFrame:
    """Check whether each batch can be loaded in full.

    `verdict` is the first match among `empty`, `bad_columns`, `bad_value`, `null_key` and
    `repeated_key`, otherwise `accepted`. `bad_fields` lists the batch's fields with invalid values.
    Rows are aggregated by key first, so even a very large batch is distributed across all tasks.
    """
    conformed = conform_to_schema(rows.select("batch_id", *FIELDS), keep=["batch_id"])
    key_stats = conformed.groupBy("batch_id", "upc").agg(
        expr("count(*) AS n_rows"),
        expr(f"bit_or({_build_field_bitmask('bad_columns')}) AS bad_bits"),
    )
    batch_stats = key_stats.groupBy("batch_id").agg(
        expr("sum(n_rows) AS n_rows"),
        expr("bit_or(bad_bits) AS bad_bits"),
        expr("bool_or(upc IS NULL) AS has_null_key"),
        expr("bool_or(n_rows > 1) AS has_repeated_key"),
    )
    is_invalid = {
        name: f"bad_bits & carried_bits & {_FIELD_BITS[name]} != 0" for name in FIELDS
    }
    invalid_fields = concat_matching_names(is_invalid)
    return (
        _with_field_bitmask(batches)
        .join(batch_stats, "batch_id", "left")
        .selectExpr(
            "batch_id",
            "loaded_at",
            "carried_bits",
            "coalesce(n_rows, 0) AS n_rows",
            """CASE WHEN n_rows IS NULL THEN 'empty'
                    WHEN has_bad_columns THEN 'bad_columns'
                    WHEN bad_bits & carried_bits != 0 THEN 'bad_value'
                    WHEN has_null_key THEN 'null_key'
                    WHEN has_repeated_key THEN 'repeated_key'
                    ELSE 'accepted' END AS verdict""",
            f"{invalid_fields} AS bad_fields",
        )
    )


def get_accepted_rows(validated_batches: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the load rows of accepted batches. Fields absent from a batch are null."""
    accepted = validated_batches.filter("verdict = 'accepted'").select(
        *LOAD_ORDER, "carried_bits"
    )
    raw = lookup_join(rows.select("batch_id", *FIELDS), accepted, ["batch_id"])
    return _to_load_rows(conform_to_schema(raw, keep=accepted.columns))


def validate_rows(batches: DataFrame, rows: DataFrame) -> DataFrame:
    """Return every row as a load row with its `row_id` and rejection `reason`, if any.

    The possible reasons are `unknown_batch`, `bad_columns`, `bad_value` and `null_key`.
    """
    batch_metadata = _with_field_bitmask(batches)
    raw = lookup_join(
        rows.select("row_id", "batch_id", *FIELDS), batch_metadata, ["batch_id"], "left"
    )
    reason = f"""CASE WHEN loaded_at IS NULL THEN 'unknown_batch'
                      WHEN has_bad_columns THEN 'bad_columns'
                      WHEN {_build_field_bitmask("bad_columns")} & carried_bits != 0 THEN 'bad_value'
                      WHEN upc IS NULL THEN 'null_key' END AS reason"""
    return _to_load_rows(
        conform_to_schema(raw, keep=["row_id", *batch_metadata.columns]),
        "row_id",
        reason,
    )


def mark_superseded(validated_rows: DataFrame) -> DataFrame:
    """Set the reason to `superseded` on all valid rows except the last per batch and UPC."""
    key = ["batch_id", "upc"]
    duplicate_keys = (
        validated_rows.filter("reason IS NULL")
        .groupBy(*key)
        .agg(expr("max(row_id) AS last_row_id"), expr("count(*) AS n_rows"))
        .filter("n_rows > 1")
        .drop("n_rows")
    )
    reason = expr("coalesce(reason, if(row_id < last_row_id, 'superseded', NULL))")
    return (
        lookup_join(validated_rows, duplicate_keys, key, "left")
        .withColumn("reason", reason)
        .drop("last_row_id")
    )


def to_change_records(load_rows: DataFrame, *keep: str) -> DataFrame:
    """Convert load rows to changes, versioning each field by load order. Absent fields are null."""
    versioned_fields = [
        f"if({batch_has_field(name)}, struct({', '.join(LOAD_ORDER)}, {name} AS value), NULL) AS {name}"
        for name in VALUE_FIELDS
    ]
    return load_rows.selectExpr(
        "upc", *keep, "loaded_at AS first_loaded_at", *versioned_fields
    )


def compute_net_changes(changes: DataFrame, *group_cols: str) -> DataFrame:
    """Return one change per UPC, with each field's latest value and the earliest load time.

    Only min and max are used, so arrival order and duplicate rows don't affect the result, partial
    results can be merged, and a hot UPC is partially aggregated before the shuffle.
    """
    latest_values = [expr(f"max({name}) AS {name}") for name in VALUE_FIELDS]
    first_loaded_at = expr("min(first_loaded_at) AS first_loaded_at")
    return changes.groupBy("upc", *group_cols).agg(first_loaded_at, *latest_values)


def apply_changes(
    books: DataFrame, changes: DataFrame, is_new: str = "old.upc IS NULL"
) -> DataFrame:
    """Upsert net changes into `books`. Rows matching `is_new` get their first load's audit times."""
    return (
        books.alias("old")
        .join(changes.alias("new"), "upc", "full_outer")
        .selectExpr(
            "upc",
            *(
                f"if(new.{c} IS NULL, old.{c}, new.{c}.value) AS {c}"
                for c in VALUE_FIELDS
            ),
            *(f"if({is_new}, first_loaded_at, old.{c}) AS {c}" for c in AUDIT_TYPES),
            *(f"old.{c}" for c in books.columns if c not in (*FIELDS, *AUDIT_TYPES)),
        )
    )


def apply_loads(books: DataFrame, load_rows: DataFrame) -> DataFrame:
    """Upsert any number of batches into `books` in load order, using a single join."""
    return apply_changes(books, compute_net_changes(to_change_records(load_rows)))


def _with_field_bitmask(batches: DataFrame) -> DataFrame:
    """Encode each batch's field list as a bitmask. Unknown or duplicate names add no bits."""
    bitmask = " + ".join(
        f"if(array_contains(carried, '{name}'), {_FIELD_BITS[name]}, 0)"
        for name in FIELDS
    )
    return batches.selectExpr(
        *LOAD_ORDER, "carried", f"{bitmask} AS carried_bits"
    ).selectExpr(
        "* EXCEPT (carried)",
        f"NOT {batch_has_field('upc')} OR bit_count(carried_bits) != size(carried) AS has_bad_columns",
    )


def _build_field_bitmask(names_col: str) -> str:
    bitmask = " + ".join(
        f"if(find_in_set('{name}', {names_col}) > 0, {_FIELD_BITS[name]}, 0)"
        for name in FIELDS
    )
    return f"if({names_col} IS NULL, 0, {bitmask})"


def _to_load_rows(conformed: DataFrame, *extra_exprs: str) -> DataFrame:
    field_exprs = [
        f"if({batch_has_field(name)}, {name}, NULL) AS {name}" for name in VALUE_FIELDS
    ]
    return conformed.selectExpr(
        "batch_id", "loaded_at", "carried_bits", "upc", *field_exprs, *extra_exprs
    )

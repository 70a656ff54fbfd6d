"""Conform rows to a table's schema and report type, length and key constraint violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from shelfline.functions import sql
from shelfline.schema import RECORD, TableSpec


def conform_to_schema(
    df: DataFrame, target: TableSpec = RECORD, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast and reorder columns to match the target schema, resolving them by name.

    Invalid values become null and their columns are listed in `bad_columns`, which is null for a
    valid row. Null inputs are always valid. Columns in `keep` pass through unchanged; any other
    column missing from the target raises a ValueError.
    """
    source_types = {
        name: data_type for name, data_type in df.dtypes if name not in keep
    }
    unknown_cols = [name for name in source_types if name not in target.columns]
    if unknown_cols:
        raise ValueError(f"{target.name} has no column {', '.join(unknown_cols)}")
    names = [name for name in target.columns if name in source_types]
    converted = df.selectExpr(
        "*",
        *(
            f"{_safe_cast_sql(name, source_types[name], target)} AS _fit_{name}"
            for name in names
        ),
    )
    is_invalid = {name: f"{name} IS NOT NULL AND _fit_{name} IS NULL" for name in names}
    return converted.selectExpr(
        *keep,
        *(f"_fit_{name} AS {name}" for name in names),
        f"{sql.concat_matching_names(is_invalid)} AS bad_columns",
    )


def find_key_violations(
    df: DataFrame,
    key: str = "upc",
    group_cols: Sequence[str] = (),
    row_id: str | None = None,
) -> DataFrame:
    """Find null and duplicate keys within each group defined by `group_cols`.

    If `row_id` is set, the smallest ID among the offending rows is returned as `first_row_id`.
    """
    row_id_aggs = [F.min(row_id).alias("first_row_id")] if row_id else []
    key_counts = df.groupBy(*group_cols, key).agg(
        expr("count(*) AS n_rows"), *row_id_aggs
    )
    return key_counts.filter(f"{key} IS NULL OR n_rows > 1").selectExpr(
        *group_cols,
        key,
        f"if({key} IS NULL, 'null_key', 'repeated_key') AS problem",
        f"* EXCEPT ({', '.join([*group_cols, key])})",
    )


def find_length_violations(
    df: DataFrame, id_cols: Sequence[str], target: TableSpec = RECORD
) -> DataFrame:
    """Return one row per string exceeding its column's length limit, ignoring trailing spaces."""
    limits = {
        name: limit
        for name in target.columns
        if name in df.columns and (limit := target.max_length(name))
    }
    stack_args = ", ".join(
        f"'{name}', length(rtrim({name})), {limit}" for name, limit in limits.items()
    )
    lengths = (
        f"stack({len(limits)}, {stack_args}) AS (column_name, text_length, max_length)"
    )
    return df.selectExpr(*id_cols, lengths).filter("text_length > max_length")


def _safe_cast_sql(name: str, source_type: str, target: TableSpec) -> str:
    """Build SQL that casts the column to its target type, yielding null for invalid values."""
    target_type = target.data_type(name)
    limit = target.max_length(name)
    if limit:
        return sql.try_cast_varchar(f"string({name})", limit)
    patterns = {"float": sql.DECIMAL_PATTERN, "int": sql.INTEGER_PATTERN}
    needs_parsing = source_type == "string" and target_type in patterns
    value = sql.extract_number(name, patterns[target_type]) if needs_parsing else name
    return (
        sql.try_cast_float(value)
        if target_type == "float"
        else f"try_cast({value} AS {target_type})"
    )

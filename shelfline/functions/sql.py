"""Spark SQL snippets for expressions that are repeated over many columns.

The helpers take column names or SQL expressions and return SQL expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

# Accepted formats for integers and monetary amounts.
INTEGER_PATTERN = r"-?[0-9]++"
DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"


def text_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def timestamp_literal(timestamp: datetime) -> str:
    """Format `timestamp` as a SQL timestamp literal without a time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"


def parquet_source(pattern: str) -> str:
    """Return a table reference for the Parquet files at a path or glob pattern."""
    return f"parquet.`{pattern.replace('`', '``')}`"


def hash_bucket(column: str, n_buckets: int) -> str:
    """Hash a value into one of `n_buckets` roughly equal-sized buckets."""
    return f"pmod(xxhash64({column}), {n_buckets:d})"


def is_finite(number: str) -> str:
    """Return true for finite numbers, false for NaN and infinity, and null for null."""
    return f"({number} > double('-inf') AND {number} < double('inf'))"


def try_cast_varchar(text: str, max_length: int) -> str:
    """Truncate to `max_length`, or return null if that would drop more than trailing spaces."""
    return (
        f"if(length(rtrim({text})) <= {max_length}, left({text}, {max_length}), NULL)"
    )


def try_cast_float(number: str) -> str:
    """Cast to the nearest 32-bit float, or return null if the result is not finite."""
    not_nan = f"nanvl(try_cast({number} AS float), NULL)"
    return f"nullif(nullif({not_nan}, float('inf')), float('-inf'))"


def extract_number(text: str, pattern: str) -> str:
    """Return the trimmed text if it matches the numeric `pattern`, otherwise an empty string."""
    anchored_pattern = text_literal(rf"\A\s*+({pattern})\s*+\z")
    return f"regexp_extract({text}, {anchored_pattern}, 1)"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Return the comma-separated names whose condition is true, or null if there are none."""
    names = [
        f"if({condition}, {text_literal(name)}, NULL)"
        for name, condition in conditions.items()
    ]
    return f"nullif(concat_ws(',', {', '.join(names) or 'NULL'}), '')"


def week_start(timestamp: str) -> str:
    """Return the Monday on or before the timestamp's date."""
    return f"trunc(to_date({timestamp}), 'week')"


def seconds_between(start: str, end: str) -> str:
    """Return fractional seconds from `start` to `end`, independent of the session time zone."""
    return f"double(CAST({end} - {start} AS decimal(20, 6)))"

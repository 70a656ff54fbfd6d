"""Helpers to build small tables and to compare results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shelfline.schema import TableSpec

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

Rows = Sequence[Mapping[str, Any]]


def timestamp_at(days: float = 0, **kwargs: float) -> datetime:
    """Return the timestamp at the given offset from midnight on Monday, 4 April 2022."""
    return datetime(2022, 4, 4) + timedelta(days=days, **kwargs)


def make_arrow_table(spec: TableSpec, rows: Rows) -> pa.Table:
    """Build an Arrow table with the spec's schema. Columns missing from a row are null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[spec.data_type(name)]) for name in spec.columns]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, spec: TableSpec, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema such as "upc string, stock int"."""
    columns = dict(column.split() for column in schema.split(", "))
    return make_df(
        spark, TableSpec("rows", columns), [dict(zip(columns, row)) for row in rows]
    )


def add_file(archive_dir: Path, spec: TableSpec, rows: Rows) -> None:
    """Append the rows to an archive table as a new Parquet file."""
    table_dir = archive_dir / f"{spec.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Spark ignores underscore-prefixed files, so a running stream never reads a partial write.
    pq.write_table(make_arrow_table(spec, rows), table_dir / "_draft")
    (table_dir / "_draft").rename(table_dir / f"{uuid4().hex}.parquet")


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits all rows."""

    def yield_then_fail(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the task is lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def collect_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    columns = (result.toArrow() if isinstance(result, DataFrame) else result).columns
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def assert_rows_equal(
    result: DataFrame | pa.Table, expected_rows: Iterable[Sequence[Any]]
) -> None:
    """Assert that the rows match in any order, comparing floats with a relative tolerance."""
    actual = collect_sorted_tuples(result)
    expected = sorted(map(tuple, expected_rows), key=_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(expected), (
        actual[len(expected) :][:5],
        expected[len(actual) :][:5],
    )


def assert_dataframes_equal(result: DataFrame, reference: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = result.toArrow()
    expected = reference.toArrow() if isinstance(reference, DataFrame) else reference
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual, collect_sorted_tuples(expected))


def run_duckdb(statement: str, archive_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in an archive directory."""
    with duckdb.connect() as connection:
        for path in Path(archive_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def _values_match(got: Any, want: Any) -> bool:
    if isinstance(got, float) and isinstance(want, int | float):
        return math.isclose(got, want, rel_tol=1e-9) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want


def _sort_key(row: Sequence[Any]) -> tuple:
    def value_key(value: Any) -> tuple:
        if value is None:
            return 0, 0
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return 1, value

    return tuple(map(value_key, row))

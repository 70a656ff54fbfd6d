"""Run SQL against warehouse tables and store the catalog report as a table."""

from __future__ import annotations

from collections.abc import Mapping
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import Any

from pyspark.sql import DataFrame

from shelfline.functions.sql import parquet_source
from shelfline.schema import BOOKS, LOW_STOCK, RESULTS, TableSpec
from shelfline.sources.archive import Archive
from shelfline.sources.warehouse import Warehouse

REPORT_FILE = files(__package__) / "catalog_report.sql"


def register_archive_table(
    warehouse: Warehouse, archive: Archive, spec: TableSpec
) -> None:
    """Register an archive table as a read-only SQL view without copying its data."""
    if warehouse.table(spec).exists:
        raise ValueError(f"the warehouse has a table {spec.name} of its own")
    query = (
        f"SELECT {', '.join(spec.columns)} FROM {parquet_source(archive.path(spec))}"
    )
    warehouse.namespace.bind_view(spec, query)


def run_sql(
    warehouse: Warehouse, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a single Spark SQL statement, binding `:name` markers to `parameters`.

    Reference tables by their qualified names, such as `analytics.books`, or use
    `IDENTIFIER(:books)` for a statement that works in any namespace. Warehouse tables are read-only
    from SQL, because only the load jobs enforce their key constraints.
    """
    default_parameters = {"books": warehouse.namespace.qualified(BOOKS.name)}
    return warehouse.spark.sql(
        statement, args={**default_parameters, **(parameters or {})}
    )


def run_sql_file(
    warehouse: Warehouse, file: Traversable, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a single SQL statement from a file or package resource."""
    return run_sql(warehouse, file.read_text(encoding="utf-8"), parameters)


def run_catalog_report(warehouse: Warehouse, threshold: int = LOW_STOCK) -> DataFrame:
    """Run the price and low-stock report against the books table."""
    return run_sql_file(warehouse, REPORT_FILE, {"low_stock": threshold})


def store_report(warehouse: Warehouse, overwrite: bool = False) -> DataFrame:
    """Write the report to the `results` table if it doesn't exist, and return the stored rows.

    An existing table is left unchanged unless `overwrite` is set, which replaces it entirely.
    """
    results = warehouse.table(RESULTS)
    if overwrite or not results.exists:
        return results.replace(run_catalog_report(warehouse))
    results.register()
    return results.read()


def describe_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Return one row per column of a table, with its catalog definition and non-null count."""
    spec = warehouse.namespace.declared(table)
    counts = warehouse.spark.table(warehouse.namespace.qualified(table)).selectExpr(
        *(f"count({name}) AS {name}" for name in spec.columns)
    )
    rows = [
        f"'{name}', {pos}, '{spec.data_type(name)}', int({spec.max_length(name) or 'NULL'}), "
        f"{name in spec.key}, {name}"
        for pos, name in enumerate(spec.columns)
    ]
    output_columns = "column_name, pos, data_type, max_length, is_key, n_filled"
    return counts.selectExpr(
        f"stack({len(rows)}, {', '.join(rows)}) AS ({output_columns})"
    )

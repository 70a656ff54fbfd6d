"""Tests for warehouse tables: catalog registration, atomic writes and file cleanup."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, ParseException, SparkRuntimeException

from shelfline import cli
from shelfline.plans import loads, reporting
from shelfline.schema import BATCH_ROWS, BATCHES, BOOKS, STAGED_BOOKS, TableSpec
from shelfline.sources.catalog import NamespaceConflictError
from shelfline.sources.scratch import Scratch, materialize
from shelfline.sources.warehouse import (
    ConcurrentWriteError,
    Warehouse,
    temporary_warehouse,
)
from tests.shop import make_batch, make_book, make_scraped_row
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_df,
    fail_first_task_attempt,
    table,
)

STOCK = TableSpec("stock", {"upc": "varchar(25)", "stock": "int"}, key=("upc",))


@pytest.fixture
def stock(spark):
    return lambda **copies: table(spark, "upc string, stock bigint", copies.items())


@pytest.fixture
def stocked(spark, warehouse) -> Warehouse:
    """Return a warehouse containing one book, `a`, with 7 copies in stock."""
    warehouse.table(BOOKS).replace(make_df(spark, BOOKS, [make_book("a")]))
    return warehouse


def assert_stock(warehouse: Warehouse, spec: TableSpec, **copies: int | None) -> None:
    """Assert the stock per UPC, both by reopening the table and by reading it from the catalog."""
    reopened_table = warehouse.table(spec)
    for df in (reopened_table.read(), warehouse.spark.table(reopened_table.name)):
        assert_rows_equal(df.select("upc", "stock"), copies.items())


@pytest.mark.parametrize(
    ("spec", "n_superseded"),
    [
        (STOCK, 7),
        (replace(STOCK, partitioning="ascii(upc)"), 7),
        (STOCK.incremental(), 5),
        (STOCK.incremental("ascii(upc)"), 5),
    ],
)
def test_all_write_modes_are_visible_through_the_catalog(
    warehouse, stock, spec, n_superseded
):
    stock_table = warehouse.table(spec).create()
    assert_stock(warehouse, STOCK)
    stock_table.append(stock(a=1))
    stock_table.append(stock(b=2))
    assert_stock(warehouse, STOCK, a=1, b=2)
    stock_table.upsert(stock(b=3, c=4))
    stock_table.upsert(stock(b=None))
    assert_stock(warehouse, STOCK, a=1, b=None, c=4)
    stock_table.compact()
    assert stock_table.pending_upserts == 0
    assert_stock(warehouse, STOCK, a=1, b=None, c=4)
    stock_table.replace(stock_table.read().filter("stock > 1"))
    assert_stock(warehouse, STOCK, c=4)
    assert len(stock_table.superseded()) == n_superseded


def test_appends_are_compacted_only_on_request(warehouse, stock):
    stock_table = warehouse.table(STOCK)
    copies = {f"c{n}": n for n in range(8)}
    for upc, n in copies.items():
        assert_rows_equal(stock_table.append(stock(**{upc: n})), [(upc, n)])
    assert_stock(warehouse, STOCK, **copies)
    assert len({Path(file).parent for file in stock_table.read().inputFiles()}) == 8
    cli.main(["compact", "--warehouse", warehouse.location])
    assert_stock(warehouse, STOCK, **copies)
    assert (
        len({Path(file).parent for file in warehouse.table(STOCK).read().inputFiles()})
        == 1
    )


def test_writes_are_atomic_and_reads_are_snapshot_isolated(warehouse, stock):
    stock_table = warehouse.table(STOCK)
    snapshot_df = stock_table.replace(stock(a=1))
    with pytest.raises(SparkRuntimeException):
        stock_table.replace(
            snapshot_df.selectExpr("upc", "int(raise_error(upc)) AS stock")
        )
    assert_stock(warehouse, STOCK, a=1)
    stock_table.replace(stock(b=2))
    assert_rows_equal(snapshot_df, [("a", 1)])


def test_second_concurrent_writer_fails(warehouse, stock):
    first_writer = warehouse.table(STOCK)
    second_writer = warehouse.table(STOCK)
    first_writer.replace(stock(a=1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace(stock(b=2))
    assert_stock(warehouse, STOCK, a=1)


def test_drop_deletes_only_files_written_by_the_same_instance(warehouse, stock):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    existing_files = get_input_paths(warehouse.table(STOCK).append(stock(a=1)))
    stock_table = warehouse.table(STOCK)
    new_files = get_input_paths(stock_table.append(stock(b=2)))
    stock_table.drop()
    assert not warehouse.table(STOCK).exists
    assert not warehouse.spark.catalog.tableExists(stock_table.name)
    assert all(map(Path.exists, existing_files)) and not any(
        map(Path.exists, new_files)
    )


def test_tables_can_be_reregistered_after_namespace_is_dropped(spark, tmp_path, stock):
    location = str(tmp_path / "a shop's tables")
    with temporary_warehouse(spark, location) as original:
        original.table(STOCK).replace(stock(a=1), notes={"seen": 3})
    assert not spark.catalog.databaseExists(original.namespace.name)
    with temporary_warehouse(spark, location) as reopened:
        reopened.register_tables()
        assert reopened.table(STOCK).notes == {"seen": 3}
        assert_stock(reopened, STOCK, a=1)


def test_namespace_cannot_be_reused_for_another_location(spark, stocked, tmp_path):
    with pytest.raises(NamespaceConflictError):
        Warehouse(spark, str(tmp_path / "other"), stocked.namespace.name)
    with temporary_warehouse(spark) as other_warehouse:
        loads.initialize_books_table(other_warehouse)
    assert_stock(stocked, BOOKS, a=7)


def test_audit_timestamps_default_to_insert_time(spark, warehouse, stock):
    start_time = spark.sql("SELECT localtimestamp()").first()[0]
    row = loads.initialize_books_table(warehouse).append(stock(a=1)).first()
    assert row.created == row.updated >= start_time and row.price is None
    assert loads.initialize_books_table(warehouse).read().first() == row


def test_scratch_results_use_session_checkpoint_dir(spark, configure, tmp_path, stock):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    materialized_df = materialize(stock(a=1))
    with Scratch(spark) as scratch:
        scratch.materialize(stock(b=2))
        assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1
    assert_rows_equal(materialized_df, [("a", 1)])


@pytest.mark.parametrize(
    ("rows", "problem"),
    [
        ([("b", 1), ("b", 1)], "repeated_key"),
        ([("b", 1), (None, 1)], "null_key"),
        ([("b", 1), ("x" * 26, 1)], "bad upc"),
        ([("a", 1), ("b", 2**31)], "bad stock"),
    ],
)
def test_invalid_batch_is_rejected_entirely(spark, stocked, rows, problem):
    with pytest.raises(loads.BatchRejectedError, match=problem):
        loads.load_batch(
            stocked, table(spark, "upc string, stock bigint", rows), timestamp_at()
        )
    assert_stock(stocked, BOOKS, a=7)


def test_load_recovers_from_task_failures(stocked, stock):
    loads.load_batch(stocked, fail_first_task_attempt(stock(a=1, b=2)), timestamp_at())
    assert_stock(stocked, BOOKS, a=1, b=2)


def test_load_ignores_stale_staged_rows(stocked, stock):
    loads.stage_batch(stocked, stock(abandoned=1))
    loads.load_batch(stocked, stock(), timestamp_at())
    assert_stock(stocked, BOOKS, a=7)
    assert not stocked.table(STAGED_BOOKS).exists


def test_resume_load_is_idempotent_and_updates_only_staged_columns(stocked, stock):
    loads.stage_batch(stocked, stock(a=None, b=1))
    for day in (0, 1):
        loads.resume_load(stocked, timestamp_at(day))
        books_df = (
            stocked.table(BOOKS).read().select("upc", "price", "stock", "created")
        )
        assert_rows_equal(
            books_df,
            [("a", 12.5, None, timestamp_at(-30)), ("b", None, 1, timestamp_at())],
        )
        assert not stocked.table(STAGED_BOOKS).exists


def test_loads_of_any_size_alter_the_table_without_recreating_it(
    spark, warehouse, stock, monkeypatch
):
    large_df = spark.range(5000).selectExpr(
        "left(md5(string(id)), 25) AS upc", "7 AS stock"
    )
    books_table = warehouse.table(BOOKS)
    books_table.replace(large_df)
    statements, original_sql = [], spark.sql
    monkeypatch.setattr(
        spark, "sql", lambda sql: statements.append(sql) or original_sql(sql)
    )
    for batch_df in (stock(a=1), large_df):
        loads.load_batch(warehouse, batch_df, timestamp_at())
        assert spark.catalog.getTable(books_table.name).tableType == "EXTERNAL"
        assert (
            spark.table(books_table.name).schema["created"].metadata["CURRENT_DEFAULT"]
        )
        assert spark.table(books_table.name).count() == 5001
    assert [sql.split()[0] for sql in statements if books_table.name in sql] == [
        "ALTER",
        "ALTER",
    ]


@pytest.mark.parametrize("verb", ["INTO", "OVERWRITE"])
@pytest.mark.parametrize("spec", [STOCK, STOCK.incremental()])
def test_sql_insert_cannot_bypass_key_constraint(warehouse, stock, spec, verb):
    warehouse.table(spec).replace(stock(a=1))
    with pytest.raises(AnalysisException):
        reporting.run_sql(
            warehouse, f"INSERT {verb} analytics.stock VALUES ('a', 2), ('a', 3)"
        )
    assert_stock(warehouse, STOCK, a=1)


def test_rejected_batches_are_reported_and_staging_is_dropped(spark, stocked):
    batches_df = make_df(spark, BATCHES, [make_batch(1), make_batch(2)])
    rows = [
        make_scraped_row(1, 1, "a", stock=1),
        make_scraped_row(2, 2, "b"),
        make_scraped_row(3, 2, "c", tax="?"),
    ]
    rejected_df = loads.load_batches(
        stocked, batches_df, make_df(spark, BATCH_ROWS, rows)
    )
    assert_rows_equal(
        rejected_df.select("batch_id", "verdict", "bad_fields"),
        [(2, "bad_value", "tax")],
    )
    assert_stock(stocked, BOOKS, a=1)
    assert not stocked.table(loads.STAGED_ROWS).exists


def test_every_row_is_loaded_or_quarantined_with_raw_values(spark, stocked):
    batches_df = make_df(
        spark, BATCHES, [make_batch(1), make_batch(2, carried=["stock"])]
    )
    row_by_reason = {
        "superseded": make_scraped_row(1, 1, "a", stock=1),
        None: make_scraped_row(2, 1, "a", stock=2),
        "bad_value": make_scraped_row(3, 1, "a", tax="12,50"),
        "null_key": make_scraped_row(4, 1, None),
        "bad_columns": make_scraped_row(5, 2, "b"),
        "unknown_batch": make_scraped_row(6, 3, "c"),
    }
    loads.load_sound_rows(
        stocked, batches_df, make_df(spark, BATCH_ROWS, list(row_by_reason.values()))
    )
    assert_stock(stocked, BOOKS, a=2)
    expected = [
        (*(row[name] for name in BATCH_ROWS.columns), reason)
        for reason, row in row_by_reason.items()
        if reason
    ]
    assert_rows_equal(stocked.table(loads.QUARANTINED_ROWS).read(), expected)


def test_log_preserves_history_and_appends_each_batch_once(spark, warehouse):
    batches_df = make_df(spark, BATCHES, [make_batch(1), make_batch(2, day=1)])
    batch_rows_df = make_df(
        spark, BATCH_ROWS, [make_scraped_row(1, 1, "a"), make_scraped_row(2, 2, "a")]
    )
    loads.log_batches(warehouse, batches_df.filter("batch_id = 1"), batch_rows_df)
    loads.log_batches(warehouse, batches_df, batch_rows_df)
    log_df = warehouse.table(loads.BOOK_LOG).read().select("batch_id", "upc", "created")
    assert_rows_equal(log_df, [(1, "a", timestamp_at()), (2, "a", timestamp_at(1))])


def test_catalog_report_handles_empty_table_and_no_low_stock(spark, warehouse):
    books_table = loads.initialize_books_table(warehouse)
    assert_rows_equal(reporting.run_catalog_report(warehouse), [])
    rows = [
        make_book("a", price=12.34, stock=3),
        make_book("b", rate=None, price=None, stock=None),
    ]
    books_table.replace(make_df(spark, BOOKS, rows))
    expected = [(3, 12.34000015258789, 0, None), (None, None, 0, None)]
    assert_rows_equal(reporting.run_catalog_report(warehouse), expected)
    assert reporting.run_catalog_report(warehouse, threshold=3).first()[2:] == (
        1,
        timestamp_at(-30),
    )


def test_sql_binds_parameters_and_rejects_multiple_statements(stocked, tmp_path):
    sql_file = tmp_path / "question.sql"
    sql_file.write_text("SELECT upc FROM analytics.books WHERE stock = :copies;")
    assert_rows_equal(
        reporting.run_sql_file(stocked, sql_file, {"copies": 7}), [("a",)]
    )
    with pytest.raises(ParseException):
        reporting.run_sql(stocked, "SELECT 1; SELECT 2")

"""Incrementally update the report and low-stock alerts as scraped rows arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from shelfline.analytics.readings import (
    READING_ORDER,
    READING_POSITION,
    filter_valid_readings,
)
from shelfline.functions.sql import try_cast_float
from shelfline.operators.joins import attach_summary, lookup_join
from shelfline.operators.timeline import Timeline, previous
from shelfline.schema import BATCH_ROWS, LOW_STOCK, RESULTS, TableSpec
from shelfline.sources.scratch import Scratch
from shelfline.streaming.runner import MicroBatch, Streams

_READING_TYPES = {
    "row_id": "bigint",
    "upc": "string",
    "scraped_at": "timestamp_ntz",
    "stock": "bigint",
}

SCRAPED_PRODUCTS = TableSpec(
    "scraped_products",
    {
        "upc": "string",
        "rate": "int",
        "price": "float",
        "stock": "int",
        "created": "timestamp_ntz",
    },
    key=("upc",),
)
LOW_STOCK_ALERTS = TableSpec(
    "low_stock_alerts",
    _READING_TYPES | {"previous_stock": "bigint", "is_withdrawn": "boolean"},
    key=("row_id",),
).incremental()
_REPORT_PARTIAL_AGGREGATES = TableSpec(
    "report_parts",
    {
        "key_part": "bigint",
        "rate": "int",
        "price_sum": "double",
        "n_priced": "bigint",
        "n_low": "bigint",
        "last_low": "timestamp_ntz",
    },
)
_LAST_READINGS = TableSpec("last_stock_readings", _READING_TYPES, key=("upc",))
_STOCK_READINGS = TableSpec(
    "stock_readings", _READING_TYPES | {"micro_batch": "bigint"}
)


def keep_report_current(runner: Streams, threshold: int = LOW_STOCK) -> StreamingQuery:
    """Refresh the `results` table from each product's latest valid rating, price and stock.

    The query keeps one state row per product and upserts only changed rows into
    `scraped_products`. When a product changes rating or is restocked, its old contribution to the
    average or maximum must be retracted. Partial aggregates are therefore stored per table
    partition and rating, and recomputed for the partitions that each micro-batch affects.
    """
    source_df = runner.source(BATCH_ROWS).filter("upc IS NOT NULL")
    typed_df = source_df.selectExpr(
        "upc",
        *READING_ORDER,
        "try_cast(rate AS int) AS rate",
        f"{try_cast_float('price')} AS price",
        "try_cast(stock AS int) AS stock",
    )
    latest_value_exprs = [
        expr(
            f"max_by({name}, {READING_POSITION}) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        )
        for name in ("rate", "price", "stock")
    ]
    products_df = typed_df.groupBy("upc").agg(
        *latest_value_exprs, expr("min(scraped_at) AS created")
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table = batch.warehouse.table(SCRAPED_PRODUCTS.incremental(runner.by_product))
        affected_df = table.read_parts(batch.upsert(table, batch_df))
        recomputed_df = affected_df.groupBy(
            expr(f"{table.spec.partitioning} AS key_part"), "rate"
        ).agg(
            expr("sum(price) AS price_sum"),
            expr("count(price) AS n_priced"),
            expr(f"count_if(stock <= {threshold:d}) AS n_low"),
            expr(f"max(created) FILTER (WHERE stock <= {threshold:d}) AS last_low"),
        )
        recomputed_df = batch.scratch.materialize(recomputed_df)
        unchanged_df = (
            batch.warehouse.table(_REPORT_PARTIAL_AGGREGATES)
            .read()
            .join(recomputed_df, "key_part", "left_anti")
        )
        partial_aggs_df = batch.replace(
            _REPORT_PARTIAL_AGGREGATES, unchanged_df.unionByName(recomputed_df)
        )
        avg_prices_df = partial_aggs_df.groupBy("rate").agg(
            expr("try_divide(sum(price_sum), sum(n_priced))")
        )
        low_stock_df = partial_aggs_df.selectExpr(
            "sum(n_low) AS qnt_books", "max(last_low) AS stock_date"
        )
        batch.replace(
            RESULTS,
            attach_summary(avg_prices_df.toDF("rate", "avg_price"), low_stock_df),
        )

    return runner.start("keep_report_current", products_df, write_batch)


def raise_low_stock_alerts(
    runner: Streams, threshold: int = LOW_STOCK
) -> StreamingQuery:
    """Maintain `low_stock_alerts`, with one row per reading at which a product's stock became low.

    Late readings are merged into the product's history in event-time order. A late reading can
    raise an alert, and can update the next reading's alert or mark it `is_withdrawn`. The full
    log is read only for products with late readings; the rest need only their latest stored one.
    """

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        new_df, read_history = batch.log(
            replace(_STOCK_READINGS, partitioning=runner.by_product), batch_df
        )
        latest_table = batch.warehouse.table(
            _LAST_READINGS.incremental(runner.by_product)
        )
        recent_df = history_df = new_df
        if not latest_table.is_blank:
            stored_df = batch.recall_keys(latest_table, new_df)
            recent_df = history_df = new_df.unionByName(
                stored_df.selectExpr("*", "false AS is_new")
            )
            late_keys_df = batch.scratch.materialize(
                _find_products_with_late_readings(recent_df)
            )
            if not late_keys_df.isEmpty():
                logged_df = lookup_join(
                    read_history(late_keys_df), late_keys_df, ["upc"], "left_semi"
                )
                history_df = batch.scratch.materialize(
                    recent_df.unionByName(logged_df).distinct()
                )
        changed_alerts_df = _find_changed_alerts(history_df, threshold, batch.scratch)
        batch.upsert(batch.warehouse.table(LOW_STOCK_ALERTS), changed_alerts_df)
        latest_expr = expr(f"max(struct({', '.join(READING_ORDER)}, stock)) AS last")
        batch.upsert(
            latest_table,
            recent_df.groupBy("upc").agg(latest_expr).select("upc", "last.*"),
        )

    readings_df = filter_valid_readings(runner.source(BATCH_ROWS), "stock")
    return runner.start("raise_low_stock_alerts", readings_df, write_batch)


def _find_products_with_late_readings(recent_df: DataFrame) -> DataFrame:
    """Return the UPCs of products with a new reading that precedes their latest stored one."""
    earliest_new = f"min({READING_POSITION}) FILTER (WHERE is_new)"
    latest_stored = f"max({READING_POSITION}) FILTER (WHERE NOT is_new)"
    products_df = recent_df.groupBy("upc").agg(
        expr(f"{earliest_new} < {latest_stored} AS is_late")
    )
    return products_df.filter("is_late").select("upc")


def _find_changed_alerts(
    history_df: DataFrame, threshold: int, scratch: Scratch
) -> DataFrame:
    """Return the alerts that the new readings raise, update or withdraw."""
    lagged_df = Timeline(history_df, ["upc"], READING_ORDER, scratch).add(
        history_df,
        previous_stock=previous("stock"),
        known_stock=previous("if(is_new, NULL, stock)"),
    )
    is_alert = f"coalesce(previous_stock > {threshold:d}, true)"
    was_alert = f"NOT is_new AND coalesce(known_stock > {threshold:d}, true)"
    has_changed = f"if({was_alert}, NOT previous_stock <=> known_stock, {is_alert})"
    return lagged_df.filter(f"stock <= {threshold:d} AND {has_changed}").selectExpr(
        *_READING_TYPES, "previous_stock", f"NOT {is_alert} AS is_withdrawn"
    )

"""Tests that per-period aggregations and their window functions share a shuffle when that is cheaper."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfline.operators.periods import transform_by_period
from shelfline.queries import batches, reports
from shelfline.queries.sql import load_sql
from tests.awkward import generate_edge_case_tables, write_archive
from tests.shop import make_batch, make_book, make_scraped_row
from tests.support import (
    assert_rows_equal,
    assert_dataframes_equal,
    timestamp_at,
    run_duckdb,
)

QUERIES = [batches.report_by_day, reports.weekly_price_index]


def running_totals(rows: DataFrame) -> DataFrame:
    totals_df = rows.groupBy("key", "period").agg(expr("sum(id) AS total"))
    return totals_df.selectExpr(
        "*", "sum(total) OVER (PARTITION BY key ORDER BY period) AS so_far"
    )


def find_shuffles_by_column(column: str, df: DataFrame) -> list[tuple[str, int]]:
    """Return (reason, partition count) for each planned shuffle on `column`, in reverse execution order."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    matches = re.findall(
        rf"Exchange hashpartitioning\({column}#.*, (\d+)\), ([A-Z]+)", plan
    )
    return [(reason, int(partitions)) for partitions, reason in matches]


def verify_and_get_shuffle_reasons(
    spark, n_rows: int, key_expr: str, period_expr: str = "id % 5"
) -> list[str]:
    df = spark.range(0, n_rows, 1, 2).selectExpr(
        "id", f"{key_expr} AS key", f"{period_expr} AS period"
    )
    result_df = transform_by_period(df, running_totals, "key", "period", "id")
    reasons = [reason for reason, _ in find_shuffles_by_column("key", result_df)]
    assert_dataframes_equal(result_df, running_totals(df))
    return reasons


def test_non_skewed_keys_are_shuffled_once(spark):
    assert verify_and_get_shuffle_reasons(spark, 30_000, "nullif(id DIV 6, 1)") == [
        "REPARTITION"
    ]


def test_partition_count_scales_with_row_count(spark, configure):
    cores = spark.sparkContext.defaultParallelism
    configure({"spark.sql.shuffle.partitions": 10 * cores})

    def get_partition_count(n_rows: int) -> int:
        df = spark.range(n_rows).selectExpr("id", "id DIV 5 AS key", "id % 5 AS period")
        return find_shuffles_by_column(
            "key", transform_by_period(df, running_totals, "key", "period", "id")
        )[0][1]

    assert get_partition_count(400_000 * cores) > 3 * get_partition_count(
        100_000 * cores
    )


@pytest.mark.parametrize("hot", ["-1", "NULL"])
def test_hot_key_is_preaggregated_and_other_keys_are_shuffled_once(spark, hot):
    reasons = verify_and_get_shuffle_reasons(
        spark, 100_000, f"if(id < 70000, {hot}, nullif(id DIV 6, 15000))"
    )
    assert reasons == ["REPARTITION", "ENSURE", "ENSURE"]


@pytest.mark.parametrize("key", ["id DIV 20", "id % 7"])
def test_large_key_period_groups_are_aggregated_before_shuffle(spark, key):
    assert verify_and_get_shuffle_reasons(spark, 100_000, key, "id % 2") == [
        "ENSURE",
        "ENSURE",
    ]


@pytest.fixture(scope="module")
def many_products(tmp_path_factory) -> str:
    """Write the edge-case archive with thousands of synthetic products and a few duplicate rows."""
    tables = {
        name: list(generate_edge_case_tables()[name])
        for name in ("books", "batches", "batch_rows")
    }
    tables["books"] += [make_book(f"p{n}", stock=n % 4) for n in range(0, 5000, 3)]
    for batch_id, day in enumerate([0, 0, 7, 9, 14, 28], 9000):
        tables["batches"].append(make_batch(batch_id, day))
        for n in range(batch_id % 2, 5000, 1 + batch_id % 3):
            fields = {
                "scraped_at": timestamp_at(day),
                "category": [None, "", "a", "A"][(n + day) % 4],
                "price": [None, 0.0, 1.5, 20.0, 7.25][(n + batch_id) % 5],
                "rate": (n + day) % 6 or None,
                "stock": (n + batch_id) % 7 or None,
            }
            tables["batch_rows"].append(
                make_scraped_row(batch_id * 5000 + n, batch_id, f"p{n}", **fields)
            )
    tables["batch_rows"] += tables["batch_rows"][-50:]
    return write_archive(tmp_path_factory.mktemp("many"), tables)


@pytest.mark.parametrize("query", QUERIES)
def test_history_queries_shuffle_once_by_upc_and_match_duckdb(
    spark, many_products, query
):
    result_df = query(spark, many_products)
    assert len(find_shuffles_by_column("upc", result_df)) == 1
    assert_dataframes_equal(
        result_df, run_duckdb(load_sql(query.__name__), many_products)
    )


@pytest.mark.parametrize("query", QUERIES)
def test_history_queries_return_no_rows_for_empty_tables(spark, tmp_path, query):
    data_dir = write_archive(tmp_path, {"books": [], "batches": [], "batch_rows": []})
    assert_rows_equal(query(spark, data_dir), [])

"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from shelfline.analytics import catalog
from shelfline.functions.sql import hash_bucket
from shelfline.operators.crawl import Crawl
from shelfline.operators.extract import extract_product_records, with_record
from shelfline.operators.joins import lookup_join, filter_by_ids
from shelfline.operators.listings import extract_listing_links
from shelfline.plans.loads import load_batch
from shelfline.schema import BOOKS, CRAWL_RUNS, LISTING_PAGES, PRODUCT_PAGES
from shelfline.sources.archive import Archive
from tests.shop import fetch
from tests.support import (
    add_file,
    assert_rows_equal,
    assert_dataframes_equal,
    timestamp_at,
    table,
)


@pytest.fixture
def archive(spark, data_root) -> Archive:
    return Archive(spark, str(data_root / "sf0.001"))


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


def test_filtered_pages_are_parsed_once_in_the_jvm(archive):
    complete_df = with_record(archive.read(PRODUCT_PAGES)).where(
        "missing_fields IS NULL AND rate > 1"
    )
    plan = get_final_plan(complete_df.drop("html"))
    assert plan.count("breadcrumb") == 1
    assert not re.search("Exchange|Python|Pandas|MapInArrow", plan)


def test_html_is_not_shuffled_with_enough_input_files(spark, tmp_path):
    for fetch_id in range(spark.sparkContext.defaultParallelism):
        add_file(tmp_path, PRODUCT_PAGES, [fetch(fetch_id, "")])
    fetches_df = Archive(spark, str(tmp_path)).read_for_parsing(PRODUCT_PAGES)
    plan = get_final_plan(extract_product_records(fetches_df))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "html#" not in after_shuffle
    assert "EqualNullSafe(http_status,200)" in before_shuffle


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_listings_are_scanned_once(archive, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    links_df = extract_listing_links(
        archive.read(CRAWL_RUNS), archive.read(LISTING_PAGES)
    )
    plan = get_final_plan(links_df.where("url IS NOT NULL").select("run_id", "url"))
    assert len(re.findall(r"FileScan parquet \[[^]]*html", plan)) == 1


def test_report_avoids_joins_and_prunes_columns(archive):
    plan = get_final_plan(catalog.build_price_and_stock_report(archive.read(BOOKS)))
    assert not re.search("Join|Cartesian|Window", plan)
    assert "LessThanOrEqual(stock,2)" in plan
    assert "ReadSchema: struct<rate:int,price:float>" in plan


def test_top_books_applies_partial_group_limit_before_shuffle(archive):
    plan = get_final_plan(catalog.get_top_books_per_category(archive.read(BOOKS)))
    assert re.search("WindowGroupLimit.*Partial", plan.split("Exchange")[1])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, configure, how
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
        }
    )
    skewed_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    counts_df = skewed_df.groupBy("key").count().where("count > 0")
    joined_df = lookup_join(skewed_df, counts_df.where("key < 29000"), ["key"], how)
    assert "skew=true" in get_final_plan(joined_df.groupBy("key").max())


def test_key_lookup_prunes_partitions(spark, warehouse):
    def make_stock_df(n_books: int, copies: int) -> DataFrame:
        return spark.range(n_books).selectExpr(
            "left(md5(string(id)), 25) upc", f"{copies} stock"
        )

    books_table = warehouse.table(BOOKS.incremental(hash_bucket("upc", 32)))
    books_table.replace(make_stock_df(5000, 7))
    books_table.upsert(make_stock_df(2, 1))
    matched_df = books_table.read_keys(make_stock_df(3, 0)).select("stock")
    assert (
        len(matched_df.inputFiles()) <= 3 + 2
        and len(books_table.read().inputFiles()) > 32
    )
    assert_rows_equal(matched_df, [(1,), (1,), (7,)])

    load_batch(warehouse, make_stock_df(6000, 0).where("upc < '8'"), timestamp_at())
    stored_df = spark.table(books_table.name)
    assert stored_df.where("upc < '8' AND stock != 0").isEmpty()
    assert_dataframes_equal(
        warehouse.table(BOOKS).read_keys(make_stock_df(6000, 0)), stored_df
    )


def test_filter_by_ids_pushes_down_separate_range_for_outlier_id(spark, tmp_path):
    spark.range(0, 10_000, numPartitions=20).write.parquet(str(tmp_path / "rows"))
    ids_df = table(spark, "id bigint", [(3,), (9990,), (9992,)])
    matched_df = filter_by_ids(spark.read.parquet(str(tmp_path / "rows")), ids_df, "id")
    assert "PushedFilters: [Or(And(" in get_final_plan(matched_df)
    assert_dataframes_equal(matched_df, ids_df)


def test_new_run_is_parsed_in_parallel_regardless_of_archive_size(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    archive_dir = tmp_path / "é 1%"
    # Spark packs similarly sized files into one task, and files from one crawl are similar in size.
    for run_id in range(1, 9):
        for n in range(cores):
            page = fetch(
                1000 * run_id + n, str(list(range(99 * run_id))), run_id=run_id
            )
            add_file(archive_dir, PRODUCT_PAGES, [page])
    add_file(archive_dir, LISTING_PAGES, [fetch(1, "")])
    crawl = Crawl.of_runs(
        Archive(spark, str(archive_dir)), table(spark, "run_id bigint", [(8,)])
    )
    pages = crawl.product_fetches.selectExpr(
        "fetch_id", "spark_partition_id() AS task"
    ).collect()
    assert sorted(page.fetch_id for page in pages) == list(range(8000, 8000 + cores))
    assert len({page.task for page in pages}) > cores / 2
    assert_rows_equal(crawl.listing_fetches, [])

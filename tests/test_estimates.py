"""Tests for model accuracy on held-out rows and for sketch error against exact results."""

from __future__ import annotations

from math import nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from shelfline.models.category import predict_categories
from shelfline.models.price import predict_prices
from shelfline.models.stock_risk import predict_low_stock_risk
from shelfline.queries import predictions, reports
from shelfline.schema import BATCH_ROWS, BOOKS, PRODUCT_PAGES
from tests.shop import make_book, fetch, make_product_page, make_scraped_row
from tests.support import assert_rows_equal, assert_dataframes_equal, make_df


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


def make_fetch_with_description(
    fetch_id: int, text: str | None, slug: str | None
) -> dict:
    description = "" if text is None else f'<p class="description">{text}</p>'
    page = make_product_page(slug=slug, after=description)
    return fetch(
        fetch_id, page if slug else page.replace("breadcrumb", ""), url=str(fetch_id)
    )


def test_category_accuracy_on_held_out_pages(spark, sample):
    pages = predictions.predict_category(spark, sample).toPandas()
    test = pages[pages.usage == "test"]
    train = pages[pages.usage == "train"]
    assert (test.category == test.predicted_category).mean() >= 0.75
    assert set(pages.predicted_category) <= set(train.category)


def test_category_model_fits_only_training_rows_and_ignores_case(spark):
    pages = [(1, "rhyme", "verse"), (2, "", "verse"), (3, "Straße", "maps")]
    train = [make_fetch_with_description(*page) for page in pages]
    pages = [(5, "STRASSE leak", "leak"), (6, "leak", None), (7, None, "x")]
    non_train = [make_fetch_with_description(*page) for page in pages]
    assert_rows_equal(
        predict_categories(make_df(spark, PRODUCT_PAGES, train + non_train)),
        [
            ("1", "train", "verse", "verse"),
            ("2", "train", "verse", "verse"),
            ("3", "train", "maps", "maps"),
            ("5", "test", "leak", "maps"),
            ("6", "unlabelled", None, "verse"),
        ],
    )
    untrained = predict_categories(make_df(spark, PRODUCT_PAGES, non_train))
    assert_rows_equal(untrained.select("predicted_category"), [(None,), (None,)])


def test_price_model_beats_median_baseline_on_held_out_books(spark, sample):
    books = predictions.expected_price_model(spark, sample).toPandas()
    test = books[books.usage == "test"]
    median = books.price[books.usage == "train"].median()
    error, baseline = (
        np.abs(np.log(x / test.price)).mean() for x in (test.expected_price, median)
    )
    assert error <= 0.6 * baseline
    assert books.expected_price.between(0, np.inf, inclusive="neither").all()


def test_price_model_fits_only_training_rows(spark):
    unknown_features = {"category": None, "item_type": "unseen", "rate": None}
    non_train = [
        make_book("x0", price=1e30),
        make_book("x1", price=0.0),
        make_book("xb", price=nan, **unknown_features),
    ]
    assert_rows_equal(
        predict_prices(
            make_df(spark, BOOKS, [make_book("xa", price=8.0), *non_train])
        ).drop("price"),
        [
            ("xa", "train", 8),
            ("x0", "test", 8),
            ("x1", "unlabelled", 8),
            ("xb", "unlabelled", 8),
        ],
    )
    untrained = predict_prices(make_df(spark, BOOKS, non_train))
    assert_rows_equal(untrained.select("expected_price"), [(None,)] * 3)


def test_stock_risk_auc_and_brier_score_on_held_out_products(spark, sample):
    products = predictions.low_stock_risk(spark, sample).toPandas()
    test = products[products.usage == "test"]
    base_rate = products.ended_low[products.usage == "train"].mean()
    n_pos = test.ended_low.sum()
    n_neg = (~test.ended_low).sum()
    rank_sum = test.backtest_risk.rank()[test.ended_low].sum()
    assert (rank_sum - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg) >= 0.8
    error, baseline = (
        ((x - test.ended_low) ** 2).mean() for x in (test.backtest_risk, base_rate)
    )
    assert error < baseline
    assert (
        products[["backtest_risk", "next_risk"]]
        .map(lambda risk: 0 <= risk <= 1)
        .all(axis=None)
    )


def test_final_observations_do_not_leak_into_backtest(spark):
    stocks = {
        "a": [9, 5, 1, 0],
        "b": [2**62, -(2**62), 7, 8],
        "c0": [4, 3, None, 2],
        "once": [1],
    }
    rows = [
        make_scraped_row(10 * step + n, step, upc, stock=stock)
        for n, (upc, history) in enumerate(stocks.items())
        for step, stock in enumerate(history)
    ]
    rows = make_df(spark, BATCH_ROWS, rows)
    risks = predict_low_stock_risk(rows)
    expected = [("a", "train", True), ("b", "train", False), ("c0", "test", True)]
    assert_rows_equal(risks.select("upc", "usage", "ended_low"), expected)
    altered = predict_low_stock_risk(
        rows.withColumn("stock", expr("if(batch_id = 3, 50, stock)"))
    )
    assert_dataframes_equal(
        altered.select("upc", "backtest_risk"), risks.select("upc", "backtest_risk")
    )
    untrained = predict_low_stock_risk(rows.where("upc IN ('c0', 'once')"))
    assert_rows_equal(untrained, [("c0", "test", True, None, None)])


def test_approx_distinct_products_are_within_tolerance(spark, sample):
    rows = pd.read_parquet(f"{sample}/batch_rows.parquet").dropna(
        subset=["upc", "category"]
    )
    week_starts = rows.scraped_at.dt.to_period("W-SUN").dt.start_time.dt.date
    groups = dict(list(rows.groupby(["category", week_starts]).upc))
    groups |= {
        (category, None): upcs for category, upcs in rows.groupby("category").upc
    }
    estimates = reports.approx_distinct_products(spark, sample).collect()
    assert len(estimates) == len(groups)
    for category, week_start, n_rows, estimate in estimates:
        upcs = groups[category, week_start]
        assert n_rows == len(upcs)
        assert estimate == pytest.approx(upcs.nunique(), rel=0.05, abs=2)


def test_approx_price_quantiles_are_within_rank_tolerance(spark, sample):
    rows = pd.read_parquet(f"{sample}/batch_rows.parquet")
    groups = rows[np.isfinite(rows.price)].fillna({"rate": -1}).groupby("rate").price
    estimates = (
        reports.approx_price_quantiles(spark, sample).fillna(-1, ["rate"]).collect()
    )
    assert len(estimates) == groups.ngroups
    for rate, n_prices, *quantiles in estimates:
        prices = groups.get_group(rate)
        assert n_prices == len(prices) and quantiles == sorted(quantiles)
        for fraction, quantile in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), quantiles, strict=True
        ):
            assert (prices < quantile).mean() <= fraction + 0.01
            assert (prices <= quantile).mean() >= fraction - 0.01

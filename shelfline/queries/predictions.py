"""Queries that train a model on a subset of the data and score the full dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.models.category import predict_categories
from shelfline.models.price import predict_prices
from shelfline.models.stock_risk import predict_low_stock_risk
from shelfline.queries.inputs import (
    read_archived_books,
    product_fetches,
    read_scraped_rows,
)


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each page's category from its description, in case the breadcrumb is unparseable."""
    return predict_categories(product_fetches(spark, data_dir))


def expected_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each book's expected price from its category, item type and rating."""
    return predict_prices(read_archived_books(spark, data_dir))


def low_stock_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each product is low on stock at its next observation."""
    return predict_low_stock_risk(read_scraped_rows(spark, data_dir))

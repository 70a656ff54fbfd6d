"""Predict a product's category from the words in its description.

Each word casts a weighted vote for the categories in which it is both frequent and overrepresented.
The model is a table with one row per word that is joined to the descriptions, so neither the
vocabulary nor the set of categories has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelfline.functions.fields import BOOKSHOP, Layout
from shelfline.functions.sql import text_literal
from shelfline.models.holdout import FETCH_IS_HELD_OUT, usage
from shelfline.operators.extract import with_fields
from shelfline.operators.fetches import (
    FETCH_ORDER,
    filter_successful_fetches,
    get_latest_fetches,
)
from shelfline.operators.joins import attach_summary, lookup_join
from shelfline.sources.scratch import materialize

_WORD_PATTERN = text_literal(r"[\p{L}\p{M}\p{N}]+")


def predict_categories(
    fetches: DataFrame, layout: Layout = BOOKSHOP, min_share: float = 0.05
) -> DataFrame:
    """Return the actual and predicted category for each URL whose latest page has a description.

    `min_share` regularizes the model: a word votes only for categories that account for at least
    this fraction of its occurrences. With 0, every (word, category) pair is considered.
    """
    pages = with_fields(
        filter_successful_fetches(fetches), ["category", "description"], layout
    )
    pages = get_latest_fetches(
        pages.select("url", *FETCH_ORDER, "category", "description"), ["url"]
    )
    # Uppercasing the lowercased text also normalizes letters with no 1:1 case mapping, like U+00DF.
    documents = materialize(
        pages.filter("description IS NOT NULL").selectExpr(
            "url",
            usage(FETCH_IS_HELD_OUT, "category IS NOT NULL"),
            "category",
            f"array_distinct(regexp_extract_all(upper(description), {_WORD_PATTERN}, 0)) AS words",
        )
    )
    train = documents.filter("usage = 'train'")
    category_stats = train.groupBy("category").agg(
        expr("count(*) AS n_documents"), expr("sum(size(words)) AS n_category")
    )
    global_stats = category_stats.selectExpr(
        "sum(n_category) AS n_all",
        "max(struct(n_documents, category)).category AS most_common",
    )
    word_weights = _fit_word_weights(
        train, attach_summary(category_stats, global_stats), min_share
    )
    predictions = _score_categories(documents, word_weights)
    return attach_summary(
        documents.join(predictions, "url", "left"), global_stats
    ).selectExpr(
        "url",
        "usage",
        "category",
        "coalesce(winner, most_common) AS predicted_category",
    )


def _fit_word_weights(
    train: DataFrame, category_stats: DataFrame, min_share: float
) -> DataFrame:
    """Compute an array of (category, weight) per word, with at most 1 / `min_share` entries."""
    occurrences = train.selectExpr("category", "explode(words) AS word")
    counts = occurrences.groupBy("word", "category").agg(expr("count(*) AS n"))
    word_totals = counts.groupBy("word").agg(expr("sum(n) AS n_word"))
    frequent_pairs = lookup_join(counts, word_totals, ["word"]).filter(
        col("n") >= min_share * col("n_word")
    )
    # Integer weights sum exactly, so identical descriptions always get the same prediction.
    lift = "(n / n_word) / (n_category / n_all)"
    return (
        lookup_join(frequent_pairs, category_stats, ["category"])
        .selectExpr(
            "word", "category", f"bigint(1e6 * n / (n_word + 1) * ln({lift})) AS weight"
        )
        .filter("weight > 0")
        .groupBy("word")
        .agg(expr("collect_list(struct(category, weight)) AS votes"))
    )


def _score_categories(documents: DataFrame, word_weights: DataFrame) -> DataFrame:
    words = documents.selectExpr("url", "explode(words) AS word")
    return (
        lookup_join(words, word_weights, ["word"])
        .selectExpr("url", "inline(votes)")
        .groupBy("url", "category")
        .agg(expr("sum(weight) AS weight"))
        .groupBy("url")
        .agg(expr("max(struct(weight, category)).category AS winner"))
    )

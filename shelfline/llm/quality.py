"""Filter documents for quality using fixed rules and an anomaly score over their text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, ceil, col, expr, lit, xxhash64

from shelfline.llm.arrays import Words, factorize, split_words, with_text_metrics
from shelfline.llm.isolation_forest import IsolationForest
from shelfline.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Statistics that count the characters of a class within words.
_CHARACTER_CLASSES = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_non_letters": r"\PL",
}
STATISTICS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Isolation forest features. All are ratios, so neither length nor a single outlier dominates.
# Square roots spread out the small ratios of rare characters. Repetition ratios are smoothed by a
# few paragraphs' worth of text, because one repeated line in a short text is weak evidence.
_FEATURES = (
    "n_words / (word_chars + 1)",
    *(f"sqrt({count} / (word_chars + 1))" for count in _CHARACTER_CLASSES),
    "n_dup_lines / (n_lines + 10)",
    "n_repeat_words / (n_words + 200)",
)
_SCORE_BINS = 1000


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add `STATISTICS` for the full `text` (all 0 if null or empty) and the `base_failed` flag.

    Words are split on ASCII whitespace. Blank lines are ignored, and a line is a duplicate if it
    equals an earlier one. Repeated words are those in any word trigram that occurs more than once.
    """
    schema = pa.struct(dict.fromkeys(STATISTICS, pa.int64()))
    fails_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    doc_stats = with_text_metrics(docs, "text", _compute_text_statistics, schema)
    return doc_stats.withColumn("base_failed", expr(fails_rules))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_trees: int = 200,
    rows_per_tree: int = 256,
    max_training_rows: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `STATISTICS`, `base_failed`, `anomaly` (0 to 1) and `kept` per row.

    `labels` gives some ids a `quality` of 1 (good) or 0 (bad); the minimum per id is used, and
    other values are ignored. An isolation forest is trained on at most `max_training_rows` good
    documents, sampled by hash. The score threshold minimizes misclassifications over all labelled
    documents. A document is kept if it passes the rules and does not exceed the threshold.

    With fewer than two good training documents, `anomaly` is null and only the rules apply.
    Duplicate rows get identical results, and null ids are unlabelled. Other columns are ignored.
    """
    doc_stats = materialize(
        with_rule_statistics(docs.select("doc_id", "text")).drop("text")
    )
    passed = doc_stats.filter("NOT base_failed")
    labels_by_doc = labels.filter("quality IN (0, 1)").groupBy("doc_id")
    labelled = passed.join(
        labels_by_doc.agg(expr("min(quality) = 1 AS is_good")), "doc_id"
    )
    features = [expr(feature) for feature in _FEATURES]
    feature_vector = array(*features)

    good_docs = labelled.filter("is_good").orderBy(
        xxhash64(lit(seed), "doc_id"), feature_vector
    )
    sample = np.array(good_docs.limit(max_training_rows).select(*features).collect())
    if len(sample) < 2:
        unscored = doc_stats.withColumn("anomaly", lit(None).cast("double"))
        return unscored.withColumn("kept", ~col("base_failed"))
    bounds = [array(*map(agg_fn, features)) for agg_fn in (F.min, F.max)]
    low, high = np.array(passed.agg(*bounds).first())
    anomaly = _compute_anomaly_score(
        IsolationForest(sample, low, high, n_trees, rows_per_tree, seed), feature_vector
    )
    score_bin = ceil(col("anomaly") * _SCORE_BINS)
    histogram = (
        labelled.withColumn("anomaly", anomaly)
        .groupBy(score_bin, "is_good")
        .count()
        .collect()
    )
    is_accepted = ~col("base_failed") & (
        score_bin <= _select_score_threshold(histogram)
    )
    return doc_stats.withColumn("anomaly", anomaly).withColumn("kept", is_accepted)


def _compute_anomaly_score(forest: IsolationForest, feature_vector: Column) -> Column:
    @arrow_udf("double")
    def anomaly(vectors: pa.Array) -> pa.Array:
        return pa.array(
            forest.scores(vectors.flatten().to_numpy().reshape(-1, len(_FEATURES)))
        )

    return anomaly(feature_vector)


def _select_score_threshold(histogram: list[tuple[int, bool, int]]) -> int:
    """Return the highest score bin to accept, minimizing errors and taking the median of ties."""
    errors = np.zeros(_SCORE_BINS + 1, np.int64)
    for score_bin, is_good, count in histogram:
        errors[slice(score_bin) if is_good else slice(score_bin, None)] += count
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 2])


def _compute_text_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        weights = vocab_values.to_numpy()[words.codes]
        return np.bincount(words.owners, weights, len(texts)).astype(np.int64)

    class_counts = [
        pc.count_substring_regex(words.vocabulary, c)
        for c in _CHARACTER_CLASSES.values()
    ]
    char_counts = map(sum_per_text, [pc.utf8_length(words.vocabulary), *class_counts])
    return [
        words.counts,
        *char_counts,
        *_count_lines(texts),
        _count_repeated_words(words),
    ]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    text_ids = lines.value_parent_indices().filter(has_word).to_numpy().astype(np.int64)
    distinct_keys, _ = factorize(text_ids << 32 | codes)
    n_lines = np.bincount(text_ids, minlength=len(texts))
    return n_lines, n_lines - np.bincount(distinct_keys >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    ngram_ids = words.owners[starts]
    for offset in range(3):
        _, ngram_ids = factorize(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.counts))

"""Tests for rule statistics against brute force and for the forest model on held-out documents."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import expr, lit

from shelfline.llm.quality import classify_quality, with_rule_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_records,
    split_words,
)
from tests.support import assert_rows_equal, table

LABEL_COLUMNS = "doc_id bigint, quality int"


def reference_statistics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 2 * len(repeated) > len(words),
    }


def test_statistics_match_brute_force(spark, data_root):
    texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c",
        "a b c",
        "x\n \n \nx\nx \n#<>\n",
        generate_text(1, 400_000),
    ]
    docs = make_documents_df(spark, texts).withColumn("n_words", lit("clash"))
    for row, text in zip(
        collect_records(with_rule_statistics(docs), "doc_id"), texts, strict=True
    ):
        assert reference_statistics(text).items() <= row.items()


def test_held_out_predictions_match_labels(spark, data_root):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    classified = classify_quality(
        docs.join(labels, "doc_id", "semi"), labels.filter("doc_id % 2 = 0")
    )
    held_out = classified.filter("NOT base_failed AND doc_id % 2 = 1").join(
        labels, "doc_id"
    )
    keep_rates = dict(held_out.groupBy("quality").agg(expr("avg(int(kept))")).collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05


def test_falls_back_to_rules_without_usable_labels(spark):
    rows = [
        (1, generate_text(1, 80)),
        (1, generate_text(1, 80)),
        (None, generate_text(2, 80)),
        (2, None),
    ]
    docs = table(spark, "doc_id bigint, text string", rows).withColumn(
        "kept", lit("clash")
    )
    labels = table(spark, LABEL_COLUMNS, [(1, None), (None, 1), (2, 1), (1, 1), (1, 0)])
    classified = classify_quality(docs, labels).select("doc_id", "anomaly", "kept")
    assert_rows_equal(
        classified, [(doc_id, None, text is not None) for doc_id, text in rows]
    )
    assert classify_quality(docs.limit(0), labels).count() == 0


def test_identical_good_documents_are_all_kept(spark):
    labels = table(spark, LABEL_COLUMNS, [(n, 1) for n in range(5)])
    classified = classify_quality(
        make_documents_df(spark, [generate_text(1, 80)] * 8), labels
    )
    assert classified.filter("kept").count() == 8

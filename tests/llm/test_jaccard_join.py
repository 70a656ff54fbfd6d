"""Tests for the Jaccard similarity join against brute-force pairwise set comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from shelfline.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    reference_connected_components,
    split_words,
)
from tests.support import assert_rows_equal, fail_first_task_attempt, table


def brute_force_jaccard_join(
    texts: list[str | None], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    roots = reference_connected_components(edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (n, len(shingles), roots.get(n, n), degrees[n])
        for n, shingles in enumerate(shingle_sets)
    ]


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate a mix of exact and near duplicates, many close to the similarity threshold."""
    rng = random.Random(5)

    def replace_random_words(text: str, n_edits: int) -> str:
        words = text.split()
        for i in rng.sample(range(len(words)), n_edits):
            words[i] = f"edit{rng.randrange(20)}"
        return " ".join(words)

    unique_words = [f"w{n}" for n in range(400)]
    return [
        *EDGE_CASE_TEXTS * 2,
        *("A b", "a\tB", "b a", "É", "é", "a b c d e", "a b c d", "a " * 5, "a " * 50),
        *[generate_text(1, 40)] * 30,
        *(
            replace_random_words(generate_text(2, 120), rng.randint(0, 5))
            for _ in range(120)
        ),
        *(f"{generate_text(3, 60)} {generate_text(100 + n, n)}" for n in range(40)),
        *(" ".join(unique_words[start : start + 74]) for start in range(0, 300, 10)),
        *(" ".join(reversed(unique_words[:length])) for length in (104, 79, 78, 59)),
        *(
            replace_random_words(generate_text(4, 6000), n_edits)
            for n_edits in (0, 100, 170, 190, 400)
        ),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "block_rows"), [(5, 75, 16), (2, 50, 1024)]
)
def test_degrees_and_clusters_match_brute_force(
    spark, data_root, width, percent, block_rows
):
    texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    texts += generate_near_duplicate_texts()
    result_df = jaccard_join(
        fail_first_task_attempt(make_documents_df(spark, texts)),
        width,
        percent,
        True,
        block_rows,
    )
    assert_rows_equal(result_df, brute_force_jaccard_join(texts, width, percent))


def test_clusters_are_unchanged_when_count_links_is_disabled(spark):
    texts = generate_near_duplicate_texts()
    result_df = jaccard_join(
        make_documents_df(spark, texts), count_links=False, block_rows=16
    )
    assert_rows_equal(
        result_df, [row[:3] for row in brute_force_jaccard_join(texts, 5, 75)]
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    expected = [(text, 3), (other_text, 5), (None, 6), (None, 7), (text, None)]
    rows = [*expected, (f"{text} more", 4), (text.upper(), 9), (other_text, 5)]
    docs_df = table(spark, "text string, doc_id bigint", rows).withColumn(
        "stays", lit("clash")
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df), [(*row, "clash") for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents_df(spark, [])).count() == 0

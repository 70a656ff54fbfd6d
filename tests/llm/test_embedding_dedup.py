"""Tests for embedding clustering against brute-force pairwise cosine similarity."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfline.llm.embedding_dedup import cluster_similar_embeddings
from tests.llm.corpus import reference_connected_components
from tests.support import assert_rows_equal, fail_first_task_attempt

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "label": pa.int32(), "embedding": pa.list_(pa.float32())}
)


def make_embeddings_df(spark, rows):
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


@pytest.mark.parametrize(("length", "threshold"), [(3, 0.98), (70, 0.98), (20, 0.6)])
def test_degrees_and_clusters_match_brute_force(spark, length, threshold):
    rng = np.random.default_rng(length)
    centroids = rng.normal(size=(12, length))[rng.integers(12, size=400) ** 2 // 12]
    vectors = (centroids + rng.normal(size=centroids.shape) * 0.14).astype(np.float32)
    vectors[:40], labels = vectors[40], rng.integers(2, size=400).tolist()
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    similarities = unit_vectors @ unit_vectors.T
    pairs = combinations(range(400), 2)
    edges = [
        (i, j)
        for i, j in pairs
        if labels[i] == labels[j] and similarities[i, j] >= threshold
    ]
    roots = reference_connected_components(edges)
    degrees = Counter(node for edge in edges for node in edge)
    df = fail_first_task_attempt(
        make_embeddings_df(spark, zip(range(400), labels, vectors.tolist()))
    )
    assert_rows_equal(
        cluster_similar_embeddings(df, threshold, block_rows=25),
        [(n, degrees[n], roots.get(n, n), roots.get(n, n) == n) for n in range(400)],
    )


@pytest.mark.parametrize("block_rows", [1500, 1 << 15])
def test_clique_and_chain_stay_connected_across_tile_slices(spark, block_rows):
    rng = np.random.default_rng(0)
    clique = np.eye(40)[0] + rng.normal(size=(3000, 40)) * 0.005
    angles = np.arange(30)[:, None] * 0.15
    chain = np.cos(angles) * np.eye(40)[1] + np.sin(angles) * np.eye(40)[2]
    rows = [
        (n, 1, vector) for n, vector in enumerate(np.vstack([clique, chain]).tolist())
    ]
    expected = [(n, 2999, 0, n == 0) for n in range(3000)]
    expected += [(3000 + n, 1 + (0 < n < 29), 3000, n == 0) for n in range(30)]
    assert_rows_equal(
        cluster_similar_embeddings(
            make_embeddings_df(spark, rows), block_rows=block_rows
        ),
        expected,
    )


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, float("inf")],
    ] * 2
    singleton_rows = [(n, 1, vector) for n, vector in enumerate(invalid_vectors)]
    singleton_rows += [
        (20, None, [1, 1]),
        (21, None, [1, 1]),
        (22, 2, [1, 1]),
        (None, 1, [1, 1]),
    ]
    similar_rows = [
        (30, 1, [1, 1]),
        (31, 1, [3e38, 3e38]),
        (32, 1, [1e-44, 1e-44]),
        (30, 1, [1, 1]),
    ]
    higher_dim_rows = [(40, 1, [1, 1, 0]), (41, 1, [2, 2, 0.1])]
    df = make_embeddings_df(
        spark, singleton_rows + similar_rows + higher_dim_rows
    ).withColumn("key", lit("clash"))
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in singleton_rows]
    expected += [(vec_id, 3, 30, vec_id == 30) for vec_id, *_ in similar_rows]
    assert_rows_equal(
        cluster_similar_embeddings(df),
        [*expected, (40, 1, 40, True), (41, 1, 40, False)],
    )


def test_similarity_threshold_is_inclusive(spark):
    df = make_embeddings_df(
        spark, [(1, 1, [1, 0]), (2, 1, [4, 3]), (3, 1, [4, -3.00001])]
    )
    assert_rows_equal(
        cluster_similar_embeddings(df, 0.8),
        [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_similar_embeddings(make_embeddings_df(spark, [])).count() == 0

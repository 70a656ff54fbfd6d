"""Tests that compare graph algorithms with brute-force reference results."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from shelfline.analytics.link_graph import compute_page_ranks
from shelfline.operators import graph
from shelfline.queries import crawls
from shelfline.schema import PRODUCT_PAGES
from tests.shop import card, fetch
from tests.support import assert_rows_equal, make_df, table, collect_sorted_tuples

ARROW_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_hop_counts_use_shortest_path_within_each_subgraph(spark):
    large_graph = [
        (None, "a"),
        *pairwise("abcdefghijkla"),
        *pairwise("bdbd"),
        ("e", "e"),
        ("x", "y"),
    ]
    small_graph = [(None, "c"), ("c", "a")]
    edges = (
        [(1, *edge) for edge in large_graph]
        + [(2, *edge) for edge in small_graph]
        + [(3, "a", "b")]
    )
    hop_counts_df = graph.compute_hop_counts(
        table(spark, "part bigint, source string, target string", edges)
    )
    expected = {node: depth for depth, node in enumerate("abdefghijkl", 1)} | {"c": 3}
    assert_rows_equal(
        hop_counts_df,
        [(1, *pair) for pair in expected.items()] + [(2, "c", 1), (2, "a", 2)],
    )


@pytest.mark.parametrize("chunk_rows", [1, 1000])
def test_finds_connected_components_in_chains_stars_and_rings(
    spark, configure, chunk_rows
):
    configure({ARROW_BATCH_SIZE_SETTING: chunk_rows})
    rng = Random(0)
    nodes = [f"n{number}" for number in rng.sample(range(1000), 400)]
    chain = nodes[:200]
    star = nodes[200:390]
    ring = nodes[390:399]
    edges = [*pairwise(chain), *((star[0], node) for node in star), *pairwise(ring * 2)]
    roots_df = graph.find_connected_components(
        table(spark, "source string, target string", edges), "source"
    )
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    ]
    assert_rows_equal(
        roots_df, [(node, root) for node, root in expected if node != root]
    )


def test_page_ranks_match_exact_solution(spark):
    # The first letter of each URL identifies its site. A cross-site link connects sites c and d.
    outlinks = {f"a{n}": ["a0", "a0", f"a{n}", "unfetched", None] for n in range(1, 30)}
    outlinks |= {"a0": ["a1"], "b0": ["b1", "b2"], "b1": ["b0"], "b2": [], "e0": []}
    outlinks |= {"c0": ["d0"], "d0": ["d1"], "d1": []}
    fetches = [
        fetch(n, "".join(map(card, targets)), url=url, site=url[0])
        for n, (url, targets) in enumerate(outlinks.items(), 1)
    ]
    stale_fetch = fetch(0, card("b0"), url="e0", site="e")
    ranks = collect_sorted_tuples(
        compute_page_ranks(make_df(spark, PRODUCT_PAGES, [*fetches, stale_fetch]))
    )

    urls = sorted(outlinks)
    adjacency = np.array(
        [[src != dst and dst in outlinks[src] for src in urls] for dst in urls],
        dtype=float,
    )
    transition_matrix = adjacency / np.maximum(adjacency.sum(axis=0), 1)
    exact_ranks = np.linalg.solve(
        np.eye(len(urls)) - 0.85 * transition_matrix, np.full(len(urls), 0.15)
    )
    assert [row[:3] for row in ranks] == list(
        zip(urls, adjacency.sum(axis=1), adjacency.sum(axis=0))
    )
    assert [row[3] for row in ranks] == pytest.approx(exact_ranks, rel=0.005)


def test_page_ranks_conserve_propagated_score_on_sample_data(spark, data_root):
    ranks = crawls.related_product_rank(spark, str(data_root / "sf0.01")).toPandas()
    propagated_score = 0.85 * ranks.score[ranks.n_out > 0].sum()
    assert ranks.n_in.sum() == ranks.n_out.sum() > 0
    assert ranks.score.sum() == pytest.approx(
        0.15 * len(ranks) + propagated_score, rel=0.001
    )
    assert set(ranks.score[ranks.n_in == 0]) == {0.15}

"""Reachability, connected components and PageRank over edge DataFrames (`source`, `target`).

Each algorithm repeats joins and aggregations until convergence, with no limit on the number of
iterations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelfline.operators.chunks import apply_to_chunks, register_module_by_value
from shelfline.operators.joins import lookup_join
from shelfline.session import temporary_settings
from shelfline.sources.scratch import Scratch, materialize

register_module_by_value(__name__)

DAMPING = 0.85
BASE_SCORE = 0.15

# All steps in a pass run as one job, and only the final result is materialized.
_SCORE_STEPS_PER_PASS = 8
_SEARCH_STEPS_PER_PASS = 4


def compute_hop_counts(edges: DataFrame) -> DataFrame:
    """Return the minimum hop count to every reachable node, as (`part`, `node`, `depth`).

    Each `part` of `edges` is a separate graph. Paths begin with an edge whose source is null.
    Each breadth-first pass expands the previous frontier and materializes only the new nodes.
    """
    node_key = ["part", "node"]
    edges = materialize(edges.withColumnRenamed("source", "node"))
    with _partition_by_source(edges.where("node IS NOT NULL"), *node_key) as links:
        frontier = edges.where("node IS NULL").selectExpr(
            "part", "target AS node", "1 AS depth"
        )
        visited, depth = frontier.limit(0), 1
        while depth == 1 or not frontier.isEmpty():
            frontiers = [frontier.distinct()]
            for _ in range(_SEARCH_STEPS_PER_PASS):
                out_edges = links.join(frontiers[-1].hint("shuffle_hash"), node_key)
                frontiers.append(
                    out_edges.selectExpr(
                        "part", "target node", "depth + 1 depth"
                    ).distinct()
                )
            reached = (
                reduce(DataFrame.union, frontiers)
                .groupBy(*node_key)
                .agg(expr("min(depth) depth"))
            )
            new_nodes = materialize(reached.join(visited, node_key, "left_anti"))
            visited = visited.union(new_nodes)
            depth += _SEARCH_STEPS_PER_PASS
            frontier = new_nodes.where(col("depth") == depth)
        return visited


def compute_pagerank(edges: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Return the unnormalized PageRank of every node with an incoming edge, as (`node`, `score`).

    A node's score is `BASE_SCORE` plus `DAMPING` times the sum of its sources' scores, weighted by
    each edge's `share`. The exact scores are the limit of propagating the base score indefinitely.
    Once no node's residual (`held`) exceeds `tolerance` times the base score, every score has a
    relative error of at most `tolerance`. Only nodes above that threshold start a pass, so
    converged parts of the graph take no further steps.
    """
    # Add a self-loop to each node to carry its accumulated score into the next step.
    links = edges.selectExpr(
        "source node", "target", f"{DAMPING}D * share AS share", "0 AS kept"
    )
    links = links.union(
        edges.selectExpr("target", "target AS itself", "0D", "1").distinct()
    )
    is_active = col("held") > tolerance * BASE_SCORE

    def sum_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(
            expr("sum(gain) AS gain"), expr("sum(held) AS held")
        )

    def propagate(out_edges: DataFrame) -> DataFrame:
        contribution_exprs = [
            "target AS node",
            "kept * gain + share * held AS gain",
            "share * held AS held",
        ]
        return out_edges.selectExpr(*contribution_exprs)

    def run_pass(state: DataFrame) -> DataFrame:
        active = state.where(is_active)
        for step in range(1, _SCORE_STEPS_PER_PASS + 1):
            contributions = propagate(links.join(active.hint("shuffle_hash"), "node"))
            is_last = step == _SCORE_STEPS_PER_PASS
            active = sum_by_node(
                contributions.union(state.where(~is_active))
                if is_last
                else contributions
            )
        return active

    with _partition_by_source(links, "node") as links:
        initial = sum_by_node(
            propagate(links.selectExpr("*", "0D AS gain", f"{BASE_SCORE}D AS held"))
        )
        converged = _iterate_until_converged(
            initial, run_pass, lambda state: state.where(is_active)
        )
    return converged.selectExpr("node", f"{BASE_SCORE}D + gain AS score")


def find_connected_components(edges: DataFrame, close_by: str) -> DataFrame:
    """Map each node to the smallest node in its component, as (`node`, `root`); roots are omitted.

    Edges are sorted by the `close_by` column, so that most components fall within one chunk and
    are merged locally. The rest are merged with the alternating large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which never increase the
    edge count and shrink long chains geometrically.
    """

    def orient_edges(pairs: DataFrame, a: str, b: str) -> DataFrame:
        ordered = pairs.selectExpr(
            f"greatest({a}, {b}) AS node", f"least({a}, {b}) AS root"
        )
        return ordered.where("node != root").distinct()

    def symmetrize(links: DataFrame) -> DataFrame:
        return links.selectExpr("stack(2, node, root, root, node) AS (node, root)")

    def with_min_neighbor(links: DataFrame) -> DataFrame:
        min_neighbors = links.groupBy("node").agg(expr("min(root) AS lowest"))
        return lookup_join(links, min_neighbors, ["node"])

    def run_star_steps(links: DataFrame) -> DataFrame:
        larger_neighbors = with_min_neighbor(symmetrize(links)).where("root > node")
        large_star = larger_neighbors.selectExpr(
            "root AS node", "least(node, lowest) AS root"
        )
        smaller_neighbors = with_min_neighbor(large_star)
        return orient_edges(
            smaller_neighbors, "if(root = lowest, node, root)", "lowest"
        )

    def find_unconverged_nodes(links: DataFrame) -> DataFrame:
        nodes = symmetrize(links).groupBy("node")
        return nodes.agg(expr("bool_or(root < node) AND count(*) > 1 AS open")).where(
            "open"
        )

    sorted_edges = (
        edges.where("source != target")
        .sort(close_by, "source")
        .select("source", "target")
    )
    merged_edges = apply_to_chunks(
        sorted_edges, _merge_local_components, sorted_edges.schema
    )
    return _iterate_until_converged(
        orient_edges(merged_edges, "source", "target"),
        run_star_steps,
        find_unconverged_nodes,
    )


def _iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    find_unconverged: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `step` until convergence, materializing each state and releasing the previous one."""
    scratch = Scratch(state.sparkSession)
    while True:
        state = scratch.materialize(state)
        scratch.release(keep_last=1)
        if find_unconverged(state).isEmpty():
            return state
        state = step(state)


@contextmanager
def _partition_by_source(edges: DataFrame, *source_cols: str) -> Iterator[DataFrame]:
    """Partition edges by source and cache them for all steps. Spark recomputes lost partitions.

    A source's edges are the links on a single page, so there are no hot keys. Adaptive query
    execution is disabled because it would replan the rest of a pass after each step for no benefit.
    """
    cached_edges = edges.repartition(*source_cols).persist()
    try:
        with temporary_settings(
            edges.sparkSession, {"spark.sql.adaptive.enabled": "false"}
        ):
            yield cached_edges
    finally:
        cached_edges.unpersist()


def _merge_local_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Use union-find to link each node directly to the smallest node in its component."""
    parents: dict[str, str] = {}

    def find_root(node: str) -> str:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node], node = parents[parent], parent
        return node

    for endpoints in zip(edges["source"], edges["target"]):
        low, high = sorted(map(find_root, endpoints))
        parents[high] = low
    return pd.DataFrame(
        [(node, find_root(node)) for node in parents], columns=["source", "target"]
    )

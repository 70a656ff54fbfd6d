"""Compute connected components of an edge list and use them to cluster near-duplicates."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from shelfline.operators.joins import lookup_join
from shelfline.sources.scratch import Scratch

TILE_LINKS_SCHEMA = "key long, id long, root long, n_links long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Root nodes are omitted.

    `edges` has two columns of the same orderable type. Self-loops and edges with a null endpoint
    are ignored. Large-star and small-star steps (Kiveris et al., 2014) alternate until every
    component is a star. They never increase the edge count, use only joins and aggregations, and
    never collect a node's adjacency list.
    """
    scratch = Scratch(edges.sparkSession)
    oriented_edges = _orient_edges(edges)
    while True:
        oriented_edges = scratch.materialize(oriented_edges.distinct())
        scratch.release(keep_last=1)
        symmetric_edges = oriented_edges.selectExpr(
            "stack(2, node, root, root, node) AS (node, root)"
        )
        is_inner = expr("min(root) < node AND count(*) > 1 AS is_inner")
        if (
            symmetric_edges.groupBy("node").agg(is_inner).filter("is_inner").count()
            == 0
        ):
            return oriented_edges
        reversed_edges = oriented_edges.selectExpr("root AS node", "node AS above")
        large_star = lookup_join(
            reversed_edges, _get_min_roots(oriented_edges), ["node"], "left"
        )
        large_star = large_star.selectExpr("above AS node", "nvl(lowest, node) AS root")
        small_star = lookup_join(large_star, _get_min_roots(large_star), ["node"])
        oriented_edges = _orient_edges(
            small_star.selectExpr("if(root = lowest, node, root)", "lowest")
        )


def summarize_tile(
    tile: pa.RecordBatch, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Reduce a tile's edges to one `TILE_LINKS_SCHEMA` row per input row that has an edge.

    Each edge batch is a pair of arrays with the endpoints' row indices, and only one batch is held
    in memory at a time. Each row represents `copies` identical items.
    """
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    sort_order = np.argsort(ids)
    ranks = np.argsort(sort_order)
    degrees = np.zeros(len(ids))
    root_ranks = np.arange(len(ids))
    for left, right in edge_batches:
        degrees += np.bincount(left, copies[right], len(ids))
        degrees += np.bincount(right, copies[left], len(ids))
        root_ranks = _union_components(root_ranks, ranks[left], ranks[right])
    roots = ids[sort_order][root_ranks[ranks]]
    columns = {
        "key": tile["key"],
        "id": ids,
        "root": roots,
        "n_links": degrees.astype(np.int64),
    }
    return pa.record_batch(columns).filter(degrees > 0)


def with_components(
    items: DataFrame, duplicate_groups: DataFrame, tile_links: DataFrame
) -> DataFrame:
    """Add `component_id` and `n_links` to `items` (`id`, `key`).

    Identical items share a key and are linked to each other; items with a null key are isolated.
    `duplicate_groups` has one row per `key`, with its minimum `id` and its number of `copies`.
    """
    roots = connected_components(tile_links.select("id", "root")).withColumnRenamed(
        "node", "id"
    )
    degrees = tile_links.groupBy("key").agg(expr("sum(n_links) AS n_links"))
    components_by_key = duplicate_groups.join(degrees, "key", "left").join(
        roots, "id", "left"
    )
    components_by_key = components_by_key.selectExpr(
        "key",
        "nvl(root, id) AS component_id",
        "nvl(n_links, 0) + copies - 1 AS n_links",
    )
    return lookup_join(items, components_by_key, ["key"], "left").withColumns(
        {
            "component_id": expr("nvl(component_id, id)"),
            "n_links": expr("nvl(n_links, 0)"),
        }
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("a", "b").filter("a != b")
    return valid_edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(expr("min(root) AS lowest"))


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge edges into the union-find array `roots` and return each node's smallest connected node."""
    while True:
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
        if not len(left):
            return roots
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]

"""Cluster near-duplicate embeddings with an exact, tiled cosine similarity join in PCA space."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    size,
    zeroifnull,
)

from shelfline.llm.arrays import map_groups
from shelfline.llm.components import TILE_LINKS_SCHEMA, summarize_tile, with_components
from shelfline.operators.joins import lookup_join
from shelfline.sources.scratch import Scratch, materialize

# A vector is shuffled once per block it is compared with, so blocks are as large as comfortably
# fits in task memory.
BLOCK_ROWS = 1 << 15
BLOCK_VALUES = 1 << 21

# Width of the grid cells used to bucket the first principal coordinate.
_GRID_CELL_SIZE = 1 / 512
_INITIAL_DIMENSIONS = 16
_PAIRS_PER_BATCH = 1 << 20
# Well above the rounding error from rotation and summation, in double and single precision.
_FLOAT64_TOLERANCE = 1e-9
_FLOAT32_TOLERANCE = 1e-4
_IS_COMPARABLE = """
    id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))
"""


def cluster_similar_embeddings(
    embeddings: DataFrame, threshold: float = 0.98, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the component's smallest id) and `kept` per row.

    Two rows are linked if they have the same `label` and the double-precision cosine similarity of
    their `embedding` is at least `threshold`. Identical vectors are deduplicated by a 64-bit
    fingerprint before comparison. The distinct vectors are partitioned into blocks along the first
    principal axis, which spreads a large label over many tiles (block pairs) and skips blocks too
    far apart on that axis. A block has about `block_rows` vectors, or fewer if it would exceed
    `BLOCK_VALUES` values.

    A row has no links if its id or label is null, or its vector is null, empty or zero or has a
    null or non-finite element. Vectors of different lengths are not linked. Repeated rows are
    treated like any other duplicates. Other columns are ignored.
    """
    rows = embeddings.selectExpr("bigint(vec_id) AS id", "label", "embedding AS vector")
    rows = rows.withColumn(
        "key", expr(f"if({_IS_COMPARABLE}, xxhash64(label, vector), NULL)")
    )
    deduped = rows.filter("key IS NOT NULL").groupBy("key", "label", "vector")
    deduped = materialize(
        deduped.agg(expr("min(id) AS id"), expr("count(*) AS copies"))
    )
    axes = fit_principal_axes(deduped)
    with Scratch(embeddings.sparkSession) as scratch:
        tiles = _assign_tiles(deduped, axes, threshold, block_rows, scratch)
        compare = partial(_compare_tile, axes, threshold)
        links = materialize(
            map_groups(tiles, ["space", "low", "high"], compare, TILE_LINKS_SCHEMA)
        )
    return with_components(rows.select("id", "key"), deduped, links).selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def fit_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Fit an uncentered PCA rotation to the normalized vectors, most significant axis first.

    The fit uses all vectors of the most common length. Other vectors are compared unrotated.
    """
    length_counts = vectors.groupBy(expr("size(vector) AS length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return np.eye(1)
    n_dims = most_common.length

    def sum_second_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        normalized = (
            _normalize_rows(_to_scaled_matrix(batch["vector"])) for batch in batches
        )
        total = sum(
            (matrix.T @ matrix for matrix in normalized), np.zeros((n_dims, n_dims))
        )
        yield pa.record_batch({"cell": np.arange(total.size), "moment": total.ravel()})

    training_vectors = vectors.filter(size("vector") == n_dims).select("vector")
    moments = training_vectors.mapInArrow(
        sum_second_moments, "cell long, moment double"
    )
    moments = moments.groupBy("cell").sum("moment").toArrow().sort_by("cell")
    return np.linalg.eigh(moments[1].to_numpy().reshape(n_dims, n_dims))[1][
        :, ::-1
    ].copy()


def _assign_tiles(
    deduped: DataFrame,
    axes: np.ndarray,
    threshold: float,
    block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Replicate each vector for every block that may contain a match, including its own `block`."""

    @arrow_udf("long")
    def compute_grid_cell(vectors: pa.Array) -> pa.Array:
        cells = np.zeros(len(vectors), np.int64)
        can_project = vectors.value_lengths().to_numpy() == len(axes)
        if can_project.any():
            cells[can_project] = (
                _normalize_rows(_to_scaled_matrix(vectors.filter(can_project)))
                @ axes[:, 0]
                // _GRID_CELL_SIZE
            )
        return pa.array(cells)

    cell_key = ["label", "length", "cell"]
    bucketed = deduped.select(
        "key", "label", size("vector"), compute_grid_cell("vector")
    )
    bucketed = scratch.materialize(bucketed.toDF("key", *cell_key))
    cells = bucketed.groupBy(*cell_key).agg(
        expr("count(*) AS n"), expr("min(key) AS first_key")
    )
    # Unit vectors with cosine similarity t are sqrt(2 - 2t) apart, which bounds any per-axis gap.
    cell_radius = math.ceil(math.sqrt(max(2 - 2 * threshold, 0)) / _GRID_CELL_SIZE) + 1
    cell_window = Window.partitionBy("label", "length").orderBy("cell")

    def count_rows_up_to(offset: int) -> Column:
        frame = cell_window.rangeBetween(Window.unboundedPreceding, offset)
        return zeroifnull(F.sum("n").over(frame))

    cells = cells.withColumns(
        {
            "space": first("first_key").over(cell_window),
            "before": count_rows_up_to(-1),
            "reach_from": count_rows_up_to(-cell_radius - 1),
            "reach_to": count_rows_up_to(cell_radius) - 1,
        }
    )
    block_size = f"least({block_rows}, ceil({BLOCK_VALUES} / length))"
    blocks = lookup_join(bucketed, cells, cell_key).selectExpr(
        "key",
        "space",
        f"(before + pmod(key, n)) DIV {block_size} AS block",
        f"sequence(reach_from DIV {block_size}, reach_to DIV {block_size}) AS others",
    )
    replicated = (
        deduped.drop("label").join(blocks, "key").withColumn("other", explode("others"))
    )
    tile_coords = {"low": least("block", "other"), "high": greatest("block", "other")}
    return replicated.withColumns(tile_coords).drop("other", "others")


def _compare_tile(
    axes: np.ndarray, threshold: float, tile: pa.RecordBatch
) -> pa.RecordBatch:
    return summarize_tile(tile, _iter_tile_links(axes, threshold, tile))


def _iter_tile_links(
    axes: np.ndarray, threshold: float, tile: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the tile's linked pairs, one batch of rows at a time."""
    vectors = _to_scaled_matrix(tile["vector"])
    normalized = _normalize_rows(vectors)
    if normalized.shape[1] == len(axes):
        normalized = normalized @ axes
    # tail_norms[:, k] is the norm of coordinates k onward, which bounds their dot product.
    tail_norms = np.sqrt(
        np.cumsum(np.pad(normalized, [(0, 0), (0, 1)])[:, ::-1] ** 2, axis=1)
    )[:, ::-1]
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left_rows = np.flatnonzero(blocks == low)
    right_rows = np.flatnonzero(blocks == high)
    # Append the tail norm as a last coordinate so one cheap product gives an initial upper bound.
    prefix_dims = min(_INITIAL_DIMENSIONS, normalized.shape[1])
    prefixes = np.column_stack(
        [normalized[:, :prefix_dims], tail_norms[:, prefix_dims]]
    ).astype(np.float32)
    right_prefixes = prefixes[right_rows]
    batch_size = max(_PAIRS_PER_BATCH // max(len(right_rows), 1), 1)
    for start in range(0, len(left_rows), batch_size):
        left_batch = left_rows[start : start + batch_size]
        right_slice = slice(start if low == high else 0, None)
        is_candidate = (
            prefixes[left_batch] @ right_prefixes[right_slice].T
            >= threshold - _FLOAT32_TOLERANCE
        )
        if low == high:
            np.fill_diagonal(is_candidate, False)
        left_batch = left_batch[is_candidate.any(axis=1)]
        right_batch = right_rows[right_slice][is_candidate.any(axis=0)]
        left, right, cosines = _find_candidate_pairs(
            normalized,
            tail_norms,
            left_batch,
            right_batch,
            threshold - _FLOAT64_TOLERANCE,
        )
        is_borderline = cosines < threshold + _FLOAT64_TOLERANCE
        cosines[is_borderline] = _compute_cosine_similarities(
            vectors[left[is_borderline]], vectors[right[is_borderline]]
        )
        is_linked = (cosines >= threshold) & ((left < right) | (low != high))
        if is_linked.any():
            yield left[is_linked], right[is_linked]


def _find_candidate_pairs(
    normalized: np.ndarray,
    tail_norms: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Accumulate dot products incrementally, pruning rows that cannot reach `threshold`."""
    products = np.zeros((len(left), len(right)))
    start = 0
    while start < normalized.shape[1] and products.size:
        end = min(max(2 * start, _INITIAL_DIMENSIONS), normalized.shape[1])
        products += normalized[left, start:end] @ normalized[right, start:end].T
        is_candidate = (
            products + np.outer(tail_norms[left, end], tail_norms[right, end])
            >= threshold
        )
        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        left, right = left[left_mask], right[right_mask]
        products = products[left_mask][:, right_mask]
        start = end
    left_idx, right_idx = np.nonzero(products >= threshold)
    return left[left_idx], right[right_idx], products[left_idx, right_idx]


def _compute_cosine_similarities(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so squares can't overflow."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

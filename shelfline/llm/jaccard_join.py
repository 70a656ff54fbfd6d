"""Link documents by Jaccard similarity of word shingles, using a blocked sparse matrix product.

If A is the set-by-shingle incidence matrix, A times its transpose holds all intersection sizes.
Rows are partitioned into blocks of likely matches, and a tile of the product is computed only if
its two blocks share a prefix shingle. Each tile emits one row per linked set, never one per pair.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, max_by, struct

from shelfline.llm.arrays import factorize, map_groups, sanitize_text
from shelfline.llm.components import TILE_LINKS_SCHEMA, summarize_tile, with_components
from shelfline.llm.incidence import find_candidate_sets, compute_shingle_stats
from shelfline.operators.joins import lookup_join
from shelfline.session import temporary_settings
from shelfline.sources.scratch import Scratch, materialize

BLOCK_ROWS = 1024
MAX_BROADCAST_IDS = 2_000_000

# When sizing blocks, a long document counts as one row per this many entries.
_ENTRIES_PER_ROW = 512
_COLUMNS_PER_BATCH = 1024
_TILE_KEY = ["low_family", "low_slice", "high_family", "high_slice"]
# Without this, the shuffle files for all shingles stay on disk until a later garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def jaccard_join(
    docs: DataFrame,
    shingle_size: int = 5,
    percent: int = 75,
    count_links: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster documents, returning `doc_id`, `n_shingles`, `component_id` and `n_links` per row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's set holds its shingles of
    `shingle_size` words, or a single shingle if it has fewer words. Two rows are linked if their
    Jaccard similarity is at least `percent` percent. No link is missed, barring a 64-bit
    fingerprint collision. `component_id` is the smallest id in the connected component.

    Identical sets are deduplicated before comparison. Counting links among n distinct
    near-duplicates takes O(n^2) work, spread over tiles. If `count_links` is false, `n_links` is
    omitted and sets linked to the same family representative are not compared with each other.

    A row with no words or a null id has no links and uses its own id as `component_id`.
    Repeated rows are treated like any other duplicates. Other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("id"), sanitize_text("text").alias("text")
    )
    stats = materialize(compute_shingle_stats(texts, shingle_size))
    doc_keys = stats.filter("NOT is_shingle").selectExpr(
        "id", "size", "if(size > 0 AND id IS NOT NULL, fingerprint, NULL) AS key"
    )
    sets = doc_keys.filter("key IS NOT NULL").groupBy("key")
    sets = sets.agg(expr("min(id) id"), expr("count(*) copies"), expr("max(size) size"))
    with Scratch(docs.sparkSession) as scratch:
        with temporary_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
            candidates = scratch.materialize(
                find_candidate_sets(texts, stats, sets, shingle_size, percent)
            )
        links = materialize(
            _compute_tile_links(candidates, percent, count_links, block_rows, scratch)
        )
    clustered = with_components(doc_keys, sets, links)
    result = clustered.selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "n_links"
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows that share an id are deduplicated to one. All rows with a null id are kept.
    """
    clustered = jaccard_join(docs, shingle_size, percent, count_links=False).filter(
        "doc_id IS NOT NULL"
    )
    id_status = clustered.groupBy("doc_id").agg(
        expr("bool_or(doc_id = component_id) AS stays"), expr("count(*) AS n_rows")
    )
    affected_ids = materialize(id_status.filter("NOT stays OR n_rows > 1"))
    n_affected, n_repeated = affected_ids.selectExpr(
        "count(*)", "count_if(stays)"
    ).first()
    if n_affected <= MAX_BROADCAST_IDS:
        affected_ids = broadcast(affected_ids)
    unaffected_docs = docs.join(affected_ids, "doc_id", "left_anti").select(docs["*"])
    if not n_repeated:
        return unaffected_docs
    repeated = docs.join(affected_ids.filter("stays"), "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    deduped = repeated.agg(max_by(struct("*"), sanitize_text("text")).alias("document"))
    return unaffected_docs.unionByName(deduped.select("document.*"))


def _compute_tile_links(
    candidates: DataFrame,
    percent: int,
    count_links: bool,
    block_rows: int,
    scratch: Scratch,
) -> DataFrame:
    """Return `TILE_LINKS_SCHEMA` rows for all tiles that may contain a link."""
    prefixes = candidates.selectExpr(
        "key",
        f"greatest(1, size(shared) / {_ENTRIES_PER_ROW}) AS weight",
        "explode(slice(shared, 1, n_leading)) AS shingle",
    )
    # A row's `family` (its blocking key) is the smallest key it shares a prefix shingle with.
    min_keys = prefixes.groupBy("shingle").agg(
        expr("min(key) AS family"), expr("count(*) AS n")
    )
    members = lookup_join(prefixes, min_keys.filter("n > 1"), ["shingle"]).groupBy(
        "key"
    )
    members = members.agg(expr("min(family) AS family"), expr("max(weight) AS weight"))
    if count_links:
        members = members.selectExpr("*", "bigint(NULL) AS id", "bigint(NULL) AS root")
    else:
        members = _link_to_representative(members, candidates, percent)
    members = scratch.materialize(members)

    families = members.groupBy("family").agg(
        expr(f"ceil(sum(weight) / {block_rows}) AS n_slices"),
        expr("count(root) = count(*) OR count(*) = 1 AS is_settled"),
    )
    blocks = lookup_join(members, families, ["family"]).selectExpr(
        "key",
        "family",
        "pmod(xxhash64(key), n_slices) AS slice",
        "n_slices",
        "is_settled",
    )
    prefixes = prefixes.join(scratch.materialize(blocks), "key")
    inverted_index = prefixes.selectExpr(
        "shingle", "family other", "n_slices other_slices"
    ).distinct()
    # Replicate a row only to families that share a prefix shingle with that specific row.
    replicated = lookup_join(prefixes, inverted_index, ["shingle"]).filter(
        "family != other OR NOT is_settled"
    )
    replicated = replicated.select(
        "key", "family", "slice", "other", "other_slices"
    ).distinct()
    replicated = replicated.withColumn(
        "other_slice", expr("explode(sequence(0, other_slices - 1))")
    )
    block = "array(family, slice)"
    other_block = "array(other, other_slice)"
    tile_coords = [
        f"{func}({block}, {other_block})[{i}]"
        for func in ("least", "greatest")
        for i in (0, 1)
    ]
    replicated = replicated.selectExpr(
        "key", f"{block} <= {other_block}", f"{block} >= {other_block}", *tile_coords
    )
    tiles = candidates.join(
        replicated.toDF("key", "is_left", "is_right", *_TILE_KEY), "key"
    )
    tile_links = map_groups(
        tiles, _TILE_KEY, partial(_compare_tile, percent), TILE_LINKS_SCHEMA
    )
    root_links = members.filter("root IS NOT NULL").selectExpr(
        "key", "id", "root", "0L AS n_links"
    )
    return tile_links.unionByName(root_links)


def _link_to_representative(
    members: DataFrame, candidates: DataFrame, percent: int
) -> DataFrame:
    """Set `root` to the family representative's id for members that are linked to it.

    The representative is the set whose key is `family`. Unmatched members move to a separate family.
    """
    representatives = candidates.selectExpr(
        "key family", "id first_id", "size first_size", "shared first_shared"
    )
    overlap = "size(array_intersect(shared, first_shared))"
    is_linked = f"{100 + percent}L * {overlap} >= {percent} * (size + first_size)"
    compared = lookup_join(
        members.join(candidates, "key"), representatives, ["family"]
    ).selectExpr(
        "key", "family", "weight", "id", f"if({is_linked}, first_id, NULL) AS root"
    )
    return compared.withColumn("family", expr("nvl2(root, family, ~family)"))


def _compare_tile(percent: int, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Accumulate overlaps in column batches, pruning rows that can no longer reach the threshold."""
    is_left, is_right = (np.asarray(tile[side]) for side in ("is_left", "is_right"))
    rows = np.repeat(np.arange(len(tile)), tile["shared"].value_lengths().to_numpy())
    _, columns = factorize(tile["shared"].flatten().to_numpy())
    on_left, on_right = (
        np.bincount(columns, side[rows]) > 0 for side in (is_left, is_right)
    )
    is_shared = on_left & on_right & (np.bincount(columns) > 1)
    rows, columns = (
        rows[is_shared[columns]],
        (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]],
    )

    left = np.flatnonzero(is_left)
    right = np.flatnonzero(is_right)
    sizes = tile["size"].to_numpy()
    overlap_needed = -(-percent * (sizes[left, None] + sizes[right]) // (100 + percent))
    remaining = np.bincount(rows, minlength=len(tile))
    batch_ids, offsets = np.divmod(columns, _COLUMNS_PER_BATCH)
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        is_candidate = (overlap_needed <= remaining[left, None]) & (
            overlap_needed <= remaining[right]
        )
        if not is_candidate.any():
            break
        left_mask = is_candidate.any(axis=1)
        right_mask = is_candidate.any(axis=0)
        left, right = left[left_mask], right[right_mask]
        in_batch = batch_ids == batch_id
        matrix = np.zeros((len(tile), _COLUMNS_PER_BATCH), np.float32)
        matrix[rows[in_batch], offsets[in_batch]] = 1
        overlaps = (matrix[left] @ matrix[right].T).astype(np.int32)
        overlap_needed = overlap_needed[left_mask][:, right_mask] - overlaps
        remaining -= np.bincount(rows[in_batch], minlength=len(tile))

    left_idx, right_idx = np.nonzero(overlap_needed <= 0)
    left, right = left[left_idx], right[right_idx]
    # Deduplicate pairs: in a diagonal tile every row is on both sides, so each pair appears twice.
    pair_mask = ~is_right[left] | (left < right)
    return summarize_tile(tile, [(left[pair_mask], right[pair_mask])])

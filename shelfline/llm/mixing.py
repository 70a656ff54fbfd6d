"""Mix sources to target weights by pivotal dependent rounding, using only DataFrame operations.

All documents in a source have the same fractional expected copy count. Fractional parts are randomly
redistributed within pairs until one count is an integer (Deville and Tillé, 1998). Each step
preserves the pair's word total, so a source's only error comes from rounding its last fraction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    get,
    least,
    lit,
    regexp_count,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from shelfline.operators.joins import lookup_join
from shelfline.sources.scratch import Scratch, materialize

# Number of unrounded fractions combined per node of the reduction tree (an average for leaves).
FAN_IN = 32

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Return a column that maps each source to its entry in `weights`, defaulting to 0."""
    cases = [
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(0))


def assign_cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit(list(weights)), source_index % len(weights))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and `taken` per row.

    Sizes are in words. `budget` times the total word count is allocated to sources by `weight`, an
    expression over the table of distinct `source` values. Each target is capped at `max_copies`
    times the source size, and the excess is redistributed. A source's sampled word count is within
    half a document of its target. The result depends on `seed`, but not on partitioning or order.

    Null is a valid source and id. Documents without words get no copies. Rows with the same id,
    source and size are sampled together, as one document of their combined size.
    """
    units = docs.groupBy("doc_id", "source", _size().alias("size")).agg(
        expr("count(*) n_rows")
    )
    with Scratch(docs.sparkSession) as scratch:
        units = scratch.materialize(units)
        sources = materialize(
            _compute_source_targets(units, weight, budget, max_copies)
        )
        rate = expr("if(size = 0, 0D, target / source_size)")
        allocations = lookup_join(units, sources, ["source"]).withColumns(
            {"copies": floor(rate), "fraction": rate - floor(rate)}
        )
        n_leaves = sources.agg(F.max("n_leaves")).first()[0] or 1
        rounded = _apply_dependent_rounding(
            allocations.filter("fraction > 0"), n_leaves, seed, scratch
        )
        copy_counts = materialize(
            allocations.filter("fraction = 0").select(*rounded.columns).union(rounded)
        )
    rows = copy_counts.withColumn("row", expr("explode(sequence(1, n_rows))"))
    return lookup_join(rows, sources, ["source"]).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs`, unchanged, according to its copy count from `plan_mix`."""
    join_keys = ["doc_id", "source", "size"]
    rows = docs.select(
        struct("*").alias("document"), "doc_id", "source", _size().alias("size")
    )
    sampled = lookup_join(
        rows,
        plan.filter("copies > 0").select(*join_keys, "copies").distinct(),
        join_keys,
    )
    return sampled.withColumn("copy", expr("explode(sequence(1, copies))")).select(
        "document.*"
    )


def _size() -> Column:
    return regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN)).cast("long")


def _compute_source_targets(
    units: DataFrame, weight: Column, budget: float, max_copies: int
) -> DataFrame:
    """Compute target word counts by water-filling, returning one row per source.

    Sources saturate in order of cap / weight. Assuming the first k are saturated gives a lower
    bound on the level for the rest, which is exact for the true k, so take the maximum over k.
    """
    sources = units.groupBy("source").agg(
        expr("sum(size * n_rows) AS source_size"),
        expr(f"ceil(count(*) / {FAN_IN}) n_leaves"),
    )
    cap = col("source_size") * max_copies
    sources = sources.withColumn("weight", weight.cast("double"))
    saturation_order = Window.orderBy(
        try_divide(cap, "weight").asc_nulls_last(), "source"
    )
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = F.sum("source_size").over(all_rows) * budget - zeroifnull(
        F.sum(cap).over(preceding)
    )
    remaining_weight = F.sum("weight").over(all_rows) - zeroifnull(
        F.sum("weight").over(preceding)
    )
    levels = sources.withColumn("level", try_divide(remaining_words, remaining_weight))
    uncapped_target = zeroifnull(F.max("level").over(all_rows) * col("weight"))
    return levels.select(
        "source", "source_size", "n_leaves", least(cap, uncapped_target).alias("target")
    )


def _apply_dependent_rounding(
    allocations: DataFrame, n_leaves: int, seed: int, scratch: Scratch
) -> DataFrame:
    """Round by tree reduction: each node rounds all but one fraction and passes it to its parent."""
    pending = allocations.selectExpr(
        "source",
        f"pmod(xxhash64({seed}, doc_id, size), n_leaves) AS node",
        "size * n_rows AS words",
        "doc_id",
        "size",
        "n_rows",
        "copies",
        "fraction * size * n_rows AS mass",
    )
    fields = pending.columns[2:]
    rounded = []
    while not rounded or FAN_IN ** (len(rounded) - 1) < n_leaves:
        random_draw = expr(
            f"xxhash64({seed}, {len(rounded)}, doc_id, size) / pow(2, 64) + 0.5 AS coin"
        )
        # Pair long documents first, so the remaining fraction tends to belong to a short one.
        members = sort_array(collect_list(struct(*fields, random_draw)), asc=False)
        nodes = pending.groupBy("source", "node").agg(members.alias("members"))
        initial_state = expr(
            "named_struct('open', members[0], 'settled', slice(members, 1, 0))"
        )
        others = expr("slice(members, 2, size(members))")
        nodes = nodes.select(
            "source",
            "node",
            aggregate(others, initial_state, _round_pair).alias("result"),
        )
        nodes = scratch.materialize(nodes)
        rounded.append(nodes.selectExpr("source", "inline(result.settled)"))
        pending = nodes.selectExpr(
            "source", f"node DIV {FAN_IN} AS node", "result.open.*"
        )
    roots = pending.withColumn("copies", expr("copies + int(mass * 2 >= words)"))
    output_columns = ["doc_id", "source", "size", "n_rows", "copies"]
    return reduce(
        DataFrame.union, (df.select(output_columns) for df in [*rounded, roots])
    )


def _round_pair(state: Column, other: Column) -> Column:
    """Apply one unbiased pivotal step, giving the pair's mass to one document up to its size."""
    current = state["open"]
    mass = current["mass"] + other["mass"]
    max_mass = least(current["words"], mass)
    min_mass = mass - least(other["words"], mass)
    current_wins = other["coin"] * (max_mass - min_mass) < current["mass"] - min_mass
    winner = when(current_wins, current).otherwise(other)
    loser = when(current_wins, other).otherwise(current)
    rounds_up = mass >= winner["words"]
    rounded = when(
        rounds_up, winner.withField("copies", winner["copies"] + 1)
    ).otherwise(loser)
    residual_mass = when(rounds_up, mass - winner["words"]).otherwise(mass)
    pending = when(rounds_up, loser).otherwise(winner).withField("mass", residual_mass)
    return struct(
        pending.alias("open"), concat(state["settled"], array(rounded)).alias("settled")
    )

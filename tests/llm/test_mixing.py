"""Tests for source mixing against reference water-filling and dependent rounding properties."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import avg, lit

from shelfline.llm import stages
from shelfline.llm.mixing import assign_weights_by_name, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    collect_records,
    split_words,
)
from tests.support import assert_dataframes_equal, table

COLUMNS = "doc_id bigint, source string, text string"


def reference_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}
    capped: dict = {}
    while True:
        active = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        level = (1.5 * sizes.total() - sum(capped.values())) / sum(active.values())
        over_cap = {
            s: 2 * sizes[s]
            for s, weight in active.items()
            if weight * level > 2 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weight * level for source, weight in active.items()
            }
        capped |= over_cap


def test_each_source_is_within_half_a_document_of_target(spark):
    rng = random.Random(1)
    sources = ["hot"] * 1500 + ["B"] * 40 + ["a"] * 700 + ["é"] * 300 + [None] * 500
    rows = [(n, source, "w " * rng.randint(1, 60)) for n, source in enumerate(sources)]
    rows += [(-n - 1, "odd", text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "blank", None)
    ]
    docs = table(spark, COLUMNS, rows)
    plan = stages.plan_source_mix(docs)
    sizes, sampled_sizes = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    plan_rows = collect_records(plan)
    assert {r["doc_id"]: r["size"] for r in plan_rows} == {
        n: len(split_words(t)) for n, _, t in rows
    }
    for row in plan_rows:
        source = row["source"]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert (
            not row["size"] or abs(row["copies"] - targets[source] / sizes[source]) < 1
        )
        sampled_sizes[source] += row["taken"]
    assert all(
        abs(sampled_sizes[source] - target) <= 30 for source, target in targets.items()
    )
    assert_dataframes_equal(stages.plan_source_mix(docs.repartition(5)), plan)
    assert "Python" not in get_physical_plan(plan)


def test_sampling_rate_is_independent_of_document_length(spark):
    rows = [(n, "only", "w " * (1, 5, 40)[n % 3]) for n in range(6000)] + [
        (-1, "unnamed", "w")
    ]
    plan = plan_mix(
        table(spark, COLUMNS, rows), assign_weights_by_name({"only": 1}), budget=0.3
    )
    rates = collect_records(
        plan.groupBy("source", "size").agg(avg("copies").alias("rate")), "source"
    )
    assert [row["rate"] for row in rates] == pytest.approx([0.3, 0.3, 0.3, 0], abs=0.04)


def test_mix_replicates_rows_and_preserves_input_columns(spark):
    rows = [(1, "a", "x y")] * 3 + [
        (None, None, "z"),
        (2, "b", None),
        (3, "b", "p q r s t u"),
    ]
    docs = table(spark, COLUMNS, rows).withColumns(
        {"size": lit("big"), "copies": lit(9)}
    )
    mixed = stages.mix_sources(docs)
    expected: Counter = Counter()
    for row in collect_records(stages.plan_source_mix(docs)):
        expected[row["doc_id"], "big", 9] += row["copies"]
    assert mixed.columns == docs.columns
    assert (
        Counter((r["doc_id"], r["size"], r["copies"]) for r in collect_records(mixed))
        == +expected
    )
    assert expected[1, "big", 9] == 6


def test_empty_input_returns_empty_mix(spark):
    assert stages.mix_sources(table(spark, COLUMNS, [])).count() == 0

"""Tests for sequence packing, including an exact round trip against the tokenizers library."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shelfline.llm import stages
from shelfline.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from shelfline.llm.tables import resolve_tokenizer_path
from shelfline.llm.window_plan import non_negative_least_squares, plan_windows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_records,
)
from tests.support import fail_first_task_attempt, table

WORD_BPE = "word_bpe_49k.json"


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed * 3) for seed in range(60)),
        generate_text(0, 20_000),
    ]
    pieces = tokenize_and_split(
        fail_first_task_attempt(make_documents_df(spark, texts)),
        resolve_tokenizer_path(name),
        2,
        256,
    )
    packed = pack_pieces(pieces, 256, bins=64)
    sequences = collect_records(assemble_sequences(packed, 7, 256), "sequence_id")
    assert [row["sequence_id"] for row in sequences] == list(range(len(sequences)))
    ids = [np.frombuffer(row["ids"], "<u4").tolist() for row in sequences]
    for row, token_ids in zip(sequences, ids):
        n_pads = 0 if row["n_tokens"].bit_count() == 1 else 256 - row["n_tokens"]
        assert row["n_tokens"] <= 256 and token_ids[row["n_tokens"] :] == [7] * n_pads
    rebuilt: list[list[int]] = [[] for _ in texts]
    for piece in collect_records(packed, "doc_id", "start"):
        assert piece["start"] == len(rebuilt[piece["doc_id"]])
        rebuilt[piece["doc_id"]] += ids[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ]
    assert rebuilt == reference_token_ids(name, texts)
    assert sum(map(len, rebuilt)) > 0.99 * 256 * len(sequences)


def test_null_ids_and_duplicate_rows_get_distinct_offsets(spark):
    docs = table(
        spark, "doc_id bigint, text string", [(1, "a copy")] * 50 + [(None, "a copy")]
    )
    pieces = collect_records(
        stages.pack_corpus(docs.withColumn("length", lit("clash"))), "offset"
    )
    (ids,) = reference_token_ids(WORD_BPE, ["a copy"])
    assert [piece["offset"] for piece in pieces] == [n * len(ids) for n in range(51)]
    assert {piece["ids_crc32"] for piece in pieces} == {
        zlib.crc32(np.array(ids, "<u4"))
    }


def test_equal_length_pieces_are_numbered_contiguously_across_partitions(spark):
    pieces = spark.range(6000).selectExpr(
        "id AS doc_id", "0L AS start", "2048L AS length"
    )
    positions = pack_pieces(pieces).select("sequence_id", "offset").collect()
    assert sorted(positions) == [
        (n, offset) for n in range(3000) for offset in (0, 2048)
    ]


def test_empty_input_returns_no_pieces(spark):
    assert stages.pack_corpus(make_documents_df(spark, [])).count() == 0


def test_rejects_piece_longer_than_window(spark):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(
            table(spark, "doc_id bigint, start bigint, length bigint", [(1, 0, 9)]), 8
        )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 100), st.integers(1, 10**9)), st.integers(1, 100))
def test_plan_allocates_one_slot_per_piece(histogram, bins):
    slot_counts: Counter = Counter()
    for layout in plan_windows(histogram, 100, 3, bins):
        assert sum(length * n for length, n in layout.runs) == 100 - layout.free <= 100
        for length, n in layout.runs:
            slot_counts[length] += n * layout.repeats
    assert slot_counts == Counter(histogram)


def test_nnls_packing_uses_fewer_windows_than_greedy():
    histogram = {51: 600, 27: 600, 22: 600, 45: 600, 30: 600, 25: 600}
    nnls_plan, greedy_plan = (
        plan_windows(histogram, 100, depth, 100) for depth in (3, 1)
    )
    assert sum(layout.repeats for layout in nnls_plan) == 1200
    assert sum(layout.repeats for layout in greedy_plan) > 1200


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.random((12, 40))
    target = rng.normal(1, 2, 12)
    solution = non_negative_least_squares(matrix, target)
    neg_grad = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_grad.max() < 1e-6
        and np.abs(neg_grad * solution).max() < 1e-6
    )

"""Tests for token counts against the tokenizers library."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shelfline.llm import segments
from shelfline.llm.tables import resolve_tokenizer_path
from shelfline.llm.token_counts import count_merges, with_token_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_text,
)
from tests.support import assert_rows_equal

BYTE_BPE = "byte_bpe_50k.json"


def test_counts_match_reference_tokenizer(spark, data_root):
    rng = random.Random(8)
    fragments = [
        *"   \n\n\t\r..,,'aes1é\xa0\u2003\x85\x1c!",
        "the",
        "'ll",
        "<|endoftext|>",
        "🙂",
    ]
    texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        generate_text(1, 30_000).replace(" ", ""),
        generate_text(2, 400_000),
    ]
    docs = make_documents_df(spark, texts).withColumn("n_tokens", lit("clash"))
    counts = with_token_counts(docs, resolve_tokenizer_path(BYTE_BPE))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    expected = [
        (n, len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False)))
        for n, text in enumerate(text or "" for text in texts)
    ]
    assert_rows_equal(counts.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert "Exchange" not in get_physical_plan(counts)


@pytest.mark.parametrize("texts", [[], [None], ["", ""]])
def test_handles_empty_and_null_input(spark, texts):
    counts = with_token_counts(
        make_documents_df(spark, texts), resolve_tokenizer_path(BYTE_BPE)
    )
    assert_rows_equal(counts.select("n_bytes", "n_tokens"), [(0, 0)] * len(texts))


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert count_merges("abc", {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    assert count_merges("aaab", {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_merges("", {}) == 0


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="plain byte-level"):
        with_token_counts(
            make_documents_df(spark, ["a"]), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_cache_returns_correct_results_across_evictions(monkeypatch):
    monkeypatch.setattr(segments, "CACHE_BYTES", 5000)
    cache = segments.SegmentCache(lambda batch: [s.upper() for s in batch], pa.string())
    for seed in range(20):
        texts = [generate_text(seed, 60), "", generate_text(seed + 1, 60)]
        results = cache.map(pa.array(texts)).to_pylist()
        assert ["".join(parts) for parts in results] == [text.upper() for text in texts]

"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql.functions import lit

from shelfline.llm import queries, stages
from shelfline.llm.randomness import (
    ALPHABETS,
    chi_squared_tail,
    infer_encoding,
    randomness_p_value,
)
from shelfline.llm.secret_scan import compute_randomness_cutoffs, with_secrets
from shelfline.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_records,
)
from tests.support import add_file, assert_rows_equal, table

HEX = "9f3a61c07be2d5480ac1e7b39d02f6c8"


def random_tokens(encoding: str, length: int, count: int) -> list[str]:
    rng = random.Random(length)
    return ["".join(rng.choices(ALPHABETS[encoding], k=length)) for _ in range(count)]


def test_known_patterns_report_counts_and_code_point_offsets(spark, tmp_path):
    cases = {
        f'🙂 TOKEN = "{HEX}"': "assign:2:43,hex:11:43",
        "api_key:abcde ApiKey'='abcdef": "assign:14:29",
        "secret=token = abcdefgh": "",
        "to\N{KELVIN SIGN}en=abcdefgh": "",
        f"AKIA{'A' * 15} AKIA{'A' * 16}": "access:20:40",
        f"{'a' * 23} {'a' * 24}": "hex:24:48",
        None: "",
    }
    add_file(
        tmp_path,
        DOCUMENTS,
        [{"doc_id": n, "text": text} for n, text in enumerate(cases)],
    )
    for row, spans in zip(
        collect_records(queries.find_secret_spans(spark, tmp_path), "doc_id"),
        cases.values(),
    ):
        assert row["spans"] == spans
        assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == spans.count(kind)
            for kind in ("assign", "access", "hex")
        )


def test_detects_random_tokens_and_ignores_ordinary_text(spark):
    formats = [
        ("base62", 32),
        ("base64", 40),
        ("base32", 26),
        ("hex_upper", 32),
        ("base64_url", 22),
    ]
    keys = [
        key
        for encoding, length in formats
        for key in random_tokens(encoding, length, 100)
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        "Donaudampfschifffahrtsgesellschaft INTERNATIONALIZATION getUserNameFromDatabaseRecord",
        "see /docs/reference/2022/getting-started-with-tables and my_long_variable_name_2",
        "4000123456789010 000000000000000000000000000000000X ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    ]
    texts = [*(f"use {key} here" for key in keys), *clean_texts]
    detected = [
        row["secrets"]
        for row in collect_records(
            with_secrets(make_documents_df(spark, texts)), "doc_id"
        )
    ]
    key_spans = [[{"kind": "random", "start": 4, "end": 4 + len(key)}] for key in keys]
    assert sum(
        actual == expected for actual, expected in zip(detected, key_spans)
    ) >= 0.97 * len(keys)
    assert not [
        span
        for spans in detected[len(keys) :]
        for span in spans
        if span["kind"] == "random"
    ]


def test_cutoff_increases_only_for_lengths_dominated_by_non_random_tokens(spark):
    names = [
        generate_text(seed, 9).title().replace(" ", "")[:16] for seed in range(600)
    ]
    texts = names + random_tokens("base62", 16, 50) + random_tokens("base62", 40, 300)
    cutoffs = compute_randomness_cutoffs(make_documents_df(spark, texts), 0.05)
    assert cutoffs["base62/8"] >= 0.1 and cutoffs["base62/10"] == 0.005


def test_redaction_preserves_all_rows_and_columns(spark):
    rows = [
        (1, f'a token="{HEX}" b {HEX}', 7),
        (None, None, None),
        *[(2, "clean", 9)] * 2,
    ]
    docs = table(spark, "doc_id bigint, text string, n_chars bigint", rows)
    redacted = stages.redact_secrets(docs.withColumn("secrets", lit("mine")))
    expected = [(1, 'a [REDACTED]" b [REDACTED]', 26), *rows[1:]]
    assert_rows_equal(redacted, [(*row, "mine") for row in expected])
    assert stages.redact_secrets(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "token",
    ["0123456789abcdef" * 2, "0f1e2d3c4b5a6978" * 2, "a1a1a1b2a1a1b2b2a1a1b2a1"],
)
def test_sequential_alternating_and_skewed_tokens_fail_randomness_tests(token):
    assert randomness_p_value(token, infer_encoding(token)) < 0.005


@pytest.mark.parametrize(
    ("statistic", "freedom"), [(3.841, 1), (5.991, 2), (24.996, 15)]
)
def test_chi_squared_tail_matches_published_critical_values(statistic, freedom):
    assert chi_squared_tail(statistic, freedom) == pytest.approx(0.05, abs=1e-4)

"""End-to-end pipeline tests on a small synthetic corpus with one case per stage."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from shelfline.llm.tables import DOCUMENTS
from shelfline.sources.scratch import materialize
from tests.llm.corpus import generate_text, collect_records
from tests.support import add_file, make_df


def test_each_stage_consumes_previous_stage_output(spark):
    texts = [generate_text(n, 100) for n in range(40)]
    # The password is a fake test value.
    texts += [
        None,
        "12 34",
        texts[0],
        f"{texts[1]} more",
        f"{generate_text(50, 90)} password=hunter22",
    ]
    rows = [
        {"doc_id": n, "text": text, "lang": "en", "source": [None, "a", "b"][n % 3]}
        for n, text in enumerate(texts)
    ]
    docs = make_df(spark, DOCUMENTS, [*rows, rows[5]])
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == make_df(spark, DOCUMENTS, []).dtypes
        docs = materialize(stage(spark, docs, "unused"))
        results.append(collect_records(docs, "doc_id"))
    filtered, deduplicated, redacted, mixed, packed = (
        [row["doc_id"] for row in r] for r in results
    )
    assert filtered == sorted([*range(40), 5, 42, 43, 44])
    assert deduplicated == redacted == [*range(40), 44]
    assert [row["text"] for row in results[2]] == [
        *texts[:40],
        f"{generate_text(50, 90)} [REDACTED]",
    ]
    assert (
        abs(len(mixed) - 1.5 * len(redacted)) <= 2 and max(Counter(mixed).values()) == 2
    )
    assert packed == mixed


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    add_file(tmp_path, DOCUMENTS, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

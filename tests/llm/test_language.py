"""Tests for language identification on held-out documents and synthetic languages."""

from __future__ import annotations

import unicodedata
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from shelfline.llm import language, queries, stages
from shelfline.llm.language import fit_prototypes, with_language
from shelfline.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_records,
)
from tests.support import add_file, assert_rows_equal, table

COLUMNS = "doc_id bigint, lang string, text string"
SYLLABLES = {
    "aa": "th an er on ing",
    "bb": "sch ein ung ü keit",
    "cc": "да не при ост ый",
}
LABELLED = [
    (n, lang, generate_text(n, 100, SYLLABLES[lang]))
    for n, lang in enumerate(list(SYLLABLES) * 5)
]


def reference_trigrams(text: str | None) -> Counter:
    categories = {
        character: unicodedata.category(character)[0] for character in text or ""
    }
    if "L" not in categories.values():
        return Counter()
    words = "".join(
        c.lower()[0] if categories[c] in "LM" else " " for c in text
    ).split()
    code_points = list(map(ord, "\0".join(["", *words, ""])))
    return Counter(
        a << 42 | b << 21 | c
        for a, b, c in zip(code_points, code_points[1:], code_points[2:])
    )


def reference_profile(counts: Counter, dimensions: int) -> np.ndarray:
    vectors = 1.0 - 2 * language._bind_trigram_vectors(
        np.array(list(counts), np.int64), dimensions
    )
    bundle = np.rint(16 * np.sqrt(list(counts.values()))) @ vectors
    return bundle / max(np.linalg.norm(bundle), 1)


def test_predicts_language_of_held_out_documents(spark, data_root):
    folder = data_root / "sf0.01"
    predictions_df = queries.predict_languages(spark, folder)
    rows = collect_records(
        predictions_df.join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    )
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    assert (
        np.mean([row["lang"] == row["lang_pred"] for row in rows if row["held_out"]])
        > 0.98
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    rows = [
        {
            "doc_id": n,
            "lang": "leak" if zlib.crc32(b"%d" % n) % 4 == 2 else None,
            "text": text,
        }
        for n, _, text in LABELLED
    ]
    add_file(tmp_path, DOCUMENTS, rows)
    predictions_df = queries.predict_languages(spark, tmp_path)
    assert_rows_equal(
        predictions_df.select("lang_pred", "score").distinct(), [("und", 0.0)]
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark):
    invalid_rows = [(None, None, "x"), (1, "dd", None), (2, "ee", "1")]
    train_df = table(spark, COLUMNS, LABELLED + invalid_rows)
    prototypes = fit_prototypes(train_df)
    assert prototypes.languages == ["aa", "bb", "cc"]
    assert np.array_equal(
        prototypes.profiles, fit_prototypes(train_df.repartition(5)).profiles
    )
    mostly_bb = f"{generate_text(1, 300, SYLLABLES['aa'])} {generate_text(2, 200_000, SYLLABLES['bb'])}"
    texts = [
        mostly_bb,
        "ПРИДА, 1 НЕОСТ!",
        "прида неост",
        None,
        "",
        "12 + 3 🙂",
        "\u0301",
    ]
    docs_df = make_documents_df(spark, texts).withColumn("score", lit("clash"))
    rows = collect_records(with_language(docs_df, prototypes), "doc_id")
    assert [row["lang_pred"] for row in rows] == ["bb", "cc", "cc", *["und"] * 4]
    assert rows[1]["score"] == rows[2]["score"] and not any(
        row["score"] for row in rows[3:]
    )


def test_ties_resolve_to_first_language_alphabetically(spark):
    docs_df = table(spark, COLUMNS, [(1, "zz", "same words"), (2, "yy", "same words")])
    for row in collect_records(with_language(docs_df, fit_prototypes(docs_df))):
        assert (row["lang_pred"], row["score"]) == ("yy", pytest.approx(1))


def test_filter_drops_only_texts_in_unknown_languages(spark):
    known_rows = [
        *LABELLED,
        LABELLED[0],
        (None, None, generate_text(77, 12, SYLLABLES["aa"])),
    ]
    unknown_rows = [
        (90, None, generate_text(3, 80, "γα το κη λυ")),
        (91, "aa", None),
        (92, "aa", "1 2 3"),
    ]
    docs_df = table(spark, COLUMNS, known_rows + unknown_rows).withColumn(
        "score", lit(-1)
    )
    assert_rows_equal(
        stages.filter_known_languages(docs_df), [(*row, -1) for row in known_rows]
    )
    assert stages.filter_known_languages(docs_df.filter("lang IS NULL")).count() == 2
    assert stages.filter_known_languages(docs_df.limit(0)).count() == 0


@pytest.mark.parametrize("n_ideographs", [3, 3000])
def test_profiles_and_scores_match_reference_on_edge_cases_and_duplicates(
    spark, n_ideographs
):
    # With a large alphabet, this synthetic text has thousands of trigrams that occur only once.
    ideographs = generate_text(
        4, 3000, " ".join(chr(0x4E00 + n) for n in range(n_ideographs))
    )
    edge_case_rows = [
        (None, "aa", text) for text in [*EDGE_CASE_TEXTS, "\u0301", "b", "ab " * 5000]
    ]
    rows = [
        *LABELLED,
        *edge_case_rows,
        *LABELLED[:4],
        (1, "dd", ideographs),
        (1, None, "no label"),
    ]
    docs_df = table(spark, COLUMNS, rows).coalesce(1)
    prototypes = fit_prototypes(docs_df, 128)
    assert prototypes.languages == ["aa", "bb", "cc", "dd"]
    for label, profile in zip(*prototypes):
        counts = sum(
            (reference_trigrams(text) for _, lang, text in rows if lang == label),
            Counter(),
        )
        assert profile == pytest.approx(reference_profile(counts, 128), abs=1e-12)

    def predict_language(text: str | None) -> tuple[str, float]:
        similarities = np.round(
            prototypes.profiles @ reference_profile(reference_trigrams(text), 128), 9
        )
        label = (
            prototypes.languages[similarities.argmax()]
            if reference_trigrams(text)
            else "und"
        )
        return label, max(float(similarities.max()), 0.0)

    assert_rows_equal(
        with_language(docs_df, prototypes),
        [(*row, *predict_language(row[2])) for row in rows],
    )


def test_matrix_product_includes_only_common_trigrams(monkeypatch):
    common_trigrams = []
    monkeypatch.setattr(
        language,
        "_subtract_common",
        lambda _, trigrams, *__: common_trigrams.extend(trigrams),
    )
    # All 100 texts share trigram 0, and each also has 50 unique trigrams.
    codes = np.maximum(np.arange(-99, 5001), 0)
    doc_indices = np.arange(5100) % 100
    language._bundle_trigram_vectors(
        np.arange(5001), codes, doc_indices, np.ones(5100), 100, 64
    )
    assert common_trigrams == [0]


@pytest.mark.parametrize("n_letters", [0, 1, 3, 4, 24, 25, 255, 256, 1023, 1024])
def test_counts_trigrams_per_group_for_any_alphabet_size(n_letters):
    word = "".join(chr(0x20000 + n) for n in range(n_letters))
    texts = [
        word,
        "",
        f"{word[::-1]}, {word}",
        "1 2",
        word[-1:] * 4,
        word[:1],
        word[:1],
    ]
    group_ids = [0, 1, 0, 2, 3, 2, 2]
    trigrams, codes, actual_group_ids, counts = language._count_trigrams(
        pa.array(texts), np.array(group_ids)
    )
    expected = Counter()
    for text, group_id in zip(texts, group_ids):
        expected.update(
            {(trigram, group_id): n for trigram, n in reference_trigrams(text).items()}
        )
    assert sorted(zip(zip(trigrams[codes], actual_group_ids), counts)) == sorted(
        expected.items()
    )

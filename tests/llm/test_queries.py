"""Tests for corpus queries on sample tables: output columns, and reference SQL where available."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from shelfline.llm import plain_sql, queries
from tests.support import assert_dataframes_equal, run_duckdb


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.similar_documents, plain_sql.SIMILAR_DOCUMENTS_SQL),
        (queries.similar_embeddings, plain_sql.SIMILAR_EMBEDDINGS_SQL),
    ],
    ids=["documents", "embeddings"],
)
def test_groups_match_reference_sql(spark, data_root, query, statement):
    data_dir = str(data_root / "sf0.01")
    assert_dataframes_equal(query(spark, data_dir), run_duckdb(statement, data_dir))


@pytest.mark.parametrize(
    ("query", "table", "columns"),
    [
        (
            queries.source_mix,
            "documents",
            "doc_id size source_size target taken copies",
        ),
        (queries.url_verdicts, "pages", "page_id host path rule verdict blocked_alias"),
        (queries.token_counts, "documents", "doc_id n_bytes n_tokens over_limit"),
        (
            queries.quality_verdicts,
            "documents",
            """doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words
            base_failed kept anomaly""",
        ),
    ],
)
def test_returns_one_row_per_input_row(spark, data_root, query, table, columns):
    data_dir = data_root / "sf0.001"
    result = query(spark, str(data_dir)).toArrow()
    assert result.column_names == columns.split()
    assert result[0].sort() == pq.read_table(data_dir / f"{table}.parquet")[0].sort()

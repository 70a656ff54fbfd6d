"""Synthetic test documents and reference implementations of logic shared by several operators."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.support import table

# Texts that tend to expose tokenization, counting or encoding bugs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "a",
    "  two  words\n\n",
    "It's 12,345.6 o'clock, isn't it?  We'll see...\r\n\r\n  Done.",
    "no\xa0break \xa0 here\u2003 \u2028 \x85 \x1c \x00 end ",
    "Ünïcödé e\u0301 \u0301 ΟΔΟΣ İstanbul 日本語のテキスト 👩‍👩‍👧 🙂",
    "a<|endoftext|>b  <|endoftext|> <|startoftext|>\n<|ENDOFTEXT|><|endoftext",
    "x" * 3000 + " " * 500 + "=" * 2001,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "th an er on re in ed ing st ou ea ble"
) -> str:
    """Generate `n_words` pseudo-words from randomly chosen syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a DataFrame of `texts` with sequential `doc_id` values starting at 0."""
    return table(spark, "doc_id bigint, text string", enumerate(texts)).coalesce(3)


def collect_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    arrow_table: pa.Table = df.toArrow()
    return (
        arrow_table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else arrow_table
    ).to_pylist()


def reference_connected_components(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node in `edges` to the smallest node in its connected component."""
    components: dict = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

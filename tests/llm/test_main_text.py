"""Tests for main text extraction on synthetic pages with known article text."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from html import unescape

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shelfline.llm import queries
from shelfline.llm.host_repeats import count_pages_per_ngram
from shelfline.llm.main_text import extract_main_text
from shelfline.llm.page_blocks import content_blocks
from tests.llm.corpus import get_physical_plan, generate_text, collect_records
from tests.support import assert_rows_equal, fail_first_task_attempt, table


def extract_texts(spark, pages, **options) -> list[str]:
    rows = [(n, *page) for n, page in enumerate(pages)]
    df = table(spark, "page_id bigint, url string, html string", rows)
    df = fail_first_task_attempt(df).withColumns({"text": lit(1), "host": lit(2)})
    return [
        row["text"]
        for row in collect_records(extract_main_text(df, **options), "page_id")
    ]


def make_non_semantic_page(text: str, site_id: int = 0) -> str:
    """Build a page whose markup does not distinguish boilerplate from article text."""
    menu = "".join(
        f"<div><a href='/'>{word}</a></div>"
        for word in generate_text(-1000 - site_id, 6).split()
    )
    body = "".join(f"<div>{line}</div>" for line in text.split("\n"))
    return f"{menu}{body}<div>{generate_text(2000 + site_id, 30)} {len(text)}</div>"


@pytest.mark.parametrize("shard_bytes", [20_000, 1 << 22])
def test_detects_repeated_boilerplate_without_semantic_markup(spark, shard_bytes):
    texts = [
        f"Title{n} here{n}\n{generate_text(n, 40)}\n{generate_text(500 + n, 25)}"
        for n in range(123)
    ]
    texts[1:4] = [
        texts[0],
        f"{texts[0]}\nedited",
        f"{generate_text(0, 40)}\n{generate_text(2001, 30)}",
    ]
    pages = [
        (f"http://{n // 120}.test/", make_non_semantic_page(t, n // 120))
        for n, t in enumerate(texts)
    ]
    assert extract_texts(spark, pages, shard_bytes=shard_bytes) == texts


def test_keeps_shared_passages_unless_present_in_all_articles(spark):
    texts = [
        f"{generate_text(n, 30)}\n{generate_text(100 + n % 2, 60)}" for n in range(10)
    ]
    pages = [
        f"<article><p>{t.replace(chr(10), '<p>')}<p>{generate_text(99, 12)}</article>"
        for t in texts
    ]
    assert extract_texts(spark, [("http://a.test/", page) for page in pages]) == texts


@pytest.mark.parametrize("shard_bytes", [500, 6000, 1 << 22])
def test_counts_repeated_passages_per_host_across_shards(spark, shard_bytes):
    rng = random.Random(1)
    frequent = generate_text(1001, 15)
    rare = generate_text(1002, 15)
    pages_by_text = {
        frequent: rng.sample(range(50), 20),
        rare: rng.sample(range(50), 19),
    }
    blocks = [
        [
            generate_text(n, 30),
            *(text for text in pages_by_text if n in pages_by_text[text]),
        ]
        for n in range(50)
    ]
    blocks += [blocks[pages_by_text[rare][0]]] * 25 + [
        blocks[pages_by_text[frequent][0]]
    ] * 25
    pages = [("http://a.test/", "<p>".join(page_blocks)) for page_blocks in blocks]
    expected = [
        "\n".join(block for block in page_blocks if block != frequent)
        for page_blocks in blocks
    ]
    assert extract_texts(spark, pages, shard_bytes=shard_bytes) == expected


def test_pages_are_parsed_once(spark, data_root):
    result_df = queries.extract_page_texts(spark, data_root / "sf0.001")
    result_df.collect()
    final_plan = get_physical_plan(result_df).partition("== Initial Plan ==")[0]
    shuffles = re.findall(
        r"- Exchange hashpartitioning\(host.*REPARTITION_BY_NUM", final_plan
    )
    assert len(shuffles) == final_plan.count("ArrowEvalPython") == 1


def test_extracts_articles_from_sample_pages(spark, data_root):
    expected = []
    for page in pq.read_table(data_root / "sf0.1" / "pages.parquet").to_pylist():
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = re.split("<[^>]*>", re.sub("</?b>", "", article))
        text = "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.extract_page_texts(spark, data_root / "sf0.1"), expected)


def test_handles_edge_case_pages_and_empty_input(spark):
    long_text = generate_text(1, 300_000)
    pages = [
        (None, None),
        ("http://a.test", None),
        ("http://a.test", ""),
        ("http://b.test", long_text),
    ]
    pages += [(None, f"<p>{generate_text(2, 20)}<p>{n}") for n in range(2)]
    expected = [
        "",
        "",
        "",
        long_text,
        *(f"{generate_text(2, 20)}\n{n}" for n in range(2)),
    ]
    assert extract_texts(spark, pages * 2) == expected * 2
    assert extract_texts(spark, []) == []


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<P>a <B>b</B>c\n d<br>e &amp;lt; &#163;<!-- x -->f", ["a bc d", "e &lt; £f"]),
        (
            '<title>t</title><script>"</p>"</script><p title="a>b">1 < 2<style>x',
            ["1 < 2"],
        ),
        (
            "<header>h</header><nav>n</nav>a<aside>s</aside><form>f</form><footer>x",
            ["a"],
        ),
        ("<div class='top ad'><div>x</div>y</div><div class=load>a</div></i>", ["a"]),
        (
            "<p class=cookie-notice>x<p>a<ul><li id=comment-1>y<li>b</ul><p hidden>z",
            ["a", "b"],
        ),
        ("x<main>y<article><header><h1>a</h1></header>b</article></main>", ["a", "b"]),
        (
            "<div class='has-sidebar'>a</div><div id=comments><article>x</article></div>",
            ["a"],
        ),
        ("<p><a>x</a> | <a>y</a><h1><a>a</a></h1><p>b <a>c</a>", ["a", "b c"]),
        ("<form>x<main>a</main></form>", ["a"]),
        ("<svg/>a<a href=/x/ class=share>x</a> b<a href", ["a b"]),
        ("<div>" * 50_000 + "a&#" + "9" * 5000 + ";" + "<a " * 50_000, ["a\ufffd"]),
    ],
    ids=range(11),
)
def test_extracts_content_blocks(html, blocks):
    assert content_blocks(html)[0] == blocks


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=5),
    st.integers(1, 7),
)
def test_ngram_page_counts_match_brute_force(pages, ngram_size):
    tokens = [token for n, page in enumerate(pages) for token in [*page, 10 + n]]
    page_ids = [n for n, page in enumerate(pages) for _ in range(len(page) + 1)]
    ngrams = [tuple(tokens[start : start + ngram_size]) for start in range(len(tokens))]
    pages_by_ngram = defaultdict(set)
    for ngram, page_id in zip(ngrams, page_ids):
        pages_by_ngram[ngram].add(page_id)
    starts, counts = count_pages_per_ngram(
        np.array(tokens), np.array(page_ids), ngram_size
    )
    actual = sorted((ngrams[start], count) for start, count in zip(starts, counts))
    assert actual == sorted(
        (ngram, len(matching_pages)) for ngram, matching_pages in pages_by_ngram.items()
    )

"""Tests for URL rules and block propagation across aliases, using synthetic URLs."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit

from shelfline.llm.components import connected_components
from shelfline.llm.queries import URL_RULES
from shelfline.llm.url_filter import (
    extract_url_aliases,
    classify_urls,
    build_rule_table,
)
from tests.llm.corpus import (
    get_physical_plan,
    collect_records,
    reference_connected_components,
)
from tests.support import assert_rows_equal, table


def run_url_filter(spark, pages, redirects=(), rules=URL_RULES) -> list[dict]:
    rows = [(n, *page) for n, page in enumerate(pages)]
    df = table(spark, "page_id bigint, url string, html string", rows)
    df = df.withColumns({"host": lit(1), "verdict": lit(2)})
    aliases = extract_url_aliases(df).union(
        table(spark, "url string, target string", redirects)
    )
    result = classify_urls(df, build_rule_table(spark, rules), aliases)
    assert "Python" not in get_physical_plan(result)
    return collect_records(result, "page_id")


def make_canonical_link(target: str) -> str:
    return f'<link rel="canonical" href="{target}">'


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.COM/en/X?y#z",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "x://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://net/fr/a\nb", "net", "/fr/a\nb", "net/fr/", "block"),
        ("http://É.net:80/es/", "É.net:80", "/es/", None, "allow"),
        ("a/b://x.net/es/?u=http://y.com/", "x.net", "/es/", "net/es/", "block"),
        ("x.net/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    results = run_url_filter(spark, [(url, None) for url, *_ in cases])
    assert [
        (r["url"], r["host"], r["path"], r["rule"], r["verdict"]) for r in results
    ] == cases


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    cases = [
        (
            "http://a.org/1?x=1&y=2",
            make_canonical_link("//b.net/es/uncrawled"),
            "block",
        ),
        ("https://A.org/1?x=1&y=2#top", None, "block"),
        (
            "http://a.org/d/e/2",
            "<LINK HREF='../../1?x=1&amp;y=2' REL=canonical>",
            "block",
        ),
        (
            "http://a.org",
            '<meta http-equiv="Refresh" content="0; URL=d/./e/2">',
            "block",
        ),
        ("http://a.org/3", "x" * 500_000 + make_canonical_link("/"), "block"),
        ("http://short.org/x", None, "block"),
        ("http://fine.com/4", make_canonical_link("http://a.org/3"), "allow"),
        ("http://a.org/1?x=2", make_canonical_link("#top"), "allow"),
        (
            "http://a.org/5",
            f"<!--{make_canonical_link('/3')}--><script>{make_canonical_link('/3')}</script>",
            "allow",
        ),
        (
            "http://a.org/6",
            '<link rel="next" href="/3"><a href="/3">canonical</a>',
            "allow",
        ),
        ("http://a.org/7", make_canonical_link("http://fine.com/8"), "allow"),
        (None, make_canonical_link("http://a.org/3"), "allow"),
    ]
    redirects = [
        ("http://short.org/x", "http://a.org/3"),
        (None, "/"),
        ("http://a.org/7", None),
    ]
    results = run_url_filter(spark, [case[:2] for case in cases], redirects)
    assert [(r["url"], r["verdict"]) for r in results] == [
        (url, expected) for url, _, expected in cases
    ]
    assert {r["blocked_alias"] for r in results if r["verdict"] == "block"} == {
        "b.net/es/uncrawled"
    }


def test_handles_empty_pages_or_rules(spark):
    assert run_url_filter(spark, []) == []
    assert (
        run_url_filter(spark, [("http://x.net/es/", "")], rules={})[0]["verdict"]
        == "allow"
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    chain = rng.sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((999, n) for n in range(500, 600))]
    edges += [tuple(rng.sample(range(200, 400), 2)) for _ in range(150)]
    components = connected_components(
        table(spark, "x int, y int", [*edges, (7, 7), (None, 1)])
    )
    assert_rows_equal(
        components,
        [
            pair
            for pair in reference_connected_components(edges).items()
            if pair[0] != pair[1]
        ],
    )

"""Tests for HTML selection and rewriting on synthetic markup, much of it deliberately malformed."""

from __future__ import annotations

import html
from html.entities import html5
from html.parser import HTMLParser
from random import Random

import pytest
from pyspark.sql.functions import array, col, struct

from shelfline.functions import markup
from shelfline.functions.entities import decode_entities
from shelfline.functions.markup import Search, Selector
from shelfline.functions.normalize import normalized
from shelfline.operators.extract import extract_product_records, select_elements
from shelfline.operators.repair import VOID_TAGS, repair_pages
from shelfline.queries import pages
from shelfline.schema import PAGES, PRODUCT_PAGES
from shelfline.sources.archive import Archive
from tests.support import (
    assert_rows_equal,
    assert_dataframes_equal,
    table,
    collect_sorted_tuples,
)

HTML = "html"


def evaluate(spark, column_fn, texts):
    """Apply a column function to each text and return the results in input order."""
    df = table(spark, "n int, html string", enumerate(texts))
    return [
        value for _, value in sorted(df.select("n", column_fn(col(HTML))).collect())
    ]


def assert_cases(spark, column_fn, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, cases))) == cases


class ParserEventRecorder(HTMLParser):
    """Record the events that the standard library's HTML parser emits for a page."""

    def __init__(self, page: str):
        super().__init__()
        self.events: list[tuple] = []
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.events.append(
            ("start", tag, [(name, value or "") for name, value in attrs])
        )

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        self.events.append(("end", tag))

    def handle_data(self, data):
        self.events.append(("raw" if self.cdata_elem else "text", data))

    def handle_comment(self, data):
        self.events.append(("raw", f"<!--{data}-->"))

    def handle_decl(self, decl):
        self.events.append(("raw", f"<!{decl}>"))

    def text(self) -> str:
        return "".join(event[1] for event in self.events if event[0] == "text")

    def normal_form(self) -> str:
        def format_start_tag(tag, attrs):
            escaped_attrs = [
                (name, html.escape(value).replace("&#x27;", "'"))
                for name, value in attrs
            ]
            return (
                f"<{tag}"
                + "".join(f' {name}="{value}"' for name, value in escaped_attrs)
                + ">"
            )

        formatters = {
            "start": format_start_tag,
            "end": "</{}>".format,
            "text": lambda text: html.escape(text, quote=False),
            "raw": str,
        }
        return "".join(formatters[kind](*args) for kind, *args in self.events)


def generate_malformed_html(n_pages: int) -> list[str]:
    fragments = [
        *("<P>", "</p >", "<br/>", "<li>", "</LI>"),
        *("<b\nid=x hidden>", "</b>", "<Span CLASS='a b'>"),
        *(
            '<a title=\'say "hi" > <i>\' HREF = "?a=1&amp;b=&#50;">',
            "</a>",
            "<img alt=a/b>",
        ),
        *(
            "<!-- <li> & -->",
            "<SCRIPT type=a>if (a<b) '</p>&amp;'</SCRIPT>",
            "<style>a>b</style>",
        ),
        *(
            "text ",
            "é😀",
            "\r\n",
            " < ",
            " > ",
            " & ",
            "&amp;lt;",
            "&pound;",
            "&#xA3; ",
            "&nope; ",
        ),
    ]
    rng = Random(0)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(n_pages)
    ]


def test_entity_decoding_matches_stdlib(spark):
    code_points = [
        0,
        9,
        38,
        65,
        128,
        129,
        150,
        163,
        0xD800,
        0xFEFF,
        0x1F600,
        0x110000,
        10**30,
    ]
    texts = [
        *(f"a&{name} b" for name in html5),
        *(f"&#{n}; &#{n} &#x{n:x}; &#X000{n:X}z" for n in code_points),
        *(
            "",
            "&",
            "&&;",
            "&#",
            "&#;",
            "&#x;",
            "&=",
            "&amp;amp;",
            "&notit;",
            "&pound12;",
            "&nope;",
        ),
    ]
    assert evaluate(spark, decode_entities, texts) == [
        html.unescape(text) for text in texts
    ]


def test_query_strings_in_attributes_are_not_decoded_as_entities(spark):
    cases = {
        "?a&copy=1&amp;b": "?a&copy=1&b",
        "&copyx": "&copyx",
        "&copy x": "© x",
        None: None,
    }
    assert_cases(spark, lambda text: decode_entities(text, in_attribute=True), cases)


def test_class_is_matches_only_exact_value_across_syntax_variants(spark):
    cases = {
        '<p class="a b">1</p>': "1",
        "<P id=x\nCLASS = 'a b' >1</P >": "1",
        '<p class="a&#32;b">1</p>': "1",
        '<p title=">" class="a b"></p>': "",
        '<p class="b a">1</p><p class="a b c">2</p><p class="A B">3</p>': None,
        "<p class=a b>1</p>": None,
        '<pre class="a b">1</pre><p data-class="a b">2</p>': None,
        "<p title=' class=\"a b\"'>1</p>": None,
        '<p class="x" class="a b">1</p>': None,
        '<p class="a b': None,
    }
    assert_cases(
        spark,
        lambda page: markup.first(page, Search(Selector("p", class_is="a b"))),
        cases,
    )


def test_has_class_matches_any_class_token(spark):
    cases = {
        '<p class="x a\ty">1</p>': "1",
        "<p class=a>1</p>": "1",
        '<p class="a-b ba" id="x a">1</p>': None,
    }
    assert_cases(
        spark,
        lambda page: markup.first(page, Search(Selector("p", has_class="a"))),
        cases,
    )


def test_ignores_markup_in_comments_scripts_styles_and_attributes(spark):
    cases = {
        "<!-- <li>no</li> --><li>yes</li>": ["yes"],
        "<SCRIPT>'<li>no</li><!--'</script ><li>yes</li>": ["yes"],
        "<style>/* <li>no</li> */</style><li>yes</li>": ["yes"],
        '<img alt="a > b <li>no</li>"><li>yes</li>': ["yes"],
        '<a title="<!--"><li>yes</li>-->': ["yes"],
        "<li>a<!-- </li> -->b</li>": ["a<!-- </li> -->b"],
        "<li>yes</li><!-- <li>cut off</li>": ["yes"],
        "<li>yes</li><script><li>cut off</li>": ["yes"],
        "1 < 2 <li>yes</li>": ["yes"],
    }
    assert_cases(spark, lambda page: markup.elements(page, Selector("li")), cases)


def test_extracts_nested_and_unclosed_elements(spark):
    cases = {
        "<li class=c>a<ul><li>b</li></ul>c</li>d": ["a<ul><li>b</li></ul>c"],
        "<li class=c>a<li class=c>b": ["a", "b"],
    }
    assert_cases(
        spark, lambda page: markup.elements(page, Selector("li", class_is="c")), cases
    )


def test_single_pass_extraction_matches_separate_searches(spark):
    searches = [
        Search(Selector("span", has_class="b")),
        Search(Selector(class_prefix="a "), attribute="class"),
        Search(Selector("p", class_is="absent")),
    ]
    documents = [*generate_malformed_html(100), "<span class='a b'></span>"]
    expected = evaluate(
        spark, lambda page: array(*(markup.first(page, s) for s in searches)), documents
    )
    assert (
        evaluate(
            spark, lambda page: markup.extract_first_matches(page, searches), documents
        )
        == expected
    )


def test_text_extraction_matches_stdlib(spark):
    documents = generate_malformed_html(200)
    assert evaluate(spark, markup.text_of, documents) == [
        ParserEventRecorder(page).text() for page in documents
    ]


@pytest.mark.parametrize(
    "filler", ["<li>", "<", "<a b='", "<i>x</i>", "<!--x-->", "&#", "<p class=x>"]
)
def test_long_repetitive_pages_are_fully_parsed_in_linear_time(spark, filler):
    page = f"{filler * 100_000}'><td class=end>last</td>"
    search = Search(Selector("td", class_is="end"))

    def parse_page(html_col):
        closed_elements = markup.extract_closed_elements(html_col, Selector("li"))
        return struct(
            markup.first(html_col, search),
            markup.first(normalized(html_col), search),
            closed_elements,
        )

    [(raw_match, normalized_match, closed_elements)] = evaluate(
        spark, parse_page, [page]
    )
    assert (raw_match, normalized_match, closed_elements) == ("last", "last", [])


def test_selected_elements_extend_to_next_end_tag(spark):
    rows = [
        (
            1,
            "<LI class='x y'> A<b>&amp;</b> <a data-href=n HREF='/?a&amp;b'>z</a></li><li></li>",
        ),
        (2, "<li>a<li><a name=n>b</a><a href=second></a></li>c</li><li>never closed"),
        (3, None),
    ]
    pages_df = table(spark, "page_id bigint, html string", rows)
    expected = [(1, 0, " A& z", "/?a&b"), (1, 1, "", None), (2, 0, "ab", None)]
    assert_rows_equal(select_elements(pages_df, "li"), expected)
    assert_rows_equal(select_elements(pages_df, "li", "y"), expected[:1])
    assert_rows_equal(select_elements(pages_df, "li", "y x"), [])


def test_normalization_matches_stdlib_and_is_idempotent(spark):
    documents = generate_malformed_html(300)
    normalized_documents = evaluate(spark, normalized, documents)
    assert normalized_documents == [
        ParserEventRecorder(page).normal_form() for page in documents
    ]
    assert evaluate(spark, normalized, normalized_documents) == normalized_documents


def test_normalization_leaves_truncated_markup_unchanged(spark):
    cases = {
        "<P>&pound;<A HREF='x>y": "<p>£<A HREF='x>y",
        "<B></B": "<b></B",
        "<B><!-- <I> &pound;": "<b><!-- <I> &pound;",
        "<SCRIPT>a<B>&pound;": "<script>a<B>&pound;",
        "": "",
    }
    assert_cases(spark, normalized, cases)


def test_normalization_preserves_fields_of_sample_pages(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    fetches_df = Archive(spark, data_dir).read(PRODUCT_PAGES)
    original_pages = set(
        collect_sorted_tuples(
            fetches_df.filter("html IS NOT NULL").select("fetch_id", HTML)
        )
    )
    normalized_df = pages.normalize_html(spark, data_dir)
    assert_rows_equal(
        normalized_df,
        [(n, ParserEventRecorder(page).normal_form()) for n, page in original_pages],
    )
    normalized_fetches_df = fetches_df.drop(HTML).join(normalized_df, "fetch_id")
    assert_dataframes_equal(
        extract_product_records(normalized_fetches_df),
        extract_product_records(fetches_df),
    )


def test_repair_closes_open_tags_and_drops_unmatched_end_tags(spark):
    cases = {
        "<P><b>a</p></b>b<BR>": ("<p><b>a</b></p>b<br/>", 1, 1),
        "<div/><i id=1 id=2>1 < 2": ('<div></div><i id="1">1 &lt; 2</i>', 1, 1),
        "<p @click=x>a<p>b": ('<p @click="x">a</p><p>b</p>', 2, 0),
        "<tr><td><b>a<td>b<tr>": (
            "<tr><td><b>a</b></td><td>b</td></tr><tr></tr>",
            5,
            0,
        ),
        "<li><ul><li>a<li>b</ul>": ("<li><ul><li>a</li><li>b</li></ul></li>", 3, 0),
        "<script>a<b": ("<script>a<b</script>", 1, 0),
        "<![x]>a": ("<!--[x]-->a", 0, 0),
        "": ("", 0, 0),
        None: (None, 0, 0),
    }
    repaired_df = repair_pages(
        table(spark, "page_id bigint, html string", enumerate(cases))
    )
    assert_rows_equal(
        repaired_df, [(n, *expected) for n, expected in enumerate(cases.values())]
    )


def test_repair_balances_tags_preserves_text_and_is_idempotent(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    malformed_df = table(
        spark,
        "page_id bigint, html string",
        enumerate(generate_malformed_html(100), -100),
    )
    original_pages = dict(
        collect_sorted_tuples(
            Archive(spark, data_dir).read(PAGES).drop("url").union(malformed_df)
        )
    )
    repaired_df = pages.repair_markup(spark, data_dir).union(repair_pages(malformed_df))
    rows = collect_sorted_tuples(repaired_df)
    assert len(rows) == len(original_pages)
    for page_id, page, _, _ in rows:
        assert (
            ParserEventRecorder(page).text()
            == ParserEventRecorder(original_pages[page_id]).text()
        )
        open_tags = []
        for kind, tag, *_ in ParserEventRecorder(page).events:
            if kind == "start" and tag not in VOID_TAGS:
                open_tags.append(tag)
            elif kind == "end":
                assert open_tags.pop() == tag
        assert not open_tags
    assert_rows_equal(
        repair_pages(repaired_df),
        [(page_id, page, 0, 0) for page_id, page, _, _ in rows],
    )

"""Tests for fetching and crawling, using directories of synthetic pages and mocked HTTP responses."""

from __future__ import annotations

from email import message_from_string
from io import BytesIO
from unittest.mock import Mock
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from shelfline.operators.chunks import apply_to_chunks
from shelfline.plans.live_crawl import IncompleteListingError, crawl_sites
from shelfline.schema import CRAWL_RUNS
from shelfline.sources import web
from shelfline.sources.archive import Archive
from shelfline.sources.web import Fetcher, fetch_urls
from tests.shop import make_product_page, run, write_site
from tests.support import assert_rows_equal, make_df, table

FILE_FETCHER = Fetcher(schemes=("file",), backoff_seconds=0)


def make_http_response(body: bytes, content_type: str = "text/html") -> addinfourl:
    return addinfourl(
        BytesIO(body), message_from_string(f"Content-Type: {content_type}"), "", 200
    )


def make_http_error(status: int) -> HTTPError:
    return HTTPError("", status, "refused", None, None)


@pytest.mark.parametrize(
    ("answers", "status", "html"),
    [
        (
            [make_http_error(503), TimeoutError(), make_http_response("£".encode())],
            200,
            "£",
        ),
        ([make_http_error(429)] * 3, 429, None),
        ([ConnectionResetError()] * 3, None, None),
        ([make_http_error(404)], 404, None),
        ([make_http_response(b"\xa4", "text/html; charset=iso-8859-15")], 200, "€"),
        (
            [make_http_response(b"<meta charset=koi8-r>\xc1")],
            200,
            "<meta charset=koi8-r>а",
        ),
        ([make_http_response(b"\xa3", "text/html; charset=unheard-of")], 200, "£"),
    ],
)
def test_retries_only_transient_failures(monkeypatch, answers, status, html):
    requested_urls, backoff_delays = [], []

    def fake_urlopen(request, timeout):
        requested_urls.append(request.full_url)
        if isinstance(response := answers[len(requested_urls) - 1], Exception):
            raise response
        return response

    monkeypatch.setattr(web, "urlopen", fake_urlopen)
    monkeypatch.setattr(web, "sleep", backoff_delays.append)
    _, *result, error = Fetcher().fetch("https://shop.example/é b?x=%20&y")
    assert result == [status, html] and bool(error) == (html is None)
    assert requested_urls == ["https://shop.example/%C3%A9%20b?x=%20&y"] * len(answers)
    assert backoff_delays == [1, 2][: len(answers) - 1]


def test_fetch_preserves_file_content_and_returns_failures_as_rows(spark, tmp_path):
    file_contents = {"a b.html": "\N{BOM}é😀\r\n\0" * 50_000, "empty.gz": ""}
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode())
    urls = [(tmp_path / name).as_uri() for name in [*file_contents, "missing"]]
    urls += ["ftp://shop.example/", "http://[", None]
    fetched_df = fetch_urls(
        table(spark, "n bigint, url string", enumerate(urls)), FILE_FETCHER
    )
    assert_rows_equal(
        fetched_df.selectExpr("n", "http_status", "html", "length(error) > 0"),
        [(n, 200, text, None) for n, text in enumerate(file_contents.values())]
        + [(2, 404, None, True), *((n, None, None, True) for n in (3, 4, 5))],
    )


def test_file_scheme_is_disabled_by_default(tmp_path):
    (tmp_path / "private").write_text("text")
    assert Fetcher().fetch((tmp_path / "private").as_uri())[2] is None


def test_filesystem_connection_is_reused_across_pages(monkeypatch, tmp_path):
    base_url = write_site(tmp_path / "site", {1: ["p1", "p2", "p3"]})
    monkeypatch.setattr(web, "FileSystem", Mock(wraps=web.FileSystem))
    for link in ("p1", "p2", "p3"):
        assert FILE_FETCHER.download(base_url + link) == (200, make_product_page(link))
    assert web.FileSystem.from_uri.call_count <= 1


def test_crawl_archives_each_listing_up_to_first_failure(spark, tmp_path):
    sites = {
        1: {n: [f"p{n}", "p1"] for n in range(1, 6)},
        2: {1: [], 2: ["p1", "gone"], 4: ["beyond the gap"]},
        3: {},
    }
    runs = [
        run(n, base_url=write_site(tmp_path / f"site{n}", site))
        for n, site in sites.items()
    ]
    archive = Archive(spark, str(tmp_path / "archive"))
    crawl = crawl_sites(make_df(spark, CRAWL_RUNS, runs), archive, FILE_FETCHER)
    assert_rows_equal(
        crawl.listing_fetches.select("run_id", "page_no", "http_status"),
        [(1, n, 200) for n in range(1, 6)]
        + [(1, 6, 404), (2, 1, 200), (2, 2, 200), (2, 3, 404), (3, 1, 404)],
    )
    assert_rows_equal(
        crawl.product_fetches.selectExpr(
            "run_id", "substring_index(url, '/', -1)", "http_status"
        ),
        [(1, f"p{n}", 200) for n in range(1, 6)] + [(2, "p1", 200), (2, "gone", 404)],
    )
    assert crawl.product_fetches.select("fetch_id").distinct().count() == 7


def test_strict_crawl_raises_when_listing_ends_in_error(spark, tmp_path):
    base_url = write_site(tmp_path / "site", {1: []})
    (tmp_path / "site" / "page-2.html").mkdir()
    runs_df = make_df(spark, CRAWL_RUNS, [run(1, base_url=base_url)])
    with pytest.raises(IncompleteListingError, match="page-2.html"):
        crawl_sites(
            runs_df,
            Archive(spark, str(tmp_path / "archive")),
            FILE_FETCHER,
            strict=True,
        )


def test_saved_pages_are_read_as_whole_files(spark, tmp_path):
    (tmp_path / "shelf").mkdir()
    (tmp_path / "shelf" / "a.html").write_bytes("£1\r\n\n".encode())
    (tmp_path / "cover.png").write_bytes(b"not a page")
    pages_df = web.read_saved_pages(spark, str(tmp_path))
    assert_rows_equal(
        pages_df.selectExpr("endswith(url, '/shelf/a.html')", "html"),
        [(True, "£1\r\n\n")],
    )


def test_empty_saved_page_produces_row(spark, tmp_path):
    for name, text in {"é 1%.html": "text", "empty.html": ""}.items():
        (tmp_path / name).write_text(text)
    assert_rows_equal(
        web.read_saved_pages(spark, str(tmp_path)).select("html"), [("",), ("text",)]
    )


def test_query_strings_and_trailing_slashes_distinguish_saved_pages(spark, tmp_path):
    base_url = write_site(tmp_path / "site", {1: ["p?id=1", "p?id=2", "shelf/"]})
    (tmp_path / "site" / "shelf").mkdir()
    (tmp_path / "site" / "shelf" / "index.html").write_text("index")
    runs_df = make_df(spark, CRAWL_RUNS, [run(1, base_url=base_url)])
    crawl = crawl_sites(
        runs_df, Archive(spark, str(tmp_path / "archive")), FILE_FETCHER
    )
    expected_pages = [make_product_page("p?id=1"), make_product_page("p?id=2"), "index"]
    assert_rows_equal(crawl.product_fetches.select("html"), zip(expected_pages))


def test_fetch_limits_tasks_per_site(spark):
    urls_df = spark.range(200).selectExpr("'https://shop.example/' || id AS url")
    # No scheme is allowed, so no request is sent.
    fetched_df = fetch_urls(urls_df, Fetcher(schemes=(), tasks=16, tasks_per_site=3))
    assert 1 < fetched_df.selectExpr("spark_partition_id()").distinct().count() <= 3


def test_crawl_stops_at_max_pages(spark, tmp_path):
    base_url = write_site(tmp_path / "site", {n: [] for n in range(1, 9)})
    runs_df = make_df(spark, CRAWL_RUNS, [run(1, base_url=base_url)])
    crawl = crawl_sites(
        runs_df, Archive(spark, str(tmp_path / "archive")), FILE_FETCHER, max_pages=3
    )
    assert_rows_equal(
        crawl.extents().select("pages_kept", "stop_reason"), [(3, "unfetched")]
    )


@pytest.mark.parametrize(("tasks", "chunk_rows"), [(None, 1000), (3, 2)])
def test_chunking_does_not_affect_result(spark, configure, tasks, chunk_rows):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": chunk_rows})
    numbers_df = spark.range(20)
    squares_df = apply_to_chunks(
        numbers_df, lambda chunk: chunk[chunk.id > 4] ** 2, "id long", tasks
    )
    assert_rows_equal(squares_df, [(n * n,) for n in range(5, 20)])

"""Fetch one document per row of a table of URLs, on the executors."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from time import sleep
from urllib.error import HTTPError
from urllib.parse import quote, unquote, urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, regexp_replace
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shelfline.operators.chunks import register_module_by_value

register_module_by_value(__name__)

# Retryable HTTP status codes.
TRANSIENT_STATUSES = (408, 425, 429, 500, 502, 503, 504)

_OUTCOME = pa.schema(
    {
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "html": pa.string(),
        "error": pa.string(),
    }
)
_PAGES_PER_CHUNK = 256
_META_CHARSET = re.compile(rb"""<meta[^<>]+charset=["']?([\w-]+)""", re.IGNORECASE)
_FILE_SYSTEMS: dict[str, tuple[FileSystem, str]] = {}


@dataclass(frozen=True)
class Fetcher:
    """Fetches URLs with configurable parallelism, retries and timeouts.

    `tasks` defaults to one per core. Each site is limited to `tasks_per_site` tasks with `threads`
    concurrent requests each, so the load on a site doesn't grow with the cluster.

    Only HTTP(S) URLs are allowed by default. Add `file`, `hdfs` or `s3` to `schemes` to read a site
    mirror, where a missing file is reported as status 404. A query string is treated as part of the
    file name, and a URL with a trailing slash resolves to `index.html`.
    """

    schemes: tuple[str, ...] = ("http", "https")
    tasks: int | None = None
    tasks_per_site: int = 8
    threads: int = 4
    attempts: int = 3
    backoff_seconds: float = 1.0
    timeout_seconds: float = 30.0
    user_agent: str = "shelfline"

    def fetch(
        self, url: str | None
    ) -> tuple[datetime, int | None, str | None, str | None]:
        """Fetch one URL, retrying transient failures with exponential backoff."""
        for attempt in range(1, self.attempts + 1):
            fetched_at = datetime.now(UTC).replace(tzinfo=None)
            try:
                return fetched_at, *self.download(url or ""), None
            except (OSError, HTTPException, ValueError) as error:
                status, is_retryable = _classify_error(error)
                if attempt == self.attempts or not is_retryable:
                    return fetched_at, status, None, f"{type(error).__name__}: {error}"
            sleep(self.backoff_seconds * 2 ** (attempt - 1))
        raise ValueError("attempts must be at least 1")

    def download(self, url: str) -> tuple[int, str]:
        """Download a URL once and return its status and decoded body. Raise on failure."""
        parts = urlsplit(url)
        if parts.scheme not in self.schemes:
            raise ValueError(f"the scheme of {url!r} isn't one of {self.schemes}")
        if parts.scheme in ("http", "https"):
            encoded_url = quote(url, safe="%/:?#[]@!$&'()*+,;=")
            request = Request(encoded_url, headers={"User-Agent": self.user_agent})
            with urlopen(request, timeout=self.timeout_seconds) as resp:
                return resp.status, _decode(
                    resp.read(), resp.headers.get_content_charset()
                )
        return 200, _decode(self.read_saved(url), None)

    def read_saved(self, url: str) -> bytes:
        """Read the raw bytes of a page from a site mirror."""
        fs, path = resolve_file_url(url)
        with fs.open_input_file(path) as file:
            return file.read()


def resolve_file_url(url: str) -> tuple[FileSystem, str]:
    """Resolve a URL to a file system and path. File system connections are cached."""
    parts = urlsplit(url)
    fs_uri = f"{parts.scheme}://{parts.netloc}/"
    if fs_uri not in _FILE_SYSTEMS:
        _FILE_SYSTEMS[fs_uri] = FileSystem.from_uri(fs_uri)
    fs, root = _FILE_SYSTEMS[fs_uri]
    path = unquote(parts.path) + ("index.html" if parts.path.endswith("/") else "")
    path += f"?{parts.query}" if parts.query else ""
    return fs, root.rstrip("/") + path


def fetch_urls(df: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Fetch each row's `url` and add `fetched_at`, `http_status`, `html` and `error` columns.

    A failed fetch produces a row with an `error` and null `html`. The result is lazy and refetches
    on every action, so materialize it before use.
    """

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(fetcher.threads) as pool:
            map_fn = pool.map if fetcher.threads > 1 else map
            for batch in batches:
                for offset in range(0, len(batch), _PAGES_PER_CHUNK):
                    chunk = batch.slice(offset, _PAGES_PER_CHUNK)
                    result_columns = zip(
                        *map_fn(fetcher.fetch, chunk["url"].to_pylist())
                    )
                    for field, values in zip(_OUTCOME, result_columns):
                        chunk = chunk.append_column(field, pa.array(values, field.type))
                    yield chunk

    site = "lower(regexp_extract(url, '^(?i)https?://([^/?#]+)', 1))"
    salt = f"if({site} = '', xxhash64(url), pmod(xxhash64(url), {fetcher.tasks_per_site:d}))"
    num_tasks = fetcher.tasks or df.sparkSession.sparkContext.defaultParallelism
    schema = StructType(
        [*df.schema, *from_arrow_schema(_OUTCOME, prefer_timestamp_ntz=True)]
    )
    return df.repartition(num_tasks, expr(site), expr(salt)).mapInArrow(
        fetch_batches, schema
    )


def read_saved_pages(
    spark: SparkSession, path: str, pattern: str = "*.html"
) -> DataFrame:
    """Recursively read the UTF-8 files under `path` as (`url`, `html`), including empty files."""
    reader = spark.read.options(
        pathGlobFilter=pattern, recursiveFileLookup=True, wholetext=True
    )
    raw_df = reader.load(path, "text")
    df = raw_df.selectExpr("_metadata.file_path AS url", "value AS html")
    # Spark lists empty files but doesn't scan them. Listed and scanned URIs differ in slash count.
    listed_df = spark.createDataFrame(
        pa.table({"url": pa.array(raw_df.inputFiles(), pa.string())})
    )
    listed_df = listed_df.select(
        regexp_replace("url", r"\A(\w+):///", "$1:/").alias("url")
    )
    scanned_df = reader.load(path, "binaryFile").selectExpr(
        "_metadata.file_path AS url"
    )
    return df.union(
        listed_df.join(scanned_df, "url", "left_anti").withColumn("html", lit(""))
    )


def _classify_error(error: Exception) -> tuple[int | None, bool]:
    """Return the HTTP status for an error, if any, and whether the error is retryable."""
    if isinstance(error, HTTPError):
        return error.code, error.code in TRANSIENT_STATUSES
    if isinstance(error, FileNotFoundError | NotADirectoryError):
        return 404, False
    return None, not isinstance(error, ValueError)


def _decode(body: bytes, header_charset: str | None) -> str:
    """Decode `body`, trying the header charset, UTF-8, the meta tag charset and finally cp1252."""
    match = _META_CHARSET.search(body)
    for charset in filter(
        None, [header_charset, "utf-8", match and match.group(1).decode()]
    ):
        try:
            return body.decode(charset)
        except (LookupError, UnicodeDecodeError):
            continue
    return body.decode("cp1252", errors="replace")

"""Monitor a running crawl: extract records, aggregate fetch errors and track unfetched links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode
from pyspark.sql.streaming import StreamingQuery

from shelfline.functions.fields import BOOKSHOP, Layout
from shelfline.operators.extract import with_record
from shelfline.operators.fetches import (
    IS_SUCCESSFUL,
    deduplicate_fetch_stream,
    filter_successful_fetches,
)
from shelfline.operators.joins import lookup_join
from shelfline.operators.listings import card_links
from shelfline.operators.timeline import Timeline, following
from shelfline.plans.extraction import REJECTED_PAGES
from shelfline.schema import (
    CRAWL_RUNS,
    EXTRACTED_TYPES,
    LISTING_PAGES,
    PRODUCT_PAGES,
    TableSpec,
)
from shelfline.sources.scratch import Scratch
from shelfline.streaming.runner import MicroBatch, Streams

_FETCH_TYPES = {
    "fetch_id": "bigint",
    "run_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp_ntz",
}

STREAMED_RECORDS = TableSpec(
    "streamed_records", _FETCH_TYPES | EXTRACTED_TYPES, key=("fetch_id",)
)
STREAMED_REJECTS = REJECTED_PAGES.named("streamed_rejects")
FETCH_ERRORS = TableSpec(
    "fetch_errors",
    {
        "site": "string",
        "window_start": "timestamp_ntz",
        "n_fetches": "bigint",
        "n_failed": "bigint",
        "n_no_answer": "bigint",
        "n_throttled": "bigint",
        "failure_share": "double",
    },
    key=("site", "window_start"),
).incremental()
LINK_MATCHES = TableSpec(
    "link_matches",
    {
        "listing_fetch_id": "bigint",
        "pos": "int",
        "url": "string",
        "product_fetch_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "due_at": "timestamp_ntz",
    },
    key=("listing_fetch_id", "pos"),
).incremental()
_JOIN_KEY = ("run_id", "url")
_URL_EVENTS = TableSpec(
    "url_events",
    _FETCH_TYPES | {"is_page": "boolean", "pos": "int", "micro_batch": "bigint"},
    partitioning="unix_date(date(fetched_at))",
)


def extract_records(runner: Streams, layout: Layout = BOOKSHOP) -> StreamingQuery:
    """Extract records from deduplicated successful fetches and append them to `streamed_records`.

    Pages with missing fields go to `streamed_rejects` instead, along with their HTML.
    """
    records_df = with_record(
        filter_successful_fetches(runner.source_for_parsing(PRODUCT_PAGES)), layout
    )
    pages_df = deduplicate_fetch_stream(
        records_df.withColumn("html", expr("nvl2(missing_fields, html, NULL)"))
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        batch_df = batch.scratch.materialize(batch_df)
        for spec, null_check in (
            (STREAMED_RECORDS, "IS NULL"),
            (STREAMED_REJECTS, "IS NOT NULL"),
        ):
            batch.append(
                spec,
                batch_df.filter(f"missing_fields {null_check}").select(*spec.columns),
            )

    return runner.start("extract_records", pages_df, write_batch)


def watch_fetch_errors(runner: Streams, window: str = "10 minutes") -> StreamingQuery:
    """Upsert fetch failure metrics per site and tumbling window into `fetch_errors`."""
    fetches_df = runner.source(PRODUCT_PAGES).selectExpr(
        "fetch_id", "site", "fetched_at", "http_status", f"{IS_SUCCESSFUL} AS is_good"
    )
    metrics_df = (
        deduplicate_fetch_stream(fetches_df)
        .groupBy("site", F.window("fetched_at", window))
        .agg(
            expr("count(*) AS n_fetches"),
            expr("count_if(NOT is_good) AS n_failed"),
            expr("count_if(http_status IS NULL) AS n_no_answer"),
            expr("count_if(http_status IN (429, 503)) AS n_throttled"),
        )
        .selectExpr(
            "* EXCEPT (window)",
            "window.start AS window_start",
            "n_failed / n_fetches AS failure_share",
        )
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        batch.upsert(batch.warehouse.table(FETCH_ERRORS), batch_df)

    return runner.start("watch_fetch_errors", metrics_df, write_batch)


def match_links(
    runner: Streams, timeout_minutes: int = 60, layout: Layout = BOOKSHOP
) -> StreamingQuery:
    """Match each listing link to the next fetch of its URL and upsert into `link_matches`.

    The match is the run's first successful fetch of the URL between the listing's fetch time and
    `due_at`. An unmatched link is overdue after that time. A stream-stream join would pair every
    link to a URL with every fetch of it, so both streams are unioned into one timeline and each
    link is matched to the next fetch (a forward as-of join).
    """
    links_df = filter_successful_fetches(runner.source(LISTING_PAGES)).select(
        "fetch_id",
        "run_id",
        "fetched_at",
        posexplode(card_links(layout)).alias("pos", "href"),
    )
    pages_df = filter_successful_fetches(runner.source(PRODUCT_PAGES)).select(
        *_FETCH_TYPES
    )
    timeout = f"INTERVAL {timeout_minutes:d} MINUTES"

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        runs_df = runner.archive.read(CRAWL_RUNS).select("run_id", "base_url")
        events_df = lookup_join(batch_df, runs_df, ["run_id"]).selectExpr(
            "* EXCEPT (url, base_url, href)",
            "coalesce(url, base_url || href) AS url",
            "pos IS NULL AS is_page",
        )
        new_df, read_log = batch.log(
            _URL_EVENTS, events_df.filter("url IS NOT NULL").distinct()
        )
        # Prune the event log to the date partitions within the timeout of a new event.
        date_range = (
            f"sequence(date(fetched_at - {timeout}), date(fetched_at + {timeout}))"
        )
        log_df = read_log(new_df.selectExpr(f"explode({date_range}) AS fetched_at"))
        prior_df = lookup_join(
            log_df, new_df.select(*_JOIN_KEY).distinct(), _JOIN_KEY, "left_semi"
        )
        history_df = batch.scratch.materialize(new_df.unionByName(prior_df))
        matches_df = _find_changed_matches(history_df, timeout, batch.scratch)
        batch.upsert(batch.warehouse.table(LINK_MATCHES), matches_df)

    return runner.start(
        "match_links",
        links_df.unionByName(pages_df, allowMissingColumns=True),
        write_batch,
    )


def _find_changed_matches(df: DataFrame, timeout: str, scratch: Scratch) -> DataFrame:
    """Return matches where either the link or its next page fetch is new.

    Links sort before page fetches when their timestamps are equal.
    """
    timeline = Timeline(
        df, _JOIN_KEY, ("fetched_at", "is_page", "fetch_id", "pos"), scratch
    )
    next_page = following("if(is_page, struct(fetch_id, fetched_at, is_new), NULL)")
    links_df = timeline.add(df, page=next_page).filter(
        "NOT is_page AND (is_new OR page.is_new)"
    )
    due_at = f"fetched_at + {timeout}"
    matches_df = links_df.selectExpr(
        "fetch_id AS listing_fetch_id",
        "pos",
        "url",
        f"if(page.fetched_at <= {due_at}, page.fetch_id, NULL) AS product_fetch_id",
        f"if(page.fetched_at <= {due_at}, page.fetched_at, NULL) AS fetched_at",
        f"{due_at} AS due_at",
    )
    return matches_df.distinct()

"""The command line: crawl shops, load what was crawled, run a stream, or ask a question in SQL."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from shelfline.plans import loads, reporting
from shelfline.plans.catalog_job import (
    Stage,
    crawl_and_report,
    run_catalog_job,
    run_outcomes,
)
from shelfline.plans.live_crawl import crawl_sites
from shelfline.plans.maintenance import prune_archive
from shelfline.schema import BATCH_ROWS, BATCHES, CRAWL_RUNS, RESULTS
from shelfline.session import build_session
from shelfline.sources.archive import Archive
from shelfline.sources.warehouse import NAMESPACE, Warehouse
from shelfline.sources.web import Fetcher
from shelfline.streaming import books, pages, stock
from shelfline.streaming.runner import Streams

STREAMS = {
    "records": pages.extract_records,
    "fetch-errors": pages.watch_fetch_errors,
    "links": pages.match_links,
    "pages-to-books": books.pages_to_books,
    "batches-to-books": books.batches_to_books,
    "report": stock.keep_report_current,
    "alerts": stock.raise_low_stock_alerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the current Spark session, or in a new one."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)


def _run(spark: SparkSession, options: Namespace) -> None:
    """Crawl the new runs of a table, load them into books and store the report."""
    crawl_and_report(
        spark.read.schema(CRAWL_RUNS.schema).parquet(options.runs),
        Archive(spark, options.archive),
        _build_warehouse(spark, options),
        fetcher=_build_fetcher(options),
        refresh_report=options.refresh_report,
    ).orderBy("rate").show(truncate=False)


def _crawl(spark: SparkSession, options: Namespace) -> None:
    """Fetch the catalogues in a table of runs, and add their pages to an archive."""
    runs = spark.read.schema(CRAWL_RUNS.schema).parquet(options.runs)
    fetcher = _build_fetcher(options)
    archive = Archive(spark, options.archive)
    crawl = crawl_sites(
        runs, archive, fetcher, max_pages=options.max_pages, strict=options.strict
    )
    crawl.extents().groupBy("stop_reason").count().show()


def _etl(spark: SparkSession, options: Namespace) -> None:
    """Load an archive's crawl runs into books and store the report."""
    warehouse = run_catalog_job(
        spark,
        options.archive,
        options.warehouse,
        options.namespace,
        refresh_report=options.refresh_report,
        stop_after=options.stop_after,
    )
    run_outcomes(warehouse).groupBy("outcome").count().show()
    warehouse.table(RESULTS).read().orderBy("rate").show(truncate=False)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load an archive's scraped batches into books."""
    archive = Archive(spark, options.archive)
    warehouse = _build_warehouse(spark, options)
    loads.initialize_books_table(warehouse, archive)
    load = loads.load_sound_rows if options.quarantine else loads.load_batches
    refused = load(warehouse, archive.read(BATCHES), archive.read(BATCH_ROWS))
    refused.groupBy("reason" if options.quarantine else "verdict").count().show()


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a table current from the files that arrive in an archive."""
    streams = Streams(
        Archive(spark, options.archive),
        _build_warehouse(spark, options),
        options.every,
        key_partitions=options.key_partitions,
        state_partitions=options.state_partitions,
    )
    STREAMS[options.name](streams).awaitTermination()


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite every table that appends or upserts have spread over several folders."""
    for table in _build_warehouse(spark, options).tables():
        table.compact()


def _prune(spark: SparkSession, options: Namespace) -> None:
    """Copy an archive's crawls with only the fetch of each page that counts."""
    prune_archive(Archive(spark, options.archive), options.output)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run one SQL statement over the stored tables."""
    warehouse = _build_warehouse(spark, options)
    warehouse.register_tables()
    if options.file:
        rows = reporting.run_sql_file(warehouse, options.file)
    else:
        rows = reporting.run_sql(warehouse, options.statement)
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.show, truncate=False)


def _build_fetcher(options: Namespace) -> Fetcher:
    return Fetcher(
        tuple(options.schemes), options.tasks, options.tasks_per_site, options.threads
    )


def _build_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.namespace)


def _build_parser() -> ArgumentParser:
    archive = ArgumentParser(add_help=False)
    archive.add_argument(
        "--archive", required=True, help="the folder of crawled tables"
    )
    warehouse = ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder of stored tables"
    )
    warehouse.add_argument(
        "--namespace", default=NAMESPACE, help="their namespace in SQL"
    )
    sites = ArgumentParser(add_help=False)
    sites.add_argument(
        "--runs", required=True, help=f"a Parquet table: {CRAWL_RUNS.schema}"
    )
    sites.add_argument(
        "--schemes", nargs="+", default=Fetcher.schemes, help="allowed URL schemes"
    )
    sites.add_argument(
        "--tasks", type=int, help="tasks that fetch; by default one per core"
    )
    sites.add_argument("--tasks-per-site", type=int, default=Fetcher.tasks_per_site)
    sites.add_argument(
        "--threads", type=int, default=Fetcher.threads, help="requests per task"
    )
    report = ArgumentParser(add_help=False)
    report.add_argument(
        "--refresh-report", action="store_true", help="replace a stored report"
    )

    parser = ArgumentParser("shelfline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *parents: ArgumentParser) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        return added

    command(_run, sites, archive, warehouse, report)

    crawl = command(_crawl, sites, archive)
    crawl.add_argument(
        "--max-pages", type=int, help="for sites that answer every page number"
    )
    crawl.add_argument(
        "--strict", action="store_true", help="fail if an error ends a listing"
    )

    etl = command(_etl, archive, warehouse, report)
    etl.add_argument(
        "--stop-after", type=Stage, choices=list(Stage), help="the next run resumes"
    )

    load = command(_load, archive, warehouse)
    load.add_argument(
        "--quarantine", action="store_true", help="set aside rows, not batches"
    )

    stream = command(_stream, archive, warehouse)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help="keep running, with an interval like '1 minute'"
    )
    stream.add_argument("--key-partitions", type=int, default=Streams.key_partitions)
    stream.add_argument(
        "--state-partitions", type=int, help="by default, the shuffle partitions"
    )

    command(_compact, warehouse)
    command(_prune, archive).add_argument(
        "--output", required=True, help="a new folder"
    )

    sql = command(_sql, warehouse)
    source = sql.add_mutually_exclusive_group(required=True)
    source.add_argument("statement", nargs="?")
    source.add_argument("--file", type=Path, help="a file that holds the statement")
    sql.add_argument("--output", help="a new folder for all rows, as Parquet")
    sql.add_argument(
        "--show", type=int, default=100, help="rows to print without --output"
    )
    return parser

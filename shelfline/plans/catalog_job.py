"""End-to-end job that builds the books table and stored report from sites or archived pages.

The job can be stopped and restarted at any point. Each stage records the crawled records version it
processed in its output table's metadata, so a restart resumes from there and loads nothing twice.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import replace
from enum import StrEnum, auto

from pyspark.sql import DataFrame, SparkSession

from shelfline.functions.fields import BOOKSHOP, Layout
from shelfline.functions.sql import text_literal
from shelfline.operators.batches import get_accepted_rows, apply_loads, validate_batches
from shelfline.operators.crawl import Crawl
from shelfline.plans.extraction import (
    CRAWLED_RECORDS,
    FAILED_RUNS,
    save_crawled_records,
)
from shelfline.plans.live_crawl import crawl_sites, get_finished_runs
from shelfline.plans.loads import (
    BATCH_VALIDATION_RESULTS,
    STAGED_ROWS,
    initialize_books_table,
)
from shelfline.plans.reporting import store_report
from shelfline.schema import BOOKS, CRAWL_RUNS, FIELDS, RESULTS
from shelfline.sources.archive import Archive
from shelfline.sources.warehouse import NAMESPACE, Warehouse
from shelfline.sources.web import Fetcher

RUN_VALIDATION_RESULTS = BATCH_VALIDATION_RESULTS.named("run_verdicts")
STAGED_RECORDS = STAGED_ROWS.named("staged_records")

_PENDING_RUNS = CRAWL_RUNS.named("runs_in_hand")
_RECORDS_VERSION = "crawled_records_version"

logger = logging.getLogger(__name__)


class Stage(StrEnum):
    """Job stages, in execution order."""

    CRAWLED = auto()
    STAGED = auto()
    PUBLISHED = auto()
    REPORTED = auto()


def crawl_and_report(
    runs: DataFrame,
    archive: Archive,
    warehouse: Warehouse,
    initial_books: DataFrame | None = None,
    fetcher: Fetcher | None = None,
    layout: Layout = BOOKSHOP,
    refresh_report: bool = False,
) -> DataFrame:
    """Crawl the URLs in `runs`, load the records and return the stored report.

    The job is incremental: each call archives the pages of new runs, parses only those pages and
    upserts the records into books. A blank books table is seeded from `initial_books`.
    """
    books = warehouse.table(BOOKS)
    if books.is_blank and initial_books is not None:
        books.append(initial_books)
    crawl_sites(runs, archive, fetcher, layout)
    if _was_interrupted(warehouse):
        _run(archive, warehouse, layout, refresh_report)
    _run(archive, warehouse, layout, refresh_report)
    return warehouse.table(RESULTS).read()


def run_catalog_job(
    spark: SparkSession,
    archive_location: str,
    warehouse_location: str,
    namespace: str = NAMESPACE,
    layout: Layout = BOOKSHOP,
    refresh_report: bool = False,
    stop_after: Stage | None = None,
) -> Warehouse:
    """Load an archive's finished, unprocessed runs into the warehouse, each one atomically.

    A new warehouse is seeded from the archive's books, if any. Runs with an unparseable link are
    recorded in the `failed_runs` table, and runs that violate a constraint in `run_verdicts`;
    `run_outcomes` reads both. An existing report is kept unless `refresh_report` is set.
    """
    warehouse = Warehouse(spark, warehouse_location, namespace)
    _run(
        Archive(spark, archive_location), warehouse, layout, refresh_report, stop_after
    )
    return warehouse


def run_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the outcome of each run, with a `detail` message where available.

    `outcome` is `failed` if any link produced no complete record. Otherwise it is the validation
    result for the run's records.
    """
    failed_runs = warehouse.table(FAILED_RUNS).read()
    validation_results = (
        warehouse.table(RUN_VALIDATION_RESULTS)
        .read()
        .withColumnRenamed("batch_id", "run_id")
    )
    return validation_results.join(failed_runs, "run_id", "left").selectExpr(
        "run_id",
        "if(lacks IS NULL, verdict, 'failed') AS outcome",
        "n_rows AS n_records",
        "coalesce(coalesce(url, 'a card') || ' lacks ' || lacks, bad_fields) AS detail",
    )


def _run(
    archive: Archive,
    warehouse: Warehouse,
    layout: Layout,
    refresh_report: bool,
    stop_after: Stage | None = None,
) -> None:
    for stage in _run_stages(archive, warehouse, layout, refresh_report):
        logger.info("%s: %s", warehouse.location, stage)
        if stage == stop_after:
            return


def _was_interrupted(warehouse: Warehouse) -> bool:
    """Return whether a previous job saved its crawled records but did not complete."""
    books, records, staging = map(
        warehouse.table, (BOOKS, CRAWLED_RECORDS, STAGED_RECORDS)
    )
    is_loaded = books.notes.get(_RECORDS_VERSION) == records.version
    return records.exists and (staging.exists or not is_loaded)


def _run_stages(
    archive: Archive, warehouse: Warehouse, layout: Layout, refresh_report: bool
) -> Iterator[Stage]:
    books = initialize_books_table(warehouse, archive)
    validation_results = warehouse.table(RUN_VALIDATION_RESULTS)
    staging = warehouse.table(STAGED_RECORDS)

    if not _was_interrupted(warehouse):
        processed_runs = validation_results.read().selectExpr("batch_id AS run_id")
        pending_runs = get_finished_runs(archive).join(
            processed_runs, "run_id", "left_anti"
        )
        pending_runs = warehouse.table(_PENDING_RUNS).replace(pending_runs)
        if validation_results.is_blank:
            crawl = replace(Crawl.read(archive, layout), runs=pending_runs)
        else:
            crawl = Crawl.of_runs(archive, pending_runs, layout)
        save_crawled_records(warehouse, crawl)
    records = warehouse.table(CRAWLED_RECORDS)
    version_metadata = {_RECORDS_VERSION: records.version}
    yield Stage.CRAWLED

    if staging.notes != version_metadata:
        # Treat each run as a batch with all ten fields, using its start time as the load time.
        batches = (
            warehouse.table(_PENDING_RUNS)
            .read()
            .selectExpr(
                "run_id AS batch_id",
                "started_at AS loaded_at",
                f"array({', '.join(map(text_literal, FIELDS))}) AS carried",
            )
        )
        rows = records.read().withColumnRenamed("run_id", "batch_id")
        if validation_results.notes != version_metadata:
            validation_results.append(validate_batches(batches, rows), version_metadata)
        staging.replace(
            get_accepted_rows(validation_results.last_written(), rows), version_metadata
        )
    yield Stage.STAGED

    if books.notes.get(_RECORDS_VERSION) != records.version:
        books.replace(apply_loads(books.read(), staging.read()), version_metadata)
    yield Stage.PUBLISHED

    store_report(warehouse, overwrite=refresh_report)
    staging.drop()
    yield Stage.REPORTED

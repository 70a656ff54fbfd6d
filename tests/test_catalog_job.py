"""End-to-end tests for the catalog job, its restarts and the CLI, using a fake shop."""

from __future__ import annotations

from shelfline import cli
from shelfline.plans.catalog_job import (
    RUN_VALIDATION_RESULTS,
    STAGED_RECORDS,
    Stage,
    crawl_and_report,
    run_catalog_job,
    run_outcomes,
)
from shelfline.plans.extraction import CRAWLED_RECORDS
from shelfline.plans.live_crawl import crawl_sites
from shelfline.schema import BOOKS, CRAWL_RUNS, LISTING_PAGES, PRODUCT_PAGES, RESULTS
from shelfline.sources.archive import Archive
from shelfline.sources.web import Fetcher
from tests import shop
from tests.awkward import write_archive
from tests.support import (
    assert_rows_equal,
    timestamp_at,
    make_df,
    collect_sorted_tuples,
)


def make_run_tables(
    run_id: int, *codes: str, availability: str = "In stock (1 available)"
) -> dict:
    """Build the archive tables for a crawl run with one product per code."""
    listing = shop.listing_page(*(shop.card(f"p{n}") for n in range(len(codes))))
    products = [
        shop.fetch(
            10 * run_id + n,
            shop.make_product_page(code, supply=availability),
            run_id=run_id,
            url=f"{shop.BASE_URL}p{n}",
        )
        for n, code in enumerate(codes)
    ]
    return {
        "crawl_runs": [shop.run(run_id, day=run_id)],
        "listing_pages": [shop.fetch(run_id, listing, run_id=run_id)],
        "product_pages": products,
    }


def test_interrupted_job_resumes_and_completed_job_starts_fresh(
    spark, warehouse, tmp_path
):
    archive_dir = tmp_path / "an archive"
    write_archive(
        archive_dir,
        make_run_tables(1, "old", "new") | {"books": [shop.make_book("old")]},
    )
    write_archive(
        archive_dir, make_run_tables(2, "twice", "twice", "lost with its run")
    )

    def run_job(**options):
        run_catalog_job(
            spark,
            str(archive_dir),
            warehouse.location,
            warehouse.namespace.name,
            **options,
        )
        return spark.table(warehouse.table(BOOKS).name).select(
            "upc", "stock", "created"
        )

    before = [("old", 7, timestamp_at(-30))]
    after = [("old", 1, timestamp_at(-30)), ("new", 1, timestamp_at(1))]
    assert_rows_equal(run_job(stop_after=Stage.CRAWLED), before)
    # If the resumed job repeated the crawl stage, it would pick up this run.
    write_archive(archive_dir, make_run_tables(3, "later"))
    assert_rows_equal(run_job(stop_after=Stage.STAGED), before)
    assert_rows_equal(run_job(stop_after=Stage.PUBLISHED), after)
    assert (
        warehouse.table(STAGED_RECORDS).exists and not warehouse.table(RESULTS).exists
    )
    published_version = warehouse.table(BOOKS).version
    assert_rows_equal(run_job(), after)
    assert warehouse.table(BOOKS).version == published_version
    assert not warehouse.table(STAGED_RECORDS).exists
    rejected = (
        warehouse.table(RUN_VALIDATION_RESULTS)
        .read()
        .filter("verdict = 'repeated_key'")
    )
    assert_rows_equal(rejected.select("batch_id"), [(2,)])

    assert_rows_equal(run_job(), [*after, ("later", 1, timestamp_at(3))])
    assert_rows_equal(warehouse.table(RESULTS).read(), [(3, 12.5, 2, timestamp_at(1))])


def test_recrawls_updated_site_into_existing_archive(spark, warehouse, tmp_path):
    site_dir = tmp_path / "site"
    fetcher = Fetcher(schemes=("file",))
    base_url = shop.write_site(site_dir, {1: ["p1", "p2"]})
    archive = Archive(spark, str(tmp_path / "archive"))
    initial_books = make_df(spark, BOOKS, [shop.make_book("p1", price=1.0)])

    def make_runs(*ids: int):
        return make_df(
            spark, CRAWL_RUNS, [shop.run(n, day=n, base_url=base_url) for n in ids]
        )

    def run_job(*ids: int):
        options = {"fetcher": fetcher, "refresh_report": True}
        return crawl_and_report(
            make_runs(*ids), archive, warehouse, initial_books, **options
        )

    assert_rows_equal(run_job(1), [(3, 12.5, 0, None)])
    first_run_pages = collect_sorted_tuples(archive.read(PRODUCT_PAGES))

    (site_dir / "p2").write_text(
        shop.make_product_page("p2", price="£2.50", supply="stock (1 available)")
    )
    crawl_sites(make_runs(2), archive, fetcher, listings_only=True)
    run_catalog_job(spark, archive.location, warehouse.location)
    assert_rows_equal(
        run_outcomes(warehouse).select("run_id", "outcome"), [(1, "accepted")]
    )

    for expected_run_ids in ([(2,), (2,)], []):
        assert_rows_equal(run_job(1, 2), [(3, 7.5, 1, timestamp_at(1))])
        assert_rows_equal(
            warehouse.table(CRAWLED_RECORDS).read().select("run_id"), expected_run_ids
        )
        assert_rows_equal(
            archive.read(PRODUCT_PAGES).filter("run_id = 1"), first_run_pages
        )
        assert archive.read(CRAWL_RUNS).count() == run_outcomes(warehouse).count() == 2
        for pages in map(archive.read, (LISTING_PAGES, PRODUCT_PAGES)):
            assert_rows_equal(
                pages.selectExpr("count(*)", "count(DISTINCT fetch_id)"), [(4, 4)]
            )


def test_cli_runs_end_to_end_from_crawl_to_sql_query(warehouse, tmp_path, capsys):
    base_url = shop.write_site(tmp_path / "site", {1: ["p1", "p2"], 2: ["p3"]})
    write_archive(tmp_path, {"crawl_runs": [shop.run(1, base_url=base_url)]})
    archive_args = ["--archive", str(tmp_path / "archive")]
    warehouse_args = ["--warehouse", warehouse.location]

    runs_path = str(tmp_path / "crawl_runs.parquet")
    cli.main(["crawl", "--runs", runs_path, "--schemes", "file", *archive_args])
    assert "not_found" in capsys.readouterr().out
    cli.main(["etl", *archive_args, *warehouse_args])
    assert "12.5" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "--runs",
            runs_path,
            "--schemes",
            "file",
            *archive_args,
            *warehouse_args,
        ]
    )
    assert "12.5" in capsys.readouterr().out

    batch_tables = {
        "batches": [shop.make_batch(1)],
        "batch_rows": [shop.make_scraped_row(1, 1, "p4", stock=0)],
    }
    write_archive(tmp_path / "archive", batch_tables)
    cli.main(["load", *archive_args, *warehouse_args])
    cli.main(["stream", "alerts", *archive_args, *warehouse_args])
    query = """SELECT count(*) || ' books, ' || count(row_id) || ' alert'
                  FROM analytics.books LEFT JOIN analytics.low_stock_alerts USING (upc)"""
    cli.main(["sql", query, *warehouse_args])
    assert "4 books, 1 alert" in capsys.readouterr().out

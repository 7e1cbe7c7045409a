"""Download portal jobs: catalog the archives, fetch new ones and find coverage gaps."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull

from claimbook.logs import log_rows
from claimbook.operators import portal
from claimbook.operators.joins import apply_bloom_filter, with_membership_flag
from claimbook.sources.inputs import Folders, read_input, read_inputs
from claimbook.sources.outputs import Outputs
from claimbook.sources.tables import Table
from claimbook.workspace import materialize_with_metrics

log = logging.getLogger(__name__)


def _record_failures(table: Table, rows: DataFrame, count: int, label: str) -> None:
    """Overwrite the table with all ``count`` failures from this run, and log the first few."""
    if count or table.exists():
        table.replace(rows)
    if count:
        log.warning("%s, %d in all; %s names each", label, count, table.path)
        log_rows(log, logging.WARNING, label, table.read())


def build_catalog(pages: DataFrame, outputs: Outputs) -> DataFrame:
    """Build the catalog, parsing the pages once. Missing or failed pages are written to ``unread_pages``."""
    folders, metrics = materialize_with_metrics(
        portal.list_year_folders(pages), problems=F.count("problem")
    )
    _record_failures(
        outputs.table("unread_pages"),
        folders.select("url", "problem").dropna(),
        metrics["problems"],
        "Unread page",
    )
    return portal.catalog(folders)


def fetch_latest(
    pages: DataFrame, archives: DataFrame, outputs: Outputs, count: int
) -> DataFrame:
    """Append each collection's latest archives to ``downloads`` and return the selected catalog rows."""
    downloads = outputs.table("downloads")
    latest = portal.get_latest_files(build_catalog(pages, outputs), count)
    selected, metrics = materialize_with_metrics(
        with_membership_flag(latest, downloads.read(), "url", "is_stored"),
        picked=F.count("*"),
        stored=count_if("is_stored"),
    )
    pending_urls = selected.filter(~col("is_stored")).select("url")
    candidates = apply_bloom_filter(
        portal.filter_downloaded_archives(archives),
        pending_urls,
        "url",
        metrics["picked"] - metrics["stored"],
    )
    new_count = downloads.append(candidates.join(pending_urls, "url", "left_semi"))
    log.info(
        "Of the %d newest archives, %d were stored already and %d are new",
        metrics["picked"],
        metrics["stored"],
        new_count,
    )
    failed_urls = pending_urls.join(downloads.read(), "url", "left_anti")
    _record_failures(
        outputs.table("failed_fetches"),
        failed_urls,
        metrics["picked"] - metrics["stored"] - new_count,
        "Failed fetch",
    )
    return selected.drop("is_stored")


def portal_links(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Extract the links from every saved index page, excluding parent directory links."""
    return portal.extract_page_links(read_input(spark, data_dir, "portal_pages"))


def archive_catalog(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Catalog the portal's quarterly archives, ranked by recency within each collection.

    The year is parsed from the directory and the quarter from the file name. Ties within a quarter keep
    their page order. If ``output_dir`` is set, write ``catalog`` and any ``unread_pages`` to it.
    """
    outputs = Outputs(spark, output_dir)
    catalog = build_catalog(read_input(spark, data_dir, "portal_pages"), outputs)
    return outputs.publish("catalog", catalog) if output_dir else catalog


def archive_fetch_latest(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    count: int = portal.LATEST_ARCHIVE_COUNT,
) -> DataFrame:
    """Append each collection's latest archives to ``downloads``, skipping those already stored.

    A failed fetch is recorded in ``failed_fetches`` and stores no archive, so the next run retries it.
    There is no fallback to an older archive.
    """
    pages, archives = read_inputs(spark, data_dir, "portal_pages", "statement_archives")
    outputs = Outputs(spark, output_dir)
    selected = fetch_latest(pages, archives, outputs, count)
    fetch_results = selected.join(outputs.table("downloads").read(), "url", "left")
    return fetch_results.select(
        *selected.columns, isnotnull("size_bytes").alias("fetched"), "size_bytes"
    )


def archive_latest_quarters(
    spark: SparkSession, data_dir: Folders, count: int = portal.LATEST_ARCHIVE_COUNT
) -> DataFrame:
    """List all archives for each collection's latest quarters.

    Selecting the latest files instead would miss a quarter whenever another was published twice.
    """
    return portal.get_latest_quarter_files(archive_catalog(spark, data_dir), count)


def archive_coverage_gaps(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find the quarters for which a collection has no listed archive or no downloaded archive."""
    pages, archives = read_inputs(spark, data_dir, "portal_pages", "statement_archives")
    return portal.find_coverage_gaps(build_catalog(pages, Outputs(spark)), archives)


def portal_crawl_depth(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute each saved page's crawl depth from a root page, and identify unreachable pages."""
    return portal.compute_crawl_depths(read_input(spark, data_dir, "portal_pages"))

"""Jobs that read the downloaded statement archives."""

import logging

from pyspark.sql import DataFrame, SparkSession

from claimbook.logs import log_rows
from claimbook.session import run_concurrently
from claimbook.sources import archives
from claimbook.sources.delimited import ScanResult
from claimbook.sources.inputs import Folders, read_input
from claimbook.sources.outputs import Outputs

log = logging.getLogger(__name__)


def write_skipped_archives(scan: ScanResult, outputs: Outputs) -> None:
    """Record why each archive was skipped in ``skipped_archives``, in addition to the task logs."""
    table = outputs.table("skipped_archives")
    if skipped_count := table.replace(archives.skipped_archives(scan)):
        log.warning(
            "Skipped %d unreadable archives; %s has the reason for each",
            skipped_count,
            table.path,
        )
        log_rows(log, logging.INFO, "Skipped archive", table.read())


def archive_members(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the members of every archive and flag the one that ingestion would read."""
    return archives.list_members(read_input(spark, data_dir, "statement_archives"))


def archive_ingest(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Ingest the claims lines of all archives into ``ingested_lines``, with source lineage.

    Ingestion is all-or-nothing per archive. Skipped archives are recorded in ``skipped_archives``.
    """
    scan = archives.scan_archives(read_input(spark, data_dir, "statement_archives"))
    outputs = Outputs(spark, output_dir)
    ingested = outputs.table("ingested_lines")
    line_count, _ = run_concurrently(
        spark,
        lambda: ingested.replace(archives.extract_expense_lines(scan)),
        lambda: write_skipped_archives(scan, outputs),
    )
    if not line_count:
        log.error("No archive yielded any claims lines")
    return ingested.read()


def archive_ingest_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report whether each archive can be ingested, with a content summary or the failure reason."""
    return archives.audit_archives(
        archives.scan_archives(read_input(spark, data_dir, "statement_archives"))
    )

"""Streaming ingestion of statement archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from claimbook.functions.amounts import zero_if_null, total
from claimbook.functions.links import base_name
from claimbook.operators.columns import alias_columns
from claimbook.operators.ranking import first_per_key
from claimbook.sources.archives import (
    extract_expense_lines,
    scan_archives,
    get_archive_statuses,
)
from claimbook.sources.inputs import Folders, stream_input
from claimbook.sources.outputs import Outputs
from claimbook.streaming.batches import process_available_batches


def stream_archive_ingest(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append claims lines from new archives to ``ingested_lines``; return the line count and total per archive.

    ``archive_ledger`` records every processed URL with its status, and those URLs are never
    reprocessed. It is written after the lines, so a failure between the two writes loses no data.
    """
    outputs = Outputs(spark, output_dir)
    lines_table = outputs.table("ingested_lines")
    ledger_table = outputs.table("archive_ledger")

    def ingest_batch(batch_df: DataFrame, token: str) -> None:
        new_archives_df = first_per_key(batch_df, "url", ["fetched_at"]).join(
            ledger_table.read(), "url", "left_anti"
        )
        scan = scan_archives(new_archives_df)
        lines_df = extract_expense_lines(scan)
        lines_table.append(lines_df, token)
        totals_df = lines_df.groupBy("url").agg(
            *alias_columns(expense_lines=count("*"), total=total("vl_saldo_final"))
        )
        entries_df = get_archive_statuses(scan).join(totals_df, "url", "left")
        ledger_table.append(
            entries_df.withColumns(
                {name: zero_if_null(name) for name in ("expense_lines", "total")}
            ),
            token,
        )

    process_available_batches(
        stream_input(spark, data_dir, "statement_archives", files_per_batch),
        outputs,
        "archives",
        ingest_batch,
    )
    return ledger_table.read().select(
        "url", base_name("url").alias("source_file"), "expense_lines", "total"
    )

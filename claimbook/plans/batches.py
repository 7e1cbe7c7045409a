"""Jobs that enrich, validate, export and audit a staged batch of expenses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lit,
    regexp_replace,
    substr,
    try_divide,
    when,
)

from claimbook import files
from claimbook.errors import ReconciliationError
from claimbook.functions.amounts import zero_if_null, parse_staged_amount, total_or_zero
from claimbook.layouts import (
    ENRICHED_SCHEMA,
    EXPORT_SCHEMA,
    EXPORT_HEADERS,
    FLAG,
    TEXT,
    extend_schema,
)
from claimbook.logs import log_rows
from claimbook.operators import discrepancies, resolution, summaries, validation
from claimbook.operators.register import get_first_listings
from claimbook.session import run_concurrently
from claimbook.sources.archives import scan_batches
from claimbook.sources.inputs import (
    Folders,
    compute_input_token,
    read_input,
    read_inputs,
    read_stage_file,
    read_zip_folder,
    compute_token,
)
from claimbook.sources.outputs import Outputs
from claimbook.sources.text_blocks import OK
from claimbook.workspace import materialize_with_metrics, observe_metrics

log = logging.getLogger(__name__)


def _read_and_enrich_batch(spark: SparkSession, data_dir: Folders) -> DataFrame:
    staged, register = read_inputs(spark, data_dir, "staged_expenses", "register_rows")
    return validation.enrich(staged, get_first_listings(register))


def _with_destination(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "destination",
        when(col("validation_errors") == "", "clean").otherwise("quarantine"),
    )


def write_clean_and_quarantine(
    enriched: DataFrame, outputs: Outputs, token: str = "", append: bool = False
) -> None:
    """Write each row to either ``clean`` or ``quarantine``, in one pass and one commit."""
    table = outputs.table("validated")
    df, observation = observe_metrics(
        _with_destination(validation.validate(enriched)), clean=count_if("is_valid")
    )
    written_count = table.append(df, token) if append else table.replace(df, token)
    clean_count = observation.get["clean"] if written_count else 0
    log.info(
        "%d rows are clean and %d quarantined", clean_count, written_count - clean_count
    )


def read_clean_and_quarantine(outputs: Outputs) -> DataFrame:
    """Read the union of ``clean`` and ``quarantine``, with ``is_valid`` true for clean rows."""
    return (
        outputs.table("validated")
        .read()
        .withColumn("is_valid", col("destination") == "clean")
        .drop("destination")
    )


def write_export(
    summary: DataFrame,
    outputs: Outputs,
    token: str = "",
    published_headers: bool = False,
) -> None:
    """Write the summary to ``export`` as text with two decimals, largest total first, unless it is empty."""
    sorted_summary = summary.orderBy(desc("valor_total"), *summaries.EXPORT_KEYS)
    df = sorted_summary.to(EXPORT_SCHEMA).withColumnsRenamed(
        EXPORT_HEADERS if published_headers else {}
    )
    written_count, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.table("export", schema=df.schema).replace(
            df, token, unless_empty=True
        ),
        lambda: log_rows(
            log,
            logging.INFO,
            "Top spender",
            sorted_summary["razao_social", "uf", "valor_total"],
            1,
        ),
    )
    if not written_count:
        log.error(
            "No clean row has a date, so there is nothing to export; an earlier export stays as it was"
        )


def staged_text_roundtrip(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Write the batch as compressed ';'-delimited text and read it back as the next stage would.

    All values are preserved, except that empty strings become null.
    """
    return Outputs(spark, output_dir).publish(
        "staged_expenses", read_input(spark, data_dir, "staged_expenses")
    )


def expense_enrich(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Enrich the batch with each operator's tax id, name, state and modality, and write it to ``enriched``.

    Rows with unmatched operators are kept because they are still real expenses.
    """
    return Outputs(spark, output_dir).publish(
        "enriched", _read_and_enrich_batch(spark, data_dir)
    )


def expense_validate_split(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    from_stored: bool = False,
) -> DataFrame:
    """Split the enriched batch into ``clean`` and ``quarantine``, and return the rows of both.

    A clean row has a valid CNPJ, a name and a positive amount. With ``from_stored``, the job starts
    from the input's ``enriched`` table instead of enriching its staged batch.
    """
    outputs = Outputs(spark, output_dir)
    write_clean_and_quarantine(
        (
            read_input(spark, data_dir, "enriched")
            if from_stored
            else _read_and_enrich_batch(spark, data_dir)
        ),
        outputs,
    )
    return read_clean_and_quarantine(outputs)


def expense_export_summary(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    leaf_only: bool = False,
    from_stored: bool = False,
    clean_file: str | None = None,
    published_headers: bool = False,
) -> DataFrame:
    """Export each operator's latest total, standard deviation, active quarters and mean per quarter.

    Only clean rows are aggregated, across all account levels unless ``leaf_only`` is set. They come from
    ``clean_file`` (Parquet or ';'-delimited text) if given, the input's ``clean`` table if ``from_stored``
    is set, or otherwise the staged batch. ``published_headers`` uses the headers existing consumers expect.
    """
    if clean_file:
        clean = read_stage_file(spark, clean_file, "clean")
    elif from_stored:
        clean = read_input(spark, data_dir, "clean")
    else:
        clean = validation.validate(_read_and_enrich_batch(spark, data_dir)).filter(
            "is_valid"
        )
    summary = summaries.build_export_summary(clean, leaf_only)
    write_export(
        summary, Outputs(spark, output_dir), published_headers=published_headers
    )
    return summary


def export_after_replay(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Run enrichment, validation, quarantine replay and export, each reading the previous stage's stored output.

    The export therefore includes rows released from quarantine. It is written with the published headers.
    """
    read_inputs(spark, data_dir, "staged_expenses", "register_rows", "dim_operators")
    work_dir = Outputs(spark, output_dir).folder
    expense_enrich(spark, data_dir, work_dir)
    expense_validate_split(spark, work_dir, work_dir, from_stored=True)
    quarantine_replay(spark, data_dir, work_dir)
    return expense_export_summary(
        spark, work_dir, work_dir, from_stored=True, published_headers=True
    )


def ingest_deliveries(
    archives: DataFrame, register: DataFrame, outputs: Outputs
) -> DataFrame:
    """Enrich and split the batches in ``archives`` (delivery, url, zip_bytes), and summarize each delivery."""
    scan = scan_batches(archives)
    deliveries = archives.select("delivery", col("url").alias("source"))
    unreadable = outputs.table("unreadable_files")
    if count := unreadable.replace(
        scan.files.filter(col("status") != OK).select("source", "status")
    ):
        log.warning(
            "%d files are unreadable; %s has the reason for each",
            count,
            unreadable.path,
        )
        log_rows(log, logging.WARNING, "Unreadable file", unreadable.read())

    enriched = outputs.table(
        "enriched",
        schema=extend_schema(ENRICHED_SCHEMA, source=TEXT, is_registered=FLAG),
    )
    enriched.replace(
        validation.enrich(
            scan.records, get_first_listings(register), mark_match="is_registered"
        )
    )
    write_clean_and_quarantine(enriched.read(), outputs)
    file_statuses = scan.files.join(deliveries, "source").withColumn(
        "readable", col("status") == OK
    )
    return validation.summarize_by_delivery(
        validation.validate(enriched.read()), file_statuses
    )


def zipped_batch_intake(
    spark: SparkSession, data_dir: Folders, zip_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the zipped staged batches under ``zip_dir``, and return row counts and totals per delivery.

    A delivery is a subfolder or a top-level file in ``zip_dir``. Rows are written to ``enriched``, ``clean``
    and ``quarantine``. Each file is either ingested in full or recorded in ``unreadable_files`` with a reason.
    """
    archives = read_zip_folder(spark, zip_dir)
    register = read_input(spark, data_dir, "register_rows")
    relative_path = substr("url", lit(len(files.qualify_path(spark, zip_dir)) + 2))
    delivery = regexp_replace(relative_path, r"(?is)/.*|\.zip\z", "")
    return ingest_deliveries(
        archives.withColumn("delivery", delivery), register, Outputs(spark, output_dir)
    )


def quarantine_reconciliation(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Summarize row counts and amounts by error combination, and fail if they do not reconcile with the input."""
    staged = read_input(spark, data_dir, "staged_expenses")
    summary = validation.summarize_by_errors(
        validation.validate(_read_and_enrich_batch(spark, data_dir))
    )
    (summary, metrics), (input_count, input_total) = run_concurrently(
        spark,
        lambda: materialize_with_metrics(
            summary, rows=zero_if_null(F.sum("row_count")), money=total_or_zero("total")
        ),
        staged.agg(
            F.count("*"), total_or_zero(parse_staged_amount("valor_despesas"))
        ).first,
    )
    if (metrics["rows"], metrics["money"]) != (input_count, input_total):
        raise ReconciliationError(
            f"{input_count} rows worth {input_total} went in, but {metrics['rows']} worth {metrics['money']} came out."
        )
    return summary.withColumn("row_share", try_divide("row_count", lit(input_count)))


def quarantine_replay(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Repair quarantined rows from the dimension, and move those that now pass validation to ``clean``.

    Uses the quarantine table in the output folder, splitting the input batch first if there is none.
    Results are stored in ``replayed``. ``clean`` and ``quarantine`` are then updated in one atomic commit,
    so an interrupted run cannot lose a row or release it twice.
    """
    dimension = read_input(spark, data_dir, "dim_operators")
    dimension_token = compute_input_token(spark, data_dir, "dim_operators")
    outputs = Outputs(spark, output_dir)
    validated = outputs.table("validated")
    replayed = outputs.table("replayed")

    def get_replay_token() -> str:
        return f"replay-{compute_token(replayed.version())}"

    if not validated.exists():
        write_clean_and_quarantine(_read_and_enrich_batch(spark, data_dir), outputs)
    if not (
        replayed.holds(dimension_token) and validated.ends_with(get_replay_token())
    ):
        replayed.replace(
            validation.replay_quarantined(
                outputs.table("quarantine").read(), dimension
            ),
            dimension_token,
        )
        revalidated = replayed.read().withColumnRenamed(
            "new_errors", "validation_errors"
        )
        validated.append(
            _with_destination(revalidated), get_replay_token(), replacing="quarantine"
        )
    return replayed.read().drop("uf", "modalidade")


def ghost_operator_expenses(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List operator ids that have expenses but are not in the register, with their totals and a likely cause."""
    tables = read_inputs(
        spark, data_dir, "staged_expenses", "register_rows", "dim_operators"
    )
    return discrepancies.find_unregistered_expenses(*tables)


def ghost_operator_resolution(
    spark: SparkSession,
    data_dir: Folders,
    min_confidence: float = resolution.MIN_CONFIDENCE,
) -> DataFrame:
    """Suggest a matching registered operator for each unregistered id, for manual review.

    Matching uses the id's digits, the tax id and name on its rows, and balances already stored in the
    warehouse under another id. Candidates below ``min_confidence`` are discarded as chance matches, and
    an id with no remaining candidates gets no suggestion.
    """
    tables = read_inputs(
        spark, data_dir, "staged_expenses", "register_rows", "fact_expenses"
    )
    return resolution.resolve_unregistered_ids(*tables, min_confidence)


def export_warehouse_gap(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Break down the difference between a batch's export and warehouse totals for each operator."""
    tables = read_inputs(
        spark, data_dir, "staged_expenses", "register_rows", "dim_operators"
    )
    return discrepancies.reconcile_export_with_warehouse(*tables)

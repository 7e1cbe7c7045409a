"""Jobs that consolidate raw statement lines and report on retained and dropped rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull

from claimbook.functions.accounts import is_leaf
from claimbook.functions.dates import DATE_LAYOUTS
from claimbook.logs import log_rows
from claimbook.operators import (
    consolidation,
    corrections,
    deliveries,
    estimates,
    statements,
)
from claimbook.operators.columns import alias_columns
from claimbook.operators.validation import to_staged_format
from claimbook.session import run_concurrently
from claimbook.sources.inputs import Folders, read_input, read_inputs
from claimbook.sources.outputs import Outputs
from claimbook.sources.tables import Table
from claimbook.workspace import materialize, observe_metrics

log = logging.getLogger(__name__)


def write_consolidated(lines: DataFrame, table: Table, token: str = "") -> None:
    """Write the consolidated lines to the table and log the zero, negative and duplicate line counts."""
    claims = consolidation.extract_claims_lines(lines)
    amount = col("valor_despesas")
    metrics = {
        "lines": count("*"),
        "zero": count_if(amount == 0),
        "negative": count_if(amount < 0),
    }
    observed_claims, observation = observe_metrics(claims, **metrics)
    rows_written = table.replace(consolidation.consolidate(observed_claims), token)
    # Spark discards a stage's observed metrics if the stage outputs no rows.
    counts = (
        observation.get
        if rows_written
        else claims.agg(*alias_columns(**metrics)).first().asDict()
    )
    log.info(
        "Of %(lines)d claims lines, %(zero)d were zero, %(negative)d negative and %(copies)d duplicates",
        counts | {"copies": counts["lines"] - counts["zero"] - rows_written},
    )


def expense_consolidate(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated, non-zero claims expenses from the statement lines to ``consolidated``.

    Negative balances are reversals and are retained. Non-ISO dates become null. The same rows are written
    to ``staged_expenses`` as compressed, semicolon-delimited text for the enrichment and load jobs.
    """
    outputs = Outputs(spark, output_dir)
    table = outputs.table("consolidated")
    write_consolidated(read_input(spark, data_dir, "statement_lines"), table)
    outputs.table("staged_expenses").replace(to_staged_format(table.read()))
    return table.read()


def statement_amount_parse(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Parse Brazilian-format opening and closing balances into ``parsed_amounts``, flagging failures."""
    failure_metrics = {
        f"{balance_type} {status}": count_if(col(f"{balance_type}_status") == status)
        for balance_type in ("inicial", "final")
        for status in ("missing", "unreadable")
    }
    parsed = statements.parse_amounts(read_input(spark, data_dir, "statement_lines"))
    parsed, observation = observe_metrics(parsed, **failure_metrics)
    published = Outputs(spark, output_dir).publish("parsed_amounts", parsed)
    log.info("Amounts that could not be read: %s", observation.get)
    return published


def statement_date_normalize(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Parse each line's dash- or slash-separated date and write the result to ``normalized_dates``."""
    format_metrics = {
        name: count_if(col("layout") == name)
        for name in (*DATE_LAYOUTS, "missing", "invalid")
    }
    normalized = statements.normalize_dates(
        read_input(spark, data_dir, "statement_lines")
    )
    normalized, observation = observe_metrics(normalized, **format_metrics)
    published = Outputs(spark, output_dir).publish("normalized_dates", normalized)
    log.info("Lines per date layout: %s", observation.get)
    return published


def description_filter_profile(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Sum balances by account title and flag the titles that match or nearly match the claims filter."""
    return statements.profile_titles(read_input(spark, data_dir, "statement_lines"))


def account_title_conflicts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find accounts that match the claims filter under one title but not another, with the excluded total.

    The filter checks only the title, so a line with a misspelled or missing title is silently dropped.
    """
    return statements.find_title_conflicts(
        read_input(spark, data_dir, "statement_lines")
    )


def consolidation_metrics(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count claims lines per source file by outcome: retained, or dropped as unparseable, zero or duplicate."""
    return consolidation.compute_file_metrics(
        read_input(spark, data_dir, "statement_lines")
    )


def duplicate_statement_report(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Write every occurrence of a duplicated claims line to ``duplicate_lines``, with the retained line's ID."""
    duplicates = consolidation.find_duplicate_lines(
        read_input(spark, data_dir, "statement_lines")
    )
    published = Outputs(spark, output_dir).publish("duplicate_lines", duplicates)
    log_rows(log, logging.INFO, "Duplicate line", published, count=5)
    return published


def opening_balance_breaks(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find accounts whose opening balance differs from the previous quarter's closing balance.

    Q1 is expected to open at 0. Other quarters are skipped if the previous quarter has no lines.
    """
    return statements.find_opening_balance_mismatches(
        read_input(spark, data_dir, "statement_lines")
    )


def _read_filed_claims(spark: SparkSession, data_dir: Folders) -> DataFrame:
    return corrections.join_claims_to_filings(
        *read_inputs(spark, data_dir, "statement_lines", "line_filings")
    )


def statement_restatements(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the claims balances that a branch resubmitted with a different amount, one row per correction.

    Consolidation removes only exact duplicates, so both amounts are retained and included in every total.
    """
    return corrections.find_restatements(
        corrections.versions(_read_filed_claims(spark, data_dir))
    )


def statement_corrections_apply(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Build ``current_balances`` by summing the latest version of each balance across branches.

    Claims lines missing an operator, date, account, amount or filing go to ``unusable_lines`` with a
    rejection reason. A balance omitted from a later filing keeps its previous value.
    """
    claims = materialize(_read_filed_claims(spark, data_dir))
    with Outputs(spark, output_dir).all_at_once() as outputs:
        balances, _ = run_concurrently(
            spark,
            lambda: outputs.publish(
                "current_balances",
                corrections.current_balances(corrections.versions(claims)),
            ),
            lambda: outputs.table("unusable_lines").replace(
                claims.filter(isnotnull("reason"))
            ),
        )
    return balances


def market_total_as_known(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each quarter's point-in-time market total at every month end, with a breakdown of changes.

    Late filings and corrections revise published totals; ``share_of_final`` is the ratio to the final total.
    """
    leaf_claims = _read_filed_claims(spark, data_dir).filter(
        is_leaf("cd_conta_contabil")
    )
    return corrections.compute_point_in_time_totals(corrections.versions(leaf_claims))


def filing_timeliness(
    spark: SparkSession,
    data_dir: Folders,
    deadline_days: int = deliveries.DEADLINE_DAYS,
) -> DataFrame:
    """Compute the days from quarter end to each operator's first filing, and flag late filings.

    Reports on the latest quarter exclude operators that have not filed yet, so this shows how long to wait.
    """
    return deliveries.compute_timeliness(
        read_input(spark, data_dir, "statement_lines"), deadline_days
    )


def approx_heavy_operators(
    spark: SparkSession, data_dir: Folders, min_share: float = 0.01
) -> DataFrame:
    """Estimate the most frequent operators (heavy hitters) in a single pass, without shuffling by ID."""
    return estimates.find_heavy_hitters(
        read_input(spark, data_dir, "statement_lines"), min_share
    )

"""End-to-end pipelines: portal extraction, warehouse build and full refresh.

Each stage writes a table and tags it with a token identifying the state of its inputs. A rerun with
the same output directory skips up-to-date stages, so it resumes where the previous run stopped.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimbook import layouts
from claimbook.errors import JobError, MissingInputError, NoDataError
from claimbook.operators import (
    consolidation,
    integrity,
    loading,
    market,
    summaries,
    trends,
    validation,
)
from claimbook.operators.balances import (
    get_latest_balances,
    aggregate_by_account_level,
    get_operator_balances,
)
from claimbook.operators.joins import apply_bloom_filter
from claimbook.operators.portal import LATEST_ARCHIVE_COUNT
from claimbook.operators.register import get_first_listings
from claimbook.plans.archives import write_skipped_archives
from claimbook.plans.batches import write_export, write_clean_and_quarantine
from claimbook.plans.loads import overwrite_date_partitions
from claimbook.plans.portal import fetch_latest
from claimbook.plans.statements import write_consolidated
from claimbook.session import run_concurrently
from claimbook.sources.archives import extract_expense_lines, scan_archives
from claimbook.sources.inputs import (
    Folders,
    compute_input_token,
    read_input,
    read_inputs,
    read_warehouse,
    compute_token,
)
from claimbook.sources.outputs import Outputs
from claimbook.sources.register_files import scan_register
from claimbook.sources.tables import Table
from claimbook.workspace import empty_dataframe

log = logging.getLogger(__name__)

PHASES = ("extraction", "warehouse", "both")


def etl_full_run(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    count: int = LATEST_ARCHIVE_COUNT,
    all_archives: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run the quarterly extraction: fetch, ingest, consolidate, enrich, validate and export.

    Processes the latest ``count`` archives per collection. With ``all_archives``, processes every input
    archive and does not need portal pages. Returns the unrounded export summary. If a stage yields no
    data, logs an error and returns an empty DataFrame, or raises if ``strict`` is set.
    """
    outputs = Outputs(spark, output_dir)
    try:
        _run_extract_stages(data_dir, outputs, None if all_archives else count)
    except NoDataError as error:
        _raise_if_strict(error, strict)
        return empty_dataframe(spark, layouts.OPERATOR_SUMMARY_SCHEMA)
    return outputs.table("operator_summary").read()


def warehouse_build(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Build the star schema from a register and a staged batch, and write its ``reports``.

    Returns a load summary for each date.
    """
    register, staged = read_inputs(spark, data_dir, "register_rows", "staged_expenses")
    token = compute_input_token(spark, data_dir, "register_rows", "staged_expenses")
    outputs = Outputs(spark, output_dir)
    _load_warehouse(outputs, register, staged, token)
    _write_reports(outputs)
    return integrity.summarize_load(
        outputs.table("level_totals").read(), outputs.table("dim_operators").read()
    )


def full_refresh(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    phase: str = "both",
    count: int = LATEST_ARCHIVE_COUNT,
    all_archives: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run the 'extraction' phase, the 'warehouse' phase or 'both', and return the latest expenses by state.

    Extraction is the same as in ``etl_full_run``. The warehouse loads the consolidated lines rather than
    the clean ones, so market totals still include reversals and operators with an invalid tax ID.
    If a phase yields no data, the run stops as in ``etl_full_run`` and the warehouse is left unchanged.
    """
    if phase not in PHASES:
        raise JobError(f"The phase must be one of {', '.join(PHASES)}, not {phase!r}.")
    outputs = Outputs(spark, output_dir)
    columns = ["uf", "data_trimestre", "total_expenses", "operators"]
    try:
        if phase != "warehouse":
            _run_extract_stages(data_dir, outputs, None if all_archives else count)
        if phase != "extraction":
            _rebuild_warehouse(outputs)
    except NoDataError as error:
        _raise_if_strict(error, strict)
        return empty_dataframe(spark, layouts.STATE_STATISTICS_SCHEMA).select(*columns)
    totals = outputs.table("level_totals").read()
    dimension = outputs.table("dim_operators").read()
    return market.state_totals(get_latest_balances(totals), dimension).select(*columns)


def warehouse_quarter_close(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Load a quarter into an existing warehouse and return the changes by date and state.

    The register is merged first so that rows for new operators can be loaded. The batch then overwrites
    its date partitions, and rejected rows go to ``rejected_expenses``. The new dimension, facts and
    ``reports`` are committed atomically, and the output directory can be the next quarter's input.
    """
    old_facts, old_dimension = read_warehouse(spark, data_dir)
    register, staged = read_inputs(spark, data_dir, "register_rows", "staged_expenses")
    with Outputs(spark, output_dir).all_at_once() as outputs:
        dimension = outputs.publish(
            "dim_operators", loading.merge_operators(old_dimension, register)
        )
        fact_table = outputs.table("fact_expenses")
        if _compute_version_token(fact_table) != compute_input_token(
            spark, data_dir, "fact_expenses"
        ):
            fact_table.replace(old_facts)
        run_concurrently(
            spark,
            lambda: overwrite_date_partitions(
                fact_table, loading.get_loadable_facts(staged, dimension)
            ),
            lambda: outputs.table("rejected_expenses").replace(
                loading.get_rejected_rows(staged, dimension)
            ),
        )
        _write_reports(outputs)
        old_totals = market.state_totals(
            get_operator_balances(old_facts), old_dimension
        )
        new_totals = market.state_totals(
            get_operator_balances(outputs.table("level_totals").read()), dimension
        )
        reloaded = fact_table.read(mark_newest="is_loaded").filter("is_loaded")
        return outputs.publish(
            "reports/quarter_close",
            market.compare_state_totals(old_totals, new_totals, reloaded),
        )


def _run_extract_stages(data_dir: Folders, outputs: Outputs, count: int | None) -> None:
    """Refresh every table from ``downloads`` to ``export``. If ``count`` is None, process all archives."""
    spark = outputs.spark
    input_names = (
        ["statement_archives"]
        if count is None
        else ["portal_pages", "statement_archives"]
    )
    archives_token = compute_token(
        compute_input_token(spark, data_dir, *input_names), count
    )
    register_token = compute_input_token(spark, data_dir, "register_files")
    consolidated = outputs.table("consolidated")
    register = outputs.table("register_records")

    def read_register() -> DataFrame:
        return scan_register(read_input(spark, data_dir, "register_files"))

    run_concurrently(
        spark,
        lambda: _consolidate_archives(data_dir, outputs, count, archives_token),
        lambda: _refresh_table(
            register,
            register_token,
            read_register,
            if_empty="No register file holds a readable record.",
        ),
    )

    token = _compute_version_token(consolidated, register)
    enriched, clean, summary = map(
        outputs.table, ("enriched", "clean", "operator_summary")
    )
    staged = validation.to_staged_format(consolidated.read())
    _refresh_table(
        enriched,
        token,
        lambda: validation.enrich(staged, get_first_listings(register.read())),
    )
    if not _is_up_to_date(clean, token):
        write_clean_and_quarantine(enriched.read(), outputs, token)

    # Track the clean table's own version for the export, since a quarantine replay may have added rows.
    token = _compute_version_token(clean)
    no_data_message = "No row with a date is clean; the quarantine says why."
    _refresh_table(
        summary,
        token,
        lambda: summaries.build_export_summary(clean.read()),
        if_empty=no_data_message,
    )
    if not _is_up_to_date(outputs.table("export"), token):
        write_export(summary.read(), outputs, token)


def _consolidate_archives(
    data_dir: Folders, outputs: Outputs, count: int | None, token: str
) -> None:
    spark = outputs.spark
    consolidated = outputs.table("consolidated")
    if _is_up_to_date(consolidated, token):
        return
    archives = read_input(spark, data_dir, "statement_archives")
    if count is not None:
        archives = _get_latest_downloads(
            read_input(spark, data_dir, "portal_pages"), archives, outputs, count
        )
    scan = scan_archives(archives)
    lines = extract_expense_lines(scan)
    _, has_no_lines = run_concurrently(
        spark,
        lambda: write_skipped_archives(scan, outputs),
        consolidation.drop_zero_balances(
            consolidation.extract_claims_lines(lines)
        ).isEmpty,
    )
    if has_no_lines:
        raise NoDataError(
            "No archive could be fetched."
            if archives.isEmpty()
            else "No archive holds claims expenses."
        )
    write_consolidated(lines, consolidated, token)


def _get_latest_downloads(
    pages: DataFrame, archives: DataFrame, outputs: Outputs, count: int
) -> DataFrame:
    downloads = outputs.table("downloads")
    has_previous_downloads = downloads.exists()
    selected = fetch_latest(pages, archives, outputs, count)
    if not has_previous_downloads:
        return downloads.read()
    return apply_bloom_filter(downloads.read(), selected, "url", selected.count()).join(
        selected, "url", "left_semi"
    )


def _rebuild_warehouse(outputs: Outputs) -> None:
    consolidated = outputs.table("consolidated")
    register = outputs.table("register_records")
    if not (consolidated.exists() and register.exists()):
        raise MissingInputError(
            f"{outputs.folder} has no consolidated lines and register; extract first."
        )
    staged = validation.to_staged_format(consolidated.read())
    operator_ids = loading.parse_staged_balances(staged).select("reg_ans").distinct()
    if operator_ids.join(loading.build_dimension(register.read()), "reg_ans").isEmpty():
        raise NoDataError(
            "No consolidated line of a registered operator can be loaded."
        )
    _load_warehouse(
        outputs, register.read(), staged, _compute_version_token(consolidated, register)
    )
    _write_reports(outputs)


def _load_warehouse(
    outputs: Outputs, register: DataFrame, staged: DataFrame, token: str
) -> None:
    facts, dimension = _get_warehouse_tables(outputs)
    _refresh_table(dimension, token, lambda: loading.build_dimension(register))
    _refresh_table(
        facts,
        token,
        lambda: loading.with_fact_ids(
            loading.get_loadable_facts(staged, dimension.read())
        ),
    )


def _write_reports(outputs: Outputs) -> None:
    """Write the integrity checks and reports concurrently, computing their shared totals only once."""
    fact_table, dimension_table = _get_warehouse_tables(outputs)
    facts = fact_table.read()
    dimension = dimension_table.read()
    token = _compute_version_token(fact_table, dimension_table)
    totals_table = outputs.table("level_totals")
    _refresh_table(totals_table, token, lambda: aggregate_by_account_level(facts))
    totals = totals_table.read()
    reports = {
        "integrity": lambda: integrity.build_integrity_report(totals, dimension),
        "summary": lambda: integrity.summarize_by_account_scope(totals),
        "account_levels": lambda: integrity.summarize_by_account_level(totals),
        "growth": lambda: trends.rank_operators_by_growth(totals, dimension),
        "state_totals": lambda: market.get_top_states(totals, dimension),
        "state_averages": lambda: market.state_averages(totals, dimension),
        "above_market": lambda: market.above_market(totals, dimension),
        "market_statistics": lambda: market.compute_statistics(totals, dimension),
    }
    writes = [
        partial(_refresh_table, outputs.table(f"reports/{name}"), token, build)
        for name, build in reports.items()
    ]
    run_concurrently(outputs.spark, *writes)


def _get_warehouse_tables(outputs: Outputs) -> tuple[Table, Table]:
    return outputs.table("fact_expenses"), outputs.table("dim_operators")


def _compute_version_token(*tables: Table) -> str:
    return compute_token(*(table.version() for table in tables))


def _is_up_to_date(table: Table, token: str) -> bool:
    if is_current := table.holds(token):
        log.info("%s is up to date", table.path)
    return is_current


def _refresh_table(
    table: Table,
    token: str,
    build: Callable[[], DataFrame],
    if_empty: str | None = None,
) -> None:
    """Rebuild the table if it is stale.

    If ``if_empty`` is set, an empty result raises ``NoDataError`` with that message and leaves the table unchanged.
    """
    if (
        not _is_up_to_date(table, token)
        and not table.replace(build(), token, unless_empty=bool(if_empty))
        and if_empty
    ):
        raise NoDataError(if_empty)


def _raise_if_strict(error: NoDataError, strict: bool) -> None:
    log.error("Stopped, leaving the later stages' tables as they were: %s", error)
    if strict:
        raise error

"""Warehouse load jobs. Each table is updated atomically, and every job is safe to rerun.

To update a warehouse in place, pass its directory as both an input and the output.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    when,
)

from claimbook.functions.accounts import is_leaf
from claimbook.functions.amounts import total
from claimbook.operators import loading
from claimbook.operators.balances import get_operator_balances
from claimbook.operators.joins import lookup_join, with_membership_flag
from claimbook.operators.market import state_totals
from claimbook.session import run_concurrently
from claimbook.sources.inputs import (
    Folders,
    compute_input_token,
    read_input,
    read_inputs,
    read_warehouse,
    compute_token,
)
from claimbook.sources.outputs import Outputs
from claimbook.sources.tables import Table
from claimbook.workspace import materialize_with_metrics, observe_metrics

log = logging.getLogger(__name__)


def _publish_dimension(outputs: Outputs, dimension: DataFrame) -> DataFrame:
    """Overwrite the dimension table, keeping the column that records each row's load outcome."""
    table = outputs.table("dim_operators", schema=dimension.schema)
    table.replace(dimension)
    return table.read()


def operator_dim_load(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Insert newly registered operators into ``dim_operators``, leaving existing rows unchanged."""
    dimension, register = read_inputs(spark, data_dir, "dim_operators", "register_rows")
    return _publish_dimension(
        Outputs(spark, output_dir), loading.insert_operators(dimension, register)
    )


def operator_dim_update(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Upsert a newer register into ``dim_operators`` (SCD Type 1), so changes apply to all reports.

    Nulls in the register do not overwrite existing values, and deregistered operators are retained.
    """
    dimension, register = read_inputs(spark, data_dir, "dim_operators", "register_rows")
    return _publish_dimension(
        Outputs(spark, output_dir), loading.merge_operators(dimension, register)
    )


def operator_dim_changes(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the old and new value of every field that ``operator_dim_update`` would overwrite.

    The dimension keeps no history, so changing an operator's state also reassigns all its past expenses.
    """
    return loading.find_changed_fields(
        *read_inputs(spark, data_dir, "dim_operators", "register_rows")
    )


def operator_cascade_delete(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Delete deregistered operators and all their facts, and return the remaining facts.

    Facts are deleted first, so a failure between the two writes leaves no orphaned facts.
    """
    facts, dimension = read_warehouse(spark, data_dir)
    is_deregistered = ~col("is_registered")
    operators, metrics = materialize_with_metrics(
        loading.with_registration_flag(
            dimension, read_input(spark, data_dir, "register_rows")
        ),
        deleted=count_if(is_deregistered),
    )
    outputs = Outputs(spark, output_dir)
    fact_table = outputs.table("fact_expenses")
    remaining_count = fact_table.replace(
        lookup_join(facts, operators.filter(is_deregistered), "reg_ans", "left_anti")
    )
    outputs.table("dim_operators").replace(operators.filter(~is_deregistered))
    log.info(
        "Deleted %d operators and their %d facts",
        metrics["deleted"],
        facts.count() - remaining_count,
    )
    return fact_table.read()


def expense_fact_load(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Load a staged batch into the typed table ``fact_expenses``, partitioned by date.

    Rows with an unknown operator, or without a valid date, account or amount, are rejected;
    ``expense_load_rejects`` lists them. This overwrites the whole table. For an incremental
    load, use ``expense_quarter_reload``.
    """
    staged, dimension = read_inputs(spark, data_dir, "staged_expenses", "dim_operators")
    table = Outputs(spark, output_dir).table("fact_expenses")
    # Count the batch after an outer join: Spark would skip its scan in a semi join with an empty right side.
    flagged = with_membership_flag(
        staged, dimension.select("reg_ans").distinct(), "reg_ans", "is_known"
    )
    flagged, observation = observe_metrics(flagged, rows=count("*"))
    loaded_count = table.replace(
        loading.with_fact_ids(loading.parse_staged_balances(flagged.filter("is_known")))
    )
    log.info(
        "Loaded %d rows and rejected %d",
        loaded_count,
        observation.get["rows"] - loaded_count,
    )
    return table.read()


def expense_load_rejects(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List the staged rows that a fact load rejects, with their raw values and rejection reasons."""
    return loading.get_rejected_rows(
        *read_inputs(spark, data_dir, "staged_expenses", "dim_operators")
    )


def overwrite_date_partitions(table: Table, batch: DataFrame) -> None:
    """Overwrite the date partitions covered by a ``get_loadable_facts`` batch, assigning new fact ids."""
    (max_id,) = table.read().agg(greatest(F.max("id"), lit(0))).first()
    table.replace_partitions(loading.with_fact_ids(batch, after=max_id))


def expense_quarter_reload(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Overwrite only the date partitions of ``fact_expenses`` that a new batch covers.

    If the output table does not exist, it is first initialized with a partitioned copy of the input facts.
    """
    facts, dimension = read_warehouse(spark, data_dir)
    batch = loading.get_loadable_facts(
        read_input(spark, data_dir, "staged_expenses"), dimension
    )
    table = Outputs(spark, output_dir).table("fact_expenses")
    if not table.exists():
        table.replace(facts)
    overwrite_date_partitions(table, batch)
    rows = table.read(mark_newest="is_loaded")
    return rows.withColumn(
        "origin", when(col("is_loaded"), "loaded").otherwise("kept")
    ).drop("id", "is_loaded")


def expense_balance_merge(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Upsert a batch's balances into the stored balances and write the result to ``merged_balances``.

    Changed balances are also written to ``restated_balances``. Nothing is deleted: balances from previous
    batches in the same output directory are retained until a later batch or the facts restate them.
    """
    facts, dimension = read_warehouse(spark, data_dir)
    batch = loading.get_loadable_facts(
        read_input(spark, data_dir, "staged_expenses"), dimension
    )
    outputs = Outputs(spark, output_dir)
    previous_balances = outputs.table("merged_balances").read()
    merged = outputs.publish(
        "merged_balances", loading.merge_balances(facts, batch, previous_balances)
    )
    outputs.table("restated_balances").replace(
        merged.filter(col("outcome") == "restated").drop("outcome")
    )
    return merged


def statistics_table_refresh(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh ``state_statistics`` by date and state, recomputing only the batch's dates.

    Aggregates of the facts alone are cached in ``fact_statistics``. The facts are rescanned only
    when they or the dimension change, so the result always matches a full refresh.
    """
    facts, dimension = read_warehouse(spark, data_dir)
    batch = loading.get_loadable_facts(
        read_input(spark, data_dir, "staged_expenses"), dimension
    )
    warehouse_token = compute_input_token(
        spark, data_dir, "fact_expenses", "dim_operators"
    )
    batch_token = compute_token(
        warehouse_token, compute_input_token(spark, data_dir, "staged_expenses")
    )
    base_table, table = map(
        Outputs(spark, output_dir).table, ("fact_statistics", "state_statistics")
    )

    def rebuild_stale_tables() -> None:
        if not base_table.holds(warehouse_token):
            base_table.replace(
                state_totals(get_operator_balances(facts), dimension), warehouse_token
            )
        if not table.holds(batch_token):
            table.replace(base_table.read(), batch_token)

    # A date with only parent accounts in the batch yields no statistics, but its partition must still be cleared.
    filings = batch.groupBy("reg_ans", "data_trimestre").agg(
        total("vl_saldo_final", is_leaf()).alias("balance")
    )
    dates = collect_set(col("data_trimestre").cast("string"))
    _, (filings, metrics) = run_concurrently(
        spark,
        rebuild_stale_tables,
        lambda: materialize_with_metrics(filings, dates=dates),
    )
    table.replace_partitions(
        state_totals(filings.filter(isnotnull("balance")), dimension), metrics["dates"]
    )
    return table.read(mark_newest="refreshed")

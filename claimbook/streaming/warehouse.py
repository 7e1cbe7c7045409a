"""Streaming upserts of facts and register listings into per-operator tables.

Each micro-batch appends rows only for the operators that changed. The changes are merged on read
and compacted periodically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, lit, size

from claimbook.functions.amounts import total
from claimbook.functions.text import trimmed
from claimbook.layouts import LISTED_OPERATORS_SCHEMA, OPERATOR_DETAIL_FIELDS
from claimbook.operators.balances import filter_leaf_accounts
from claimbook.operators.columns import alias_columns
from claimbook.sources.inputs import Folders, read_input, stream_input
from claimbook.sources.outputs import Outputs
from claimbook.sources.tables import Table
from claimbook.streaming.batches import process_available_batches


def _upsert(table: Table, changes_df: DataFrame) -> None:
    table.append(table.merge.reduce(changes_df))
    table.fold()


def stream_operator_snapshot(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each operator's latest year-to-date total into ``operator_snapshot`` from the fact stream.

    A stateful aggregation sums by operator and date and emits only the updated groups. Late data for
    a date before the operator's latest only contributes to its active quarters.
    """
    facts_df = filter_leaf_accounts(
        stream_input(spark, data_dir, "fact_expenses", files_per_batch)
    )
    filings_df = (
        facts_df.groupBy("reg_ans", col("data_trimestre").alias("latest_date"))
        .agg(*alias_columns(ytd_total=total("vl_saldo_final"), row_count=count("*")))
        .withColumn("active_dates", array("latest_date"))
    )
    outputs = Outputs(spark, output_dir)
    snapshot = outputs.table("operator_snapshot")
    process_available_batches(
        filings_df, outputs, "snapshot", lambda df, _: _upsert(snapshot, df), "update"
    )
    return (
        snapshot.read()
        .withColumn("active_quarters", size("active_dates"))
        .drop("active_dates")
    )


def stream_register_upsert(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert streamed register listings into ``dim_operators``.

    For each operator, the listing with the highest ``line_no`` replaces the entire row. The table is
    seeded from the input dimension with a null ``line_no``, so any listing overrides a seed row.
    """
    listings_df = stream_input(spark, data_dir, "register_rows", files_per_batch)
    updates_df = listings_df.select(
        trimmed("registro_operadora").alias("reg_ans"),
        *OPERATOR_DETAIL_FIELDS,
        "line_no"
    )
    outputs = Outputs(spark, output_dir)
    dimension = outputs.table("dim_operators", schema=LISTED_OPERATORS_SCHEMA)
    if not dimension.exists():
        dimension.replace(
            read_input(spark, data_dir, "dim_operators").withColumn(
                "line_no", lit(None)
            )
        )
    process_available_batches(
        updates_df, outputs, "register", lambda df, _: _upsert(dimension, df)
    )
    return dimension.read()

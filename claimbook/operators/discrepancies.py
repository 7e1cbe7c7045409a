"""Reconciliation of a staged batch against the register and the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from claimbook.functions.accounts import is_leaf
from claimbook.functions.amounts import parse_staged_amount, total_or_zero
from claimbook.functions.dates import iso_date
from claimbook.functions.text import trimmed, zero_pad
from claimbook.operators.columns import alias_columns
from claimbook.operators.joins import with_membership_flag
from claimbook.operators.register import (
    REGISTRY_ID_LENGTH,
    get_first_listings,
    get_registered_ids,
)
from claimbook.operators.validation import enrich, validate


def find_unregistered_expenses(
    staged: DataFrame, register: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Return the unregistered operator IDs that filed expenses, with their totals and a likely cause."""
    registered_ids = get_registered_ids(register)
    operator_totals = (
        staged.filter(isnotnull("reg_ans"))
        .groupBy(trimmed("reg_ans").alias("reg_ans"))
        .agg(
            *alias_columns(
                row_count=count("*"),
                total=total_or_zero(parse_staged_amount("valor_despesas")),
            )
        )
    )
    unregistered = operator_totals.join(registered_ids, "reg_ans", "left_anti")
    unregistered = with_membership_flag(
        unregistered, dimension, "reg_ans", "in_dimension"
    )
    unregistered = unregistered.withColumn(
        "padded_id", zero_pad("reg_ans", REGISTRY_ID_LENGTH)
    )
    unregistered = with_membership_flag(
        unregistered, registered_ids.toDF("padded_id"), "padded_id", "lost_zeros"
    )
    cause = when(col("lost_zeros"), "lost_zeros").when(
        col("in_dimension"), "deregistered"
    )
    return unregistered.select(
        *operator_totals.columns, cause.otherwise("unknown").alias("cause")
    )


def reconcile_export_with_warehouse(
    staged: DataFrame, register: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Compare each operator's export and warehouse totals for the latest date.

    The export includes valid rows at all account levels. The warehouse includes leaf rows for
    known operators, including reversals and rows with invalid tax IDs.
    """
    latest_date = (
        staged.select("data_str")
        .distinct()
        .agg(F.max(iso_date("data_str")).cast("string"))
        .scalar()
    )
    df = staged.filter((col("data_str") == latest_date) & isnotnull("reg_ans"))
    df = validate(
        enrich(
            with_membership_flag(df, dimension, "reg_ans", "is_known"),
            get_first_listings(register),
        )
    )
    is_exported = col("is_valid")
    is_loaded = coalesce(col("is_known") & is_leaf("cd_conta_contabil"), lit(False))
    totals = df.groupBy("reg_ans").agg(
        total_or_zero("valor", is_exported).alias("export_total"),
        total_or_zero("valor", is_loaded).alias("warehouse_total"),
        total_or_zero("valor", is_exported & ~is_loaded).alias("export_only"),
        total_or_zero("valor", is_loaded & ~is_exported).alias("warehouse_only"),
    )
    return totals.withColumn("gap", col("export_total") - col("warehouse_total"))

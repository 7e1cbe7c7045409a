"""Operator and balance lookups by tax id (CNPJ)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    row_number,
    when,
)

from claimbook.functions.display import currency, masked_cnpj
from claimbook.operators.balances import filter_leaf_accounts
from claimbook.operators.joins import lookup_join
from claimbook.operators.market import TOP_COUNT
from claimbook.operators.ranking import first_per_key, top_n, with_row_number
from claimbook.workspace import materialize_with_metrics

# Histories with more rows use a distributed sort instead of a single-task window.
MAX_ROWS_PER_WINDOW = 250_000

# Maps each row number column of a history to the column it sorts by, in descending order.
HISTORY_SORT_COLUMNS = {"date_order": "data_trimestre", "value_order": "vl_saldo_final"}


def get_operator_per_cnpj(dimension: DataFrame) -> DataFrame:
    """Deduplicate operators by CNPJ, keeping the one with the lowest id."""
    return first_per_key(dimension, "cnpj", ["reg_ans"])


def details(lookups: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return operator details for each lookup. The CNPJ must match the dimension's value exactly."""
    operators = get_operator_per_cnpj(dimension).withColumn(
        "cnpj_display", masked_cnpj("cnpj")
    )
    return lookup_join(lookups, operators, "cnpj").select(
        "lookup_id",
        isnotnull("reg_ans").alias("found"),
        "reg_ans",
        "razao_social",
        "uf",
        "modalidade",
        coalesce("cnpj_display", lit("")).alias("cnpj_display"),
    )


def get_expense_histories(
    lookups: DataFrame,
    dimension: DataFrame,
    facts: DataFrame,
    max_window_rows: int = MAX_ROWS_PER_WINDOW,
) -> DataFrame:
    """Return all facts for each requested operator, with row numbers by date and by value."""
    # Counting all operators reads one column and shuffles one row each, which is cheaper than joining first.
    size_flags = facts.groupBy("reg_ans").agg(
        (count("*") > max_window_rows).alias("is_long")
    )
    operators = get_operator_per_cnpj(dimension.select("reg_ans", "cnpj")).join(
        lookups.select("cnpj").distinct(), "cnpj"
    )
    operators, metrics = materialize_with_metrics(
        operators.join(size_flags, "reg_ans"), long=count_if("is_long")
    )
    columns = [
        "cnpj",
        "id",
        *HISTORY_SORT_COLUMNS,
        "reg_ans",
        "data_trimestre",
        "conta_contabil",
        "vl_saldo_final",
    ]

    histories = lookup_join(
        facts, operators.filter(~col("is_long")), "reg_ans", "inner"
    )
    for rank_col, sort_col in HISTORY_SORT_COLUMNS.items():
        window = Window.partitionBy("reg_ans").orderBy(desc(sort_col), "id")
        histories = histories.withColumn(
            rank_col, row_number().over(window).cast("long")
        )
    histories = histories.select(*columns)

    if metrics["long"]:
        long_histories = lookup_join(
            facts, operators.filter("is_long"), "reg_ans", "inner"
        )
        for rank_col, sort_col in HISTORY_SORT_COLUMNS.items():
            long_histories = with_row_number(
                long_histories, rank_col, ["reg_ans"], desc(sort_col), "id"
            ).drop("group_size")
        histories = histories.union(long_histories.select(*columns))
    return histories.withColumn("amount_display", currency("vl_saldo_final"))


def get_largest_balances(
    facts: DataFrame, dimension: DataFrame, limit: int = TOP_COUNT
) -> DataFrame:
    """Return the largest individual leaf balances of known operators, with operator names.

    The top ``limit`` per-operator maximums give a lower bound, so only rows at or above it are joined.
    """
    balance = col("vl_saldo_final")
    leaf_facts = filter_leaf_accounts(facts)
    max_balances = (
        leaf_facts.groupBy("reg_ans")
        .agg(F.max(balance).alias("peak"))
        .join(dimension, "reg_ans", "left_semi")
    )
    lower_bound = (
        max_balances.orderBy(desc("peak"))
        .limit(limit)
        .agg(when(count("*") == limit, F.min("peak")))
    )
    candidates = lookup_join(
        leaf_facts.filter(balance >= coalesce(lower_bound.scalar(), balance)),
        dimension,
        "reg_ans",
        "inner",
    )
    candidates = candidates.select(
        "id", "reg_ans", "razao_social", "data_trimestre", balance
    )
    return top_n(candidates, limit, balance.desc(), "id")

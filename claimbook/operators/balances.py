"""Balance aggregations. Every report follows two rules: sum leaf accounts only, and never sum across quarters.

Parent accounts are rollups of their leaves, and balances are year-to-date. Reports pre-aggregate
the facts to one row per operator here, before any join, so an operator with a third of all rows
does not skew the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    length,
    lit,
    make_date,
    struct,
    year,
)

from claimbook.functions.accounts import LEAF_LENGTH, is_leaf
from claimbook.functions.amounts import total
from claimbook.operators.columns import alias_columns

QUARTERS = (1, 2, 3, 4)


def filter_leaf_accounts(facts: DataFrame) -> DataFrame:
    """Return the fact rows for leaf accounts."""
    return facts.filter(is_leaf())


def aggregate_by_account_level(facts: DataFrame) -> DataFrame:
    """Aggregate the facts to one row per operator, date and ``account_level``.

    Already aggregated input is returned unchanged, so reports can share one materialized copy in place of the facts.
    """
    if "balance" in facts.columns:
        return facts
    value = col("vl_saldo_final")
    return facts.groupBy(
        "reg_ans", "data_trimestre", length("conta_contabil").alias("account_level")
    ).agg(
        *alias_columns(balance=total(value), lowest=F.min(value), highest=F.max(value)),
        *alias_columns(rows=count("*"), null_values=count_if(value.isNull())),
    )


def get_operator_balances(facts: DataFrame) -> DataFrame:
    """Return the year-to-date ``balance`` per operator and date, summed over leaf accounts."""
    leaf_totals = aggregate_by_account_level(facts).filter(
        col("account_level") == LEAF_LENGTH
    )
    return leaf_totals.select("reg_ans", "data_trimestre", "balance")


def get_latest_balances(facts: DataFrame) -> DataFrame:
    """Return ``get_operator_balances`` for the latest date found at any account level."""
    latest_date = facts.agg(F.max("data_trimestre")).scalar()
    return get_operator_balances(facts.filter(col("data_trimestre") == latest_date))


def pivot_ytd_by_quarter(
    facts: DataFrame, keys: Sequence[str] = ("reg_ans",)
) -> DataFrame:
    """Pivot to one row per key and year (``ano``), with ``q1_ytd`` to ``q4_ytd``. Missing quarters are null."""
    quarter = F.quarter("data_trimestre")
    by_year = filter_leaf_accounts(facts).groupBy(
        *keys, year("data_trimestre").alias("ano")
    )
    return by_year.agg(
        *(
            total("vl_saldo_final", quarter == number).alias(f"q{number}_ytd")
            for number in QUARTERS
        )
    )


def compute_quarterly_spend(
    facts: DataFrame, keys: Sequence[str] = ("reg_ans",)
) -> DataFrame:
    """Compute ``ytd`` and ``spend`` for each filed quarter. ``spend`` is null if the year's previous quarter is missing.

    Pivoting a year's quarters into columns takes one shuffle, whereas a window would add a second.
    """

    def build_quarter_struct(number: int) -> Column:
        ytd = col(f"q{number}_ytd")
        start_date = make_date("ano", lit(3 * number - 2), lit(1))
        spend = ytd - col(f"q{number - 1}_ytd") if number > 1 else ytd
        return struct(*alias_columns(quarter_start=start_date, ytd=ytd, spend=spend))

    quarters = pivot_ytd_by_quarter(facts, keys).select(
        *keys, inline(array(*map(build_quarter_struct, QUARTERS)))
    )
    return quarters.filter(isnotnull("ytd"))

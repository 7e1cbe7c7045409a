"""Rollups and checks over the account hierarchy, where a code is the parent of all codes that start with it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lag,
    left,
    length,
    lit,
    max_by,
    substring,
    when,
    year,
)

from claimbook.functions.accounts import LEAF_LENGTH, account_prefixes, is_leaf
from claimbook.functions.amounts import zero_if_null, safe_divide, total, total_or_zero
from claimbook.operators.balances import filter_leaf_accounts
from claimbook.operators.columns import alias_columns
from claimbook.operators.joins import lookup_join
from claimbook.operators.loading import BALANCE_KEY


def roll_up(facts: DataFrame) -> DataFrame:
    """Compute market totals and distinct operator counts for every prefix of the leaf account codes.

    Exploding each fact into its nine prefixes would multiply the shuffle size. Instead, an operator is
    counted only at its first account under each prefix: the one whose common prefix with the previous
    account is shorter than that prefix. Only the per-account market totals are then exploded.
    """
    accounts = (
        filter_leaf_accounts(facts)
        .groupBy(*BALANCE_KEY)
        .agg(total("vl_saldo_final").alias("amount"))
    )
    # After aggregation, a filing has at most one row per account, regardless of its input row count.
    filing_window = Window.partitionBy("reg_ans", "data_trimestre").orderBy(
        "conta_contabil"
    )
    accounts = accounts.withColumn(
        "previous", lag("conta_contabil").over(filing_window)
    )
    common_prefix_lengths = [
        when(col("previous").startswith(substring("conta_contabil", 1, level)), level)
        for level in range(LEAF_LENGTH - 1, 0, -1)
    ]
    market_totals = accounts.groupBy(
        "data_trimestre",
        "conta_contabil",
        coalesce(*common_prefix_lengths, lit(0)).alias("shared"),
    ).agg(*alias_columns(amount=total("amount"), operators=count("*")))

    prefixes = market_totals.withColumn("account_prefix", explode(account_prefixes()))
    prefixes = prefixes.withColumn("account_level", length("account_prefix"))
    is_first_under_prefix = col("shared") < col("account_level")
    return prefixes.groupBy("data_trimestre", "account_prefix", "account_level").agg(
        *alias_columns(
            total=total("amount"),
            operators=F.sum(when(is_first_under_prefix, col("operators"))),
        )
    )


def find_unbalanced_parents(facts: DataFrame) -> DataFrame:
    """Return the parent accounts whose reported balance differs from the sum of their leaf accounts.

    A leaf is rolled up only to the levels at which its own filing reports a parent account.
    """
    filing_keys = ["reg_ans", "data_trimestre"]
    balance = col("vl_saldo_final")
    parents = facts.filter(length("conta_contabil").between(1, LEAF_LENGTH - 1))
    level_masks = parents.groupBy(*filing_keys).agg(
        expr("bit_or(1 << length(conta_contabil))").alias("level_bits")
    )
    contributions = (
        lookup_join(filter_leaf_accounts(facts), level_masks, filing_keys, "inner")
        .withColumn("level", explode(lit(list(range(1, LEAF_LENGTH)))))
        .filter(bit_get("level_bits", "level") == 1)
        .select(
            *filing_keys,
            *alias_columns(conta_contabil=left("conta_contabil", "level"), leaf=balance)
        )
    )
    totals = (
        parents.select(*filing_keys, "conta_contabil", balance.alias("parent"))
        .unionByName(contributions, allowMissingColumns=True)
        .groupBy(*filing_keys, "conta_contabil")
        .agg(
            *alias_columns(
                reported=total("parent"),
                leaf_total=total_or_zero("leaf"),
                leaf_rows=count("leaf"),
            )
        )
    )
    return totals.withColumn("difference", col("reported") - col("leaf_total")).filter(
        "difference != 0"
    )


def compute_double_counting(facts: DataFrame) -> DataFrame:
    """Split each operator's naive annual sum into its true total and double counting across quarters and levels."""
    date_totals = facts.groupBy("reg_ans", "data_trimestre", is_leaf().alias("is_leaf"))
    date_totals = date_totals.agg(total("vl_saldo_final").alias("amount"))
    leaf_date = when(col("is_leaf"), col("data_trimestre"))
    annual_totals = date_totals.groupBy(
        "reg_ans", year("data_trimestre").alias("ano")
    ).agg(
        F.max(leaf_date).alias("last_date"),
        total("amount").alias("naive_total"),
        max_by("amount", leaf_date).alias("true_total"),
        total("amount", ~col("is_leaf")).alias("parents"),
    )
    true_total = col("true_total")
    return annual_totals.filter(isnotnull("last_date")).select(
        "reg_ans",
        "ano",
        "last_date",
        "naive_total",
        "true_total",
        (col("naive_total") - true_total - zero_if_null("parents")).alias(
            "from_quarters"
        ),
        zero_if_null("parents").alias("from_hierarchy"),
        when(true_total > 0, safe_divide("naive_total", true_total)).alias(
            "overcount_ratio"
        ),
    )

"""Post-load data integrity checks for the warehouse."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count_distinct,
    inline,
    isnotnull,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from claimbook.functions.accounts import LEAF_LENGTH
from claimbook.functions.amounts import zero_if_null, total, total_or_zero
from claimbook.operators.balances import aggregate_by_account_level
from claimbook.operators.columns import alias_columns
from claimbook.operators.joins import with_membership_flag


def build_integrity_report(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Report table row counts, orphan and null violations, and row counts per date."""

    def build_check(name: Column, count: Column, must_be_zero: bool = False) -> Column:
        return struct(
            *alias_columns(
                check_name=name,
                total=count,
                passed=count == 0 if must_be_zero else lit(True),
            )
        )

    level_totals = with_membership_flag(
        aggregate_by_account_level(facts), dimension, "reg_ans", "is_known"
    )
    row_count = col("rows")
    has_date = isnotnull("data_trimestre")
    counts_by_date = level_totals.groupBy("data_trimestre").agg(
        F.sum(row_count).alias("rows"),
        F.sum(when(~col("is_known"), row_count)).alias("orphans"),
        F.sum("null_values").alias("null_values"),
    )
    quarter_name = concat(lit("quarter "), col("data_trimestre").cast("string"))
    counts = counts_by_date.agg(
        F.sum(row_count).alias("fact_rows"),
        F.sum("orphans").alias("orphan_rows"),
        F.sum(when(~has_date, row_count)).alias("null_dates"),
        F.sum("null_values").alias("null_values"),
        sort_array(
            collect_list(when(has_date, build_check(quarter_name, row_count)))
        ).alias("quarters"),
    ).withColumn("dim_rows", dimension.agg(F.count("*")).scalar())
    size_checks = [
        build_check(lit(name), zero_if_null(name)) for name in ("dim_rows", "fact_rows")
    ]
    violation_checks = [
        build_check(lit(name), zero_if_null(name), True)
        for name in ("orphan_rows", "null_dates", "null_values")
    ]
    return counts.select(
        inline(concat(array(*size_checks, *violation_checks), "quarters"))
    )


def build_duplicate_key_report(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Report the number of duplicated values and surplus rows for each warehouse key."""

    def count_duplicates(
        key_name: str, keys: DataFrame, must_be_unique: bool
    ) -> DataFrame:
        duplicates = (
            keys.dropna()
            .groupBy(*keys.columns)
            .agg(F.count("*").alias("rows"))
            .filter(col("rows") > 1)
        )
        return duplicates.agg(
            lit(key_name).alias("key_name"),
            F.count("*").alias("repeated_values"),
            zero_if_null(F.sum(col("rows") - 1)).alias("surplus_rows"),
            ((F.count("*") == 0) | lit(not must_be_unique)).alias("passed"),
        )

    reports = [
        count_duplicates(
            "operator_id", dimension.select("reg_ans"), must_be_unique=True
        ),
        count_duplicates("fact_id", facts.select("id"), must_be_unique=True),
        count_duplicates(
            "operator_cnpj", dimension.select("cnpj"), must_be_unique=False
        ),
        count_duplicates("fact_content", facts.drop("id"), must_be_unique=False),
    ]
    return reduce(DataFrame.union, reports)


def summarize_by_account_scope(facts: DataFrame) -> DataFrame:
    """Compute the same statistics for all accounts and for leaf accounts; the difference is double counting."""

    def summarize_scope(scope: str, in_scope: Column) -> Column:
        def scoped_col(name: str) -> Column:
            return when(in_scope, col(name))

        return struct(
            lit(scope).alias("account_scope"),
            count_distinct(scoped_col("reg_ans")).alias("operators"),
            count_distinct(scoped_col("data_trimestre")).alias("quarters"),
            *alias_columns(
                first_date=F.min(scoped_col("data_trimestre")),
                last_date=F.max(scoped_col("data_trimestre")),
            ),
            total(scoped_col("balance")).alias("total"),
            *alias_columns(
                min_value=F.min(scoped_col("lowest")),
                max_value=F.max(scoped_col("highest")),
            ),
        )

    summaries = array(
        summarize_scope("all", lit(True)),
        summarize_scope("leaf", col("account_level") == LEAF_LENGTH),
    )
    return (
        aggregate_by_account_level(facts)
        .agg(summaries.alias("scopes"))
        .select(inline("scopes"))
    )


def summarize_by_account_level(facts: DataFrame) -> DataFrame:
    """Return row counts and totals per account code length, from facts or ``aggregate_by_account_level`` output."""
    if "balance" in facts.columns:
        return facts.groupBy("account_level").agg(
            *alias_columns(row_count=F.sum("rows"), total_value=total("balance"))
        )
    by_level = facts.groupBy(length("conta_contabil").alias("account_level"))
    return by_level.agg(
        *alias_columns(row_count=F.count("*"), total_value=total("vl_saldo_final"))
    )


def summarize_load(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return row counts, operator counts and balance totals per date, along with the dimension's row count."""
    is_leaf_level = col("account_level") == LEAF_LENGTH
    by_date = aggregate_by_account_level(facts).groupBy("data_trimestre")
    summary = by_date.agg(
        *alias_columns(fact_rows=F.sum("rows"), operators=count_distinct("reg_ans")),
        *alias_columns(
            total=total("balance"), leaf_total=total_or_zero("balance", is_leaf_level)
        ),
    )
    return summary.withColumn("dim_rows", dimension.agg(F.count("*")).scalar())

"""Data quality reports for a loaded warehouse and its account hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.operators import estimates, hierarchy, integrity, lookups
from claimbook.operators.market import TOP_COUNT
from claimbook.sources.inputs import Folders, read_input, read_warehouse


def warehouse_integrity_report(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count the warehouse's total rows, orphan rows, null dates, null values and rows per quarter."""
    return integrity.build_integrity_report(*read_warehouse(spark, data_dir))


def warehouse_key_report(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Check that operator ids and fact ids are unique, since file-based tables have no unique constraints.

    Also counts shared tax ids and duplicate facts with different ids. These are allowed, but a
    spike suggests that a batch was loaded twice.
    """
    return integrity.build_duplicate_key_report(*read_warehouse(spark, data_dir))


def warehouse_summary(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Summarize the facts for all accounts and for leaf accounts only, to expose double counting."""
    return integrity.summarize_by_account_scope(
        read_input(spark, data_dir, "fact_expenses")
    )


def account_level_distribution(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count and sum the facts by account code length, to show which levels were loaded."""
    return integrity.summarize_by_account_level(
        read_input(spark, data_dir, "fact_expenses")
    )


def top_leaf_expenses(
    spark: SparkSession, data_dir: Folders, count: int = TOP_COUNT
) -> DataFrame:
    """List the largest individual leaf balances, to help spot misplaced decimal separators."""
    return lookups.get_largest_balances(*read_warehouse(spark, data_dir), count)


def account_rollup(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Roll up leaf balances to market totals for each date and hierarchy level."""
    return hierarchy.roll_up(read_input(spark, data_dir, "fact_expenses"))


def parent_account_reconciliation(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find parent accounts whose reported balance does not exactly match the sum of their leaf accounts."""
    return hierarchy.find_unbalanced_parents(
        read_input(spark, data_dir, "fact_expenses")
    )


def ytd_overcount_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Measure how much a naive sum double counts YTD balances and parent accounts, per operator and year."""
    return hierarchy.compute_double_counting(
        read_input(spark, data_dir, "fact_expenses")
    )


def approx_distinct_by_quarter(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate distinct operators and operator accounts per date and cumulatively, without shuffling raw keys."""
    return estimates.estimate_distinct_counts(
        read_input(spark, data_dir, "fact_expenses")
    )


def approx_balance_quantiles(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of leaf balances per date and modality."""
    return estimates.estimate_balance_quantiles(*read_warehouse(spark, data_dir))

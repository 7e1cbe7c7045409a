"""Operator trend reports.

Balances are year-to-date. Quarterly spend is the balance minus the previous quarter's balance, or
null if the previous quarter was not filed. In Q1, spend equals the balance.
"""

from pyspark.sql import DataFrame, SparkSession

from claimbook.operators import balances, summaries, trends
from claimbook.operators.market import TOP_COUNT
from claimbook.sources.inputs import Folders, read_input, read_warehouse


def operator_quarter_ytd(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Sum leaf account balances by operator and quarter, with account counts and reversal totals."""
    return trends.compute_ytd_by_date(read_input(spark, data_dir, "fact_expenses"))


def operator_quarter_pivot(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Pivot balances to one column per quarter for each operator and year. Unfiled quarters are null."""
    return trends.pivot_quarterly_balances(*read_warehouse(spark, data_dir))


def operator_annual_summary(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the export metrics per year for operators that filed for that year's latest reporting date."""
    return summaries.build_annual_summary(*read_warehouse(spark, data_dir))


def quarterly_spend(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Convert year-to-date balances to quarterly spend, per operator and leaf account."""
    return balances.compute_quarterly_spend(
        read_input(spark, data_dir, "fact_expenses"), ["reg_ans", "conta_contabil"]
    )


def growth_top_operators(
    spark: SparkSession, data_dir: Folders, count: int = TOP_COUNT
) -> DataFrame:
    """Return the top operators by spend growth over the latest three quarters.

    Growth compares the first quarter's balance with the change from the second to the third. Operators
    must have filed all three quarters and have a positive balance in the first.
    """
    return trends.rank_operators_by_growth(*read_warehouse(spark, data_dir), count)


def long_run_growth(
    spark: SparkSession, data_dir: Folders, min_completeness: float = 0.8
) -> DataFrame:
    """Compute spend growth over the full history for operators whose filing rate meets ``min_completeness``."""
    return trends.long_run_growth(
        read_input(spark, data_dir, "fact_expenses"), min_completeness
    )


def year_over_year_growth(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare each operator's balance and market rank with the same quarter a year earlier."""
    return trends.compare_year_over_year(read_input(spark, data_dir, "fact_expenses"))


def operator_filing_spells(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find each operator's streaks of consecutive filed quarters to identify entries, suspensions and exits."""
    return trends.find_filing_streaks(read_input(spark, data_dir, "fact_expenses"))


def spend_outliers(
    spark: SparkSession, data_dir: Folders, max_deviations: int = 5
) -> DataFrame:
    """Find each operator's quarterly spend outliers using the median absolute deviation (MAD).

    Only operators with at least six non-null spend values are included.
    """
    return trends.spend_outliers(
        read_input(spark, data_dir, "fact_expenses"), max_deviations=max_deviations
    )

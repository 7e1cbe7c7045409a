"""Market-level and state-level reports. All use leaf accounts only and include reversals."""

from pyspark.sql import DataFrame, SparkSession

from claimbook.operators import clipping, market
from claimbook.operators.balances import get_operator_balances
from claimbook.sources.inputs import Folders, read_input, read_warehouse


def state_top_expenses(
    spark: SparkSession, data_dir: Folders, count: int = market.TOP_COUNT
) -> DataFrame:
    """Rank the states with the highest year-to-date expenses in the latest quarter."""
    return market.get_top_states(*read_warehouse(spark, data_dir), count)


def state_average_per_operator(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Rank all states by average expenses per filing operator in the latest quarter."""
    return market.state_averages(*read_warehouse(spark, data_dir))


def state_expense_chart(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Build chart data with each state's latest expenses, in billions and as a market share."""
    return market.build_state_chart(*read_warehouse(spark, data_dir))


def market_statistics(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return one record with the latest total, average per operator, top five operators and state totals."""
    return market.compute_statistics(*read_warehouse(spark, data_dir))


def dashboard_kpi_cards(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the three dashboard KPIs with display labels such as 'R$ 7,3 bi'."""
    return market.build_kpi_cards(*read_warehouse(spark, data_dir))


def operators_above_market(
    spark: SparkSession, data_dir: Folders, min_quarters: int = 2
) -> DataFrame:
    """Find operators whose balance exceeded the market mean in at least ``min_quarters`` quarters."""
    return market.above_market(*read_warehouse(spark, data_dir), min_quarters)


def market_average_by_quarter(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the mean and exact median of operator balances for each quarter."""
    return market.compute_quarterly_averages(
        read_input(spark, data_dir, "fact_expenses")
    )


def clipped_market_average(
    spark: SparkSession, data_dir: Folders, deviations: int = 3
) -> DataFrame:
    """Compute each quarter's mean balance after removing outliers by sigma clipping.

    Balances more than ``deviations`` standard deviations from the mean are removed iteratively
    until no outliers remain.
    """
    balances = get_operator_balances(read_input(spark, data_dir, "fact_expenses"))
    return clipping.compute_sigma_clipped_averages(balances, deviations)


def state_modality_totals(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Aggregate each quarter's expenses by state and modality, with subtotals and a market total."""
    return market.state_modality_totals(*read_warehouse(spark, data_dir))


def market_concentration(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute market concentration (top-five expense share and HHI) for each state and quarter."""
    return market.compute_concentration(*read_warehouse(spark, data_dir))


def state_top_operators(
    spark: SparkSession, data_dir: Folders, count: int = market.TOP_COUNT
) -> DataFrame:
    """List the top operators by expenses for each state and quarter."""
    return market.get_top_operators_by_state(*read_warehouse(spark, data_dir), count)

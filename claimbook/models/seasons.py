"""Market-wide quarterly seasonality, which the models remove from each operator's history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, floor, get, lit, log, median

from claimbook.functions.dates import quarter_index
from claimbook.functions.text import as_column
from claimbook.operators.columns import alias_columns


def rounded_median(value: Column | str) -> Column:
    """Return an aggregate for the median of log values or shares, rounding the inputs to three decimals.

    Spark keeps a count per distinct value, so rounding bounds memory use regardless of row count.
    Unlike a quantile sketch, the result does not depend on row order.
    """
    return median(F.round(as_column(value) * 1000).cast("long")) / 1000


def with_log_diffs(quarterly_spend: DataFrame) -> DataFrame:
    """Add the ``quarter`` index, ``log_spend`` (for positive spend) and its quarter-over-quarter difference ``step``."""
    df = quarterly_spend.select(
        "*",
        *alias_columns(quarter=quarter_index("quarter_start"), log_spend=log("spend"))
    )
    prev_quarter_window = (
        Window.partitionBy("reg_ans").orderBy("quarter").rangeBetween(-1, -1)
    )
    return df.withColumn(
        "step", col("log_spend") - first("log_spend").over(prev_quarter_window)
    )


def estimate_seasonal_diffs(history: DataFrame) -> list[float]:
    """Return the market's median log difference for each of the four calendar quarters, or 0 if it has no data."""
    medians = dict(
        history.groupBy(col("quarter") % 4).agg(rounded_median("step")).collect()
    )
    return [medians.get(season) or 0.0 for season in range(4)]


def market_log_level(quarter: Column, seasonal_diffs: list[float]) -> Column:
    """Return the log of the market level at a quarter index, up to an additive constant."""
    cumulative_diffs = [sum(seasonal_diffs[: season + 1]) for season in range(4)]
    return floor(quarter / 4) * cumulative_diffs[-1] + get(
        lit(cumulative_diffs), quarter % 4
    )

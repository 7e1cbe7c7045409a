"""Spend forecasting: market seasonality multiplied by each operator's own level and trend."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    try_divide,
    when,
)

from claimbook.functions.dates import quarter_from_index
from claimbook.models.seasons import (
    market_log_level,
    estimate_seasonal_diffs,
    with_log_diffs,
)
from claimbook.operators.balances import compute_quarterly_spend
from claimbook.operators.columns import alias_columns
from claimbook.workspace import materialize_with_metrics

# Log-scale deviations from the operator's median are clipped to this limit to dampen outlier quarters.
SHOCK_LIMIT = 0.25
# Exponential decay factor: the weight of each quarter relative to the next one.
DECAY = 0.9
# Ridge penalty that shrinks an operator's trend towards the market's, almost entirely for short histories.
TREND_PENALTY = 10.0


def forecast_latest(facts: DataFrame) -> DataFrame:
    """Predict the latest quarter from earlier ones, for operators with a known spend in the preceding quarter."""
    quarterly_spend, metrics = materialize_with_metrics(
        with_log_diffs(compute_quarterly_spend(facts)), latest=F.max("quarter")
    )
    latest = lit(metrics["latest"]).cast("int")
    seasonal_diffs = estimate_seasonal_diffs(
        quarterly_spend.filter(col("quarter") < latest)
    )

    # Project each earlier quarter forward to the latest, assuming the operator tracked the market.
    age = latest - col("quarter")
    projected = col("log_spend") + (
        market_log_level(latest, seasonal_diffs)
        - market_log_level(col("quarter"), seasonal_diffs)
    )
    residual = greatest(
        least(col("carried") - col("usual"), lit(SHOCK_LIMIT)), lit(-SHOCK_LIMIT)
    )
    weight = when(isnotnull("carried"), F.pow(DECAY, age))
    operators = (
        quarterly_spend.withColumn("carried", when(age > 0, projected))
        .withColumn("usual", median("carried").over(Window.partitionBy("reg_ans")))
        .groupBy("reg_ans")
        .agg(
            F.max(when(age == 1, col("spend"))).alias("baseline_spend"),
            F.max(when(age == 0, col("spend"))).alias("actual_spend"),
            exp(F.max("usual") + _ridge_intercept(age, residual, weight)).alias(
                "fitted"
            ),
        )
    )
    # Fall back to the baseline when an operator's history has no positive spend to fit.
    fitted = col("fitted")
    baseline = col("baseline_spend")
    predicted = when(fitted < float("inf"), F.round(fitted, 2)).otherwise(
        baseline.cast("double")
    )
    return operators.filter(baseline.isNotNull()).select(
        "reg_ans",
        quarter_from_index(latest).alias("quarter_start"),
        baseline,
        "actual_spend",
        predicted.alias("predicted_spend"),
    )


def _ridge_intercept(x: Column, y: Column, weight: Column) -> Column:
    """Return an aggregate for the intercept of a weighted linear regression with a ridge penalty on the slope."""
    sum_w = F.sum(weight)
    sum_x = F.sum(weight * x)
    sum_y = F.sum(weight * y)
    sum_xx = F.sum(weight * x * x) + TREND_PENALTY
    sum_xy = F.sum(weight * x * y)
    return try_divide(sum_y * sum_xx - sum_x * sum_xy, sum_w * sum_xx - sum_x * sum_x)


def compute_median_errors(forecasts: DataFrame) -> DataFrame:
    """Return one row with the median absolute relative error of the forecast and baseline, for positive actuals."""
    actual = col("actual_spend").cast("double")
    errors = {
        name: F.abs(col(f"{name}_spend") / actual - 1)
        for name in ("predicted", "baseline")
    }
    medians = {
        name: F.round(approx_percentile(error, 0.5), 3)
        for name, error in errors.items()
    }
    return forecasts.filter(actual > 0).agg(*alias_columns(**medians))

"""Time-series analysis of operator expenses.

Window partitions and collected arrays hold one entry per quarter for a single operator, so they stay small.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    get,
    inline,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    year,
)

from claimbook.functions.amounts import growth_pct, safe_divide, total, total_or_zero
from claimbook.functions.dates import quarter_from_index, quarter_index, quarter_start
from claimbook.operators.balances import (
    QUARTERS,
    filter_leaf_accounts,
    get_operator_balances,
    compute_quarterly_spend,
    pivot_ytd_by_quarter,
)
from claimbook.operators.columns import alias_columns, with_columns_evaluated_once
from claimbook.operators.market import TOP_COUNT
from claimbook.operators.ranking import top_n, with_rank


def compute_ytd_by_date(facts: DataFrame) -> DataFrame:
    """Aggregate leaf accounts by operator and date into YTD total, row count, account count and reversals."""
    value = col("vl_saldo_final")
    return (
        filter_leaf_accounts(facts)
        .groupBy("reg_ans", "data_trimestre")
        .agg(
            *alias_columns(ytd=total(value), row_count=F.count("*")),
            count_distinct("conta_contabil").alias("accounts"),
            total_or_zero(value, value < 0).alias("reversals"),
        )
    )


def pivot_quarterly_balances(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return one row per known operator and year, with a balance column for each quarter."""
    pivoted = pivot_ytd_by_quarter(facts).join(dimension, "reg_ans")
    return pivoted.select(
        "reg_ans", "ano", "razao_social", *(f"q{quarter}_ytd" for quarter in QUARTERS)
    )


def rank_operators_by_growth(
    facts: DataFrame, dimension: DataFrame, count: int = TOP_COUNT
) -> DataFrame:
    """Return the top known operators by spend growth from the first to the last of the latest three dates."""
    latest_dates = (
        get_operator_balances(facts)
        .select("data_trimestre")
        .distinct()
        .orderBy(desc("data_trimestre"))
        .limit(3)
    )
    recent_facts = facts.filter(
        col("data_trimestre") >= latest_dates.agg(F.min("data_trimestre")).scalar()
    )
    balances_by_date = sort_array(collect_list(struct("data_trimestre", "balance")))[
        "balance"
    ]
    operators = (
        get_operator_balances(recent_facts)
        .groupBy("reg_ans")
        .agg(balances_by_date.alias("ytd"))
    )
    first, second, third = (get("ytd", index) for index in range(3))
    growth = operators.filter((first > 0) & third.isNotNull()).join(
        dimension, "reg_ans"
    )
    growth = growth.select(
        "reg_ans",
        "razao_social",
        *alias_columns(first_q_val=first, last_q_val=third - second),
    )
    growth = growth.withColumn("growth_pct", growth_pct("first_q_val", "last_q_val"))
    return top_n(growth, count, desc("growth_pct"), "reg_ans")


def long_run_growth(facts: DataFrame, min_completeness: float = 0.8) -> DataFrame:
    """Compute growth from each operator's first to its last non-null quarterly spend.

    Only operators that filed at least a ``min_completeness`` fraction of all quarters are included.
    """
    expected_quarters = filter_leaf_accounts(facts).select("data_trimestre").distinct()
    expected_quarters = expected_quarters.agg(
        count_distinct(quarter_start("data_trimestre"))
    ).scalar()
    spend_quarter = when(isnotnull("spend"), col("quarter_start"))
    endpoint_aggs = {
        "first_quarter": F.min(spend_quarter),
        "last_quarter": F.max(spend_quarter),
        "first_spend": min_by("spend", spend_quarter),
        "last_spend": max_by("spend", spend_quarter),
    }
    operators = compute_quarterly_spend(facts).groupBy("reg_ans")
    operators = operators.agg(
        *alias_columns(quarters_filed=F.count("*").cast("int"), **endpoint_aggs)
    )
    operators = operators.withColumn(
        "completeness", try_divide("quarters_filed", expected_quarters)
    )
    is_eligible = (col("completeness") >= min_completeness) & (
        col("first_quarter") < col("last_quarter")
    )
    growth = growth_pct("first_spend", "last_spend").alias("growth_pct")
    return operators.filter(is_eligible).select(
        "reg_ans", "quarters_filed", "completeness", *endpoint_aggs, growth
    )


def compare_year_over_year(facts: DataFrame) -> DataFrame:
    """Compare each operator's balance and market rank with the same quarter of the prior year."""
    quarters = filter_leaf_accounts(facts).groupBy(
        "reg_ans", quarter_start("data_trimestre").alias("quarter_start")
    )
    quarters = quarters.agg(total("vl_saldo_final").alias("ytd"))
    ranked = with_rank(quarters, "market_rank", ["quarter_start"], "ytd", "reg_ans")
    yoy_window = Window.partitionBy("reg_ans", F.quarter("quarter_start")).orderBy(
        "quarter_start"
    )
    ranked = ranked.withColumn(
        "prior", lag(struct("quarter_start", "ytd", "market_rank")).over(yoy_window)
    )
    prior = when(year("prior.quarter_start") == year("quarter_start") - 1, col("prior"))
    compared = ranked.withColumns(
        {"prior_ytd": prior["ytd"], "prior_rank": prior["market_rank"]}
    )
    return compared.withColumn("growth_pct", growth_pct("prior_ytd", "ytd")).drop(
        "prior"
    )


def find_filing_streaks(facts: DataFrame) -> DataFrame:
    """Find each operator's streaks of consecutive filed quarters, labeled ongoing, suspended or exited."""
    filed_quarters = facts.select(
        "reg_ans", quarter_index("data_trimestre").alias("quarter")
    ).distinct()
    operator_window = Window.partitionBy("reg_ans")
    # Gaps and islands: quarter index minus row number is constant within a streak, so it identifies the streak.
    streak_id = col("quarter") - row_number().over(operator_window.orderBy("quarter"))
    streaks = filed_quarters.withColumn("run", streak_id).groupBy("reg_ans", "run")
    streaks = streaks.agg(*alias_columns(first=F.min("quarter"), last=F.max("quarter")))
    streaks = streaks.withColumn(
        "latest", facts.agg(quarter_index(F.max("data_trimestre"))).scalar()
    )
    first = col("first")
    last = col("last")
    streak_window = operator_window.orderBy("first")
    has_next = lead(first).over(streak_window).isNotNull()
    return streaks.select(
        "reg_ans",
        *alias_columns(
            first_quarter=quarter_from_index(first),
            last_quarter=quarter_from_index(last),
        ),
        *alias_columns(
            quarters=last - first + 1,
            gap_before=first - lag(last).over(streak_window) - 1,
        ),
        when(last == col("latest"), "ongoing")
        .when(has_next, "suspended")
        .otherwise("exited")
        .alias("ending"),
    )


def _twice_median(sorted_col: str) -> Column:
    """Return twice the median of a sorted array. Summing the middle values without halving keeps it exact in cents."""
    size = F.size(sorted_col)
    return get(sorted_col, shiftright(size - 1, 1)) + get(
        sorted_col, shiftright(size, 1)
    )


def spend_outliers(
    facts: DataFrame, min_quarters: int = 6, max_deviations: int = 5
) -> DataFrame:
    """Find quarters whose spend is more than ``max_deviations`` median absolute deviations from the median."""
    spends = compute_quarterly_spend(facts).filter(isnotnull("spend"))
    history = sort_array(collect_list(struct("spend", "quarter_start")))
    operators = spends.groupBy("reg_ans").agg(history.alias("history"))
    operators = operators.filter(F.size("history") >= min_quarters).withColumn(
        "spends", col("history.spend")
    )
    operators = with_columns_evaluated_once(
        operators, median_x2=_twice_median("spends")
    )
    abs_deviations_x2 = transform(
        "spends", lambda spend: F.abs(spend * 2 - col("median_x2"))
    )
    operators = operators.withColumn("distances_x2", sort_array(abs_deviations_x2))
    operators = with_columns_evaluated_once(
        operators, mad_x4=_twice_median("distances_x2")
    )

    mad_x4 = col("mad_x4")
    quarters = operators.filter(mad_x4 > 0).select(
        "reg_ans", "median_x2", mad_x4, inline("history")
    )
    deviation_x4 = col("spend") * 4 - col("median_x2") * 2
    return quarters.filter(F.abs(deviation_x4) > mad_x4 * max_deviations).select(
        "reg_ans",
        "quarter_start",
        "spend",
        (col("median_x2").cast("double") / 2).alias("median_spend"),
        *alias_columns(
            mad=mad_x4.cast("double") / 4, score=safe_divide(deviation_x4, mad_x4)
        ),
    )

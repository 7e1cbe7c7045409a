"""Anomaly scoring for each operator's quarterly filing.

Each filing is described by a few signals, centered on the operator's own median to control for
size and reporting practices. The expected spread of each signal is estimated from the operator's
peers in the same quarter, using medians because they are robust to the anomalies being detected.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    explode,
    first,
    greatest,
    isnull,
    lag,
    length,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    struct,
    try_divide,
    when,
)

from claimbook.functions.accounts import GROUP_LENGTH, account_group, is_leaf
from claimbook.functions.amounts import zero_if_null
from claimbook.functions.dates import quarter_start
from claimbook.models.seasons import rounded_median
from claimbook.operators.columns import alias_columns
from claimbook.operators.joins import lookup_join
from claimbook.operators.validation import UNKNOWN_MODALITY
from claimbook.workspace import materialize

# Minimum spread per signal. A floor is needed because most filings have zero deviation.
MIN_SPREADS = {
    "spend": 0.05,
    "account_mix": 0.02,
    "reversals": 0.01,
    "line_count": 0.1,
    "parent_gap": 0.02,
}
# Weight of the market-wide prior in a modality's baseline, as an equivalent number of filings.
MARKET_WEIGHT = 20
REVIEW_THRESHOLD = 6.0
# Converts a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def _aggregate_filings(facts: DataFrame) -> DataFrame:
    """Aggregate the signal inputs for each operator and quarter that has leaf account rows."""
    value = col("vl_saldo_final").cast("double")
    leaf_value = when(is_leaf(), value)
    keys = alias_columns(
        quarter_start=quarter_start("data_trimestre"), group=account_group()
    )
    groups = facts.groupBy("reg_ans", *keys).agg(
        *alias_columns(
            ytd=F.sum(leaf_value),
            gross=F.sum(F.abs(leaf_value)),
            lines=count(leaf_value),
        ),
        F.sum(when(length("conta_contabil") == GROUP_LENGTH, value)).alias("reported"),
    )
    gross, share = col("gross"), col("share")

    def window_sum(amount: Column, *keys: str) -> Column:
        return F.sum(amount).over(Window.partitionBy("reg_ans", *keys))

    groups = groups.repartition("reg_ans").withColumn(
        "share", try_divide(gross, window_sum(gross, "quarter_start"))
    )
    # Average over all of the operator's filings, so that filings without the group count as 0.
    groups = groups.withColumn(
        "usual_share", try_divide(window_sum(share, "group"), window_sum(share))
    )
    filings = groups.groupBy("reg_ans", "quarter_start").agg(
        *alias_columns(ytd=F.sum("ytd"), gross=F.sum(gross), lines=F.sum("lines")),
        F.sum(greatest(share - col("usual_share"), lit(0.0))).alias("moved_share"),
        F.sum(F.abs(col("reported") - zero_if_null("ytd"))).alias("unexplained"),
    )
    return filings.filter(col("lines") > 0)


def _compute_signals(filings: DataFrame) -> DataFrame:
    """Compute each filing's signals, centered on the operator's median. Undefined signals are null."""
    operator_window = Window.partitionBy("reg_ans")
    quarter = col("quarter_start")
    ytd = col("ytd")
    ordered_window = operator_window.orderBy(quarter)
    has_prev_quarter = lag(quarter).over(ordered_window) == add_months(quarter, -3)
    spend = when(F.quarter(quarter) == 1, ytd).when(
        has_prev_quarter, ytd - lag(ytd).over(ordered_window)
    )
    filings = filings.withColumn("spend", spend)
    # Signed log transform: logarithmic around the median spend, but also defined for zero or negative spend.
    scaled_spend = 10 * try_divide(
        "spend", F.median(F.abs("spend")).over(operator_window)
    )
    signals = {
        "spend": signum(scaled_spend) * log1p(F.abs(scaled_spend)),
        "account_mix": col("moved_share"),
        "reversals": try_divide((col("gross") - ytd) / 2, "gross"),
        "line_count": log("lines"),
        "parent_gap": log1p(try_divide("unexplained", "gross")),
    }
    raw_signals = filings.select("reg_ans", quarter, *alias_columns(**signals))
    return raw_signals.withColumns(
        {name: col(name) - F.median(name).over(operator_window) for name in signals}
    )


def _compute_peer_baselines(signals: DataFrame) -> DataFrame:
    """Compute each signal's center and spread by quarter and ``peers`` (a modality, or null for the whole market)."""
    keys = ["quarter_start", "peers"]
    peer_signals = signals.withColumn("peers", explode(array("modalidade", lit(None))))
    medians = peer_signals.groupBy(*keys).agg(
        count("*").alias("filings"),
        *(rounded_median(name).alias(f"{name}_centre") for name in MIN_SPREADS),
    )

    def build_baseline(name: str) -> Column:
        median = col(f"{name}_centre")
        spread = greatest(
            rounded_median(F.abs(col(name) - median)) * MAD_TO_SIGMA,
            lit(MIN_SPREADS[name]),
        )
        return struct(*alias_columns(centre=first(median), spread=spread)).alias(name)

    grouped = lookup_join(peer_signals, medians, keys, "inner").groupBy(*keys)
    return grouped.agg(
        struct(
            first("filings").alias("filings"), *map(build_baseline, MIN_SPREADS)
        ).alias("norm")
    )


def _shrink_to_market(signal: str, statistic: str) -> Column:
    """Shrink a peer baseline statistic towards the market's. Smaller peer groups are shrunk more."""
    peer = col(f"norm.{signal}.{statistic}")
    market = col(f"market_norm.{signal}.{statistic}")
    return market + (peer - market) * col("norm.filings") / (
        col("norm.filings") + MARKET_WEIGHT
    )


def score_filings(
    facts: DataFrame, dimension: DataFrame, review_threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return each filing's z-score per signal, the combined ``score``, and the top contributing signal."""
    signals = _compute_signals(_aggregate_filings(facts)).join(
        dimension.select("reg_ans", "modalidade"), "reg_ans", "left"
    )
    signals = materialize(signals.fillna({"modalidade": UNKNOWN_MODALITY}))
    baselines = materialize(_compute_peer_baselines(signals))
    market_baselines = baselines.filter(isnull("peers")).select(
        "quarter_start", col("norm").alias("market_norm")
    )
    joined = lookup_join(
        signals,
        baselines.withColumnRenamed("peers", "modalidade"),
        ["quarter_start", "modalidade"],
    )
    joined = lookup_join(joined, market_baselines, "quarter_start")

    z_scores = {
        f"{name}_z": (col(name) - _shrink_to_market(name, "centre"))
        / _shrink_to_market(name, "spread")
        for name in MIN_SPREADS
    }
    abs_z_scores = {name: zero_if_null(F.abs(f"{name}_z")) for name in MIN_SPREADS}
    score = sqrt(sum(z * z for z in abs_z_scores.values()))
    top_signal = greatest(
        *(
            struct(*alias_columns(size=z, name=lit(name)))
            for name, z in abs_z_scores.items()
        )
    )
    return joined.withColumns(z_scores).select(
        "reg_ans",
        "quarter_start",
        "modalidade",
        *alias_columns(
            score=score,
            needs_review=score >= review_threshold,
            main_signal=top_signal["name"],
        ),
        *z_scores,
    )

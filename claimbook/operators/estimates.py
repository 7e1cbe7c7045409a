"""Approximate statistics for very large loads, computed with fixed-size mergeable sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from claimbook.functions.amounts import AMOUNT_TYPE
from claimbook.functions.text import trimmed
from claimbook.operators.balances import filter_leaf_accounts
from claimbook.operators.columns import alias_columns
from claimbook.operators.joins import lookup_join
from claimbook.operators.validation import UNKNOWN_MODALITY

# 2^14 hashes give a standard error of 0.8%, and the exact count for smaller sets.
THETA_SKETCH_LG_ENTRIES = 14
# Keeps the quantile rank error near 0.07%.
QUANTILE_SKETCH_SIZE = 4096
# Keeps the frequency error below 0.03% of the total line count.
MAX_TRACKED_IDS = 10_000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_counts(facts: DataFrame) -> DataFrame:
    """Estimate distinct operators and (operator, account) pairs per date, plus cumulative distinct pairs.

    A theta sketch depends only on the set of values, so row order and duplicates do not affect the estimates.
    """
    daily_sketches = facts.groupBy("data_trimestre").agg(
        count("*").alias("row_count"),
        theta_sketch_agg(xxhash64("reg_ans"), THETA_SKETCH_LG_ENTRIES).alias(
            "operators"
        ),
        theta_sketch_agg(
            xxhash64("reg_ans", "conta_contabil"), THETA_SKETCH_LG_ENTRIES
        ).alias("series"),
    )
    cumulative_sketch = theta_union_agg("series", THETA_SKETCH_LG_ENTRIES).over(
        Window.orderBy("data_trimestre")
    )
    return daily_sketches.select(
        "data_trimestre",
        "row_count",
        theta_sketch_estimate("operators").alias("operators_est"),
        theta_sketch_estimate("series").alias("series_est"),
        theta_sketch_estimate(cumulative_sketch).alias("series_to_date_est"),
    )


def estimate_balance_quantiles(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Estimate quantiles of the leaf account balances per date and modality.

    The sketch stores integer cents, so every estimate is an actual reported balance.
    """

    def cents_to_amount(cents: Column) -> Column:
        return (cents.cast("decimal(20,0)") / 100).cast(AMOUNT_TYPE)

    leaf_facts = lookup_join(
        filter_leaf_accounts(facts),
        dimension.select("reg_ans", "modalidade"),
        "reg_ans",
    )
    leaf_facts = leaf_facts.fillna({"modalidade": UNKNOWN_MODALITY})
    sketch = kll_sketch_agg_bigint(
        (col("vl_saldo_final") * 100).cast("long"), QUANTILE_SKETCH_SIZE
    )
    stats = leaf_facts.groupBy("data_trimestre", "modalidade").agg(
        *alias_columns(
            row_count=count("*"),
            min_value=F.min("vl_saldo_final"),
            max_value=F.max("vl_saldo_final"),
        ),
        kll_sketch_get_quantile_bigint(sketch, lit(list(QUANTILES.values()))).alias(
            "cents"
        ),
    )
    quantiles = {
        name: cents_to_amount(get("cents", index))
        for index, name in enumerate(QUANTILES)
    }
    return stats.withColumns(quantiles).drop("cents")


def find_heavy_hitters(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the operator ids found in at least ``min_share`` of the lines, possibly with some just below it."""
    # Lower the threshold so that sketch error cannot cause false negatives.
    threshold = 0.75 * min_share
    ids = lines.filter(isnotnull("reg_ans")).select(trimmed("reg_ans").alias("reg_ans"))
    top_k = expr(f"approx_top_k(reg_ans, {int(1 / threshold) + 1}, {MAX_TRACKED_IDS})")
    counts = ids.agg(*alias_columns(frequent=top_k, total_lines=count("*")))
    counts = counts.select(
        inline("frequent").alias("reg_ans", "lines_est"), "total_lines"
    )
    return counts.filter(col("lines_est") >= col("total_lines") * threshold)

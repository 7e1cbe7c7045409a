"""Per-operator summaries of the latest filing: total, standard deviation, active quarters and mean per quarter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    max_by,
    size,
    stddev_samp,
    year,
)

from claimbook.functions.accounts import is_leaf
from claimbook.functions.amounts import safe_divide, total
from claimbook.functions.dates import iso_date, quarter_start
from claimbook.operators.balances import filter_leaf_accounts
from claimbook.operators.columns import (
    alias_columns,
    with_columns_evaluated_once,
    remove_merge_suffixes,
)
from claimbook.operators.joins import lookup_join
from claimbook.workspace import materialize, materialize_with_metrics

EXPORT_KEYS = ("reg_ans", "razao_social", "uf", "modalidade")


def _aggregate_latest_filings(
    df: DataFrame, keys: Sequence[str], date_col: str, amount_col: str
) -> DataFrame:
    """Compute each group's total and standard deviation on its ``last_date``, and count its active quarters."""
    daily_stats = df.groupBy(*keys, date_col).agg(
        *alias_columns(total=total(amount_col), spread=stddev_samp(amount_col))
    )
    return daily_stats.groupBy(*keys).agg(
        F.max(date_col).alias("last_date"),
        max_by("total", date_col).alias("valor_total"),
        coalesce(max_by("spread", date_col), lit(0.0)).alias("desvio_padrao"),
        size(collect_set(quarter_start(date_col))).alias("trimestres_ativos"),
    )


def _summary_columns() -> list[Column | str]:
    mean = safe_divide("valor_total", "trimestres_ativos").alias("media_por_trimestre")
    return ["valor_total", "desvio_padrao", "trimestres_ativos", mean]


def build_export_summary(clean_df: DataFrame, leaf_only: bool = False) -> DataFrame:
    """Summarize each operator that has rows on the latest date in the cleaned data.

    Balances are year-to-date, so the total uses only the latest date. Unless ``leaf_only`` is set,
    parent accounts are included and double-count their leaf accounts.
    """
    clean_df = remove_merge_suffixes(clean_df)
    if leaf_only:
        clean_df = clean_df.filter(is_leaf("cd_conta_contabil"))
    dated = with_columns_evaluated_once(clean_df, day=iso_date("data_str")).filter(
        isnotnull("day")
    )
    operators, metrics = materialize_with_metrics(
        _aggregate_latest_filings(dated, EXPORT_KEYS, "day", "valor"),
        latest=F.max("last_date").cast("string"),
    )
    current = operators.filter(col("last_date") == lit(metrics["latest"]).cast("date"))
    return current.dropna(subset=list(EXPORT_KEYS)).select(
        *EXPORT_KEYS, *_summary_columns()
    )


def build_annual_summary(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute the export metrics for each year in the warehouse, using leaf accounts and including reversals."""
    leaf_facts = filter_leaf_accounts(facts).withColumn("ano", year("data_trimestre"))
    annual_stats = _aggregate_latest_filings(
        leaf_facts, ["reg_ans", "ano"], "data_trimestre", "vl_saldo_final"
    )
    annual_stats = materialize(
        annual_stats.join(dimension.select("reg_ans", "razao_social"), "reg_ans")
    )
    snapshot_dates = annual_stats.groupBy("ano").agg(
        F.max("last_date").alias("last_date")
    )
    return lookup_join(
        annual_stats, snapshot_dates, ["ano", "last_date"], "left_semi"
    ).select(
        "reg_ans",
        "ano",
        "razao_social",
        col("last_date").alias("snapshot_date"),
        *_summary_columns()
    )

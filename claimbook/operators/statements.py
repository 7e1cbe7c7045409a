"""Parsing and profiling of raw statement lines across all accounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
    lower,
    pmod,
    regexp_replace,
    struct,
    when,
    year,
)

from claimbook.functions.accounts import CLAIMS_ACCOUNT_DESCRIPTION, is_claims_title
from claimbook.functions.amounts import (
    TOTAL_TYPE,
    parse_ptbr_amount,
    total,
    total_or_zero,
)
from claimbook.functions.dates import (
    detect_date_format,
    iso_date,
    to_iso_date_string,
    quarter_from_index,
    quarter_index,
    quarter_label,
)
from claimbook.functions.text import trimmed
from claimbook.operators.columns import alias_columns, with_columns_evaluated_once
from claimbook.operators.crowding import split_skewed_keys

# Deduplicating and aggregating this many lines uses up to about 200 MB per task.
LINES_PER_TASK = 250_000


def parse_amounts(lines: DataFrame) -> DataFrame:
    """Parse opening and closing balances, flagging each as 'ok', 'missing' (null) or 'unreadable' (0)."""

    def balance_column(balance_type: str) -> Column:
        return coalesce(
            balance_type, when(isnotnull(f"vl_saldo_{balance_type}"), 0)
        ).alias(f"saldo_{balance_type}")

    def status_column(balance_type: str) -> Column:
        missing = when(isnull(f"vl_saldo_{balance_type}"), "missing")
        return (
            missing.when(isnull(balance_type), "unreadable")
            .otherwise("ok")
            .alias(f"{balance_type}_status")
        )

    balance_types = ("inicial", "final")
    parsed = lines.withColumns(
        {
            balance_type: parse_ptbr_amount(f"vl_saldo_{balance_type}")
            for balance_type in balance_types
        }
    )
    return parsed.select(
        "line_id",
        *map(balance_column, balance_types),
        *map(status_column, balance_types),
    )


def normalize_dates(lines: DataFrame) -> DataFrame:
    """Parse each line's date from any supported format and derive its year and quarter."""
    dated = lines.select("line_id", trimmed("data_str").alias("text")).withColumn(
        "shape", detect_date_format("text")
    )
    dated = dated.withColumn("iso", to_iso_date_string("text", "shape")).withColumn(
        "data_ref", iso_date("iso")
    )
    date_format = (
        when(isnull("text"), "missing")
        .when(isnull("data_ref"), "invalid")
        .otherwise(col("shape"))
    )
    return dated.select(
        "line_id",
        date_format.alias("layout"),
        "data_ref",
        *alias_columns(
            ano=year("data_ref"),
            trimestre=F.quarter("data_ref"),
            quarter_label=quarter_label("data_ref"),
        ),
    )


def profile_titles(lines: DataFrame) -> DataFrame:
    """Aggregate line counts and amounts per account title, flagging claims filter matches and near misses."""
    phrase = CLAIMS_ACCOUNT_DESCRIPTION.lower()
    # Titles have low cardinality, so pre-aggregate them instead of normalizing every line.
    raw_titles = lines.groupBy("descricao").agg(
        *alias_columns(
            lines=count("*"), amount=total(parse_ptbr_amount("vl_saldo_final"))
        )
    )
    titles = raw_titles.groupBy(lower(trimmed("descricao")).alias("title")).agg(
        *alias_columns(line_count=F.sum("lines"), total=total_or_zero("amount"))
    )
    title = coalesce("title", lit(""))
    matches_filter = title.contains(phrase)
    matches_without_spaces = regexp_replace(title, r"(?U)\s+", "").contains(
        phrase.replace(" ", "")
    )
    return titles.withColumns(
        {
            "is_kept": matches_filter,
            "near_miss": ~matches_filter & matches_without_spaces,
        }
    )


def find_title_conflicts(lines: DataFrame) -> DataFrame:
    """Find account codes that match the claims filter under some titles but not others."""
    is_claims = col("is_claims")
    flagged = with_columns_evaluated_once(
        lines, is_claims=coalesce(is_claims_title("descricao"), lit(False))
    )
    return (
        flagged.filter(isnotnull("cd_conta_contabil"))
        .groupBy(trimmed("cd_conta_contabil").alias("cd_conta_contabil"))
        .agg(
            count_if(is_claims).alias("kept_lines"),
            count_if(~is_claims).alias("missed_lines"),
            total_or_zero(parse_ptbr_amount("vl_saldo_final"), ~is_claims).alias(
                "missed_total"
            ),
        )
        .filter((col("kept_lines") > 0) & (col("missed_lines") > 0))
    )


def find_opening_balance_mismatches(lines: DataFrame) -> DataFrame:
    """Find accounts whose opening balance differs from the previous quarter's closing balance.

    Most groups contain a single line, so map-side aggregation saves little. Lines are counted first,
    then shuffled once by account into partitions of about ``LINES_PER_TASK`` rows. Only skewed
    accounts use two-stage aggregation.
    """
    keys = ["reg_ans", "cd_conta_contabil"]
    fields = {
        "day": iso_date("data_str"),
        "opening": parse_ptbr_amount("vl_saldo_inicial"),
        "closing": parse_ptbr_amount("vl_saldo_final"),
    }

    def parse_valid_rows(df: DataFrame) -> DataFrame:
        return with_columns_evaluated_once(df, **fields).select(*keys, *fields).dropna()

    keyed = with_columns_evaluated_once(
        lines, **{key: trimmed(key) for key in keys}
    ).dropna(subset=keys)
    non_skewed, skewed, num_partitions = split_skewed_keys(keyed, keys, LINES_PER_TASK)

    # Sorting makes duplicates adjacent, and the quarter comparison reuses the same sort order.
    dedup_window = Window.partitionBy(*keys).orderBy("quarter", *fields)
    line = struct(*fields)
    dated = (
        parse_valid_rows(non_skewed)
        .repartition(num_partitions, *keys)
        .withColumn("quarter", quarter_index("day"))
    )
    deduplicated = dated.withColumn(
        "is_copy", line.eqNullSafe(lag(line).over(dedup_window))
    ).filter(~col("is_copy"))

    # Salt by row hash to co-locate duplicates and spread skewed accounts, then subtotal each partition.
    salted = (
        parse_valid_rows(skewed)
        .withColumn("part", pmod(F.hash(*keys, *fields), num_partitions))
        .repartitionById(num_partitions, "part")
    )
    subtotals = (
        salted.distinct()
        .groupBy("part", *keys, quarter_index("day").alias("quarter"))
        .agg(*alias_columns(opening=F.sum("opening"), closing=F.sum("closing")))
    )
    return _find_balance_mismatches(deduplicated, keys).unionByName(
        _find_balance_mismatches(subtotals.repartition(num_partitions, *keys), keys)
    )


def _find_balance_mismatches(balances: DataFrame, keys: list[str]) -> DataFrame:
    """Sum balances per account and ``quarter``, and return quarters with an unexpected opening balance."""
    quarter_window = Window.partitionBy(*keys).orderBy("quarter")
    quarter = col("quarter")
    previous_closing = F.sum("closing").over(quarter_window.rangeBetween(-1, -1))
    quarters = balances.withColumns(
        {
            "opening": F.sum("opening")
            .over(quarter_window.rangeBetween(0, 0))
            .cast(TOTAL_TYPE),
            "expected": when(quarter % 4 == 0, 0)
            .otherwise(previous_closing)
            .cast(TOTAL_TYPE),
            "is_first": ~quarter.eqNullSafe(lag(quarter).over(quarter_window)),
        }
    ).withColumn("difference", col("opening") - col("expected"))
    return quarters.filter(col("is_first") & (col("difference") != 0)).select(
        *keys,
        quarter_from_index("quarter").alias("quarter_start"),
        "opening",
        "expected",
        "difference",
    )

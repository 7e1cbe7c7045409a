"""Consolidation of raw statement lines into deduplicated claims expenses, with metrics on dropped lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    quarter,
    when,
    year,
)

from claimbook.functions.accounts import is_claims_title
from claimbook.functions.amounts import parse_ptbr_amount, statement_balance
from claimbook.functions.dates import iso_date
from claimbook.functions.text import trimmed
from claimbook.operators.columns import alias_columns, with_columns_evaluated_once
from claimbook.operators.joins import lookup_join

# Lines that match on all of these columns are duplicates. The amount is first because it is the most selective.
DEDUP_KEY = ("valor_despesas", "reg_ans", "cd_conta_contabil", "data_ref", "descricao")


def extract_claims_lines(lines: DataFrame) -> DataFrame:
    """Filter to claims lines, add ``data_ref`` and ``valor_despesas``, and trim the title.

    The closing balance may be a pt-BR formatted string, as in plain deliveries, or already parsed.
    """
    is_string = dict(lines.dtypes)["vl_saldo_final"] == "string"
    return with_columns_evaluated_once(
        lines.filter(is_claims_title("descricao")),
        data_ref=iso_date("data_str"),
        descricao=trimmed("descricao"),
        valor_despesas=(
            statement_balance("vl_saldo_final") if is_string else col("vl_saldo_final")
        ),
    )


def drop_zero_balances(claims: DataFrame) -> DataFrame:
    """Drop zero balances. Keep negatives, which are reversals, and nulls, which are handled by validation."""
    return claims.filter(~col("valor_despesas").eqNullSafe(0))


def distinct_lines(claims: DataFrame) -> DataFrame:
    """Drop zero balances and duplicates from the output of ``extract_claims_lines``."""
    return drop_zero_balances(claims).select(*DEDUP_KEY).distinct()


def consolidate(claims: DataFrame) -> DataFrame:
    """Convert ``extract_claims_lines`` output to the exchange schema, with placeholders for enrichment to fill.

    The title is dropped after deduplication, so lines that differ only by title are both kept.
    """
    placeholder = lit(None).cast("string")
    return distinct_lines(claims).select(
        "data_ref",
        "reg_ans",
        "cd_conta_contabil",
        *alias_columns(cnpj=placeholder, razao_social=placeholder),
        *alias_columns(trimestre=quarter("data_ref"), ano=year("data_ref")),
        "valor_despesas",
    )


def compute_file_metrics(lines: DataFrame) -> DataFrame:
    """Count the kept and dropped lines per source file. Among duplicates, the first line ingested is kept."""
    is_claims = col("is_claims")
    flagged = with_columns_evaluated_once(lines, is_claims=is_claims_title("descricao"))
    flagged = with_columns_evaluated_once(
        flagged, balance=when(is_claims, col("vl_saldo_final"))
    )
    flagged = with_columns_evaluated_once(flagged, amount=parse_ptbr_amount("balance"))
    input_counts = flagged.groupBy("source_file").agg(
        count("*").alias("line_count"),
        count_if(is_claims).alias("expense_lines"),
        (count("balance") - count("amount")).alias("unreadable_dropped"),
        count_if(col("amount") == 0).alias("zero_dropped"),
    )

    deduplicated = drop_zero_balances(extract_claims_lines(lines)).groupBy(*DEDUP_KEY)
    deduplicated = deduplicated.agg(
        min_by("source_file", "line_id").alias("source_file")
    )
    output_aggs = {
        "kept": count("*"),
        "kept_negative": count_if(col("valor_despesas") < 0),
        "kept_null_amount": count_if(isnull("valor_despesas")),
        "kept_bad_date": count_if(isnull("data_ref")),
    }
    output_counts = deduplicated.groupBy("source_file").agg(
        *alias_columns(**output_aggs)
    )

    duplicate_count = expr("expense_lines - unreadable_dropped - zero_dropped - kept")
    file_metrics = input_counts.join(output_counts, "source_file", "left").fillna(
        0, list(output_aggs)
    )
    return file_metrics.select(
        *input_counts.columns, duplicate_count.alias("copies_dropped"), *output_aggs
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return every line that has a duplicate, with the first line ID and size of its duplicate group."""
    candidates = drop_zero_balances(extract_claims_lines(lines))
    groups = candidates.groupBy(*DEDUP_KEY).agg(
        F.min("line_id").alias("first_line_id"),
        count("*").alias("copies"),
        (F.min("source_file") != F.max("source_file")).alias("across_files"),
    )
    duplicates = lookup_join(
        candidates, groups.filter(col("copies") > 1), DEDUP_KEY, "inner"
    )
    return duplicates.select(
        "line_id",
        "first_line_id",
        "copies",
        col("valor_despesas").alias("amount"),
        "across_files",
    )

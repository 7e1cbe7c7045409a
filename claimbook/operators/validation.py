"""Data quality: enrich expense rows from the register, validate them, and repair them where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from claimbook.functions.amounts import zero_if_null, parse_staged_amount, total
from claimbook.functions.tax_ids import CNPJ_LENGTH, repaired_cnpj
from claimbook.functions.text import is_non_empty, null_if_empty, trimmed, zero_pad
from claimbook.layouts import OPERATOR_DETAIL_FIELDS
from claimbook.operators.columns import (
    alias_columns,
    with_columns_evaluated_once,
    with_valid_cnpj,
)
from claimbook.operators.joins import lookup_join

# Default state and modality for operators missing from the register.
UNKNOWN_STATE = "ND"
UNKNOWN_MODALITY = "DESCONHECIDO"

# Error messages for the three validation rules, in concatenation order.
INVALID_CNPJ = "Invalid CNPJ; "
MISSING_NAME = "Missing Razao Social; "
NON_POSITIVE_VALUE = "Non-Positive Value; "


def to_staged_format(consolidated: DataFrame) -> DataFrame:
    """Replace ``data_ref`` with the staged date string ``data_str``. Amounts stay numeric."""
    return consolidated.withColumn("data_str", col("data_ref").cast("string")).drop(
        "data_ref"
    )


def parse_staged_value(expenses: DataFrame) -> Column:
    """Return ``valor_despesas`` as an amount, parsing it if it is a string. Unparseable values become null."""
    is_string = dict(expenses.dtypes)["valor_despesas"] == "string"
    return parse_staged_amount("valor_despesas") if is_string else col("valor_despesas")


def enrich(
    expenses: DataFrame, operators: DataFrame, mark_match: str | None = None
) -> DataFrame:
    """Add operator details from the output of ``get_first_listings``, without dropping or duplicating rows.

    ``mark_match`` names an optional boolean column that flags operators found in the register.
    """
    lookup_cols = (
        col(name).alias(f"listed_{name}")
        for name in ("reg_ans", *OPERATOR_DETAIL_FIELDS)
    )
    lookup = operators.select("reg_ans", *lookup_cols)
    joined = lookup_join(
        with_columns_evaluated_once(expenses, reg_ans=trimmed("reg_ans")),
        lookup,
        "reg_ans",
    )
    details = {
        "cnpj": repaired_cnpj(coalesce("listed_cnpj", "cnpj")),
        "razao_social": coalesce("listed_razao_social", "razao_social"),
        "uf": coalesce("listed_uf", lit(UNKNOWN_STATE)),
        "modalidade": coalesce("listed_modalidade", lit(UNKNOWN_MODALITY)),
    }
    match_flag = {mark_match: isnotnull("listed_reg_ans")} if mark_match else {}
    return joined.withColumns(details | match_flag).drop(*lookup.columns[1:])


def _build_error_column(has_valid_cnpj: Column) -> Column:
    rules = {
        INVALID_CNPJ: has_valid_cnpj,
        MISSING_NAME: is_non_empty("razao_social"),
        NON_POSITIVE_VALUE: col("valor") > 0,
    }
    return concat_ws("", *(when(~is_valid, error) for error, is_valid in rules.items()))


def validate(enriched: DataFrame) -> DataFrame:
    """Add the amount ``valor`` (0 if unparseable), ``validation_errors`` and ``is_valid`` to every row."""
    df = enriched.withColumn("cnpj", zero_pad(coalesce("cnpj", lit("")), CNPJ_LENGTH))
    df = with_valid_cnpj(
        df.withColumn("valor", zero_if_null(parse_staged_value(enriched))),
        valid_cnpj="cnpj",
    )
    df = with_columns_evaluated_once(
        df, validation_errors=_build_error_column(isnotnull("valid_cnpj"))
    )
    return df.withColumn("is_valid", col("validation_errors") == "").drop("valid_cnpj")


def summarize_by_errors(validated: DataFrame) -> DataFrame:
    """Return the row count, operator count and total amount per error combination ('' for clean rows)."""
    return validated.groupBy("validation_errors").agg(
        *alias_columns(
            row_count=count("*"),
            operators=count_distinct("reg_ans"),
            total=total("valor"),
        )
    )


def summarize_by_delivery(validated: DataFrame, files: DataFrame) -> DataFrame:
    """Return row counts and total amounts per delivery. ``files`` has columns (delivery, source, readable)."""
    is_valid = col("is_valid")
    counts = {
        "row_count": count("*"),
        "unmatched_rows": count_if(~col("is_registered")),
        "clean_rows": count_if(is_valid),
        "quarantined_rows": count_if(~is_valid),
    }
    totals = {
        "clean_total": total("valor", is_valid),
        "quarantined_total": total("valor", ~is_valid),
    }
    per_file = files.join(
        validated.groupBy("source").agg(*alias_columns(**counts, **totals)),
        "source",
        "left",
    )
    return per_file.groupBy("delivery").agg(
        bool_and("readable").alias("readable"),
        *(zero_if_null(F.sum(name)).alias(name) for name in counts | totals),
    )


def replay_quarantined(quarantined: DataFrame, dimension: DataFrame) -> DataFrame:
    """Revalidate quarantined rows after repairing tax ids and names from the dimension."""
    lookup = dimension.select(
        "reg_ans",
        *alias_columns(
            known_cnpj=zero_pad("cnpj", CNPJ_LENGTH),
            known_name=null_if_empty("razao_social"),
        ),
    )
    df = with_valid_cnpj(quarantined, own_number="cnpj")
    df = lookup_join(df, with_valid_cnpj(lookup, known_number="known_cnpj"), "reg_ans")
    replacement_cnpj = when(
        isnull("own_number") & isnotnull("known_number"), col("known_cnpj")
    )
    repaired = df.withColumns(
        {
            "cnpj": coalesce(replacement_cnpj, "cnpj"),
            "razao_social": coalesce(
                null_if_empty("razao_social"), "known_name", "razao_social"
            ),
        }
    )
    new_errors = _build_error_column(coalesce("own_number", "known_number").isNotNull())
    replayed = repaired.select(*quarantined.columns, new_errors.alias("new_errors"))
    replayed = replayed.withColumnRenamed("validation_errors", "old_errors")
    return replayed.withColumn("released", col("new_errors") == "")

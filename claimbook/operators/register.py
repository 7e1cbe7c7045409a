"""Deduplication, tax ID validation and ownership grouping for the register of active operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnotnull,
    length,
    lit,
    lower,
    posexplode,
    struct,
)

from claimbook.functions.tax_ids import cnpj_to_string, extract_cnpj_root, repaired_cnpj
from claimbook.functions.text import null_if_empty, trimmed
from claimbook.layouts import OPERATOR_DETAIL_FIELDS
from claimbook.operators.columns import alias_columns, with_valid_cnpj
from claimbook.operators.graphs import connected_components
from claimbook.operators.joins import lookup_join
from claimbook.operators.ranking import first_per_key
from claimbook.workspace import materialize

# Registry IDs are left-padded with zeros to this length.
REGISTRY_ID_LENGTH = 6


def get_listing_order_columns(register: DataFrame) -> list[str]:
    """Return the sort columns for listings from either a full publication or scanned register files."""
    return ["line_no"] if "line_no" in register.columns else ["file_name", "record_no"]


def get_first_listings(
    register: DataFrame, *columns: str, trim_ids: bool = True
) -> DataFrame:
    """Return ``reg_ans`` and ``columns`` (the detail fields by default) from each operator's first listing."""
    order_by = get_listing_order_columns(register)
    columns = columns or OPERATOR_DETAIL_FIELDS
    reg_ans = trimmed("registro_operadora") if trim_ids else col("registro_operadora")
    listings = register.select(
        reg_ans.alias("reg_ans"), *dict.fromkeys([*order_by, *columns])
    )
    return first_per_key(listings, "reg_ans", order_by).select("reg_ans", *columns)


def get_registered_ids(register: DataFrame) -> DataFrame:
    """Return the register's distinct trimmed IDs as ``reg_ans``."""
    return (
        register.select(trimmed("registro_operadora").alias("reg_ans"))
        .dropna()
        .distinct()
    )


def deduplicate(register: DataFrame) -> DataFrame:
    """Return each operator's first listing, with counts of its listings and distinct versions."""
    detail_cols = ("cnpj", "razao_social", "modalidade", "uf")
    versions = (
        register.filter(isnotnull("registro_operadora"))
        .groupBy(trimmed("registro_operadora").alias("reg_ans"), *detail_cols)
        .agg(*alias_columns(line_no=F.min("line_no"), listings=count("*")))
    )
    operators = versions.groupBy("reg_ans").agg(
        *alias_columns(
            first=F.min(struct("line_no", *detail_cols)),
            listings=F.sum("listings"),
            versions=count("*"),
        )
    )
    return operators.select("reg_ans", "first.*", "listings", "versions")


def check_tax_ids(register: DataFrame) -> DataFrame:
    """Validate each listing's CNPJ before and after repair, and count the operators that use it."""
    listings = register.withColumn("cnpj_padded", repaired_cnpj("cnpj"))
    listings = with_valid_cnpj(listings, given="cnpj", number="cnpj_padded")
    cnpj_usage = listings.filter(isnotnull("number")).groupBy("number")
    cnpj_usage = cnpj_usage.agg(
        count_distinct(trimmed("registro_operadora")).alias("operators_sharing")
    )
    return lookup_join(listings, cnpj_usage, "number").select(
        "line_no",
        "cnpj_padded",
        *alias_columns(
            valid_as_given=isnotnull("given"), valid_padded=isnotnull("number")
        ),
        cnpj_to_string("number").alias("cnpj_digits"),
        "operators_sharing",
    )


def find_ownership_groups(register: DataFrame) -> DataFrame:
    """Group operators into connected components by shared CNPJ root, email or phone number."""
    operators = get_first_listings(
        register, "cnpj", "endereco_eletronico", "ddd", "telefone"
    )
    area_code = null_if_empty(trimmed("ddd"))
    phone = null_if_empty(trimmed("telefone"))
    match_keys = array(
        extract_cnpj_root("number"),
        null_if_empty(lower(trimmed("endereco_eletronico"))),
        # The length prefix distinguishes area code 1, number 23 from area code 12, number 3.
        concat(length(area_code).cast("string"), lit(":"), area_code, phone),
    )
    operators = with_valid_cnpj(operators, number=repaired_cnpj("cnpj"))
    operators = materialize(operators.select("reg_ans", match_keys.alias("marks")))

    # Link each operator only to the lowest ID with the same match key, so n operators produce n - 1 edges.
    operator_keys = operators.select(
        "reg_ans", posexplode("marks").alias("kind", "mark")
    ).dropna()
    key_stats = operator_keys.groupBy("kind", "mark").agg(
        *alias_columns(target=F.min("reg_ans"), holders=count("*"))
    )
    edges = lookup_join(
        operator_keys, key_stats.filter(col("holders") > 1), ["kind", "mark"], "inner"
    )
    edges = edges.withColumnRenamed("reg_ans", "source").filter(
        col("source") != col("target")
    )

    members = connected_components(edges).toDF("reg_ans", "group_id")
    sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    grouped = operators.join(members, "reg_ans", "left").withColumn(
        "group_id", coalesce("group_id", "reg_ans")
    )
    return lookup_join(grouped, sizes, "group_id").select(
        "reg_ans", "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )

"""Serving-layer queries over the warehouse, for both batched and single requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from claimbook.errors import JobError, NotFoundError
from claimbook.functions.display import currency, masked_cnpj
from claimbook.layouts import SEARCH_REQUESTS_SCHEMA
from claimbook.operators import lookups, search
from claimbook.operators.search import DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE
from claimbook.sources.inputs import Folders, read_input, read_inputs


def operator_search_page(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return a page of matching operators and pagination totals for each saved search request.

    The search text is matched against names (case-insensitively) and tax ids; '%' and '_' are wildcards.
    """
    return search.run_paginated_searches(
        *read_inputs(spark, data_dir, "search_requests", "dim_operators")
    )


def operator_search_page_folded(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return a page of matching operators for each saved search request, ignoring case and accents.

    'saude' and 'SAÚDE' return the same pages; '%' and '_' are wildcards.
    """
    return search.run_paginated_searches(
        *read_inputs(spark, data_dir, "search_requests", "dim_operators"), fold=True
    )


def operator_search_folded(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find all operators matching each saved search text, ignoring case and accents."""
    return search.search_normalized(
        *read_inputs(spark, data_dir, "search_requests", "dim_operators")
    )


def operator_page_cursors(
    spark: SparkSession, data_dir: Folders, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Build keyset pagination cursors so that ``list_operators_after`` can fetch any page directly."""
    return search.build_page_cursors(
        read_input(spark, data_dir, "dim_operators"), page_size
    )


def operator_detail_lookup(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return the operator details for each saved tax id lookup, or flag it as not found."""
    return lookups.details(
        *read_inputs(spark, data_dir, "cnpj_lookups", "dim_operators")
    )


def operator_expense_history(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return all facts for each requested tax id, formatted for display and ranked by date and by amount."""
    return lookups.get_expense_histories(
        *read_inputs(spark, data_dir, "cnpj_lookups", "dim_operators", "fact_expenses")
    )


def _validate_pagination(page_no: int, page_size: int) -> None:
    if page_no < 1 or not 1 <= page_size <= MAX_PAGE_SIZE:
        raise JobError(f"Pages count from 1 and hold 1 to {MAX_PAGE_SIZE} operators.")


def list_operators(
    spark: SparkSession,
    data_dir: Folders,
    page_no: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    text: str = "",
    ignore_accents: bool = False,
) -> DataFrame:
    """Return the requested page of matching operators as a single record with pagination totals."""
    _validate_pagination(page_no, page_size)
    request = spark.createDataFrame(
        [(1, text, page_no, page_size)], SEARCH_REQUESTS_SCHEMA
    )
    response = search.run_paginated_searches(
        request, read_input(spark, data_dir, "dim_operators"), ignore_accents
    )
    return response.drop("request_id", "is_valid")


def list_operators_after(
    spark: SparkSession,
    data_dir: Folders,
    cursor: str | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
    text: str = "",
) -> DataFrame:
    """Return the next page of matching operators after the id ``cursor``."""
    _validate_pagination(1, page_size)
    return search.get_page_after(
        read_input(spark, data_dir, "dim_operators"), cursor, page_size, text
    )


def show_operator(spark: SparkSession, data_dir: Folders, cnpj: str) -> DataFrame:
    """Return the operator whose tax id matches exactly, or raise ``NotFoundError``."""
    dimension = read_input(spark, data_dir, "dim_operators")
    operator = dimension.filter(col("cnpj") == cnpj).orderBy("reg_ans").limit(1)
    if operator.isEmpty():
        raise NotFoundError(f"No operator has the CNPJ {cnpj!r}.")
    return operator.withColumn("cnpj_display", masked_cnpj("cnpj"))


def show_expenses(
    spark: SparkSession, data_dir: Folders, cnpj: str, by_amount: bool = False
) -> DataFrame:
    """Return all facts for the operator with this tax id, in descending order of date or amount."""
    reg_ans = show_operator(spark, data_dir, cnpj).first()["reg_ans"]
    facts = read_input(spark, data_dir, "fact_expenses").filter(
        col("reg_ans") == reg_ans
    )
    formatted_facts = facts.withColumn("amount_display", currency("vl_saldo_final"))
    return formatted_facts.orderBy(
        desc("vl_saldo_final" if by_amount else "data_trimestre"), "id"
    )

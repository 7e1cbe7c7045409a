"""Tests for balance versioning with statements aggregated in one task or many. All filings are synthetic."""

from datetime import date, datetime

from pyspark.sql.functions import col, spark_partition_id

from claimbook.operators import corrections
from claimbook.plans import statements, statements_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_dataframe,
    get_physical_plan,
)

DAY, LEAF = date(2025, 1, 1), "411111111"
APRIL, MAY, JUNE = (datetime(2025, month, 1) for month in (4, 5, 6))


def create_claims_df(spark, rows):
    columns = (
        "line_id",
        "reg_ans",
        "branch_id",
        "filing_id",
        "received_at",
        "vl_saldo_final",
    )
    common_fields = {
        "data_str": str(DAY),
        "cd_conta_contabil": LEAF,
        "descricao": "Despesas com Eventos / Sinistros",
    }
    records = [dict(zip(columns, row), **common_fields) for row in rows]
    return corrections.join_claims_to_filings(
        create_dataframe(spark, "statement_lines", records),
        create_dataframe(spark, "line_filings", records),
    )


def test_non_skewed_statements_use_one_shuffle_sized_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(corrections, "CLAIMS_PER_TASK", 100, raising=False)
    versions_df = corrections.versions(
        create_claims_df(spark, [(i, str(i), 1, i, MAY, "1") for i in range(2000)])
    )
    assert get_physical_plan(versions_df).count("Exchange") == 1
    partition_sizes = [
        row["count"]
        for row in versions_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 150


def test_skewed_statement_in_mixed_input_is_partitioned_by_amount(spark):
    skewed_rows = [(i, "A", None, 0, MAY, str(i % 500)) for i in range(1000)]
    other_rows = [(i, str(i), None, i, JUNE, "1") for i in range(1000, 3000)]
    versions_df = corrections.versions(
        create_claims_df(spark, skewed_rows + other_rows)
    )
    assert any(
        "amount#" in node
        for node in get_physical_plan(versions_df).splitlines()
        if "Exchange" in node
    )
    totals = (
        corrections.compute_point_in_time_totals(versions_df)
        .select("as_of", "operators", "known_total")
        .collect()
    )
    assert sorted(map(tuple, totals)) == [
        (date(2025, 5, 31), 1, 124_750),
        (date(2025, 6, 30), 2001, 126_750),
    ]


def test_versions_with_null_and_duplicate_rows(spark, either_crowding):
    initial_rows = [
        (1, "A", None, 9, MAY, "10"),
        (2, "A", None, 9, APRIL, "10,00"),
        (3, " A", None, 9, MAY, "-3"),
    ]
    duplicates = [(4, "A", None, 2, JUNE, "0")] * 2
    null_timestamp_rows = [
        (5, "A", 1, 4, MAY, "5"),
        (6, "A", 1, 4, None, "6"),
        (7, "A", 1, 8, None, "2"),
    ]
    invalid_rows = [
        (8, None, 1, 5, MAY, "1"),
        (9, "A", 1, None, MAY, "1"),
        (10, "A", 1, 5, MAY, None),
    ]
    versions_df = corrections.versions(
        create_claims_df(
            spark, initial_rows + duplicates + null_timestamp_rows + invalid_rows
        )
    )
    amount_cols = [col(name).cast("int") for name in ("value", "previous")]
    assert_same_rows(
        versions_df.select(
            "branch_id", "filing_id", "received_at", *amount_cols, "is_last"
        ),
        [
            (None, 9, APRIL, 7, None, False),
            (None, 2, JUNE, 0, 7, True),
            (1, 8, None, 2, None, False),
            (1, 4, MAY, 11, 2, True),
        ],
    )


def test_market_total_matches_sql_regardless_of_skew(spark, data_dir, either_crowding):
    totals_df = statements.market_total_as_known(spark, data_dir)
    assert_matches_sql(totals_df, statements_sql.MARKET_TOTAL_AS_KNOWN, data_dir)

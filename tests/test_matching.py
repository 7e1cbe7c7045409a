"""Tests for fuzzy name matching and resolution of unregistered IDs. All companies and tax IDs are synthetic."""

import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import translate

from claimbook.operators.resolution import resolve_unregistered_ids
from claimbook.operators.similarity import find_similar_operators
from claimbook.plans import batches, batches_sql, register
from claimbook.sources.inputs import read_inputs
from tests import brute_force
from tests.odd_tables import VALID_CNPJS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_dataframe,
    read_table,
    write_tables,
)


def assert_similar_pairs_found(
    result, operators: list[dict], threshold: float = 0.8
) -> None:
    expected = brute_force.find_similar_pairs(operators, threshold)
    rows = result.collect()
    actual = {(a, b): similarity for a, b, similarity in rows}
    assert len(actual) == len(rows)
    assert actual.items() <= expected.items()
    missed_scores = [
        similarity for pair, similarity in expected.items() if pair not in actual
    ]
    assert 1.0 not in missed_scores and len(missed_scores) <= 0.02 * len(expected)


def test_similar_names(spark, data_dir):
    result = register.similar_operator_names(spark, data_dir)
    assert_similar_pairs_found(result, read_table(data_dir, "dim_operators"))


@pytest.mark.parametrize("threshold", [0.7, 0.8])
def test_splitting_oversized_buckets_preserves_all_pairs(spark, threshold):
    rng = random.Random(0)
    names = [
        "".join(rng.choices("abcd", k=rng.randrange(2, 9))) + " assistência médica ltda"
        for _ in range(300)
    ]
    operators = [
        {"reg_ans": str(i), "razao_social": name}
        for i, name in enumerate(names + names[:1] * 250)
    ]
    operators_df = create_dataframe(spark, "dim_operators", operators)
    pairs_df = find_similar_operators(operators_df, threshold, max_bucket_names=2)
    assert_similar_pairs_found(pairs_df, operators, threshold)
    assert (
        pairs_df.count()
        == find_similar_operators(
            operators_df, threshold, max_bucket_names=1000
        ).count()
    )


def test_resolution_returns_one_row_per_unregistered_id_and_proposes_only_registered_ids(
    spark, data_dir
):
    result = batches.ghost_operator_resolution(spark, data_dir)
    unregistered_sql = (
        f"SELECT * EXCLUDE (cause) FROM ({batches_sql.GHOST_OPERATOR_EXPENSES})"
    )
    assert_matches_sql(
        result.select("reg_ans", "row_count", "total"), unregistered_sql, data_dir
    )
    registered_ids = {
        (row["registro_operadora"] or "").strip()
        for row in read_table(data_dir, "register_rows")
    }
    for row in result.filter("candidates > 0").collect():
        assert row.proposed_reg_ans in registered_ids and 0 < row.confidence <= 1


def test_each_evidence_type_resolves_to_expected_operator(spark, tmp_path):
    register_entries = [
        ("000101", None, "ALFA SAÚDE"),
        ("000202", VALID_CNPJS[2], "BETA VIDA"),
        ("000303", None, "GAMA ASSISTÊNCIA S/A"),
        ("000404", None, "DELTA"),
        ("000505", VALID_CNPJS[0], "SHARED NAME"),
        ("000606", None, "SHARED NAME"),
    ]
    staged_rows = [
        ("101", None, None, "1,00"),
        ("900002", VALID_CNPJS[2].lstrip("0") + ".0", "DELTA", "2,00"),
        ("900003", None, "Gama Assistencia S.A.", "3,00"),
        ("900004", None, None, "4321,09"),
        ("900005", VALID_CNPJS[1], None, "5,00"),
        ("900006", None, "SHARED NAME", "1000,00"),
        ("000101", None, None, "7,00"),
    ]
    stored_balances = [
        ("000404", "4321.09"),
        ("000101", "1000"),
        ("000202", "1000"),
        ("900006", "1000"),
    ]
    data_dir = write_tables(
        tmp_path,
        register_rows=[(i, *entry) for i, entry in enumerate(register_entries)],
        staged_expenses=[
            ("2025-01-01", key, "41", cnpj, name, "1", "2025", value)
            for key, cnpj, name, value in staged_rows
        ],
        fact_expenses=[
            (i, date(2025, 1, 1), key, "41", Decimal(value))
            for i, (key, value) in enumerate(stored_balances)
        ],
    )
    result = batches.ghost_operator_resolution(spark, data_dir)
    assert_same_rows(
        result.select("reg_ans", "proposed_reg_ans", "evidence", "candidates"),
        [
            ("101", "000101", "id_digits", 1),
            ("900002", "000202", "company, tax_id", 2),
            ("900003", "000303", "name", 1),
            ("900004", "000404", "balances", 1),
            ("900005", "000505", "company", 1),
            ("900006", None, None, 0),
        ],
    )


def test_scrambled_ids_resolve_to_original_operators(spark, sample_dir):
    staged_df, register_df, facts_df = read_inputs(
        spark, sample_dir, "staged_expenses", "register_rows", "fact_expenses"
    )
    matched_df = staged_df.join(
        register_df, staged_df.reg_ans == register_df.registro_operadora, "left_semi"
    )
    scrambled_df = matched_df.withColumn(
        "reg_ans", translate("reg_ans", "0123456789", "abcdefghij")
    )
    true_id = translate("reg_ans", "abcdefghij", "0123456789")
    result = (
        resolve_unregistered_ids(scrambled_df, register_df, facts_df)
        .select(true_id, "proposed_reg_ans")
        .collect()
    )
    is_correct = [proposed == actual for actual, proposed in result if proposed]
    assert sum(is_correct) >= 0.98 * len(is_correct) and len(is_correct) >= 0.9 * len(
        result
    )

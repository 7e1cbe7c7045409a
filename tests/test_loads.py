"""Tests for the output of load and validation jobs, including interrupted runs and reruns."""

from datetime import date
from decimal import Decimal

import pytest

from claimbook.errors import ReconciliationError
from claimbook.jobs import JOBS
from claimbook.operators import validation
from claimbook.plans import batches, batches_sql, checks, loads, loads_sql
from claimbook.sources.outputs import Outputs
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_table,
    stop_before_writing,
    write_tables,
)


@pytest.mark.parametrize(
    "job",
    [
        "expense_consolidate",
        "staged_text_roundtrip",
        "expense_enrich",
        "expense_validate_split",
        "operator_dim_load",
        "expense_fact_load",
        "expense_balance_merge",
        "statistics_table_refresh",
        "statement_corrections_apply",
        "export_after_replay",
    ],
)
def test_job_is_idempotent(spark, tiny_dir, tmp_path, job):
    first_result = JOBS[job](spark, tiny_dir, str(tmp_path)).collect()
    assert first_result
    assert_same_rows(JOBS[job](spark, tiny_dir, str(tmp_path)), first_result)


@pytest.mark.parametrize("known, loaded", [([], 0), (["000515", "000515"], 1)])
def test_fact_load_logs_loaded_and_rejected_counts(
    spark, tmp_path, caplog, known, loaded
):
    row = {
        "data_str": "2025-04-01",
        "reg_ans": "000515",
        "cd_conta_contabil": "41",
        "valor_despesas": "1,50",
    }
    staged_rows = [row, row | {"reg_ans": "000999"}, row | {"data_str": "April"}, {}]
    data_dir = write_tables(
        tmp_path, staged_expenses=staged_rows, dim_operators=zip(known)
    )
    with caplog.at_level("INFO", loads.__name__):
        assert loads.expense_fact_load(spark, data_dir).count() == loaded
    assert f"Loaded {loaded} rows and rejected {4 - loaded}" in caplog.messages


def test_in_place_dimension_load_and_update_are_idempotent(spark, odd_dir, tmp_path):
    input_dirs = [str(tmp_path), odd_dir]
    warehouse_dir = str(tmp_path)
    assert (
        not loads.operator_dim_load(spark, input_dirs, warehouse_dir)
        .filter("inserted")
        .isEmpty()
    )
    assert (
        loads.operator_dim_load(spark, input_dirs, warehouse_dir)
        .filter("inserted")
        .isEmpty()
    )
    is_changed = "outcome IN ('inserted', 'updated')"
    assert (
        not loads.operator_dim_update(spark, input_dirs, warehouse_dir)
        .filter(is_changed)
        .isEmpty()
    )
    assert (
        loads.operator_dim_update(spark, input_dirs, warehouse_dir)
        .filter(is_changed)
        .isEmpty()
    )


def test_interrupted_cascade_delete_creates_no_orphan_rows(spark, odd_dir, tmp_path):
    def count_orphan_rows(data_dir) -> int:
        return (
            checks.warehouse_integrity_report(spark, data_dir)
            .filter("check_name = 'orphan_rows'")
            .first()
            .total
        )

    input_dirs = [str(tmp_path), odd_dir]
    with stop_before_writing("dim_operators"):
        loads.operator_cascade_delete(spark, input_dirs, str(tmp_path))
    assert count_orphan_rows(input_dirs) == count_orphan_rows(odd_dir)
    remaining_df = loads.operator_cascade_delete(spark, input_dirs, str(tmp_path))
    assert_matches_sql(remaining_df, loads_sql.OPERATOR_CASCADE_DELETE, odd_dir)
    assert count_orphan_rows(str(tmp_path)) == count_orphan_rows(odd_dir)


def test_reload_overwrites_only_affected_partitions_and_keeps_ids_unique(
    spark, tiny_dir, tmp_path
):
    with stop_before_writing("fact_expenses", writes_allowed=1):
        loads.expense_quarter_reload(spark, tiny_dir, str(tmp_path))
    table = Outputs(spark, str(tmp_path)).table("fact_expenses")
    initial_load_path = f"{table.path}/load={table.version()}"
    for _ in range(2):
        result = loads.expense_quarter_reload(spark, tiny_dir, str(tmp_path))
        assert_matches_sql(result, loads_sql.EXPENSE_QUARTER_RELOAD, tiny_dir)
    unchanged_quarters = {
        str(row.data_trimestre) for row in result.filter("origin = 'kept'").collect()
    }
    assert {
        path[-10:] for path in table.folders() if path.startswith(initial_load_path)
    } == unchanged_quarters
    assert table.read().select("id").distinct().count() == result.count()


def test_batch_with_only_parent_accounts_clears_quarter_statistics(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        dim_operators=[{"reg_ans": "1", "uf": "SP"}],
        fact_expenses=[
            (month, date(2025, month, 1), "1", "411111011", Decimal(5))
            for month in (1, 4)
        ],
        staged_expenses=[("2025-04-01", "1", "41", None, None, None, None, "7")],
    )
    expected = [(date(2025, 1, 1), "SP", Decimal("5.00"), 1, False)]
    assert_same_rows(loads.statistics_table_refresh(spark, data_dir), expected)


def test_statistics_refresh_reflects_dimension_updates_deletes_and_new_batches(
    spark, tmp_path
):
    def stage_batch(quarter_start: str) -> str:
        return write_tables(
            tmp_path / "in",
            staged_expenses=[
                (quarter_start, "1", "411111011", None, None, None, None, "7")
            ],
        )

    def refresh_statistics() -> list[tuple]:
        rows = loads.statistics_table_refresh(spark, input_dirs, output_dir).collect()
        return sorted(
            (row.data_trimestre.month, row.uf, row.total_expenses) for row in rows
        )

    write_tables(
        tmp_path / "in",
        dim_operators=[{"reg_ans": "1", "uf": "SP"}, {"reg_ans": "2", "uf": "MG"}],
        register_rows=[{"line_no": 1, "registro_operadora": "1", "uf": "RJ"}],
        fact_expenses=[
            (int(key), date(2025, 1, 1), key, "411111011", Decimal(5)) for key in "12"
        ],
    )
    output_dir = str(tmp_path)
    input_dirs = [output_dir, stage_batch("2025-04-01")]
    assert refresh_statistics() == [(1, "MG", 5), (1, "SP", 5), (4, "SP", 7)]
    loads.operator_dim_update(spark, input_dirs, output_dir)
    assert refresh_statistics() == [(1, "MG", 5), (1, "RJ", 5), (4, "RJ", 7)]
    loads.operator_cascade_delete(spark, input_dirs, output_dir)
    assert refresh_statistics() == [(1, "RJ", 5), (4, "RJ", 7)]
    base_version = Outputs(spark, output_dir).table("fact_statistics").version()
    stage_batch("2025-07-01")
    assert refresh_statistics() == [(1, "RJ", 5), (7, "RJ", 7)]
    assert Outputs(spark, output_dir).table("fact_statistics").version() == base_version


def test_successive_merges_preserve_earlier_batches_until_facts_restate_them(
    spark, tmp_path
):
    def merge_batch(
        stored_balance: int, *staged_balances: tuple[int, str]
    ) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / "in",
            dim_operators=[("1",)],
            fact_expenses=[(1, date(2025, 1, 1), "1", "41", Decimal(stored_balance))],
            staged_expenses=[
                (f"2025-0{month}-01", "1", "41", None, None, None, None, value)
                for month, value in staged_balances
            ],
        )
        rows = loads.expense_balance_merge(spark, data_dir, str(tmp_path)).collect()
        return sorted((row.data_trimestre.month, *row[3:]) for row in rows)

    assert merge_batch(5, (1, "6"), (4, "7")) == [
        (1, 5, 6, "restated"),
        (4, None, 7, "inserted"),
    ]
    assert merge_batch(5, (7, "9")) == [
        (1, 5, 6, "restated"),
        (4, None, 7, "inserted"),
        (7, None, 9, "inserted"),
    ]
    assert merge_batch(8, (4, "0")) == [
        (1, 8, 8, "kept"),
        (4, None, 0, "inserted"),
        (7, None, 9, "inserted"),
    ]


def test_interrupted_split_keeps_previous_batch_in_both_tables(
    spark, tiny_dir, odd_dir, tmp_path
):
    batches.expense_validate_split(spark, tiny_dir, str(tmp_path))
    with stop_before_writing("validated"):
        batches.expense_validate_split(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        batches.read_clean_and_quarantine(Outputs(spark, str(tmp_path))),
        batches_sql.EXPENSE_VALIDATE_SPLIT,
        tiny_dir,
    )


def test_restated_balances_are_written_to_separate_table(spark, tiny_dir, tmp_path):
    merged_df = loads.expense_balance_merge(spark, tiny_dir, str(tmp_path))
    restated_df = Outputs(spark, str(tmp_path)).table("restated_balances").read()
    assert_same_rows(
        restated_df, merged_df.filter("old_value != new_value").drop("outcome")
    )


@pytest.mark.parametrize(
    ("unwritten", "writes_allowed"), [("replayed", 0), ("validated", 1)]
)
def test_replay_releases_rows_exactly_once_after_interruption(
    spark, odd_dir, tmp_path, unwritten, writes_allowed
):
    with stop_before_writing(unwritten, writes_allowed):
        batches.quarantine_replay(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        replayed_df = batches.quarantine_replay(spark, odd_dir, str(tmp_path))
    assert_matches_sql(replayed_df, batches_sql.QUARANTINE_REPLAY, odd_dir)
    clean_df, quarantine_df = (
        Outputs(spark, str(tmp_path)).table(name).read()
        for name in ("clean", "quarantine")
    )
    assert not replayed_df.filter("released").isEmpty()
    assert_same_rows(
        quarantine_df.select("validation_errors"),
        replayed_df.filter("NOT released").select("new_errors"),
    )
    assert clean_df.count() + quarantine_df.count() == len(
        read_table(odd_dir, "staged_expenses")
    )


def test_reconciliation_fails_on_missing_rows(spark, tiny_dir, monkeypatch):
    original_validate = validation.validate
    monkeypatch.setattr(
        validation, "validate", lambda df: original_validate(df).filter("is_valid")
    )
    with pytest.raises(ReconciliationError):
        batches.quarantine_reconciliation(spark, tiny_dir)

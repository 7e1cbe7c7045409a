"""End-to-end pipeline tests covering results, output tables and restart recovery."""

import csv
import gzip
import logging
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from claimbook.cli import main
from claimbook.errors import JobError, MissingInputError, NoDataError
from claimbook.plans import (
    batches,
    batches_sql,
    checks_sql,
    market_sql,
    runs,
    runs_sql,
    trends_sql,
)
from claimbook.sources.outputs import Outputs
from tests import brute_force
from tests.odd_tables import (
    CLAIMS_DESCRIPTION,
    REGISTER_HEADER,
    STATEMENT_HEADER,
    VALID_CNPJS,
    to_csv_text,
    build_zip,
)
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    read_table,
    stop_before_writing,
    write_tables,
)


def build_expected_extraction_db(data_dir: str):
    """Return a DuckDB connection with the staged expenses and register rows that extraction should produce."""
    selected_urls = {
        url
        for *_, url, recency in brute_force.catalog(
            read_table(data_dir, "portal_pages")
        )
        if recency <= 3
    }
    archives = [
        row
        for row in read_table(data_dir, "statement_archives")
        if row["url"] in selected_urls
    ]
    distinct_lines = {
        (
            date_str if brute_force.is_iso_date(date_str) else None,
            reg_ans,
            account,
            description,
            closing_balance,
        )
        for *_, date_str, reg_ans, account, description, _, closing_balance in brute_force.ingest(
            archives
        )
        if closing_balance != 0
    }
    staged_rows = [
        (*line[:3], None, None, None, None, line[4] and str(line[4]))
        for line in distinct_lines
    ]
    listings = sorted(brute_force.scan_register(read_table(data_dir, "register_files")))
    columns = (
        "line_no",
        "registro_operadora",
        "cnpj",
        "razao_social",
        "modalidade",
        "uf",
    )
    register_rows = [
        dict(zip(columns, (line_no, *listing[3:])))
        for line_no, listing in enumerate(listings)
    ]
    return connect_duckdb(
        data_dir,
        staged_expenses=create_arrow_table("staged_expenses", staged_rows),
        register_rows=create_arrow_table("register_rows", register_rows),
    )


def compute_expected_state_totals(data_dir: str) -> list[tuple]:
    return (
        build_expected_extraction_db(data_dir)
        .execute(runs_sql.REFRESHED_STATE_TOTALS)
        .fetchall()
    )


def count_writes_per_table(output_dir: Path) -> dict[str, int]:
    counts = defaultdict(int)
    for commit_file in output_dir.glob("**/_commits/[0-9]*"):
        counts[str(commit_file.parents[1].relative_to(output_dir))] += 1
    return counts


def test_extraction(spark, data_dir):
    expected = (
        build_expected_extraction_db(data_dir)
        .execute(batches_sql.EXPENSE_EXPORT_SUMMARY)
        .fetchall()
    )
    assert_same_rows(runs.etl_full_run(spark, data_dir), expected)


def test_full_refresh(spark, data_dir):
    assert_same_rows(
        runs.full_refresh(spark, data_dir), compute_expected_state_totals(data_dir)
    )


def test_interrupted_extraction_resumes_and_writes_each_table_once(
    spark, tiny_dir, tmp_path, caplog
):
    for stage in ("consolidated", "export"):
        with stop_before_writing(stage):
            runs.etl_full_run(spark, tiny_dir, str(tmp_path))
    with caplog.at_level(logging.INFO, "claimbook"):
        summary_df = runs.etl_full_run(spark, tiny_dir, str(tmp_path))
    assert_same_rows(
        summary_df,
        build_expected_extraction_db(tiny_dir)
        .execute(batches_sql.EXPENSE_EXPORT_SUMMARY)
        .fetchall(),
    )
    assert "Top spender" in caplog.text
    write_counts = count_writes_per_table(tmp_path)
    assert {
        write_counts[name]
        for name in ("downloads", "consolidated", "enriched", "validated", "export")
    } == {1}

    outputs = Outputs(spark, str(tmp_path))
    input_amounts = [
        row.valor_despesas or 0
        for row in outputs.table("consolidated").read().collect()
    ]
    output_amounts = [
        row.valor
        for name in ("clean", "quarantine")
        for row in outputs.table(name).read().collect()
    ]
    assert sorted(input_amounts) == sorted(output_amounts)

    exported_rows = []
    for part_file in sorted(
        Path(*outputs.table("export").folders()).glob("part-*.csv.gz")
    ):
        with gzip.open(part_file, "rt", encoding="utf-8", newline="") as csv_file:
            exported_rows += csv.DictReader(csv_file, delimiter=";")
    totals = [Decimal(row["valor_total"]) for row in exported_rows]
    assert totals == sorted(
        (row.valor_total for row in summary_df.collect()), reverse=True
    )
    formatted_amounts = [
        row[name]
        for row in exported_rows
        for name in ("valor_total", "desvio_padrao", "media_por_trimestre")
    ]
    assert formatted_amounts and all(
        re.fullmatch(r"\d+\.\d\d", amount) for amount in formatted_amounts
    )


def write_single_filing(data_dir: Path, register_text: str) -> str:
    """Write the given register file and one claims line for a fictional company with a synthetic tax ID."""
    statement = to_csv_text(
        [
            STATEMENT_HEADER,
            ["2025-01-01", "7", "411111011", CLAIMS_DESCRIPTION, "0", "5,00"],
        ]
    )
    return write_tables(
        data_dir,
        statement_archives=[
            ("1T.zip", datetime(2025, 5, 1), build_zip({"data.csv": statement}))
        ],
        register_files=[("active.csv", register_text.encode())],
        dim_operators=[("7", VALID_CNPJS[0], "ALFA")],
    )


@pytest.mark.parametrize(
    ("register", "complaint", "quarantined"),
    [
        ("<html>Not found</html>", "No register file", 0),
        (to_csv_text([REGISTER_HEADER, ["8"]]), "is clean", 1),
    ],
    ids=["unreadable", "of_others"],
)
def test_invalid_register_aborts_run_and_preserves_existing_results(
    spark, tmp_path, register, complaint, quarantined
):
    output_dir = str(tmp_path / "out")
    data_dir = str(tmp_path)
    write_single_filing(
        tmp_path, to_csv_text([REGISTER_HEADER, ["7", VALID_CNPJS[0], "ALFA"]])
    )
    assert (
        runs.full_refresh(spark, data_dir, output_dir, all_archives=True).count() == 1
    )
    output_tables = list(
        map(
            Outputs(spark, output_dir).table,
            ("export", "dim_operators", "fact_expenses"),
        )
    )
    versions = [table.version() for table in output_tables]

    write_single_filing(tmp_path, register)
    with pytest.raises(NoDataError, match=complaint):
        runs.full_refresh(spark, data_dir, output_dir, all_archives=True, strict=True)
    assert runs.etl_full_run(spark, data_dir, output_dir, all_archives=True).isEmpty()
    assert (
        main(
            [
                "full_refresh",
                "--all-archives",
                "--input",
                data_dir,
                "--output",
                output_dir,
            ]
        )
        == 1
    )
    assert [table.version() for table in output_tables] == versions
    # When run on its own, the warehouse phase either reloads the last valid register or aborts the load.
    runs.full_refresh(spark, data_dir, output_dir, phase="warehouse")
    assert [table.read().first().reg_ans for table in output_tables] == ["7"] * 3
    assert Outputs(spark, output_dir).table("quarantine").read().count() == quarantined


def test_quarter_close_is_atomic_and_rerunnable_on_its_own_output(
    spark, tiny_dir, tmp_path
):
    output_dir = str(tmp_path)
    outputs = Outputs(spark, output_dir)
    with stop_before_writing("quarter_close"):
        runs.warehouse_quarter_close(spark, tiny_dir, output_dir)
    assert not any(
        outputs.table(name).exists()
        for name in ("dim_operators", "fact_expenses", "reports/integrity")
    )
    assert_matches_sql(
        runs.warehouse_quarter_close(spark, tiny_dir, output_dir),
        runs_sql.WAREHOUSE_QUARTER_CLOSE,
        tiny_dir,
    )

    fact_table = outputs.table("fact_expenses")
    initial_dirs = fact_table.folders()
    loaded_count = fact_table.read(mark_newest="is_loaded").filter("is_loaded").count()
    assert loaded_count + outputs.table("rejected_expenses").read().count() == len(
        read_table(tiny_dir, "staged_expenses")
    )
    assert (
        runs.warehouse_quarter_close(spark, [output_dir, tiny_dir], output_dir)
        .filter("NOT old_total <=> new_total")
        .isEmpty()
    )
    assert set(initial_dirs) & set(fact_table.folders())
    assert (
        fact_table.read().select("id").distinct().count() == fact_table.read().count()
    )


def test_next_export_includes_rows_replayed_from_quarantine(spark, tmp_path):
    data_dir = write_single_filing(tmp_path, to_csv_text([REGISTER_HEADER, ["8"]]))
    output_dir = str(tmp_path / "out")
    assert runs.etl_full_run(spark, data_dir, output_dir, all_archives=True).isEmpty()
    batches.quarantine_replay(spark, data_dir, output_dir)
    summary_df = runs.etl_full_run(spark, data_dir, output_dir, all_archives=True)
    assert_same_rows(
        summary_df.select("razao_social", "valor_total"), [("ALFA", Decimal("5.00"))]
    )
    assert Outputs(spark, output_dir).table("quarantine").read().isEmpty()


def test_strict_extraction_fails_without_data(spark, empty_dir):
    with pytest.raises(NoDataError, match="No archive could be fetched"):
        runs.etl_full_run(spark, empty_dir, strict=True)


def test_full_refresh_phases_can_run_separately(spark, tiny_dir, tmp_path):
    with pytest.raises(JobError, match="phase"):
        runs.full_refresh(spark, tiny_dir, str(tmp_path), phase="other")
    with pytest.raises(MissingInputError, match="extract first"):
        runs.full_refresh(spark, tiny_dir, str(tmp_path), phase="warehouse")
    assert runs.full_refresh(
        spark, tiny_dir, str(tmp_path), phase="extraction"
    ).isEmpty()
    assert_same_rows(
        runs.full_refresh(spark, tiny_dir, str(tmp_path), phase="warehouse"),
        compute_expected_state_totals(tiny_dir),
    )
    assert (
        Outputs(spark, str(tmp_path)).table("reports/market_statistics").read().count()
        == 1
    )


def test_warehouse_build_fails_before_writing_when_input_is_missing(spark, tmp_path):
    with pytest.raises(MissingInputError, match="staged_expenses"):
        runs.warehouse_build(
            spark,
            write_tables(tmp_path / "in", register_rows=[]),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_interrupted_warehouse_build_resumes_and_writes_reports(
    spark, tiny_dir, tmp_path
):
    with stop_before_writing("fact_expenses"):
        runs.warehouse_build(spark, tiny_dir, str(tmp_path))
    assert count_writes_per_table(tmp_path) == {"dim_operators": 1}
    for _ in range(2):
        runs.warehouse_build(spark, tiny_dir, str(tmp_path))
    assert set(count_writes_per_table(tmp_path).values()) == {1}

    outputs = Outputs(spark, str(tmp_path))
    tables = {
        name: outputs.table(name).read().toArrow()
        for name in ("dim_operators", "fact_expenses")
    }
    warehouse_db = connect_duckdb(tiny_dir, **tables)
    report_queries = {
        "integrity": checks_sql.WAREHOUSE_INTEGRITY_REPORT,
        "summary": checks_sql.WAREHOUSE_SUMMARY,
        "account_levels": checks_sql.ACCOUNT_LEVEL_DISTRIBUTION,
        "growth": trends_sql.GROWTH_TOP_OPERATORS,
        "state_totals": market_sql.STATE_TOP_EXPENSES,
        "state_averages": market_sql.STATE_AVERAGE_PER_OPERATOR,
        "above_market": market_sql.OPERATORS_ABOVE_MARKET,
        "market_statistics": market_sql.MARKET_STATISTICS,
    }
    for name, sql in report_queries.items():
        assert_same_rows(
            outputs.table(f"reports/{name}").read(),
            warehouse_db.execute(sql).fetchall(),
        )
    assert outputs.table("reports/integrity").read().filter("NOT passed").isEmpty()


def test_overwritten_file_in_input_dir_triggers_rebuild(spark, tmp_path):
    data_dir = write_tables(tmp_path, register_rows=[(1, "7")])
    landing_dir = tmp_path / "staged_expenses"
    landing_dir.mkdir()
    for amount in (1, 2):
        (landing_dir / "batch.csv").write_text(
            f"{';' * 7}\n2025-01-01;7;41;;;1;2025;{amount}\n"
        )
        assert (
            runs.warehouse_build(spark, data_dir, str(tmp_path / "out")).first().total
            == amount
        )

"""Tests for the CLI and single-request lookups. All companies and tax IDs are synthetic."""

import gzip
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from claimbook.cli import main
from claimbook.errors import JobError, NotFoundError
from claimbook.plans import lookups
from claimbook.sources.outputs import Outputs
from tests.odd_tables import (
    CLAIMS_DESCRIPTION,
    REGISTER_HEADER,
    STATEMENT_HEADER,
    VALID_CNPJS,
    to_csv_text,
    build_zip,
)
from tests.support import read_table, write_tables


def test_end_to_end_refresh_query_and_export(spark, tmp_path, capsys):
    statement = [
        STATEMENT_HEADER,
        ["2025-01-01", "000515", "411111011", CLAIMS_DESCRIPTION, "0", "1.100,50"],
    ]
    downloads = {
        "statement_archives/1T2025.zip": build_zip(
            {"1T2025.csv": to_csv_text(statement)}
        ),
        "register_files/active.csv": to_csv_text(
            [REGISTER_HEADER, ["000515", VALID_CNPJS[0], "ALFA"]]
        ).encode(),
    }
    for name, content in downloads.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(content)
    output = str(tmp_path / "out")
    assert (
        main(
            [
                "full_refresh",
                "--all-archives",
                "--input",
                str(tmp_path),
                "--output",
                output,
                "--show",
                "0",
            ]
        )
        == 0
    )

    statement = "SELECT razao_social || '=' || vl_saldo_final FROM fact_expenses JOIN dim_operators USING (reg_ans)"
    assert main(["sql", statement, "--input", output]) == 0
    assert "ALFA=1100.50" in capsys.readouterr().out

    assert main(["locate", "export", "--output", output]) == 0
    (part_file,) = Path(capsys.readouterr().out.strip()).glob("part-*")
    assert (
        '"000515";"ALFA";"ND";"DESCONHECIDO";"1100.50";"0.00"'
        in gzip.decompress(part_file.read_bytes()).decode()
    )


def test_report_accepts_options_and_writes_output(spark, tiny_dir, tmp_path):
    assert (
        main(
            [
                "state_top_expenses",
                "--count",
                "2",
                "--input",
                tiny_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert (
        Outputs(spark, str(tmp_path)).table("reports/state_top_expenses").read().count()
        == 2
    )


def test_failed_job_logs_error_and_returns_nonzero_exit_code(
    spark, empty_dir, tmp_path, caplog
):
    assert main(["market_statistics", "--input", str(tmp_path)]) == 1
    assert "fact_expenses is missing" in caplog.text
    assert main(["etl_full_run", "--input", empty_dir, "--output", str(tmp_path)]) == 1
    assert "No archive could be fetched" in caplog.text


def test_offset_and_cursor_pagination_return_same_operators(spark, tiny_dir):
    ids = sorted(row["reg_ans"] for row in read_table(tiny_dir, "dim_operators"))
    page = lookups.list_operators(spark, tiny_dir, page_no=2, page_size=4).first()
    assert (page.total, [operator.reg_ans for operator in page.operators]) == (
        len(ids),
        ids[4:8],
    )
    cursor = (
        lookups.operator_page_cursors(spark, tiny_dir, page_size=4)
        .filter("page_no = 2")
        .first()
        .after_reg_ans
    )
    assert (
        lookups.list_operators_after(spark, tiny_dir, cursor, page_size=4).collect()
        == page.operators
    )
    with pytest.raises(JobError, match="1 to 100"):
        lookups.list_operators(spark, tiny_dir, page_size=101)


def test_looks_up_operator_and_expenses_by_cnpj(spark, tmp_path):
    cnpj = VALID_CNPJS[0]
    data_dir = write_tables(
        tmp_path,
        dim_operators=[("2", cnpj), ("1", cnpj)],
        fact_expenses=[
            (month, date(2025, month, 1), "1", "41", Decimal(10 - month))
            for month in (1, 4)
        ],
    )
    operator = lookups.show_operator(spark, data_dir, cnpj).first()
    assert (operator.reg_ans, operator.cnpj_display) == ("1", "11.222.333/0001-81")
    assert [
        row.id for row in lookups.show_expenses(spark, data_dir, cnpj).collect()
    ] == [4, 1]
    assert [
        row.id
        for row in lookups.show_expenses(
            spark, data_dir, cnpj, by_amount=True
        ).collect()
    ] == [1, 4]
    with pytest.raises(NotFoundError):
        lookups.show_expenses(spark, data_dir, VALID_CNPJS[1])

"""Test pipeline stages and reports on datasets small enough to verify by hand. All companies are fictional."""

import gzip
import logging
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from claimbook.errors import JobError
from claimbook.operators import (
    consolidation,
    integrity,
    market,
    summaries,
    trends,
    validation,
)
from claimbook.operators.register import get_first_listings
from claimbook.plans import batches, register, statements
from claimbook.sources.outputs import Outputs
from tests.odd_tables import CLAIMS_DESCRIPTION, VALID_CNPJS, build_zip
from tests.support import assert_same_rows, create_dataframe, write_tables

LEAF, CNPJ = "411111011", VALID_CNPJS[2]
JANUARY, APRIL, JULY = (date(2025, month, 1) for month in (1, 4, 7))

STATEMENT_LINES = [
    (
        line_id,
        "a.csv",
        datetime(2025, 5, 1),
        date_str,
        "000515",
        LEAF,
        description,
        "0",
        closing_balance,
    )
    for line_id, (date_str, description, closing_balance) in enumerate(
        [
            ("2025-01-01", CLAIMS_DESCRIPTION, "1.500,00"),
            ("2025-01-01", f" {CLAIMS_DESCRIPTION} ", "1500"),
            ("2025-01-01", f"{CLAIMS_DESCRIPTION} - Exames", "1500"),
            ("01/01/2025", CLAIMS_DESCRIPTION, "-100,00"),
            ("2025-01-01", CLAIMS_DESCRIPTION, None),
            ("2025-01-01", CLAIMS_DESCRIPTION, "0,00"),
            ("2025-01-01", CLAIMS_DESCRIPTION, "n/d"),
            ("2025-01-01", "Aluguel", "9,00"),
        ]
    )
]
REGISTER_ROWS = [
    {"line_no": 2, "registro_operadora": "000515", "razao_social": "LATER NAME"},
    {
        "line_no": 1,
        "registro_operadora": " 000515",
        "cnpj": CNPJ.lstrip("0"),
        "razao_social": "ALFA",
        "uf": "SP",
    },
]


def create_staged_row(
    reg_ans: str | None, amount: str | None, date_str: str = "2025-01-01", **overrides
) -> dict:
    return {
        "reg_ans": reg_ans,
        "valor_despesas": amount,
        "data_str": date_str,
        "cd_conta_contabil": LEAF,
    } | overrides


def enrich_staged_rows(spark, rows: list[dict]):
    operators_df = get_first_listings(
        create_dataframe(
            spark, "register_rows", [*REGISTER_ROWS, {"line_no": 3, "uf": "RJ"}]
        )
    )
    return validation.enrich(
        create_dataframe(spark, "staged_expenses", rows), operators_df
    )


def create_warehouse_dfs(
    spark, balances: list[tuple], state_by_operator: dict[str, str]
):
    facts = [
        (fact_id, quarter_start, reg_ans, account, Decimal(amount))
        for fact_id, (reg_ans, quarter_start, account, amount) in enumerate(balances)
    ]
    operators = [
        {"reg_ans": reg_ans, "uf": state}
        for reg_ans, state in state_by_operator.items()
    ]
    return create_dataframe(spark, "fact_expenses", facts), create_dataframe(
        spark, "dim_operators", operators
    )


def test_consolidation_drops_zeros_and_duplicates_but_keeps_reversals_and_distinct_descriptions(
    spark,
):
    result = consolidation.consolidate(
        consolidation.extract_claims_lines(
            create_dataframe(spark, "statement_lines", STATEMENT_LINES)
        )
    )
    expected = [(2025, Decimal("1500.00"))] * 2 + [
        (None, Decimal("-100.00")),
        (2025, None),
    ]
    assert_same_rows(result.select("ano", "valor_despesas"), expected)


def test_enrichment_uses_first_listing_and_keeps_unmatched_operators(spark):
    rows = [
        create_staged_row("000515 ", "1", razao_social="OWN"),
        create_staged_row("515", "1", razao_social="OWN"),
        create_staged_row(None, "1"),
    ]
    assert_same_rows(
        enrich_staged_rows(spark, rows).select(
            "reg_ans", "cnpj", "razao_social", "uf", "modalidade"
        ),
        [
            ("000515", CNPJ, "ALFA", "SP", "DESCONHECIDO"),
            ("515", None, "OWN", "ND", "DESCONHECIDO"),
            (None, None, None, "ND", "DESCONHECIDO"),
        ],
    )


def test_validation_reports_all_failed_rules(spark):
    rows = [
        create_staged_row("000515", "1,50"),
        create_staged_row("000515", "-2"),
        create_staged_row("9", "3", cnpj=CNPJ),
        create_staged_row("9", None),
    ]
    assert_same_rows(
        validation.validate(enrich_staged_rows(spark, rows)).select(
            "valor", "validation_errors"
        ),
        [
            (Decimal("1.50"), ""),
            (Decimal("-2.00"), "Non-Positive Value; "),
            (Decimal("3.00"), "Missing Razao Social; "),
            (
                Decimal("0.00"),
                "Invalid CNPJ; Missing Razao Social; Non-Positive Value; ",
            ),
        ],
    )


def test_export_totals_include_only_latest_date(spark):
    rows = [
        create_staged_row("000515", "100"),
        create_staged_row("000515", "999", "no date"),
        create_staged_row("000515", "150", "2025-04-01"),
        create_staged_row("000515", "150", "2025-04-01", cd_conta_contabil="41"),
        create_staged_row("9", "500", cnpj=CNPJ, razao_social="STOPPED FILING"),
    ]
    clean_df = validation.validate(enrich_staged_rows(spark, rows))
    operator = ("000515", "ALFA", "SP", "DESCONHECIDO")
    assert_same_rows(
        summaries.build_export_summary(clean_df),
        [(*operator, Decimal("300.00"), 0.0, 2, 150.0)],
    )

    merged_df = clean_df.withColumnRenamed("uf", "uf_x").withColumn(
        "uf_y", clean_df["cnpj"]
    )
    assert_same_rows(
        summaries.build_export_summary(merged_df, leaf_only=True),
        [(*operator, Decimal("150.00"), 0.0, 2, 75.0)],
    )


def test_growth_compares_first_balance_with_last_quarter_spend(spark):
    ytd_by_operator = {
        "grows": (100, 250, 550),
        "starts": (0, 1, 900),
        "skips": (1, None, 900),
        "orphan": (1, 2, 900),
    }
    balances = [
        (reg_ans, quarter_start, LEAF, amount)
        for reg_ans, amounts in ytd_by_operator.items()
        for quarter_start, amount in zip((JANUARY, APRIL, JULY), amounts)
        if amount is not None
    ]
    result = trends.rank_operators_by_growth(
        *create_warehouse_dfs(
            spark, balances, dict.fromkeys(["grows", "starts", "skips"], "SP")
        )
    )
    assert_same_rows(
        result, [(1, "grows", None, Decimal("100.00"), Decimal("300.00"), 200.0)]
    )


def test_statistics_include_orphans_and_reversals_but_exclude_parent_accounts_and_prior_quarters(
    spark,
):
    balances = [
        ("1", APRIL, LEAF, 999),
        ("1", JULY, "41", 999),
        ("1", JULY, LEAF, 70),
        ("1", JULY, LEAF, -10),
        ("orphan", JULY, LEAF, 40),
    ]
    expected = (Decimal(100), 50.0, [("1", None, Decimal(60))], [("SP", Decimal(60))])
    assert_same_rows(
        market.compute_statistics(*create_warehouse_dfs(spark, balances, {"1": "SP"})),
        [expected],
    )


def test_integrity_checks_detect_orphans_nulls_and_duplicate_keys(spark):
    facts_df = create_dataframe(
        spark,
        "fact_expenses",
        [(1, None, "1", LEAF, Decimal(1)), (1, JULY, "orphan", LEAF, None)],
    )
    operators_df = create_dataframe(
        spark, "dim_operators", [("1",), ("2",), ("2",), ("2",)]
    )
    failed_checks_df = (
        integrity.build_integrity_report(facts_df, operators_df)
        .filter("NOT passed")
        .drop("passed")
    )
    assert_same_rows(
        failed_checks_df, [("orphan_rows", 1), ("null_dates", 1), ("null_values", 1)]
    )
    failed_checks_df = (
        integrity.build_duplicate_key_report(facts_df, operators_df)
        .filter("NOT passed")
        .drop("passed")
    )
    assert_same_rows(failed_checks_df, [("operator_id", 1, 2), ("fact_id", 1, 1)])


def test_validation_stage_reads_consolidation_output(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", statement_lines=STATEMENT_LINES, register_rows=REGISTER_ROWS
    )
    output_dir = str(tmp_path)
    statements.expense_consolidate(spark, input_dir, output_dir)
    batches.expense_validate_split(spark, [output_dir, input_dir], output_dir)
    clean_df, quarantine_df = (
        Outputs(spark, output_dir).table(name).read()
        for name in ("clean", "quarantine")
    )
    assert_same_rows(
        clean_df.select("data_str", "reg_ans", "valor"),
        [("2025-01-01", "000515", Decimal("1500.00"))] * 2,
    )
    assert_same_rows(
        quarantine_df.select("valor"), [(Decimal("-100.00"),), (Decimal("0.00"),)]
    )
    assert set(quarantine_df.columns) - set(clean_df.columns) == {"validation_errors"}


def test_external_clean_file_is_exported_with_published_headers(spark, tmp_path):
    def run_export(name: str, text: str | None) -> None:
        path = tmp_path / name
        if text is not None:
            path.write_text(text)
        batches.expense_export_summary(
            spark, [], str(tmp_path), clean_file=str(path), published_headers=True
        )

    run_export(
        "good.csv",
        "DATA;REG_ANS;CD_CONTA_CONTABIL;ValorDespesas;CNPJ_x;RazaoSocial_x;RazaoSocial_y;UF;Modalidade\n"
        "2025-01-01;000515;41;1,5;1;ALFA;OLD;SP;Dental\n2025-01-01;000515;41;2.5;1;ALFA;OLDER;SP;Dental\n",
    )
    for name, text in {
        "missing.csv": None,
        "page.csv": "<html>Not found</html>",
        "page.parquet": "<html>",
    }.items():
        with pytest.raises(JobError, match="clean rows"):
            run_export(name, text)
    (part_file,) = Path(*Outputs(spark, str(tmp_path)).table("export").folders()).glob(
        "part-*"
    )
    assert gzip.decompress(part_file.read_bytes()).decode().replace(
        '"', ""
    ).splitlines() == [
        "Registro_ANS;Razao_Social;UF;Modalidade;Valor_total_Despesas;Desvio_padrao_Despesas;"
        "Qtd_Trimestres_Ativos;Media_Despesas_Por_Trimestre",
        "000515;ALFA;SP;Dental;4.00;0.71;1;4.00",
    ]


def test_zipped_batch_intake_reports_metrics_per_delivery(spark, tmp_path):
    zip_files = {
        "may/1.zip": build_zip(
            {"a.csv": "ValorDespesas;REG_ANS\n1,50;000515\n-2;000515\n"}
        ),
        "may/2.ZIP": build_zip({"b.csv": "REG_ANS;ValorDespesas\n515;4\n;8\n"}),
        "empty.zip": build_zip({"c.csv": "REG_ANS;ValorDespesas\n"}),
        "broken.zip": b"no archive",
    }
    for name, content in zip_files.items():
        (tmp_path / "zip files" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "zip files" / name).write_bytes(content)
    work_dir = write_tables(tmp_path, register_rows=REGISTER_ROWS)
    for _ in range(2):
        assert sorted(
            map(
                tuple,
                batches.zipped_batch_intake(
                    spark, work_dir, f"{work_dir}/zip files/", work_dir
                ).collect(),
            )
        ) == [
            ("broken", False, 0, 0, 0, 0, 0, 0),
            ("empty", True, 0, 0, 0, 0, 0, 0),
            ("may", True, 4, 2, 1, 3, Decimal("1.50"), 10),
        ]
    outputs = Outputs(spark, work_dir)
    assert [
        outputs.table(name).read().count()
        for name in ("enriched", "clean", "quarantine")
    ] == [4, 1, 3]
    assert [
        row.status for row in outputs.table("unreadable_files").read().collect()
    ] == ["not_zip"]


def test_stages_log_metrics(spark, tmp_path, caplog):
    rows = [create_staged_row("000515", "7"), create_staged_row("9", "1")]
    data_dir = write_tables(
        tmp_path,
        statement_lines=STATEMENT_LINES,
        register_rows=REGISTER_ROWS,
        staged_expenses=rows,
    )
    expected_messages = {
        statements.expense_consolidate: "Of 7 claims lines, 2 were zero, 1 negative and 1 duplicates",
        statements.statement_amount_parse: "'final missing': 1, 'final unreadable': 1",
        statements.statement_date_normalize: "'dd/MM/yyyy': 1",
        statements.duplicate_statement_report: "Duplicate line: line_id=1, first_line_id=0, copies=2",
        register.tax_id_check: "50.0% of the tax ids pass as given, and 50.0% after padding",
        batches.expense_validate_split: "1 rows are clean and 1 quarantined",
        batches.expense_export_summary: "Top spender: razao_social=ALFA, uf=SP, valor_total=7.00",
    }
    with caplog.at_level(logging.INFO, "claimbook"):
        for job, message in expected_messages.items():
            job(spark, data_dir)
            assert message in caplog.text

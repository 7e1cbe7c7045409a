"""Tests for reading archives and register files. All malformed files are synthetic."""

import logging
import time
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

from claimbook.plans import archives, register
from claimbook.sources.archives import (
    STATEMENT_FORMAT,
    audit_archives,
    extract_expense_lines,
    scan_archives,
)
from claimbook.sources.inputs import read_input
from claimbook.sources.outputs import Outputs
from claimbook.sources.register_files import ENRICHMENT_FORMAT, scan_register
from claimbook.sources.text_blocks import split_at_record_boundaries
from tests import brute_force
from tests.odd_tables import (
    CLAIMS_DESCRIPTION,
    REGISTER_HEADER,
    STATEMENT_HEADER,
    to_csv_text,
    build_zip,
)
from tests.support import assert_same_rows, read_table, write_tables

SMALL_BLOCK_OPTIONS = {"block_bytes": 97, "first_block_bytes": 150}


def compute_expected_audit(data_dir: str) -> list[tuple]:
    rows = []
    for archive in read_table(data_dir, "statement_archives"):
        status, header, records = brute_force.read_archive(archive["zip_bytes"])
        counts = (
            (len(records), sum(map(brute_force.is_claims, records)))
            if header
            else (None, None)
        )
        rows.append((archive["url"], status, header, *counts))
    return rows


def test_archive_members(spark, data_dir):
    expected = []
    for row in read_table(data_dir, "statement_archives"):
        archive = brute_force.open_zip(row["zip_bytes"])
        members = archive.infolist() if archive else []
        selected_members = [
            member
            for member in members
            if member.filename.lower().endswith((".csv", ".xlsx"))
        ][:1]
        for member_number, member in enumerate(members, 1):
            expected.append(
                (
                    row["url"],
                    member_number,
                    member.filename,
                    member.file_size,
                    member in selected_members,
                )
            )
    assert_same_rows(archives.archive_members(spark, data_dir), expected)


def test_archive_ingest(spark, data_dir):
    expected = brute_force.ingest(read_table(data_dir, "statement_archives"))
    assert_same_rows(archives.archive_ingest(spark, data_dir), expected)


def test_archive_ingest_audit(spark, data_dir):
    assert_same_rows(
        archives.archive_ingest_audit(spark, data_dir), compute_expected_audit(data_dir)
    )


def test_edge_case_archives_cover_every_error_status(odd_dir):
    error_statuses = {
        "not_zip",
        "no_member",
        "workbook",
        "damaged",
        "bad_encoding",
        "no_description",
        "long_record",
    }
    assert {status for _, status, *_ in compute_expected_audit(odd_dir)} == {
        "ok",
        *error_statuses,
    }


def test_archive_scan_with_small_blocks_matches_whole_file_read(spark, odd_dir):
    scan = scan_archives(
        read_input(spark, odd_dir, "statement_archives"),
        replace(STATEMENT_FORMAT, **SMALL_BLOCK_OPTIONS),
    )
    assert_same_rows(
        extract_expense_lines(scan),
        brute_force.ingest(read_table(odd_dir, "statement_archives")),
    )
    assert_same_rows(audit_archives(scan), compute_expected_audit(odd_dir))


def test_ingest_records_skipped_archives_and_warns_on_empty_result(
    spark, tmp_path, caplog
):
    data_dir = write_tables(
        tmp_path / "in",
        statement_archives=[("a/1T.zip", datetime(2025, 1, 1), b"no zip")],
    )
    with caplog.at_level(logging.WARNING):
        assert archives.archive_ingest(spark, data_dir, str(tmp_path)).isEmpty()
    assert "No archive yielded" in caplog.text
    assert_same_rows(
        Outputs(spark, str(tmp_path)).table("skipped_archives").read(),
        [("a/1T.zip", "not_zip")],
    )


def test_register_scan(spark, data_dir):
    expected = brute_force.scan_register(read_table(data_dir, "register_files"))
    assert_same_rows(register.register_file_scan(spark, data_dir), expected)


def test_register_scan_with_small_blocks_matches_whole_file_read(spark, odd_dir):
    register_df = scan_register(
        read_input(spark, odd_dir, "register_files"),
        replace(ENRICHMENT_FORMAT, **SMALL_BLOCK_OPTIONS),
    )
    assert_same_rows(
        register_df, brute_force.scan_register(read_table(odd_dir, "register_files"))
    )


def test_register_staging(spark, data_dir):
    expected = []
    for file in read_table(data_dir, "register_files"):
        encoding, _, records = brute_force.read_register_file(file["csv_bytes"])
        for record_number, record in enumerate(records, 1):
            if encoding == "utf-8" and len(record) == 20:
                expected.append((file["file_name"], record_number, *record))
    assert_same_rows(register.register_staging_load(spark, data_dir), expected)


def test_reads_inputs_from_raw_download_directories(spark, tmp_path):
    statement = [
        STATEMENT_HEADER,
        ["2025-01-01", "000515", "411111011", CLAIMS_DESCRIPTION, "0", "1.100,50"],
        ["2025-01-01", "000515", "461111011", "Aluguel", "0", "200,00"],
    ]
    downloads = {
        "statement_archives/2025/1T2025.ZIP": build_zip(
            {"1T2025.csv": to_csv_text(statement)}
        ),
        "statement_archives/notes.txt": b"not an archive",
        "register_files/active.csv": to_csv_text(
            [REGISTER_HEADER, ["000515", "1", "SAÚDE"]]
        ).encode("latin-1"),
    }
    for name, content in downloads.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    lines_df = archives.archive_ingest(spark, str(tmp_path)).select(
        "source_file", "reg_ans", "vl_saldo_final"
    )
    assert_same_rows(lines_df, [("1T2025.ZIP", "000515", Decimal("1100.50"))])
    register_df = register.register_file_scan(spark, str(tmp_path)).select(
        "file_encoding", "razao_social"
    )
    assert_same_rows(register_df, [("latin-1", "SAÚDE")])


def test_bare_carriage_return_is_preserved_in_field(spark, tmp_path):
    register_csv = b'REGISTRO_OPERADORA;Razao_Social;CNPJ;Modalidade;UF\r\n1;AL\rFA;x\r"y;;SP\r\n\r\n2;"B\r\nC";;;RJ\r'
    statement_csv = f"DESCRICAO;VL_SALDO_FINAL\n{CLAIMS_DESCRIPTION}\rExames;7,00\n"
    data_dir = write_tables(
        tmp_path,
        register_files=[("a.csv", register_csv)],
        statement_archives=[
            ("1T.zip", datetime(2025, 1, 1), build_zip({"data.csv": statement_csv}))
        ],
    )
    register_df = register.register_file_scan(spark, data_dir).select(
        "registro_operadora", "razao_social", "cnpj", "uf"
    )
    assert_same_rows(
        register_df, [("1", "AL\rFA", 'x\r"y', "SP"), ("2", "B\r\nC", None, "RJ\r")]
    )
    lines_df = archives.archive_ingest(spark, data_dir).select(
        "descricao", "vl_saldo_final"
    )
    assert_same_rows(lines_df, [(f"{CLAIMS_DESCRIPTION}\rExames", Decimal("7.00"))])


def test_unterminated_quote_is_scanned_in_linear_time():
    chunks = [b'a;b\n1;"open', *[b"1;2\n" * 4096] * 4096]
    start_time = time.process_time()
    (block,) = split_at_record_boundaries(iter(chunks), STATEMENT_FORMAT)
    assert len(block) > 64 << 20 and time.process_time() - start_time < 3

"""Test that streaming jobs produce the same tables regardless of arrival order, batch size and restarts."""

import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimbook.jobs import JOBS
from claimbook.sources.outputs import Outputs
from claimbook.streaming import drained_sql
from claimbook.streaming.archives import stream_archive_ingest
from tests import brute_force
from tests.odd_tables import (
    CLAIMS_DESCRIPTION,
    STATEMENT_HEADER,
    VALID_CNPJS,
    to_csv_text,
    build_zip,
)
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    read_table,
    stop_before_writing,
    write_tables,
)


def run_stream_with_restart(
    spark,
    job,
    source: str,
    last_table: str,
    data_dir: str,
    work_dir: Path,
    resent: int = 0,
):
    """Stream the source rows in random order from three files, fail the second micro-batch, then rerun the job twice."""
    rows = read_table(data_dir, source)
    random.Random(0).shuffle(rows)
    batches = [rows[0::3], rows[1::3], rows[2::3] + rows[:resent]]
    landing_dir = work_dir / "in" / f"{source}.parquet"
    landing_dir.mkdir(parents=True)

    def write_input_file(index: int) -> None:
        pq.write_table(
            create_arrow_table(source, batches[index]), landing_dir / f"{index}.parquet"
        )

    def run_job():
        return job(
            spark,
            [str(work_dir / "in"), data_dir],
            str(work_dir / "out"),
            files_per_batch=1,
        )

    write_input_file(0)
    write_input_file(1)
    with stop_before_writing(last_table, writes_allowed=1):
        run_job()
    write_input_file(2)
    run_job()
    version = Outputs(spark, str(work_dir / "out")).table(last_table).version()
    result = run_job()
    assert Outputs(spark, str(work_dir / "out")).table(last_table).version() == version
    return result


@pytest.mark.parametrize(
    ("job", "source", "last_table"),
    [
        ("stream_consolidate", "statement_lines", "distinct_lines"),
        ("stream_quality_gate", "staged_expenses", "validated"),
        ("stream_arrival_monitor", "statement_lines", "arrival_metrics"),
        ("stream_operator_snapshot", "fact_expenses", "operator_snapshot"),
        ("stream_register_upsert", "register_rows", "dim_operators"),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, odd_dir, tmp_path, job, source, last_table
):
    result = run_stream_with_restart(
        spark, JOBS[job], source, last_table, odd_dir, tmp_path
    )
    assert_matches_sql(result, getattr(drained_sql, job.upper()), odd_dir)


def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, odd_dir, tmp_path
):
    landing_dir = tmp_path / "statement_lines.parquet"
    rows = read_table(odd_dir, "statement_lines")
    landing_dir.mkdir()
    pq.write_table(
        create_arrow_table("statement_lines", rows[:1000]), landing_dir / "0.parquet"
    )
    JOBS["stream_consolidate"](spark, str(tmp_path), str(tmp_path / "out"))
    for commit_file in tmp_path.glob("out/_checkpoints/lines/commits/*"):
        commit_file.unlink()
    pq.write_table(
        create_arrow_table("statement_lines", rows), landing_dir / "1.parquet"
    )
    result = JOBS["stream_consolidate"](spark, str(tmp_path), str(tmp_path / "out"))
    assert_matches_sql(result, drained_sql.STREAM_CONSOLIDATE, odd_dir)


def test_register_change_during_downtime_applies_only_to_later_runs(spark, tmp_path):
    landing_dir = tmp_path / "staged_expenses.parquet"
    landing_dir.mkdir()

    def write_input_file(amount: str) -> None:
        row = {"reg_ans": "1", "razao_social": "ALFA", "valor_despesas": amount}
        pq.write_table(
            create_arrow_table("staged_expenses", [row]),
            landing_dir / f"{amount}.parquet",
        )

    def run_with_cnpj(cnpj: str | None):
        data_dir = write_tables(tmp_path, register_rows=[(1, "1", cnpj)])
        return JOBS["stream_quality_gate"](
            spark, data_dir, str(tmp_path / "out")
        ).select("destination", "total")

    write_input_file("5")
    with stop_before_writing("validated"):
        run_with_cnpj(VALID_CNPJS[0])
    assert_same_rows(run_with_cnpj(None), [("clean", Decimal("5.00"))])
    write_input_file("7")
    assert_same_rows(
        run_with_cnpj(None),
        [("clean", Decimal("5.00")), ("quarantine", Decimal("7.00"))],
    )


def compute_expected_yields(data_dir: str) -> list[tuple]:
    rows = []
    for archive in read_table(data_dir, "statement_archives"):
        balances = [line[-1] or 0 for line in brute_force.ingest([archive])]
        rows.append(
            (
                archive["url"],
                archive["url"].split("/")[-1],
                len(balances),
                sum(balances, Decimal("0.00")),
            )
        )
    return rows


def test_archive_ingest_reports_line_count_and_total_per_archive(spark, data_dir):
    assert_same_rows(
        stream_archive_ingest(spark, data_dir), compute_expected_yields(data_dir)
    )


def test_archives_are_ingested_exactly_once_after_restart_and_redelivery(
    spark, odd_dir, tmp_path
):
    result = run_stream_with_restart(
        spark,
        stream_archive_ingest,
        "statement_archives",
        "archive_ledger",
        odd_dir,
        tmp_path,
        resent=30,
    )
    assert_same_rows(result, compute_expected_yields(odd_dir))
    outputs = Outputs(spark, str(tmp_path / "out"))
    archives = read_table(odd_dir, "statement_archives")
    assert_same_rows(
        outputs.table("ingested_lines").read(), brute_force.ingest(archives)
    )
    assert_same_rows(
        outputs.table("archive_ledger").read().select("url", "status"),
        [
            (archive["url"], brute_force.read_archive(archive["zip_bytes"])[0])
            for archive in archives
        ],
    )


def test_archive_ingest_streams_from_download_dir(spark, tmp_path):
    download_dir = tmp_path / "statement_archives"
    download_dir.mkdir()
    for quarter in (1, 2):
        statement = [
            STATEMENT_HEADER,
            ["2025-01-01", "000515", "41", CLAIMS_DESCRIPTION, "0", f"{quarter},50"],
        ]
        (download_dir / f"{quarter}T.zip").write_bytes(
            build_zip({"data.csv": to_csv_text(statement)})
        )
        result = stream_archive_ingest(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(
        result.drop("url"),
        [("1T.zip", 1, Decimal("1.50")), ("2T.zip", 1, Decimal("2.50"))],
    )

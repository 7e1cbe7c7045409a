"""Check query plans for scalability problems that results on small tables would not reveal."""

import re
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from claimbook import files
from claimbook.jobs import JOBS
from claimbook.plans import batches, loads, market
from claimbook.sources.outputs import Outputs
from tests.support import create_arrow_table, get_physical_plan, run_all_jobs, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_jobs_avoid_forced_broadcasts_cartesian_products_and_row_udfs(
    spark, tiny_dir, written_plans
):
    with settings(spark, NO_BROADCAST_CONF):
        result_plans = [
            get_physical_plan(result)
            for result in run_all_jobs(spark, tiny_dir).values()
        ]
    for plan in result_plans + written_plans:
        assert not re.search("Broadcast|CartesianProduct|BatchEvalPython", plan), plan


def test_latest_quarter_report_prunes_partitions_and_columns(spark, tiny_dir, tmp_path):
    loads.expense_fact_load(spark, tiny_dir, str(tmp_path))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            market.state_top_expenses(spark, [str(tmp_path), tiny_dir])
        )
    assert re.search(r"PartitionFilters: \[[^\]]*data_trimestre#\d+ = Subquery", plan)
    assert "struct<reg_ans:string,uf:string>" in plan


def test_validation_split_scans_batch_and_parses_amounts_once(
    spark, tiny_dir, written_plans
):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        batches.expense_validate_split(spark, tiny_dir)
    assert [plan.count("RLIKE(valor_despesas") for plan in written_plans] == [1]


def test_micro_batch_upsert_cost_does_not_grow_with_batch_count(
    spark, sample_dir, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "in" / "register_rows.parquet"
    landing_dir.mkdir(parents=True)
    for line_no in range(16):
        listing = {
            "line_no": line_no,
            "registro_operadora": ("000731", "new 1", "new 2", "new 3")[line_no % 4],
        }
        pq.write_table(
            create_arrow_table("register_rows", [listing]),
            landing_dir / f"{line_no}.parquet",
        )
    monkeypatch.setattr(
        files, "names_in", Mock(side_effect=AssertionError("a folder was listed"))
    )
    input_dirs = [str(tmp_path / "in"), sample_dir]
    rows = JOBS["stream_register_upsert"](
        spark, input_dirs, str(tmp_path), files_per_batch=1
    ).collect()

    assert len({row.reg_ans for row in rows}) == len(rows)
    assert sorted(row.line_no for row in rows if row.line_no) == [12, 13, 14, 15]
    initial_count, *incremental_counts = (
        pq.read_table(load_dir).num_rows
        for load_dir in sorted(tmp_path.glob("dim_operators/load=*"))
    )
    assert initial_count > 100 and max(incremental_counts) <= 4
    assert len(Outputs(spark, str(tmp_path)).table("dim_operators").folders()) <= 3
    assert JOBS["list_operators"](spark, str(tmp_path)).first().total == len(rows)


def test_job_does_not_modify_session_config(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(
        spark.conf, "set", Mock(side_effect=AssertionError("a setting was changed"))
    )
    assert not JOBS["stream_arrival_monitor"](spark, tiny_dir).isEmpty()

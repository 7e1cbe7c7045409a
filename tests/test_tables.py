"""Tests for table writes, plain text inputs and the shared checkpoint directory."""

import gzip
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from claimbook import files
from claimbook.errors import JobError, MissingInputError
from claimbook.layouts import LONG, STAGED_HEADERS, build_schema
from claimbook.plans.batches import staged_text_roundtrip
from claimbook.plans.loads import expense_fact_load
from claimbook.sources.inputs import read_input
from claimbook.sources.tables import Table
from claimbook.workspace import materialize, get_checkpoint_dir
from tests.odd_tables import to_csv_text, build_zip
from tests.support import assert_same_rows, write_tables


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark,
        str(tmp_path / "numbers"),
        build_schema(id=LONG, tens=LONG),
        partition_by="tens",
    )


def create_numbers_df(spark, *values: int):
    return spark.createDataFrame(
        [(value, value // 10) for value in values], "id long, tens long"
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(create_numbers_df(spark, 1, 2))
    failing_df = spark.range(0, 40, 1, 4).selectExpr(
        "if(id = 39, raise_error('disk full'), id) AS id", "0 AS tens"
    )
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(failing_df, "second")
    assert not table.holds("second")
    assert_same_rows(table.read(), create_numbers_df(spark, 1, 2))


def test_read_snapshot_is_isolated_from_later_writes(spark, table):
    table.replace(create_numbers_df(spark, 1))
    snapshot_df = table.read()
    table.replace(snapshot_df.union(create_numbers_df(spark, 2)))
    assert (snapshot_df.count(), table.read().count()) == (1, 2)


def test_append_is_idempotent_per_token(spark, table):
    assert [
        table.append(create_numbers_df(spark, 1), token) for token in ("a", "b", "a")
    ] == [1, 1, 0]
    assert table.read().count() == 2


def test_replace_partitions_overwrites_all_earlier_writes_to_target_partitions(
    spark, table
):
    table.replace(create_numbers_df(spark, 1, 11, 21))
    table.append(create_numbers_df(spark, 2, 12))
    table.replace_partitions(create_numbers_df(spark, 13), values=["2"])
    assert_same_rows(table.read(), create_numbers_df(spark, 1, 2, 13))


def test_write_is_superseded_only_after_all_its_partitions_are_replaced(spark, table):
    table.replace(create_numbers_df(spark, 1, 11))
    first_load_dirs = [f"{table.path}/load={table.version()}"]
    table.replace_partitions(create_numbers_df(spark, 2))
    assert table.superseded_folders() == []
    table.replace_partitions(create_numbers_df(spark, 12))
    assert table.superseded_folders() == first_load_dirs


def test_fact_load_reads_csv_with_any_header_and_compressed_batches(spark, tmp_path):
    header = [f"COLUMN_{i}" for i in range(8)]
    record = ["2025-01-01", "000515", "41", "", 'A;\n"B"', "1", "2025"]
    staging_dir = tmp_path / "staged_expenses"
    staging_dir.mkdir()
    (staging_dir / "a.csv").write_bytes(
        to_csv_text([header, [*record, "1,50"]], line_end="\r\n").encode()
    )
    (staging_dir / "b.csv.gz").write_bytes(
        gzip.compress(to_csv_text([header, [*record, "2.50"]]).encode())
    )
    batch_csv = to_csv_text([list(STAGED_HEADERS.values()), [*record, "3,50"]])
    (staging_dir / "c.zip").write_bytes(build_zip({"batch.csv": batch_csv}))
    facts_df = expense_fact_load(
        spark, write_tables(tmp_path, dim_operators=[("000515",)])
    )
    assert sorted(row.vl_saldo_final for row in facts_df.collect()) == [
        Decimal("1.50"),
        Decimal("2.50"),
        Decimal("3.50"),
    ]


def test_read_input_ignores_uncommitted_writes(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "write_text", Mock(side_effect=OSError("no marker")))
    with pytest.raises(OSError, match="no marker"):
        staged_text_roundtrip(spark, tiny_dir, str(tmp_path))
    with pytest.raises(MissingInputError):
        read_input(spark, str(tmp_path), "staged_expenses")


def test_materialize_writes_to_checkpoint_dir(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    mock_config = {
        "conf.get.return_value": None,
        "sparkContext.getCheckpointDir.return_value": None,
    }
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(Mock(**mock_config, **{"sparkContext.master": "yarn"}))

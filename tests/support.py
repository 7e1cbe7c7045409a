"""Test helpers for building input tables and comparing results."""

import math
from collections.abc import Iterable
from contextlib import contextmanager
from functools import partial
from inspect import signature
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from claimbook.jobs import JOBS
from claimbook.layouts import INPUT_SCHEMAS
from claimbook.session import run_concurrently
from claimbook.sources.tables import Table


def create_arrow_table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Create an Arrow input table from dicts or from tuples in column order. Missing columns are null."""
    schema = to_arrow_schema(INPUT_SCHEMAS[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_dataframe(
    spark: SparkSession, name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(create_arrow_table(name, rows), INPUT_SCHEMAS[name])


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write input tables to the directory as Parquet and return its path."""
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    """Read all rows of an input table as dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_all_jobs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Run every job and return results by job name. Jobs that require a CNPJ use one from ``dim_operators``."""
    cnpj = next(
        row["cnpj"] for row in read_table(data_dir, "dim_operators") if row["cnpj"]
    )
    job_args = {"cnpj": cnpj, "zip_dir": data_dir}
    bound_jobs = [
        partial(
            job,
            spark,
            data_dir,
            **{
                name: job_args[name]
                for name in job_args.keys() & signature(job).parameters
            },
        )
        for job in JOBS.values()
    ]
    return dict(zip(JOBS, run_concurrently(spark, *bound_jobs)))


def connect_duckdb(data_dir: str, **overrides: pa.Table) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the directory's input tables registered as views."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        if name in overrides:
            connection.register(name, overrides[name])
        elif Path(f"{data_dir}/{name}.parquet").exists():
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> str:
        return repr([None if isinstance(value, float) else value for value in row])

    return sorted(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows match in any order, including duplicates. Only doubles are compared with a tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's columns and rows match the result of the query in DuckDB."""
    expected = connect_duckdb(data_dir).execute(sql)
    assert actual_df.columns == [column[0] for column in expected.description]
    assert_same_rows(actual_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stop_before_writing(table_name: str, writes_allowed: int = 0):
    """Make writes to the table fail after the first ``writes_allowed``, and assert that the block raises."""
    original_write, attempts = Table._write, count()

    def write_or_fail(table: Table, *args):
        if table.path.endswith(f"/{table_name}") and next(attempts) >= writes_allowed:
            raise RuntimeError("stopped by the test")
        return original_write(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_write", write_or_fail)
        yield

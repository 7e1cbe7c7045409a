"""Helpers for building and checking small test corpora. All texts are synthetic."""

import os
import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_same_rows

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    "line",
    "hash",
    "start",
    "count",
    "first",
    "variant",
    "source",
    "digest",
    "counts",
    "shape",
    "a.b",
)


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_documents(spark: SparkSession, texts) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs, or from texts using their zero-based index as id."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``CLASHING_NAMES``, with the column name as its value."""
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in CLASHING_NAMES))


def assert_clashing_columns_preserved(rows) -> None:
    """Assert that ``rows`` is non-empty and the columns added by ``with_clashing_columns`` are unchanged."""
    assert rows and all(row[name] == name for row in rows for name in CLASHING_NAMES)


def random_text(seed: int, n_words: int, vocabulary: int = 1_000_000) -> str:
    """Generate a single line of random words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioustnrl")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(n_words)
    )


def assert_matches_corpus_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the leading columns of ``actual_df`` match DuckDB's result for ``sql`` in names and values."""
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark", "pages", "conversations"):
        if os.path.exists(path := f"{data_dir}/{table_name}.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(table_name)
    expected = connection.execute(sql)
    column_names = [column[0] for column in expected.description]
    assert actual_df.columns[: len(column_names)] == column_names
    assert_same_rows(actual_df.select(column_names), expected.fetchall())

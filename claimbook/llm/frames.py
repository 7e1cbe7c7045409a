"""Adding results to a caller's rows, whatever other columns those rows have."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

ColumnDeriver = Callable[[Column], dict[str, Column]]

_PYTHON_BATCH_ROWS = 256


def text_or_empty(name: str = "text") -> Column:
    """The column as valid text; null is empty."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def text_bytes(name: str = "text") -> Column:
    """The column's UTF-8 bytes; null is empty. ``bytes.split`` cuts them at ASCII white space only."""
    return coalesce(col(name).cast("binary"), lit(b""))


def document_key() -> dict[str, Column]:
    """What identifies and orders a document: its id, then a hash that tells texts under one id apart."""
    return {"doc_id": col("doc_id"), "variant": xxhash64("text")}


def ngrams(words: Sequence, size: int) -> Iterator[tuple]:
    """Every run of ``size`` consecutive words, in order and with repeats."""
    return zip(*(words[offset:] for offset in range(size)))


def _argument(value: pa.Scalar):
    return (
        value.values.to_numpy() if isinstance(value, pa.ListScalar) else value.as_py()
    )


def apply_row_udf(
    function: Callable,
    returns: DataType,
    *arguments: Column,
    prepare: Callable | None = None,
) -> Column:
    """Call a small Python function on each row of Arrow batches, holding few of them as Python objects.

    Arrays must hold numbers and not be null. They arrive as numpy arrays. ``prepare`` converts the
    first argument beforehand, as an Arrow array of many rows.
    """
    arrow_type = to_arrow_type(returns)

    def apply_to_few(first: pa.Array, *others: pa.Array) -> pa.Array:
        rows = zip(prepare(first) if prepare else first, *others)
        return pa.array([function(*map(_argument, row)) for row in rows], arrow_type)

    def apply(*columns: pa.Array) -> pa.Array:
        parts = (
            slice(start, start + _PYTHON_BATCH_ROWS)
            for start in range(0, len(columns[0]) + 1, _PYTHON_BATCH_ROWS)
        )
        return pa.concat_arrays(
            [apply_to_few(*(column[part] for column in columns)) for part in parts]
        )

    apply.__name__ = getattr(function, "func", function).__name__
    # The mark stops Spark from copying the call into later filters, which would run it twice.
    return arrow_udf(apply, returns).asNondeterministic()(*arguments)


def extract_fields(*names: str) -> ColumnDeriver:
    """Derive one column from each named field of a struct."""
    return lambda struct: {name: struct[name] for name in names}


def temp_column_name() -> str:
    """A column name that clashes with none of the caller's."""
    return f"_{uuid.uuid4().hex}"


def with_derived_columns(
    rows: DataFrame, value: Column, derive: ColumnDeriver
) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``derive`` makes of it."""
    name = temp_column_name()
    return rows.withColumn(name, value).withColumns(derive(col(name))).drop(name)


def _join_as_struct(
    rows: DataFrame, table: DataFrame, keys: dict[str, Column], name: str, how: str
) -> DataFrame:
    # The keys become columns first, or a sort would hash the texts again at every comparison.
    own = {temp_column_name(): value for value in keys.values()}
    same_key = [
        col(own_key).eqNullSafe(col(name)[key]) for own_key, key in zip(own, keys)
    ]
    return (
        rows.withColumns(own)
        .join(table.select(F.struct(*table.columns).alias(name)), same_key, how)
        .drop(*own)
    )


def with_lookup_columns(
    rows: DataFrame, table: DataFrame, keys: dict[str, Column], derive: ColumnDeriver
) -> DataFrame:
    """Add the columns that ``derive`` makes of each row's match in ``table``, which is null if it has none.

    ``keys`` maps the unique key columns of ``table`` to expressions on ``rows``. Nulls match each
    other, and adaptive execution can split a hot key for the reason given in ``joins.lookup``.
    """
    name = temp_column_name()
    return (
        _join_as_struct(rows, table, keys, name, "left")
        .withColumns(derive(col(name)))
        .drop(name)
    )


def semi_join(rows: DataFrame, table: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """The rows that have a match in ``table``, unchanged. They are matched as in ``with_looked_up``."""
    name = temp_column_name()
    return _join_as_struct(rows, table, keys, name, "inner").drop(name)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Shuffle rows whose work far exceeds their size, so that adaptive execution must not merge their tasks."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )

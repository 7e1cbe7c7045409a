"""Helpers for adding and cleaning up columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, when

from claimbook.functions.tax_ids import parse_cnpj_number, has_valid_cnpj_check_digits
from claimbook.functions.text import as_column


def alias_columns(**columns: Column | str) -> list[Column]:
    """Alias each expression to its keyword name, for use in ``select``, ``agg`` and ``struct``."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns, evaluating each exactly once per row.

    With plain ``withColumns``, Spark inlines an expression into every downstream filter that references
    it, parsing the same text repeatedly. A single-row generator acts as an optimization barrier.
    """
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(
        *other_columns, inline(array(struct(*columns)))
    )


def with_valid_cnpj(rows: DataFrame, **tax_ids: Column | str) -> DataFrame:
    """Add one column per keyword, containing the tax ID as a number if it is a valid CNPJ and null otherwise."""
    rows = with_columns_evaluated_once(
        rows, **{name: parse_cnpj_number(tax_id) for name, tax_id in tax_ids.items()}
    )
    return rows.withColumns(
        {name: when(has_valid_cnpj_check_digits(name), col(name)) for name in tax_ids}
    )


def remove_merge_suffixes(rows: DataFrame) -> DataFrame:
    """Clean up overlapping column names after a merge: drop ``_y`` columns and strip the ``_x`` suffix."""
    left_renames = {
        name: name.removesuffix("_x") for name in rows.columns if name.endswith("_x")
    }
    right_columns = [name for name in rows.columns if name.endswith("_y")]
    return rows.drop(*right_columns).withColumnsRenamed(left_renames)

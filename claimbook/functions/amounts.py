"""Parsing and arithmetic for monetary amounts. Sums stay decimal; only ratios use doubles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    replace,
    signum,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from claimbook.functions.text import as_column, null_if_empty

AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(38, 2)

# An optional sign and ASCII digits with at most one decimal point. A bare cast would also accept exponents.
_NUMBER_PATTERN = r"(?U)\A\s*+([+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++))\s*+\z"
# Nearly all amounts match these formats and can be cast without further validation.
_STAGED_FAST_PATH_PATTERN = r"\A-?[0-9]++[.,]?[0-9]*+\z"
_PTBR_FAST_PATH_PATTERN = r"\A-?[0-9][.0-9]*+,?[0-9]*+\z"


def _parse_number(text: Column | str, use_fast_path: Column) -> Column:
    """Parse a number with a decimal comma or point, rounding half away from zero to cents."""
    normalized = replace(text, lit(","), lit("."))
    validated = null_if_empty(regexp_extract(normalized, _NUMBER_PATTERN, 1))
    return when(use_fast_path, normalized).otherwise(validated).try_cast(AMOUNT_TYPE)


def parse_staged_amount(text: Column | str) -> Column:
    """Parse an amount with a decimal comma or point and no thousands separators; null if invalid or out of range."""
    return _parse_number(text, as_column(text).rlike(_STAGED_FAST_PATH_PATTERN))


def parse_ptbr_amount(text: Column | str) -> Column:
    """Parse a pt-BR amount such as '1.234,56'; null if invalid or out of range.

    Periods are always treated as thousands separators, so '100.50' parses as 10050.
    """
    return _parse_number(
        replace(text, lit("."), lit("")), as_column(text).rlike(_PTBR_FAST_PATH_PATTERN)
    )


def statement_balance(text: Column | str) -> Column:
    """Parse a statement balance, preserving nulls and defaulting unparseable values to 0."""
    return coalesce(parse_ptbr_amount(text), when(isnotnull(text), 0))


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0, preserving its type."""
    return coalesce(amount, lit(0))


def total(amount: Column | str, condition: Column | None = None) -> Column:
    """Return the exact sum over rows matching the optional ``condition``, or null if there are none."""
    if condition is not None:
        amount = when(condition, as_column(amount))
    return F.sum(amount).cast(TOTAL_TYPE)


def total_or_zero(amount: Column | str, condition: Column | None = None) -> Column:
    """Aggregate like ``total``, but return 0 if no rows match."""
    return zero_if_null(total(amount, condition))


def to_cents(amount: Column | str) -> Column:
    """Convert the amount to cents as a double, which represents whole numbers exactly."""
    return (as_column(amount) * 100).cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two exact values so that equal fractions give equal doubles; null on division by zero."""
    return try_divide(to_cents(numerator), to_cents(denominator))


def growth_pct(start_value: Column | str, end_value: Column | str) -> Column:
    """Return the percentage change, or null if the starting value is not positive."""
    start_value = as_column(start_value)
    end_value = as_column(end_value)
    return when(
        start_value > 0, safe_divide(end_value - start_value, start_value) * 100
    )


def rounded_mean(amount: Column | str, count: Column | str) -> Column:
    """Return ``amount / count`` rounded half away from zero to cents, or null if the count is 0.

    Uses the remainder to avoid double rounding, since decimal division rounds its own result.
    """
    count = nullif(count, lit(0))
    numerator = F.abs(amount) * 200 + count
    rounded_cents = (numerator - numerator % (count * 2)) / (count * 2)
    return (signum(amount).cast("int") * rounded_cents / 100).cast(TOTAL_TYPE)

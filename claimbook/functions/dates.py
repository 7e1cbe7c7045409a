"""Strict date parsing and calendar quarter helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    instr,
    lit,
    make_date,
    quarter,
    regexp_replace,
    trunc,
    when,
    year,
)

from claimbook.functions.text import as_column

# Date formats used by operators, with the most common first.
ISO_LAYOUT, YEAR_FIRST_LAYOUT, DAY_FIRST_LAYOUT = DATE_LAYOUTS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd/MM/yyyy",
)

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date(text: Column | str) -> Column:
    """Parse a strict 'yyyy-MM-dd' date; null for other formats, surrounding whitespace and invalid dates."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def detect_date_format(text: Column | str) -> Column:
    """Infer the candidate format in ``DATE_LAYOUTS`` from the position of the first slash."""
    slash_pos = instr(text, "/")
    return (
        when(slash_pos == 0, ISO_LAYOUT)
        .when(slash_pos == 3, DAY_FIRST_LAYOUT)
        .otherwise(YEAR_FIRST_LAYOUT)
    )


def to_iso_date_string(text: Column | str, date_format: Column | str) -> Column:
    """Convert a date string from the given format to ISO format, leaving validation to ``iso_date``."""
    date_format = as_column(date_format)
    pattern = r"\A([0-9]+)/([0-9]+)/([0-9]+)\z"
    return (
        when(
            date_format == YEAR_FIRST_LAYOUT, regexp_replace(text, pattern, "$1-$2-$3")
        )
        .when(
            date_format == DAY_FIRST_LAYOUT, regexp_replace(text, pattern, "$3-$2-$1")
        )
        .otherwise(as_column(text))
    )


def quarter_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its calendar quarter."""
    return trunc(day, "quarter")


def quarter_label(day: Column | str) -> Column:
    """Format a date as a quarter label, such as '2025Q3'."""
    return concat(year(day).cast("string"), lit("Q"), quarter(day).cast("string"))


def quarter_index(day: Column | str) -> Column:
    """Return a sequential index for the date's quarter; consecutive quarters differ by 1."""
    return year(day) * 4 + quarter(day) - 1


def quarter_from_index(index: Column | str) -> Column:
    """Return the start date of the quarter with the given ``quarter_index``."""
    index = as_column(index)
    return make_date(floor(index / 4).cast("int"), index % 4 * 3 + 1, lit(1))

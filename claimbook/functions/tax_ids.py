"""Parsing and validation of the CNPJ, Brazil's company tax ID: 12 digits and two modulo-11 check digits."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, length, lpad, regexp_replace, substring, when

from claimbook.functions.text import as_column, null_if_empty, zero_pad

CNPJ_LENGTH = 14
CNPJ_ROOT_LENGTH = 8
# Spreadsheets drop leading zeros. Values with fewer digits than this cannot be recovered reliably.
MIN_CNPJ_DIGITS = 10

# Official weights for the two check digits, from left to right.
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def repaired_cnpj(text: Column | str) -> Column:
    """Repair a CNPJ that was coerced to a float by stripping one trailing '.0' and restoring leading zeros.

    Returns null if the stripped value is empty. Punctuation is preserved and long values are never truncated.
    """
    text = as_column(text)
    is_intact = (length(text) >= CNPJ_LENGTH) & ~text.endswith(".0")
    repaired = zero_pad(null_if_empty(regexp_replace(text, r"\.0\z", "")), CNPJ_LENGTH)
    return when(is_intact, text).otherwise(repaired)


def parse_cnpj_number(text: Column | str) -> Column:
    """Parse a CNPJ as a long, ignoring non-digit characters; null unless it has 10 to 14 digits."""
    pattern = rf"\A[0-9]{{{MIN_CNPJ_DIGITS},{CNPJ_LENGTH}}}\z"
    text, digits = as_column(text), regexp_replace(text, "[^0-9]", "")
    return (
        when(text.rlike(pattern), text).when(digits.rlike(pattern), digits).cast("long")
    )


def has_valid_cnpj_check_digits(column_name: str) -> Column:
    """Return whether a column parsed by ``parse_cnpj_number`` has valid check digits; false for null.

    Takes a column name rather than an expression because the value is referenced once per digit.
    """

    def build_digit_sql(position: int) -> str:
        return f"(`{column_name}` div {10 ** (CNPJ_LENGTH - position)}L % 10)"

    def build_check_digit_predicate(weights: tuple[int, ...]) -> str:
        weighted_sum = " + ".join(
            f"{weight} * {build_digit_sql(position)}"
            for position, weight in enumerate(weights, 1)
        )
        # Remainders 0 and 1 give the digit 0, and any other remainder r gives 11 - r.
        return f"({weighted_sum}) * 10 % 11 % 10 = {build_digit_sql(len(weights) + 1)}"

    not_all_same_digit = f"`{column_name}` % {'1' * CNPJ_LENGTH}L != 0"
    predicates = [
        not_all_same_digit,
        *map(build_check_digit_predicate, (FIRST_CHECK_WEIGHTS, SECOND_CHECK_WEIGHTS)),
    ]
    return expr(f"coalesce({' AND '.join(predicates)}, false)")


def cnpj_to_string(cnpj_number: Column | str) -> Column:
    """Format the output of ``parse_cnpj_number`` as a zero-padded 14-digit string."""
    return lpad(as_column(cnpj_number).cast("string"), CNPJ_LENGTH, "0")


def extract_cnpj_root(cnpj_number: Column | str) -> Column:
    """Extract the root of a parsed CNPJ: the prefix shared by all branches of a company."""
    return substring(cnpj_to_string(cnpj_number), 1, CNPJ_ROOT_LENGTH)

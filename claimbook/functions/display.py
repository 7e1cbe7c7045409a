"""Brazilian display formats for tax IDs and currency."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    ltrim,
    regexp_replace,
    substring,
    translate,
    when,
)

from claimbook.functions.amounts import AMOUNT_TYPE
from claimbook.functions.text import as_column

# pt-BR short-scale suffixes, keyed by power of ten.
COMPACT_UNITS = {3: "mil", 6: "mi", 9: "bi", 12: "tri"}


def masked_cnpj(cnpj: Column | str) -> Column:
    """Format 14 leading digits as 'NN.NNN.NNN/NNNN-NN'. Other text is unchanged; null becomes ''."""
    pattern = r"\A([0-9]{2})([0-9]{3})([0-9]{3})([0-9]{4})([0-9]{2})"
    return coalesce(regexp_replace(cnpj, pattern, "$1.$2.$3/$4-$5"), lit(""))


def _currency_prefix(amount: Column) -> Column:
    return when(amount < 0, "-R$").otherwise("R$")


def currency(amount: Column | str) -> Column:
    """Format an amount as currency, such as '-R$ 1.234,56', with a non-breaking space. Null displays as zero."""
    amount = coalesce(amount, lit(0))
    amount_str = F.abs(amount).cast(AMOUNT_TYPE).cast("string")
    # Slicing three-digit groups from the right is three times as fast as ``format_number``.
    digit_groups = [
        substring(amount_str, start, 3)
        for start in range(-AMOUNT_TYPE.precision - 3, -3, 3)
    ]
    integer_part = ltrim(concat_ws(".", *digit_groups), lit("."))
    return concat(
        _currency_prefix(amount),
        lit("\xa0"),
        integer_part,
        lit(","),
        substring(amount_str, -2, 2),
    )


def compact_currency(amount: Column | str) -> Column:
    """Format an amount in compact notation with one decimal place, such as 'R$ 7,3 bi'; null becomes 'R$ 0'."""
    amount = as_column(amount)
    abs_amount = F.abs(amount)

    def format_scaled(exponent: int) -> Column:
        # Round before dividing so that the division is exact.
        scaled = (F.round(abs_amount, 1 - exponent) / 10**exponent).cast(
            "decimal(38,1)"
        )
        return translate(scaled.cast("string"), ".", ",")

    label = format_scaled(0)
    for exponent, unit in COMPACT_UNITS.items():
        label = when(
            abs_amount >= 10**exponent, concat(format_scaled(exponent), lit(f" {unit}"))
        ).otherwise(label)
    return coalesce(concat(_currency_prefix(amount), lit(" "), label), lit("R$ 0"))

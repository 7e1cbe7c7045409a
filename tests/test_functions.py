"""Tests for column functions, using fixed examples and random strings. All tax IDs are synthetic."""

import random
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import isnotnull, lit

from claimbook.functions.accounts import is_claims_title
from claimbook.functions.amounts import (
    parse_ptbr_amount,
    parse_staged_amount,
    rounded_mean,
    statement_balance,
)
from claimbook.functions.dates import (
    iso_date,
    quarter_from_index,
    quarter_index,
    quarter_label,
)
from claimbook.functions.display import compact_currency, currency, masked_cnpj
from claimbook.functions.tax_ids import repaired_cnpj
from claimbook.functions.text import folded, trimmed, zero_pad
from claimbook.operators.columns import with_valid_cnpj
from tests import brute_force
from tests.odd_tables import CLAIMS_DESCRIPTION


def evaluate_column_function(
    spark, column_function, values, data_type: str = "string"
) -> dict:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_function("value")).collect())


def generate_random_strings(alphabet: str, max_length: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(alphabet, k=rng.randrange(max_length + 1)))
        for _ in range(5000)
    ]


def to_decimal_values(expected: dict) -> dict:
    return {text: value and Decimal(value) for text, value in expected.items()}


def test_parse_ptbr_amount(spark):
    valid = {
        "1.234,56": "1234.56",
        "100.50": "10050",
        "-1.234,565": "-1234.57",
        "\xa0+,5 ": "0.50",
    }
    invalid = dict.fromkeys(
        ["", "n/d", "R$ 5,00", "(5,00)", "1e3", "1,2,3", "1" * 17, "٣", None]
    )
    expected = to_decimal_values(valid | invalid)
    assert evaluate_column_function(spark, parse_ptbr_amount, expected) == expected


def test_parse_staged_amount_rejects_thousands_separators(spark):
    expected = to_decimal_values(
        {"1234,56": "1234.56", "100.50": "100.50", "0,005": "0.01", "1.000,50": None}
    )
    assert evaluate_column_function(spark, parse_staged_amount, expected) == expected


def test_statement_balance_matches_reference_on_random_strings(spark):
    texts = generate_random_strings(
        "0123456789" * 2 + "..,,-+ e\xa0", 8
    ) + generate_random_strings("0123456789" * 3 + ".,", 22)
    assert evaluate_column_function(spark, statement_balance, texts) == {
        text: brute_force.parse_balance(text) for text in texts
    }


def test_iso_date_parsing_is_strict(spark):
    expected = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    expected |= dict.fromkeys(
        [
            "2025-02-29",
            "0000-01-01",
            "2025-1-1",
            "01/01/2025",
            "2025-01-01 ",
            "2025",
            None,
        ]
    )
    assert evaluate_column_function(spark, iso_date, expected) == expected


def test_quarter_labels_and_index_arithmetic(spark):
    dates = [date(2024, 12, 31), date(2025, 7, 1)]
    assert evaluate_column_function(spark, quarter_label, dates, "date") == dict(
        zip(dates, ["2024Q4", "2025Q3"])
    )
    next_quarters = evaluate_column_function(
        spark,
        lambda date_col: quarter_from_index(quarter_index(date_col) + 1),
        dates,
        "date",
    )
    assert next_quarters == dict(zip(dates, [date(2025, 1, 1), date(2025, 10, 1)]))


def test_trimming_matches_str_strip_on_random_strings(spark):
    texts = generate_random_strings(
        "a~!é😀\x00\x7f \t\n\xa0\x85\N{EM SPACE}\N{ZERO WIDTH SPACE}", 5
    )
    assert evaluate_column_function(spark, trimmed, texts) == {
        text: text.strip() for text in texts
    }


def test_zero_pad_does_not_truncate(spark):
    expected = {"7": "007", "": "000", "12345": "12345", None: None}
    assert (
        evaluate_column_function(spark, lambda text: zero_pad(text, 3), expected)
        == expected
    )


def test_folding_normalizes_case_accents_and_unicode_composition(spark):
    assert set(
        evaluate_column_function(
            spark, folded, ["SAÚDE", "SAU\N{COMBINING ACUTE ACCENT}DE", "saude"]
        ).values()
    ) == {"saude"}


def test_claims_title_matches_literal_phrase_case_insensitively(spark):
    expected = {
        CLAIMS_DESCRIPTION: True,
        f"Total de {CLAIMS_DESCRIPTION.upper()}\n": True,
        CLAIMS_DESCRIPTION.replace(" / ", "/"): False,
        None: None,
    }
    assert evaluate_column_function(spark, is_claims_title, expected) == expected


def get_valid_tax_ids(spark, tax_ids) -> set:
    df = with_valid_cnpj(
        spark.createDataFrame([(cnpj,) for cnpj in tax_ids], "cnpj string"),
        number="cnpj",
    )
    return {row.cnpj for row in df.filter(isnotnull("number")).collect()}


def test_cnpj_validation(spark):
    valid = {
        "11222333000181",
        "11.222.333/0001-81",
        "00123456000149",
        "123456000149",
        "1234000153",
    }
    invalid = {
        "11.222.333/0001-82",
        "191",
        "0" * 14,
        "7" * 14,
        "011222333000181",
        "",
        None,
    }
    assert get_valid_tax_ids(spark, valid | invalid) == valid


def test_cnpj_has_exactly_one_valid_check_digit_pair(spark):
    def append_check_digit(digits: str) -> str:
        remainder = (
            sum(int(digit) * (2 + i % 8) for i, digit in enumerate(reversed(digits)))
            % 11
        )
        return digits + str(0 if remainder < 2 else 11 - remainder)

    prefixes = [
        f"{number:012d}" for number in random.Random(0).sample(range(10**12), 60)
    ]
    candidates = [
        f"{prefix}{check_digits:02d}"
        for prefix in prefixes
        for check_digits in range(100)
    ]
    assert get_valid_tax_ids(spark, candidates) == {
        append_check_digit(append_check_digit(prefix)) for prefix in prefixes
    }


def test_cnpj_repair_strips_only_trailing_float_suffix(spark):
    expected = {
        "123456000149.0": "00123456000149",
        "191": "00000000000191",
        "12.034.567/0001-00": "12.034.567/0001-00",
        ".0": None,
        None: None,
    }
    assert evaluate_column_function(spark, repaired_cnpj, expected) == expected


def test_masked_cnpj(spark):
    expected = {
        "11222333000181": "11.222.333/0001-81",
        "112223330001819": "11.222.333/0001-819",
        "12": "12",
        None: "",
    }
    assert evaluate_column_function(spark, masked_cnpj, expected) == expected


def test_currency_formats_amounts_up_to_eighteen_digits(spark):
    amounts = [
        Decimal("987654321098765432"[:digits]).scaleb(-2) for digits in range(1, 19)
    ]
    formatted = {
        amount: "R$\xa0" + f"{amount:,.2f}".translate(str.maketrans(",.", ".,"))
        for amount in amounts
    }
    expected = (
        formatted
        | {-amount: f"-{text}" for amount, text in formatted.items()}
        | {None: "R$\xa00,00"}
    )
    assert (
        evaluate_column_function(spark, currency, expected, "decimal(18,2)") == expected
    )


def test_compact_currency(spark):
    expected = {
        Decimal("7250000000"): "R$ 7,3 bi",
        Decimal("-950"): "-R$ 950,0",
        Decimal("999999.99"): "R$ 1000,0 mil",
        Decimal("1e16"): "R$ 10000,0 tri",
        None: "R$ 0",
    }
    assert (
        evaluate_column_function(spark, compact_currency, expected, "decimal(38,2)")
        == expected
    )


def test_mean_is_rounded_once_half_away_from_zero(spark):
    expected = {
        Decimal("5000"): Decimal("0.01"),
        Decimal("-5000"): Decimal("-0.01"),
        Decimal("4999.99"): 0,
    }
    assert (
        evaluate_column_function(
            spark,
            lambda amount: rounded_mean(amount, lit(10**6)),
            expected,
            "decimal(38,2)",
        )
        == expected
    )

"""Test that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import pytest

from claimbook.operators import estimates
from claimbook.plans import checks, statements
from claimbook.sources.inputs import read_input
from tests.support import assert_same_rows, create_dataframe, read_table


@pytest.fixture(params=["large", "odd", "empty"])
def data_dir(request):
    """Use the large dataset instead of the default one, on which the sketches would still be exact."""
    return request.getfixturevalue(f"{request.param}_dir")


def test_distinct_counts(spark, data_dir):
    keys_by_quarter = defaultdict(list)
    for fact in read_table(data_dir, "fact_expenses"):
        keys_by_quarter[fact["data_trimestre"]].append(
            (fact["reg_ans"], fact["conta_contabil"])
        )
    result = sorted(checks.approx_distinct_by_quarter(spark, data_dir).collect())
    assert [row.data_trimestre for row in result] == sorted(keys_by_quarter)
    cumulative_keys = set()
    for quarter, row_count, *estimated in result:
        cumulative_keys.update(keys_by_quarter[quarter])
        exact = [
            len({operator for operator, _ in keys_by_quarter[quarter]}),
            len(set(keys_by_quarter[quarter])),
            len(cumulative_keys),
        ]
        assert row_count == len(keys_by_quarter[quarter])
        assert estimated == pytest.approx(exact, rel=0.03)


def test_distinct_counts_ignore_row_order_and_duplicates(spark):
    facts_df = spark.range(200_000).selectExpr(
        "date'2025-01-01' + int(id % 2) AS data_trimestre",
        "string(id div 3) AS reg_ans",
        "'41' AS conta_contabil",
    )
    duplicated_df = facts_df.union(facts_df.sample(0.3, seed=1)).repartition(5)
    assert_same_rows(
        *(
            estimates.estimate_distinct_counts(df).drop("row_count")
            for df in (facts_df.coalesce(1), duplicated_df)
        )
    )


def test_quantiles(spark, data_dir):
    modalities = {
        row["reg_ans"]: row["modalidade"]
        for row in read_table(data_dir, "dim_operators")
    }
    groups = defaultdict(list)
    for fact in read_table(data_dir, "fact_expenses"):
        modality = modalities.get(fact["reg_ans"])
        if len(fact["conta_contabil"]) == 9:
            key = fact["data_trimestre"], (
                "DESCONHECIDO" if modality is None else modality
            )
            groups[key].append(fact["vl_saldo_final"])
    result = checks.approx_balance_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == sorted(groups)
    for quarter, modality, row_count, min_value, max_value, *quantiles in result:
        values = sorted(groups[quarter, modality])
        assert (row_count, min_value, max_value) == (len(values), values[0], values[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = row_count / 200 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * row_count
                <= max_rank + tolerance
            )


def test_quantiles_preserve_eighteen_digit_precision(spark, empty_dir):
    value = Decimal("9999999999999999.97")
    facts_df = create_dataframe(
        spark, "fact_expenses", [(1, date(2025, 1, 1), "1", "411111011", value)]
    )
    assert (
        estimates.estimate_balance_quantiles(
            facts_df, read_input(spark, empty_dir, "dim_operators")
        )
        .first()
        .p50
        == value
    )


def test_heavy_hitter_operators(spark, data_dir):
    operator_ids = [line["reg_ans"] for line in read_table(data_dir, "statement_lines")]
    counts = Counter(reg_ans.strip() for reg_ans in operator_ids if reg_ans is not None)
    result = statements.approx_heavy_operators(spark, data_dir).collect()
    assert {key for key, count in counts.items() if count >= counts.total() / 100} <= {
        row.reg_ans for row in result
    }
    for reg_ans, estimate, total_lines in result:
        assert total_lines == counts.total()
        assert counts[reg_ans] >= total_lines / 200 >= abs(estimate - counts[reg_ans])

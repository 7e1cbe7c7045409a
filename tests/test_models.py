"""Tests for model accuracy on held-out data and handling of edge-case and empty tables."""

import logging
import math
import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from claimbook.models import anomalies, forecast, modality, peers
from claimbook.plans import models
from claimbook.sources.inputs import read_warehouse
from tests.support import assert_same_rows, create_dataframe, read_table


def read_leaf_facts(data_dir: str) -> list[dict]:
    return [
        fact
        for fact in read_table(data_dir, "fact_expenses")
        if len(fact["conta_contabil"]) == 9
    ]


def test_forecast_covers_operators_with_previous_quarter_spend(spark, data_dir):
    ytd = defaultdict(Decimal)
    for fact in read_leaf_facts(data_dir):
        quarter_date = fact["data_trimestre"]
        ytd[
            fact["reg_ans"], quarter_date.year * 4 + (quarter_date.month - 1) // 3
        ] += fact["vl_saldo_final"]
    quarterly_spend = {
        (operator, quarter_idx): value
        - (ytd[operator, quarter_idx - 1] if quarter_idx % 4 else 0)
        for (operator, quarter_idx), value in ytd.items()
        if quarter_idx % 4 == 0 or (operator, quarter_idx - 1) in ytd
    }
    latest_idx = max((quarter_idx for _, quarter_idx in ytd), default=0)
    expected = [
        (
            operator,
            date(latest_idx // 4, latest_idx % 4 * 3 + 1, 1),
            spend,
            quarterly_spend.get((operator, latest_idx)),
        )
        for (operator, quarter_idx), spend in quarterly_spend.items()
        if quarter_idx == latest_idx - 1
    ]
    result = models.expense_forecast(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in result], expected)
    assert all(math.isfinite(row.predicted_spend) for row in result)


@pytest.mark.parametrize(
    "last_day", ["2024-10-01", "2025-01-01", "2025-04-01", "2025-07-01"]
)
def test_forecast_outperforms_previous_quarter_baseline(spark, sample_dir, last_day):
    facts_df, _ = read_warehouse(spark, sample_dir)
    forecast_df = forecast.forecast_latest(
        facts_df.filter(col("data_trimestre") <= last_day)
    ).filter("actual_spend > 0")
    errors_df = forecast_df.selectExpr(
        "abs(predicted_spend / actual_spend - 1)",
        "abs(baseline_spend / actual_spend - 1)",
    )
    model_error, baseline_error = map(median, zip(*errors_df.collect()))
    assert model_error <= 0.8 * float(baseline_error)


def test_forecast_has_no_leakage_from_latest_quarter(spark, sample_dir):
    facts_df, _ = read_warehouse(spark, sample_dir)
    modified_df = facts_df.withColumn(
        "vl_saldo_final", expr("if(data_trimestre < '2025-07-01', vl_saldo_final, -1)")
    )
    original_result, modified_result = (
        forecast.forecast_latest(df).drop("actual_spend").collect()
        for df in (facts_df, modified_df)
    )
    assert sorted(original_result) == sorted(modified_result)


def test_classifier_predicts_for_every_filing_operator(spark, data_dir):
    labels = {
        row["reg_ans"]: row["modalidade"]
        for row in read_table(data_dir, "dim_operators")
    }
    expected = [
        (
            key,
            labels.get(key),
            (
                "unknown"
                if labels.get(key) is None
                else "test" if key[-1:] in ("0", "5") else "train"
            ),
        )
        for key in {fact["reg_ans"] for fact in read_leaf_facts(data_dir)}
    ]
    result = models.modality_classifier(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in result], expected)
    train_labels = {row.modalidade for row in result if row.data_split == "train"}
    assert all(
        row.predicted in train_labels and 0 <= row.confidence <= 1 for row in result
    )


@pytest.mark.parametrize(
    ("tables", "least_gain"), [("sample_dir", 0.1), ("large_dir", 0.25)]
)
def test_classifier_outperforms_majority_class_baseline(
    spark, request, tables, least_gain
):
    result = models.modality_classifier(
        spark, request.getfixturevalue(tables)
    ).collect()
    ((majority_class, _),) = Counter(
        row.modalidade for row in result if row.data_split == "train"
    ).most_common(1)
    held_out = [row for row in result if row.data_split == "test"]
    gain = sum(
        (row.predicted == row.modalidade) - (majority_class == row.modalidade)
        for row in held_out
    )
    assert gain / len(held_out) >= least_gain


def test_classifier_has_no_leakage_from_held_out_labels(spark, sample_dir):
    facts_df, operators_df = read_warehouse(spark, sample_dir)
    modified_df = operators_df.withColumn(
        "modalidade", expr("if(reg_ans RLIKE '[05]$', 'other', modalidade)")
    )
    assert_same_rows(
        *(
            modality.predict_modality(facts_df, df).select("reg_ans", "predicted")
            for df in (operators_df, modified_df)
        )
    )


@pytest.mark.parametrize(
    ("labelled", "answer"), [("10", (None, None)), ("11", ("Dental", 1.0))]
)
def test_classifier_handles_fewer_than_two_training_classes(spark, labelled, answer):
    facts_df = create_dataframe(
        spark,
        "fact_expenses",
        [(n, date(2025, 1, 1), str(n), "411111011", Decimal(-1)) for n in (10, 11)],
    )
    operators_df = create_dataframe(
        spark, "dim_operators", [{"reg_ans": labelled, "modalidade": "Dental"}]
    )
    assert_same_rows(
        modality.predict_modality(facts_df, operators_df).select(
            "predicted", "confidence"
        ),
        [answer] * 2,
    )


def test_classifier_predicts_majority_class_without_positive_balances(spark):
    labels = {"1": "Dental", "2": "Seguro", "3": "Seguro"}
    facts_df = create_dataframe(
        spark,
        "fact_expenses",
        [(int(n), date(2025, 1, 1), n, "411111011", Decimal(0)) for n in labels],
    )
    operators_df = create_dataframe(
        spark,
        "dim_operators",
        [{"reg_ans": n, "modalidade": label} for n, label in labels.items()],
    )
    assert_same_rows(
        modality.predict_modality(facts_df, operators_df).select("predicted"),
        [("Seguro",)] * 3,
    )


def test_peer_clusters(spark, data_dir):
    totals_by_operator = defaultdict(Counter)
    for fact in read_leaf_facts(data_dir):
        if fact["vl_saldo_final"] > 0:
            totals_by_operator[fact["reg_ans"]][fact["conta_contabil"][:4]] += fact[
                "vl_saldo_final"
            ]
    result = models.operator_peer_clusters(spark, data_dir).collect()
    assert sorted(row.reg_ans for row in result) == sorted(totals_by_operator)
    if not result:
        return

    groups = sorted(
        {
            group
            for group_totals in totals_by_operator.values()
            for group in group_totals
        }
    )
    assert all(
        row.main_group == max(groups, key=totals_by_operator[row.reg_ans].__getitem__)
        for row in result
    )
    profiles = np.array(
        [
            [float(totals_by_operator[row.reg_ans][group]) for group in groups]
            for row in result
        ]
    )
    profiles /= profiles.sum(axis=1, keepdims=True)
    clusters = np.array([row.peer_cluster for row in result])
    assert set(clusters) <= set(range(6))
    assert [row.cluster_size for row in result] == [
        (clusters == cluster).sum() for cluster in clusters
    ]

    centroid_distances = {
        k: np.linalg.norm(profiles - profiles[clusters == k].mean(axis=0), axis=1)
        for k in set(clusters)
    }
    assigned_distances = np.array(
        [centroid_distances[cluster][i] for i, cluster in enumerate(clusters)]
    )
    assert [row.distance for row in result] == pytest.approx(
        assigned_distances, abs=1e-12
    )
    assert (
        assigned_distances <= np.min(list(centroid_distances.values()), axis=0)
    ).mean() >= 0.95
    if len(result) >= 100:
        assert (assigned_distances**2).sum() <= (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum() / 2


@pytest.mark.parametrize(("accounts", "sizes"), [("44", [2, 2]), ("445", [2, 2, 1])])
def test_clustering_handles_fewer_distinct_profiles_than_clusters(
    spark, accounts, sizes
):
    rows = [
        (i, date(2025, 1, 1), str(i), digit * 9, Decimal(i + 1))
        for i, digit in enumerate(accounts)
    ]
    result = peers.cluster_operators(
        create_dataframe(spark, "fact_expenses", rows)
    ).select("cluster_size", "distance")
    assert_same_rows(result, [(size, 0.0) for size in sizes])


def create_warehouse_dfs(spark, spending: dict[str, dict[int, int]], get_modality):
    """Build a fact DataFrame of amounts by operator and account group, and a dimension with each operator's modality."""
    rows = [
        (key, f"{group:04d}11011", Decimal(value))
        for key, group_totals in spending.items()
        for group, value in group_totals.items()
    ]
    return (
        create_dataframe(
            spark,
            "fact_expenses",
            [(i, date(2025, 1, 1), *row) for i, row in enumerate(rows)],
        ),
        create_dataframe(
            spark,
            "dim_operators",
            [
                {"reg_ans": key, "modalidade": get_modality(int(key))}
                for key in spending
            ],
        ),
    )


def test_rare_account_groups_distinguish_operators_among_hundreds_of_features(spark):
    spending = {
        str(key): dict.fromkeys(range(300), 1) | {900 + key % 6: 1000}
        for key in range(120)
    }
    facts_df, operators_df = create_warehouse_dfs(
        spark, spending, lambda key: f"kind {key % 6}"
    )
    assert (
        modality.compute_test_accuracy(
            modality.predict_modality(facts_df, operators_df)
        )
        .first()
        .accuracy
        == 1
    )
    assert_same_rows(
        peers.cluster_operators(facts_df).select("cluster_size", "distance"),
        [(20, 0.0)] * 120,
    )


def test_classifier_supports_over_1000_classes(spark):
    facts_df, operators_df = create_warehouse_dfs(
        spark, {f"{key}1": {key % 3: 1} for key in range(1100)}, str
    )
    result = modality.predict_modality(facts_df, operators_df).collect()
    assert len(result) == 1100 and all(
        int(row.predicted) % 3 == int(row.reg_ans) % 3 for row in result
    )


def test_anomaly_score_is_stable_when_peer_group_grows_by_one(spark):
    group_sizes = {"market": 100, "nineteen": 19, "twenty": 20}
    rows = []
    for peer_group, size in group_sizes.items():
        for i in range(size):
            for year, value in (
                (2024, 100),
                (2025, 100 if peer_group == "market" else 300),
            ):
                rows.append(
                    (
                        len(rows),
                        date(year, 1, 1),
                        f"{peer_group} {i}",
                        "411111011",
                        Decimal(value),
                    )
                )
    operators = [
        {"reg_ans": key, "modalidade": key.split()[0]}
        for key in {row[2] for row in rows}
    ]
    scored_df = anomalies.score_filings(
        create_dataframe(spark, "fact_expenses", rows),
        create_dataframe(spark, "dim_operators", operators),
    )
    scores = dict(scored_df.groupBy("modalidade").agg(F.max("score")).collect())
    assert 0.9 * scores["nineteen"] < scores["twenty"] < scores["nineteen"]


def test_every_filing_has_finite_anomaly_score(spark, data_dir):
    filing_keys = [
        (fact["reg_ans"], fact["data_trimestre"]) for fact in read_leaf_facts(data_dir)
    ]
    expected = {
        (
            operator,
            date(
                quarter_date.year, quarter_date.month - (quarter_date.month - 1) % 3, 1
            ),
        )
        for operator, quarter_date in filing_keys
    }
    result = models.filing_anomaly_model(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in result], expected)
    assert all(0 <= row.score < math.inf for row in result)


def test_only_injected_anomalies_are_flagged_for_review(spark):
    rng, rows, anomaly_date = random.Random(0), [], date(2024, 10, 1)
    injected_anomalies = {
        "1": (
            "spend",
            lambda lines: [(account, value * 100) for account, value in lines],
        ),
        "2": (
            "account_mix",
            lambda lines: [("499" + account[3:], value) for account, value in lines],
        ),
        "3": ("parent_gap", lambda lines: [*lines[:-1], ("4111", lines[-1][1] * 3)]),
        "4": (
            "line_count",
            lambda lines: [(account, value / 8) for account, value in lines * 8],
        ),
    }
    for operator in map(str, range(40)):
        base_spend = 10 ** rng.uniform(3, 7)
        for quarter_date in (
            date(year, month, 1) for year in (2023, 2024) for month in (1, 4, 7, 10)
        ):
            ytd = [
                base_spend * share * (quarter_date.month // 3 + rng.gauss(1, 0.03))
                for share in (0.6, 0.4)
            ]
            lines = [("411111011", ytd[0]), ("412111011", ytd[1]), ("4111", ytd[0])]
            if quarter_date == anomaly_date and operator in injected_anomalies:
                lines = injected_anomalies[operator][1](lines)
            rows += [
                (quarter_date, operator, account, round(Decimal(value), 2))
                for account, value in lines
            ]
    facts_df = create_dataframe(
        spark, "fact_expenses", [(i, *row) for i, row in enumerate(rows)]
    )
    flagged_df = anomalies.score_filings(
        facts_df, create_dataframe(spark, "dim_operators", [])
    ).filter("needs_review")
    expected = [
        (operator, anomaly_date, signal)
        for operator, (signal, _) in injected_anomalies.items()
    ]
    assert_same_rows(
        flagged_df.select("reg_ans", "quarter_start", "main_signal"), expected
    )


def test_models_log_evaluation_metrics(spark, tiny_dir, caplog):
    with caplog.at_level(logging.INFO, "claimbook"):
        models.expense_forecast(spark, tiny_dir)
        models.modality_classifier(spark, tiny_dir)
    assert (
        "Median relative error: predicted=0." in caplog.text
        and "Held-out accuracy: operators=" in caplog.text
    )

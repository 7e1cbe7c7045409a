"""Tests for document quality statistics and quality rule learning."""

import numpy as np
import pandas as pd
from pyspark.sql.functions import col, lit

from claimbook.llm import queries, queries_sql
from claimbook.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from claimbook.llm.quality import drop_low_quality, learn_quality_rules, with_quality
from tests.llm.support import (
    assert_clashing_columns_preserved,
    assert_matches_corpus_sql,
    make_documents,
    random_text,
    table,
    with_clashing_columns,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_base_checks_match_sql(spark, sample_dir):
    assert_matches_corpus_sql(
        queries.quality_rules(spark, sample_dir),
        queries_sql.QUALITY_BASE_CHECKS,
        sample_dir,
    )


def test_base_statistics_match_expected_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0, True),
        " \t\n\n \t\n": (0, 0, 0, 0, 0, True),
        "é😀\xa0x <b>\x0bend\x1c": (3, 11, 2, 0, 0, True),
        "a\nb\na\na\na\r\n": (5, 5, 0, 2, 0, True),
        "x x x x x x 1 2 3 4": (10, 10, 0, 0, 6, True),
        "a b c d e 1 a b c d e "
        + " ".join(f"w{i}" for i in range(10, 49)): (50, 128, 0, 0, 10, False),
        "y " * 300_000: (300_000, 300_000, 0, 0, 300_000, True),
    }
    rows = with_quality(make_documents(spark, expected), []).collect()
    assert {
        row.text: tuple(row[name] for name in BASE_COLUMNS) for row in rows
    } == expected
    assert all(row.kept != row.base_failed for row in rows)


def test_learns_conjunction_and_second_rule_from_noisy_labels():
    rng = np.random.default_rng(1)
    examples = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = ((examples.a > 0.6) & (examples.b <= 0.5)) | (examples.c > 0.9)
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.03)
    rules = learn_rules(
        examples[:4000], noisy_labels[:4000], min_precision=0.7, min_support=20
    )
    rule_features = [
        sorted({condition.statistic for condition in rule.conditions}) for rule in rules
    ]
    assert sorted(rule_features) == [["a", "b"], ["c"]]
    predicted = np.logical_or.reduce([rule.holds(examples[4000:]) for rule in rules])
    assert (predicted == true_labels[4000:]).mean() > 0.98


def test_learns_no_rules_from_sparse_label_noise():
    examples = pd.DataFrame(np.random.default_rng(2).random((5000, 8)))
    for num_mislabeled in range(1, 9):
        assert (
            learn_rules(examples, pd.Series(np.arange(5000) < num_mislabeled), 0.7, 2)
            == []
        )


def test_learns_no_rules_from_constant_feature_or_single_class():
    constant_features = pd.DataFrame({"a": [1.0] * 6})
    assert learn_rules(constant_features, pd.Series([True, False] * 3), 0.7, 1) == []
    for label in (True, False):
        assert (
            learn_rules(pd.DataFrame({"a": range(6)}), pd.Series([label] * 6), 0.7, 1)
            == []
        )


def test_returns_name_of_first_matching_rule(spark):
    rules = [
        Rule((Condition("id", True, 1.5), Condition("id", False, 2.5))),
        Rule((Condition("id", True, 0.5),)),
    ]
    names = (
        spark.range(4).select(first_matching_rule(rules, {"id": col("id")})).collect()
    )
    assert [name for (name,) in names] == [
        None,
        "id > 0.5",
        "id > 1.5 AND id <= 2.5",
        "id > 0.5",
    ]


def test_learned_rules_outperform_base_checks_on_holdout_set(spark, large_dir):
    docs_df, labels_df = (
        queries.read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(
        docs_df, labels_df.where("doc_id % 2 = 0"), max_examples=1000
    )
    holdout_df = with_quality(
        docs_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id"), rules
    )
    accuracy_exprs = (
        f"avg(int(int({prediction}) = quality))"
        for prediction in ("kept", "NOT base_failed")
    )
    learned_accuracy, base_accuracy = holdout_df.selectExpr(*accuracy_exprs).first()
    assert learned_accuracy > 0.95 and learned_accuracy > base_accuracy + 0.03


def test_handles_edge_case_documents_and_labels(spark):
    spam_rows = [
        (doc_id, random_text(doc_id, 30).replace(" ", "$$ "))
        for doc_id in range(10, 20)
    ]
    clean_rows = [(doc_id, random_text(doc_id, 30)) for doc_id in range(10)]
    docs_df = with_clashing_columns(
        make_documents(
            spark,
            [
                *clean_rows,
                *spam_rows,
                clean_rows[0],
                (None, random_text(99, 30)),
                (30, None),
            ],
        )
    )
    label_rows = [(doc_id, int(doc_id < 10)) for doc_id in range(20)] + [
        (1, 0),
        (2, None),
        (None, 0),
        (77, 0),
    ]
    labels_df = table(spark, label_rows, "doc_id long, quality int")
    rules = learn_quality_rules(docs_df, labels_df)
    filtered_df = drop_low_quality(docs_df, rules)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.orderBy("doc_id").collect()] == [
        None,
        0,
        *range(10),
    ]
    assert_clashing_columns_preserved(
        with_quality(docs_df.withColumn("kept", lit("old")), rules)
        .where("kept")
        .collect()
    )
    assert (
        learn_quality_rules(docs_df, labels_df.limit(0))
        == learn_quality_rules(docs_df.limit(0), labels_df)
        == []
    )
    assert with_quality(docs_df.limit(0), rules).isEmpty()

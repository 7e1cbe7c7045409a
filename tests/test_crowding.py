"""Tests for separating skewed keys from non-skewed keys."""

import pytest
from pyspark.sql.functions import col, when

from claimbook.operators import crowding
from claimbook.operators.crowding import split_skewed_keys


@pytest.mark.parametrize("frequent", [7, None])
def test_isolates_all_hot_key_rows_without_data_loss(spark, frequent):
    df = spark.range(20_000).withColumn(
        "key", when(col("id") % 5 == 0, frequent).otherwise(-col("id"))
    )
    non_skewed_df, skewed_df, num_tasks = split_skewed_keys(
        df, ["key"], rows_per_task=1000
    )
    skewed_rows = skewed_df.collect()
    assert sorted(row.id for row in non_skewed_df.collect() + skewed_rows) == [
        *range(20_000)
    ]
    assert (
        sum(row.key == frequent for row in skewed_rows) == 4000
        and len(skewed_rows) < 4050
    )
    assert num_tasks > 20


def test_uniform_keys_are_not_skewed_when_bucket_exceeds_task_size(spark, monkeypatch):
    monkeypatch.setattr(crowding, "SLOTS", 4)
    _, skewed_df, _ = split_skewed_keys(
        spark.range(1_000_000), ["id"], rows_per_task=50_000
    )
    assert skewed_df.isEmpty()


def test_empty_input_uses_at_least_one_task(spark):
    non_skewed_df, skewed_df, num_tasks = split_skewed_keys(
        spark.range(0), ["id"], rows_per_task=10
    )
    assert non_skewed_df.isEmpty() and skewed_df.isEmpty() and num_tasks >= 1

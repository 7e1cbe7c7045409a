"""Skew detection: separates keys that fit in one task from those that must be spread across many."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

SLOTS = 4096
CROWDED_SHARE = 0.5


def split_skewed_keys(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int, min_tasks: int = 1
) -> tuple[DataFrame, DataFrame, int]:
    """Return the rows with non-skewed ``keys``, the rows with skewed keys, and the task count needed for all rows.

    A key is skewed if it alone would fill ``CROWDED_SHARE`` of a task. The other keys can be
    shuffled once and processed within their partition.

    Rows are counted in ``SLOTS`` hash buckets, which bounds the data collected to the driver at any key cardinality.
    Keys that share a bucket with a skewed key are also treated as skewed. The input should be cheap to rescan.
    """
    bucket = pmod(xxhash64(*keys), SLOTS)
    bucket_counts = dict(rows.groupBy(bucket).count().collect())
    row_count = sum(bucket_counts.values())
    num_tasks = max(
        row_count // rows_per_task + 1,
        min_tasks,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    skew_threshold = row_count / SLOTS + row_count / num_tasks * CROWDED_SHARE
    is_skewed = bucket.isin(
        [
            bucket_id
            for bucket_id, count in bucket_counts.items()
            if count > skew_threshold
        ]
    )
    return rows.filter(~is_skewed), rows.filter(is_skewed), num_tasks

"""Deduplication, top-N and ranking helpers that avoid processing a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from claimbook.operators.columns import alias_columns
from claimbook.operators.joins import lookup_join
from claimbook.workspace import materialize


def first_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], last: bool = False
) -> DataFrame:
    """Return the first (or last) row per non-null key in ascending order, using map-side aggregation."""
    agg_func = max_by if last else min_by
    payload = struct(*(name for name in df.columns if name != key))
    deduplicated = (
        df.filter(isnotnull(key))
        .groupBy(key)
        .agg(agg_func(payload, struct(*order_by)).alias("row"))
    )
    return deduplicated.select(key, "row.*")


def with_position(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a global row number as ``place``. Intended for small results, such as one row per state."""
    return df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def top_n(df: DataFrame, count: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``count`` rows in the given order, numbered in a leading ``place`` column."""
    return with_position(df.orderBy(*order_by).limit(count), *order_by).select(
        "place", *df.columns
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], count: int, *order_by: Column | str
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered in the ``place`` column.

    Spark applies the window group limit in each task before the shuffle, so large groups are cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def with_row_number(
    df: DataFrame, output_col: str, group_by: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Add a 1-based row number per group and ``group_size``. The ordering must have no ties.

    A window would sort a whole group in one task. Instead, rows are evenly range-partitioned,
    numbered within each partition, and offset by their group's row count in earlier partitions.
    The partitions are materialized because their boundaries come from a random sample.
    """
    sort_keys = [*group_by, *order_by]
    partitioned = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_slice": spark_partition_id(), "_seq": monotonically_increasing_id()}
        )
    )
    partition_keys = [*group_by, "_slice"]
    partition_stats = partitioned.groupBy(*partition_keys).agg(
        *alias_columns(size=F.count("*"), end=F.max("_seq"))
    )
    group_window = Window.partitionBy(*group_by)
    offsets = partition_stats.select(
        *partition_keys,
        (F.sum("size").over(group_window.orderBy("_slice")) - col("end")).alias(
            "_shift"
        ),
        F.sum("size").over(group_window).alias("group_size"),
    )
    numbered = lookup_join(partitioned, offsets, partition_keys, "inner")
    return numbered.select(
        *df.columns, (col("_seq") + col("_shift")).alias(output_col), "group_size"
    )


def with_rank(
    df: DataFrame, output_col: str, group_by: Sequence[str], value_col: str, id_col: str
) -> DataFrame:
    """Rank each group's rows by ``value_col`` descending; ties share the minimum rank."""
    numbered = with_row_number(df, "_position", group_by, desc(value_col), id_col)
    value_stats = numbered.groupBy(*group_by, value_col).agg(
        *alias_columns(_best=F.min("_position"), _rows=F.count("*"))
    )
    ranked = lookup_join(
        numbered, value_stats.filter(col("_rows") > 1), [*group_by, value_col]
    )
    return ranked.select(*df.columns, coalesce("_best", "_position").alias(output_col))

"""Join helpers for large, potentially skewed tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

ROWS_PER_TILE = 200
# 16 MB, which keeps ``apply_bloom_filter`` selective up to about ten million keys.
MAX_BLOOM_FILTER_WORDS = 1 << 21


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup`` on the shared columns ``keys``, which may be heavily skewed.

    Spark broadcasts ``lookup`` if its runtime size allows. Otherwise adaptive query execution (AQE)
    splits a hot key across tasks, but only if both sides come directly from a shuffle and the next
    step does not depend on the join's partitioning. An aggregation on the same key before or after
    a plain join silently disables this. A null-safe condition is partitioned on its own
    expressions, so the skew join optimization always applies.

    As a result, null keys match each other; filter them out of ``lookup`` if they must not.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def with_membership_flag(
    df: DataFrame, lookup: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key exists in ``lookup``. Lookup keys must be unique."""
    members = lookup.select(key, lit(True).alias(flag_col))
    return lookup_join(df, members, key).withColumn(flag_col, isnotnull(flag_col))


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str, expected_keys: int
) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``keys``, without shuffling ``df`` or dropping any matching row.

    Use before a join to avoid shuffling wide rows that cannot match. The bitmap sent to tasks is
    sized for about ``expected_keys`` keys, up to a fixed limit.
    """
    num_words = min(expected_keys // 2 + 1, MAX_BLOOM_FILTER_WORDS)
    word_index = pmod(xxhash64(key), num_words)
    bit_index = pmod(F.hash(key), 64)
    key_masks = keys.select(
        word_index.alias("id"),
        call_function("shiftleft", lit(1).cast("long"), bit_index).alias("bits"),
    )
    zero_words = df.sparkSession.range(num_words).withColumn("bits", lit(0))
    bitmap_words = (
        key_masks.union(zero_words).groupBy("id").agg(bit_or("bits").alias("bits"))
    )
    bitmap = bitmap_words.agg(
        sort_array(collect_list(struct("id", "bits")))["bits"]
    ).scalar()
    return df.filter(bit_get(get(bitmap, word_index.cast("int")), bit_index) == 1)


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, row_id_col: str, match_count_col: str
) -> DataFrame:
    """Join each ``left`` row to all ``right`` rows with its key, where the output may be far larger than the inputs.

    AQE detects skew from input sizes and would miss this, so each key is salted. The number of salt
    buckets scales with ``match_count_col``, which must exist on both sides.
    """
    num_buckets = ceil(col(match_count_col) / ROWS_PER_TILE)
    salted = left.withColumn("_tile", pmod(xxhash64(row_id_col), num_buckets)).drop(
        match_count_col
    )
    replicated = right.withColumn(
        "_tile", explode(sequence(lit(0), num_buckets - 1))
    ).drop(match_count_col)
    # An explicit partition count prevents AQE from coalescing the salted partitions.
    repartitioned = salted.repartition(
        int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")), key, "_tile"
    )
    return repartitioned.join(replicated, [key, "_tile"]).drop("_tile")

"""Find operators with near-duplicate legal names using trigram Jaccard similarity.

Names are deduplicated before comparison. MinHash LSH assigns likely pairs to a common bucket,
oversized buckets are split without losing matches, and each candidate pair is then scored exactly.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    arrow_udf,
    bit_count,
    call_function,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    row_number,
    size,
    struct,
    transform,
    xxhash64,
)

from claimbook.functions.text import name_match_key, char_ngrams
from claimbook.operators.columns import alias_columns, with_columns_evaluated_once
from claimbook.operators.joins import fan_out_join, lookup_join
from claimbook.workspace import materialize, materialize_with_metrics

NGRAM_LENGTH = 3
LSH_BANDS = 48
# Probability that a pair exactly at the threshold shares no bucket. It drops quickly above the threshold.
MAX_FALSE_NEGATIVE_RATE = 0.005
# Buckets with more names than this are split.
MAX_BUCKET_NAMES = 32


def find_similar_operators(
    dimension: DataFrame,
    threshold: float = 0.8,
    max_bucket_names: int = MAX_BUCKET_NAMES,
) -> DataFrame:
    """Find operator pairs with name similarity of at least ``threshold``. Exact matches are never missed."""
    operators = with_columns_evaluated_once(
        dimension, name=name_match_key("razao_social")
    ).select("reg_ans", "name")
    operators = materialize(operators.filter(length("name") >= NGRAM_LENGTH))
    names = materialize(
        _with_sketches(
            operators.groupBy("name").agg(count("*").alias("holders")), threshold
        )
    )

    duplicate_names = names.filter(col("holders") > 1).select(
        col("name").alias("name_b"), "holders"
    )
    exact_pairs = duplicate_names.select(
        *alias_columns(name_a="name_b", name_b="name_b", similarity=lit(1.0))
    )
    pairs = _find_similar_name_pairs(
        _assign_candidate_buckets(names, threshold, max_bucket_names), threshold
    ).union(exact_pairs)

    def with_operator_count(df: DataFrame) -> DataFrame:
        return lookup_join(df, duplicate_names, "name_b").fillna({"holders": 1})

    left_operators = with_operator_count(
        lookup_join(operators.toDF("a", "name_a"), pairs, "name_a", "inner")
    )
    matched = fan_out_join(
        left_operators,
        with_operator_count(operators.toDF("b", "name_b")),
        "name_b",
        "a",
        "holders",
    )
    return matched.filter(
        (col("name_a") != col("name_b")) | (col("a") < col("b"))
    ).select(
        *alias_columns(reg_ans_a=least("a", "b"), reg_ans_b=greatest("a", "b")),
        "similarity",
    )


def _trigrams(name_col: str) -> Column:
    return array_distinct(char_ngrams(name_col, NGRAM_LENGTH))


def _with_sketches(names: DataFrame, threshold: float) -> DataFrame:
    """Add each name's trigram count (``size``), LSH ``buckets`` and 64-bit fingerprint (``bits``).

    Each trigram flips one bit, so Hamming distance is a lower bound on the number of differing trigrams.
    """

    def flip_bit(bits: Column, trigram_hash: Column) -> Column:
        return bits.bitwiseXOR(
            call_function(
                "shiftleft", lit(1).cast("long"), pmod(trigram_hash, 64).cast("int")
            )
        )

    hashed = names.withColumn(
        "hashes", transform(_trigrams("name"), lambda trigram: xxhash64(trigram))
    )
    fingerprint = aggregate("hashes", lit(0).cast("long"), flip_bit)
    return hashed.withColumns(
        {"size": size("hashes"), "bits": fingerprint, "buckets": _buckets(threshold)}
    ).drop("hashes")


def _buckets(threshold: float) -> Column:
    """Map ``hashes`` to one LSH bucket per band. Bands are as selective as ``MAX_FALSE_NEGATIVE_RATE`` allows."""
    hashes_per_band = max(
        1,
        int(
            math.log(
                1 - MAX_FALSE_NEGATIVE_RATE ** (1 / LSH_BANDS), min(threshold, 0.95)
            )
        ),
    )
    multipliers = (
        np.random.default_rng(0).integers(-(2**63), 2**63, (LSH_BANDS, hashes_per_band))
        | 1
    )

    def compute_band_hashes(batch: pa.Array) -> pa.Array:
        signatures = (
            np.multiply.outer(hashes.values.to_numpy(), multipliers).min(axis=0)
            for hashes in batch
        )
        return pa.array(
            [signature.sum(axis=1) for signature in signatures], pa.list_(pa.int64())
        )

    return arrow_udf(compute_band_hashes, "array<long>")("hashes")


def _meets_min_overlap(overlap: Column, min_overlap: Column) -> Column:
    """Check whether a trigram count is at least ``min_overlap``, within floating-point tolerance."""
    return overlap >= min_overlap - 1e-9


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries from buckets with at least two members, adding the bucket size as ``names``."""
    bucket_sizes = entries.groupBy("bucket").agg(count("*").alias("names"))
    return lookup_join(
        entries, bucket_sizes.filter(col("names") > 1), "bucket", "inner"
    )


def _assign_candidate_buckets(
    names: DataFrame, threshold: float, max_bucket_names: int
) -> DataFrame:
    """Assign names to candidate buckets, splitting oversized buckets.

    ``reach`` is an upper bound on a name's trigram overlap with any name it first collides with in this bucket.
    """
    entries = names.select(
        explode("buckets").alias("bucket"),
        "name",
        "size",
        "bits",
        col("size").alias("reach"),
    )
    is_oversized = col("names") > max_bucket_names
    members, metrics = materialize_with_metrics(
        _drop_singleton_buckets(entries), crowded=count_if(is_oversized)
    )
    if not metrics["crowded"]:
        return members
    oversized = members.filter(is_oversized).drop("reach", "names")
    prefix_trigrams = materialize(
        _select_prefix_trigrams(oversized.select("name", "size").distinct(), threshold)
    )
    rebucketed = (
        oversized.join(prefix_trigrams, "name")
        .withColumn("bucket", xxhash64("bucket", "gram"))
        .drop("gram")
    )
    return members.filter(~is_oversized).unionByName(
        materialize(_drop_singleton_buckets(rebucketed))
    )


def _select_prefix_trigrams(names: DataFrame, threshold: float) -> DataFrame:
    """Select enough of each name's rarest trigrams that similar names must share one, each with its ``reach``.

    Bucket skew comes from common suffixes such as 'assistencia medica ltda', whose trigrams are never rare.
    Implements the prefix and positional filters of Xiao et al., "Efficient Similarity Joins for Near
    Duplicate Detection" (2008).
    """
    trigrams = names.withColumn("gram", explode(_trigrams("name")))
    frequency_window = Window.partitionBy("name").orderBy(desc("count"), "gram")
    return (
        lookup_join(trigrams, trigrams.groupBy("gram").count(), "gram", "inner")
        .withColumn("reach", row_number().over(frequency_window))
        .filter(_meets_min_overlap(col("reach"), col("size") * threshold))
        .select("name", "gram", "reach")
    )


def _find_similar_name_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of distinct names (name_a, name_b, similarity) that meet the threshold."""
    smaller, larger = (
        members.withColumnsRenamed(
            {column: f"{column}_{side}" for column in ("name", "size", "bits", "reach")}
        )
        for side in "ab"
    )
    # To meet the threshold, the overlap must be at least this fraction of the combined trigram count.
    min_overlap_ratio = threshold / (1 + threshold)
    combined_size = col("size_a") + col("size_b")
    smaller = smaller.filter(
        _meets_min_overlap(col("reach_a"), 2 * col("size_a") * min_overlap_ratio)
    )
    max_overlap = (
        combined_size - bit_count(col("bits_a").bitwiseXOR(col("bits_b")))
    ) / 2
    candidates = (
        fan_out_join(larger, smaller, "bucket", "name_b", "names")
        .filter(struct("size_a", "name_a") < struct("size_b", "name_b"))
        .filter(
            _meets_min_overlap(
                least("reach_a", "reach_b", max_overlap),
                combined_size * min_overlap_ratio,
            )
        )
        .select("name_a", "name_b", combined_size.alias("sizes"))
        .distinct()
    )
    overlaps = with_columns_evaluated_once(
        candidates,
        shared=size(array_intersect(_trigrams("name_a"), _trigrams("name_b"))),
    )
    similarity = col("shared") / (col("sizes") - col("shared"))
    return overlaps.filter(similarity >= threshold).select(
        "name_a", "name_b", similarity.alias("similarity")
    )

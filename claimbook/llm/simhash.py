"""Near-duplicate document detection using SimHash with pigeonhole blocking.

Two fingerprints that differ in at most d bits differ in at most d blocks, however the bits are split. They
therefore match in a join on some combination of blocks, as in Manku et al., "Detecting Near-Duplicates for
Web Crawling" (2007). Only distinct fingerprints are joined, so exact duplicates add no join cost.
"""

from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from claimbook.layouts import LONG
from claimbook.llm.frames import (
    document_key,
    semi_join,
    ngrams,
    apply_row_udf,
    text_bytes,
    temp_column_name,
)
from claimbook.operators.columns import alias_columns
from claimbook.operators.graphs import connected_components
from claimbook.operators.joins import lookup_join
from claimbook.workspace import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 1024
HASH_SEED = 42

# At Hamming distance 2, using three of five blocks gives 38-bit join keys. Unrelated fingerprints
# then rarely collide, even among tens of billions.
_BLOCKS_PER_KEY = 3
# The value of each bit of a signed long.
_BIT_MASKS = [1 << bit for bit in range(63)] + [-(1 << 63)]


def _compute_simhash(shingle_words: int, text: bytes) -> int:
    words = text.lower().split()
    shingles = map(b" ".join, ngrams(words, min(shingle_words, len(words))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return one (doc_id, variant, fingerprint) row per input row.

    A bit is set if it is set in the XXH64 of over half of the shingles. Shingles come from the full text
    with A-Z lowercased. A text under ``shingle_words`` words is one shingle, and one with no words gets zero.
    """
    fingerprint = apply_row_udf(
        partial(_compute_simhash, shingle_words), LONG, text_bytes()
    )
    return docs.select(*alias_columns(**document_key(), fingerprint=fingerprint))


def _initial_masks(max_distance: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` match under at least one."""
    n_blocks = max_distance + _BLOCKS_PER_KEY
    blocks = [sum(_BIT_MASKS[block::n_blocks]) for block in range(n_blocks)]
    return [sum(key_blocks) for key_blocks in combinations(blocks, _BLOCKS_PER_KEY)]


def _refine_masks(mask: Column, max_distance: int) -> Column:
    """Return wider masks such that similar fingerprints matching under ``mask`` match under at least one."""
    unmasked_bits = F.filter(lit(_BIT_MASKS), lambda bit: mask.bitwiseAND(bit) == 0)

    def extend_mask(block: Column) -> Column:
        bits = F.filter(
            unmasked_bits, lambda _, position: position % (max_distance + 1) == block
        )
        return aggregate(bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(max_distance)), extend_mask)


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return the unique (source, target) pairs of distinct ``fingerprint`` values within ``max_distance`` bits.

    A bucket with more than ``max_bucket_size`` fingerprints is not joined directly. It is split by applying
    the pigeonhole principle to its unmasked bits until every sub-bucket fits, which loses no pairs. Each split
    replicates the bucket's rows, so a very small limit costs more than it saves.
    """
    if max_bucket_size < 2**max_distance:
        raise ValueError(
            f"Buckets cannot be split to under {2**max_distance} fingerprints at this distance."
        )
    pending = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("finer", lit(_initial_masks(max_distance)))
    )
    refined_masks = when(
        col("count") > max_bucket_size, _refine_masks(col("mask"), max_distance)
    )
    pairs = []
    while True:
        entries = pending.select(
            "fingerprint", explode(col("finer").cast("array<long>")).alias("mask")
        )
        entries = entries.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        candidate_buckets = (
            entries.groupBy("mask", "bits")
            .count()
            .filter("count > 1")
            .withColumn("finer", refined_masks)
        )
        entries, metrics = materialize_with_metrics(
            lookup_join(entries, candidate_buckets, ["mask", "bits"], "inner"),
            crowded=count("finer"),
        )
        pairs.append(_verify_candidates(entries.filter(isnull("finer")), max_distance))
        if not metrics["crowded"]:
            return reduce(DataFrame.union, pairs).distinct()
        pending = entries.filter(isnotnull("finer"))


def _verify_candidates(entries: DataFrame, max_distance: int) -> DataFrame:
    sources, targets = (
        entries.select("mask", "bits", col("fingerprint").alias(side))
        for side in ("source", "target")
    )
    source, target = col("source"), col("target")
    is_similar = (source > target) & (
        bit_count(source.bitwiseXOR(target)) <= max_distance
    )
    return (
        sources.join(targets, ["mask", "bits"])
        .filter(is_similar)
        .select(source, target)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the output of ``compute_fingerprints`` with each fingerprint's connected ``component``."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    components = connected_components(
        find_similar_pairs(fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    return lookup_join(fingerprints, components, "fingerprint").withColumn(
        "component", coalesce("component", "fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one (doc_id, fingerprint, component_id) row per input row, without shuffling any text.

    Fingerprints within ``max_distance`` bits are connected, and ``component_id`` is the smallest doc_id
    in the connected component; it is null only if no member has an id. Null, empty and blank texts all
    have fingerprint zero and so fall into one group.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(members, component_ids, "component").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the first document of each near-duplicate group, unchanged. If its row is duplicated, keep one copy."""
    doc_counts = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("component", "doc_id", "variant")
        .count()
    )
    is_duplicated = col("count") > 1
    representatives = doc_counts.groupBy("component").agg(
        F.min(struct("doc_id", "variant", "count")).alias("first")
    )
    representatives, metrics = materialize_with_metrics(
        representatives.select("first.*"), repeated=count_if(is_duplicated)
    )
    unique_docs = semi_join(
        docs, representatives.filter(~is_duplicated), document_key()
    )
    if not metrics["repeated"]:
        return unique_docs
    # Duplicate rows are first deduplicated map-side, so they are never all shuffled to a single task.
    key_col = temp_column_name()
    duplicated_docs = semi_join(
        docs, representatives.filter(is_duplicated), document_key()
    )
    return unique_docs.union(
        duplicated_docs.withColumn(key_col, struct(*alias_columns(**document_key())))
        .dropDuplicates([key_col])
        .drop(key_col)
    )

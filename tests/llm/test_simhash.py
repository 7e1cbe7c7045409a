"""Tests for SimHash deduplication, using brute-force pairwise comparison as the reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from claimbook.llm import queries
from claimbook.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, read_table, settings


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_groups_match_brute_force_comparison(spark, tiny_dir, tmp_path):
    chained_texts = [random_text(0, 400 + 2 * step) for step in range(40)]
    texts = [row["text"] for row in read_table(tiny_dir, "documents")] + chained_texts
    texts += [
        None,
        "",
        " \n",
        "One",
        "oNE",
        "É two",
        "é two",
        "a b c d",
        "x\xa0y z",
        "long " * 70_000,
    ]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    fingerprints, groups = list(map(plain_fingerprint, texts)), list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2:
            low, high = sorted((groups[left], groups[right]))
            groups = [low if group == high else group for group in groups]
    assert any(
        (fingerprints[doc_id] ^ fingerprints[group]).bit_count() > 2
        for doc_id, group in enumerate(groups)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in enumerate(groups)
    ]
    assert (
        sorted(map(tuple, queries.simhash_dedup(spark, str(tmp_path)).collect()))
        == expected
    )


@pytest.mark.parametrize(
    "max_distance, max_bucket", [(0, 1), (2, 1024), (2, 24), (3, 60)]
)
def test_splitting_oversized_buckets_preserves_all_pairs(
    spark, max_distance, max_bucket
):
    rng = random.Random(2)
    base_hash = rng.getrandbits(64)
    nearby_hashes = {
        base_hash ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(400)
    }
    signed_hashes = sorted(
        value - (value >> 63 << 64) for value in nearby_hashes | {base_hash ^ 1 << 63}
    )
    pairs = combinations(signed_hashes, 2)
    expected = [
        (high, low)
        for low, high in pairs
        if ((low ^ high) % 2**64).bit_count() <= max_distance
    ]
    result_df = find_similar_pairs(
        table(spark, zip(signed_hashes * 2), "fingerprint long"),
        max_distance,
        max_bucket,
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_keeps_one_row_per_duplicate_group(spark):
    text_a, text_b, text_c = (random_text(seed, 50) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a.upper()),
        (5, text_b),
        (None, text_c),
        (1, text_c),
        (8, None),
        (9, ""),
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    deduped = drop_near_duplicates(docs_df)
    assert deduped.columns == docs_df.columns
    deduped = deduped.collect()
    assert len(deduped) == 4 and {row[:2] for row in deduped} == {
        (5, text_a),
        (5, text_b),
        (None, text_c),
        (8, None),
    }
    assert_clashing_columns_preserved(deduped)
    assert find_near_duplicate_groups(docs_df).count() == len(rows)
    assert find_near_duplicate_groups(docs_df.limit(0)).isEmpty()


def test_component_id_ignores_null_doc_ids(spark):
    text_a, text_b, text_c = (random_text(seed, 50) for seed in range(3))
    rows = [
        (None, text_a),
        (4, text_a),
        (6, text_a),
        (None, text_b),
        (5, text_b),
        (None, text_c),
    ]
    groups_df = find_near_duplicate_groups(make_documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        groups_df, [(None, 4), (4, 4), (6, 4), (None, 5), (5, 5), (None, None)]
    )


def test_retained_documents_are_shuffled_once(spark, tiny_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            drop_near_duplicates(queries.read_table(spark, tiny_dir, "documents"))
        )
    assert "Exchange" not in plan.partition("SortMergeJoin")[0]


def test_heavily_duplicated_rows_use_partial_aggregation(spark):
    rows = [(1, random_text(1, 30))] * 3000 + [
        (doc_id, random_text(doc_id, 30)) for doc_id in range(2, 50)
    ]
    deduped_df = drop_near_duplicates(
        make_documents(spark, rows).selectExpr("*", "map('id', doc_id) AS tags")
    )
    assert sorted(map(tuple, deduped_df.collect())) == [
        (*row, {"id": row[0]}) for row in sorted(set(rows))
    ]
    assert "partial_first" in get_physical_plan(
        deduped_df
    ) and "Window" not in get_physical_plan(deduped_df)

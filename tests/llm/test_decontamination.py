"""Tests for Wu-Manber contamination detection against a brute-force sliding-window search."""

import random
from functools import partial

import pytest

from claimbook.llm import decontamination, queries, queries_sql
from claimbook.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    MAX_SLOTS,
    drop_contaminated,
    with_contamination,
)
from claimbook.llm.wu_manber import MAX_SHIFT, HashedShiftTable, compute_hashed_shifts
from tests.llm.support import (
    assert_clashing_columns_preserved,
    assert_matches_corpus_sql,
    make_documents,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_corpus_sql(
        result_df, queries_sql.BENCHMARK_CONTAMINATION, sample_dir
    )
    assert not result_df.filter("contaminated").isEmpty()


@pytest.mark.parametrize(
    ("max_bytes", "max_slots"),
    [(MAX_BROADCAST_BYTES, MAX_SLOTS), (0, MAX_SLOTS), (0, 101)],
)
def test_shifts_never_skip_a_match(spark, monkeypatch, max_bytes, max_slots):
    monkeypatch.setattr(decontamination, "MAX_SLOTS", max_slots)
    rng = random.Random(6)
    items = [
        random_text(seed, rng.randrange(3, 14), vocabulary=4).split()
        for seed in range(30)
    ] + [["u"], ["s", "a"]]
    texts = [
        random_text(seed, rng.randrange(60), vocabulary=4 + seed % 3).split()
        for seed in range(100, 300)
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        hits = {
            (str(item_id), position)
            for item_id, item in enumerate(items)
            for size in [min(6, len(item))]
            for start in range(len(words))
            if any(
                words[start : start + size] == item[i : i + size]
                for i in range(len(item) - size + 1)
            )
            for position in range(start, start + size)
        }
        expected.append(
            (doc_id, sorted({hit[1] for hit in hits}), sorted({hit[0] for hit in hits}))
        )
    benchmark_df = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    result_df = with_contamination(
        make_documents(spark, map(" ".join, texts)),
        benchmark_df,
        6,
        max_broadcast_bytes=max_bytes,
    )
    assert_same_rows(result_df.select("doc_id", "hit_words", "items"), expected)


def test_hashed_shift_table_has_low_false_positive_rate():
    item, unrelated_words = (
        tuple(random_text(seed, 5000, vocabulary=30).encode().split())
        for seed in (1, 2)
    )
    slots = bytearray([MAX_SHIFT]) * 200_000
    for slot, shift in compute_hashed_shifts(item, 13, len(slots)):
        slots[slot] = min(slots[slot], shift)
    shift_table = HashedShiftTable(bytes(slots), [13])
    assert [start for start, _ in shift_table.candidates(item)] == list(
        range(len(item) - 12)
    )
    assert (
        len(list(shift_table.candidates(unrelated_words))) < len(unrelated_words) // 200
    )


@pytest.mark.parametrize("max_bytes", [MAX_BROADCAST_BYTES, 0])
def test_handles_edge_case_rows(spark, max_bytes):
    annotate, drop = (
        partial(func, max_broadcast_bytes=max_bytes)
        for func in (with_contamination, drop_contaminated)
    )
    items = [
        (10, "Été, 2 x"),
        (9, "Été 2 X!"),
        (9, "Été 2 X!"),
        (1, None),
        (2, "?!"),
        (None, "lonely"),
    ]
    cases = [
        (None, 0, [], False),
        ("...", 0, [], False),
        ("ÉTé_2\nx", 3, ["10", "9"], True),
        ("ÉTé_2\nx", 3, ["10", "9"], True),
        ("été 2 x", 3, [], False),
        ("lonely " + random_text(1, 19), 20, [""], True),
        ("lonely " + random_text(1, 20), 21, [""], False),
        (random_text(2, 200_000) + " lonely", 200_001, [""], False),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [(None, case[0]) for case in cases])
    )
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    assert_same_rows(
        annotate(docs, benchmark_df).select("text", "n_words", "items", "contaminated"),
        cases,
    )
    clean_df = drop(docs, benchmark_df)
    assert clean_df.columns == docs.columns and clean_df.count() == 5
    assert_clashing_columns_preserved(clean_df.collect())
    assert drop(docs, benchmark_df.limit(0)).count() == len(cases)
    assert drop(docs, benchmark_df.filter("item_id < 3")).count() == len(cases)
    assert annotate(docs.limit(0), benchmark_df).isEmpty()

"""Tests that documents sharing an id remain distinct in operators that join results back to their input."""

import pytest
from pyspark.sql import functions as F

from claimbook.llm.lines import drop_duplicate_lines
from claimbook.llm.simhash import drop_near_duplicates
from tests.llm.support import make_documents

# Synthetic texts chosen because their 32-bit hashes collide.
HASH_COLLISION_TEXTS = ["footer\nnote 107682", "footer\nnote 5360"]


@pytest.fixture
def twins(spark):
    docs = make_documents(spark, [(None, text) for text in HASH_COLLISION_TEXTS])
    assert docs.select(F.hash("text")).distinct().count() == 1
    return docs


def test_near_dedup_keeps_distinct_texts_with_null_ids_and_colliding_hashes(twins):
    assert (
        sorted(row.text for row in drop_near_duplicates(twins).collect())
        == HASH_COLLISION_TEXTS
    )


def test_line_dedup_keeps_shared_line_once_with_null_ids_and_colliding_hashes(twins):
    lines = [
        line
        for row in drop_duplicate_lines(twins).collect()
        for line in row.text.split("\n")
    ]
    assert sorted(lines) == ["footer", "note 107682", "note 5360"]

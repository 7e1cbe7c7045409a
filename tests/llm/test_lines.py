"""Tests for line deduplication against brute-force pairwise edit distances."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimbook.llm import queries
from claimbook.llm.edit_distance import SIGNATURE_BITS_PER_EDIT, CodePointMatrix
from claimbook.llm.lines import drop_duplicate_lines, remove_lines, find_duplicate_lines
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table

SHORT_TEXTS = st.text("ab😀\0", max_size=12)


def reference_edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(line: str, rng: random.Random, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(SHORT_TEXTS, min_size=1, max_size=6), st.integers(0, 5))
def test_banded_distances_and_signatures_are_consistent_with_reference(
    texts, max_edits
):
    left, right = np.divmod(np.arange(len(texts) ** 2), len(texts))
    expected = np.array([reference_edit_distance(a, b) for a in texts for b in texts])
    matrix = CodePointMatrix(texts)
    assert (
        matrix.distances(left, right, max_edits) == np.minimum(expected, max_edits + 1)
    ).all()
    hamming_distances = np.bitwise_count(
        matrix.signatures()[left] ^ matrix.signatures()[right]
    )
    assert (hamming_distances <= SIGNATURE_BITS_PER_EDIT * expected).all()


def test_column_skipping_preserves_edit_distance():
    rng = random.Random(3)
    for _ in range(400):
        base = "".join(
            rng.choices(["a", "ab", "aaaaaaaa", "abababab", "b"], k=rng.randrange(12))
        )
        left = apply_random_edits(base, rng, 2)
        right = apply_random_edits(base, rng, 2)
        max_edits = rng.randrange(5)
        distances = CodePointMatrix([left, right, "?"]).distances(
            np.array([0, 1]), np.array([1, 0]), max_edits
        )
        assert (
            distances == min(reference_edit_distance(left, right), max_edits + 1)
        ).all(), (left, right, max_edits)


def test_multi_megabyte_lines_are_compared_without_truncation():
    body = random_text(4, 300_000)
    matrix = CodePointMatrix([f"<{body}>", f"{body}!", f"({body}))"])
    assert matrix.distances(np.array([0, 1, 0]), np.array([1, 0, 2]), 2).tolist() == [
        2,
        2,
        3,
    ]


@pytest.mark.parametrize(
    "max_edits, min_length, lines_per_tile",
    [(2, 12, 1000), (2, 1, 3), (1, 8, 4), (3, 10, 20)],
)
def test_duplicate_lines_match_brute_force(
    spark, max_edits, min_length, lines_per_tile
):
    rng = random.Random(lines_per_tile)
    base_lines = [
        "abababababab",
        "aaaaaaaaaaaaaaa",
        "ab",
        random_text(1, 3),
        random_text(2, 2),
    ]
    lines = [
        apply_random_edits(rng.choice(base_lines), rng, rng.randrange(5))
        for _ in range(150)
    ]
    lines += [
        f"post {rng.randrange(10 ** rng.randrange(3, 7))} of the day" for _ in range(60)
    ]
    rng.shuffle(lines)
    expected = []
    for i, line in enumerate(lines):
        for j, earlier in enumerate(lines[: i if line else 0]):
            threshold = max_edits if min(len(line), len(earlier)) >= min_length else 0
            if (
                abs(len(line) - len(earlier)) <= threshold
                and (distance := reference_edit_distance(line, earlier)) <= threshold
            ):
                expected.append((*divmod(i, 5), *divmod(j, 5), distance))
                break
    docs = make_documents(
        spark,
        ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)],
    )
    assert_same_rows(
        find_duplicate_lines(docs, max_edits, min_length, lines_per_tile).drop(
            "variant"
        ),
        expected,
    )


def test_handles_edge_case_rows(spark):
    line = "a line that is long enough to match nearly"
    long_line = random_text(4, 30_000)
    cases = [
        ((None, "first\n\n \n"), "first\n\n \n"),
        ((1, f"{line}\n\nfirst\nfirst!\n{line}."), f"{line}\n\nfirst!"),
        ((2, None), None),
        ((3, ""), ""),
        ((4, f"{line[2:]}\n"), ""),
        ((5, "twice\ntwice"), "twice"),
        ((5, "twice\ntwice"), "twice"),
        ((6, f"{long_line}\nx{long_line}y\nxx{long_line}yy"), f"{long_line}"),
        ((7, "same\n" * 100_000), "same\n"),
    ]
    docs = with_clashing_columns(make_documents(spark, [row for row, _ in cases]))
    expected = [(row[0], text) for row, text in cases]
    assert_same_rows(
        remove_lines(docs, find_duplicate_lines(docs)).select("doc_id", "text"),
        expected,
    )
    deduped_df = drop_duplicate_lines(docs)
    assert deduped_df.columns == docs.columns
    rows = deduped_df.collect()
    assert_same_rows(
        [row[:2] for row in rows], [row for row in expected if row[0] != 4]
    )
    assert_clashing_columns_preserved(rows)
    assert drop_duplicate_lines(docs.limit(0)).isEmpty()


def test_query_accounts_for_every_line_and_leaves_no_duplicates(spark, sample_dir):
    original_lines = {
        row["doc_id"]: row["text"].split("\n")
        for row in read_table(sample_dir, "documents")
    }
    rows = queries.line_dedup(spark, sample_dir).collect()
    assert len(rows) == len(original_lines)
    for row in rows:
        retained_lines = [
            line
            for i, line in enumerate(original_lines[row.doc_id])
            if i not in row.removed_lines
        ]
        assert (row.text, row.n_lines - row.n_removed) == (
            "\n".join(retained_lines),
            len(retained_lines),
        )
    nonblank_lines = [
        line for row in rows for line in row.text.split("\n") if line.strip()
    ]
    assert len(nonblank_lines) == len(set(nonblank_lines))

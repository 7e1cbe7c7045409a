"""Tests for detecting and masking plain and obfuscated PII. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

from claimbook.llm import queries
from claimbook.llm.pii import mask_pii, with_pii_spans
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)
from tests.support import read_table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[str]:
    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        if kind == "card":
            luhn_digits = "".join(
                str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
            )
            return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        return kind == "email" or 8 <= len(digits) <= 15

    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_plain_spans_match_reference_patterns(spark, sample_dir, tmp_path):
    rng = random.Random(7)
    parts = [
        "a",
        "@",
        ".",
        "-",
        " ",
        "+",
        "1",
        "25",
        "256",
        "00",
        "(",
        "4111 1111",
        "1111",
        "😀",
        "b.c",
        "1.2",
        " dot ",
    ]
    texts = [row["text"] for row in read_table(sample_dir, "documents")]
    texts += ["".join(rng.choices(parts, k=25)) for _ in range(3000)]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        spans = find_reference_spans(text)
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest(), text
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert set(spans) <= set(row.spans.split(","))
    assert all(sum(row[column] for row in rows) > 10 for column in range(1, 5))
    assert sum(row.n_disguised for row in rows[:-3000]) == 0


def test_obfuscated_span_offsets_refer_to_original_text(spark):
    obfuscated_cases = [
        ("email", "ann [at] mail (dot) example {DOT} org"),
        ("email", "ann dot lee at example dot org"),
        ("email", "ann AT example.org"),
        ("email", "ann Dot lee At example Dot org"),
        ("email", "ann  [at]  example  [dot]  org"),
        ("email", "ann_at_example_dot_org"),
        ("email", "ann-at-my-example-dot-org"),
        ("email", "ann @ mail . example . org"),
        ("email", "ana arroba example punto org"),
        ("email", "&#97;nn&#x40;example&period;or&#103;"),
        ("email", "ann%40example.org"),
        ("email", "\u0430nn＠ex\u0430mple．\u043erg"),
        ("email", "ﬁona\u200b@exam\xadple.org"),
        ("ip", "10[.]0[.]0[.]255"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "١٠.٠.٠.١"),
        ("card", "４１１１ 1111 one one one one 1111"),
        ("card", "4111\xa01111\u20131111 11 eins eins"),
        ("phone", "plus one five five five zero one zero zero two Three"),
        ("phone", "+1 (555) zero 10-0023"),
    ]
    prefix = "😀 ½ x\u200dy, two two [dot] see: "
    suffix = "; ﬂy [at] will"
    docs = make_documents(
        spark, [prefix + text + suffix for _, text in obfuscated_cases]
    )
    actual = [
        [
            (span.kind, row.text[span.start : span.end])
            for span in row.spans
            if span.disguised
        ]
        for row in with_pii_spans(docs).orderBy("doc_id").collect()
    ]
    assert actual == [[case] for case in obfuscated_cases]


def test_masking_preserves_prose_and_merges_overlapping_spans(spark):
    expected = {
        "Look at the dot com boom, or at example.org, one two three.": None,
        "We meet at some point soon, maybe @ 5 . 30, or @ example.org &#0; &#9999999; 5%40.": None,
        "Write to ann@example.org . point taken": "Write to <EMAIL> . point taken",
        "Call +1 555 010 0023 one day": "Call <PHONE> one day",
        "ann dot lee@example.org, 10.0.0.1@example.org!": "<EMAIL>, <EMAIL>!",
    }
    rows = mask_pii(make_documents(spark, expected)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        masked or text for text, masked in expected.items()
    ]


def test_pathological_inputs_run_in_linear_time(spark):
    repetitive_texts = [
        fragment * 200_000 for fragment in ("a", "1", "1 ", "+", "one ", " at a")
    ]
    repetitive_texts += [
        "(" + fragment * 50_000 for fragment in (" ", "-at-", "ab . ", "&#97;")
    ]
    texts = [None, "", "", *repetitive_texts, "0" * 9000 + "1.2.3.4"]
    docs = with_clashing_columns(
        make_documents(spark, [(None, text) for text in texts])
    )
    rows = with_pii_spans(docs).collect()
    assert [len(row.spans) for row in rows] == [0] * (len(texts) - 1) + [1]
    assert_clashing_columns_preserved(rows)
    assert [row.text for row in mask_pii(docs.limit(2)).collect()] == [None, ""]
    assert with_pii_spans(docs.limit(0)).isEmpty()

"""Tests for vectorised tokenisation and word hashing, checked against ``bytes.split`` on synthetic input."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from claimbook.llm.words import word_hashes, word_spans

TEXT_FRAGMENTS = [
    b" ",
    b"\n",
    b"\t\x0b\x0c\r",
    b"\0",
    b"\x1c",
    b"\xa0",
    b"a",
    b"b",
    b"aaaaaaa",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map(b"".join)


@settings(deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, max_size=8))
def test_hashes_match_iff_words_are_equal(texts):
    pairs = set()
    for text, hashes in zip(
        texts, word_hashes(pa.array(texts, pa.binary())).to_pylist(), strict=True
    ):
        assert [
            text[start:end] for start, end in zip(*word_spans(text))
        ] == text.split()
        pairs.update(zip(text.split(), hashes, strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def test_word_hash_depends_on_every_byte():
    words = {
        bytes(i) + marker + bytes(size - i)
        for size in range(40)
        for i in range(size)
        for marker in (b"", b"x")
    }
    assert len(set(word_hashes(pa.array([b" ".join(words)]))[0].as_py())) == len(words)

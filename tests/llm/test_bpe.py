"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import base64
import os
import random
import struct
import sys
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken

from claimbook.llm import bpe_codec, queries
from claimbook.llm.bpe import SPLIT_PATTERN, BytePairTokenizer
from claimbook.llm.bpe_codec import Codec, build_codec_tables, read_ranks
from tests.llm.support import (
    assert_clashing_columns_preserved,
    make_documents,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support import read_table


@pytest.fixture(scope="module")
def ranks_path():
    return f"{os.environ['TOKENIZER_DIR']}/{queries.RANKS_FILE}"


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_query_matches_tiktoken(spark, sample_dir, ranks_path):
    encode = make_tiktoken_encoder(read_ranks(ranks_path))
    expected = []
    for row in read_table(sample_dir, "documents"):
        ids = encode(row["text"])
        digests = (
            sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(
        map(tuple, queries.bpe_round_trip(spark, sample_dir).collect())
    ) == sorted(expected)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks_path):
    texts = [
        None,
        "",
        " ",
        "\0",
        "it's <|endoftext|>\r\n\r\n  x",
        "漢字かな😀 ½ x\x1c\x1d y\x85\xa0 z",
        "same",
        "same",
    ]
    texts += [
        "a" * 20_000,
        " " * 5000 + "b",
        random_text(1, 3000).replace(" ", ""),
        random_text(2, 500_000, vocabulary=20_000),
    ]
    tokenizer = BytePairTokenizer(spark, ranks_path)
    encode = make_tiktoken_encoder(read_ranks(ranks_path))
    docs = with_clashing_columns(
        make_documents(spark, [(None, text) for text in texts])
    )
    rows = (
        docs.withColumn("token_ids", tokenizer.encode())
        .withColumn("bytes", tokenizer.decode())
        .collect()
    )
    assert [(row.token_ids, row.bytes.decode()) for row in rows] == [
        (encode(text or ""), text or "") for text in texts
    ]
    assert_clashing_columns_preserved(
        tokenizer.with_round_trip(docs.limit(3)).collect()
    )
    assert tokenizer.with_round_trip(docs.limit(0)).isEmpty()


def test_pretokenization_matches_tiktoken_for_all_assigned_code_points(ranks_path):
    assigned_chars = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    ranks = read_ranks(ranks_path)
    texts = [f"{char}'s" for char in assigned_chars]
    with Codec(build_codec_tables(ranks), SPLIT_PATTERN) as codec:
        encoded = codec.encode(pa.array(texts)).to_pylist()
        encode = make_tiktoken_encoder(ranks)
    assert not [
        text for text, ids in zip(texts, encoded, strict=True) if ids != encode(text)
    ]


def test_null_or_invalid_token_ids_decode_to_null(spark, ranks_path):
    token_ids_df = table(
        spark,
        zip([None, [], [0, 10**6], [None], [0, 0], [2**40]]),
        "token_ids array<long>",
    )
    for df in (token_ids_df, token_ids_df.coalesce(1)):
        decoded = df.select(BytePairTokenizer(spark, ranks_path).decode()).collect()
        assert [value for (value,) in decoded] == [None, b"", None, None, b"!!", None]


@pytest.mark.parametrize("long_word_bytes", [0, 128])
def test_both_merge_algorithms_handle_arbitrary_ranks_and_cache_eviction(
    monkeypatch, long_word_bytes
):
    monkeypatch.setattr(bpe_codec, "LONG_WORD_BYTES", long_word_bytes)
    monkeypatch.setattr(bpe_codec, "MAX_REMEMBERED_WORDS", 600)
    rng = random.Random(5)

    def random_word(length_limit: int) -> str:
        return "".join(rng.choices("abc", k=rng.randrange(2, length_limit)))

    tokens = dict.fromkeys(
        [
            *(bytes([byte]) for byte in range(256)),
            *(random_word(6).encode() for _ in range(90)),
        ]
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    with Codec(build_codec_tables(ranks), SPLIT_PATTERN) as codec:
        for _ in range(4):
            texts = [random_word(30) for _ in range(300)]
            assert codec.encode(pa.array(texts)).to_pylist() == list(
                map(make_tiktoken_encoder(ranks), texts)
            )


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        read_ranks(str(tmp_path / "ranks"))

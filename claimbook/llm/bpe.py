"""Byte-level BPE encoding and decoding. Each partition runs its own DuckDB queries, with no shuffle."""

import hashlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import ArrayType, DataType

from claimbook.layouts import BYTES, INT, TEXT, build_schema
from claimbook.llm.bpe_codec import Codec, build_codec_tables, read_ranks
from claimbook.llm.frames import extract_fields, text_or_empty, with_derived_columns

# GPT-2-style pre-tokenization pattern. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ROUND_TRIP_SCHEMA = build_schema(
    token_ids=ArrayType(INT), ids_sha256=TEXT, decoded_sha256=TEXT
)

_BYTES_PER_CHUNK = 2 << 20
_TOKENS_PER_CHUNK = 1 << 19


def _split_batch(batch: pa.Array) -> Iterator[pa.Array]:
    """Split a batch of texts or token ID lists into contiguous chunks small enough to process at once."""
    is_token_batch = pa.types.is_list(batch.type)
    row_sizes = (
        pc.list_value_length(batch) if is_token_batch else pc.binary_length(batch)
    )
    chunk_ids = row_sizes.fill_null(0).to_numpy().cumsum() // (
        _TOKENS_PER_CHUNK if is_token_batch else _BYTES_PER_CHUNK
    )
    chunk_offsets = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (batch[start:stop] for start, stop in pairwise([*chunk_offsets, len(batch)]))


def _round_trip(codec: Codec, texts: pa.Array) -> pa.StructArray:
    token_ids = codec.encode(texts)
    ids_sha256 = [
        hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
        for row in token_ids
    ]
    decoded_sha256 = [
        hashlib.sha256(row.as_py()).hexdigest() for row in codec.decode(token_ids)
    ]
    return pa.StructArray.from_arrays(
        [token_ids, ids_sha256, decoded_sha256], ROUND_TRIP_SCHEMA.names
    )


class BytePairTokenizer:
    """BPE tokenizer that matches tiktoken's output for the same rank file, without special tokens.

    The rank file is read on the driver. Its lookup tables are broadcast, and their size depends only
    on the vocabulary. ``split_pattern`` must have no capturing groups.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, split_pattern: str = SPLIT_PATTERN
    ):
        self._tables = spark.sparkContext.broadcast(
            build_codec_tables(read_ranks(ranks_path))
        )
        self._split_pattern = split_pattern

    def encode(self, text_col: str = "text") -> Column:
        """Encode a text column as token IDs without truncation. Null or empty text yields an empty array."""
        return self._per_partition(
            Codec.encode, ArrayType(INT), text_or_empty(text_col)
        )

    def decode(self, token_ids_col: str = "token_ids") -> Column:
        """Decode a column of token IDs to bytes; null if the array is null or contains an invalid ID."""
        return self._per_partition(
            Codec.decode, BYTES, col(token_ids_col).try_cast("array<int>")
        )

    def with_round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Encode and then decode each ``text``, adding the columns in ``ROUND_TRIP_SCHEMA``.

        ``ids_sha256`` hashes the token IDs as little-endian 32-bit integers. ``decoded_sha256`` equals the
        digest of the original text if the round trip is lossless.
        """
        return with_derived_columns(
            docs_df,
            self._per_partition(_round_trip, ROUND_TRIP_SCHEMA, text_or_empty()),
            extract_fields(*ROUND_TRIP_SCHEMA.names),
        )

    def _per_partition(
        self,
        codec_fn: Callable[[Codec, pa.Array], pa.Array],
        return_type: DataType,
        input_col: Column,
    ) -> Column:
        broadcast_tables = self._tables
        split_pattern = self._split_pattern

        def apply_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            with Codec(broadcast_tables.value, split_pattern) as codec:
                for batch in batches:
                    for chunk in _split_batch(batch):
                        yield codec_fn(codec, chunk)

        return arrow_udf(apply_codec, return_type).asNondeterministic()(input_col)

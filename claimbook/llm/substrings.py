"""Substring deduplication with fixed-block anchors: remove later occurrences of long passages.

Texts are split into blocks of half a window, so that each window contains at least one whole block
(Bentley and McIlroy, "Data Compression Using Long Common Strings", 1999).

1. Index the first occurrence of each distinct block, called its anchor.
2. Probe the index with the rolling hash at every word. A probe matches at most one anchor,
   regardless of the number of duplicates.
3. Chain matches that are consecutive in both texts.
4. Extend the chain boundaries word by word. Pairwise extension would be quadratic in the number of
   copies of a passage, so all boundaries are extended at once and equal extensions are grouped.

Only hashes and positions are shuffled in these steps. Blocks use 64-bit hashes, where a single
collision cannot produce a false duplicate. Extensions use 128-bit hashes.
"""

from functools import partial, reduce

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    first,
    inline,
    isnull,
    lit,
    pmod,
    posexplode,
    shiftleft,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType

from claimbook.layouts import BYTES, INT, LONG, build_schema
from claimbook.llm.frames import (
    document_key,
    apply_row_udf,
    text_bytes,
    with_derived_columns,
    with_lookup_columns,
)
from claimbook.llm.words import word_hashes, word_spans
from claimbook.operators.columns import alias_columns
from claimbook.operators.crowding import split_skewed_keys
from claimbook.operators.joins import lookup_join
from claimbook.workspace import materialize_with_shuffle_cleanup

WINDOW_WORDS = 20
PROBE_PASSES = 2
NGRAMS_PER_TASK = 125_000

_DOCUMENT_KEYS = ["doc_id", "variant"]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "start"]
_ALIGNMENT_KEYS = [*_DOCUMENT_KEYS, "source_id", "source_variant", "offset"]
# Leaves room for a carry in a signed long.
_BITMAP_BITS = 62
_WINDOWS_SCHEMA = build_schema(
    start=ArrayType(INT), hash=ArrayType(LONG), second_hash=ArrayType(LONG)
)
_REMOVAL_RESULT_SCHEMA = build_schema(n_words=LONG, n_removed=LONG, text=BYTES)


def find_duplicate_spans(
    docs: DataFrame, window_words: int = WINDOW_WORDS, probe_passes: int = PROBE_PASSES
) -> DataFrame:
    """Find duplicate spans (doc_id, variant, start, end, source_id, source_start) of at least ``window_words`` words.

    Words are split on ASCII whitespace and compared exactly; positions are zero-based word indices.
    The words in [``start``, ``end``) also occur at ``source_start`` in an earlier document, or
    earlier in the same one. Spans may overlap. Together they cover exactly the windows that also
    start earlier in the input. ``variant`` is omitted unless some rows share an id.

    There is one probe per word, so the probes are several times the size of the text. They are
    shuffled in ``probe_passes`` sequential passes to reduce peak disk usage.
    """
    if window_words < 2:
        raise ValueError("A window needs at least two words.")
    block_words = (window_words + 1) // 2
    texts = docs.select(*alias_columns(**document_key(), text=text_bytes()))
    ids_are_unique = texts.groupBy("doc_id").count().filter("count > 1").isEmpty()
    if ids_are_unique:
        # Spark does not shuffle a constant column, whereas the variant hash would be a quarter of every probe row.
        texts = texts.withColumn("variant", lit(0))

    blocks = materialize_with_shuffle_cleanup(
        _hash_blocks(texts, block_words, stride=block_words)
    )
    index = materialize_with_shuffle_cleanup(_with_first_occurrence(blocks, ["hash"]))
    anchors = index.filter(isnull("source")).select(
        "hash", struct(*_POSITION_KEYS).alias("source")
    )
    # The index already contains the block-aligned matches, so only unaligned positions need probing.
    matches = [_find_duplicate_ngrams(index)]
    for pass_index in range(probe_passes):
        in_pass = pmod("hash", probe_passes) == pass_index
        probes = _hash_blocks(texts, block_words, stride=1).filter(
            in_pass & (col("start") % block_words != 0)
        )
        matches.append(
            materialize_with_shuffle_cleanup(
                _find_duplicate_ngrams(probes.join(anchors.filter(in_pass), "hash"))
            )
        )

    chains = materialize_with_shuffle_cleanup(
        _chain_matches(
            reduce(DataFrame.union, matches), block_words, stride=block_words
        )
    )
    windows = materialize_with_shuffle_cleanup(
        _hash_boundary_windows(texts, chains, block_words, window_words)
    )
    duplicate_windows = _find_duplicate_ngrams(
        _with_first_occurrence(windows, ["hash", "second_hash"])
    )
    extensions = _chain_matches(duplicate_windows, window_words, stride=1)
    spans = _merged(
        chains.filter(col("end") - col("start") >= window_words).unionByName(extensions)
    )
    spans = spans.select(
        *_POSITION_KEYS,
        "end",
        "source_id",
        (col("start") + col("offset")).alias("source_start"),
    )
    return materialize_with_shuffle_cleanup(
        spans.drop("variant") if ids_are_unique else spans
    )


def _generate_hash_weights(count: int) -> np.ndarray:
    """Generate deterministic, odd pseudorandom weights. An n-gram's hash is the weighted sum of its word hashes."""
    return np.array(
        [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(count)], np.uint64
    )


def _hash_ngrams(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (
        np.correlate(words, weights) if len(words) >= len(weights) else words[:0]
    ).view(np.int64)


def _strided_ngram_hashes(
    weights: np.ndarray, stride: int, words: np.ndarray
) -> np.ndarray:
    return np.ascontiguousarray(_hash_ngrams(words, weights)[::stride])


def _hash_blocks(texts: DataFrame, block_words: int, stride: int) -> DataFrame:
    """Return the position and ``hash`` of the block starting at every ``stride``-th word."""
    rolling_hash = partial(
        _strided_ngram_hashes, _generate_hash_weights(block_words), stride
    )
    hashes = apply_row_udf(
        rolling_hash, ArrayType(LONG), col("text"), prepare=word_hashes
    )
    blocks = texts.withColumn("hashes", hashes).select(
        *_DOCUMENT_KEYS, posexplode("hashes").alias("start", "hash")
    )
    # Hashes are incompressible. Placing start right after the hash lets the rest of a shuffled row compress as one run.
    return blocks.select(
        *_DOCUMENT_KEYS, "hash", (col("start") * stride).alias("start")
    )


def _with_first_occurrence(ngrams: DataFrame, hash_cols: list[str]) -> DataFrame:
    """Add ``source``, the position of each hash's first occurrence. That occurrence appears once, with a null source.

    A single shuffle handles both first and later occurrences. Only skewed hashes use an aggregation
    and a join instead, which distributes their rows across tasks.
    """
    ngrams = ngrams.select(*_DOCUMENT_KEYS, *hash_cols, "start")
    position = struct(*_POSITION_KEYS)
    shuffle_partitions = int(
        ngrams.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    unskewed, skewed, n_tasks = split_skewed_keys(
        ngrams, hash_cols, NGRAMS_PER_TASK, min_tasks=shuffle_partitions
    )

    preceding_rows = (
        Window.partitionBy(*hash_cols)
        .orderBy(*_POSITION_KEYS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unskewed_with_source = unskewed.repartition(n_tasks, *hash_cols).withColumn(
        "source", first(position).over(preceding_rows)
    )

    first_occurrences = skewed.groupBy(*hash_cols).agg(F.min(position).alias("source"))
    # The skewed split also includes some unskewed hashes, so this lookup grows with the corpus and is not broadcast.
    skewed_with_source = lookup_join(
        skewed, first_occurrences.hint("shuffle_hash"), hash_cols, "inner"
    )
    occurrences = unskewed_with_source.unionByName(skewed_with_source).filter(
        ~position.eqNullSafe(col("source"))
    )
    return occurrences.unionByName(
        first_occurrences.select(*hash_cols, "source.*"), allowMissingColumns=True
    )


def _find_duplicate_ngrams(ngrams: DataFrame) -> DataFrame:
    """Return the n-grams that occur after their ``source``. ``offset`` is the source's start minus their own."""
    duplicates = ngrams.filter(struct(*_POSITION_KEYS) > col("source"))
    source_cols = alias_columns(
        source_id="source.doc_id", source_variant="source.variant"
    )
    return duplicates.select(
        *_POSITION_KEYS,
        *source_cols,
        (col("source.start") - col("start")).alias("offset"),
    )


def _build_position_bitmaps(
    positions: DataFrame, keys: list[str], stride: int
) -> DataFrame:
    """Aggregate each key's start positions into bitmaps: bit i of ``bits`` represents word ``first`` + i * ``stride``.

    Bitmaps are partially aggregated before the shuffle, so duplicate rows do not cause skew.
    """
    bit = (col("start") / stride).cast("int") % _BITMAP_BITS
    bits = bit_or(call_function("shiftleft", lit(1).cast("long"), bit))
    return positions.groupBy(*keys, (col("start") - bit * stride).alias("first")).agg(
        bits.alias("bits")
    )


def _chain_matches(matches: DataFrame, match_words: int, stride: int) -> DataFrame:
    """Chain matches of ``match_words`` words that are ``stride`` apart in both texts and share a bitmap."""
    bits, bit = col("bits"), col("bit")
    is_run_start = bit_get(bits.bitwiseAND(bitwise_not(shiftleft(bits, 1))), bit) == 1
    exploded_bits = _build_position_bitmaps(
        matches, _ALIGNMENT_KEYS, stride
    ).withColumn("bit", explode(lit([*range(_BITMAP_BITS)])))
    higher_bits = call_function("shiftright", bits, bit + 1)
    trailing_ones = bit_count(higher_bits.bitwiseAND(bitwise_not(higher_bits + 1)))
    start = col("first") + bit * stride
    return exploded_bits.filter(is_run_start).select(
        *_ALIGNMENT_KEYS,
        *alias_columns(start=start, end=start + trailing_ones * stride + match_words),
    )


def _merged(chains: DataFrame) -> DataFrame:
    """Merge chains that are adjacent or overlapping in both texts."""
    window_spec = Window.partitionBy(*_ALIGNMENT_KEYS).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = chains.withColumn("follows_gap", col("start") > prev_max_end)
    span_groups = with_gap_flag.withColumn(
        "repeat", count_if("follows_gap").over(window_spec)
    ).groupBy(*_ALIGNMENT_KEYS, "repeat")
    return span_groups.agg(*alias_columns(start=F.min("start"), end=F.max("end"))).drop(
        "repeat"
    )


def _window_hashes(
    weights: np.ndarray,
    reach: int,
    words: np.ndarray,
    firsts: np.ndarray,
    bits: np.ndarray,
) -> tuple:
    """Return the ``reach`` start positions up to and including each marked word, with two independent hashes per window."""
    hashes = [_hash_ngrams(words, row) for row in weights]
    bitmap_index, bit = np.nonzero(bits[:, None] >> np.arange(_BITMAP_BITS) & 1)
    cumulative_marks = np.bincount(
        firsts[bitmap_index] + bit + 1, minlength=len(words) + 1
    ).cumsum()
    starts = np.flatnonzero(
        (cumulative_marks[reach:] > cumulative_marks[:-reach])[: len(hashes[0])]
    )
    return starts.astype(np.int32), *(row[starts] for row in hashes)


def _hash_boundary_windows(
    texts: DataFrame, chains: DataFrame, block_words: int, window_words: int
) -> DataFrame:
    """Return the position and hashes of every window that extends a chain's first or last block, in both texts.

    No duplicate window is missed: its first occurrence has a block starting within its first
    ``block_words`` words. That block is either an anchor, and so the source of a match, or a match itself.
    """
    sides = [
        ("doc_id", "variant", lit(0)),
        ("source_id", "source_variant", col("offset")),
    ]
    boundaries = [
        struct(*alias_columns(doc_id=doc_id, variant=variant, start=start + offset))
        for doc_id, variant, offset in sides
        for start in (col("start"), col("end") - block_words)
    ]
    bitmaps = _build_position_bitmaps(
        chains.select(inline(array(*boundaries))), _DOCUMENT_KEYS, stride=1
    )
    doc_bitmaps = bitmaps.groupBy(*_DOCUMENT_KEYS).agg(
        collect_list(struct("first", "bits")).alias("marks")
    )
    hash_windows = partial(
        _window_hashes,
        _generate_hash_weights(2 * window_words).reshape(2, -1),
        block_words,
    )
    windows_col = apply_row_udf(
        hash_windows,
        _WINDOWS_SCHEMA,
        *map(col, ("text", "marks.first", "marks.bits")),
        prepare=word_hashes,
    )
    hashed_windows = (
        lookup_join(texts, doc_bitmaps, _DOCUMENT_KEYS, "inner")
        .withColumn("found", windows_col)
        .select(*_DOCUMENT_KEYS, "found.*")
    )
    return hashed_windows.select(
        *_DOCUMENT_KEYS, inline(arrays_zip(*_WINDOWS_SCHEMA.names))
    )


def _remove_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[int, int, bytes | None]:
    offsets = np.append(word_spans(text)[0], len(text))
    if not starts.size:
        return len(offsets) - 1, 0, None
    ends = np.maximum.accumulate(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    starts = starts[np.append(0, gaps + 1)]
    ends = ends[np.append(gaps, -1)]
    retained_slices = map(slice, [0, *offsets[ends]], [*offsets[starts], len(text)])
    return (
        len(offsets) - 1,
        (ends - starts).sum(),
        b"".join(text[byte_slice] for byte_slice in retained_slices),
    )


def remove_duplicate_spans(docs: DataFrame, duplicate_spans: DataFrame) -> DataFrame:
    """Remove ``duplicate_spans`` from each ``text``, and add ``repeats`` (start, end), ``n_words`` and ``n_removed``.

    Words are removed with their trailing whitespace; all other formatting is preserved. No rows are
    dropped, and a text without duplicate spans is unchanged, even if it is null.
    """
    join_keys = {
        name: value
        for name, value in document_key().items()
        if name in duplicate_spans.columns
    }
    doc_spans = duplicate_spans.groupBy(*join_keys).agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    docs_with_spans = with_lookup_columns(
        docs,
        doc_spans,
        join_keys,
        lambda match: {"repeats": coalesce(match.spans, array())},
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "text": coalesce(result.text.cast("string"), "text"),
            "n_words": result.n_words,
            "n_removed": result.n_removed,
        }

    return with_derived_columns(
        docs_with_spans,
        apply_row_udf(
            _remove_spans,
            _REMOVAL_RESULT_SCHEMA,
            text_bytes(),
            col("repeats.start"),
            col("repeats.end"),
        ),
        build_output_columns,
    )

"""Benchmark decontamination by Wu-Manber search, with the benchmark's word n-grams (windows) as patterns.

A small benchmark is broadcast, and each task verifies its own matches. For a large benchmark, only the
shift table is broadcast, hashed into a bounded number of slots. The windows stay distributed, and a
join verifies the candidates. Either way the documents are searched once.
"""

import re
from collections import defaultdict
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    inline,
    length,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)
from pyspark.sql.types import ArrayType, ByteType

from claimbook.layouts import BYTES, INT, LONG, TEXT, build_schema
from claimbook.llm.frames import (
    ngrams,
    apply_row_udf,
    spread,
    text_bytes,
    temp_column_name,
    text_or_empty,
    with_lookup_columns,
)
from claimbook.llm.wu_manber import (
    MAX_SHIFT,
    HashedShiftTable,
    PatternTable,
    Words,
    compute_hashed_shifts,
)
from claimbook.operators.columns import alias_columns
from claimbook.operators.joins import lookup_join
from claimbook.workspace import materialize_with_shuffle_cleanup

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
MAX_BROADCAST_BYTES = 1 << 20
MAX_SLOTS = 32 << 20

# Gives a load factor of about 5% for prose.
_SLOTS_PER_BYTE = 8
_MATCHES = build_schema(n_words=LONG, hit_words=ArrayType(INT), items=ArrayType(TEXT))
_INDEXED_ITEM = build_schema(
    span=INT,
    windows=ArrayType(BYTES),
    shifts=ArrayType(build_schema(slot=INT, shift=ByteType())),
)
_CANDIDATES = ArrayType(build_schema(window=BYTES, span=INT, starts=ArrayType(INT)))
# Lower-cases A-Z and maps non-alphanumeric ASCII to spaces.
_NORMALISE = re.sub(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", b" ", bytes(range(256)).lower())


def _tokenize(text: bytes) -> Words:
    return tuple(bytes(text).translate(_NORMALISE).split())


def _count_words(text: bytes) -> int:
    return len(_tokenize(text))


def _broadcast_matches(items: DataFrame, window_words: int) -> Column:
    """Return each text's ``_MATCHES`` against ``items`` (item, text), which must be small enough to broadcast."""
    items_by_window = defaultdict(list)
    for item, text in items.collect():
        words = _tokenize(text)
        for window in ngrams(words, min(window_words, len(words))):
            items_by_window[window].append(item)
    # Shifts are capped by the shortest pattern, so patterns of very different lengths get separate tables.
    length_groups = groupby(
        sorted(items_by_window, key=len), key=lambda pattern: len(pattern).bit_length()
    )
    broadcast = items.sparkSession.sparkContext.broadcast(
        ([PatternTable(list(group)) for _, group in length_groups], items_by_window)
    )

    def find_matches(text: bytes) -> tuple[int, list[int], list[str]]:
        tables, items_by_pattern = broadcast.value
        words = _tokenize(text)
        hit_words = set()
        matched = set()
        for table in tables:
            for start, pattern in table.occurrences(words):
                hit_words.update(range(start, start + len(pattern)))
                matched.add(pattern)
        return (
            len(words),
            sorted(hit_words),
            sorted({item for pattern in matched for item in items_by_pattern[pattern]}),
        )

    return apply_row_udf(find_matches, _MATCHES, text_bytes())


def _index_item(
    window_words: int, n_slots: int, text: bytes
) -> tuple[int, list[bytes], list[tuple[int, int]]]:
    words = _tokenize(text)
    span = min(window_words, len(words))
    return (
        span,
        sorted(set(map(b" ".join, ngrams(words, span)))),
        list(compute_hashed_shifts(words, span, n_slots)),
    )


def _candidates(index: DataFrame, n_slots: int) -> Column:
    """Return each text's ``_CANDIDATES``: the word n-grams that the shifts in ``index`` cannot rule out."""
    min_shifts = (
        index.select(inline("shifts"))
        .groupBy("slot")
        .agg(F.min("shift").alias("shift"))
        .toArrow()
    )
    slots = np.full(n_slots, MAX_SHIFT, np.int8)
    slots[min_shifts["slot"].to_numpy()] = min_shifts["shift"].to_numpy()
    spans = [
        row.span for row in index.select("span").filter("span > 0").distinct().collect()
    ]
    broadcast = index.sparkSession.sparkContext.broadcast(
        HashedShiftTable(slots.tobytes(), spans)
    )

    def find_candidates(text: bytes) -> list[tuple[bytes, int, list[int]]]:
        starts_by_window = defaultdict(list)
        for start, window in broadcast.value.candidates(_tokenize(text)):
            starts_by_window[window].append(start)
        return [
            (b" ".join(window), len(window), starts)
            for window, starts in starts_by_window.items()
        ]

    return apply_row_udf(find_candidates, _CANDIDATES, text_bytes())


def _with_joined_matches(
    docs: DataFrame, items: DataFrame, name: str, window_words: int, n_slots: int
) -> DataFrame:
    """Add ``_MATCHES`` as the struct column ``name``, using a join that scales to any number of ``items`` (item, text)."""
    indexed = apply_row_udf(
        partial(_index_item, window_words, n_slots), _INDEXED_ITEM, col("text")
    )
    index = materialize_with_shuffle_cleanup(
        spread(items).withColumn("indexed", indexed).select("item", "indexed.*")
    )
    windows = index.select("item", explode("windows").alias("window")).distinct()

    digest = unhex(sha2(text_bytes(), 256))
    doc_candidates = docs.select(
        *alias_columns(digest=digest, candidates=_candidates(index, n_slots))
    )
    verified = lookup_join(
        doc_candidates.select("digest", inline("candidates")),
        windows,
        "window",
        "inner",
    )
    hit_positions = flatten(
        transform("starts", lambda start: sequence(start, start + col("span") - 1))
    )
    aggregations = {
        "hit_words": array_distinct(flatten(collect_set(hit_positions))),
        "items": collect_set("item"),
    }
    matches_by_digest = materialize_with_shuffle_cleanup(
        verified.groupBy("digest").agg(*alias_columns(**aggregations))
    )

    def build_match_columns(lookup_row: Column) -> dict[str, Column]:
        sorted_arrays = {
            field: sort_array(coalesce(lookup_row[field], array()))
            for field in aggregations
        }
        return {
            name: struct(
                *alias_columns(
                    n_words=apply_row_udf(_count_words, LONG, text_bytes()),
                    **sorted_arrays
                )
            )
        }

    return with_lookup_columns(
        docs, matches_by_digest, {"digest": digest}, build_match_columns
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, name: str, window_words: int, max_bytes: int
) -> DataFrame:
    """Add the ``_MATCHES`` against the whole benchmark as the struct column ``name``."""
    items = benchmark.select(
        *alias_columns(item=text_or_empty("item_id"), text=text_bytes())
    ).filter(length("text") > 0)
    size_bytes = items.agg(F.sum(octet_length("item") + length("text"))).first()[0] or 0
    if size_bytes <= max_bytes:
        return docs.withColumn(name, _broadcast_matches(items, window_words))
    return _with_joined_matches(
        docs, items, name, window_words, min(size_bytes * _SLOTS_PER_BYTE, MAX_SLOTS)
    )


def _is_contaminated(matches: Column, min_hit_percent: int) -> Column:
    n_hit_words = size(matches.hit_words).cast("long")
    return (n_hit_words > 0) & (100 * n_hit_words >= min_hit_percent * matches.n_words)


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Match against ``benchmark`` (item_id, text) and add ``n_words``, ``hit_words``, ``items`` and ``contaminated``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased; null text has none.
    A window is ``window_words`` consecutive words of an item, or all words of a shorter item.
    ``hit_words`` holds the positions inside any occurrence of a window, and ``items`` holds the matched
    item ids as sorted strings, with a null id treated as ''. Duplicate items count once. A document is
    contaminated if it has hits and they make up at least ``min_hit_percent`` of its words.

    If the benchmark is at most ``max_broadcast_bytes``, no document is shuffled. Otherwise, a table of
    at most ``MAX_SLOTS`` bytes is broadcast and the candidates are joined, with the same result.
    """
    temp_column = temp_column_name()
    matched = _with_matches(
        docs, benchmark, temp_column, window_words, max_broadcast_bytes
    )
    columns = {field: col(temp_column)[field] for field in _MATCHES.names}
    return matched.withColumns(
        columns | {"contaminated": _is_contaminated(col(temp_column), min_hit_percent)}
    ).drop(temp_column)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows that ``with_contamination`` flags as contaminated, leaving the rest unchanged."""
    temp_column = temp_column_name()
    matched = _with_matches(
        docs, benchmark, temp_column, window_words, max_broadcast_bytes
    )
    return matched.filter(~_is_contaminated(col(temp_column), min_hit_percent)).drop(
        temp_column
    )

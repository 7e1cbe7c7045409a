"""Edit-distance similarity self-join on lines, using segment partitioning.

If a line is split into d + 1 segments, d edits leave at least one segment intact and only slightly
shifted. Each line is therefore indexed by its segments and length, and probes the index for lengths up
to d below its own with the few substrings that could match a segment (Li et al., "Pass-Join", 2011).

This holds for any segment boundaries. Lines generated from one template cause skew on their fixed
part, so oversized buckets are split again with boundaries inside the variable part. Buckets that are
still large are tiled. Candidate pairs exist only within a task, which returns one match per line.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    least,
    lit,
    median,
    octet_length,
    pmod,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from claimbook.layouts import INT, LONG, build_schema
from claimbook.llm.edit_distance import (
    MAX_SUPPORTED_EDITS,
    SIGNATURE_BITS_PER_EDIT,
    CodePointMatrix,
)
from claimbook.llm.frames import spread
from claimbook.operators.columns import alias_columns, with_columns_evaluated_once
from claimbook.operators.joins import lookup_join
from claimbook.workspace import (
    materialize_with_metrics,
    materialize_with_shuffle_cleanup,
)

LINES_PER_TILE = 4096

_CHARACTERS_PER_TILE = 2 << 20
_REFINEMENT_PASSES = 2
# Approximate sample size per bucket for choosing new segment boundaries. Affects performance only.
_LINES_PER_CHOICE = 500
_LINES_PER_COMPARISON = 256


def find_earliest_similar(
    lines: DataFrame,
    max_edits: int,
    min_length: int = 0,
    lines_per_tile: int = LINES_PER_TILE,
) -> DataFrame:
    """Return each line's earliest preceding match within ``max_edits``, if any, as (line_id, source, distance).

    ``lines`` (line_id, digest, line, place) is a materialized table of distinct lines with unique long ids,
    ideally bucketed by digest. Lines are ordered by ``place``, and ``source`` is the ``place`` of the match.
    Lines shorter than ``min_length`` characters never match.
    """
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(
            f"The number of edits must be from 0 to {MAX_SUPPORTED_EDITS}."
        )
    candidates = materialize_with_shuffle_cleanup(
        _build_candidate_buckets(
            lines.filter(F.length("line") >= min_length), max_edits
        )
    )
    with_digest = candidates.join(lines.select("line_id", "digest"), "line_id")
    entries = materialize_with_shuffle_cleanup(
        with_digest.join(lines.select("digest", "line", "place"), "digest").drop(
            "digest"
        )
    )
    is_oversized = col("members") * col("indexed_members") > lines_per_tile**2
    buckets = []
    while True:
        entries, metrics = materialize_with_metrics(
            _with_bucket_sizes(entries), crowded=count_if(is_oversized)
        )
        if not metrics["crowded"] or len(buckets) == _REFINEMENT_PASSES:
            break
        buckets.append(entries.filter(~is_oversized))
        entries = _refine_buckets(entries.filter(is_oversized), max_edits)

    tiles = _assign_tiles(
        reduce(DataFrame.unionByName, buckets, entries), lines_per_tile
    )
    match_schema = build_schema(
        line_id=LONG, source=lines.schema["place"].dataType, distance=INT
    )
    verified = spread(tiles, "tile").sortWithinPartitions("tile", "place")
    verified = verified.mapInArrow(partial(_verify_tiles, max_edits), match_schema)
    earliest = verified.groupBy("line_id").agg(
        F.min(struct("source", "distance")).alias("link")
    )
    return earliest.select("line_id", "link.*")


def _generate_probes(max_edits: int) -> Column:
    """Build the (surplus, segment, shift) probes used to find lines that are ``surplus`` characters shorter.

    Some intact segment i has at most i edits before it and the rest after it, which bounds its
    shift. A probe with zero surplus and shift is one of the line's own segments and is marked ``indexed``.
    """
    probes = [
        {
            "surplus": surplus,
            "segment": segment,
            "shift": shift,
            "indexed": surplus == shift == 0,
        }
        for surplus in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(surplus - shift) <= max_edits - segment
    ]
    return array(
        *(
            struct(*(lit(value).alias(name) for name, value in probe.items()))
            for probe in probes
        )
    )


def _even_segment_start(
    length: Column, max_edits: int, segment: Column | int
) -> Column:
    return (length.cast("long") * segment / (max_edits + 1)).cast("int")


def _bucket_key(index_key: Column, segment_start: Callable[[Column], Column]) -> Column:
    """Compute the bucket key for the row's ``probe``, using the boundaries given by ``segment_start``."""
    probe = col("probe")
    start = segment_start(probe.segment)
    stop = segment_start(probe.segment + 1)
    return xxhash64(
        index_key,
        probe.segment,
        substring("line", start + probe.shift + 1, stop - start),
    )


def _build_candidate_buckets(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the entries (key, line_id, surplus, indexed) of buckets where a probe matches another line."""
    probes = lines.withColumn("length", F.length("line")).withColumn(
        "probe", explode(_generate_probes(max_edits))
    )
    indexed_length = col("length") - col("probe.surplus")
    key = _bucket_key(
        indexed_length, partial(_even_segment_start, indexed_length, max_edits)
    )
    probes = probes.select(
        "line_id", "probe.surplus", "probe.indexed", key.alias("key")
    )
    owners = (
        probes.filter("indexed").groupBy("key").agg(F.min("line_id").alias("owner"))
    )
    hits = lookup_join(probes, owners, "key", "inner")
    # A line's probes include its own segments, so the hits cover every bucket member other than the owner.
    probe_entry = struct("line_id", "surplus", "indexed")
    owner_entry = struct(
        *alias_columns(line_id="owner", surplus=lit(0), indexed=lit(True))
    )
    return (
        hits.filter(col("line_id") != col("owner"))
        .select("key", inline(array(probe_entry, owner_entry)))
        .distinct()
    )


def _with_bucket_sizes(entries: DataFrame) -> DataFrame:
    sizes = entries.groupBy("key").agg(
        *alias_columns(
            members=count("*").cast("double"), indexed_members=count_if("indexed")
        ),
        F.max(octet_length("line")).alias("longest"),
    )
    return lookup_join(
        entries, sizes.filter("members > 1 AND indexed_members > 0"), "key", "inner"
    )


def _refine_buckets(entries: DataFrame, max_edits: int) -> DataFrame:
    """Split each bucket using new segments that evenly divide the positions where its indexed lines differ."""
    is_sampled = pmod(xxhash64("line_id"), "indexed_members") < _LINES_PER_CHOICE
    indexed = entries.filter("indexed")
    sample = lookup_join(
        indexed,
        indexed.groupBy("key").agg(F.min("line").alias("model")),
        "key",
        "inner",
    )
    sample = sample.filter(is_sampled | (col("line") == col("model")))
    mismatches = zip_with(
        split("line", ""),
        split("model", ""),
        lambda char, model_char: char != model_char,
    )
    sample = with_columns_evaluated_once(
        sample, varying=array_compact(transform(mismatches, when))
    )
    starts = (
        _even_segment_start(size("varying"), max_edits, segment)
        for segment in range(1, max_edits + 1)
    )
    median_starts = [
        coalesce(median(get("varying", start)).cast("int"), lit(0)) for start in starts
    ]
    boundaries = sample.groupBy("key").agg(
        array(lit(0), *median_starts, F.min(F.length("line"))).alias("cuts")
    )

    probes = lookup_join(entries, boundaries, "key", "inner").withColumn(
        "probe", explode(_generate_probes(max_edits))
    )
    return probes.filter(col("probe.surplus") == col("surplus")).select(
        *("line_id", "surplus", "line", "place"),
        _bucket_key(col("key"), lambda segment: get("cuts", segment)).alias("key"),
        (col("indexed") & col("probe.indexed")).alias("indexed"),
    )


def _assign_tiles(entries: DataFrame, lines_per_tile: int) -> DataFrame:
    """Split each bucket into a grid of tiles so that every indexed line shares one tile with every probe."""
    tile_size = least(
        lit(lines_per_tile), ceil(_CHARACTERS_PER_TILE / (col("longest") + 1))
    )
    n_rows, n_columns = (
        ceil(col(size_col) / tile_size) for size_col in ("indexed_members", "members")
    )
    line_row = pmod(xxhash64("line_id"), n_rows)
    line_column = pmod(xxhash64("line_id"), n_columns)

    def build_tile(row: Column, column: Column) -> Column:
        return struct(
            xxhash64("key", row, column).alias("tile"),
            *alias_columns(
                indexed=col("indexed") & (row == line_row),
                probing=column == line_column,
            ),
        )

    column_tiles = transform(
        sequence(lit(0), n_rows - 1), lambda row: build_tile(row, line_column)
    )
    row_tiles = transform(
        sequence(lit(0), n_columns - 1), lambda column: build_tile(line_row, column)
    )
    tiles = when(
        col("indexed"),
        concat(column_tiles, F.filter(row_tiles, lambda tile: ~tile.probing)),
    ).otherwise(column_tiles)
    return entries.select("line_id", "line", "place", inline(tiles))


def _verify_tiles(
    max_edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in _regroup_by_tile(batches):
        for line_indices, source_indices, distance in _find_tile_matches(
            tile, max_edits
        ):
            columns = [
                tile["line_id"].take(line_indices),
                tile["place"].take(source_indices),
                distance.astype(np.int32),
            ]
            yield pa.record_batch(columns, ["line_id", "source", "distance"])


def _regroup_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = []
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        for start, stop in pairwise(
            [0, *np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1, len(batch)]
        ):
            if chunks and chunks[0]["tile"][0] != batch["tile"][start]:
                yield pa.concat_batches(chunks)
                chunks = []
            chunks.append(batch[start:stop])
    if chunks:
        yield pa.concat_batches(chunks)


def _find_tile_matches(
    tile: pa.RecordBatch, max_edits: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Match each line of a sorted tile to the earliest preceding line within ``max_edits``."""
    lines = CodePointMatrix(tile["line"].to_pylist())
    signatures = lines.signatures()
    indexed, probing = (
        tile[role].to_numpy(zero_copy_only=False) for role in ("indexed", "probing")
    )
    # When many lines are similar, nearly all match one of the first few and skip further comparisons.
    unmatched = np.arange(1, len(tile))
    start = 0
    stop = _LINES_PER_COMPARISON // 8
    while unmatched.size:
        targets = unmatched[:, None]
        sources = np.arange(start, min(stop, len(tile)))
        is_candidate = (targets > sources) & (
            (indexed[targets] & probing[sources])
            | (probing[targets] & indexed[sources])
        )
        is_candidate &= (
            np.bitwise_count(signatures[targets] ^ signatures[sources])
            <= SIGNATURE_BITS_PER_EDIT * max_edits
        )
        if is_candidate.any():
            row, column = np.divmod(np.flatnonzero(is_candidate), len(sources))
            distance = lines.distances(sources[column], unmatched[row], max_edits)
            matches = np.flatnonzero((distance > 0) & (distance <= max_edits))
            matched_rows, first_match = np.unique(row[matches], return_index=True)
            if matched_rows.size:
                yield unmatched[matched_rows], sources[
                    column[matches[first_match]]
                ], distance[matches[first_match]]
            unmatched = np.delete(unmatched, matched_rows)
        unmatched = unmatched[unmatched > stop]
        start = stop
        stop = stop + _LINES_PER_COMPARISON

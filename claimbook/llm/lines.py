"""Line deduplication: remove exact and near duplicates of earlier lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    first,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from claimbook.llm.edit_join import LINES_PER_TILE, find_earliest_similar
from claimbook.llm.frames import (
    document_key,
    temp_column_name,
    text_or_empty,
    with_derived_columns,
    with_lookup_columns,
)
from claimbook.operators.columns import alias_columns
from claimbook.operators.joins import lookup_join
from claimbook.workspace import materialize_bucketed

MAX_EDITS = 2
MIN_NEAR_LENGTH = 20


def find_duplicate_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_near_length: int = MIN_NEAR_LENGTH,
    lines_per_tile: int = LINES_PER_TILE,
) -> DataFrame:
    """Return duplicates of earlier lines as (doc_id, variant, line_no, source_id, source_line_no, distance).

    Lines are split on line feeds, numbered from zero, and ordered by document and then line number. Two
    lines are duplicates if they are equal, or if both have at least ``min_near_length`` characters and are
    within ``max_edits`` edits; in shorter lines a few edits change the meaning. Blank lines are ignored.
    The source is the earliest matching line in the input, even if that line is itself a duplicate.
    """
    numbered_lines = docs.select(
        *alias_columns(**document_key(), text=text_or_empty())
    ).select(
        "doc_id", "variant", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    occurrences = numbered_lines.filter(col("line").rlike(r"\S")).select(
        "line",
        *alias_columns(
            digest=unhex(sha2("line", 256)),
            place=struct("doc_id", "variant", "line_no"),
        )
    )
    distinct_lines = materialize_bucketed(
        occurrences.groupBy("digest")
        .agg(
            *alias_columns(line=first("line"), place=F.min("place"), copies=count("*"))
        )
        .withColumn("line_id", monotonically_increasing_id()),
        "digest",
    )
    near_duplicates = find_earliest_similar(
        distinct_lines, max_edits, min_near_length, lines_per_tile
    )

    # Join back to the occurrences by digest only, to avoid shuffling the line text again.
    sources = (
        distinct_lines.join(near_duplicates, "line_id", "left")
        .filter((col("copies") > 1) | isnotnull("source"))
        .select(
            "digest",
            *alias_columns(
                source=coalesce("source", "place"),
                distance=coalesce("distance", lit(0)),
            )
        )
    )
    duplicates = lookup_join(occurrences, sources, "digest", "inner").filter(
        "place > source"
    )
    return duplicates.select(
        "place.*",
        *alias_columns(source_id="source.doc_id", source_line_no="source.line_no"),
        "distance"
    )


def remove_lines(
    docs: DataFrame, duplicates: DataFrame, report_as: str = "removed_lines"
) -> DataFrame:
    """Remove ``duplicates`` from each ``text`` and list their sorted line numbers in the ``report_as`` column.

    No rows are dropped. A text with no removed lines is unchanged, including null.
    """
    per_document = duplicates.groupBy("doc_id", "variant").agg(
        sort_array(collect_set("line_no")).alias("lines")
    )
    annotated = with_lookup_columns(
        docs,
        per_document,
        document_key(),
        lambda match: {report_as: coalesce(match.lines, array())},
    )

    def rebuild_text(lines: Column) -> dict[str, Column]:
        retained_line_nos = array_except(sequence(lit(0), size(lines) - 1), report_as)
        cleaned_text = array_join(
            transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )
        return {"text": when(size(report_as) > 0, cleaned_text).otherwise(col("text"))}

    return with_derived_columns(annotated, split("text", "\n"), rebuild_text)


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_near_length: int = MIN_NEAR_LENGTH
) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines`` and drop documents that become blank. Adds no columns."""
    removed_col = temp_column_name()
    cleaned = remove_lines(
        docs,
        find_duplicate_lines(docs, max_edits, min_near_length),
        report_as=removed_col,
    )
    return cleaned.filter((size(removed_col) == 0) | col("text").rlike(r"\S")).drop(
        removed_col
    )

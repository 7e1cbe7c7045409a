"""Parse semicolon-delimited text from a binary column, with record numbers and a status per file.

Spark's CSV source cannot read from a binary column or a ZIP, number a file's records, or reject
an entire file, so ``text_blocks`` does the parsing. The task that reads a file only decompresses
it and splits it into blocks. The blocks are shuffled directly into the parsing stage, and the
statuses and record numbers of multi-block files are merged afterwards.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_prepend,
    bool_or,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    lit,
    min_by,
    posexplode_outer,
    size,
    when,
)

from claimbook.functions.text import null_if_empty
from claimbook.operators.joins import lookup_join
from claimbook.sources.text_blocks import (
    BLOCK_SCHEMA,
    OK,
    PARSED_BLOCK_SCHEMA,
    TextFormat,
    split_files_into_blocks,
    parse_blocks,
)
from claimbook.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

# Parse error statuses, most severe first. A failure to open the file takes precedence over all of them.
TEXT_PROBLEMS = ("bad_encoding", "missing_header", "long_record")


class ScanResult(NamedTuple):
    """``files``: source, encoding, status, header and record_count of every file.

    ``records``: source, encoding, record_no, width and the format's columns, for valid files only.
    """

    files: DataFrame
    records: DataFrame


def scan_text(
    files_df: DataFrame, text_format: TextFormat, keep: Column | None = None
) -> ScanResult:
    """Parse the files (source, encoding, content) in one pass, filtering records by the ``keep`` predicate."""
    is_summary = isnotnull("status")
    is_record = col("record_no") > 0
    is_first_summary = is_summary & (col("block_no") == 0)
    blocks_df = files_df.mapInArrow(
        lambda batches: split_files_into_blocks(batches, text_format), BLOCK_SCHEMA
    )
    # Parsing costs far more per byte than a shuffle, so rebalance the blocks across partitions first.
    parsed_df = blocks_df.hint("rebalance", "source", "block_no")
    parsed_df = parsed_df.mapInArrow(
        lambda batches: parse_blocks(batches, text_format), PARSED_BLOCK_SCHEMA
    )
    exploded_df, metrics = materialize_with_metrics(
        _explode_blocks(parsed_df, text_format, keep),
        files=count_if(is_first_summary),
        skipped=count_if(is_first_summary & (col("status") != OK)),
        recoded=count_if(is_first_summary & (col("encoding") != "utf-8")),
        split=bool_or("is_split"),
    )
    level = (
        logging.WARNING if metrics["skipped"] or metrics["recoded"] else logging.INFO
    )
    log.log(
        level,
        "Opened %(files)d files: %(skipped)d were unreadable and %(recoded)d needed Latin-1",
        metrics,
    )

    single_block_df = exploded_df.filter(~col("is_split"))
    multi_block_df = exploded_df.filter("is_split")
    summaries_df = single_block_df.filter(is_summary)
    records_df = single_block_df.filter(is_record)
    if metrics["split"]:
        merged = _merge_blocks(
            multi_block_df.filter(is_summary), multi_block_df.filter(is_record)
        )
        summaries_df = summaries_df.unionByName(merged.files)
        records_df = records_df.unionByName(merged.records)
    return ScanResult(
        summaries_df.select("source", "encoding", "status", "header", "record_count"),
        records_df.select(
            "source", "encoding", "record_no", "width", *text_format.columns
        ),
    )


def _explode_blocks(
    blocks_df: DataFrame, text_format: TextFormat, keep: Column | None
) -> DataFrame:
    """Explode each block into a summary row (record 0) and one row per record that matches ``keep``."""
    widths = array_prepend("widths", lit(None).cast("int"))
    df = blocks_df.select("*", posexplode_outer(widths).alias("position", "width"))
    record_no = coalesce("position", lit(0))
    summary = {
        "status": col("status"),
        "header": col("header"),
        "record_count": size("widths").cast("long"),
    }
    values = (
        get(get("columns", index), record_no - 1)
        for index in range(len(text_format.columns))
    )
    df = df.select(
        *("source", "encoding", "is_split", "block_no", "width"),
        *(when(record_no == 0, column).alias(name) for name, column in summary.items()),
        record_no.cast("long").alias("record_no"),
        *(
            null_if_empty(value).alias(name)
            for name, value in zip(text_format.columns, values)
        ),
    )
    return df if keep is None else df.filter((col("record_no") == 0) | keep)


def _merge_blocks(summaries_df: DataFrame, records_df: DataFrame) -> ScanResult:
    """Assign each multi-block file its most severe block status and renumber its records sequentially."""
    file_window = Window.partitionBy("source")
    severity_rank = array_position(lit([*TEXT_PROBLEMS, OK]), col("status"))
    cumulative_count = F.sum("record_count").over(file_window.orderBy("block_no"))
    blocks_df = summaries_df.withColumns(
        {
            "status": min_by("status", severity_rank).over(file_window),
            "offset": cumulative_count - col("record_count"),
            "record_count": F.sum("record_count").over(file_window),
        }
    )
    offsets_df = blocks_df.filter(col("status") == OK).select(
        "source", "block_no", "offset"
    )
    records_df = lookup_join(records_df, offsets_df, ["source", "block_no"], "inner")
    return ScanResult(
        blocks_df.filter(col("block_no") == 0).drop("offset"),
        records_df.withColumn("record_no", col("record_no") + col("offset")).drop(
            "offset"
        ),
    )

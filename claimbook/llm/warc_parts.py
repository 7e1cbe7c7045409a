"""Split Zstandard WARC files of any size into parts that tasks can decode independently.

Spark's binary source loads a whole file into memory, so large files are streamed through the text source
instead, with the data frame magic number as the line separator. The reading task only scans frame headers.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from claimbook.layouts import BYTES, LONG, TEXT, build_schema
from claimbook.llm.frames import spread
from claimbook.llm.warc_format import DATA_FRAME, split_on_frame_boundaries

PARTS_SCHEMA = build_schema(archive=TEXT, origin=LONG, content=BYTES)

_PART_BYTES = 8 << 20
_SEPARATOR = DATA_FRAME.to_bytes(4, "little")
_FILE_READ_OPTIONS = {"pathGlobFilter": "*.warc.zst", "recursiveFileLookup": True}
# The passthrough codec stops the text source from decompressing the files itself, without their dictionaries.
_RAW_READ_OPTIONS = {
    "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
    "io.compress.passthrough.extension": ".zst",
    # The same setting, under the key used by Spark's shaded Hadoop client.
    "org.apache.hadoop.shaded.io.compress.passthrough.extension": ".zst",
    "lineSep": _SEPARATOR.decode("ISO-8859-1"),
    "encoding": "ISO-8859-1",
}


def batch_by_size(
    items: Iterable, target_size: int, get_size: Callable[..., int] = len
) -> Iterator[list]:
    """Group items into batches, yielding each once it reaches or exceeds ``target_size``. The last may be smaller."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def read_archive_parts(
    spark: SparkSession, path: str, max_unsplit_bytes: int
) -> DataFrame:
    """Read the ``*.warc.zst`` files under ``path`` as ``PARTS_SCHEMA`` rows, each a self-contained archive.

    A frame's offset in ``content`` plus ``origin`` is its offset in the file. A file of up to
    ``max_unsplit_bytes`` is read as a single part and is not shuffled.
    """
    archive_path = col("_metadata.file_path")
    file_size = col("_metadata.file_size")
    small_files = spark.read.load(path, "binaryFile", **_FILE_READ_OPTIONS).where(
        file_size <= max_unsplit_bytes
    )
    large_files = spark.read.load(
        path, "text", **_FILE_READ_OPTIONS, **_RAW_READ_OPTIONS
    ).where(file_size > max_unsplit_bytes)
    fragments = large_files.select(archive_path, file_size, col("value").cast("binary"))
    parts = fragments.mapInArrow(
        partial(_split_files, min(max_unsplit_bytes, _PART_BYTES)), PARTS_SCHEMA
    )
    return spread(parts, "archive", "origin").union(
        small_files.select(archive_path, lit(0), "content")
    )


def _restore_separators(fragments: Iterable[bytes], file_size: int) -> Iterator[bytes]:
    """Append the stripped separator to each fragment. The file size determines whether the last fragment had one."""
    for fragment in fragments:
        yield (fragment + _SEPARATOR)[:file_size]
        file_size -= len(fragment) + len(_SEPARATOR)


def _split_files(
    part_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(PARTS_SCHEMA)
    fragments = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (archive_path, file_size), rows in groupby(fragments, key=lambda row: row[:-1]):
        chunks = map(
            b"".join,
            batch_by_size(
                _restore_separators((row[-1] for row in rows), file_size), part_bytes
            ),
        )
        for base_offset, content in split_on_frame_boundaries(chunks):
            yield pa.record_batch(
                [[archive_path], [base_offset], [content]], schema=schema
            )

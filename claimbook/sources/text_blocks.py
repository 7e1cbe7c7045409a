"""Python worker code that splits semicolon-delimited files into blocks and parses the blocks into fields."""

import csv
import io
import logging
import re
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, islice, zip_longest

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from claimbook.layouts import BYTES, FLAG, INT, TEXT, extend_schema, build_schema

log = logging.getLogger(__name__)

OK = "ok"

_BLOCK_METADATA_SCHEMA = build_schema(
    source=TEXT,
    encoding=TEXT,
    is_split=FLAG,
    block_no=INT,
    status=TEXT,
    header=ArrayType(TEXT),
)
# One row per block. Here, ``status`` is set only for unreadable files and ``header`` only after the first block.
BLOCK_SCHEMA = extend_schema(_BLOCK_METADATA_SCHEMA, text=BYTES)
# ``widths`` holds the field count of each record. ``columns`` holds one list of values per selected column.
PARSED_BLOCK_SCHEMA = extend_schema(
    _BLOCK_METADATA_SCHEMA, widths=ArrayType(INT), columns=ArrayType(ArrayType(TEXT))
)

_BYTES_PER_BATCH = 2 << 20
# Matches up to the first unterminated quoted field. A quote inside an unquoted field is a literal.
_CLOSED_FIELDS = re.compile(rb'(?:[^"]++|(?<=[^;\n])"|"(?:[^"]++|"")*+")*+')
_REST_OF_QUOTED_FIELD = re.compile(rb'(?:[^"]++|"")*+"')
_EMPTY_LINES = re.compile(rb"(?:\r?\n)*+")
# The csv module ends a record at any CR, so mask lone CRs with a sentinel that cannot occur in decoded text.
_LONE_CR = re.compile("\r(?!\n)")
_HIDDEN_CR = "\ud800"


class UnreadableFileError(Exception):
    """Raised when a file's content cannot be read. The message is the file's status."""


@dataclass(frozen=True)
class TextFormat:
    """Parsing configuration for one file format.

    ``columns`` maps each output column to a header name or a field position. ``chunks`` takes a
    file's raw bytes and yields its text content in byte chunks.
    """

    columns: Mapping[str, str | int]
    chunks: Callable[[bytes | None, int], Iterator[bytes]]
    required_headers: tuple[str, ...] = ()
    reject_long_records: bool = False
    block_bytes: int = 1 << 20
    first_block_bytes: int = 8 << 20


def split_files_into_blocks(
    batches: Iterator[pa.RecordBatch], text_format: TextFormat
) -> Iterator[pa.RecordBatch]:
    """Split files (source, encoding, content) at record boundaries into ``BLOCK_SCHEMA`` rows."""
    blocks = chain.from_iterable(
        _split_file(text_format, **file) for file in _iter_rows(batches)
    )
    return _batch_blocks(
        ((block, len(block.get("text", b""))) for block in blocks), BLOCK_SCHEMA
    )


def parse_blocks(
    batches: Iterator[pa.RecordBatch], text_format: TextFormat
) -> Iterator[pa.RecordBatch]:
    """Parse ``BLOCK_SCHEMA`` rows into ``PARSED_BLOCK_SCHEMA`` rows."""
    parsed = (
        (
            (block, 0)
            if block["status"]
            else (_parse_block(text_format, **block), len(block["text"]))
        )
        for block in _iter_rows(batches)
    )
    return _batch_blocks(parsed, PARSED_BLOCK_SCHEMA)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _batch_blocks(
    sized_blocks: Iterator[tuple[dict, int]], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Combine small blocks into Arrow record batches of bounded size."""
    buffer = []
    buffered_bytes = 0
    arrow_schema = to_arrow_schema(schema)
    for block, size in sized_blocks:
        buffer.append(block)
        buffered_bytes += size + len(block["source"]) + 1
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)


def _split_file(
    text_format: TextFormat, source: str, encoding: str, content: bytes | None
) -> Iterator[dict]:
    if encoding != "utf-8":
        log.warning("Reading %s as %s", source, encoding)
    origin = {"source": source, "encoding": encoding, "is_split": False, "block_no": 0}
    try:
        blocks = split_at_record_boundaries(
            text_format.chunks(content, text_format.block_bytes), text_format
        )
        # The one-block lookahead also verifies a small file's checksum before its records are emitted.
        first_block = next(blocks, b"")
        lookahead = list(islice(blocks, 1))
        origin["is_split"] = bool(lookahead)
        yield origin | {"text": first_block}
        if lookahead:
            origin["header"] = next(
                _parse_records(first_block.decode(encoding, "replace"))
            )
        for text in chain(lookahead, blocks):
            origin["block_no"] += 1
            yield origin | {"text": text}
    except UnreadableFileError as error:
        yield _make_skipped_block(origin, str(error))


def split_at_record_boundaries(
    chunks: Iterator[bytes], text_format: TextFormat
) -> Iterator[bytes]:
    """Regroup chunks into blocks that end at a line break outside quotes, in linear time."""
    buffer = bytearray()
    scan_offset = 0
    in_quotes = False
    target_bytes = text_format.first_block_bytes
    for chunk_no, chunk in enumerate(chunks):
        chunk_start = len(buffer)
        buffer += chunk if chunk_no else chunk.removeprefix(BOM_UTF8)
        end = buffer.rfind(b"\n", chunk_start) + 1
        if end < target_bytes:
            continue
        scan_offset, in_quotes = end, _ends_in_quotes(
            buffer, scan_offset, end, in_quotes
        )
        if not in_quotes:
            if not _EMPTY_LINES.fullmatch(buffer, 0, end):
                yield bytes(buffer[:end])
                target_bytes = text_format.block_bytes
            buffer, scan_offset = buffer[end:], 0
    if buffer:
        yield bytes(buffer)


def _ends_in_quotes(
    text: bytearray, start: int, end: int, starts_in_quotes: bool
) -> bool:
    if starts_in_quotes:
        closing_match = _REST_OF_QUOTED_FIELD.match(text, start, end)
        if not closing_match:
            return True
        start = closing_match.end()
    return _CLOSED_FIELDS.match(text, start, end).end() < end


def _parse_records(text: str) -> Iterator[list[str]]:
    csv.field_size_limit(2**31 - 1)
    text, masked_count = _LONE_CR.subn(_HIDDEN_CR, text)
    records = filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=";"))
    return (
        ([field.replace(_HIDDEN_CR, "\r") for field in record] for record in records)
        if masked_count
        else records
    )


def _parse_block(
    text_format: TextFormat, text: bytes, header: list[str] | None, **origin
) -> dict:
    """Parse a block into the selected columns. If no ``header`` is given, the first record is the header."""
    try:
        records = _parse_records(text.decode(origin["encoding"]))
    except UnicodeDecodeError:
        return _make_skipped_block(origin, "bad_encoding")
    header = header or next(records, [])
    if not set(text_format.required_headers) <= set(header):
        return _make_skipped_block(origin, "missing_header")
    records = list(records)
    widths = list(map(len, records))
    if text_format.reject_long_records and max(widths, default=0) > len(header):
        return _make_skipped_block(origin, "long_record")

    positions = [
        header.index(field) if field in header else field
        for field in text_format.columns.values()
    ]
    num_fields = max(
        (position + 1 for position in positions if isinstance(position, int)), default=0
    )
    values = dict(enumerate(islice(zip_longest(*records), num_fields)))
    return origin | {
        "status": OK,
        "header": header,
        "widths": widths,
        "columns": list(map(values.get, positions)),
    }


def _make_skipped_block(origin: dict, status: str) -> dict:
    log.warning("Skipping %s: %s", origin["source"], status)
    return origin | {"status": status}

"""Read and write web archives as Zstandard WARC files on any file system that Spark supports."""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    isnull,
    length,
    regexp_replace,
    sha2,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import MapType

from claimbook import files
from claimbook.layouts import BYTES, LONG, TEXT, build_schema
from claimbook.llm.frames import text_bytes, text_or_empty
from claimbook.llm.warc_format import (
    DICTIONARY_FRAME,
    read_records,
    serialize_record,
    build_skippable_frame,
)
from claimbook.llm.warc_parts import read_archive_parts, batch_by_size
from claimbook.operators.columns import alias_columns
from claimbook.operators.joins import lookup_join
from claimbook.session import run_concurrently
from claimbook.workspace import materialize

MIN_REVISIT_BYTES = 100
TARGET_ARCHIVE_BYTES = 32 << 20
MAX_RECORD_BYTES = 1 << 30
MAX_UNSPLIT_FILE_BYTES = 128 << 20
# The WARC profile for a revisit record whose payload is identical to an earlier one.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

RECORDS_SCHEMA = build_schema(
    archive=TEXT, offset=LONG, headers=MapType(TEXT, TEXT), payload=BYTES, error=TEXT
)

_BATCH_BYTES = 4 << 20
_DICTIONARY_BYTES = 32 << 10
_SAMPLE_BYTES = 1 << 20


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
    max_unsplit_bytes: int = MAX_UNSPLIT_FILE_BYTES,
) -> DataFrame:
    """Read all ``*.warc.zst`` files under ``path`` as ``RECORDS_SCHEMA`` rows. Empty files produce no rows.

    Header names are lowercased, and a duplicate header keeps its first value. ``payload`` is the block
    without its HTTP headers. Frame checksums, required headers, lengths and declared digests are validated.
    Invalid data fails the job if ``strict`` is set, and otherwise produces a row with an ``error``.

    A file of up to ``max_unsplit_bytes`` is decoded by the task that reads it. Larger files, of any size,
    are split on frame boundaries across tasks, which requires checkpointing and shuffling their bytes.
    After a framing error, the rest of the file is skipped, or the rest of the part if the file was split.
    """
    schema = to_arrow_schema(RECORDS_SCHEMA)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            | {
                "archive": archive_path.as_py(),
                "offset": base_offset.as_py() + record["offset"],
            }
            for batch in batches
            for archive_path, base_offset, content in zip(*batch.columns)
            for record in read_records(
                memoryview(content.as_buffer()), max_record_bytes
            )
        )
        for record_batch in batch_by_size(
            records, _BATCH_BYTES, lambda record: 1000 + len(record.get("payload", b""))
        ):
            yield pa.RecordBatch.from_pylist(record_batch, schema)

    records = read_archive_parts(spark, path, max_unsplit_bytes).mapInArrow(
        decode, RECORDS_SCHEMA
    )
    error_message = format_string("%s at byte %d: %s", "archive", "offset", "error")
    return (
        records.where(assert_true(isnull("error"), error_message).isNull())
        if strict
        else records
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = TARGET_ARCHIVE_BYTES,
) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to a new ``output_dir``.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the smallest non-null page_id become responses
    and the others become revisit records. A missing url defaults to 'about:blank'. Other columns are
    ignored. Files roll over at ``archive_bytes``, and each task trains its own compression dictionary
    on its first records.
    """
    payload = col("payload")
    original_id = col("original_id")
    captures = pages.select(
        "page_id", *alias_columns(url=text_or_empty("url"), payload=text_bytes("html"))
    )
    captures = captures.withColumns(
        {"size": length(payload), "digest": sha2(payload, 256)}
    )
    originals = (
        captures.where(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(*alias_columns(original_id=F.min("page_id"), copies=count("*")))
        .where("copies > 1")
    )
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(col("page_id"))
    records = lookup_join(captures, originals, "digest").select(
        *("page_id", "url", "size", "digest"),
        *alias_columns(
            record_id=_record_id("page_id"),
            refers_to=when(is_revisit, _record_id("original_id")),
        ),
        when(is_revisit, b"").otherwise(payload).alias("payload"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    archives = records.mapInArrow(
        partial(_pack_archives, date, archive_bytes), build_schema(archive=BYTES)
    )

    # The text sink writes bytes unchanged and commits each task once, which makes retries safe. Its
    # required line separator is set to an empty skippable frame, and the file extension is fixed afterwards.
    writer = archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(
        output_dir, compression="none", lineSep=build_skippable_frame().decode()
    )
    spark = pages.sparkSession
    stems = [
        f"{output_dir}/{name.removesuffix('.txt')}"
        for name in files.names_in(spark, output_dir)
        if name.endswith(".txt")
    ]
    run_concurrently(
        spark,
        *(
            partial(files.rename, spark, f"{stem}.txt", f"{stem}.warc.zst")
            for stem in stems
        ),
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return (page_id, payload_bytes, payload_digest, record_type, refers_to) per record from ``write_archives``.

    Size and SHA-256 are computed from the decoded payload. A revisit uses the payload of the response
    it refers to, and gets nulls if that response is not in ``records``.
    """
    headers = col("headers")
    entries = materialize(
        records.select(
            *alias_columns(
                page_id=headers["page-id"].try_cast("long"),
                record_type=headers["warc-type"],
            ),
            *alias_columns(
                payload_bytes=length("payload").cast("long"),
                payload_digest=sha2("payload", 256),
            ),
            coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response"
            ),
        )
    )
    responses = entries.where(col("record_type") == "response").withColumnRenamed(
        "page_id", "owner"
    )
    references = entries.select("page_id", "record_type", "response")
    resolved = lookup_join(
        references, responses.drop("record_type").distinct(), "response"
    )
    refers_to = when(col("record_type") == "revisit", col("owner"))
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        refers_to.alias("refers_to"),
    )


def _record_id(page_id_col: str) -> Column:
    """Derive a version 8 UUID from the page id and digest, so a revisit can compute its response's id without a lookup."""
    hex_digest = sha2(concat_ws(":", page_id_col, "digest"), 256)
    return regexp_replace(
        hex_digest, "(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _serialize_page(date: str, page: dict) -> bytes:
    headers = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], safe="%:/?#[]@!$&'()*+,;=")
        or "about:blank",
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Refers-To": page["refers_to"],
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if page["refers_to"] else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return serialize_record(headers, http_headers.encode() + page["payload"])


def _pack_archives(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize and compress a partition's pages into complete archives, one per output row."""
    records = (
        _serialize_page(date, page) for batch in batches for page in batch.to_pylist()
    )
    sample = next(batch_by_size(records, _SAMPLE_BYTES), [])
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, sample, k=256, d=8)
        dictionary_frame = build_skippable_frame(
            zstandard.compress(dictionary.as_bytes()), DICTIONARY_FRAME
        )
    except zstandard.ZstdError:
        # Training fails with too few records, and the format allows files without a dictionary.
        dictionary, dictionary_frame = None, b""
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    frames = map(compressor.compress, chain(sample, records))
    for frame_batch in batch_by_size(frames, archive_bytes):
        yield pa.record_batch({"archive": [b"".join([dictionary_frame, *frame_batch])]})

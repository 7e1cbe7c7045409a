"""Read ZIP archives of quarterly statements. Invalid archives are reported without failing the scan."""

import io
import logging
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType

from claimbook.functions.accounts import is_claims_title
from claimbook.functions.amounts import statement_balance
from claimbook.functions.links import base_name
from claimbook.functions.text import null_if_empty, trimmed
from claimbook.layouts import LONG, STAGED_HEADERS, TEXT, build_schema
from claimbook.operators.joins import lookup_join
from claimbook.sources.delimited import ScanResult, scan_text
from claimbook.sources.text_blocks import OK, TextFormat, UnreadableFileError

log = logging.getLogger(__name__)

# Maps each statement column to its header in the published files.
STATEMENT_HEADERS = {
    "data_str": "DATA",
    "reg_ans": "REG_ANS",
    "cd_conta_contabil": "CD_CONTA_CONTABIL",
    "descricao": "DESCRICAO",
    "vl_saldo_inicial": "VL_SALDO_INICIAL",
    "vl_saldo_final": "VL_SALDO_FINAL",
}
DATA_SUFFIXES = (".csv", ".xlsx")

# Exceptions raised by the zipfile module on corrupt, encrypted or unsupported input.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_MEMBERS_TYPE = ArrayType(
    build_schema(member_name=TEXT, size_bytes=LONG, is_data_member=BooleanType())
)


def _open_archive(content: bytes | None) -> zipfile.ZipFile:
    try:
        return zipfile.ZipFile(io.BytesIO(content or b""))
    except _ZIP_ERRORS as error:
        raise UnreadableFileError("not_zip") from error


def _find_data_member(archive: zipfile.ZipFile) -> zipfile.ZipInfo | None:
    members = archive.infolist()
    return next(
        (
            member
            for member in members
            if member.filename.lower().endswith(DATA_SUFFIXES)
        ),
        None,
    )


def _unpack(content: bytes | None, chunk_bytes: int) -> Iterator[bytes]:
    archive = _open_archive(content)
    member = _find_data_member(archive)
    if member is None:
        raise UnreadableFileError("no_member")
    if member.filename.lower().endswith(".xlsx"):
        raise UnreadableFileError("workbook")
    try:
        with archive.open(member) as stream:
            while chunk := stream.read(chunk_bytes):
                yield chunk
    except _ZIP_ERRORS as error:
        raise UnreadableFileError("damaged") from error


STATEMENT_FORMAT = TextFormat(
    columns=STATEMENT_HEADERS,
    chunks=_unpack,
    required_headers=(STATEMENT_HEADERS["descricao"],),
    reject_long_records=True,
)
BATCH_FORMAT = TextFormat(
    columns=STAGED_HEADERS,
    chunks=_unpack,
    required_headers=(STAGED_HEADERS["reg_ans"], STAGED_HEADERS["valor_despesas"]),
    reject_long_records=True,
)


def _to_scan_input(archives: DataFrame) -> DataFrame:
    return archives.select(
        col("url").alias("source"),
        lit("utf-8").alias("encoding"),
        col("zip_bytes").alias("content"),
    )


def scan_batches(archives: DataFrame) -> ScanResult:
    """Extract staged batches from archives (url, zip_bytes), reading all fields as strings by header name."""
    return scan_text(_to_scan_input(archives), BATCH_FORMAT)


def scan_archives(
    archives: DataFrame, text_format: TextFormat = STATEMENT_FORMAT
) -> ScanResult:
    """Extract each archive (url, zip_bytes) once, returning its status and claims records."""
    return scan_text(
        _to_scan_input(archives), text_format, keep=is_claims_title("descricao")
    )


def extract_expense_lines(scan: ScanResult) -> DataFrame:
    """Return the claims lines from all valid archives, with parsed balances and source metadata."""
    return scan.records.select(
        col("source").alias("url"),
        "record_no",
        base_name("source").alias("source_file"),
        "data_str",
        "reg_ans",
        "cd_conta_contabil",
        trimmed("descricao").alias("descricao"),
        statement_balance("vl_saldo_inicial").alias("vl_saldo_inicial"),
        statement_balance("vl_saldo_final").alias("vl_saldo_final"),
    )


def get_archive_statuses(scan: ScanResult) -> DataFrame:
    """Return each archive's status: 'ok', or the first error that prevents ingestion."""
    status = when(col("status") == "missing_header", "no_description").otherwise(
        col("status")
    )
    is_ok = col("status") == OK
    return scan.files.select(
        col("source").alias("url"),
        status.alias("status"),
        when(is_ok, transform("header", lambda name: null_if_empty(name))).alias(
            "header_names"
        ),
        when(is_ok, col("record_count")).alias("records"),
    )


def skipped_archives(scan: ScanResult) -> DataFrame:
    """Return the URL and failure status of each archive skipped because of an error."""
    return get_archive_statuses(scan).where(col("status") != OK).select("url", "status")


def audit_archives(scan: ScanResult) -> DataFrame:
    """Return the archive statuses, with a claims record count for each valid archive."""
    counts = scan.records.groupBy(col("source").alias("url")).agg(
        count("*").alias("claims")
    )
    expense_records = when(col("status") == OK, coalesce("claims", lit(0)))
    return (
        lookup_join(get_archive_statuses(scan), counts, "url")
        .withColumn("expense_records", expense_records)
        .drop("claims")
    )


def _list_members(urls: pa.Array, contents: pa.Array) -> pa.Array:
    def read_zip_directory(url: str, content: bytes | None) -> list[tuple]:
        try:
            archive = _open_archive(content)
        except UnreadableFileError:
            log.warning("Cannot list %s: no readable ZIP directory", url)
            return []
        data_member = _find_data_member(archive)
        return [
            (member.filename, member.file_size, member is data_member)
            for member in archive.infolist()
        ]

    listings = [
        read_zip_directory(url.as_py(), content.as_py())
        for url, content in zip(urls, contents)
    ]
    return pa.array(listings, to_arrow_type(_MEMBERS_TYPE))


def list_members(archives: DataFrame) -> DataFrame:
    """List the entries in each archive's ZIP directory without extracting them."""
    members = arrow_udf(_list_members, _MEMBERS_TYPE)("url", "zip_bytes")
    entries = archives.select("url", posexplode(members).alias("position", "member"))
    return entries.select("url", (col("position") + 1).alias("member_no"), "member.*")

"""Readers for raw operator register files, encoded as UTF-8 or Latin-1."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, is_valid_utf8, lit, when

from claimbook.layouts import REGISTER_FIELDS
from claimbook.sources.delimited import scan_text
from claimbook.sources.text_blocks import TextFormat, UnreadableFileError

# Maps each register column used for enrichment to its CSV header.
ENRICHMENT_HEADERS = {
    "registro_operadora": "REGISTRO_OPERADORA",
    "cnpj": "CNPJ",
    "razao_social": "Razao_Social",
    "modalidade": "Modalidade",
    "uf": "UF",
}


def _iter_chunks(content: bytes | None, chunk_bytes: int) -> Iterator[bytes]:
    if content is None:
        raise UnreadableFileError("no_content")
    for start in range(0, len(content), chunk_bytes):
        yield content[start : start + chunk_bytes]


ENRICHMENT_FORMAT = TextFormat(
    columns=ENRICHMENT_HEADERS,
    chunks=_iter_chunks,
    required_headers=tuple(ENRICHMENT_HEADERS.values()),
)
STAGING_FORMAT = TextFormat(
    columns={name: position for position, name in enumerate(REGISTER_FIELDS)},
    chunks=_iter_chunks,
)


def _to_scan_input(register_files_df: DataFrame, encoding: Column) -> DataFrame:
    return register_files_df.select(
        col("file_name").alias("source"),
        encoding.alias("encoding"),
        col("csv_bytes").alias("content"),
    )


def scan_register(
    register_files_df: DataFrame, text_format: TextFormat = ENRICHMENT_FORMAT
) -> DataFrame:
    """Read the enrichment columns by header, falling back to Latin-1 for files that are not valid UTF-8."""
    is_utf8 = is_valid_utf8(col("csv_bytes").cast("string"))
    files_df = _to_scan_input(
        register_files_df, when(~is_utf8, "latin-1").otherwise("utf-8")
    )
    return scan_text(files_df, text_format).records.select(
        col("source").alias("file_name"),
        "record_no",
        col("encoding").alias("file_encoding"),
        *ENRICHMENT_HEADERS,
    )


def stage_register(
    register_files_df: DataFrame, text_format: TextFormat = STAGING_FORMAT
) -> DataFrame:
    """Read all 20 fields by position, rejecting non-UTF-8 files and records with the wrong field count."""
    has_expected_width = col("width") == len(REGISTER_FIELDS)
    scan = scan_text(
        _to_scan_input(register_files_df, lit("utf-8")),
        text_format,
        keep=has_expected_width,
    )
    return scan.records.select(
        col("source").alias("file_name"), "record_no", *REGISTER_FIELDS
    )

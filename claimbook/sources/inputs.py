"""Resolve a job's input tables by name in one or more directories, using the first match.

Supported table layouts:

* ``<name>.parquet``, a Parquet file or directory;
* ``<name>``, written by another job, so that one job's output directory can be the next one's input;
* for archives, register files, and staged, enriched or clean expenses, a plain directory ``<name>`` of raw files.
"""

import hashlib
from collections.abc import Sequence
from contextlib import suppress
from os import PathLike

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from claimbook import files
from claimbook.errors import JobError, MissingInputError
from claimbook.functions.amounts import parse_staged_amount
from claimbook.layouts import INPUT_SCHEMAS, STAGED_HEADERS, TIME
from claimbook.operators.columns import remove_merge_suffixes
from claimbook.sources.archives import scan_batches
from claimbook.sources.outputs import TABLE_CONFIGS, Outputs
from claimbook.sources.tables import CSV_OPTIONS, Table

Folders = str | Sequence[str]

# Glob patterns for the inputs that may be plain directories of raw files.
RAW_FILE_GLOBS = {
    "statement_archives": "*.[zZ][iI][pP]",
    "register_files": "*.[cC][sS][vV]",
    **dict.fromkeys(("staged_expenses", "enriched", "clean"), "*.[cC][sS][vV]{,.gz}"),
}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_SCHEMAS = {
    name: config["schema"] for name, config in TABLE_CONFIGS.items()
} | INPUT_SCHEMAS


def _locate_input(spark: SparkSession, data_dir: Folders, name: str) -> str | Table:
    for directory in map(
        str, [data_dir] if isinstance(data_dir, str | PathLike) else data_dir
    ):
        if files.exists(spark, f"{directory}/{name}.parquet"):
            return f"{directory}/{name}.parquet"
        output_table = Outputs(spark, directory).table(name, schema=_SCHEMAS[name])
        if output_table.exists():
            return output_table
        raw_table = Table(spark, f"{directory.rstrip('/')}/{name}")
        if (
            name in RAW_FILE_GLOBS
            and files.exists(spark, raw_table.path)
            and not raw_table.was_begun()
        ):
            return raw_table.path
    raise MissingInputError(f"The input table {name} is missing from {data_dir}.")


def _load_input(
    reader: DataFrameReader | DataStreamReader, name: str, path: str
) -> DataFrame:
    schema = _SCHEMAS[name]
    if not path.endswith(f"/{name}"):
        return reader.schema(schema).parquet(path)
    reader = reader.options(
        recursiveFileLookup=True, pathGlobFilter=RAW_FILE_GLOBS[name]
    )
    if name == "staged_expenses":
        # Columns are matched by position, regardless of the header names.
        return reader.schema(schema).options(**CSV_OPTIONS).csv(path)
    raw_df = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(path)
    timestamp_cols = (
        [col("modificationTime").cast(TIME)] if "fetched_at" in schema.names else []
    )
    return raw_df.select("path", *timestamp_cols, "content").toDF(*schema.names)


def read_input(spark: SparkSession, data_dir: Folders, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    source = _locate_input(spark, data_dir, name)
    if isinstance(source, Table):
        return source.read()
    if name in ("enriched", "clean"):
        return read_stage_file(spark, source, name)
    df = _load_input(spark.read, name, source)
    if (
        source.endswith("/staged_expenses")
        and (archives_df := read_zip_folder(spark, source)).inputFiles()
    ):
        return df.union(scan_batches(archives_df).records.select(*df.columns))
    return df


def read_zip_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read the ZIP files in a directory as (url, zip_bytes)."""
    if not files.exists(spark, directory):
        raise MissingInputError(f"The folder {directory} does not exist.")
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=RAW_FILE_GLOBS["statement_archives"]
    )
    return (
        reader.format("binaryFile")
        .load(directory)
        .select("path", "content")
        .toDF("url", "zip_bytes")
    )


def read_stage_file(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read externally produced 'enriched' or 'clean' rows from Parquet or semicolon-delimited CSV.

    Columns are matched case-insensitively by schema name or by interchange header. Merge suffixes
    are removed: ``_y`` columns are dropped and ``_x`` is stripped.
    """
    if not files.exists(spark, path):
        raise MissingInputError(f"The {name} rows are missing from {path}.")
    try:
        csv_reader = spark.read.options(
            **CSV_OPTIONS, pathGlobFilter=RAW_FILE_GLOBS[name]
        )
        df = remove_merge_suffixes(
            spark.read.parquet(path)
            if path.endswith(".parquet")
            else csv_reader.csv(path)
        )
    except (PySparkException, Py4JJavaError) as error:
        raise JobError(f"The {name} rows in {path} are unreadable.") from error
    header_to_column = {
        header.lower(): column for column, header in STAGED_HEADERS.items()
    }
    df = df.toDF(
        *(header_to_column.get(column.lower(), column.lower()) for column in df.columns)
    )
    if name == "clean" and (
        amount_cols := [
            column for column in ("valor", "valor_despesas") if column in df.columns
        ]
    ):
        is_string = dict(df.dtypes)[amount_cols[0]] == "string"
        df = df.withColumn(
            "valor",
            parse_staged_amount(amount_cols[0]) if is_string else col(amount_cols[0]),
        )
    if missing_cols := [
        column for column in _SCHEMAS[name].names if column not in df.columns
    ]:
        raise JobError(
            f"The {name} rows in {path} are unreadable: they lack {', '.join(missing_cols)}."
        )
    return df.select(
        *(col(field.name).try_cast(field.dataType) for field in _SCHEMAS[name])
    )


def read_inputs(spark: SparkSession, data_dir: Folders, *names: str) -> list[DataFrame]:
    """Read several input tables, failing fast if any is missing."""
    return [read_input(spark, data_dir, name) for name in names]


def read_warehouse(spark: SparkSession, data_dir: Folders) -> list[DataFrame]:
    """Read the fact table and the operator dimension."""
    return read_inputs(spark, data_dir, "fact_expenses", "dim_operators")


def register_views(spark: SparkSession, data_dir: Folders) -> None:
    """Register every source or output table in the directories as a temporary view for ``spark.sql``."""
    for name in _SCHEMAS:
        with suppress(MissingInputError):
            read_input(spark, data_dir, name).createOrReplaceTempView(name)


def stream_input(
    spark: SparkSession,
    data_dir: Folders,
    name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a source table as a file stream with its declared schema, processing each file once."""
    path = _locate_input(spark, data_dir, name)
    if isinstance(path, Table):
        raise MissingInputError(
            f"Only delivered files can be streamed, not the written table {path.path}."
        )
    if not files.is_directory(spark, path):
        # The file source only accepts directories and globs, so express a single file as a glob.
        directory, _, file_name = path.rpartition("/")
        path = f"{directory}/{{{file_name}}}"
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load_input(reader, name, path)


def compute_token(*parts: object) -> str:
    """Return a short hash of the given versions and settings."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def compute_input_token(spark: SparkSession, data_dir: Folders, *names: str) -> str:
    """Return a fingerprint of the current state of the given inputs.

    Jobs use it as an idempotency token: a restart on the same inputs skips completed stages, and
    changed inputs start a new run.
    """
    sources = [_locate_input(spark, data_dir, name) for name in names]
    return compute_token(
        *(
            (
                source.version()
                if isinstance(source, Table)
                else files.get_path_fingerprint(spark, source)
            )
            for source in sources
        )
    )

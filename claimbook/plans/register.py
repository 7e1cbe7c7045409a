"""Jobs that ingest, validate and deduplicate the register of active operators."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from claimbook.functions.amounts import zero_if_null
from claimbook.operators import register, similarity
from claimbook.sources import register_files
from claimbook.sources.inputs import Folders, read_input
from claimbook.sources.outputs import Outputs
from claimbook.workspace import observe_metrics

log = logging.getLogger(__name__)


def register_file_scan(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Read the five enrichment columns from the register files by header name.

    Files that are not valid UTF-8 fall back to Latin-1. These files, and those skipped for a missing
    header, are logged by the task that reads them.
    """
    return register_files.scan_register(read_input(spark, data_dir, "register_files"))


def register_staging_load(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Load the UTF-8 register files into ``register_staging`` by field position, with all columns as strings."""
    records = register_files.stage_register(
        read_input(spark, data_dir, "register_files")
    )
    return Outputs(spark, output_dir).publish("register_staging", records)


def register_dedup(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Deduplicate the register, keeping each operator's first record and counting its distinct versions."""
    return register.deduplicate(read_input(spark, data_dir, "register_rows"))


def tax_id_check(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Validate every registered CNPJ before and after zero-padding, and write the results to ``tax_id_checks``."""

    def pass_rate(flag_col: str) -> Column:
        return zero_if_null(avg(col(flag_col).cast("int")) * 100)

    checks = register.check_tax_ids(read_input(spark, data_dir, "register_rows"))
    checks, observation = observe_metrics(
        checks, before=pass_rate("valid_as_given"), after=pass_rate("valid_padded")
    )
    published_checks = Outputs(spark, output_dir).publish("tax_id_checks", checks)
    log.info(
        "%(before).1f%% of the tax ids pass as given, and %(after).1f%% after padding",
        observation.get,
    )
    return published_checks


def operator_groups(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Group operators into connected components linked by a shared company, email or phone number."""
    return register.find_ownership_groups(read_input(spark, data_dir, "register_rows"))


def similar_operator_names(
    spark: SparkSession, data_dir: Folders, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of potentially duplicate operators by fuzzy matching their legal names.

    Case, accents, spaces and punctuation are ignored. Similarity scores are exact. The false negative
    rate is 1 in 200 for pairs right at the threshold, and zero for identical names.
    """
    return similarity.find_similar_operators(
        read_input(spark, data_dir, "dim_operators"), threshold
    )

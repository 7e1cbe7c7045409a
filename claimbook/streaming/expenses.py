"""Streaming consolidation, validation and monitoring of expense lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    isnull,
    sequence,
    sha2,
    struct,
    to_date,
    to_json,
    unhex,
    when,
)

from claimbook.functions.accounts import is_claims_title
from claimbook.functions.amounts import parse_ptbr_amount, total
from claimbook.functions.dates import iso_date, quarter_start
from claimbook.operators import consolidation, validation
from claimbook.operators.columns import alias_columns
from claimbook.operators.register import get_first_listings
from claimbook.plans.batches import (
    read_clean_and_quarantine,
    write_clean_and_quarantine,
)
from claimbook.session import create_isolated_session
from claimbook.sources.inputs import Folders, read_input, stream_input
from claimbook.sources.outputs import Outputs
from claimbook.streaming.batches import process_available_batches


def stream_consolidate(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate non-zero claims lines into ``distinct_lines``, no matter how late duplicates arrive.

    The state store keeps a hash of every line, so a batch costs one lookup per incoming line,
    regardless of table size.
    """
    outputs = Outputs(spark, output_dir)
    table = outputs.table("distinct_lines")

    def append_batch(batch_df: DataFrame, token: str) -> None:
        if table.holds(token):
            # The rows were committed before the restart, but the batch must still run to update the state store.
            batch_df.write.format("noop").mode("overwrite").save()
        table.append(
            batch_df.withColumn("quarter_start", quarter_start("data_ref")), token
        )

    claims_df = consolidation.extract_claims_lines(
        stream_input(spark, data_dir, "statement_lines", files_per_batch)
    )
    digest = unhex(sha2(to_json(struct(*consolidation.DEDUP_KEY)), 256)).alias("digest")
    deduplicated_df = (
        consolidation.drop_zero_balances(claims_df)
        .select(*consolidation.DEDUP_KEY, digest)
        .dropDuplicates(["digest"])
    )
    process_available_batches(deduplicated_df, outputs, "lines", append_batch)
    return table.read().drop("quarter_start")


def stream_quality_gate(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich and validate staged rows as they arrive, appending each to ``clean`` or ``quarantine``.

    Returns row counts and total amounts for both tables by state (UF) and validation errors. A restart
    reuses the interrupted run's register snapshot, so validation results are unaffected.
    """
    staged_df = stream_input(spark, data_dir, "staged_expenses", files_per_batch)
    outputs = Outputs(spark, output_dir)
    register_table = outputs.table("gate_register")

    def route_batch(batch_df: DataFrame, token: str) -> None:
        write_clean_and_quarantine(
            validation.enrich(batch_df, register_table.read()),
            outputs,
            token,
            append=True,
        )

    if not register_table.exists() or outputs.has_finished(
        f"gate-{register_table.version()}"
    ):
        register_table.replace(
            get_first_listings(read_input(spark, data_dir, "register_rows"))
        )
    process_available_batches(staged_df, outputs, "quality-gate", route_batch)
    outputs.finish(f"gate-{register_table.version()}")

    destination = (
        when(col("is_valid"), "clean").otherwise("quarantine").alias("destination")
    )
    grouped = read_clean_and_quarantine(outputs).groupBy(
        "uf", "validation_errors", destination
    )
    return grouped.agg(*alias_columns(row_count=count("*"), total=total("valor")))


def stream_arrival_monitor(
    spark: SparkSession,
    data_dir: Folders,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    period_days: int = 7,
) -> DataFrame:
    """Update ``arrival_metrics`` with the volume and quality of lines received per ``period_days`` sliding window.

    The state is one row of counts per day. Daily aggregates, rather than lines, are exploded into windows.
    """
    count_exprs = {
        "line_count": count("*"),
        "expense_lines": count_if(is_claims_title("descricao")),
        "bad_dates": count_if(iso_date("data_str").isNull()),
        "bad_amounts": count_if(parse_ptbr_amount("vl_saldo_final").isNull()),
        "missing_ids": count_if(isnull("reg_ans")),
    }
    outputs = Outputs(spark, output_dir)
    table = outputs.table("arrival_metrics")

    def publish_metrics(batch_df: DataFrame, token: str) -> None:
        period_starts = explode(sequence(date_sub("day", period_days - 1), "day"))
        grouped = batch_df.withColumn("period_start", period_starts).groupBy(
            "period_start"
        )
        table.replace(
            grouped.agg(*(F.sum(name).alias(name) for name in count_exprs)), token
        )

    # Use few shuffle partitions: every batch commits one state store per partition, and this state stays small.
    session = create_isolated_session(spark, {"spark.sql.shuffle.partitions": "2"})
    lines_df = stream_input(session, data_dir, "statement_lines", files_per_batch)
    daily_counts_df = lines_df.groupBy(to_date("received_at").alias("day")).agg(
        *alias_columns(**count_exprs)
    )
    process_available_batches(
        daily_counts_df, outputs, "arrivals", publish_metrics, output_mode="complete"
    )
    return table.read()

"""Run a streaming query over all available input, with exactly-once writes to any number of tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from claimbook.sources.outputs import Outputs


def process_available_batches(
    stream_df: DataFrame,
    outputs: Outputs,
    stream_name: str,
    write_batch: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` with the DataFrame and idempotency token of each available micro-batch.

    After a restart, Spark replays the uncommitted batch with the same token, so each table can
    detect whether it has already committed that batch.
    """
    writer = (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: write_batch(
                batch_df, f"{stream_name}-{batch_id}"
            )
        )
        .outputMode(output_mode)
        .option("checkpointLocation", f"{outputs.folder}/_checkpoints/{stream_name}")
        .trigger(availableNow=True)
    )
    writer.start().awaitTermination()

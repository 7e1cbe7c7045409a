"""Working space in the folder that the cluster shares through ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from claimbook import files
from claimbook.errors import JobError
from claimbook.session import create_isolated_session

LARGE_STEP_SETTINGS = {
    # Without this, shuffle files remain until garbage collection and disk usage accumulates across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # AQE uses a shuffled hash join, avoiding a sort, if every partition on one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_ZSTD_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise JobError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(f"file://{tempfile.mkdtemp(prefix='claimbook-')}")
    return sc.getCheckpointDir()


def get_application_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/claimbook-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory. Its data is retained until the application ends."""
    return f"{files.create_temp_directory(spark, get_application_dir(spark))}/data"


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects the named aggregates during the returned DataFrame's next action."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet to a ``new_scratch_path`` and read them back.

    This truncates lineage, and the result survives executor loss. Unlike a checkpoint, it supports
    column pruning and has size statistics that Spark uses to plan broadcast joins.
    """
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the named aggregates in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows), observation.get


@contextmanager
def _large_step_writer(rows: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a writer for ``rows`` that uses ``LARGE_STEP_SETTINGS`` without affecting the caller's session."""
    spark = rows.sparkSession
    view_name = f"step_{uuid.uuid4().hex}"
    isolated_session = create_isolated_session(spark, LARGE_STEP_SETTINGS)
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).write
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def materialize_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize a large step and have Spark delete its shuffle files as soon as the write completes."""
    path = new_scratch_path(rows.sparkSession)
    with _large_step_writer(rows) as writer:
        writer.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_bucketed(rows: DataFrame, bucket_key: str) -> DataFrame:
    """Like ``materialize_with_shuffle_cleanup``, but bucketed so joins on ``bucket_key`` avoid reshuffling the rows.

    Intended for rows that were just grouped by ``bucket_key``. Spark stores bucketing metadata only
    in the catalog, so the files are temporarily registered as an external table.
    """
    spark = rows.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    with _large_step_writer(rows) as writer:
        writer.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), bucket_key)
        writer.saveAsTable(
            table_name,
            format="parquet",
            path=new_scratch_path(spark),
            **_ZSTD_PARQUET_OPTIONS,
        )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).filter(lit(False))

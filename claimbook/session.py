"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution sizes shuffle partitions, re-evaluates broadcast joins and handles join skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Filings compress to about five bytes per row, so the default 4 MB minimum split is too large for one task.
    "spark.sql.files.openCostInBytes": "512k",
    # Streaming state grows with the data, so store it off-heap in RocksDB and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # An end-to-end run generates several hundred classes; a larger cache avoids recompiling them repeatedly.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a call site for every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_PARALLEL_ACTIONS = 8


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults. Under spark-submit, leave ``master`` unset."""
    builder = SparkSession.builder.appName("claimbook")
    if master:
        builder = builder.master(master)
    return builder.config(map=SESSION_DEFAULTS | (overrides or {})).getOrCreate()


def create_isolated_session(
    spark: SparkSession, overrides: dict[str, str]
) -> SparkSession:
    """Create a session with the caller's config plus ``overrides``, leaving the caller's session unchanged."""
    session = spark.newSession()
    runtime_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    # A second ``getOrCreate`` can add Spark core configs to the caller's session, which ``set`` rejects by default.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for key, value in (runtime_conf | overrides).items():
        session.conf.set(key, value)
    return session


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    Running small writes sequentially would leave most of the cluster idle.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

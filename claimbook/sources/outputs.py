"""Job output tables, resolved by name within an output directory."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimbook import files, layouts
from claimbook.operators.upserts import latest_listings, latest_snapshots
from claimbook.sources.tables import MergeSpec, Table
from claimbook.workspace import get_application_dir

# Storage configuration per table. Unlisted tables are reports, stored as Parquet with the DataFrame's schema.
TABLE_CONFIGS = {
    "downloads": {"schema": layouts.DOWNLOADS_SCHEMA, "large_rows": True},
    "archive_ledger": {"schema": layouts.ARCHIVE_LEDGER_SCHEMA},
    "skipped_archives": {"schema": layouts.SKIPPED_ARCHIVES_SCHEMA},
    "ingested_lines": {"schema": layouts.INGESTED_LINES_SCHEMA},
    "distinct_lines": {
        "schema": layouts.DISTINCT_LINES_SCHEMA,
        "partition_by": "quarter_start",
    },
    "arrival_metrics": {"schema": layouts.ARRIVAL_METRICS_SCHEMA},
    "register_records": {"schema": layouts.REGISTER_RECORDS_SCHEMA},
    "register_staging": {"schema": layouts.REGISTER_STAGING_SCHEMA},
    "staged_expenses": {"schema": layouts.STAGED_EXPENSES_SCHEMA, "as_text": True},
    "consolidated": {"schema": layouts.CONSOLIDATED_SCHEMA},
    "enriched": {"schema": layouts.ENRICHED_SCHEMA},
    "gate_register": {"schema": layouts.DIM_OPERATORS_SCHEMA},
    "validated": {"schema": layouts.VALIDATED_SCHEMA, "partition_by": "destination"},
    "clean": {"schema": layouts.CLEAN_SCHEMA, "only_partition": "destination=clean"},
    "quarantine": {
        "schema": layouts.QUARANTINE_SCHEMA,
        "only_partition": "destination=quarantine",
    },
    "replayed": {"schema": layouts.REPLAYED_SCHEMA},
    "operator_summary": {"schema": layouts.OPERATOR_SUMMARY_SCHEMA},
    "export": {"schema": layouts.EXPORT_SCHEMA, "as_text": True},
    "dim_operators": {
        "schema": layouts.DIM_OPERATORS_SCHEMA,
        "merge": MergeSpec("reg_ans", layouts.LISTED_OPERATORS_SCHEMA, latest_listings),
    },
    "fact_expenses": {
        "schema": layouts.FACT_EXPENSES_SCHEMA,
        "partition_by": "data_trimestre",
    },
    "level_totals": {"schema": layouts.LEVEL_TOTALS_SCHEMA},
    "merged_balances": {"schema": layouts.MERGED_BALANCES_SCHEMA},
    "state_statistics": {
        "schema": layouts.STATE_STATISTICS_SCHEMA,
        "partition_by": "data_trimestre",
    },
    "operator_snapshot": {
        "schema": layouts.OPERATOR_SNAPSHOT_SCHEMA,
        "merge": MergeSpec(
            "reg_ans", layouts.OPERATOR_SNAPSHOT_SCHEMA, latest_snapshots
        ),
    },
}
# Tables stored as partitions of a parent table, so that one write updates them atomically.
PARENT_TABLES = {"clean": "validated", "quarantine": "validated"}


class Outputs:
    """A job's output directory. A unique path is generated if none is given."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        step: str | None = None,
    ):
        self.spark, self.step = spark, step
        self.folder = (
            output_dir.rstrip("/")
            if output_dir
            else f"{get_application_dir(spark)}/output-{uuid.uuid4().hex}"
        )

    def table(self, name: str, **config) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        path = f"{self.folder}/{PARENT_TABLES.get(name, name)}"
        config = TABLE_CONFIGS.get(name, {}) | config
        return Table(
            self.spark, path, step=self.step, has_finished=self.has_finished, **config
        )

    @contextmanager
    def all_at_once(self) -> Iterator["Outputs"]:
        """Open a multi-table transaction whose writes become visible to others only if the block succeeds."""
        transaction = Outputs(self.spark, self.folder, step=uuid.uuid4().hex)
        yield transaction
        self.finish(transaction.step)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the written data."""
        table = (
            self.table(name)
            if name in TABLE_CONFIGS
            else self.table(name, schema=df.schema)
        )
        table.replace(df)
        return table.read()

    def finish(self, step: str) -> None:
        """Create the completion marker for a step that has written all of its tables."""
        files.touch(self.spark, f"{self.folder}/_finished/{step}")

    def has_finished(self, step: str) -> bool:
        """Return whether ``finish`` was called for this step, in this run or an earlier one."""
        return files.exists(self.spark, f"{self.folder}/_finished/{step}")

"""File-based output tables with atomic commits.

A plain overwrite deletes the old files before the new ones exist, so a failure in between loses
the data. Instead, every write is a regular Spark write to a new directory, committed by a numbered
marker that references it. The latest commit marker lists all active directories::

    enriched/load=000001-3fa85f64/part-....parquet
    enriched/_commits/000001

Files are never deleted or modified in place. Concurrent writers to a table are not supported.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from claimbook import files
from claimbook.errors import MissingInputError
from claimbook.workspace import empty_dataframe, observe_metrics

log = logging.getLogger(__name__)

# The semicolon-delimited CSV interchange format. Quoted fields may contain any character; values are not trimmed.
CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # With the default value, the reader drops a NUL next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_INTERNAL_CSV_OPTIONS = CSV_OPTIONS | {
    # An explicit line separator stops the reader from normalizing line breaks inside quoted fields.
    "lineSep": "\n",
    "quoteAll": True,
    "compression": "gzip",
    # Gzip files are not splittable and are each read by a single task, so cap their size.
    "maxRecordsPerFile": 500_000,
}
# Parquet buffers at least 100 rows before checking the page size, too many if each contains an entire file.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


class _CommitMarker(NamedTuple):
    """Commit metadata. ``folders`` maps each active directory, oldest first, to the row count of its write."""

    load: str = "empty"
    folders: dict[str, int] = {}
    tokens: list[str] = []
    step: str | None = None


class MergeSpec(NamedTuple):
    """Merge-on-read settings for appended changes: ``reduce`` returns one row of ``schema`` per ``key``."""

    key: str
    schema: StructType
    reduce: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A table stored under ``path`` as Parquet or compressed semicolon-delimited CSV.

    A write may include an idempotency ``token`` identifying its source, such as a run or a micro-batch.
    A restarted job can call ``holds`` to check whether that write was committed. Only the latest token
    per prefix (the part before the last hyphen) is retained. Writes return their row count.

    ``only_partition`` restricts reads to one partition. Writes made within a ``step`` are not
    visible outside it until ``has_finished`` reports that the step is complete.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: str | None = None
    only_partition: str | None = None
    merge: MergeSpec | None = None
    as_text: bool = False
    large_rows: bool = False
    step: str | None = None
    has_finished: Callable[[str], bool] = bool

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current() != _CommitMarker()

    def was_begun(self) -> bool:
        """Return whether any write has started, which distinguishes a table from a directory of raw files."""
        return files.exists(self.spark, f"{self.path}/_commits")

    def holds(self, token: str) -> bool:
        """Return whether the current snapshot includes the write with this token."""
        return token in self._current().tokens

    def ends_with(self, token: str) -> bool:
        """Return whether the latest commit has this token."""
        return self._current().tokens[-1:] == [token]

    def version(self) -> str:
        """Return the ID of the current snapshot, which changes with every commit."""
        return self._current().load

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot, oldest first."""
        return [
            f"{self.path}/{name}"
            for name in self._current().folders
            if name.endswith(self.only_partition or "")
        ]

    def superseded_folders(self) -> list[str]:
        """Return the directories of superseded and uncommitted writes, safe to delete while no job is running."""
        active_dirs = {name.partition("/")[0] for name in self._current().folders}
        load_dirs = [
            name
            for name in files.names_in(self.spark, self.path)
            if name.startswith("load=")
        ]
        return [f"{self.path}/{name}" for name in load_dirs if name not in active_dirs]

    def read(self, mark_newest: str | None = None) -> DataFrame:
        """Read the current snapshot, isolated from later writes. A missing table with a schema reads as empty.

        ``mark_newest`` names an extra boolean column that flags rows from the latest commit.
        """
        paths = self.folders()
        df = (
            self._merged(paths)
            if self.merge and len(paths) > 1
            else self._scan(paths, self.schema)
        )
        columns = (
            self.schema.names
            if self.schema
            else [name for name in df.columns if name != "load"]
        )
        flag_cols = (
            [(col("load") == self.version()).alias(mark_newest)] if mark_newest else []
        )
        return df.select(*columns, *flag_cols)

    def replace(
        self, rows: DataFrame, token: str = "", unless_empty: bool = False
    ) -> int:
        """Overwrite the table with ``rows``."""
        return self._write(rows, token, _CommitMarker(), lambda *_: False, unless_empty)

    def append(
        self, rows: DataFrame, token: str = "", replacing: str | None = None
    ) -> int:
        """Append ``rows`` unless ``token`` is already committed, overwriting the ``replacing`` partition if given."""
        current = self._current()
        replaced_suffix = f"/{self.partition_by}={replacing}"
        if token and token in current.tokens:
            return 0
        skip_if_empty = current != _CommitMarker() and not replacing
        return self._write(
            rows,
            token,
            current,
            lambda path, _: path.endswith(replaced_suffix),
            skip_if_empty,
        )

    def replace_partitions(self, rows: DataFrame, values: Iterable[str] = ()) -> int:
        """Overwrite the partitions present in ``rows`` or listed in ``values``, leaving the others unchanged."""
        requested = tuple(f"/{self.partition_by}={value}" for value in values)
        return self._write(
            rows,
            "",
            self._current(),
            lambda path, written: path.endswith(requested + written),
            False,
        )

    def fold(self) -> int:
        """Compact the latest appended changes with the preceding directories that are not much larger.

        Directory sizes grow geometrically, which keeps the directory count and write amplification low.
        """
        current, dirs_to_compact, total_rows = self._current(), [], 0
        for path, row_count in reversed(current.folders.items()):
            if dirs_to_compact and row_count > 2 * total_rows:
                break
            dirs_to_compact, total_rows = [
                path,
                *dirs_to_compact,
            ], total_rows + row_count
        if len(dirs_to_compact) < 2:
            return 0
        merged_df = self._merged([f"{self.path}/{path}" for path in dirs_to_compact])
        return self._write(
            merged_df, "", current, lambda path, _: path in dirs_to_compact, False
        )

    def _write(
        self,
        rows: DataFrame,
        token: str,
        base: _CommitMarker,
        is_superseded: Callable,
        unless_empty: bool,
    ) -> int:
        """Commit a new directory on top of ``base``, excluding those where ``is_superseded(path, new_partitions)``."""
        commit_no = self._marker_count() + 1
        load_id = f"{commit_no:06d}-{uuid.uuid4().hex[:8]}"
        load_dir = f"{self.path}/load={load_id}"
        files.create_directory(self.spark, f"{self.path}/_commits")
        rows, observation = observe_metrics(
            rows.to(self.schema) if self.schema else rows, rows=count("*")
        )
        writer = (
            rows.write.partitionBy(self.partition_by)
            if self.partition_by
            else rows.write
        )
        if self.as_text:
            writer.options(**_INTERNAL_CSV_OPTIONS).csv(load_dir)
        else:
            writer.options(
                **_LARGE_ROW_PARQUET_OPTIONS if self.large_rows else {}
            ).parquet(load_dir)
        row_count = observation.get["rows"]
        if row_count or not unless_empty:
            partitions = self._partitions(load_dir) if self.partition_by else ("",)
            active_dirs = {
                name: size
                for name, size in base.folders.items()
                if not is_superseded(name, partitions)
            }
            active_dirs |= {
                f"load={load_id}{partition}": row_count for partition in partitions
            }
            tokens = [
                other
                for other in base.tokens
                if other.rsplit("-", 1)[0] != token.rsplit("-", 1)[0]
            ]
            marker = _CommitMarker(load_id, active_dirs, [*tokens, token], self.step)
            files.write_text(
                self.spark, self._marker_path(commit_no), json.dumps(marker._asdict())
            )
        log.info("Wrote %d rows to %s", row_count, self.path)
        return row_count

    def _scan(self, paths: list[str], schema: StructType | None) -> DataFrame:
        if not paths and not schema:
            raise MissingInputError(f"Nothing has been written to {self.path}.")
        if not paths:
            return empty_dataframe(self.spark, schema).withColumn("load", lit(""))
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        reader = reader.option("basePath", self.path)
        return (
            reader.options(**_INTERNAL_CSV_OPTIONS).csv(paths)
            if self.as_text
            else reader.parquet(*paths)
        )

    def _merged(self, paths: list[str]) -> DataFrame:
        """Merge the changes in later directories into the first, reducing only the changed keys."""
        key, schema, reduce = self.merge
        base_df, changes_df = (
            self._scan(group, schema).drop("load") for group in (paths[:1], paths[1:])
        )
        upserted_df = reduce(
            base_df.join(changes_df, key, "left_semi").unionByName(changes_df)
        )
        return base_df.join(changes_df, key, "left_anti").unionByName(upserted_df)

    def _partitions(self, load_dir: str) -> tuple[str, ...]:
        return tuple(
            f"/{name}" for name in files.names_in(self.spark, load_dir) if "=" in name
        )

    def _marker_path(self, commit_no: int) -> str:
        return f"{self.path}/_commits/{commit_no:06d}"

    def _marker_count(self) -> int:
        """Count commit markers by exponential search, avoiding a listing that grows with the table's history."""

        def is_missing(commit_no: int) -> bool:
            return not files.exists(self.spark, self._marker_path(commit_no))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _current(self) -> _CommitMarker:
        for commit_no in range(self._marker_count(), 0, -1):
            marker = _CommitMarker(
                **json.loads(files.read_text(self.spark, self._marker_path(commit_no)))
            )
            if marker.step in (None, self.step) or self.has_finished(marker.step):
                return marker
        return _CommitMarker()

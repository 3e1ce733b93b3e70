"""Crash-safe, in-place partition rewrites that never lose or duplicate rows.

Spark's overwrite deletes a partition's files before moving the new ones in, so a failure in between cannot be
recovered from the table itself. New rows are therefore written to a staging table first. A commit log entry then
commits the staged data, and the partitions are overwritten from it idempotently. Only one writer may run at a time.
"""

from collections.abc import Mapping
from itertools import accumulate
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkledger.functions.numbers import integer_divide
from inkledger.sources import files
from inkledger.sources.frames import create_small_df
from inkledger.sources.journal import CommitLog
from inkledger.sources.schemas import INT, TEXT, build_schema
from inkledger.sources.tables import Layout, PartitionedTable, write_partitions

# Adjacent rows go to the same task in chunks of this size to preserve the compression ratio.
_ROWS_PER_CHUNK = 1024

_TASK_ALLOCATION_SCHEMA = build_schema(_key=TEXT, _first_task=INT, _tasks=INT)


def repartition_by_allocation(
    df: DataFrame, key: Column, tasks_per_key: Mapping[str, int]
) -> DataFrame:
    """Repartition ``df`` so that each key value gets the number of dedicated tasks given in ``tasks_per_key``.

    ``df`` must be read directly from Parquet files. Rows are assigned by file path and row index, so duplicates
    cause no skew and task retries are deterministic. A key value missing from ``tasks_per_key`` fails the job.
    """
    allocation_df = create_small_df(
        df.sparkSession,
        zip(
            tasks_per_key,
            accumulate(tasks_per_key.values(), initial=0),
            tasks_per_key.values(),
        ),
        _TASK_ALLOCATION_SCHEMA,
    )
    chunk_id = F.hash("_metadata.file_path") + integer_divide(
        "_metadata.row_index", _ROWS_PER_CHUNK
    )
    task_id = F.coalesce(
        F.col("_first_task") + F.pmod("_run", "_tasks"),
        F.raise_error(F.lit("a key has no task")),
    )
    return (
        df.select("*", key.cast("string").alias("_key"), chunk_id.alias("_run"))
        .join(F.broadcast(allocation_df), "_key", "left")
        .withColumn("_task", task_id.cast("int"))
        .repartitionById(sum(tasks_per_key.values()), "_task")
        .select(df.columns)
    )


def _count_rows_by_partition(
    table: PartitionedTable, partitions: list[str]
) -> dict[str, int]:
    return dict(table.read(partitions).groupBy(table.partition_by).count().collect())


class PartitionRewriter:
    """Rewrites partitions whose row counts stay the same. Call :meth:`resume` before reading the table."""

    def __init__(self, table: PartitionedTable):
        self._table = table
        self._copies = f"{table.location}/_copies"
        self._begun = CommitLog(table.spark, f"{table.location}/_rewrites/begun")
        self._finished = CommitLog(table.spark, f"{table.location}/_rewrites/finished")

    def resume(self) -> dict[str, Any]:
        """Complete any interrupted rewrite and return its notes."""
        notes = {}
        for name in self._unfinished():
            metadata = self._begun.facts(name)
            target_counts, staged_counts = (
                _count_rows_by_partition(table, metadata["partitions"])
                for table in (self._table, self._copy(name))
            )
            incomplete_partitions = [
                value
                for value in metadata["partitions"]
                if staged_counts.get(value, 0) < target_counts.get(value, 1)
            ]
            if incomplete_partitions:
                raise RuntimeError(
                    f"{self._copies}/{name} no longer holds all rows of {', '.join(incomplete_partitions)}"
                )
            self._apply(name, metadata["max_files"])
            notes |= metadata["notes"]
        return notes

    def rewrite(
        self,
        rows: DataFrame,
        max_files: Mapping[str, int] | None = None,
        **notes: object,
    ) -> None:
        """Overwrite the partitions present in ``rows``, which may be read from those same partitions.

        ``max_files`` limits the file count per partition; without it there is no shuffle. ``notes`` are persisted
        and returned by :meth:`resume` if this run is interrupted.
        """
        name = uuid4().hex
        staging_table = self._copy(name)
        try:
            if partitions := staging_table.replace(rows):
                self._begun.record(
                    name, partitions=partitions, max_files=max_files, notes=notes
                )
                self._apply(name, max_files)
        finally:
            if name not in self._unfinished():
                file_system, staging_path = files.resolve_path(
                    staging_table.spark, staging_table.location
                )
                file_system.delete(staging_path, True)

    def superseded_folders(self) -> list[str]:
        """Return the orphaned staging directories left by interrupted runs, for a retention job to expire."""
        names = set(files.list_names(self._table.spark, self._copies)).difference(
            self._unfinished()
        )
        return [f"{self._copies}/{name}" for name in sorted(names)]

    def _unfinished(self) -> list[str]:
        return sorted(set(self._begun.steps()).difference(self._finished.steps()))

    def _copy(self, name: str) -> PartitionedTable:
        table = self._table
        staging_dir = f"{self._copies}/{name}"
        return PartitionedTable(
            table.spark,
            staging_dir,
            table.schema,
            table.partition_by,
            Layout.AS_READ,
            sort_writes=False,
        )

    def _apply(self, name: str, max_files: Mapping[str, int] | None) -> None:
        staging_table = self._copy(name)
        partition_column = self._table.partition_by
        staged_df = (
            repartition_by_allocation(
                staging_table.read(), F.col(partition_column), max_files
            )
            if max_files
            else staging_table.read_for_rewrite()
        )
        write_partitions(
            staged_df,
            self._table.location,
            [partition_column],
            Layout.AS_READ,
            sort=False,
            maxRecordsPerFile=0,
        )
        self._finished.record(name)

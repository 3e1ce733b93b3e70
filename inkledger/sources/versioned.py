"""A versioned, partitioned table with atomic, idempotent upserts.

A merge reads the partitions it replaces, so overwriting them in place could lose or duplicate rows if
the job failed midway. Instead, each load writes its changed partitions to a new directory and commits
with a single commit log entry that maps each partition to its current directory. Concurrent writers
are not supported.
"""

from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inkledger.sources import files
from inkledger.sources.frames import conform_to_schema, read_folders
from inkledger.sources.journal import CommitLog, validate_file_name
from inkledger.sources.tables import write_partitions
from inkledger.sources.workspace import materialize_with_metrics


class VersionedTable:
    """A partitioned Parquet table that is updated atomically, at most once per load ID."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: str = "dt",
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.partition_by = partition_by
        self._journal = CommitLog(spark, f"{location}/_loads")

    def loads(self) -> list[str]:
        """Return the IDs of the committed loads, oldest first."""
        return [commit.partition("_")[2] for commit in self._journal.steps()]

    def partitions(self) -> list[str]:
        return sorted(self._current_folders())

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later loads do not affect the result."""
        current_dirs = self._current_folders()
        keys = (
            current_dirs.keys()
            if partitions is None
            else current_dirs.keys() & set(partitions)
        )
        return read_folders(
            self.spark,
            self.location,
            [current_dirs[key] for key in sorted(keys)],
            self.schema,
        )

    def replace(
        self, load_id: str, df: DataFrame, covering: Iterable[str] = ()
    ) -> None:
        """Replace the partitions listed in ``covering`` or present in ``df`` with ``df``. Idempotent per load ID."""
        committed_loads = self.loads()
        if validate_file_name(load_id) in committed_loads:
            return
        version = f"version=v{len(committed_loads)}-{uuid4().hex[:8]}"
        df = conform_to_schema(df, self.schema)
        written_partitions = write_partitions(
            df, f"{self.location}/{version}", [self.partition_by]
        )
        replaced_partitions = set(covering)
        partition_dirs = {
            key: path
            for key, path in self._current_folders().items()
            if key not in replaced_partitions
        }
        partition_dirs |= {
            key: f"{version}/{self.partition_by}={key}" for key in written_partitions
        }
        self._journal.record(
            f"{len(committed_loads):010d}_{load_id}", folders=partition_dirs
        )

    def merge(
        self,
        load_id: str,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Upsert ``updates``, which must have one row per key, into the table. Idempotent per load ID.

        ``merge_fn`` reduces the union of existing rows and updates to one row per key. Only the affected
        partitions are read and rewritten.
        """
        if load_id in self.loads():
            return
        if not self.partitions():
            self.replace(load_id, updates)
            return
        updates, metrics = materialize_with_metrics(
            conform_to_schema(updates, self.schema),
            "changes",
            partitions=F.collect_set(self.partition_by),
        )
        existing = self.read(str(key) for key in metrics["partitions"])
        self.replace(load_id, merge_fn(existing.unionByName(updates)))

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories, which a retention job may delete while no load is running."""
        current_dirs = set(self._current_folders().values())
        all_dirs = (
            f"version={version}/{self.partition_by}={key}"
            for version in files.partition_values(self.spark, self.location, "version")
            for key in files.partition_values(
                self.spark, f"{self.location}/version={version}", self.partition_by
            )
        )
        return [
            f"{self.location}/{path}" for path in all_dirs if path not in current_dirs
        ]

    def _current_folders(self) -> dict[str, str]:
        return self._journal.latest_facts().get("folders", {})

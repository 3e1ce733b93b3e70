"""Partitioned Parquet tables with idempotent writes."""

from collections.abc import Iterable
from enum import Enum, auto
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from inkledger.dates import checked_day
from inkledger.sources import files
from inkledger.sources.frames import conform_to_schema, create_empty_df, read_folders
from inkledger.sources.journal import CommitLog
from inkledger.sources.schemas import LONG

_SUMMARY_WRITERS = 8

# Perfectly ordered rows produce at most (tasks + partitions) files. Late-arriving rows may multiply that by this factor.
_MAX_FILE_FANOUT = 4

# Parquet input bytes per task that has to sort. The rows take roughly 20x as much space in memory.
SORTED_TASK_BYTES = 16 * 2**20

# Spark's default spark.sql.files.openCostInBytes, added to each file's size when packing files into tasks.
_OPEN_COST_BYTES = 4 * 2**20

# Maximum open files per task in an unsorted write. Beyond this many partitions, Spark sorts the remaining rows.
_MAX_OPEN_FILES = 32

# Micro-batches between compactions. A partition is compacted once it has a quarter of this many uncompacted batches.
COMPACTION_INTERVAL = 32


class Layout(Enum):
    """Strategy for distributing rows across write tasks."""

    # A small partition becomes one file, and a large one is spread over many tasks.
    BALANCED = auto()
    # For a few rows per partition. Rebalancing would leave one task writing every file, so hash-partition instead.
    SUMMARY = auto()
    # For copying a table already ordered by day or arrival time, which needs no shuffle.
    AS_READ = auto()

    @classmethod
    def for_copy(cls, rows: DataFrame, partition_by: str = "dt") -> "Layout":
        """Scan the partition column; return ``BALANCED`` if tasks would write to many partitions, else ``AS_READ``."""
        task_partitions_df = rows.select(
            F.spark_partition_id().alias("task"), partition_by
        ).distinct()
        baseline_file_count = F.count_distinct("task") + F.count_distinct(partition_by)
        exceeds_fanout = task_partitions_df.agg(
            F.count("*") > _MAX_FILE_FANOUT * baseline_file_count
        ).first()[0]
        return cls.BALANCED if exceeds_fanout else cls.AS_READ

    def arrange(self, rows: DataFrame, partition_by: list[str]) -> DataFrame:
        if self is Layout.BALANCED:
            return rows.hint("rebalance", *partition_by)
        if self is Layout.SUMMARY:
            return rows.repartition(_SUMMARY_WRITERS, F.xxhash64(*partition_by))
        return rows


def _with_concurrent_writers(rows: DataFrame) -> DataFrame:
    """Rebind ``rows`` to a new session whose writes keep one file open per partition instead of sorting.

    Spark only exposes concurrent writers as a session setting, and the caller's session must not be modified.
    """
    session = rows.sparkSession.newSession()
    for key, value in (
        rows.sparkSession.conf.getAll.items() - session.conf.getAll.items()
    ):
        session.conf.set(key, value)
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", _MAX_OPEN_FILES)
    # A union inherits the session of its left operand.
    return create_empty_df(session, rows.schema).union(rows)


def write_partitions(
    rows: DataFrame,
    location: str,
    partition_by: list[str],
    layout: Layout = Layout.BALANCED,
    sort: bool = True,
    **options: object,
) -> list[str]:
    """Overwrite the partitions present in ``rows`` and return the written values of the first partition column.

    Files are staged and only committed once every task has succeeded.

    By default each task sorts its rows by partition, even if it writes just one, and spills to disk as needed.
    With ``sort=False``, rows are written directly to their files, which suits tasks that write to few partitions.
    """
    output_df = layout.arrange(
        rows if sort else _with_concurrent_writers(rows), partition_by
    )
    observation = Observation()
    (
        output_df.observe(
            observation, F.collect_set(partition_by[0]).alias("partitions")
        )
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **options)
        .partitionBy(*partition_by)
        .parquet(location)
    )
    return sorted(str(value) for value in observation.get["partitions"])


class PartitionedTable:
    """A Parquet directory partitioned by one column of simple, non-null values such as days or months.

    ``sort_writes`` is passed to :func:`write_partitions` as ``sort``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: str = "dt",
        layout: Layout = Layout.BALANCED,
        sort_writes: bool = True,
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.partition_by = partition_by
        self.layout = layout
        self.sort_writes = sort_writes

    def partitions(self) -> list[str]:
        return files.partition_values(self.spark, self.location, self.partition_by)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A missing table or partition yields no rows."""
        existing = set(self.partitions())
        selected = existing if partitions is None else existing.intersection(partitions)
        folders = [f"{self.partition_by}={value}" for value in sorted(selected)]
        return read_folders(self.spark, self.location, folders, self.schema)

    def read_for_rewrite(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but with tasks small enough for a partitioned write without a shuffle or spill.

        A partitioned write may sort each task's rows. Spark splits a scan across the cores, so files are grouped
        into several scans, each limited to what the cores can sort in memory at once.
        """
        existing = set(self.partitions())
        bytes_per_scan = SORTED_TASK_BYTES * self.spark.sparkContext.defaultParallelism
        paths_by_scan, total_bytes = {}, 0
        for value in sorted(
            existing if partitions is None else existing.intersection(partitions)
        ):
            folder = f"{self.partition_by}={value}"
            for name, size in files.data_file_sizes(
                self.spark, f"{self.location}/{folder}"
            ).items():
                paths_by_scan.setdefault(total_bytes // bytes_per_scan, []).append(
                    f"{folder}/{name}"
                )
                total_bytes += size + _OPEN_COST_BYTES
        scan_dfs = [
            read_folders(self.spark, self.location, paths, self.schema)
            for paths in paths_by_scan.values()
        ]
        return reduce(
            lambda acc, df: acc.union(df),
            scan_dfs or [create_empty_df(self.spark, self.schema)],
        )

    def replace(
        self,
        rows: DataFrame,
        covering: Iterable[str] = (),
        layout: Layout | None = None,
    ) -> list[str]:
        """Overwrite the partitions present in ``rows`` and return their values.

        ``covering`` lists the partitions that ``rows`` was computed for; any of them without new rows is truncated.
        All other partitions are left untouched. ``layout`` overrides the table's layout for this write.
        """
        existing = set(self.partitions())
        rows = conform_to_schema(rows, self.schema)
        written = write_partitions(
            rows,
            self.location,
            [self.partition_by],
            layout or self.layout,
            self.sort_writes,
        )
        for value in sorted(existing.intersection(covering).difference(written)):
            empty_df = create_empty_df(self.spark, self.schema).drop(self.partition_by)
            empty_df.write.mode("overwrite").parquet(
                f"{self.location}/{self.partition_by}={value}"
            )
        return written

    def replace_all(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self.replace(rows, covering=self.partitions())


class ReportTable(PartitionedTable):
    """A day-partitioned table registered in the catalog, so that it can be queried by name in SQL."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        layout: Layout,
    ):
        super().__init__(spark, location, schema, layout=layout)
        self.name = name

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        df = self.spark.table(self.name).select(*self.schema.names)
        return (
            df if partitions is None else df.where(F.col("dt").isin(list(partitions)))
        )

    def replace(
        self,
        rows: DataFrame,
        covering: Iterable[str] = (),
        layout: Layout | None = None,
    ) -> list[str]:
        written = super().replace(rows, covering, layout)
        if written:
            partition_specs = " ".join(
                f"PARTITION (dt = '{checked_day(dt)}')" for dt in written
            )
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partition_specs}",
                {"name": self.name},
            )
        self.spark.catalog.refreshTable(self.name)
        return written

    def overwrite_partition(self, rows: DataFrame, dt: str) -> None:
        """Overwrite the ``dt`` partition with ``rows``, cast to the table schema. Empty input truncates it."""
        self.replace(rows.withColumn("dt", F.lit(checked_day(dt))), covering=[dt])


def create_report_table(
    spark: SparkSession,
    location: str,
    schema: StructType,
    name: str | None = None,
    layout: Layout = Layout.BALANCED,
) -> ReportTable:
    """Register an external Parquet table partitioned by ``dt``, unless it already exists in the catalog.

    Column comments come from the schema, and existing partitions at the location are recovered. ``name``
    defaults to the directory name plus a hash of the location, so that copies at different locations can
    coexist in one session.
    """
    location = files.qualified(spark, location)
    if name is None:
        name = f"{location.rpartition('/')[2]}_{sha256(location.encode()).hexdigest()[:10]}"
    if spark.catalog.tableExists(name):
        _validate_table_location(spark, name, location)
    else:
        files.make_directory(spark, location)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema.toDDL()}) "
            "USING parquet PARTITIONED BY (dt) LOCATION :location",
            {"name": name, "location": location},
        )
        if files.partition_values(spark, location, "dt"):
            spark.catalog.recoverPartitions(name)
    return ReportTable(spark, name, location, schema, layout)


def _validate_table_location(spark: SparkSession, name: str, location: str) -> None:
    details_df = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name})
    catalog_location = details_df.where(F.col("col_name") == "Location").first()[
        "data_type"
    ]
    if files.qualified(spark, catalog_location) != location:
        raise ValueError(
            f"table {name} is declared at {catalog_location}, not at {location}"
        )


class BatchLog:
    """An append-only table for streams, laid out as ``<partition>=<value>/batch_id=<n>``.

    A micro-batch retried after a failure overwrites its own directories, so its rows are written exactly once.
    A partition's small batch directories are periodically compacted into one next to the log, which reads then use.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: str | None = "dt",
    ):
        self.location = location
        self._spark = spark
        self._partition_by = partition_by
        self._columns = (
            ["batch_id"] if partition_by is None else [partition_by, "batch_id"]
        )
        stored_schema = StructType([*schema, StructField("batch_id", LONG)])
        self._table = PartitionedTable(spark, location, stored_schema, self._columns[0])
        self._merged = f"{location}_merged"
        # The latest entry maps each compacted partition to its batch ID cutoff (exclusive).
        self._compactions = CommitLog(spark, f"{self._merged}/_compactions")

    def partitions(self) -> list[str]:
        return self._table.partitions()

    def append(
        self, rows: DataFrame, batch_id: int, layout: Layout = Layout.BALANCED
    ) -> list[str]:
        """Write one micro-batch and return the partition values written."""
        batch_df = conform_to_schema(
            rows.withColumn("batch_id", F.lit(batch_id)), self._table.schema
        )
        written = write_partitions(batch_df, self.location, self._columns, layout)
        if self._partition_by and batch_id and batch_id % COMPACTION_INTERVAL == 0:
            self._compact(batch_id)
        return written

    def _batches(self, value: str) -> list[int]:
        folder = f"{self.location}/{self._partition_by}={value}"
        return list(map(int, files.partition_values(self._spark, folder, "batch_id")))

    def _compact(self, batch_id: int) -> None:
        """In fragmented partitions, compact the micro-batches before ``batch_id``, which can no longer be retried."""
        cutoffs = self._compactions.latest_facts()
        commit_id = f"{batch_id:012d}"
        fragmented_partitions = [
            value
            for value in self.partitions()
            if 4
            * sum(cutoffs.get(value, 0) <= n < batch_id for n in self._batches(value))
            >= COMPACTION_INTERVAL
        ]
        if fragmented_partitions and not self._compactions.has(commit_id):
            df = self._stored(fragmented_partitions).where(F.col("batch_id") < batch_id)
            write_partitions(
                df, f"{self._merged}/before={batch_id}", [self._partition_by]
            )
            self._compactions.record(
                commit_id, **cutoffs | dict.fromkeys(fragmented_partitions, batch_id)
            )

    def superseded_folders(self) -> list[str]:
        """Return the micro-batch directories superseded by compaction, for a retention job to expire."""
        return [
            f"{self.location}/{self._partition_by}={value}/batch_id={n}"
            for value, cutoff in self._compactions.latest_facts().items()
            for n in self._batches(value)
            if n < cutoff
        ]

    def _stored(self, partitions: Iterable[str] | None) -> DataFrame:
        selected = set(self.partitions() if partitions is None else partitions)
        cutoffs = {
            value: cutoff
            for value, cutoff in self._compactions.latest_facts().items()
            if value in selected
        }
        df = self._table.read(selected - cutoffs.keys())
        if not cutoffs:
            return df
        partition_column = self._partition_by
        compacted_folders = [
            f"before={cutoff}/{partition_column}={value}"
            for value, cutoff in cutoffs.items()
        ]
        uncompacted_folders = [
            f"{partition_column}={value}/batch_id={n}"
            for value in cutoffs
            for n in self._batches(value)
            if n >= cutoffs[value]
        ]
        for root, folders in (
            (self._merged, compacted_folders),
            (self.location, uncompacted_folders),
        ):
            df = df.unionByName(
                read_folders(self._spark, root, folders, self._table.schema)
            )
        return df

    def read(
        self,
        partitions: Iterable[str] | None = None,
        before_batch: int | None = None,
        only_batch: int | None = None,
    ) -> DataFrame:
        """Read all or the given partitions, optionally filtered to batches before ``before_batch`` or to one batch."""
        df = self._stored(partitions)
        if before_batch is not None:
            df = df.where(F.col("batch_id") < before_batch)
        if only_batch is not None:
            df = df.where(F.col("batch_id") == only_batch)
        return df.drop("batch_id")

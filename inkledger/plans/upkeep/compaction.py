"""Compact the small files left in daily partitions by nightly and late loads, without changing any rows."""

from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.functions.aggregates import money_total, sum_measures, total
from inkledger.operators.aggregation import reaggregate
from inkledger.operators.combine import merge_summaries
from inkledger.sources.frames import create_small_df
from inkledger.sources.inputs import read_input
from inkledger.sources.journal import CommitLog
from inkledger.sources.rewrites import PartitionRewriter, repartition_by_allocation
from inkledger.sources.schemas import DAILY_SCHEMAS, LONG, TEXT, build_schema
from inkledger.sources.tables import Layout, PartitionedTable
from inkledger.sources.workspace import resolve_output_dir

TARGET_FILE_BYTES = 128 * 2**20

_ROWS_PER_LOAD_TASK = 2_000_000
_LOADED_STEP = "loaded"
_FILE_STATS_SCHEMA = build_schema(
    dt=TEXT, bytes_before=LONG, files_before=LONG, files_after=LONG
)


class PartitionFileStats(NamedTuple):
    """Total size in bytes and number of data files in a partition."""

    size: int
    files: int


def _load_date() -> Column:
    return F.col("loaded_at").cast("date")


def write_by_load_date(table: PartitionedTable, df: DataFrame) -> None:
    """Populate the table once, simulating incremental loads so that each file holds rows from a single load date."""
    commit_log = CommitLog(table.spark, f"{table.location}/_steps")
    if commit_log.has(_LOADED_STEP):
        return
    load_counts = (
        df.groupBy(_load_date().alias("date"))
        .count()
        .select(F.col("date").cast("string"), "count")
    )
    if tasks_per_date := {
        date: ceil(count / _ROWS_PER_LOAD_TASK) for date, count in load_counts.collect()
    }:
        table.replace(
            repartition_by_allocation(df, _load_date(), tasks_per_date),
            layout=Layout.AS_READ,
        )
    commit_log.record(_LOADED_STEP)


def get_partition_file_stats(table: PartitionedTable) -> dict[str, PartitionFileStats]:
    """Return each partition's size in bytes and file count from a file listing, without opening any files."""
    if not table.partitions():
        return {}
    listing = (
        table.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table.location)
    )
    partition_expr = F.regexp_extract(
        "path", f"/{table.partition_by}=([^/]+)/[^/]+$", 1
    )
    file_stats = listing.groupBy(partition_expr).agg(F.sum("length"), F.count("*"))
    return {
        partition: PartitionFileStats(size, count)
        for partition, size, count in file_stats.collect()
        if partition
    }


def compact_partitions(
    table: PartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, PartitionFileStats]:
    """Compact partitions with too many files and return the pre-compaction file stats of all partitions.

    A partition's file limit is its size divided by ``target_bytes``, rounded up. Partitions within it are skipped.
    """
    if target_bytes < 1:
        raise ValueError(f"target_bytes must be at least 1, got {target_bytes}")
    rewriter = PartitionRewriter(table)
    resumed_stats = {
        partition: PartitionFileStats(*stats)
        for partition, stats in rewriter.resume().get("before", {}).items()
    }
    stats_before = {
        partition: stats
        for partition, stats in get_partition_file_stats(table).items()
        if partition not in resumed_stats
    }
    file_limits = {
        partition: ceil(stats.size / target_bytes)
        for partition, stats in stats_before.items()
    }
    if to_compact := {
        partition: limit
        for partition, limit in file_limits.items()
        if stats_before[partition].files > limit
    }:
        rewriter.rewrite(
            table.read(to_compact),
            to_compact,
            before={partition: stats_before[partition] for partition in to_compact},
        )
    return stats_before | resumed_stats


def run_compact_earning_partitions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact small files in the stored earnings table and report row and file statistics per daily partition.

    The first run populates ``<out_dir>/earnings`` from the input. Later runs operate only on that table.
    """
    location = f"{resolve_output_dir(spark, out_dir)}/earnings"
    table = PartitionedTable(
        spark, location, DAILY_SCHEMAS["earnings"], sort_writes=False
    )
    write_by_load_date(table, read_input(spark, data_dir, "earnings"))
    stats_before = compact_partitions(table, target_bytes)
    file_stats = [
        (dt, *stats_before[dt], stats_after.files)
        for dt, stats_after in get_partition_file_stats(table).items()
    ]
    row_stats = reaggregate(
        table.read().withColumn("load_date", _load_date()),
        ["dt", "load_date"],
        {"row_count": F.count("*")} | sum_measures(["amount", "pv"]),
        ["dt"],
        sum_measures(["row_count"])
        | {
            "load_days": F.count("*"),
            "total_amount": money_total(),
            "total_pv": total("pv"),
        },
    )
    return merge_summaries(
        [row_stats, create_small_df(spark, file_stats, _FILE_STATS_SCHEMA)], ["dt"]
    )

"""Earnings totals per publisher and day, maintained by incremental merges rather than full rebuilds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.functions.aggregates import alias_columns, sum_measures, total
from inkledger.functions.numbers import MONEY
from inkledger.plans.ingest.loads import iter_new_loads
from inkledger.sources.schemas import INT, LONG, TEXT, TIMESTAMP, build_schema
from inkledger.sources.versioned import VersionedTable
from inkledger.sources.workspace import resolve_output_dir

_SCHEMA = build_schema(
    user_id=LONG,
    dt=TEXT,
    amount=MONEY,
    pv=LONG,
    row_count=LONG,
    last_loaded_at=TIMESTAMP,
    load_count=INT,
)


def get_daily_totals_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{out_dir}/daily_totals", _SCHEMA)


def merge_earnings(table: VersionedTable, load_id: str, earnings: DataFrame) -> None:
    """Merge one load of earnings into the totals. Idempotent: an already merged ``load_id`` is skipped."""
    changes = earnings.groupBy("user_id", "dt").agg(
        total("amount").alias("amount"),
        total("pv").alias("pv"),
        F.count("*").alias("row_count"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.lit(1).alias("load_count"),
    )
    table.merge(load_id, changes, _aggregate_totals)


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("user_id", "dt").agg(
        *alias_columns(sum_measures(["amount", "pv", "row_count", "load_count"])),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def run_merge_late_earnings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[str] = ("20181016", "20181023"),
) -> DataFrame:
    """Merge the earnings that have arrived since the last run into daily totals per publisher.

    The first run builds the table. New files are merged as one load per arrival period, split at ``cutoffs``.
    """
    table = get_daily_totals_table(spark, resolve_output_dir(spark, out_dir))
    for load_id, earnings in iter_new_loads(table, data_dir, "earnings", cutoffs):
        merge_earnings(table, load_id, earnings)
    return table.read()

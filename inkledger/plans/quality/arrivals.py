"""Detect missing partitions and duplicates in daily inputs, and reports made stale by late-arriving data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.domain import DUE_AFTER_DAYS, WEEK_LOOKBACK_DAYS, has_user_id
from inkledger.functions.aggregates import total
from inkledger.functions.days import arrival_delay_days, day_number, month_end_number
from inkledger.functions.hashing import fingerprint
from inkledger.functions.numbers import difference
from inkledger.operators.combine import merge_summaries, union_by_name
from inkledger.operators.timelines import explode_day_range
from inkledger.sources.inputs import read_input, read_inputs
from inkledger.sources.schemas import DAILY_SCHEMAS
from inkledger.sources.workspace import materialize


def audit_arrivals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total rows, late rows, rows without a publisher and duplicates per table and calendar day.

    Every table gets a row for each day in the date range across all tables, so missing days have zero counts.
    """
    counts_df = materialize(_count_daily_arrivals(tables), "days")
    date_bounds_df = counts_df.agg(
        F.min(day_number()).alias("first"), F.max(day_number()).alias("last")
    )
    date_spine_df = explode_day_range(
        date_bounds_df, F.col("first"), F.col("last")
    ).select(F.explode(F.lit(list(tables))).alias("table_name"), "dt")
    audit_df = merge_summaries([date_spine_df, counts_df], ["table_name", "dt"]).fillna(
        0
    )
    duplicate_count = difference("row_count", "distinct_rows").alias("repeated_rows")
    return audit_df.select(
        "table_name",
        "dt",
        "row_count",
        "late_rows",
        "null_user_rows",
        duplicate_count,
        "last_loaded_at",
    )


def _count_daily_arrivals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count arrivals per table and day without shuffling full rows, using fingerprints to detect duplicates."""
    group_keys = ["table_name", "dt"]
    combined_df = union_by_name(
        table.withColumn("table_name", F.lit(name)).select(
            *group_keys,
            "user_id",
            "loaded_at",
            *fingerprint(table.drop("dt", "loaded_at").columns)
        )
        for name, table in tables.items()
    )
    counts_df = combined_df.groupBy(*group_keys).agg(
        F.count("*").alias("row_count"),
        F.count_if(arrival_delay_days() > DUE_AFTER_DAYS).alias("late_rows"),
        F.count_if(~has_user_id()).alias("null_user_rows"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    distinct_df = combined_df.drop("user_id", "loaded_at").distinct()
    return union_by_name(
        [
            counts_df,
            distinct_df.groupBy(*group_keys).agg(F.count("*").alias("distinct_rows")),
        ]
    )


def _find_stale_days(input_df: DataFrame, last_report_day: Column) -> DataFrame:
    """Return the report dates that were built before some of their rows in ``input_df`` arrived.

    Each row feeds the reports from its business day through ``last_report_day``. Rows are pre-aggregated by
    business day and arrival day, so only those counts are expanded to report dates.
    """
    arrivals = input_df.groupBy(
        "dt", F.col("loaded_at").cast("date").alias("arrived_on")
    ).agg(F.count("*").alias("rows"), F.max("loaded_at").alias("loaded_at"))
    report_inputs_df = explode_day_range(
        arrivals.withColumn("row_dt", F.col("dt")), day_number(), last_report_day
    )
    is_late = arrival_delay_days() > DUE_AFTER_DAYS
    report_dates = report_inputs_df.groupBy("dt").agg(
        total("rows", is_late).alias("missed_rows"),
        F.count_distinct(F.when(is_late, F.col("row_dt"))).alias("missed_days"),
        F.max("loaded_at").alias("rerun_after"),
        F.bool_or(F.col("row_dt") == F.col("dt")).alias("was_built"),
    )
    return report_dates.where(F.col("was_built") & (F.col("missed_rows") > 0)).drop(
        "was_built"
    )


def stale_report_partitions(
    tiered_activity: DataFrame, activity: DataFrame, qualified: DataFrame
) -> DataFrame:
    """Return the stale partitions of each ``report``, with their late row count and latest arrival time."""
    stale_by_report = {
        "user_coverage": _find_stale_days(tiered_activity, month_end_number()),
        "publishing": _find_stale_days(
            union_by_name([activity, qualified]), day_number() + WEEK_LOOKBACK_DAYS
        ),
    }
    return union_by_name(
        stale_df.select(F.lit(report).alias("report"), "*")
        for report, stale_df in stale_by_report.items()
    )


def run_partition_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every daily input for missing days, late rows, duplicates and rows without a publisher."""
    return audit_arrivals(
        {name: read_input(spark, data_dir, name) for name in DAILY_SCHEMAS}
    )


def run_stale_report_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the coverage and publishing report partitions that need a backfill due to late-arriving data."""
    inputs = read_inputs(
        spark, data_dir, "tiered_activity", "activity", "qualified_activity"
    )
    return stale_report_partitions(*inputs)

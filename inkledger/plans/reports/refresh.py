"""Incrementally refresh the report tables, rebuilding only the partitions affected by late-arriving data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.dates import first_of_month, parse_day, expand_days
from inkledger.domain import WEEK_LOOKBACK_DAYS
from inkledger.operators.combine import left_join_optional_summary, union_by_name
from inkledger.plans.quality.arrivals import stale_report_partitions
from inkledger.plans.reports.backfill import backfill, collect_distinct_days
from inkledger.plans.reports.coverage import coverage_history, coverage_table
from inkledger.plans.reports.publishing import publishing_history, publishing_table
from inkledger.sources.frames import create_small_df
from inkledger.sources.inputs import read_inputs
from inkledger.sources.workspace import resolve_output_dir


def _find_stale_days_since(
    arrived_from: str, tiered_df: DataFrame, published: list[DataFrame]
) -> DataFrame:
    """Find partitions made stale by rows loaded on or after ``arrived_from``, without a full history scan.

    The ``loaded_at`` predicate is pushed down to the scan, where Parquet statistics allow older files to be skipped.
    """
    cutoff_ts = F.lit(parse_day(arrived_from).isoformat()).cast("timestamp_ntz")
    is_new = F.col("loaded_at") >= cutoff_ts
    month_starts = set(
        map(first_of_month, collect_distinct_days(tiered_df.where(is_new)))
    )
    coverage_days = [
        dt
        for dt in expand_days(month_starts, after=30)
        if first_of_month(dt) in month_starts
    ]
    publishing_days = expand_days(
        collect_distinct_days(*(df.where(is_new) for df in published)),
        WEEK_LOOKBACK_DAYS,
        WEEK_LOOKBACK_DAYS,
    )
    pruned_dfs = [
        tiered_df.where(F.col("dt").isin(coverage_days)),
        *(df.where(F.col("dt").isin(publishing_days)) for df in published),
    ]
    return stale_report_partitions(*pruned_dfs).where(F.col("rerun_after") >= cutoff_ts)


def run_refresh_stale_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
    arrived_from: str | None = None,
) -> DataFrame:
    """Rebuild and list the coverage and publishing partitions that are missing late-arriving rows.

    Set ``arrived_from`` to the date of the previous refresh to skip rows that it already processed.
    The result includes each rebuilt partition's number of missed input rows and its new row count.
    """
    tiered_df, *publishing_input_dfs = read_inputs(
        spark, data_dir, "tiered_activity", "activity", "qualified_activity"
    )
    if arrived_from is None:
        stale_df = stale_report_partitions(tiered_df, *publishing_input_dfs)
    else:
        stale_df = _find_stale_days_since(arrived_from, tiered_df, publishing_input_dfs)
    stale_df = stale_df.select("report", "dt", "missed_rows")
    # Safe to collect: at most one row per report and calendar day.
    stale_partitions = stale_df.collect()

    out_dir = resolve_output_dir(spark, out_dir)
    reports = {
        "user_coverage": (
            coverage_table(spark, out_dir, database),
            partial(coverage_history, tiered_df),
        ),
        "publishing": (
            publishing_table(spark, out_dir, database),
            partial(publishing_history, *publishing_input_dfs),
        ),
    }
    rebuilt_dfs = []
    for report_name, (table, build_range) in reports.items():
        stale_days = [row.dt for row in stale_partitions if row.report == report_name]
        backfill(table, stale_days, build_range)
        rebuilt_dfs.append(
            table.read(stale_days).select(F.lit(report_name).alias("report"), "dt")
        )
    row_counts_df = (
        union_by_name(rebuilt_dfs)
        .groupBy("report", "dt")
        .agg(F.count("*").alias("row_count"))
    )
    return left_join_optional_summary(
        create_small_df(spark, stale_partitions, stale_df.schema),
        row_counts_df,
        ["report", "dt"],
        {"row_count": 0},
    )

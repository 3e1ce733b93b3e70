"""Cross-table and period-over-period comparisons."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.domain import CHANNEL_COLUMN, REPORT_DATE, WEEK_LABELS, has_user_id
from inkledger.functions.aggregates import alias_columns
from inkledger.functions.days import shift_day
from inkledger.functions.numbers import difference
from inkledger.operators.aggregation import grouped_sums
from inkledger.operators.combine import (
    join_daily_metrics,
    join_snapshots,
    left_join_optional_summary,
    merge_summaries,
    union_labelled_periods,
)
from inkledger.plans.reports.audit import audit_flag_counts
from inkledger.sources.inputs import read_input, read_inputs


def run_programme_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of all-time audit flag counts, earnings and fines."""
    user_stat, earnings, penalties = read_inputs(
        spark, data_dir, "user_stat", "earnings", "penalties"
    )
    earnings_total = earnings.agg(F.sum("amount").alias("earned"))
    fines_total = penalties.agg(F.sum("amount").alias("fined"))
    return merge_summaries(
        [
            user_stat.agg(*alias_columns(audit_flag_counts())),
            earnings_total,
            fines_total,
        ]
    )


def run_revenue_on_fined_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily earnings to daily fines, keeping only days that have both."""
    earnings, penalties = read_inputs(spark, data_dir, "earnings", "penalties")
    return join_daily_metrics(
        earnings.groupBy("dt").agg(F.sum("amount").alias("earned")),
        penalties.groupBy("dt").agg(F.sum("amount").alias("fined")),
    )


def run_earnings_with_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each paid publisher's all-time earnings to their fines, defaulting to 0 as most have none."""
    earnings, penalties = read_inputs(spark, data_dir, "earnings", "penalties")
    publisher_earnings = (
        earnings.where(has_user_id())
        .groupBy("user_id")
        .agg(F.sum("amount").alias("earned"))
    )
    publisher_fines = penalties.groupBy("user_id").agg(
        F.count("*").alias("fines"), F.sum("amount").alias("fined")
    )
    return left_join_optional_summary(
        publisher_earnings, publisher_fines, ["user_id"], {"fines": 0, "fined": 0}
    )


def run_accounts_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each passport's daily revenue and views with the previous day's, where both days have data."""
    daily_totals = grouped_sums(
        read_input(spark, data_dir, "earnings"), ["passport", "dt"], ["amount", "pv"]
    )
    return join_snapshots(
        daily_totals,
        daily_totals.withColumn("dt", shift_day("dt", 1)),
        ["passport", "dt"],
        ["amount", "pv"],
    )


def run_channels_week_on_week(
    spark: SparkSession, data_dir: str, dt: str = REPORT_DATE
) -> DataFrame:
    """Union each channel's revenue and views on the report date with those from a week earlier."""
    columns = [CHANNEL_COLUMN, "amount", "pv"]
    daily_totals = grouped_sums(
        read_input(spark, data_dir, "earnings"),
        ["dt", CHANNEL_COLUMN],
        ["amount", "pv"],
    )
    return union_labelled_periods(daily_totals, dt, WEEK_LABELS, columns, "week_flag")


def run_unattributed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily net and absolute differences between total views and the sum of per-device views."""
    device_views = F.col("pc_pv") + F.col("wap_pv") + F.col("app_pv")
    gaps = {
        "net_gap": F.sum(difference("pv", device_views)),
        "gross_gap": F.sum(difference("pv", device_views, absolute=True)),
    }
    return (
        read_input(spark, data_dir, "earnings").groupBy("dt").agg(*alias_columns(gaps))
    )


def run_fine_evidence_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fines per publisher and day, with the preceding seven-day range whose traffic they relate to."""
    daily_fines = grouped_sums(
        read_input(spark, data_dir, "penalties"), ["user_id", "dt"], ["amount"]
    )
    return daily_fines.withColumns(
        {"evidence_from": shift_day("dt", -7), "evidence_through": shift_day("dt", -1)}
    )

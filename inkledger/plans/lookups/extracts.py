"""Row-level extracts for drilling down into report metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.domain import (
    CHANNEL_COLUMN,
    PAPER_COUNT_COLUMN,
    REPORT_DATE,
    WEEK_LOOKBACK_DAYS,
    is_active,
    is_approved,
    is_head_publisher,
)
from inkledger.operators.filters import (
    scan_date_range,
    scan_day,
    scan_month_to_date,
    scan_offset_day,
    scan_trailing_window,
)
from inkledger.plans.reports.coverage import filter_covered_rows
from inkledger.sources.inputs import read_input


def run_earnings_of_day(
    spark: SparkSession, data_dir: str, dt: str = REPORT_DATE
) -> DataFrame:
    """Return the settlement rows for one day."""
    return scan_day(read_input(spark, data_dir, "earnings"), dt)


def run_earnings_of_earlier_day(
    spark: SparkSession, data_dir: str, dt: str = REPORT_DATE, offset_days: int = -7
) -> DataFrame:
    """Return the settlement rows for the comparison date, by default a week before the report date."""
    return scan_offset_day(read_input(spark, data_dir, "earnings"), dt, offset_days)


def run_activity_in_range(
    spark: SparkSession, data_dir: str, first: str = "20181011", last: str = REPORT_DATE
) -> DataFrame:
    """Return the activity snapshots for a date range."""
    return scan_date_range(read_input(spark, data_dir, "activity"), first, last)


def run_qualified_activity_of_week(
    spark: SparkSession,
    data_dir: str,
    dt: str = REPORT_DATE,
    lookback_days: int = WEEK_LOOKBACK_DAYS,
) -> DataFrame:
    """Return qualified publishers' activity rows for a report week."""
    return scan_trailing_window(
        read_input(spark, data_dir, "qualified_activity"), dt, lookback_days
    )


def run_tiered_activity_of_month(
    spark: SparkSession, data_dir: str, dt: str = REPORT_DATE
) -> DataFrame:
    """Return the month-to-date tiered activity rows, including the report date."""
    return scan_month_to_date(read_input(spark, data_dir, "tiered_activity"), dt)


def run_covered_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows counted in user coverage: those with a status, plus head publishers without one."""
    return filter_covered_rows(read_input(spark, data_dir, "tiered_activity"))


def run_productive_head_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots in which an approved head publisher was active and published."""
    activity = read_input(spark, data_dir, "activity")
    return activity.where(
        is_approved()
        & is_head_publisher()
        & is_active()
        & (F.col(PAPER_COUNT_COLUMN) > 0)
    )


def run_accounting_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map settlements to the accounting schema, excluding names, logins and addresses."""
    return read_input(spark, data_dir, "earnings").select(
        F.col("user_id").alias("account_id"),
        F.col("dt").alias("booking_dt"),
        F.lit("revenue_share").alias("posting_type"),
        "amount",
        (F.col("wap_pv") + F.col("app_pv")).alias("mobile_pv"),
    )


def run_account_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct name, login and channel combinations under which each publisher has been paid."""
    earnings = read_input(spark, data_dir, "earnings")
    return earnings.select(
        "user_id", "user_name", "passport", CHANNEL_COLUMN
    ).distinct()

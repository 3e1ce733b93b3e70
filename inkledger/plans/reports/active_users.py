"""Daily active user reports for approved publishers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.dates import add_days
from inkledger.domain import REPORT_DATE, WEEK_LOOKBACK_DAYS, is_active, is_approved
from inkledger.operators.aggregation import distinct_share
from inkledger.operators.filters import scan_date_range, scan_trailing_window
from inkledger.sources.inputs import read_input

_TREND_LOOKBACK_DAYS = 4


def active_ratio(activity_df: DataFrame) -> DataFrame:
    """Compute the active count, total count and active ratio of approved publishers per day.

    Days with no active rows are excluded, on the assumption that their activity state was not recorded.
    """
    shares_df = distinct_share(
        activity_df.where(is_approved()), ["dt"], "user_id", is_active()
    )
    return shares_df.withColumnsRenamed(
        {"matching": "active_number", "members": "pass_number", "share": "active_ratio"}
    )


def compute_active_ratio_trend(
    activity_df: DataFrame, first: str, last: str
) -> DataFrame:
    """Compute :func:`active_ratio` from ``first`` to ``last`` inclusive, newest first."""
    return active_ratio(scan_date_range(activity_df, first, last)).orderBy(F.desc("dt"))


def compute_daily_active_users(
    activity_df: DataFrame, dt: str, lookback_days: int = WEEK_LOOKBACK_DAYS
) -> DataFrame:
    """Compute the daily count and ratio of active approved publishers over the trailing week, newest first."""
    week_df = scan_trailing_window(activity_df, dt, lookback_days)
    return active_ratio(week_df).drop("pass_number").orderBy(F.desc("dt"))


def run_report_active_ratio_trend(
    spark: SparkSession,
    data_dir: str,
    first: str | None = None,
    last: str = REPORT_DATE,
) -> DataFrame:
    """Report the daily active ratio of approved publishers over a date range (five days by default)."""
    first = add_days(last, -_TREND_LOOKBACK_DAYS) if first is None else first
    return compute_active_ratio_trend(
        read_input(spark, data_dir, "activity"), first, last
    )


def run_report_daily_active_users(
    spark: SparkSession,
    data_dir: str,
    dt: str = REPORT_DATE,
    lookback_days: int = WEEK_LOOKBACK_DAYS,
) -> DataFrame:
    """Report daily active approved publishers for the week ending on the report date."""
    return compute_daily_active_users(
        read_input(spark, data_dir, "activity"), dt, lookback_days
    )

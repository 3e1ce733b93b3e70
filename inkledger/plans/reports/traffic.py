"""Weekly traffic report for qualified publishers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.domain import PAPER_COUNT_COLUMN, REPORT_DATE, TIERS, WEEK_LOOKBACK_DAYS
from inkledger.functions.aggregates import (
    conditional_sum_crosstab,
    conditional_sum_pivot,
    alias_columns,
    sum_measures,
)
from inkledger.operators.filters import scan_trailing_window
from inkledger.operators.workdays import add_workday_flag
from inkledger.sources.inputs import read_inputs


def summarize_weekly_traffic(
    qualified_df: DataFrame,
    dt: str,
    calendar_df: DataFrame | None = None,
    lookback_days: int = WEEK_LOOKBACK_DAYS,
) -> DataFrame:
    """Aggregate the trailing week's articles by tier and day type, and page views by tier, per level and status.

    ``media_num`` and ``active_media_num`` count rows, not distinct publishers. ``week_flagend`` denotes non-workdays.
    Rows are pre-aggregated by day and tier so the calendar lookup and conditional sums process fewer rows.
    """
    group_keys = ["level", "audit_status"]
    count_aggs = {
        "media_num": F.count("user_id"),
        "active_media_num": F.count_if(F.col(PAPER_COUNT_COLUMN) > 0),
    }
    daily_totals_df = (
        scan_trailing_window(qualified_df, dt, lookback_days)
        .groupBy(*group_keys, "dt", "fc_level")
        .agg(*alias_columns(count_aggs | sum_measures([PAPER_COUNT_COLUMN, "pv"])))
    )
    day_types = {
        "workday": F.col("is_workday") == 1,
        "week_flagend": F.col("is_workday") == 0,
    }
    measures = (
        sum_measures(count_aggs)
        | {"content_num": F.sum(PAPER_COUNT_COLUMN)}
        | conditional_sum_pivot(
            PAPER_COUNT_COLUMN, "fc_level", TIERS, "{}_published_num"
        )
        | conditional_sum_crosstab(
            PAPER_COUNT_COLUMN, day_types, "fc_level", TIERS, "{}_paper_{}_num"
        )
        | conditional_sum_pivot("pv", "fc_level", TIERS, "{}_pv")
    )
    return (
        add_workday_flag(daily_totals_df, calendar_df)
        .groupBy(*group_keys)
        .agg(*alias_columns(measures))
    )


def run_report_weekly_traffic(
    spark: SparkSession,
    data_dir: str,
    dt: str = REPORT_DATE,
    lookback_days: int = WEEK_LOOKBACK_DAYS,
) -> DataFrame:
    """Report weekly articles and page views for qualified publishers, per level and audit status."""
    qualified_df, calendar_df = read_inputs(
        spark, data_dir, "qualified_activity", "work_calendar"
    )
    return summarize_weekly_traffic(qualified_df, dt, calendar_df, lookback_days)

"""Daily revenue reports: high-earner traffic share, revenue delta alerts and the weekly overview."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.dates import add_days
from inkledger.domain import (
    ALERT_DELTA,
    DEVICE_VIEWS,
    HIGH_EARNER_AMOUNT,
    REPORT_DATE,
    TIERS,
    TOP_EARNERS,
    VIEWS,
    WEEK_LOOKBACK_DAYS,
)
from inkledger.functions.aggregates import (
    conditional_sum_pivot,
    share_of_total,
    sum_measures,
)
from inkledger.functions.numbers import difference, to_money, safe_divide
from inkledger.operators.aggregation import grouped_sums
from inkledger.operators.distant_pairs import join_distant_snapshots
from inkledger.operators.filters import (
    filter_aggregate_threshold,
    scan_day,
    scan_trailing_window,
)
from inkledger.operators.ranking import top_n_share
from inkledger.sources.inputs import read_input

# The daily reports group accounts by their descriptive attributes, not by user_id.
_ACCOUNT_DAY_KEYS = ["dt", "level", "mp_channel_id_desc", "passport", "home_page"]

# Maps each page view column to its delta column in the alert output.
_VIEW_DELTA_COLUMNS = {
    "pv": "pv_sub",
    "pc_pv": "pv_pc_sub",
    "wap_pv": "pv_wap_pv",
    "app_pv": "pv_app_sub",
}


def compute_traffic_share(
    earnings_df: DataFrame, dt: str, min_amount: int = HIGH_EARNER_AMOUNT
) -> DataFrame:
    """Return page views by device for accounts that earned at least ``min_amount`` on ``dt``, highest earners first."""
    device_ratios = share_of_total(DEVICE_VIEWS, "pv")
    high_earners_df = filter_aggregate_threshold(
        scan_day(earnings_df, dt),
        ["user_name", *_ACCOUNT_DAY_KEYS],
        {"base_amount": F.sum("amount")} | sum_measures(DEVICE_VIEWS) | device_ratios,
        F.col("base_amount") >= min_amount,
    )
    report_df = high_earners_df.select(
        "user_name", "base_amount", *DEVICE_VIEWS, *device_ratios, *_ACCOUNT_DAY_KEYS
    )
    return report_df.orderBy(F.desc("base_amount"))


def detect_revenue_deltas(
    earnings_df: DataFrame, dt: str, offset_days: int = -1, min_delta: int = ALERT_DELTA
) -> DataFrame:
    """Find accounts whose revenue differs by at least ``min_delta`` between ``dt`` and ``dt + offset_days``.

    If a passport has several attribute combinations on a day, each is compared separately. A passport
    present on only one of the two days raises no alert. An offset of 0 self-joins the day,
    which finds passports with large revenue differences between their attribute combinations.
    """
    current_df, baseline_df = (
        grouped_sums(
            scan_day(earnings_df, day),
            ["user_name", *_ACCOUNT_DAY_KEYS],
            ["amount", *VIEWS],
        )
        for day in (dt, add_days(dt, offset_days))
    )
    pairs_df = join_distant_snapshots(
        current_df, baseline_df, "passport", ["amount", *VIEWS], min_delta
    )
    return pairs_df.select(
        "user_name",
        F.col("amount").alias("t_amount"),
        F.col("previous_amount").alias("y_amount"),
        to_money(difference("amount", "previous_amount", absolute=True)).alias(
            "amount_sub"
        ),
        *(
            difference(pv_col, f"previous_{pv_col}", absolute=True).alias(
                _VIEW_DELTA_COLUMNS[pv_col]
            )
            for pv_col in VIEWS
        ),
        *_ACCOUNT_DAY_KEYS,
    )


def revenue_overview(
    earnings_df: DataFrame,
    dt: str,
    lookback_days: int = WEEK_LOOKBACK_DAYS,
    top_n: int = TOP_EARNERS,
) -> DataFrame:
    """Compute total revenue, revenue by tier and the top earners' share for each day of the trailing week.

    Days on which no user has positive net earnings are excluded.
    """
    tier_aggs = conditional_sum_pivot("amount", "fc_level", TIERS, "{}_amount")
    week_df = scan_trailing_window(earnings_df, dt, lookback_days)
    return top_n_share(week_df, ["dt"], "user_id", "amount", top_n, tier_aggs).select(
        "dt",
        F.col("total").alias("total_amount"),
        *tier_aggs,
        to_money("top_total").alias(f"top{top_n}_amount"),
        *(
            safe_divide(tier_col, "total").alias(f"{tier_col}_ratio")
            for tier_col in tier_aggs
        ),
        F.col("top_share").alias(f"top{top_n}_amount_ratio"),
    )


def run_report_traffic_share(
    spark: SparkSession,
    data_dir: str,
    dt: str = REPORT_DATE,
    min_amount: int = HIGH_EARNER_AMOUNT,
) -> DataFrame:
    """Report the day's high earners with their traffic split by device."""
    return compute_traffic_share(
        read_input(spark, data_dir, "earnings"), dt, min_amount
    )


def run_report_revenue_delta_alert(
    spark: SparkSession,
    data_dir: str,
    dt: str = REPORT_DATE,
    min_delta: int = ALERT_DELTA,
) -> DataFrame:
    """Report accounts with a large day-over-day revenue change."""
    return detect_revenue_deltas(
        read_input(spark, data_dir, "earnings"), dt, -1, min_delta
    )


def run_report_revenue_delta_same_day(
    spark: SparkSession,
    data_dir: str,
    dt: str = REPORT_DATE,
    min_delta: int = ALERT_DELTA,
) -> DataFrame:
    """Report accounts with large same-day revenue differences across their names, levels, channels or home pages."""
    return detect_revenue_deltas(
        read_input(spark, data_dir, "earnings"), dt, 0, min_delta
    )


def run_report_revenue_overview(
    spark: SparkSession,
    data_dir: str,
    dt: str = REPORT_DATE,
    lookback_days: int = WEEK_LOOKBACK_DAYS,
) -> DataFrame:
    """Report daily revenue by tier and the top ten earners' share for the trailing week."""
    return revenue_overview(read_input(spark, data_dir, "earnings"), dt, lookback_days)

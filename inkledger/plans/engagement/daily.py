"""Daily activity metrics: active publishers, retention and churn, and publishing streaks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkledger.domain import (
    PAPER_COUNT_COLUMN,
    WEEK_LOOKBACK_DAYS,
    is_active,
    is_approved,
)
from inkledger.functions.aggregates import alias_columns, total
from inkledger.functions.days import day_key, day_number
from inkledger.functions.numbers import difference, safe_divide
from inkledger.operators.combine import left_join_optional_summary
from inkledger.operators.filters import last_day
from inkledger.operators.timelines import (
    by_day,
    aggregate_daily_flags,
    explode_day_range,
    count_rolling_distinct,
)
from inkledger.sources.inputs import read_input

_MONTH_LOOKBACK_DAYS = 29


def _fill_missing_days(activity: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the daily ``counts`` for exactly the days present in ``activity``, filling missing counts with 0."""
    defaults = dict.fromkeys(counts.drop("dt").columns, 0)
    return left_join_optional_summary(
        activity.select("dt").distinct(), counts, ["dt"], defaults
    )


def compute_cumulative_approved_active_ratio(activity: DataFrame) -> DataFrame:
    """Compute daily new and cumulative approved publishers, regardless of later status, and their active ratio."""
    first_approval_day = F.min(F.when(F.col("approved"), F.col("day"))).over(
        Window.partitionBy("user_id")
    )
    daily = (
        aggregate_daily_flags(
            activity, "user_id", {"approved": is_approved(), "active": is_active()}
        )
        .withColumn("approval", first_approval_day)
        .where(F.col("day") >= F.col("approval"))
        .groupBy("day")
        .agg(
            F.count_if(F.col("day") == F.col("approval")).alias("joined"),
            F.count_if("active").alias("active"),
        )
    )
    is_same_day = F.col("day") == day_number()
    counts = (
        explode_day_range(
            daily.withColumn("last", last_day(activity)), F.col("day"), F.col("last")
        )
        .groupBy("dt")
        .agg(
            total("joined", is_same_day).alias("newly_approved"),
            total("joined").alias("approved_so_far"),
            total("active", is_same_day).alias("active_number"),
        )
    )
    active_ratio = safe_divide("active_number", "approved_so_far")
    return _fill_missing_days(activity, counts).withColumn("active_ratio", active_ratio)


def daily_active_change(activity: DataFrame) -> DataFrame:
    """Count daily active approved publishers, split into first-time, retained and returned, plus those who lapsed."""
    days_absent = F.col("absence")
    segment_counts = {
        "active_number": F.count("*"),
        "first_time_number": F.count_if(days_absent.isNull()),
        "retained_number": F.count_if(days_absent == 0),
        "returned_number": F.count_if(days_absent > 0),
    }
    daily = (
        aggregate_daily_flags(
            activity, "user_id", {"active": is_approved() & is_active()}
        )
        .withColumn("absence", F.col("day") - F.lag("day").over(by_day("user_id")) - 1)
        .groupBy("day")
        .agg(*alias_columns(segment_counts))
    )
    is_same_day = F.col("day") == day_number()
    counts = {name: total(name, is_same_day) for name in segment_counts}
    counts["lapsed_number"] = difference(
        total("active_number", ~is_same_day), counts["retained_number"]
    )
    current_and_next_day = explode_day_range(daily, F.col("day"), F.col("day") + 1)
    return _fill_missing_days(
        activity, current_and_next_day.groupBy("dt").agg(*alias_columns(counts))
    )


def count_rolling_active_publishers(activity: DataFrame) -> DataFrame:
    """Compute, per day, exact active publisher counts for the day, report week and last 30 days, plus stickiness."""
    lookbacks = {
        "day_users": 0,
        "week_users": WEEK_LOOKBACK_DAYS,
        "month_users": _MONTH_LOOKBACK_DAYS,
    }
    count_specs = {
        name: (F.lit(True), lookback) for name, lookback in lookbacks.items()
    }
    counts = count_rolling_distinct(activity.where(is_active()), "user_id", count_specs)
    return _fill_missing_days(activity, counts).withColumn(
        "stickiness", safe_divide("day_users", "month_users")
    )


def publishing_streaks(activity: DataFrame) -> DataFrame:
    """Summarise each publisher's streaks of consecutive publishing days, including the longest and the current one.

    Uses gaps and islands: the day minus the row number is constant within a streak, so it serves as the streak id.
    """
    streaks = (
        aggregate_daily_flags(
            activity, "user_id", {"published": F.col(PAPER_COUNT_COLUMN) > 0}
        )
        .withColumn("streak", F.col("day") - F.row_number().over(by_day("user_id")))
        .groupBy("user_id", "streak")
        .agg(
            F.count("*").alias("days"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
        .withColumn("ongoing", F.col("last") == last_day(activity))
    )
    return streaks.groupBy("user_id").agg(
        F.sum("days").alias("publishing_days"),
        F.count("*").alias("streak_num"),
        F.max("days").alias("longest_days"),
        day_key(F.min_by("first", F.struct(-F.col("days"), "first"))).alias(
            "longest_start"
        ),
        total("days", F.col("ongoing")).alias("current_days"),
    )


def run_cumulative_approved_active_ratio(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the daily active share of all publishers approved to date, regardless of current status."""
    return compute_cumulative_approved_active_ratio(
        read_input(spark, data_dir, "activity")
    )


def run_daily_active_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily change in active approved publishers into first-time, retained, returned and lapsed."""
    return daily_active_change(read_input(spark, data_dir, "activity"))


def run_rolling_active_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, trailing-week and trailing-month active publisher counts for every day."""
    return count_rolling_active_publishers(read_input(spark, data_dir, "activity"))


def run_publishing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's longest and current streak of consecutive publishing days."""
    return publishing_streaks(read_input(spark, data_dir, "activity"))

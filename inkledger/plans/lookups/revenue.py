"""Ad hoc revenue queries over the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.domain import (
    CHANNEL_COLUMN,
    DEVICE_VIEWS,
    HIGH_EARNER_AMOUNT,
    REPORT_DATE,
    TIERS,
    TOP_EARNERS,
    VIEWS,
)
from inkledger.functions.aggregates import (
    conditional_sum_pivot,
    alias_columns,
    share_of_total,
    sum_measures,
)
from inkledger.functions.days import days_elapsed_in_month, month_key, month_start
from inkledger.functions.numbers import default_if_null, to_money, safe_divide
from inkledger.operators.aggregation import (
    grouped_sums,
    month_to_date_daily_average,
    reaggregate,
)
from inkledger.operators.filters import filter_aggregate_threshold
from inkledger.operators.ranking import (
    positive_totals,
    row_number_per_group,
    top_n_per_group,
    top_n_share,
)
from inkledger.operators.workdays import add_workday_flag
from inkledger.sources.inputs import read_input, read_inputs


def run_revenue_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the all-time settlement count, distinct publisher count, revenue and views."""
    return read_input(spark, data_dir, "earnings").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("user_num"),
        *alias_columns(sum_measures(["amount", "pv"]))
    )


def run_channel_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue and views per day and channel, with views broken down by device."""
    return grouped_sums(
        read_input(spark, data_dir, "earnings"),
        ["dt", CHANNEL_COLUMN],
        ["amount", *VIEWS],
    )


def run_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per day and channel for display, filling null channels with ``unassigned`` and null sums with 0."""
    earnings = read_input(spark, data_dir, "earnings")
    by_channel = earnings.groupBy(
        "dt", default_if_null(CHANNEL_COLUMN, "unassigned").alias("channel")
    )
    return by_channel.agg(default_if_null(F.sum("amount")).alias("amount"))


def run_channel_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per view by day, channel and tier, or null if there were no views."""
    totals = grouped_sums(
        read_input(spark, data_dir, "earnings"),
        ["dt", CHANNEL_COLUMN, "fc_level"],
        ["amount", "pv"],
    )
    return totals.withColumn("amount_per_view", safe_divide("amount", "pv"))


def run_channel_device_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's share of views per day and channel."""
    by_channel = read_input(spark, data_dir, "earnings").groupBy("dt", CHANNEL_COLUMN)
    return by_channel.agg(*alias_columns(share_of_total(DEVICE_VIEWS, "pv")))


def run_channel_month_pace(
    spark: SparkSession, data_dir: str, dt: str = REPORT_DATE
) -> DataFrame:
    """Compute each channel's month-to-date average revenue and views per calendar day."""
    totals = {"daily_amount": F.sum("amount"), "daily_pv": F.sum("pv")}
    return month_to_date_daily_average(
        read_input(spark, data_dir, "earnings"), dt, [CHANNEL_COLUMN], totals
    )


def run_level_tier_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per day and publisher level, pivoted by tier."""
    by_level = read_input(spark, data_dir, "earnings").groupBy("dt", "level")
    return by_level.agg(
        *alias_columns(conditional_sum_pivot("amount", "fc_level", TIERS, "{}_amount"))
    )


def run_credits_and_clawbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum each day's clawbacks and credits. A settlement with a null amount counts as a credit."""
    settlement_type = (
        F.when(F.col("amount") < 0, "clawback").otherwise("credit").alias("kind")
    )
    by_type = read_input(spark, data_dir, "earnings").groupBy("dt", settlement_type)
    return by_type.agg(F.count("*").alias("row_count"), F.sum("amount").alias("amount"))


def run_high_earning_days(
    spark: SparkSession, data_dir: str, min_amount: int = HIGH_EARNER_AMOUNT
) -> DataFrame:
    """Return the publisher-days with total earnings of at least ``min_amount``."""
    earnings = read_input(spark, data_dir, "earnings")
    return filter_aggregate_threshold(
        earnings,
        ["user_id", "dt"],
        sum_measures(["amount"]),
        F.col("amount") >= min_amount,
    )


def run_publisher_day_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's number of paid days and their maximum and minimum daily earnings."""
    measures = {
        "paid_days": F.count("*"),
        "best_amount": F.max("amount"),
        "worst_amount": F.min("amount"),
    }
    earnings = read_input(spark, data_dir, "earnings")
    return reaggregate(
        earnings, ["user_id", "dt"], sum_measures(["amount"]), ["user_id"], measures
    )


def run_publisher_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue and views per publisher and month, keyed by the first day of the month."""
    earnings = read_input(spark, data_dir, "earnings").withColumn(
        "month_start", month_start()
    )
    return grouped_sums(earnings, ["user_id", "month_start"], ["amount", "pv"])


def run_revenue_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per tier and day of the month to reveal month-end spikes."""
    daily_totals = grouped_sums(
        read_input(spark, data_dir, "earnings"), ["dt", "fc_level"], ["amount"]
    )
    by_day_of_month = daily_totals.groupBy(
        days_elapsed_in_month().alias("day_of_month"), "fc_level"
    )
    return by_day_of_month.agg(
        F.count("*").alias("days"), to_money(F.sum("amount")).alias("amount")
    )


def run_revenue_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per day and channel, with a workday flag from the company calendar."""
    earnings, calendar = read_inputs(spark, data_dir, "earnings", "work_calendar")
    return add_workday_flag(
        grouped_sums(earnings, ["dt", CHANNEL_COLUMN], ["amount"]), calendar
    )


def run_earners_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort publishers by all-time earnings, descending with nulls last."""
    earners = grouped_sums(
        read_input(spark, data_dir, "earnings"), ["user_id"], ["amount"]
    )
    return earners.orderBy(F.desc_nulls_last("amount"), "user_id")


def run_monthly_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank earners within each month, breaking ties by ascending ``user_id``."""
    earnings = read_input(spark, data_dir, "earnings").withColumn(
        "month_key", month_key()
    )
    earners = positive_totals(earnings, ["month_key"], "user_id", "amount")
    return row_number_per_group(earners, ["month_key"], [F.desc("amount"), "user_id"])


def run_channel_leaders(
    spark: SparkSession, data_dir: str, top: int = TOP_EARNERS
) -> DataFrame:
    """Return each channel's all-time top earners."""
    earners = positive_totals(
        read_input(spark, data_dir, "earnings"), [CHANNEL_COLUMN], "user_id", "amount"
    )
    return top_n_per_group(
        earners, [CHANNEL_COLUMN], [F.desc("amount"), "user_id"], top
    )


def run_daily_top_share(
    spark: SparkSession, data_dir: str, top: int = TOP_EARNERS
) -> DataFrame:
    """Compute the top earners' share of each day's revenue."""
    shares = top_n_share(
        read_input(spark, data_dir, "earnings"), ["dt"], "user_id", "amount", top
    )
    return shares.withColumn("top_total", to_money("top_total"))

"""Accruals for revenue that has been earned but whose settlement rows have not arrived yet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.domain import DUE_AFTER_DAYS, REPORT_DATE
from inkledger.functions.aggregates import money_total, total
from inkledger.functions.days import arrival_delay_days, day_number, day_number_literal
from inkledger.functions.numbers import safe_divide
from inkledger.operators.aggregation import grouped_sums
from inkledger.operators.combine import left_join_optional_summary, union_by_name
from inkledger.operators.filters import min_day_number, scan_through
from inkledger.operators.timelines import explode_day_range
from inkledger.sources.inputs import read_input
from inkledger.sources.workspace import materialize

# Lookback window for the daily medians, and also how long a missing load is still expected to arrive.
_RECENT_DAYS = 14


def estimate_late_revenue_accrual(earnings: DataFrame, dt: str) -> DataFrame:
    """Return the revenue booked as of the ``dt`` close and the amount to accrue, per calendar day through ``dt``.

    For each arrival delay not yet observable for a day, accrue the average late-arriving amount that older days
    received at that delay. A recent day below half the daily median in both row count and amount is treated as a
    missing load and accrued up to the median instead. Full loads that arrived late are excluded from the averages.
    ``late_amount`` is the revenue that arrived after the close; it is not used in the estimate.
    """
    by_delay = scan_through(earnings, dt).groupBy(
        "dt", arrival_delay_days().alias("delay")
    )
    arrivals = materialize(
        by_delay.agg(money_total().alias("amount"), F.count("*").alias("rows")),
        "arrivals",
    )
    close_day = day_number_literal(dt)
    last_observable_day = close_day + DUE_AFTER_DAYS - F.col("delay")
    is_booked = day_number() <= last_observable_day
    is_recent = day_number() > close_day - _RECENT_DAYS

    date_spine = explode_day_range(
        arrivals.agg(F.min(day_number()).alias("first")).dropna(),
        F.col("first"),
        close_day,
    )
    daily_df = (
        union_by_name([arrivals, date_spine])
        .groupBy("dt")
        .agg(
            money_total(where=is_booked).alias("booked_amount"),
            money_total(where=~is_booked).alias("late_amount"),
            total("rows", is_booked).alias("rows"),
        )
    )
    medians = (
        daily_df.where(is_recent & (F.col("rows") > 0))
        .agg(F.median("booked_amount"), F.median("rows"))
        .first()
    )
    median_amount, median_rows = (F.lit(median).cast("double") for median in medians)
    is_full_load = (F.col("amount") >= median_amount / 2) & (
        F.col("rows") >= median_rows / 2
    )
    is_load_missing = (
        is_recent
        & (F.col("booked_amount") < median_amount / 2)
        & (F.col("rows") < median_rows / 2)
    )

    booked_df = arrivals.where(is_booked)
    delay_totals = grouped_sums(
        booked_df.where(~is_full_load.eqNullSafe(True)), ["delay"], ["amount"]
    )
    delay_averages = delay_totals.withColumn(
        "per_day",
        safe_divide("amount", last_observable_day - min_day_number(booked_df) + 1),
    )
    expected_df = grouped_sums(
        explode_day_range(delay_averages, last_observable_day + 1, close_day),
        ["dt"],
        ["per_day"],
    )
    accrued_amount = F.when(
        is_load_missing, median_amount - F.col("booked_amount")
    ).otherwise(F.col("per_day"))
    return left_join_optional_summary(
        daily_df, expected_df, ["dt"], {"per_day": 0.0}
    ).select(
        "dt", "booked_amount", "late_amount", accrued_amount.alias("accrued_amount")
    )


def run_late_revenue_accrual(
    spark: SparkSession, data_dir: str, dt: str = REPORT_DATE
) -> DataFrame:
    """Estimate how much of each day's revenue has yet to arrive as of the accounting close."""
    return estimate_late_revenue_accrual(read_input(spark, data_dir, "earnings"), dt)

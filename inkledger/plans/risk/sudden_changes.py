"""Detect days when an account's revenue or traffic deviates sharply from its recent baseline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.domain import ALERT_DELTA, DEVICES, HIGH_EARNER_AMOUNT, VIEWS
from inkledger.functions.aggregates import money_total, total
from inkledger.functions.days import day_key
from inkledger.functions.numbers import (
    default_if_null,
    difference,
    to_money,
    safe_divide,
)
from inkledger.operators.filters import min_day_number, last_day
from inkledger.operators.timelines import (
    by_day,
    aggregate_entity_days,
    join_previous_period,
)
from inkledger.sources.inputs import read_input

_HISTORY_DAYS = 7


def detect_revenue_swings(
    earnings: DataFrame, min_delta: int = ALERT_DELTA
) -> DataFrame:
    """Return day-over-day revenue changes of at least ``min_delta`` in either direction, per passport.

    Days without rows count as 0, so accounts that ``appeared`` or ``vanished`` are included.
    The table's first day and the day after its last are excluded because one side of the comparison is missing.
    """
    day_pairs = join_previous_period(
        aggregate_entity_days(earnings, "passport", {"amount": money_total()}),
        "passport",
        "amount",
    )
    current_amount = default_if_null("current")
    previous_amount = default_if_null("previous")
    change = to_money(difference(current_amount, previous_amount))
    change_type = (
        F.when(F.col("previous").isNull(), "appeared")
        .when(F.col("current").isNull(), "vanished")
        .when(change > 0, "rose")
        .otherwise("fell")
    )
    is_comparable = F.col("day").between(
        min_day_number(earnings) + 1, last_day(earnings)
    )
    return day_pairs.where(is_comparable & (F.abs(change) >= min_delta)).select(
        "passport",
        day_key("day").alias("dt"),
        current_amount.alias("t_amount"),
        previous_amount.alias("y_amount"),
        change.alias("amount_change"),
        change_type.alias("kind"),
    )


def detect_revenue_spikes(
    earnings: DataFrame, min_amount: int = HIGH_EARNER_AMOUNT, factor: int = 3
) -> DataFrame:
    """Return high-earning days with at least ``factor`` times the publisher's median over the previous seven days.

    Days without rows are excluded from the baseline. With an even number of days, the lower median is used.
    """
    lookback_window = by_day("user_id").rangeBetween(-_HISTORY_DAYS, -1)
    amount = F.col("amount")
    baseline = F.col("usual_amount")
    return (
        aggregate_entity_days(earnings, "user_id", {"amount": money_total()})
        .withColumn("history", F.collect_list(amount).over(lookback_window))
        .where(amount >= min_amount)
        .withColumn(
            "usual_amount",
            F.get(F.sort_array("history"), F.shiftright(F.size("history") - 1, 1)),
        )
        .where(amount >= baseline * factor)
        .select(
            "user_id",
            "dt",
            amount,
            baseline,
            F.size("history").alias("history_days"),
            to_money(amount - baseline).alias("excess_amount"),
        )
    )


def detect_device_mix_shifts(
    earnings: DataFrame,
    min_amount: int = HIGH_EARNER_AMOUNT,
    min_rise_percent: int = 25,
) -> DataFrame:
    """Return high-earning days when a device's share of views is well above its share over the previous seven days."""
    lookback_window = by_day("user_id").rangeBetween(-_HISTORY_DAYS, -1)
    device_structs = (
        F.struct(
            F.lit(device).alias("device"),
            F.col(f"{device}_pv").alias("views"),
            F.col(f"usual_{device}_pv").alias("usual_views"),
        )
        for device in DEVICES
    )
    daily_device_views = (
        aggregate_entity_days(
            earnings,
            "user_id",
            {"amount": money_total()}
            | {view_col: total(view_col) for view_col in VIEWS},
        )
        .withColumns(
            {
                f"usual_{view_col}": F.sum(view_col).over(lookback_window)
                for view_col in VIEWS
            }
        )
        .where(
            (F.col("amount") >= min_amount)
            & (F.col("pv") > 0)
            & (F.col("usual_pv") > 0)
        )
        .select("*", F.inline(F.array(*device_structs)))
    )

    def decimal_product(a: str, b: str) -> Column:
        return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")

    # Cross-multiply so that an increase exactly at the threshold is not lost to rounding.
    scaled_increase = decimal_product("views", "usual_pv") - decimal_product(
        "usual_views", "pv"
    )
    return daily_device_views.where(
        scaled_increase * 100 >= decimal_product("pv", "usual_pv") * min_rise_percent
    ).select(
        "user_id",
        "dt",
        "device",
        "amount",
        safe_divide("views", "pv").alias("share"),
        safe_divide("usual_views", "usual_pv").alias("usual_share"),
    )


def run_revenue_swing_history(
    spark: SparkSession, data_dir: str, min_delta: int = ALERT_DELTA
) -> DataFrame:
    """Report day-over-day revenue swings per account, including accounts that appear or disappear."""
    return detect_revenue_swings(read_input(spark, data_dir, "earnings"), min_delta)


def run_revenue_spike_alert(
    spark: SparkSession, data_dir: str, min_amount: int = HIGH_EARNER_AMOUNT
) -> DataFrame:
    """Report high-earning days that far exceed the publisher's recent baseline."""
    return detect_revenue_spikes(read_input(spark, data_dir, "earnings"), min_amount)


def run_device_mix_shift(
    spark: SparkSession, data_dir: str, min_amount: int = HIGH_EARNER_AMOUNT
) -> DataFrame:
    """Report high earners whose traffic suddenly shifts to one device, a sign of purchased views."""
    return detect_device_mix_shifts(read_input(spark, data_dir, "earnings"), min_amount)

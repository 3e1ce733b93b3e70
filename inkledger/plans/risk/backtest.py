"""Backtest the two daily alerts against subsequent fines to evaluate their thresholds."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkledger.domain import ALERT_DELTA, HIGH_EARNER_AMOUNT, has_user_id
from inkledger.functions.aggregates import any_row_matches, alias_columns
from inkledger.functions.days import day_number
from inkledger.functions.numbers import (
    MONEY,
    default_if_null,
    difference,
    to_money,
    safe_divide,
)
from inkledger.operators.combine import union_by_name
from inkledger.operators.filters import last_day
from inkledger.operators.ranking import running_totals
from inkledger.sources.frames import create_small_df
from inkledger.sources.inputs import read_inputs
from inkledger.sources.schemas import TEXT, build_schema

FOLLOW_UP_DAYS = 7

CURRENT_THRESHOLDS = {
    "high_earner": Decimal(HIGH_EARNER_AMOUNT),
    "revenue_delta": Decimal(ALERT_DELTA),
}


def build_scored_cases(
    earnings: DataFrame, penalties: DataFrame, follow_up_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Return alert scores and a ``hit`` label for each paid publisher-day with a complete follow-up window.

    ``hit`` is true if a fine greater than 0 falls in that window. ``high_earner`` is the daily total, and
    ``revenue_delta`` is its absolute change from the previous day, or null if the publisher has no earnings row then.
    """
    if follow_up_days < 1:
        raise ValueError(f"follow_up_days must be at least 1, got {follow_up_days}")
    payments = earnings.select(
        "user_id", "dt", default_if_null("amount").alias("amount")
    )
    fines = penalties.where(F.col("amount") > 0).select(
        "user_id", "dt", F.lit(True).alias("fined")
    )
    publisher_days = (
        union_by_name([payments, fines])
        .where(has_user_id())
        .groupBy("user_id", day_number().alias("day"))
        .agg(
            F.sum("amount").alias("earned"),
            any_row_matches(F.col("fined")).alias("fined"),
        )
    )
    publisher_window = Window.partitionBy("user_id").orderBy("day")
    previous_amount = F.max("earned").over(publisher_window.rangeBetween(-1, -1))
    case_columns = {
        "hit": F.max("fined")
        .over(publisher_window.rangeBetween(1, follow_up_days))
        .eqNullSafe(True),
        "high_earner": to_money("earned"),
        "revenue_delta": to_money(difference("earned", previous_amount, absolute=True)),
    }
    is_case = F.col("earned").isNotNull() & (
        F.col("day") + follow_up_days <= last_day(earnings)
    )
    return (
        publisher_days.withColumns(case_columns)
        .where(is_case)
        .select("user_id", *case_columns)
    )


def backtest_thresholds(cases: DataFrame) -> DataFrame:
    """Compute each alert's volume, precision and recall at its current threshold and at every positive score.

    Cases are counted per score, then accumulated in descending score order, one range at a time. Each publisher is
    counted only at their highest score, so the distinct publisher count is also a running total. Cases below every
    threshold are grouped at 0, where they contribute only to the recall denominator.
    """
    scores = cases.unpivot(
        ["user_id", "hit"], list(CURRENT_THRESHOLDS), "alert", "score"
    )
    score_window = Window.partitionBy("user_id", "alert").orderBy(F.desc("score"))
    ranked_scores = scores.withColumns(
        {
            "threshold": to_money(F.greatest("score", F.lit(0))),
            "is_best": F.row_number().over(score_window) == 1,
        }
    )
    current_thresholds = create_small_df(
        cases.sparkSession,
        CURRENT_THRESHOLDS.items(),
        build_schema(alert=TEXT, threshold=MONEY),
    )
    count_exprs = {
        "alert_num": F.count("user_id"),
        "hit_num": F.count_if("hit"),
        "publisher_num": F.count_if("is_best"),
    }
    threshold_counts = (
        union_by_name([ranked_scores, current_thresholds])
        .groupBy("alert", "threshold")
        .agg(*alias_columns(count_exprs))
    )
    cumulative_counts = running_totals(
        threshold_counts,
        ["alert"],
        [F.desc("threshold")],
        {name: F.col(name) for name in count_exprs},
    )
    return cumulative_counts.where(F.col("threshold") > 0).select(
        "alert",
        "threshold",
        *count_exprs,
        safe_divide("hit_num", "alert_num").alias("alert_precision"),
        safe_divide("hit_num", "hit_num_total").alias("alert_recall"),
    )


def run_alert_threshold_backtest(
    spark: SparkSession, data_dir: str, follow_up_days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Backtest the two daily alerts against subsequent fines at every threshold."""
    return backtest_thresholds(
        build_scored_cases(
            *read_inputs(spark, data_dir, "earnings", "penalties"), follow_up_days
        )
    )

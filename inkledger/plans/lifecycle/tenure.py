"""Survival analysis of how long approved publishers stay in the programme."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkledger.domain import audit_event_conditions
from inkledger.functions.days import day_key, month_key
from inkledger.functions.numbers import safe_divide
from inkledger.operators.filters import last_day
from inkledger.operators.timelines import aggregate_daily_flags
from inkledger.sources.inputs import read_input


def _get_first_memberships(user_stat: DataFrame) -> DataFrame:
    """Return each publisher's first approval day, next exit day (if any), and whether they were ``removed``."""
    day, removed = F.col("day"), F.col("removed")
    left_on = F.min(F.when(F.col("withdrew") | removed, day))
    return (
        aggregate_daily_flags(
            user_stat,
            "user_id",
            audit_event_conditions("admitted", "withdrew", "removed"),
        )
        .withColumn(
            "approved_on",
            F.min(F.when(F.col("admitted"), day)).over(Window.partitionBy("user_id")),
        )
        .where(day >= F.col("approved_on"))
        .groupBy("user_id", "approved_on")
        .agg(
            left_on.alias("left_on"),
            F.min(F.when(removed, day)).eqNullSafe(left_on).alias("removed"),
        )
    )


def estimate_approval_tenure(user_stat: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of each monthly approval cohort.

    Recent members have a short observation period, so a simple ratio would overstate their retention. Instead,
    members count as at risk only while observed and are right-censored at the table's last day. The result has
    one row per cohort and tenure at which a member left or was censored.
    """
    has_left = F.col("left_on").isNotNull()
    removed = F.col("removed")
    observation_end = F.coalesce("left_on", last_day(user_stat))
    event_counts = (
        _get_first_memberships(user_stat)
        .withColumn("tenure_days", observation_end - F.col("approved_on"))
        .groupBy(month_key(day_key("approved_on")).alias("month_key"), "tenure_days")
        .agg(
            F.count("*").alias("members"),
            F.count_if(has_left & ~removed).alias("withdrew_num"),
            F.count_if(has_left & removed).alias("removed_num"),
        )
    )
    cohort_window = Window.partitionBy("month_key")
    conditional_survival = 1 - safe_divide(
        F.col("withdrew_num") + F.col("removed_num"), "at_risk_num"
    )
    return (
        event_counts.withColumn(
            "at_risk_num",
            F.sum("members").over(cohort_window.orderBy(F.desc("tenure_days"))),
        )
        .withColumn(
            "staying_share",
            F.product(conditional_survival).over(cohort_window.orderBy("tenure_days")),
        )
        .drop("members")
    )


def run_approval_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long each monthly approval cohort stays before withdrawal or removal."""
    return estimate_approval_tenure(read_input(spark, data_dir, "user_stat"))

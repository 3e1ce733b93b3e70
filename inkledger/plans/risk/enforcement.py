"""Policy enforcement checks: payments to unapproved publishers and the effect of fines on activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.domain import PAPER_COUNT_COLUMN, has_user_id, is_approved
from inkledger.functions.aggregates import money_total, total
from inkledger.functions.days import day_key, day_number
from inkledger.operators.filters import min_day_number, last_day
from inkledger.operators.timelines import (
    aggregate_entity_days,
    join_day_range,
    join_as_of,
)
from inkledger.sources.inputs import read_inputs


def find_unapproved_earnings(earnings: DataFrame, activity: DataFrame) -> DataFrame:
    """Return paid publisher-days with no approval in the latest snapshot as of that day, regardless of its age."""
    paid_days = aggregate_entity_days(
        earnings, "user_id", {"amount": money_total()}
    ).where(F.col("amount") > 0)
    statuses = (
        activity.where(has_user_id()).select("user_id", "dt", "audit_status").distinct()
    )
    snapshots = statuses.withColumns({"day": day_number(), "approved": is_approved()})
    return (
        join_as_of(paid_days, snapshots, "user_id", ["day", "approved", "audit_status"])
        .where(~F.col("fact.approved").eqNullSafe(True))
        .select(
            "user_id",
            "dt",
            "amount",
            day_key("fact.day").alias("status_dt"),
            "fact.audit_status",
        )
    )


def compute_penalty_effect(
    penalties: DataFrame, tiered_activity: DataFrame, window_days: int = 7
) -> DataFrame:
    """Sum a publisher's articles and views over the ``window_days`` days before and after each day they were fined.

    ``is_complete`` is true when the activity table's date range covers both periods.
    """
    fined_on = F.col("fined_on")
    fines = aggregate_entity_days(
        penalties, "user_id", {"penalty_amount": money_total()}
    ).withColumnRenamed("day", "fined_on")
    measures = {"papers": F.sum(PAPER_COUNT_COLUMN), "pv": F.sum("pv")}
    traffic = aggregate_entity_days(tiered_activity, "user_id", measures)
    periods = {"before": F.col("day") < fined_on, "after": F.col("day") > fined_on}
    effects = (
        join_day_range(
            fines, traffic, "user_id", fined_on - window_days, fined_on + window_days
        )
        .groupBy("user_id", "fined_on", "penalty_amount")
        .agg(
            *(
                total(measure, in_period).alias(f"{measure}_{period}")
                for measure in measures
                for period, in_period in periods.items()
            )
        )
    )
    is_complete = fined_on.between(
        min_day_number(tiered_activity) + window_days,
        last_day(tiered_activity) - window_days,
    )
    flagged = effects.withColumn("is_complete", is_complete.eqNullSafe(True))
    return flagged.withColumn("fined_on", day_key(fined_on)).withColumnRenamed(
        "fined_on", "dt"
    )


def run_unapproved_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report earnings credited to publishers whose latest known status at the time was not approved."""
    return find_unapproved_earnings(
        *read_inputs(spark, data_dir, "earnings", "activity")
    )


def run_penalty_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fined publisher's articles and views in the week before and the week after the fine."""
    return compute_penalty_effect(
        *read_inputs(spark, data_dir, "penalties", "tiered_activity")
    )

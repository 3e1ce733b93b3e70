"""Application metrics: audit turnaround and backlog, conversion funnel, and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkledger.domain import (
    PAPER_COUNT_COLUMN,
    audit_event_conditions,
    has_user_id,
    is_approved,
    is_rejected,
)
from inkledger.functions.aggregates import total
from inkledger.functions.days import day_key, day_number, week_start_number
from inkledger.functions.numbers import safe_divide
from inkledger.operators.combine import left_join_optional_summary, union_by_name
from inkledger.operators.filters import last_day
from inkledger.operators.skew import shuffle_join
from inkledger.operators.timelines import (
    aggregate_daily_flags,
    next_non_null_value,
    explode_day_range,
)
from inkledger.sources.inputs import read_inputs


def match_application_decisions(user_stat: DataFrame, activity: DataFrame) -> DataFrame:
    """Match each publisher's application days to the first later day with an approved or rejected status.

    ``decision`` is a struct of ``day`` and ``approved``, and is null while the application is pending.
    """
    flags = audit_event_conditions("applied") | {
        "approved": is_approved(),
        "rejected": is_rejected(),
    }
    decision = F.when(
        F.col("approved") | F.col("rejected"), F.struct("day", "approved")
    )
    return (
        aggregate_daily_flags(union_by_name([user_stat, activity]), "user_id", flags)
        .withColumn("decision", next_non_null_value(decision, "user_id"))
        .where("applied")
        .select("user_id", "day", "decision")
    )


def compute_audit_turnaround(user_stat: DataFrame, activity: DataFrame) -> DataFrame:
    """Return each application's outcome and wait time in days. Multiple applications may share one decision."""
    approved = F.col("decision.approved")
    return match_application_decisions(user_stat, activity).select(
        "user_id",
        day_key("day").alias("apply_dt"),
        day_key("decision.day").alias("decision_dt"),
        F.when(approved, "approved")
        .when(~approved, "rejected")
        .otherwise("pending")
        .alias("outcome"),
        (F.col("decision.day") - F.col("day")).alias("wait_days"),
    )


def compute_audit_backlog(user_stat: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute new, decided and open application counts and backlog age for each day with a queued application.

    Applications are pre-aggregated by application and decision date, so the explode scales with the number of
    date pairs rather than publishers.
    """
    applied_on = F.col("applied_on")
    decided_on = F.col("decided_on")
    current_day = day_number()
    wait_intervals = (
        match_application_decisions(user_stat, activity)
        .groupBy(
            F.col("day").alias("applied_on"), F.col("decision.day").alias("decided_on")
        )
        .agg(F.count("*").alias("applications"))
        .withColumn(
            "until",
            F.coalesce(decided_on, last_day(union_by_name([user_stat, activity]))),
        )
    )
    is_open = ~decided_on.eqNullSafe(current_day)
    wait_days = current_day - applied_on
    open_count = total("applications", is_open)
    return (
        explode_day_range(wait_intervals, applied_on, F.col("until"))
        .groupBy("dt")
        .agg(
            total("applications", wait_days == 0).alias("applied_num"),
            total("applications", ~is_open).alias("decided_num"),
            open_count.alias("open_num"),
            safe_divide(
                total(F.col("applications") * wait_days, is_open), open_count
            ).alias("mean_open_days"),
            F.max(F.when(is_open, wait_days)).alias("longest_open_days"),
        )
    )


def build_application_funnel(user_stat: DataFrame, earnings: DataFrame) -> DataFrame:
    """Count applicants who were approved, then earned or churned, by week of first application."""
    day = F.col("day")
    publisher_window = Window.partitionBy("user_id")
    applicants = (
        aggregate_daily_flags(
            user_stat,
            "user_id",
            audit_event_conditions("applied", "admitted", "withdrew", "removed"),
        )
        .withColumn(
            "applied_on", F.min(F.when(F.col("applied"), day)).over(publisher_window)
        )
        .where(day >= F.col("applied_on"))
        .groupBy("user_id", "applied_on")
        .agg(
            F.min(F.when(F.col("admitted"), day)).alias("approved_on"),
            F.max(F.when(F.col("withdrew") | F.col("removed"), day)).alias(
                "last_left_on"
            ),
        )
    )
    earning_days = aggregate_daily_flags(
        earnings, "user_id", {"earns": F.col("amount") > 0}
    )
    funnel_dates = (
        shuffle_join(applicants, earning_days, ["user_id"], "left")
        .groupBy(*applicants.columns)
        .agg(F.min(F.when(day >= F.col("approved_on"), day)).alias("earned_on"))
    )
    return funnel_dates.groupBy(
        day_key(week_start_number(day_key("applied_on"))).alias("week_start")
    ).agg(
        F.count("*").alias("applied_num"),
        F.count("approved_on").alias("approved_num"),
        F.count("earned_on").alias("earning_num"),
        F.count_if(F.col("last_left_on") >= F.col("approved_on")).alias("left_num"),
        F.avg(F.col("earned_on") - F.col("applied_on")).alias("days_to_earning"),
    )


def compute_approval_retention(user_stat: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute the share of each first-approval cohort that published, per week from the cohort week onward."""
    cohort_members = (
        user_stat.where(has_user_id() & (F.col("if_access") == 1))
        .groupBy("user_id")
        .agg(F.min(week_start_number()).alias("cohort"))
    )
    cohort, end_day = F.col("cohort"), F.col("until")
    cohort_weeks = (
        cohort_members.groupBy("cohort")
        .agg(F.count("*").alias("cohort_size"))
        .withColumn("until", last_day(activity))
        .withColumn(
            "week",
            F.explode(F.when(cohort <= end_day, F.sequence(cohort, end_day, F.lit(7)))),
        )
    )
    publishing_weeks = activity.where(
        has_user_id() & (F.col(PAPER_COUNT_COLUMN) > 0)
    ).select("user_id", week_start_number().alias("week"))
    retained_counts = (
        shuffle_join(publishing_weeks.distinct(), cohort_members, ["user_id"])
        .groupBy("cohort", "week")
        .agg(F.count("*").alias("publishing_num"))
    )
    return left_join_optional_summary(
        cohort_weeks, retained_counts, ["cohort", "week"], {"publishing_num": 0}
    ).select(
        day_key(cohort).alias("cohort_week"),
        ((F.col("week") - cohort) / 7).cast("int").alias("week_offset"),
        "cohort_size",
        "publishing_num",
        safe_divide("publishing_num", "cohort_size").alias("retention"),
    )


def run_audit_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome and audit wait time of each application."""
    return compute_audit_turnaround(
        *read_inputs(spark, data_dir, "user_stat", "activity")
    )


def run_audit_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the end-of-day size and age of the audit backlog, for staffing the audit team."""
    return compute_audit_backlog(*read_inputs(spark, data_dir, "user_stat", "activity"))


def run_application_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weekly funnel from application through approval to first earnings or churn."""
    return build_application_funnel(
        *read_inputs(spark, data_dir, "user_stat", "earnings")
    )


def run_approval_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each weekly approval cohort that is still publishing in later weeks."""
    return compute_approval_retention(
        *read_inputs(spark, data_dir, "user_stat", "activity")
    )

"""Ad hoc publisher and article queries over the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.domain import (
    APPROVED,
    PAPER_COUNT_COLUMN,
    STATUS_LABELS,
    TIERS,
    is_active,
    is_approved,
    is_independent,
    platform_cohorts,
    qualified_cohorts,
)
from inkledger.functions.aggregates import (
    conditional_sum_crosstab,
    count_non_null_where,
    alias_columns,
)
from inkledger.functions.codes import code_equals, decode_labels
from inkledger.functions.days import month_key
from inkledger.operators.aggregation import (
    cohort_totals,
    count_distinct_by_cohort,
    distinct_share,
    grouped_sums,
    per_capita,
)
from inkledger.operators.workdays import add_workday_flag
from inkledger.plans.reports.audit import audit_flag_counts
from inkledger.sources.inputs import read_input, read_inputs


def run_daily_audit_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications, pending audits, approvals, withdrawals and removals per day."""
    return (
        read_input(spark, data_dir, "user_stat")
        .groupBy("dt")
        .agg(*alias_columns(audit_flag_counts()))
    )


def run_snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activity snapshots and the non-null values in each field, per day."""
    activity = read_input(spark, data_dir, "activity")
    non_null_counts = (
        F.count(name).alias(f"{name}_filled")
        for name in activity.drop("dt", "loaded_at").columns
    )
    return activity.groupBy("dt").agg(F.count("*").alias("row_count"), *non_null_counts)


def run_active_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active rows with a non-null ``user_id`` per day and tier, including duplicates."""
    by_tier = read_input(spark, data_dir, "tiered_activity").groupBy("dt", "fc_level")
    return by_tier.agg(
        count_non_null_where("user_id", is_active()).alias("active_rows")
    )


def run_publishers_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct publisher count per day and level."""
    by_level = read_input(spark, data_dir, "activity").groupBy("dt", "level")
    return by_level.agg(F.count_distinct("user_id").alias("user_num"))


def run_publishers_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct publishers per month and audit status, adding the status's display label if it has one."""
    by_status = read_input(spark, data_dir, "activity").groupBy(
        month_key().alias("month_key"), "audit_status"
    )
    status_counts = by_status.agg(F.count_distinct("user_id").alias("user_num"))
    return status_counts.withColumn(
        "label", decode_labels("audit_status", STATUS_LABELS)
    )


def run_independent_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum articles per independent publisher, counting only snapshots with a real phone number."""
    independent_activity = read_input(spark, data_dir, "activity").where(
        is_independent()
    )
    return independent_activity.groupBy("user_id").agg(
        F.sum(PAPER_COUNT_COLUMN).alias("paper_num")
    )


def run_approved_by_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved publishers per day using both string and numeric comparison of the status code."""
    approval_conditions = {
        "as_text": is_approved(),
        "as_number": code_equals("audit_status", int(APPROVED)),
    }
    return count_distinct_by_cohort(
        read_input(spark, data_dir, "qualified_activity"),
        ["dt"],
        "user_id",
        approval_conditions,
    )


def run_daily_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count publishers per day in each platform cohort: all, independent, independent head and not qualified."""
    cohorts = {
        f"{name}_user_num": condition for name, condition in platform_cohorts().items()
    }
    return count_distinct_by_cohort(
        read_input(spark, data_dir, "activity"), ["dt"], "user_id", cohorts
    )


def run_daily_cohort_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily average articles per publisher in each platform cohort."""
    cohorts = platform_cohorts()
    totals = cohort_totals(
        read_input(spark, data_dir, "activity"),
        ["dt"],
        PAPER_COUNT_COLUMN,
        "user_id",
        cohorts,
    )
    return totals.select(
        "dt", *(per_capita(name).alias(f"{name}_average") for name in cohorts)
    )


def run_removed_publisher_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average articles per removed publisher by day and level, or 0 if the cohort is empty."""
    removed_cohort = {"removed": qualified_cohorts()["ilegal_drop"]}
    qualified_activity = read_input(spark, data_dir, "qualified_activity")
    totals = cohort_totals(
        qualified_activity,
        ["dt", "level"],
        PAPER_COUNT_COLUMN,
        "user_id",
        removed_cohort,
    )
    return totals.withColumn(
        "removed_average", per_capita("removed", zero_if_empty=True)
    )


def run_active_share_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active and total publisher counts and their ratio for each day and level with any activity."""
    shares = distinct_share(
        read_input(spark, data_dir, "activity"), ["dt", "level"], "user_id", is_active()
    )
    return shares.withColumnsRenamed({"matching": "active_num", "members": "user_num"})


def run_monthly_articles_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum workday and rest-day articles per month and level, in total and by tier."""
    tiered_activity, calendar = read_inputs(
        spark, data_dir, "tiered_activity", "work_calendar"
    )
    daily_totals = add_workday_flag(
        grouped_sums(
            tiered_activity, ["dt", "level", "fc_level"], [PAPER_COUNT_COLUMN]
        ),
        calendar,
    )
    day_types = {
        "workday": F.col("is_workday") == 1,
        "rest_day": F.col("is_workday") == 0,
    }
    article_sums = conditional_sum_crosstab(
        PAPER_COUNT_COLUMN, day_types, "fc_level", TIERS, "{}_{}_num"
    )
    return daily_totals.groupBy(month_key().alias("month_key"), "level").agg(
        *alias_columns(article_sums)
    )

"""Weekly publishing metrics. Weeks run from Monday to Sunday and are keyed by their start date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkledger.domain import (
    PAPER_COUNT_COLUMN,
    TIERS,
    has_known_tier,
    has_user_id,
    platform_cohorts,
)
from inkledger.functions.aggregates import alias_columns, total
from inkledger.functions.days import day_key, week_start_number
from inkledger.functions.numbers import difference, safe_divide
from inkledger.operators.aggregation import count_distinct_by_cohort, grouped_sums
from inkledger.operators.combine import merge_summaries
from inkledger.operators.timelines import get_adjacent_value
from inkledger.operators.workdays import add_workday_flag
from inkledger.sources.inputs import read_input, read_inputs


def _add_week_number(df: DataFrame) -> DataFrame:
    return df.withColumn("week", week_start_number())


def _replace_week_with_start_date(weekly_df: DataFrame) -> DataFrame:
    return weekly_df.select(
        day_key("week").alias("week_start"), *weekly_df.drop("week").columns
    )


def weekly_publisher_traffic(
    qualified_activity: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Aggregate distinct publishers, articles by day type and views per week, level and audit status."""
    keys = ["week", "level", "audit_status"]
    cohorts = {
        "publisher_num": F.lit(True),
        "active_publisher_num": F.col(PAPER_COUNT_COLUMN) > 0,
    }
    publisher_counts = count_distinct_by_cohort(
        _add_week_number(qualified_activity), keys, "user_id", cohorts
    )
    daily_df = add_workday_flag(
        grouped_sums(
            qualified_activity,
            ["dt", "level", "audit_status"],
            [PAPER_COUNT_COLUMN, "pv"],
        ),
        calendar,
    )
    traffic = (
        _add_week_number(daily_df)
        .groupBy(*keys)
        .agg(
            total(PAPER_COUNT_COLUMN).alias("content_num"),
            total(PAPER_COUNT_COLUMN, F.col("is_workday") == 1).alias(
                "workday_paper_num"
            ),
            total(PAPER_COUNT_COLUMN, F.col("is_workday") == 0).alias(
                "rest_day_paper_num"
            ),
            total("pv").alias("pv"),
        )
    )
    weekly_df = _replace_week_with_start_date(
        merge_summaries([publisher_counts, traffic], keys)
    )
    return weekly_df.withColumn(
        "papers_per_publisher", safe_divide("content_num", "publisher_num")
    )


def publishing_week_over_week(activity: DataFrame) -> DataFrame:
    """Return article and publisher counts per week and cohort, with the week-over-week change in articles."""
    cohorts = platform_cohorts()
    weekly_df = count_distinct_by_cohort(
        _add_week_number(activity),
        ["week"],
        "user_id",
        {f"{name}_users": condition for name, condition in cohorts.items()},
        {
            f"{name}_papers": total(PAPER_COUNT_COLUMN, condition)
            for name, condition in cohorts.items()
        },
    )
    cohort_structs = (
        F.struct(
            F.lit(name).alias("cohort"),
            F.col(f"{name}_papers").alias("paper_num"),
            F.col(f"{name}_users").alias("user_num"),
        )
        for name in cohorts
    )
    previous_count = get_adjacent_value(
        "paper_num", Window.partitionBy("cohort").orderBy("week"), -7, "week"
    )
    return _replace_week_with_start_date(
        weekly_df.select("week", F.inline(F.array(*cohort_structs)))
        .withColumn("previous_paper_num", previous_count)
        .withColumn("paper_change", difference("paper_num", "previous_paper_num"))
        .withColumn("change_ratio", safe_divide("paper_change", "previous_paper_num"))
    )


def compute_tier_migration(tiered_activity: DataFrame) -> DataFrame:
    """Count publisher transitions between primary tiers in consecutive weeks, including unchanged tiers.

    A publisher's primary tier is the one with the most articles. Ties go to the higher-paying tier.
    """
    tier_counts = {
        tier: total(PAPER_COUNT_COLUMN, F.col("fc_level") == tier) for tier in TIERS
    }
    max_count = F.greatest(*TIERS)
    primary_tiers = (
        _add_week_number(
            tiered_activity.where(
                has_user_id() & has_known_tier() & (F.col(PAPER_COUNT_COLUMN) != 0)
            )
        )
        .groupBy("user_id", "week")
        .agg(*alias_columns(tier_counts))
        .where(max_count > 0)
        .withColumn(
            "to_tier",
            F.coalesce(*(F.when(F.col(tier) == max_count, tier) for tier in TIERS)),
        )
    )
    previous_tier = get_adjacent_value(
        "to_tier", Window.partitionBy("user_id").orderBy("week"), -7, "week"
    )
    transitions = (
        primary_tiers.withColumn("from_tier", previous_tier)
        .where(F.col("from_tier").isNotNull())
        .groupBy("week", "from_tier", "to_tier")
        .agg(F.count("*").alias("user_num"))
    )
    from_tier_total = F.sum("user_num").over(Window.partitionBy("week", "from_tier"))
    return _replace_week_with_start_date(
        transitions.withColumn("share", safe_divide("user_num", from_tier_total))
    )


def run_weekly_publisher_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic for every calendar week, counting distinct publishers rather than rows."""
    return weekly_publisher_traffic(
        *read_inputs(spark, data_dir, "qualified_activity", "work_calendar")
    )


def run_publishing_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the week-over-week change in published articles per cohort."""
    return publishing_week_over_week(read_input(spark, data_dir, "activity"))


def run_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-over-week publisher transitions between revenue tiers."""
    return compute_tier_migration(read_input(spark, data_dir, "tiered_activity"))

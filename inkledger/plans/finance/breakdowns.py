"""Revenue and paid traffic breakdowns by channel, device, dimension combination and week."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkledger.domain import (
    CHANNEL_COLUMN,
    DEVICES,
    TIERS,
    TOP_EARNERS,
    VIEWS,
    has_known_tier,
)
from inkledger.functions.aggregates import money_total, alias_columns, total
from inkledger.functions.days import day_key, month_key, week_start_number
from inkledger.functions.numbers import (
    default_if_null,
    difference,
    format_percent,
    to_money,
    safe_divide,
)
from inkledger.operators.aggregation import cube_with_distinct, grouped_sums
from inkledger.operators.combine import merge_summaries
from inkledger.operators.ranking import positive_totals, top_n_share
from inkledger.operators.timelines import join_previous_period
from inkledger.sources.inputs import read_input
from inkledger.sources.workspace import materialize


def summarize_revenue_by_tier(earnings: DataFrame, keys: list[str]) -> DataFrame:
    """Return total, per-tier and top-earner revenue for each group with an earner. Nulls count as 0."""
    tier_amounts = {
        f"{tier}_amount": money_total(where=F.col("fc_level") == tier) for tier in TIERS
    }
    return top_n_share(
        earnings, keys, "user_id", "amount", TOP_EARNERS, tier_amounts
    ).select(
        *keys,
        to_money("total").alias("total_amount"),
        *tier_amounts,
        to_money("top_total").alias("top10_amount"),
        F.col("top_share").alias("top10_amount_ratio"),
    )


def summarize_revenue_by_channel(earnings: DataFrame) -> DataFrame:
    """Apply :func:`summarize_revenue_by_tier` per day and content channel, and add the earner count."""
    keys = ["dt", CHANNEL_COLUMN]
    earners = positive_totals(earnings, keys, "user_id", "amount").groupBy(*keys)
    summary = merge_summaries(
        [
            summarize_revenue_by_tier(earnings, keys),
            earners.agg(F.count("*").alias("earner_num")),
        ],
        keys,
    )
    top_columns = ["top10_amount", "top10_amount_ratio"]
    return summary.select(*summary.drop(*top_columns).columns, *top_columns)


def revenue_cube(earnings: DataFrame) -> DataFrame:
    """Build a cube of revenue, views, publishers and revenue per 1,000 views over month, channel, level and tier."""
    dimensions = ["month_key", CHANNEL_COLUMN, "level", "fc_level"]
    cube = cube_with_distinct(
        earnings.withColumn("month_key", month_key()),
        dimensions,
        "user_id",
        ["amount", "pv"],
    )
    amount = to_money(default_if_null("amount"))
    measures = {
        "amount": amount,
        "pv": default_if_null("pv"),
        "user_num": F.col("members"),
        "amount_per_1000_pv": safe_divide(amount * 1000, "pv"),
    }
    return cube.select("rolled_up", *dimensions, *alias_columns(measures))


def compute_revenue_bridge(earnings: DataFrame) -> DataFrame:
    """Break down the week-over-week revenue change by publisher movement: new, lost, up, down or flat.

    A week is included only if both it and the previous week have rows, so data gaps are not reported as movement.
    """
    weekly_df = earnings.groupBy("user_id", week_start_number().alias("week")).agg(
        money_total().alias("amount")
    )
    previous = F.col("previous")
    current = F.col("current")
    movement = (
        F.when(previous.isNull(), "new")
        .when(current.isNull(), "lost")
        .when(current > previous, "up")
        .when(current < previous, "down")
        .otherwise("flat")
    )
    bridge = (
        join_previous_period(weekly_df, "user_id", "amount", "week", 7)
        .groupBy("week", movement.alias("movement"))
        .agg(
            F.count("*").alias("user_num"),
            money_total(previous).alias("previous_amount"),
            money_total(current).alias("current_amount"),
        )
    )
    week_window = Window.partitionBy("week")
    has_current, has_previous = (
        F.bool_or(F.col("movement") != label).over(week_window)
        for label in ("lost", "new")
    )
    return (
        bridge.withColumn("comparable", has_current & has_previous)
        .where("comparable")
        .select(
            day_key("week").alias("week_start"),
            *bridge.drop("week").columns,
            to_money(difference("current_amount", "previous_amount")).alias(
                "amount_change"
            ),
        )
    )


def compute_revenue_rate_volume_mix(earnings: DataFrame) -> DataFrame:
    """Decompose each tier's week-over-week revenue change into effects that sum to the total change.

    ``volume_effect`` is due to overall view growth across continuing tiers, ``mix_effect`` to the tier growing
    faster or slower than the rest, and ``rate_effect`` to the change in revenue per view. If a tier has no rows
    this week, or no previous views to derive a rate from, its entire change is reported as ``entry_exit_effect``.
    Unknown tiers are grouped as ``other``.
    """
    tier = F.when(has_known_tier(), F.col("fc_level")).otherwise("other")
    weekly_df = materialize(
        grouped_sums(earnings, ["dt", "fc_level"], ["amount", "pv"])
        .groupBy(week_start_number().alias("week"), tier.alias("tier"))
        .agg(
            F.struct(money_total().alias("amount"), total("pv").alias("pv")).alias(
                "figures"
            )
        ),
        "tier_weeks",
    )
    first_week, last_week = (
        weekly_df.agg(agg_func("week")).scalar() for agg_func in (F.min, F.max)
    )
    joined_df = join_previous_period(weekly_df, "tier", "figures", "week", 7)
    is_continuing = (F.col("previous.pv") > 0) & F.col("current").isNotNull()
    previous, current = (
        to_money(default_if_null(f"{week}.amount")) for week in ("previous", "current")
    )
    previous_views, current_views = (
        F.sum(F.when(is_continuing, F.col(f"{week}.pv"))).over(
            Window.partitionBy("week")
        )
        for week in ("previous", "current")
    )
    at_old_mix = previous * safe_divide(current_views, previous_views)
    at_old_rate = previous * safe_divide("current.pv", "previous.pv")
    effects = {
        "volume": at_old_mix - previous,
        "mix": at_old_rate - at_old_mix,
        "rate": current - at_old_rate,
    }
    return joined_df.where(F.col("week").between(first_week + 7, last_week)).select(
        day_key("week").alias("week_start"),
        "tier",
        previous.alias("previous_amount"),
        current.alias("current_amount"),
        *(
            F.when(is_continuing, effect).otherwise(0.0).alias(f"{name}_effect")
            for name, effect in effects.items()
        ),
        F.when(is_continuing, 0.0)
        .otherwise((current - previous).cast("double"))
        .alias("entry_exit_effect"),
    )


def format_device_shares(earnings: DataFrame) -> DataFrame:
    """Format each device's share of paid views as a percentage string, per publisher and day."""
    return grouped_sums(earnings, ["user_id", "dt"], VIEWS).select(
        "user_id",
        "dt",
        *(
            format_percent(f"{device}_pv", "pv").alias(f"{device}_share")
            for device in DEVICES
        ),
    )


def run_channel_revenue_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise revenue by tier and the top ten earners' share per content channel and day."""
    return summarize_revenue_by_channel(read_input(spark, data_dir, "earnings"))


def run_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, views and publishers for every combination of month, channel, level and tier."""
    return revenue_cube(read_input(spark, data_dir, "earnings"))


def run_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the week-over-week revenue change to new, lost, growing and declining publishers."""
    return compute_revenue_bridge(read_input(spark, data_dir, "earnings"))


def run_revenue_rate_volume_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the week-over-week revenue change into view volume, tier mix and rate effects."""
    return compute_revenue_rate_volume_mix(read_input(spark, data_dir, "earnings"))


def run_device_share_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each publisher's daily device shares as percentage strings for display."""
    return format_device_shares(read_input(spark, data_dir, "earnings"))

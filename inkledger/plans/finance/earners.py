"""Daily earner rankings. An earner is a publisher with a positive daily total; null IDs count as one publisher."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.domain import TOP_EARNERS
from inkledger.functions.days import day_number
from inkledger.functions.numbers import to_money, safe_divide, integer_divide
from inkledger.operators.ranking import positive_totals, running_totals, top_n_per_group
from inkledger.operators.timelines import by_day, get_adjacent_value
from inkledger.sources.inputs import read_input

_PERCENTILES = (50, 90, 99)
_PARETO_REVENUE_PERCENT = 80


def _aggregate_daily_earners(earnings: DataFrame) -> DataFrame:
    return positive_totals(earnings, ["dt"], "user_id", "amount")


def _amount_desc_order() -> list[Column]:
    return [F.desc("amount"), F.asc_nulls_first("user_id")]


def rank_earners(earnings: DataFrame) -> DataFrame:
    """Rank each day's earners by amount and compute their cumulative share of that day's revenue."""
    measures = {"position": F.lit(1), "cumulative": F.col("amount")}
    return running_totals(
        _aggregate_daily_earners(earnings), ["dt"], _amount_desc_order(), measures
    ).select(
        "dt",
        "user_id",
        "amount",
        "position",
        safe_divide("cumulative", "cumulative_total").alias("cumulative_share"),
    )


def get_top_earners(earnings: DataFrame, top: int = TOP_EARNERS) -> DataFrame:
    """Return each day's top earners with their previous-day rank and running count of days in the top N."""
    top_df = top_n_per_group(
        _aggregate_daily_earners(earnings), ["dt"], _amount_desc_order(), top
    )
    user_window = by_day("user_id")
    return top_df.withColumn("day", day_number()).select(
        "dt",
        "position",
        "user_id",
        "amount",
        get_adjacent_value("position", user_window, -1).alias("previous_position"),
        F.row_number().over(user_window).cast("long").alias("days_in_top"),
    )


def compute_revenue_concentration(earnings: DataFrame) -> DataFrame:
    """Compute exact percentiles, the Gini index and the fewest earners covering 80% of revenue, per day.

    Earners with equal amounts are interchangeable here, so only the distinct amounts are sorted, in descending
    order. Each distinct amount covers ranks ``earners_above + 1`` through ``last_rank``.
    """
    amount = F.col("amount")
    earner_count = F.col("earners")
    histogram = (
        _aggregate_daily_earners(earnings)
        .groupBy("dt", "amount")
        .agg(
            F.count("*").alias("earners"),
            to_money(F.sum("amount")).alias("step_amount"),
        )
    )
    cumulative_df = running_totals(
        histogram,
        ["dt"],
        [amount.desc()],
        {"through": earner_count, "paid": F.col("step_amount")},
    )
    last_rank = F.col("through")
    total_earners = F.col("through_total")
    earners_above = last_rank - earner_count
    revenue = to_money("paid_total")

    # The mean Gini weight of a group of tied earners is the number of earners below it minus the number above it.
    weighted_amount = F.col("step_amount").cast("double") * (
        total_earners - last_rank - earners_above
    )
    shortfall = (
        revenue * _PARETO_REVENUE_PERCENT
        - (to_money("paid") - F.col("step_amount")) * 100
    )
    earners_needed = integer_divide(shortfall, amount * 100) + (
        shortfall % (amount * 100) > 0
    ).cast("int")
    return cumulative_df.groupBy("dt").agg(
        F.max(total_earners).alias("earner_num"),
        F.max(revenue).alias("total_amount"),
        *(
            F.min(
                F.when(
                    (total_earners - earners_above) * 100 >= total_earners * percent,
                    amount,
                )
            ).alias(f"p{percent}_amount")
            for percent in _PERCENTILES
        ),
        safe_divide(
            F.sum(weighted_amount), F.max(revenue).cast("double") * F.max(total_earners)
        ).alias("gini"),
        F.max(
            F.when(shortfall > 0, earners_above + F.least(earners_needed, earner_count))
        ).alias(f"earners_for_{_PARETO_REVENUE_PERCENT}_percent"),
    )


def run_daily_earner_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's earners and report their cumulative share of revenue."""
    return rank_earners(read_input(spark, data_dir, "earnings"))


def run_daily_top_earners(
    spark: SparkSession, data_dir: str, top: int = TOP_EARNERS
) -> DataFrame:
    """List each day's top N earners (default ten) with their previous-day rank and days in the top N."""
    return get_top_earners(read_input(spark, data_dir, "earnings"), top)


def run_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each day's revenue is among earners."""
    return compute_revenue_concentration(read_input(spark, data_dir, "earnings"))

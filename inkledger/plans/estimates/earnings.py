"""Earnings distribution: approximate quantiles, heavy-hitter accounts and audit sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.domain import CHANNEL_COLUMN, has_user_id
from inkledger.functions.aggregates import money_total
from inkledger.functions.days import month_key
from inkledger.functions.hashing import uniform_hash
from inkledger.functions.numbers import safe_divide
from inkledger.operators.aggregation import grouped_sums
from inkledger.operators.ranking import positive_totals, top_n_per_group
from inkledger.operators.skew import salted_join
from inkledger.sources.inputs import read_input
from inkledger.sources.workspace import materialize_with_metrics

_PERCENTILES = (50, 90, 99)

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000

# The sketch stores doubles, which preserve cent precision for amounts below this limit.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13


def estimate_earning_quantiles(earnings: DataFrame) -> DataFrame:
    """Estimate percentiles of daily publisher earnings per month and channel, with at most 0.05% rank error.

    Each percentile is an observed daily total. If any is too large for the sketch to represent exactly, a second
    pass finds the nearest observed total.
    """
    daily_df = (
        earnings.where(has_user_id())
        .groupBy("user_id", "dt", CHANNEL_COLUMN)
        .agg(money_total().alias("amount"))
    )
    keyed_df = daily_df.withColumn(
        "group", F.struct(month_key().alias("month_key"), CHANNEL_COLUMN)
    )
    quantile_cols = [f"p{percent}_amount" for percent in _PERCENTILES]
    quantiles = F.percentile_approx(
        "amount", [percent / 100 for percent in _PERCENTILES], _RANK_ACCURACY
    )
    approx_df = keyed_df.groupBy("group").agg(
        F.count("*").alias("user_days"),
        *(quantiles[i].alias(name) for i, name in enumerate(quantile_cols)),
    )
    max_abs = F.max(F.greatest(*map(F.abs, quantile_cols)))
    estimates, metrics = materialize_with_metrics(
        approx_df, "quantiles", groups=F.count("*"), largest=max_abs
    )
    if (metrics["largest"] or 0) >= _MAX_EXACT_DOUBLE_AMOUNT:
        nearest = (
            F.min_by("amount", F.struct(F.abs(F.col("amount") - F.col(name)), "amount"))
            for name in quantile_cols
        )
        candidates = salted_join(
            keyed_df, estimates, ["group"], ["user_id"], few_rows=metrics["groups"]
        )
        estimates = (
            candidates.groupBy("group", "user_days")
            .agg(*nearest)
            .toDF(*estimates.columns)
        )
    return estimates.select("group.*", "user_days", *quantile_cols)


def heavy_accounts(earnings: DataFrame, one_in: int = 200) -> DataFrame:
    """Return the accounts (passports) with at least ``1 / one_in`` of a month's paid views.

    At most ``one_in`` accounts can qualify per month, so only the top ``one_in`` are compared with the monthly
    total. View counts are exact, which costs no more than sketching weighted counts outside the JVM.
    """
    paid_df = earnings.where(
        F.col("passport").isNotNull() & (F.col("pv") > 0)
    ).withColumn("month_key", month_key())
    account_views = grouped_sums(paid_df, ["month_key", "passport"], ["pv"])
    monthly_views = account_views.groupBy("month_key").agg(
        F.sum("pv").alias("month_pv")
    )
    return (
        top_n_per_group(account_views, ["month_key"], [F.desc("pv")], one_in)
        .join(monthly_views, "month_key")
        .where(F.col("pv").cast("decimal(19,0)") * one_in >= F.col("month_pv"))
        .select("month_key", "passport", F.col("pv").alias("pv_estimate"), "month_pv")
    )


def sample_payouts(
    earnings: DataFrame, certain_from: int = 3000, seed: int = 0
) -> DataFrame:
    """Sample positive daily publisher totals with probability proportional to amount.

    Totals of at least ``certain_from`` are always included. Summing ``weight`` times any measure over the sample
    gives an unbiased estimate of its total. Each draw is a hash of the row key and the seed, so the sample is
    unaffected by input partitioning or task retries.
    """
    candidates = positive_totals(
        earnings.where(has_user_id()), ["dt"], "user_id", "amount"
    )
    uniform_draw = uniform_hash(["user_id", "dt"], seed)
    weight = F.greatest(safe_divide(F.lit(certain_from), "amount"), F.lit(1.0))
    return candidates.where(uniform_draw * weight < 1).select(
        "user_id", "dt", "amount", weight.alias("weight")
    )


def run_approx_earning_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily earnings percentiles per channel and month, for setting alert thresholds."""
    return estimate_earning_quantiles(read_input(spark, data_dir, "earnings"))


def run_heavy_accounts(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Find the heavy-hitter accounts by share of each month's paid views."""
    return heavy_accounts(read_input(spark, data_dir, "earnings"), one_in)


def run_payout_audit_sample(
    spark: SparkSession, data_dir: str, certain_from: int = 3000, seed: int = 0
) -> DataFrame:
    """Draw a deterministic audit sample of daily payouts, favouring large ones, with sampling weights."""
    return sample_payouts(read_input(spark, data_dir, "earnings"), certain_from, seed)

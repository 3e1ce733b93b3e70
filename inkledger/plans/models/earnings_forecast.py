"""Weekly earnings forecasts per publisher."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.dates import add_days
from inkledger.functions.aggregates import money_total, total
from inkledger.operators.combine import left_join_optional_summary
from inkledger.operators.filters import scan_date_range, scan_trailing_window
from inkledger.operators.timelines import aggregate_entity_days
from inkledger.plans.models.learning import (
    fit_median_regression,
    in_trailing_days,
    log_scale,
    compute_lagged_features,
    in_following_days,
    get_training_lags,
)
from inkledger.sources.inputs import read_input
from inkledger.sources.workspace import materialize

_DAYS_PER_WEEK = 7
_HISTORY_DAYS = 28
TRAINING_WEEKS = 4

# Daily exponential decay applied to past earning days when estimating earning frequency.
_DECAY_FACTOR = 0.8

# A publisher is considered inactive after missing more than this many earning days at their historical frequency.
_MISSED_DAYS = 3


def forecast_earnings(
    earnings: DataFrame, as_of: str, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Forecast next week's median earnings for each publisher with earnings in the four weeks through ``as_of``.

    Earnings are heavy-tailed and publishers churn abruptly, so the model uses median regression on log earnings,
    which is robust to both spikes and churn. It is trained on the last ``training_weeks`` weeks, and no rows
    after ``as_of`` are read. Without training data, the forecast falls back to last week's amount.
    """
    age = F.col("age")
    amount = F.col("amount")
    in_lookback = in_trailing_days(_HISTORY_DAYS)
    aggs = {
        "last_week_amount": money_total(amount, in_trailing_days(_DAYS_PER_WEEK)),
        "history_amount": money_total(amount, in_lookback),
        "typical_day": F.expm1(F.avg(F.when(in_lookback, log_scale(amount)))),
        "weighted_days": total(F.pow(_DECAY_FACTOR, age), in_lookback),
        "days": F.count_if(in_lookback),
        "silence": F.min(F.when(in_lookback, age)),
        "span": F.max(F.when(in_lookback, age)) + 1,
        "next_week": log_scale(total(amount, in_following_days(_DAYS_PER_WEEK))),
    }
    span_days = F.col("span")
    idle_days = F.col("silence")
    frequency = (
        F.col("weighted_days")
        * (1 - _DECAY_FACTOR)
        / (1 - F.pow(_DECAY_FACTOR, span_days))
    )
    active_flag = (
        idle_days * F.col("days") / (span_days - idle_days + 1) <= _MISSED_DAYS
    ).cast("double")
    features = {
        "going": active_flag,
        "last_week": active_flag * log_scale(F.col("last_week_amount")),
        "mean_week": active_flag
        * log_scale(
            F.col("history_amount").cast("double")
            * _DAYS_PER_WEEK
            / F.greatest(span_days, F.lit(3))
        ),
        "typical_week": active_flag
        * log_scale(F.col("typical_day") * frequency * _DAYS_PER_WEEK),
        "frequency": active_flag * frequency,
    }
    lags = get_training_lags(_DAYS_PER_WEEK, training_weeks)
    history_df = scan_trailing_window(earnings, as_of, max(lags) + _HISTORY_DAYS)
    daily_df = aggregate_entity_days(history_df, "user_id", {"amount": money_total()})
    features_df = compute_lagged_features(daily_df, as_of, [0, *lags], aggs).where(
        F.col("days") > 0
    )
    examples = materialize(features_df.withColumns(features), "forecast_examples")

    log_prediction = fit_median_regression(
        examples.where(F.col("lag") > 0), list(features), "next_week"
    )
    forecast = (
        F.col("last_week_amount").cast("double")
        if log_prediction is None
        else F.expm1(log_prediction)
    )
    return examples.where(F.col("lag") == 0).select(
        "user_id",
        "last_week_amount",
        F.greatest(forecast, F.lit(0.0)).alias("forecast_amount"),
    )


def forecast_backtest(
    earnings: DataFrame, as_of: str, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Join the output of :func:`forecast_earnings` with the actual earnings."""
    holdout_df = scan_date_range(
        earnings, add_days(as_of, 1), add_days(as_of, _DAYS_PER_WEEK)
    )
    actuals_df = holdout_df.groupBy("user_id").agg(money_total().alias("actual_amount"))
    forecast_df = forecast_earnings(earnings, as_of, training_weeks)
    outcomes = left_join_optional_summary(
        forecast_df, actuals_df, ["user_id"], {"actual_amount": 0}
    )
    return outcomes.select(
        "user_id", "last_week_amount", "actual_amount", "forecast_amount"
    )


def run_weekly_earnings_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "20181014",
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Forecast each publisher's earnings for the coming week."""
    return forecast_backtest(
        read_input(spark, data_dir, "earnings"), as_of, training_weeks
    )

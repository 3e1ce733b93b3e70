"""Predict two-week churn for recently active publishers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.dates import add_days
from inkledger.domain import is_active
from inkledger.functions.aggregates import any_row_matches
from inkledger.operators.combine import left_join_optional_summary
from inkledger.operators.filters import scan_date_range, scan_trailing_window
from inkledger.operators.timelines import aggregate_daily_flags
from inkledger.plans.models.learning import (
    fit_logistic_regression,
    in_trailing_days,
    log_scale,
    compute_lagged_features,
    in_following_days,
    get_training_lags,
)
from inkledger.sources.inputs import read_input
from inkledger.sources.workspace import materialize

_HORIZON_DAYS = 14
TRAINING_WEEKS = 3


def predict_churn_scores(
    activity: DataFrame, as_of: str, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Predict the probability that each publisher active in the two weeks through ``as_of`` is inactive for the next two.

    Features cover activity frequency and recency, and whether the publisher's snapshots have stopped arriving.
    The model is trained on ``training_weeks`` earlier weekly cutoff dates. No rows after ``as_of`` are read.
    """
    active, age = F.col("active"), F.col("age")
    active_days = F.count_if(active & in_trailing_days(_HORIZON_DAYS))
    features = {
        "recent_activity": log_scale(active_days),
        "last_week_activity": log_scale(F.count_if(active & in_trailing_days(7))),
        "earlier_activity": log_scale(
            F.count_if(active & in_trailing_days(2 * _HORIZON_DAYS)) - active_days
        ),
        "idle_time": log_scale(F.min(F.when(active & (age >= 0), age))),
        "unseen_time": F.least(F.min(F.when(age >= 0, age)), F.lit(3)),
    }
    lags = get_training_lags(_HORIZON_DAYS, training_weeks)
    history_df = scan_trailing_window(activity, as_of, max(lags) + 2 * _HORIZON_DAYS)
    features_df = compute_lagged_features(
        aggregate_daily_flags(
            history_df, "user_id", {"seen": F.lit(True), "active": is_active()}
        ),
        as_of,
        [0, *lags],
        features
        | {
            "active_days": active_days,
            "left": ~any_row_matches(active & in_following_days(_HORIZON_DAYS)),
        },
    )
    examples = materialize(
        features_df.where(F.col("active_days") > 0), "churn_examples"
    )
    probability = fit_logistic_regression(
        examples.where(F.col("lag") > 0), list(features), "left"
    )
    return examples.where(F.col("lag") == 0).select(
        "user_id", "active_days", probability.alias("churn_probability")
    )


def churn_backtest(
    activity: DataFrame, as_of: str, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Join the output of :func:`predict_churn_scores` with the actual outcomes."""
    holdout_df = scan_date_range(
        activity, add_days(as_of, 1), add_days(as_of, _HORIZON_DAYS)
    )
    retained_df = (
        holdout_df.where(is_active())
        .select("user_id", F.lit(False).alias("churned"))
        .distinct()
    )
    scores = predict_churn_scores(activity, as_of, training_weeks)
    outcomes = left_join_optional_summary(
        scores, retained_df, ["user_id"], {"churned": True}
    )
    return outcomes.select("user_id", "active_days", "churned", "churn_probability")


def run_publisher_churn_model(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "20181007",
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Predict which recently active publishers will stay inactive for the next two weeks."""
    return churn_backtest(
        read_input(spark, data_dir, "activity"), as_of, training_weeks
    )

"""Predict two-week penalty risk for publishers with earnings to help prioritize moderation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.dates import add_days
from inkledger.functions.aggregates import any_row_matches, sum_measures, total
from inkledger.functions.numbers import default_if_null, safe_divide
from inkledger.operators.combine import left_join_optional_summary, union_by_name
from inkledger.operators.filters import (
    scan_date_range,
    scan_through,
    scan_trailing_window,
)
from inkledger.operators.timelines import aggregate_entity_days
from inkledger.plans.models.learning import (
    fit_logistic_regression,
    in_trailing_days,
    log_scale,
    compute_lagged_features,
    in_following_days,
    get_training_lags,
)
from inkledger.sources.inputs import read_inputs
from inkledger.sources.workspace import materialize

_HORIZON_DAYS = 14
TRAINING_WEEKS = 3

# Daily exponential decay applied to the weight of past fines.
_FINE_DECAY_FACTOR = 0.98


def predict_penalty_scores(
    earnings: DataFrame,
    penalties: DataFrame,
    as_of: str,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Predict the probability that each publisher with earnings in the two weeks through ``as_of`` is fined in the next two.

    Features cover past fines and traffic volume, burstiness, recency and device mix. The model is trained on
    ``training_weeks`` earlier weekly cutoff dates. No rows after ``as_of`` are read.
    """
    age, fined = F.col("age"), F.col("fined")
    is_recent_earning = F.col("earned") & in_trailing_days(_HORIZON_DAYS)
    total_views = total("pv", is_recent_earning)

    def compute_device_share(views_col: str):
        return F.least(
            F.abs(
                default_if_null(
                    safe_divide(total(views_col, is_recent_earning), total_views)
                )
            ),
            F.lit(1.0),
        )

    features = {
        "record": log_scale(total(F.pow(_FINE_DECAY_FACTOR, age), fined & (age >= 0))),
        "traffic": log_scale(total_views),
        "burstiness": log_scale(F.max(F.when(is_recent_earning, F.col("pv"))))
        - log_scale(F.avg(F.when(is_recent_earning, F.col("pv")))),
        "idle_time": log_scale(F.min(F.when(is_recent_earning, age))),
        "pc_share": compute_device_share("pc_pv"),
        "wap_share": compute_device_share("wap_pv"),
    }
    outcome_aggs = {
        "earning": any_row_matches(is_recent_earning),
        "past_penalty_days": F.count_if(fined & (age >= 0)),
        "fined_next": any_row_matches(fined & in_following_days(_HORIZON_DAYS)),
    }
    lags = get_training_lags(_HORIZON_DAYS, training_weeks)
    history_df = union_by_name(
        [
            scan_trailing_window(earnings, as_of, max(lags) + _HORIZON_DAYS).withColumn(
                "fine", F.lit(False)
            ),
            scan_through(penalties, as_of).withColumn("fine", F.lit(True)),
        ]
    )
    daily_aggs = {
        "earned": any_row_matches(~F.col("fine")),
        "fined": any_row_matches(F.col("fine")),
    } | sum_measures(["pv", "pc_pv", "wap_pv"])
    features_df = compute_lagged_features(
        aggregate_entity_days(history_df, "user_id", daily_aggs),
        as_of,
        [0, *lags],
        features | outcome_aggs,
    )
    examples = materialize(features_df.where("earning"), "penalty_examples")
    probability = fit_logistic_regression(
        examples.where(F.col("lag") > 0), list(features), "fined_next"
    )
    return examples.where(F.col("lag") == 0).select(
        "user_id", "past_penalty_days", probability.alias("penalty_probability")
    )


def penalty_backtest(
    earnings: DataFrame,
    penalties: DataFrame,
    as_of: str,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Join the output of :func:`predict_penalty_scores` with the actual outcomes."""
    holdout_df = scan_date_range(
        penalties, add_days(as_of, 1), add_days(as_of, _HORIZON_DAYS)
    )
    fined_df = holdout_df.select("user_id", F.lit(True).alias("penalised")).distinct()
    scores = predict_penalty_scores(earnings, penalties, as_of, training_weeks)
    outcomes = left_join_optional_summary(
        scores, fined_df, ["user_id"], {"penalised": False}
    )
    return outcomes.select(
        "user_id", "past_penalty_days", "penalised", "penalty_probability"
    )


def run_penalty_risk_model(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "20181007",
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Score publishers with recent earnings by their risk of a penalty in the next two weeks."""
    return penalty_backtest(
        *read_inputs(spark, data_dir, "earnings", "penalties"), as_of, training_weeks
    )

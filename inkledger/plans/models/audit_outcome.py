"""Predict application approval to help prioritize the audit queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.dates import checked_day
from inkledger.domain import PAPER_COUNT_COLUMN, is_active, is_independent, is_rejected
from inkledger.functions.aggregates import any_row_matches, alias_columns
from inkledger.functions.days import day_key
from inkledger.functions.numbers import default_if_null
from inkledger.operators.timelines import aggregate_entity_days, join_day_range
from inkledger.plans.lifecycle.applications import match_application_decisions
from inkledger.plans.models.learning import fit_logistic_regression, log_scale
from inkledger.sources.inputs import read_inputs
from inkledger.sources.workspace import materialize

_LOOKBACK_DAYS = 27
_MIDDLE_LEVEL = 3


def predict_approval_scores(
    user_stat: DataFrame, activity: DataFrame, start_date: str
) -> DataFrame:
    """Return applications from ``start_date`` onward with their approval probability and decision, if any.

    The model is trained on applications decided before ``start_date``. Features cover the applicant's level,
    activity and prior rejections over the four weeks ending on the application date, and exclude later data.
    """
    daily_aggs = {
        "level": F.min(F.when(F.col("level").between(1, 5), F.col("level"))),
        "active": any_row_matches(is_active()).cast("int"),
        "papers": F.max(PAPER_COUNT_COLUMN),
        "independent": any_row_matches(is_independent()),
        "rejected": any_row_matches(is_rejected()),
    }
    latest_level = F.max_by("level", F.when(F.col("level").isNotNull(), F.col("day")))
    features = {
        "latest_level": default_if_null(latest_level, _MIDDLE_LEVEL),
        "active_share": default_if_null(F.avg("active")),
        "output": log_scale(F.avg("papers")),
        "is_independent": any_row_matches(F.col("independent")),
        "was_rejected": any_row_matches(F.col("rejected")),
    }
    applications = match_application_decisions(user_stat, activity).select(
        "user_id",
        F.col("day").alias("applied_on"),
        F.col("decision.day").alias("decided_on"),
        "decision.approved",
    )
    snapshots = aggregate_entity_days(activity, "user_id", daily_aggs)
    applied_on = F.col("applied_on")
    features_df = (
        join_day_range(
            applications, snapshots, "user_id", applied_on - _LOOKBACK_DAYS, applied_on
        )
        .groupBy(*applications.columns)
        .agg(*alias_columns(features))
    )
    examples = materialize(
        features_df.withColumn("apply_dt", day_key("applied_on")), "applications"
    )
    train_df = examples.where(day_key("decided_on") < checked_day(start_date))
    probability = fit_logistic_regression(train_df, list(features), "approved")
    return examples.where(F.col("apply_dt") >= start_date).select(
        "user_id", "apply_dt", "approved", probability.alias("approval_probability")
    )


def run_audit_outcome_model(
    spark: SparkSession, data_dir: str, first: str = "20180924"
) -> DataFrame:
    """Predict whether an application will be approved."""
    return predict_approval_scores(
        *read_inputs(spark, data_dir, "user_stat", "activity"), checked_day(first)
    )

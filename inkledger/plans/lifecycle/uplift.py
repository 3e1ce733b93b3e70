"""Estimate the causal effect of approval on article output with matched difference-in-differences.

Approved publishers have higher baseline output, and output varies over time, so both a cross-sectional and a
before/after comparison would be biased. Instead, each approved publisher's change in output is compared with
that of similar unapproved publishers on the same day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkledger.domain import (
    PAPER_COUNT_COLUMN,
    audit_event_conditions,
    is_approved,
    is_head_publisher,
)
from inkledger.functions.aggregates import any_row_matches, total
from inkledger.functions.days import day_key, week_start_number
from inkledger.functions.numbers import default_if_null, safe_divide
from inkledger.operators.combine import union_by_name
from inkledger.operators.filters import last_day
from inkledger.operators.timelines import by_day, aggregate_entity_days
from inkledger.sources.inputs import read_inputs


def _build_observations(
    user_stat: DataFrame, activity: DataFrame, days: int
) -> DataFrame:
    """Return treated and control publisher-days that have complete pre- and post-periods.

    A day is ``treated`` if it is the publisher's first approval, and a control if the publisher has not been
    approved by the end of its post-period.
    """
    is_admitted = audit_event_conditions("admitted")["admitted"]
    measures = {
        # Use max rather than sum so that duplicate snapshots do not inflate the article count.
        "papers": F.greatest(F.max(PAPER_COUNT_COLUMN), F.lit(0)),
        "head": any_row_matches(is_head_publisher()),
        "granted": any_row_matches(is_admitted),
        "member": any_row_matches(is_admitted | is_approved()),
    }
    day = F.col("day")
    day_window = by_day("user_id")
    publisher_window = Window.partitionBy("user_id")
    observations = aggregate_entity_days(
        union_by_name([activity, user_stat.where(is_admitted)]), "user_id", measures
    ).withColumns(
        {
            "before": default_if_null(
                F.sum("papers").over(day_window.rangeBetween(-days, -1))
            ),
            "after": default_if_null(
                F.sum("papers").over(day_window.rangeBetween(1, days))
            ),
            "first_seen": F.min(day).over(publisher_window),
            "member_from": F.min(F.when(F.col("member"), day)).over(publisher_window),
        }
    )
    is_treated = F.col("granted") & (day == F.col("member_from"))
    is_control = F.col("member_from").isNull() | (F.col("member_from") > day + days)
    has_full_periods = day.between(
        F.col("first_seen") + days, last_day(activity) - days
    )
    return observations.where(has_full_periods & (is_treated | is_control)).withColumn(
        "treated", is_treated
    )


def estimate_approval_uplift(
    user_stat: DataFrame, activity: DataFrame, days: int = 14
) -> DataFrame:
    """Estimate the article uplift in the ``days`` days after approval, per approval week and overall (null week).

    Publishers are stratified by day, head-publisher flag and log2 bucket of pre-period output. The estimate
    covers only the ``matched_num`` of ``approved_num`` publishers whose stratum contains controls.
    ``uplift`` is ``papers_after`` minus ``papers_before`` minus ``control_change``.
    """
    is_treated = F.col("treated")
    change = (F.col("after") - F.col("before")).cast("double")
    strata = (
        _build_observations(user_stat, activity, days)
        .groupBy("dt", "head", F.floor(F.log2(F.col("before") + 1)))
        .agg(
            F.count_if(is_treated).alias("approved"),
            total("before", is_treated).alias("before"),
            total("after", is_treated).alias("after"),
            total(change * change, is_treated).alias("squares"),
            F.avg(F.when(~is_treated, change)).alias("drift"),
        )
        .where(F.col("approved") > 0)
    )
    treated_count = F.col("approved")
    control_change = F.col("drift")
    has_controls = control_change.isNotNull()
    matched_count = total(treated_count, has_controls)
    uplift = safe_divide(F.sum(change - treated_count * control_change), matched_count)
    mean_square = safe_divide(
        F.sum(
            F.col("squares")
            - 2 * control_change * change
            + treated_count * control_change * control_change
        ),
        matched_count,
    )
    variance_of_mean = safe_divide(
        F.abs(mean_square - uplift * uplift), matched_count - 1
    )
    return (
        strata.withColumn("week_start", day_key(week_start_number()))
        .rollup("week_start")
        .agg(
            F.sum(treated_count).alias("approved_num"),
            matched_count.alias("matched_num"),
            safe_divide(total("before", has_controls), matched_count).alias(
                "papers_before"
            ),
            safe_divide(total("after", has_controls), matched_count).alias(
                "papers_after"
            ),
            safe_divide(F.sum(treated_count * control_change), matched_count).alias(
                "control_change"
            ),
            uplift.alias("uplift"),
            F.sqrt(variance_of_mean).alias("standard_error"),
        )
    )


def run_approval_uplift(
    spark: SparkSession, data_dir: str, days: int = 14
) -> DataFrame:
    """Estimate the increase in article output attributable to approval."""
    return estimate_approval_uplift(
        *read_inputs(spark, data_dir, "user_stat", "activity"), days
    )

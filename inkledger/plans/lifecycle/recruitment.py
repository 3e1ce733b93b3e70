"""Rank eligible publishers who have not applied as recruitment candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.domain import (
    NOT_APPLIED,
    PAPER_COUNT_COLUMN,
    REPORT_DATE,
    TIERS,
    has_user_id,
)
from inkledger.functions.aggregates import total
from inkledger.functions.days import day_number
from inkledger.functions.numbers import default_if_null, safe_divide
from inkledger.operators.filters import filter_aggregate_threshold, scan_trailing_window
from inkledger.sources.inputs import read_inputs

_LOOKBACK_DAYS = 27


def find_recruitment_candidates(
    tiered_activity: DataFrame,
    earnings: DataFrame,
    dt: str,
    lookback_days: int = _LOOKBACK_DAYS,
) -> DataFrame:
    """Return publishers with views who have not applied, sorted by estimated forgone earnings descending.

    Views in each tier are valued at the average per-view rate paid to members in that tier. A publisher counts
    as not applied if that is the only status on their latest day in the lookback window.
    """
    tier_conditions = {tier: F.col("fc_level") == tier for tier in TIERS}
    recent_earnings = scan_trailing_window(earnings, dt, lookback_days)
    rate_exprs = (
        default_if_null(safe_divide(total("amount", in_tier), total("pv", in_tier)))
        for in_tier in tier_conditions.values()
    )
    tier_rates = dict(zip(TIERS, recent_earnings.agg(*rate_exprs).first()))

    not_applied = F.col("audit_status").eqNullSafe(NOT_APPLIED)
    measures = {
        "paper_num": total(PAPER_COUNT_COLUMN),
        "pv": total("pv"),
        "forgone_amount": sum(
            total("pv", in_tier) * tier_rates[tier]
            for tier, in_tier in tier_conditions.items()
        ),
    }
    last_seen = {
        "outside_on": F.max(F.when(not_applied, day_number())),
        "other_on": F.max(F.when(~not_applied, day_number())),
    }
    still_not_applied = F.coalesce(
        F.col("outside_on") > F.col("other_on"), F.col("other_on").isNull()
    )
    recent_activity = scan_trailing_window(tiered_activity, dt, lookback_days).where(
        has_user_id()
    )
    candidates = filter_aggregate_threshold(
        recent_activity,
        ["user_id"],
        measures | last_seen,
        still_not_applied & (F.col("pv") > 0),
    )
    return candidates.drop(*last_seen).orderBy(F.desc("forgone_amount"), "user_id")


def run_recruitment_candidates(
    spark: SparkSession,
    data_dir: str,
    dt: str = REPORT_DATE,
    lookback_days: int = _LOOKBACK_DAYS,
) -> DataFrame:
    """Rank publishers who have not applied by estimated forgone earnings, by default over the last four weeks."""
    return find_recruitment_candidates(
        *read_inputs(spark, data_dir, "tiered_activity", "earnings"), dt, lookback_days
    )

"""Reconciliation checks between independently loaded tables.

The tables are unioned and aggregated, which takes one shuffle where a chain of outer joins would take several.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.domain import (
    PAPER_COUNT_COLUMN,
    has_known_tier,
    has_user_id,
    is_approved,
)
from inkledger.functions.aggregates import money_total, total
from inkledger.functions.numbers import default_if_null, difference
from inkledger.operators.aggregation import grouped_sums
from inkledger.operators.combine import union_by_name
from inkledger.operators.filters import filter_aggregate_threshold
from inkledger.sources.inputs import read_inputs


def find_article_count_conflicts(
    activity: DataFrame, tiered_activity: DataFrame, qualified: DataFrame
) -> DataFrame:
    """Return publisher-days that are ``missing`` from a platform-wide table or have ``different`` article counts.

    A count is null only when its table has no matching row. Only some publishers qualify, so absence from
    ``qualified`` is not a conflict.
    """
    tables = {
        "activity_papers": activity,
        "tiered_papers": tiered_activity,
        "qualified_papers": qualified,
    }
    combined_df = union_by_name(
        table.select("user_id", "dt", default_if_null(PAPER_COUNT_COLUMN).alias(name))
        for name, table in tables.items()
    )
    is_missing = F.col("activity_papers").isNull() | F.col("tiered_papers").isNull()
    conflict_type = F.when(is_missing, "missing").when(
        F.least(*tables) != F.greatest(*tables), "different"
    )
    daily_df = grouped_sums(
        combined_df.where(has_user_id()), ["user_id", "dt"], list(tables)
    )
    return daily_df.withColumn("problem", conflict_type).where(
        F.col("problem").isNotNull()
    )


def find_overpaid_views(earnings: DataFrame, tiered_activity: DataFrame) -> DataFrame:
    """Return each publisher, day and tier where paid views exceed measured views, with the total amount paid."""
    group_keys = ["user_id", "dt", "fc_level"]
    paid_df = earnings.select(
        *group_keys, default_if_null("pv").alias("paid_pv"), "amount"
    )
    measured_df = tiered_activity.select(
        *group_keys, default_if_null("pv").alias("measured_pv")
    )
    return filter_aggregate_threshold(
        union_by_name([paid_df, measured_df]).where(has_user_id() & has_known_tier()),
        group_keys,
        {
            "paid_pv": F.sum("paid_pv"),
            "measured_pv": F.sum("measured_pv"),
            "excess_pv": difference(
                F.sum("paid_pv"), default_if_null(F.sum("measured_pv"))
            ),
            "amount": money_total(),
        },
        F.col("excess_pv") > 0,
    )


def find_unpaid_traffic(earnings: DataFrame, tiered_activity: DataFrame) -> DataFrame:
    """Return the days on which an approved publisher had views in a revenue tier but no settlement."""
    group_keys = ["user_id", "dt"]
    payable_df = tiered_activity.where(is_approved() & has_known_tier()).select(
        *group_keys, "pv", PAPER_COUNT_COLUMN
    )
    unpaid_df = filter_aggregate_threshold(
        union_by_name([payable_df, earnings.select(*group_keys, "amount")]).where(
            has_user_id()
        ),
        group_keys,
        {
            "measured_pv": total("pv"),
            "paper_num": total(PAPER_COUNT_COLUMN),
            "settled": F.count("amount"),
        },
        (F.col("measured_pv") > 0) & (F.col("settled") == 0),
    )
    return unpaid_df.drop("settled")


def run_reconcile_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find publisher-days with inconsistent article counts across the three activity tables."""
    tables = read_inputs(
        spark, data_dir, "activity", "tiered_activity", "qualified_activity"
    )
    return find_article_count_conflicts(*tables)


def run_reconcile_paid_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases where a publisher was paid for more views than the traffic table recorded."""
    return find_overpaid_views(
        *read_inputs(spark, data_dir, "earnings", "tiered_activity")
    )


def run_unpaid_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which approved publishers had measured views but no settlement."""
    return find_unpaid_traffic(
        *read_inputs(spark, data_dir, "earnings", "tiered_activity")
    )

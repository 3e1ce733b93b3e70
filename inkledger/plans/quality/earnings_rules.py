"""Row-level validation of earnings against the assumptions made by downstream reports."""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.domain import DEVICE_VIEWS, VIEWS, has_known_tier, has_user_id
from inkledger.functions.aggregates import money_total
from inkledger.functions.numbers import safe_divide
from inkledger.operators.combine import left_join_optional_summary
from inkledger.sources.inputs import read_input
from inkledger.sources.tables import PartitionedTable
from inkledger.sources.workspace import resolve_output_dir


def _build_violation_conditions() -> dict[str, Column]:
    # The rules must catch extreme counts, so fall back to decimal arithmetic if the sum overflows.
    device_total = reduce(F.try_add, DEVICE_VIEWS)
    device_total_decimal = reduce(
        add, (F.col(views_col).cast("decimal(19,0)") for views_col in DEVICE_VIEWS)
    )
    return {
        "no_user": ~has_user_id(),
        "no_passport": F.col("passport").isNull() | (F.col("passport") == ""),
        "unknown_tier": F.col("fc_level").isNull() | ~has_known_tier(),
        "no_amount": F.col("amount").isNull(),
        "bad_views": reduce(
            or_,
            (F.col(views_col).isNull() | (F.col(views_col) < 0) for views_col in VIEWS),
        ),
        "devices_exceed_total": F.coalesce(
            device_total > F.col("pv"), device_total_decimal > F.col("pv")
        ),
    }


def find_invalid_rows(earnings: DataFrame) -> DataFrame:
    """Return the rows that fail validation, listing all violated rules in ``broken_rules``."""
    conditions = _build_violation_conditions()
    violated_rules = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    return earnings.where(reduce(or_, conditions.values())).withColumn(
        "broken_rules", violated_rules
    )


def summarize_rule_violations(earnings: DataFrame, invalid_df: DataFrame) -> DataFrame:
    """Return the failure count, failure rate and affected amount per day and rule, including rules with no failures."""
    totals_df = (
        earnings.groupBy("dt")
        .count()
        .withColumn("rule_name", F.explode(F.lit(list(_build_violation_conditions()))))
    )
    violations_df = (
        invalid_df.withColumn("rule_name", F.explode("broken_rules"))
        .groupBy("dt", "rule_name")
        .agg(F.count("*").alias("failed_rows"), money_total().alias("failed_amount"))
    )
    defaults = {"failed_rows": 0, "failed_amount": 0}
    return left_join_optional_summary(
        totals_df, violations_df, ["dt", "rule_name"], defaults
    ).select(
        "dt",
        "rule_name",
        "failed_rows",
        safe_divide("failed_rows", "count").alias("failed_share"),
        "failed_amount",
    )


def run_earnings_quality_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write invalid earnings rows to a quarantine table and summarize the affected amount per day and rule."""
    earnings = read_input(spark, data_dir, "earnings")
    invalid_df = find_invalid_rows(earnings)
    quarantine_table = PartitionedTable(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/failing_earnings",
        invalid_df.schema,
    )
    quarantine_table.replace_all(invalid_df)
    return summarize_rule_violations(earnings, quarantine_table.read())

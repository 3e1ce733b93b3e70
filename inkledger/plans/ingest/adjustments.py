"""Diff a new delivery against the existing settlement rows to preview changes before any day is restated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.functions.aggregates import (
    money_total,
    alias_columns,
    sum_measures,
    total,
)
from inkledger.functions.numbers import to_money
from inkledger.operators.combine import union_by_name
from inkledger.sources.earning_lines import is_loaded, parse_lines
from inkledger.sources.inputs import read_inputs
from inkledger.sources.schemas import LONG, SETTLEMENT_COLUMNS, TEXT, build_schema
from inkledger.sources.tables import PartitionedTable
from inkledger.sources.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_dir,
    release_materialized,
)

CHANGES_SCHEMA = build_schema(change=TEXT, copies=LONG, **SETTLEMENT_COLUMNS)


def diff_settlement_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return unchanged, removed and added counts per distinct settlement row, with amounts and the view change.

    Rows are compared null-safely on all delivered fields. Grouping by the full row avoids skew from large
    accounts, and partial aggregation counts duplicates before the shuffle.
    """
    is_new = F.col("is_new")
    old_count = F.count_if(~F.col("is_new"))
    new_count = F.count_if("is_new")
    unchanged_count = F.least(old_count, new_count)
    measures = {
        "unchanged_rows": unchanged_count,
        "removed_rows": old_count - unchanged_count,
        "added_rows": new_count - unchanged_count,
        "old_amount": money_total(where=~is_new),
        "new_amount": money_total(where=is_new),
        "pv_change": total("pv", is_new) - total("pv", ~is_new),
    }
    combined_df = union_by_name(
        [
            old_df.withColumn("is_new", F.lit(False)),
            new_df.withColumn("is_new", F.lit(True)),
        ]
    )
    return combined_df.groupBy(*SETTLEMENT_COLUMNS).agg(*alias_columns(measures))


def changed_rows(diff_df: DataFrame) -> DataFrame:
    """Return each distinct removed or added row with its ``change`` type and the number of ``copies`` affected."""
    changed_count = F.col("removed_rows") + F.col("added_rows")
    change_type = F.when(F.col("added_rows") > 0, "added").otherwise("removed")
    return diff_df.where(changed_count > 0).select(
        change_type.alias("change"), changed_count.alias("copies"), *SETTLEMENT_COLUMNS
    )


def compute_publisher_adjustments(diff_df: DataFrame) -> DataFrame:
    """Aggregate row counts and amount and view deltas for each publisher and day with a removed or added row."""
    amounts = {name: money_total(name) for name in ("old_amount", "new_amount")}
    deltas = {
        "amount_change": to_money(amounts["new_amount"] - amounts["old_amount"])
    } | sum_measures(["pv_change"])
    measures = (
        sum_measures(["unchanged_rows", "removed_rows", "added_rows"])
        | amounts
        | deltas
    )
    daily_df = diff_df.groupBy("user_id", "dt").agg(*alias_columns(measures))
    return daily_df.where(F.col("removed_rows") + F.col("added_rows") > 0)


def run_redelivery_adjustments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Diff a new delivery against the settlement rows for the same days and return per-publisher adjustments.

    Removed and added rows are written to ``<out_dir>/redelivery_changes``. Invalid lines are ignored, and earnings
    are read only for the delivered days.
    """
    earnings, lines = read_inputs(spark, data_dir, "earnings", "earning_lines")
    valid_df = parse_lines(lines).where(is_loaded()).select(*SETTLEMENT_COLUMNS)
    delivered_df, metrics = materialize_with_metrics(
        valid_df, "delivered", days=F.collect_set("dt")
    )
    delivered_days = sorted(metrics["days"])
    diff_df = materialize(
        diff_settlement_rows(
            earnings.where(F.col("dt").isin(delivered_days)), delivered_df
        ),
        "compared",
    )
    release_materialized(delivered_df)
    changes_table = PartitionedTable(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/redelivery_changes",
        CHANGES_SCHEMA,
    )
    changes_table.replace(changed_rows(diff_df), covering=delivered_days)
    return compute_publisher_adjustments(diff_df)

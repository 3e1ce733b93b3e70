"""Publisher payouts, net of penalties."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkledger.functions.aggregates import money_total, total
from inkledger.functions.day_sets import bitmap_agg_where
from inkledger.functions.days import days_elapsed_in_month, month_key
from inkledger.functions.numbers import difference, to_money
from inkledger.operators.combine import union_by_name
from inkledger.operators.copies import aggregate_duplicates
from inkledger.operators.timelines import by_day, aggregate_entity_days
from inkledger.sources.inputs import read_input, read_inputs
from inkledger.sources.schemas import SETTLEMENT_COLUMNS
from inkledger.sources.tables import PartitionedTable
from inkledger.sources.workspace import resolve_output_dir


def _union_postings(earnings: DataFrame, penalties: DataFrame) -> DataFrame:
    sources = {"earned": earnings, "fined": penalties}
    return union_by_name(
        df.select("user_id", "dt", F.col("amount").alias(name))
        for name, df in sources.items()
    )


def build_monthly_statements(earnings: DataFrame, penalties: DataFrame) -> DataFrame:
    """Aggregate gross earnings, clawbacks, penalties, net amount and earning days per publisher and month.

    Rows with a null ``user_id`` are grouped into one account, so the statements reconcile with the source totals.
    Earning days are counted with a day-of-month bitmap to avoid a second shuffle.
    """
    earned = F.col("earned")
    return (
        _union_postings(earnings, penalties)
        .groupBy("user_id", month_key().alias("month_key"))
        .agg(
            money_total(earned, earned > 0).alias("gross_amount"),
            money_total(earned, earned < 0).alias("clawback_amount"),
            money_total("fined").alias("penalty_amount"),
            to_money(
                total(earned, earned > 0) + total(earned, earned < 0) - total("fined")
            ).alias("net_amount"),
            F.bit_count(bitmap_agg_where(days_elapsed_in_month(), earned > 0))
            .cast("long")
            .alias("earning_days"),
        )
    )


def build_recovery_ledger(earnings: DataFrame, penalties: DataFrame) -> DataFrame:
    """Compute each publisher's daily ``payable`` amount and the ``debt`` carried forward against later earnings.

    Payouts are never reversed, so the cumulative payout is the running maximum of the balance, floored at zero.
    This reduces the day-by-day recurrence to two window aggregates.
    """
    measures = {"earned": money_total("earned"), "fined": money_total("fined")}
    user_window = by_day("user_id")
    running_window = user_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        aggregate_entity_days(_union_postings(earnings, penalties), "user_id", measures)
        .withColumn(
            "balance",
            to_money(F.sum(difference("earned", "fined")).over(running_window)),
        )
        .withColumn(
            "paid_out", F.greatest(F.max("balance").over(running_window), F.lit(0))
        )
        .select(
            "user_id",
            "dt",
            *measures,
            to_money(
                difference("paid_out", F.lag("paid_out", 1, 0).over(user_window))
            ).alias("payable"),
            to_money(difference("paid_out", "balance")).alias("debt"),
        )
    )


def summarize_duplicate_payouts(earnings: DataFrame) -> DataFrame:
    """Count duplicate settlement rows and sum their amounts per publisher and month.

    Statements are not deduplicated, so this is the correction to apply to them. Rows are duplicates if they
    differ only in arrival time. Rows with a zero or null amount are ignored.
    """
    settlements = aggregate_duplicates(
        earnings.where(F.col("amount") != 0),
        list(SETTLEMENT_COLUMNS),
        {"repeats": F.count("*") - 1, "loaded_at": F.max("loaded_at")},
    )
    return (
        settlements.where(F.col("repeats") > 0)
        .groupBy("user_id", month_key().alias("month_key"))
        .agg(
            F.sum("repeats").alias("repeated_rows"),
            money_total(F.col("amount") * F.col("repeats")).alias("repeated_amount"),
            F.max("loaded_at").alias("last_repeated_at"),
        )
    )


def run_monthly_payout_statement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each publisher's monthly statement of earnings, clawbacks, penalties and net amount."""
    statements = build_monthly_statements(
        *read_inputs(spark, data_dir, "earnings", "penalties")
    )
    location = f"{resolve_output_dir(spark, out_dir)}/payout_statements"
    table = PartitionedTable(spark, location, statements.schema, "month_key")
    table.replace_all(statements)
    return table.read()


def run_penalty_recovery_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily ledger per publisher that recovers outstanding penalties from later earnings."""
    return build_recovery_ledger(*read_inputs(spark, data_dir, "earnings", "penalties"))


def run_repeated_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amount double-counted in each monthly statement because of duplicate settlement rows."""
    return summarize_duplicate_payouts(read_input(spark, data_dir, "earnings"))

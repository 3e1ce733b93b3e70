"""Ingest delivered earnings lines. A delivery contains complete days, so it overwrites each day's partition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.functions.aggregates import total
from inkledger.functions.numbers import to_money
from inkledger.operators.aggregation import count_distinct_by_cohort
from inkledger.sources.earning_lines import LOADED_SCHEMA, is_loaded, parse_lines
from inkledger.sources.inputs import read_input, read_inputs
from inkledger.sources.journal import CommitLog
from inkledger.sources.schemas import LONG, TEXT, build_schema
from inkledger.sources.tables import Layout, PartitionedTable
from inkledger.sources.workspace import resolve_output_dir

_QUARANTINE_SCHEMA = build_schema(
    line_id=LONG, file_name=TEXT, line=TEXT, reason=TEXT, delivery=TEXT
)
_HISTORY_STEP = "history"


class SettlementStore:
    """A typed settlement table partitioned by day, and a quarantine table for lines that failed parsing."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.settlements = PartitionedTable(
            spark, f"{out_dir}/settlements", LOADED_SCHEMA
        )
        self.quarantine = PartitionedTable(
            spark, f"{out_dir}/quarantine", _QUARANTINE_SCHEMA, "delivery"
        )
        self._journal = CommitLog(spark, f"{out_dir}/settlements/_steps")

    def load_history(self, earnings: DataFrame) -> None:
        """Backfill the table from existing earnings. Runs only once, so it never overwrites a later delivery."""
        if not self._journal.has(_HISTORY_STEP):
            self.settlements.replace(
                earnings.withColumn("line_id", F.lit(None)),
                layout=Layout.for_copy(earnings),
            )
            self._journal.record(_HISTORY_STEP)

    def load_delivery(self, lines: DataFrame) -> None:
        """Overwrite the day partitions that have a valid line, and quarantine the invalid lines.

        The quarantine is append-only. A line already quarantined with the same ID and file is not added again.
        """
        parsed_df = parse_lines(lines)
        self.settlements.replace(parsed_df.where(is_loaded()))
        quarantined_df = self.quarantine.read().drop("delivery")
        rejected_df = (
            parsed_df.where(~is_loaded())
            .withColumnRenamed("verdict", "reason")
            .select(quarantined_df.columns)
        )
        delivery_id = F.lit(f"{len(self.quarantine.partitions()):06d}")
        self.quarantine.replace(
            rejected_df.exceptAll(quarantined_df).withColumn("delivery", delivery_id)
        )


def summarize_settlements_by_day(settlements: DataFrame) -> DataFrame:
    """Aggregate rows, distinct publishers, amount and views per day, flagging days restated by a delivery."""
    measures = {
        "delivered_rows": F.count("line_id"),
        "row_count": F.count("*"),
        "total_amount": total("amount"),
        "total_pv": total("pv"),
    }
    daily_df = count_distinct_by_cohort(
        settlements, ["dt"], "user_id", {"user_count": F.lit(True)}, measures
    )
    return daily_df.select(
        "dt",
        (F.col("delivered_rows") > 0).alias("restated"),
        "row_count",
        "user_count",
        to_money("total_amount").alias("total_amount"),
        "total_pv",
    )


def run_load_earning_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered lines into a typed, day-partitioned table, quarantining invalid lines with a reason."""
    store = SettlementStore(spark, resolve_output_dir(spark, out_dir))
    store.load_delivery(read_input(spark, data_dir, "earning_lines"))
    return store.settlements.read()


def run_restate_earning_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored earnings for redelivered days, and summarise every day."""
    earnings, lines = read_inputs(spark, data_dir, "earnings", "earning_lines")
    store = SettlementStore(spark, resolve_output_dir(spark, out_dir))
    store.load_history(earnings)
    store.load_delivery(lines)
    return summarize_settlements_by_day(store.settlements.read())

"""Incrementally updated daily metrics: revenue, finalized revenue and the active publisher ratio."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from inkledger.domain import DUE_AFTER_DAYS, TIERS, is_approved
from inkledger.functions.aggregates import money_total
from inkledger.functions.days import arrival_delay_days
from inkledger.functions.numbers import MONEY
from inkledger.operators.aggregation import grouped_sums
from inkledger.plans.finance.breakdowns import summarize_revenue_by_tier
from inkledger.plans.reports.active_users import active_ratio
from inkledger.sources.inputs import stream_input
from inkledger.sources.schemas import DOUBLE, INPUT_SCHEMAS, LONG, TEXT, build_schema
from inkledger.sources.tables import BatchLog, Layout, PartitionedTable
from inkledger.streaming.job import StreamJob

GRACE_DAYS = 3


class LiveRevenueOverview(StreamJob):
    """Maintains daily revenue by tier and the top earners' share.

    A clawback can drop a publisher from the top ten and promote any other, so totals are stored for all publishers.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir, "revenue_overview")
        tier_totals_schema = build_schema(
            dt=TEXT, user_id=LONG, fc_level=TEXT, amount=MONEY
        )
        self._sums = BatchLog(spark, f"{self.folder}/sums", tier_totals_schema)
        amount_fields = {
            f"{prefix}_amount": MONEY for prefix in ("total", *TIERS, "top10")
        }
        overview_schema = build_schema(
            dt=TEXT, **amount_fields, top10_amount_ratio=DOUBLE
        )
        self._overview = PartitionedTable(
            spark, f"{self.folder}/overview", overview_schema, layout=Layout.SUMMARY
        )

    def needed(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("dt", "user_id", "fc_level", "amount")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_days = self._sums.append(
            grouped_sums(batch_df, ["dt", "user_id", "fc_level"], ["amount"]), batch_id
        )
        self._overview.replace(
            summarize_revenue_by_tier(self._sums.read(batch_days), ["dt"]),
            covering=batch_days,
        )

    def result(self) -> DataFrame:
        return self._overview.read()


class LiveActiveRatio(StreamJob):
    """Maintains the daily active ratio of approved publishers, deduplicated across micro-batches."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir, "active_ratio")
        self._sighting = build_schema(
            dt=TEXT, user_id=LONG, audit_status=TEXT, user_active_state=TEXT
        )
        self._sightings = BatchLog(spark, f"{self.folder}/sightings", self._sighting)
        trend_schema = build_schema(
            dt=TEXT, active_number=LONG, pass_number=LONG, active_ratio=DOUBLE
        )
        self._trend = PartitionedTable(
            spark, f"{self.folder}/trend", trend_schema, layout=Layout.SUMMARY
        )

    def needed(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(is_approved()).select(self._sighting.names)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_days = self._sightings.append(batch_df.distinct(), batch_id)
        self._trend.replace(active_ratio(self._sightings.read(batch_days)))

    def result(self) -> DataFrame:
        return self._trend.read()


class DailyRevenueFinalizer(StreamJob):
    """Finalizes each business day's revenue after a grace period and routes later rows to a separate sink.

    Lateness is based on each row's arrival time rather than a watermark, so the totals do not depend on
    micro-batch boundaries. Running totals are kept in Spark's state store, one row per day.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        grace_days: int = GRACE_DAYS,
    ):
        super().__init__(spark, out_dir, "day_closer")
        self._grace_days = grace_days
        totals_schema = build_schema(
            dt=TEXT,
            first_amount=MONEY,
            closed_amount=MONEY,
            closed_rows=LONG,
            diverted_amount=MONEY,
            diverted_rows=LONG,
        )
        self._figures = PartitionedTable(
            spark, f"{self.folder}/figures", totals_schema, layout=Layout.SUMMARY
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        earnings = stream_df.withColumn("delay", arrival_delay_days())
        within_grace_period = F.col("delay") <= self._grace_days
        daily_totals = earnings.groupBy("dt").agg(
            money_total(where=F.col("delay") <= DUE_AFTER_DAYS).alias("first_amount"),
            money_total(where=within_grace_period).alias("closed_amount"),
            F.count_if(within_grace_period).alias("closed_rows"),
            money_total(where=~within_grace_period).alias("diverted_amount"),
            F.count_if(~within_grace_period).alias("diverted_rows"),
        )
        late_earnings = earnings.where(~within_grace_period).drop("delay")
        return {
            "figures": daily_totals.writeStream.outputMode("update").foreachBatch(
                self.process
            ),
            "diverted": late_earnings.writeStream.format("parquet").option(
                "path", f"{self.folder}/diverted"
            ),
        }

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._figures.replace(batch_df)

    def result(self) -> DataFrame:
        """Return each day's initially reported revenue, finalized totals and late-arriving totals."""
        return self._figures.read()

    def diverted(self) -> DataFrame:
        """Return the rows that arrived after their day's grace period."""
        return self.spark.read.schema(INPUT_SCHEMAS["earnings"]).parquet(
            f"{self.folder}/diverted"
        )


def run_stream_revenue_overview(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update daily revenue by tier and the top ten earners' share as settlement rows arrive."""
    return LiveRevenueOverview(spark, out_dir).catch_up(
        stream_input(spark, data_dir, "earnings", files_per_batch)
    )


def run_stream_active_ratio(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the daily active ratio of approved publishers as snapshots arrive."""
    return LiveActiveRatio(spark, out_dir).catch_up(
        stream_input(spark, data_dir, "activity", files_per_batch)
    )


def run_stream_close_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    grace_days: int = GRACE_DAYS,
) -> DataFrame:
    """Finalize daily revenue after a grace period (three days by default) and store later rows separately."""
    return DailyRevenueFinalizer(spark, out_dir, grace_days).catch_up(
        stream_input(spark, data_dir, "earnings", files_per_batch)
    )

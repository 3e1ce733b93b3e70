"""Streaming penalty jobs: sessionizing repeat penalties into episodes and tracking coverage by earnings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkledger.dates import add_days, expand_days
from inkledger.domain import WEEK_LOOKBACK_DAYS, has_user_id
from inkledger.functions.aggregates import money_total, total
from inkledger.functions.days import day_key, day_number, month_key
from inkledger.functions.numbers import MONEY, difference
from inkledger.operators.aggregation import grouped_sums
from inkledger.operators.combine import union_by_name
from inkledger.operators.timelines import (
    by_day,
    aggregate_entity_days,
    join_day_range,
    assign_run_ids,
)
from inkledger.sources.inputs import stream_input
from inkledger.sources.schemas import LONG, TEXT, build_schema
from inkledger.sources.tables import BatchLog, PartitionedTable
from inkledger.sources.versioned import VersionedTable
from inkledger.streaming.job import StreamJob

EPISODE_GAP_DAYS = 7


class PenaltyEpisodes(StreamJob):
    """Sessionizes a publisher's penalties into episodes, with at most ``gap_days`` between successive penalties.

    A late penalty may extend an episode or merge two. Episodes are partitioned by end month, and partitions
    too old for a batch to affect are neither read nor rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        gap_days: int = EPISODE_GAP_DAYS,
    ):
        super().__init__(spark, out_dir, "penalty_episodes")
        self._gap_days = gap_days
        episode_schema = build_schema(
            user_id=LONG,
            first_dt=TEXT,
            last_dt=TEXT,
            penalty_rows=LONG,
            penalty_amount=MONEY,
            last_month=TEXT,
        )
        self.episodes = VersionedTable(
            spark, f"{self.folder}/episodes", episode_schema, "last_month"
        )

    def needed(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(has_user_id()).select("user_id", "dt", "amount")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        min_dt = batch_df.agg(F.min("dt")).first()[0]
        if min_dt is None:
            return
        first_month = add_days(min_dt, -self._gap_days)[:6]
        affected_months = [
            month for month in self.episodes.partitions() if month >= first_month
        ]
        existing = self.episodes.read(affected_months).withColumns(
            {"day": day_number("first_dt"), "last_day": day_number("last_dt")}
        )
        penalties = aggregate_entity_days(
            batch_df,
            "user_id",
            {"penalty_rows": F.count("*"), "penalty_amount": money_total()},
        )
        merged = self._merge(
            union_by_name([existing, penalties.withColumn("last_day", F.col("day"))])
        )
        self.episodes.replace(f"batch-{batch_id}", merged, covering=affected_months)

    def result(self) -> DataFrame:
        return self.episodes.read().drop("last_month")

    def _merge(self, intervals: DataFrame) -> DataFrame:
        window = by_day("user_id").orderBy("day", "last_day")
        prev_max_end = F.max("last_day").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            assign_run_ids(
                intervals,
                window,
                continues=F.col("day") - prev_max_end <= self._gap_days,
            )
            .groupBy("user_id", "run")
            .agg(
                day_key(F.min("day")).alias("first_dt"),
                day_key(F.max("last_day")).alias("last_dt"),
                F.sum("penalty_rows").alias("penalty_rows"),
                F.sum("penalty_amount").alias("penalty_amount"),
            )
            .withColumn("last_month", month_key("last_dt"))
        )


def union_penalties_and_earnings(
    penalties: DataFrame, earnings: DataFrame
) -> DataFrame:
    """Union penalties and earnings into one stream for :class:`PenaltyCoverage`, so one checkpoint tracks both."""
    row_count, amount = F.lit(1), F.col("amount")
    penalty_events = penalties.select(
        "user_id", "dt", row_count.alias("penalty_rows"), amount.alias("penalty_amount")
    )
    earning_events = earnings.select(
        "user_id", "dt", row_count.alias("earning_rows"), amount.alias("earned_amount")
    )
    return union_by_name([penalty_events, earning_events]).where(has_user_id())


class PenaltyCoverage(StreamJob):
    """Compares each publisher's daily penalties with their trailing-week earnings, regardless of arrival order."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir, "penalty_cover")
        measure_fields = {
            "penalty_amount": MONEY,
            "earning_rows": LONG,
            "earned_amount": MONEY,
        }
        self._measures = ["penalty_rows", *measure_fields]
        daily_totals_schema = build_schema(
            user_id=LONG, dt=TEXT, penalty_rows=LONG, **measure_fields
        )
        self._sums = BatchLog(spark, f"{self.folder}/sums", daily_totals_schema)
        coverage_schema = build_schema(
            user_id=LONG, dt=TEXT, **measure_fields, uncovered_amount=MONEY
        )
        self._cover = PartitionedTable(spark, f"{self.folder}/cover", coverage_schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_days = self._sums.append(
            grouped_sums(batch_df, ["user_id", "dt"], self._measures), batch_id
        )
        affected_days = expand_days(batch_days, after=WEEK_LOOKBACK_DAYS)
        partial_sums = self._sums.read(
            expand_days(affected_days, before=WEEK_LOOKBACK_DAYS)
        )

        penalty_sums = partial_sums.where(
            F.col("dt").isin(affected_days) & F.col("penalty_rows").isNotNull()
        )
        daily_penalties = aggregate_entity_days(
            penalty_sums, "user_id", {"penalty_amount": money_total("penalty_amount")}
        )
        daily_earnings = grouped_sums(
            partial_sums, ["user_id", "dt"], ["earning_rows", "earned_amount"]
        )
        coverage = (
            join_day_range(
                daily_penalties,
                daily_earnings,
                "user_id",
                F.col("day") - WEEK_LOOKBACK_DAYS,
                F.col("day"),
            )
            .groupBy("user_id", day_key("day").alias("dt"), "penalty_amount")
            .agg(
                total("earning_rows").alias("earning_rows"),
                money_total("earned_amount").alias("earned_amount"),
            )
            .withColumn(
                "uncovered_amount",
                F.greatest(difference("penalty_amount", "earned_amount"), F.lit(0)),
            )
        )
        self._cover.replace(coverage)

    def result(self) -> DataFrame:
        return self._cover.read()


def run_stream_penalty_episodes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    gap_days: int = EPISODE_GAP_DAYS,
) -> DataFrame:
    """Sessionize each publisher's penalties into episodes of repeat violations as they arrive."""
    penalties = stream_input(spark, data_dir, "penalties", files_per_batch)
    return PenaltyEpisodes(spark, out_dir, gap_days).catch_up(penalties)


def run_stream_penalty_cover(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join streaming penalties to trailing-week earnings and compute the uncovered amount."""
    streams = (
        stream_input(spark, data_dir, name, files_per_batch)
        for name in ("penalties", "earnings")
    )
    return PenaltyCoverage(spark, out_dir).catch_up(
        union_penalties_and_earnings(*streams)
    )

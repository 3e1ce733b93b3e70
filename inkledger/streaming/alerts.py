"""Streaming alerts that are raised, and retracted if necessary, as settlement rows arrive."""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from inkledger.dates import expand_days
from inkledger.domain import ALERT_DELTA, HIGH_EARNER_AMOUNT, has_user_id
from inkledger.functions.aggregates import money_total
from inkledger.functions.numbers import MONEY, difference, to_money
from inkledger.operators.ranking import running_totals
from inkledger.operators.skew import shuffle_join
from inkledger.operators.timelines import (
    by_day,
    aggregate_entity_days,
    get_adjacent_value,
)
from inkledger.sources.inputs import stream_input
from inkledger.sources.journal import CommitLog
from inkledger.sources.schemas import LONG, TEXT, TIMESTAMP, build_schema
from inkledger.sources.tables import BatchLog, PartitionedTable
from inkledger.streaming.job import StreamJob

_PUBLISHER_DAY_KEY = ["user_id", "dt"]

# Each publisher-day has one row per load. Above this many loads, its rows are no longer sorted in a single task.
TASK_LOADS = 500_000


@dataclass(frozen=True)
class _Arrivals:
    """Arrival state for the loads that the stream has processed so far."""

    newest: str = ""
    open_days: Sequence[str] = ()
    disordered_days: Sequence[str] = ()
    most_loads_per_day: int = 0

    def after(self, days: list[Row], latest_is_logged: bool) -> "_Arrivals":
        """Return the updated state after a micro-batch.

        ``days`` has one row per ``dt``, with its number of ``loads`` and their ``first`` and ``last`` timestamps.
        A day is marked out of order once it receives rows for a timestamp whose alerts may already be logged.
        """
        late_days = [
            day.dt
            for day in days
            if day.first < self.newest
            or (latest_is_logged and day.first == self.newest)
        ]
        latest_load_time = max(self.newest, *(day.last for day in days))
        still_open = self.open_days if latest_load_time == self.newest else ()
        return _Arrivals(
            latest_load_time,
            sorted(
                {*still_open, *(day.dt for day in days if day.last == latest_load_time)}
            ),
            sorted({*self.disordered_days, *late_days}),
            self.most_loads_per_day + max(day.loads for day in days),
        )


class HighEarnerAlerts(StreamJob):
    """Raises one alert when a publisher's cumulative earnings for a day first reach a threshold.

    Rows are accumulated in ``loaded_at`` order, and rows from the same load are applied together. The latest load
    may be incomplete, with a clawback still to arrive, so its alerts are written to the append-only ``alerts`` log
    only when the next load begins. Set ``whole_loads`` to log them immediately if files always arrive as
    complete loads.

    Logged alerts are never updated or retracted. :meth:`result` is always up to date, regardless of how the files
    were split or ordered.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        min_amount: int = HIGH_EARNER_AMOUNT,
        whole_loads: bool = False,
    ):
        super().__init__(spark, out_dir, "high_earner_alerts")
        self._min_amount = min_amount
        self._whole_loads = whole_loads
        load_totals_schema = build_schema(
            user_id=LONG, dt=TEXT, loaded_at=TIMESTAMP, amount=MONEY
        )
        alert_schema = build_schema(
            user_id=LONG, dt=TEXT, alerted_at=TIMESTAMP, amount_at_alert=MONEY
        )
        self.alerts = BatchLog(spark, f"{self.folder}/alerts", alert_schema)
        self._steps = BatchLog(spark, f"{self.folder}/steps", load_totals_schema)
        self._journal = CommitLog(spark, f"{self.folder}/arrivals")

    def needed(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(has_user_id()).select(
            *_PUBLISHER_DAY_KEY, "loaded_at", "amount"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_id = f"{batch_id:012d}"
        if self._journal.has(commit_id):
            return
        load_totals = batch_df.groupBy(*_PUBLISHER_DAY_KEY, "loaded_at").agg(
            money_total().alias("amount")
        )
        batch_days = self._steps.append(load_totals, batch_id)
        if not batch_days:
            return
        prev_state = _Arrivals(**self._journal.latest_facts())
        state = prev_state.after(
            self._load_times(self._steps.read(batch_days, only_batch=batch_id)),
            self._whole_loads,
        )

        affected_days = {*batch_days, *prev_state.open_days}
        finalized_alerts = self._crossings(affected_days, state)
        if not self._whole_loads:
            finalized_alerts = finalized_alerts.where(
                F.col("alerted_at") < F.lit(state.newest).cast(TIMESTAMP)
            )
        logged_alerts = self.alerts.read(affected_days, before_batch=batch_id)
        self.alerts.append(
            shuffle_join(
                finalized_alerts, logged_alerts, _PUBLISHER_DAY_KEY, "left_anti"
            ),
            batch_id,
        )
        self._journal.record(commit_id, **asdict(state))

    def result(self) -> DataFrame:
        """Return each alert with the day's current total, which clawbacks may have reduced below the threshold."""
        state = _Arrivals(**self._journal.latest_facts())
        stale_days = {*state.open_days, *state.disordered_days}
        logged_alerts = self.alerts.read(set(self.alerts.partitions()) - stale_days)
        totals = (
            self._steps.read()
            .groupBy(*_PUBLISHER_DAY_KEY)
            .agg(money_total().alias("final_amount"))
        )
        return shuffle_join(
            logged_alerts.unionByName(self._crossings(stale_days, state)),
            totals,
            _PUBLISHER_DAY_KEY,
        )

    def _crossings(self, days: Iterable[str], state: _Arrivals) -> DataFrame:
        load_totals = self._steps.read(days)
        if state.most_loads_per_day <= TASK_LOADS:
            window = Window.partitionBy(*_PUBLISHER_DAY_KEY).orderBy("loaded_at")
            cumulative = load_totals.withColumn("running", F.sum("amount").over(window))
        else:
            cumulative = running_totals(
                load_totals,
                _PUBLISHER_DAY_KEY,
                ["loaded_at"],
                {"running": F.col("amount")},
            )
        threshold_reached = cumulative.where(
            F.col("running") >= self._min_amount
        ).groupBy(*_PUBLISHER_DAY_KEY)
        return threshold_reached.agg(
            F.min("loaded_at").alias("alerted_at"),
            to_money(F.min_by("running", "loaded_at")).alias("amount_at_alert"),
        )

    @staticmethod
    def _load_times(steps: DataFrame) -> list[Row]:
        daily_stats = steps.groupBy("dt").agg(
            F.min("loaded_at").cast("string").alias("first"),
            F.max("loaded_at").cast("string").alias("last"),
            F.count_distinct("loaded_at").alias("loads"),
        )
        return daily_stats.collect()


class RevenueDeltaAlerts(StreamJob):
    """Maintains alerts for accounts with a large day-over-day revenue change.

    A row can raise or retract an alert for its own day and for the next, so both days are recomputed.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        min_delta: int = ALERT_DELTA,
    ):
        super().__init__(spark, out_dir, "revenue_delta_alerts")
        self._min_delta = min_delta
        self._sums = BatchLog(
            spark,
            f"{self.folder}/sums",
            build_schema(passport=TEXT, dt=TEXT, amount=MONEY),
        )
        alert_schema = build_schema(
            passport=TEXT, dt=TEXT, t_amount=MONEY, y_amount=MONEY, amount_sub=MONEY
        )
        self._alerts = PartitionedTable(spark, f"{self.folder}/alerts", alert_schema)

    def needed(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("passport", "dt", "amount")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_days = self._sums.append(self._per_account_day(batch_df), batch_id)
        affected_days = expand_days(batch_days, after=1)
        alerts = (
            self._per_account_day(self._sums.read(expand_days(affected_days, before=1)))
            .withColumns(
                {
                    "t_amount": F.col("amount"),
                    "y_amount": get_adjacent_value("amount", by_day("passport"), -1),
                }
            )
            .withColumn("amount_sub", difference("t_amount", "y_amount", absolute=True))
            .where(
                F.col("dt").isin(affected_days)
                & (F.col("amount_sub") >= self._min_delta)
            )
        )
        self._alerts.replace(alerts, covering=affected_days)

    def result(self) -> DataFrame:
        return self._alerts.read()

    @staticmethod
    def _per_account_day(rows: DataFrame) -> DataFrame:
        return aggregate_entity_days(rows, "passport", {"amount": money_total()})


def run_stream_high_earners(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    min_amount: int = HIGH_EARNER_AMOUNT,
    whole_loads: bool = False,
) -> DataFrame:
    """Raise one alert as soon as a publisher's earnings for a day reach the threshold (300 by default)."""
    earnings = stream_input(spark, data_dir, "earnings", files_per_batch)
    return HighEarnerAlerts(spark, out_dir, min_amount, whole_loads).catch_up(earnings)


def run_stream_revenue_delta_alert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    min_delta: int = ALERT_DELTA,
) -> DataFrame:
    """Maintain day-over-day revenue alerts per account, retracting those invalidated by late rows."""
    earnings = stream_input(spark, data_dir, "earnings", files_per_batch)
    return RevenueDeltaAlerts(spark, out_dir, min_delta).catch_up(earnings)

"""Wide publisher-day mart built from all six daily inputs, used as the common base for ad hoc reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from inkledger.domain import PAPER_COUNT_COLUMN, audit_event_conditions, is_active
from inkledger.functions.aggregates import (
    any_row_matches,
    money_total,
    alias_columns,
    sum_measures,
    total,
)
from inkledger.functions.day_sets import bitmap_agg_where
from inkledger.functions.days import month_key
from inkledger.functions.numbers import MONEY
from inkledger.operators.combine import union_by_name
from inkledger.operators.skew import repartition_for_explode
from inkledger.sources.frames import conform_to_schema
from inkledger.sources.inputs import read_input
from inkledger.sources.schemas import DAILY_SCHEMAS, LONG, TEXT, build_schema
from inkledger.sources.tables import ReportTable, create_report_table
from inkledger.sources.workspace import resolve_output_dir

MART_SCHEMA = build_schema(
    user_id=(LONG, "The publisher; rows without one share an account"),
    dt=(TEXT, "Business day"),
    status_dt=(TEXT, "The day of the publisher's latest activity snapshot so far"),
    audit_status=(TEXT, "The greatest audit status code on that day"),
    is_active=(BooleanType(), "Whether a snapshot shows the publisher as active"),
    is_qualified=(BooleanType(), "Whether the publisher is among the qualified"),
    applied=(BooleanType(), "Whether the publisher applied"),
    paper_num=(LONG, "Articles published"),
    measured_pv=(LONG, "Page views measured"),
    paid_pv=(LONG, "Page views paid for"),
    earned=(MONEY, "Money earned"),
    fined=(MONEY, "Money fined"),
    month_net=(
        MONEY,
        "Earned minus fined, from the first of the month through this day",
    ),
)

_FLAG_COLUMNS = ("has_snapshot", "is_active", "is_qualified", "applied")
_COUNT_COLUMNS = ("paper_num", "measured_pv", "paid_pv")
_AMOUNT_COLUMNS = ("earned", "fined")
_METRIC_COLUMNS = _COUNT_COLUMNS + _AMOUNT_COLUMNS

_DAYS_OF_MONTH = [f"{day:02d}" for day in range(1, 32)]


def get_mart_table(
    spark: SparkSession, out_dir: str, database: str | None = None
) -> ReportTable:
    """Return the mart table under ``out_dir``, registered as ``publisher_days`` in ``database`` if one is given."""
    table_name = None if database is None else f"{database}.publisher_days"
    return create_report_table(
        spark, f"{out_dir}/publisher_days", MART_SCHEMA, table_name
    )


def _build_source_expressions() -> dict[str, dict[str, Column]]:
    """Map each input table to the column expressions it contributes to the mart."""
    return {
        "earnings": {"earned": F.col("amount"), "paid_pv": F.col("pv")},
        "user_stat": audit_event_conditions("applied"),
        "penalties": {"fined": F.col("amount")},
        "activity": {
            "has_snapshot": F.lit(True),
            "audit_status": F.col("audit_status"),
            "is_active": is_active(),
            "paper_num": F.col(PAPER_COUNT_COLUMN),
        },
        "tiered_activity": {"measured_pv": F.col("pv")},
        "qualified_activity": {"is_qualified": F.lit(True)},
    }


def _aggregate_by_period(facts_df: DataFrame) -> DataFrame:
    """Aggregate by ``period``, audit status and publisher, summing metrics and encoding each flag as a day bitmap.

    A row with no nonzero metric only sets a bit, so its period is the month and its bit position the day of month.
    A row with a nonzero metric, or a ``dt`` that cannot be split that way, uses ``dt`` as its period and bit 0.
    """
    day = F.substr("dt", F.lit(7))
    bit_position = F.col("place")
    has_nonzero_metric = F.greatest(*(F.col(name) != 0 for name in _METRIC_COLUMNS))
    day_of_month = F.when(day.isin(_DAYS_OF_MONTH), day.try_cast("int")).otherwise(0)
    flags = {name: F.col(name) for name in _FLAG_COLUMNS} | {"found": F.lit(True)}
    return (
        facts_df.withColumn(
            "place", F.when(has_nonzero_metric, 0).otherwise(day_of_month)
        )
        .withColumn(
            "period", F.when(bit_position == 0, F.col("dt")).otherwise(month_key())
        )
        .groupBy("period", "audit_status", "user_id")
        .agg(
            *alias_columns(
                {
                    name: bitmap_agg_where(bit_position, flag)
                    for name, flag in flags.items()
                }
                | sum_measures(_METRIC_COLUMNS)
            )
        )
    )


def _explode_to_daily_facts(periods_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`_aggregate_by_period` into one row per day set in the ``found`` bitmap."""
    bit_position = F.col("place")
    max_bit_position = F.when(F.col("found") == 1, 0).otherwise(len(_DAYS_OF_MONTH))
    day_suffix = F.when(bit_position == 0, "").otherwise(
        F.element_at(F.lit(_DAYS_OF_MONTH), bit_position)
    )
    flags = {name: F.getbit(name, bit_position) == 1 for name in _FLAG_COLUMNS}
    metrics = {name: F.when(bit_position == 0, F.col(name)) for name in _METRIC_COLUMNS}
    return (
        periods_df.withColumn(
            "place", F.explode(F.sequence(F.lit(0), max_bit_position))
        )
        .where(F.getbit("found", bit_position) == 1)
        .select(
            "user_id",
            F.concat("period", day_suffix).alias("dt"),
            "audit_status",
            *alias_columns(flags | metrics),
        )
    )


def publisher_days(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Build one :data:`MART_SCHEMA` row per publisher and day in any of the daily ``inputs``, keyed by table name.

    No rows are dropped, so each sum reconciles with its source total. Inputs are unioned rather than joined, and
    hash-aggregated before any sort, leaving at most a few rows per publisher and day. Rows with no nonzero metric
    are shuffled as day bitmaps, which are exploded only after repartitioning by publisher.
    """
    facts_df = union_by_name(
        inputs[name].select("user_id", "dt", *alias_columns(exprs))
        for name, exprs in _build_source_expressions().items()
    )
    aggregations = alias_columns(
        {name: any_row_matches(F.col(name)) for name in _FLAG_COLUMNS}
        | {name: total(name) for name in _COUNT_COLUMNS}
        | {name: money_total(name) for name in _AMOUNT_COLUMNS}
    )
    by_status_df = _explode_to_daily_facts(
        repartition_for_explode(_aggregate_by_period(facts_df), "user_id")
    ).withColumn("month", month_key())
    # The aggregation and both windows use publisher, month and day, so all three share a single sort.
    daily_df = by_status_df.groupBy("user_id", "month", "dt").agg(
        F.max("audit_status").alias("audit_status"), *aggregations
    )

    cumulative_window = Window.rowsBetween(Window.unboundedPreceding, 0)
    history_window = cumulative_window.partitionBy("user_id").orderBy("month", "dt")
    month_to_date_window = cumulative_window.partitionBy("user_id", "month").orderBy(
        "dt"
    )
    snapshot = F.when(F.col("has_snapshot"), F.struct("dt", "audit_status"))
    window_columns = {
        "latest": F.last(snapshot, ignorenulls=True).over(history_window),
        "month_net": F.sum(F.col("earned") - F.col("fined")).over(month_to_date_window),
    }
    status_columns = {
        "status_dt": F.col("latest.dt"),
        "audit_status": F.col("latest.audit_status"),
    }
    return conform_to_schema(
        daily_df.withColumns(window_columns).withColumns(status_columns), MART_SCHEMA
    )


def run_publisher_day_mart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write one wide row per publisher and day, with status, article counts, page views, earnings and fines."""
    table = get_mart_table(spark, resolve_output_dir(spark, out_dir), database)
    table.replace_all(
        publisher_days(
            {name: read_input(spark, data_dir, name) for name in DAILY_SCHEMAS}
        )
    )
    return table.read()

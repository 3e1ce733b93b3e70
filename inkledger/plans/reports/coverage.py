"""User coverage: month-to-date publisher counts and daily averages per audit status, partitioned by date."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkledger.dates import add_days, checked_day, first_of_month
from inkledger.domain import (
    PAPER_COUNT_COLUMN,
    REPORT_DATE,
    STATUS_LABELS,
    TIERS,
    UNQUALIFIED_HEAD,
    first_report_day_number,
    has_user_id,
    is_active,
    is_head_publisher,
)
from inkledger.functions.aggregates import (
    conditional_sum_pivot,
    alias_columns,
    sum_measures,
    total,
)
from inkledger.functions.codes import decode_labels
from inkledger.functions.day_sets import bitmap_agg_where
from inkledger.functions.days import (
    day_key,
    day_number,
    day_number_sequence,
    day_number_literal,
    month_end_number,
)
from inkledger.functions.numbers import default_if_null, safe_divide
from inkledger.operators.combine import union_by_name
from inkledger.operators.filters import filter_null_aware, scan_date_range, scan_day
from inkledger.plans.reports.backfill import (
    DAYS_PER_BATCH,
    backfill,
    collect_distinct_days,
)
from inkledger.sources.inputs import read_input
from inkledger.sources.schemas import DOUBLE, LONG, TEXT, build_schema
from inkledger.sources.tables import Layout, ReportTable, create_report_table
from inkledger.sources.workspace import resolve_output_dir

# The formatted report for a given report date shows the previous day's coverage.
DISPLAY_DAY_OFFSET = -1

COVERAGE_TABLE = "user_coverage"

COVERAGE_SCHEMA = build_schema(
    audit_status=(
        TEXT,
        "Audit status code, or the mark of head publishers who do not qualify",
    ),
    total_user_num=(LONG, "Publishers who have held the status this month"),
    ad_active_num=(DOUBLE, "Active publishers per day"),
    average_pv=(DOUBLE, "Page views per day"),
    **{
        f"average_{tier}_pv": (DOUBLE, f"Page views per day in tier {tier}")
        for tier in TIERS
    },
    average_paper_num=(DOUBLE, "Articles per day"),
    **{
        f"average_{tier}_paper_num": (DOUBLE, f"Articles per day in tier {tier}")
        for tier in TIERS
    },
    dt=(TEXT, "Report date"),
)


def coverage_table(
    spark: SparkSession, out_dir: str, database: str | None = None
) -> ReportTable:
    """Return the coverage table under ``out_dir``, registered as ``user_coverage`` in ``database`` if one is given."""
    table_name = None if database is None else f"{database}.{COVERAGE_TABLE}"
    return create_report_table(
        spark,
        f"{out_dir}/{COVERAGE_TABLE}",
        COVERAGE_SCHEMA,
        table_name,
        layout=Layout.SUMMARY,
    )


def filter_covered_rows(tiered_activity: DataFrame) -> DataFrame:
    """Filter to rows for qualified publishers and unqualified head publishers."""
    return filter_null_aware(
        tiered_activity, "audit_status", keep_null_if=is_head_publisher()
    )


def _build_traffic_aggregates() -> dict[str, Column]:
    return (
        {"average_pv": F.sum("pv")}
        | conditional_sum_pivot("pv", "fc_level", TIERS, "average_{}_pv")
        | {"average_paper_num": F.sum(PAPER_COUNT_COLUMN)}
        | conditional_sum_pivot(
            PAPER_COUNT_COLUMN, "fc_level", TIERS, "average_{}_paper_num"
        )
    )


def _aggregate_publisher_months(df: DataFrame, split_late_loads: bool) -> DataFrame:
    """Compute the first effective day and an ``active_days`` bitmap per status, publisher, level and month.

    A day's bit position is its offset from ``month_end``. Only a publisher's earliest level is flagged ``is_new``,
    to avoid double counting. With ``split_late_loads``, each late load gets its own row with only the days it adds.
    """
    day = F.col("day")
    counts_from = F.col("counts_from")
    month_end = F.col("month_end")
    month_keys = ["audit_status", "user_id", month_end]
    late_load_keys = (
        [F.when(counts_from > day, counts_from).alias("late_load")]
        if split_late_loads
        else []
    )
    monthly_df = (
        df.where(has_user_id())
        .groupBy(*month_keys, "level", *late_load_keys)
        .agg(
            F.min(counts_from).alias("counts_from"),
            bitmap_agg_where(month_end - day, is_active()).alias("active_days"),
        )
        .withColumn(
            "is_new",
            F.row_number().over(
                Window.partitionBy(*month_keys).orderBy(counts_from, "level")
            )
            == 1,
        )
    )
    if not split_late_loads:
        return monthly_df
    prior_loads_window = (
        Window.partitionBy(*month_keys, "level")
        .orderBy("late_load")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seen_days_bitmap = default_if_null(F.bit_or("active_days").over(prior_loads_window))
    return monthly_df.withColumn(
        "active_days", F.col("active_days").bitwiseAND(F.bitwise_not(seen_days_bitmap))
    )


def coverage_history(
    tiered_activity: DataFrame, first: str, last: str, as_first_built: bool = False
) -> DataFrame:
    """Compute month-to-date publisher counts and daily averages per status for each ``dt`` in a range.

    A publisher's active day counts once per status and level, regardless of the number of tiers. Rows are
    pre-aggregated by publisher and month, and traffic by day. Only these aggregates are exploded across
    report dates, so a range costs little more than a single date. With ``as_first_built``, each
    date includes only the rows that had arrived by the time its report was due.
    """
    month_to_date_df = filter_covered_rows(
        scan_date_range(tiered_activity, first_of_month(first), last)
    )
    activity_df = month_to_date_df.withColumns(
        {"day": day_number(), "month_end": month_end_number()}
    )
    activity_df = activity_df.withColumn(
        "counts_from", first_report_day_number() if as_first_built else F.col("day")
    )
    traffic_aggs = _build_traffic_aggregates()
    daily_traffic_df = activity_df.groupBy(
        "audit_status", "counts_from", "month_end"
    ).agg(*alias_columns(traffic_aggs))

    report_days = day_number_sequence(
        F.greatest("counts_from", day_number_literal(first)),
        F.least("month_end", day_number_literal(last)),
    )
    active_days_to_date = F.call_function(
        "shiftright", F.col("active_days"), F.col("month_end") - F.col("report_day")
    )
    month_to_date_aggs = {
        "ad_active_num": total(F.bit_count(active_days_to_date))
    } | sum_measures(traffic_aggs)
    totals_df = (
        union_by_name(
            [_aggregate_publisher_months(activity_df, as_first_built), daily_traffic_df]
        )
        .withColumn("report_day", F.explode(report_days))
        .groupBy("audit_status", "report_day")
        .agg(
            F.count_if("is_new").alias("total_user_num"),
            *alias_columns(month_to_date_aggs),
        )
    )
    # Replace the null status with its sentinel after grouping, so it never merges with an identical status code.
    return totals_df.withColumn(
        "elapsed", F.dayofmonth(F.date_from_unix_date("report_day"))
    ).select(
        default_if_null("audit_status", UNQUALIFIED_HEAD).alias("audit_status"),
        "total_user_num",
        *(safe_divide(name, "elapsed").alias(name) for name in month_to_date_aggs),
        day_key("report_day").alias("dt"),
    )


def user_coverage(tiered_activity: DataFrame, dt: str) -> DataFrame:
    """Compute :func:`coverage_history` for a single report date."""
    return coverage_history(tiered_activity, dt, dt).drop("dt")


def format_coverage_report(coverage_df: DataFrame, dt: str) -> DataFrame:
    """Deduplicate one date partition and map status codes to display labels. Rows with unmapped codes are kept."""
    deduplicated_df = scan_day(coverage_df, dt).drop("dt").distinct()
    return deduplicated_df.withColumn(
        "audit_status", decode_labels("audit_status", STATUS_LABELS)
    )


def run_report_user_coverage_build(
    spark: SparkSession,
    data_dir: str,
    dt: str = REPORT_DATE,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write month-to-date user counts and daily averages per audit status to the report date's partition."""
    checked_day(dt)
    table = coverage_table(spark, resolve_output_dir(spark, out_dir), database)
    table.overwrite_partition(
        user_coverage(read_input(spark, data_dir, "tiered_activity"), dt), dt
    )
    return table.read([dt])


def run_report_user_coverage(
    spark: SparkSession,
    data_dir: str,
    dt: str = add_days(REPORT_DATE, DISPLAY_DAY_OFFSET),
    out_dir: str | None = None,
    database: str | None = None,
    as_stored: bool = False,
) -> DataFrame:
    """Write one day of user coverage and return it with readable status labels.

    With ``as_stored``, read the existing partition instead of rebuilding it.
    """
    if as_stored:
        return format_coverage_report(
            coverage_table(spark, resolve_output_dir(spark, out_dir), database).read(),
            dt,
        )
    return format_coverage_report(
        run_report_user_coverage_build(spark, data_dir, dt, out_dir, database), dt
    )


def run_backfill_user_coverage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
    run_id: str | None = None,
    days_per_step: int = DAYS_PER_BATCH,
) -> DataFrame:
    """Backfill the user coverage table for every date in the input."""
    table = coverage_table(spark, resolve_output_dir(spark, out_dir), database)
    tiered_df = read_input(spark, data_dir, "tiered_activity")
    backfill(
        table,
        collect_distinct_days(tiered_df),
        partial(coverage_history, tiered_df),
        run_id,
        days_per_step,
    )
    return table.read()

"""Publishing summary: weekly article totals and per-publisher averages, stored by date and compared week over week."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.dates import add_days, checked_day
from inkledger.domain import (
    PAPER_COUNT_COLUMN,
    REPORT_DATE,
    WEEK_LABELS,
    WEEK_LOOKBACK_DAYS,
    first_report_day_number,
    platform_cohorts,
    qualified_cohorts,
)
from inkledger.functions.aggregates import alias_columns, sum_where
from inkledger.functions.days import day_number, day_number_literal
from inkledger.operators.aggregation import cohort_totals, grouped_sums, per_capita
from inkledger.operators.combine import (
    merge_summaries,
    union_by_name,
    union_labelled_periods,
)
from inkledger.operators.filters import scan_date_range, scan_trailing_window
from inkledger.operators.timelines import explode_day_range, count_rolling_distinct
from inkledger.plans.reports.backfill import (
    DAYS_PER_BATCH,
    backfill,
    collect_distinct_days,
)
from inkledger.sources.frames import create_small_df
from inkledger.sources.inputs import read_inputs
from inkledger.sources.schemas import FLOAT, LONG, TEXT, build_schema
from inkledger.sources.tables import Layout, ReportTable, create_report_table
from inkledger.sources.workspace import resolve_output_dir

PUBLISHING_TABLE = "publishing"

_INPUTS = ("activity", "qualified_activity")

# Cohort names and descriptions, in column order. The first three also have a total column.
_COHORTS = {
    "dapan": "all publishers",
    "self_dapan": "independent publishers",
    "self_head": "independent head publishers",
    "qualified": "qualified publishers",
    "pass": "approved publishers",
    "ilegal_drop": "publishers removed for a violation",
    "non_qualified": "publishers who do not qualify",
}
TOTAL_COLUMNS = {f"{cohort}_paper_num": cohort for cohort in list(_COHORTS)[:3]}
AVERAGE_COLUMNS = {f"average_{cohort}_paper_num": cohort for cohort in _COHORTS}

# A week with no removed publishers is normal, so this cohort's average defaults to 0 instead of null.
_ZERO_IF_EMPTY_COHORTS = ("ilegal_drop",)

PUBLISHING_SCHEMA = build_schema(
    **{
        name: (LONG, f"Articles by {_COHORTS[cohort]}")
        for name, cohort in TOTAL_COLUMNS.items()
    },
    **{
        name: (FLOAT, f"Articles per head among {_COHORTS[cohort]}")
        for name, cohort in AVERAGE_COLUMNS.items()
    },
    dt=(TEXT, "Report date, the last day of the week covered"),
)


def publishing_table(
    spark: SparkSession, out_dir: str, database: str | None = None
) -> ReportTable:
    """Return the summary table under ``out_dir``, registered as ``publishing`` in ``database`` if one is given."""
    table_name = None if database is None else f"{database}.{PUBLISHING_TABLE}"
    return create_report_table(
        spark,
        f"{out_dir}/{PUBLISHING_TABLE}",
        PUBLISHING_SCHEMA,
        table_name,
        layout=Layout.SUMMARY,
    )


def _to_storage_schema(weekly_df: DataFrame) -> DataFrame:
    totals = {name: F.col(f"{cohort}_total") for name, cohort in TOTAL_COLUMNS.items()}
    averages = {
        name: per_capita(cohort, cohort in _ZERO_IF_EMPTY_COHORTS)
        for name, cohort in AVERAGE_COLUMNS.items()
    }
    return weekly_df.select(*alias_columns(totals | averages), "dt")


def build_publishing_summary(
    activity: DataFrame,
    qualified: DataFrame,
    days: Sequence[str],
    lookback_days: int = WEEK_LOOKBACK_DAYS,
) -> DataFrame:
    """Compute weekly article totals and per-publisher averages by cohort for a few dates, exactly one row per date."""

    def aggregate_weekly(df: DataFrame, cohorts: Mapping[str, Column]) -> DataFrame:
        windowed_df = union_by_name(
            scan_trailing_window(df, dt, lookback_days).withColumn("dt", F.lit(dt))
            for dt in days
        )
        return cohort_totals(
            windowed_df, ["dt"], PAPER_COUNT_COLUMN, "user_id", cohorts
        )

    days = sorted(set(days))
    report_dates_df = create_small_df(
        activity.sparkSession, zip(days), build_schema(dt=TEXT)
    )
    summary_dfs = [
        report_dates_df,
        aggregate_weekly(activity, platform_cohorts()),
        aggregate_weekly(qualified, qualified_cohorts()),
    ]
    return _to_storage_schema(merge_summaries(summary_dfs, ["dt"]))


def publishing_history(
    activity: DataFrame,
    qualified: DataFrame,
    first: str,
    last: str,
    lookback_days: int = WEEK_LOOKBACK_DAYS,
    as_first_built: bool = False,
) -> DataFrame:
    """Compute :func:`build_publishing_summary` for every ``dt`` in a range without rescanning overlapping windows.

    With ``as_first_built``, each date includes only the rows (if any) that had arrived by the time its report was due.
    """
    counts_from = first_report_day_number() if as_first_built else day_number()

    def aggregate_weekly(
        df: DataFrame, cohorts: Mapping[str, Column]
    ) -> list[DataFrame]:
        range_df = scan_date_range(df, add_days(first, -lookback_days), last)
        total_aggs = {
            f"{name}_total": sum_where(PAPER_COUNT_COLUMN, condition)
            for name, condition in cohorts.items()
        }
        daily_totals_df = range_df.groupBy("dt", counts_from.alias("counts_from")).agg(
            *alias_columns(total_aggs)
        )
        member_count_specs = {
            f"{name}_members": (condition, lookback_days)
            for name, condition in cohorts.items()
        }
        return [
            explode_day_range(
                daily_totals_df, F.col("counts_from"), day_number() + lookback_days
            ).drop("counts_from"),
            count_rolling_distinct(
                range_df, "user_id", member_count_specs, counts_from
            ),
        ]

    partials_df = union_by_name(
        aggregate_weekly(activity, platform_cohorts())
        + aggregate_weekly(qualified, qualified_cohorts())
    )
    if as_first_built:
        report_dates_df = explode_day_range(
            activity.sparkSession.range(1),
            day_number_literal(first),
            day_number_literal(last),
        )
        partials_df = union_by_name([partials_df, report_dates_df.select("dt")])
    return _to_storage_schema(
        grouped_sums(
            scan_date_range(partials_df, first, last),
            ["dt"],
            partials_df.drop("dt").columns,
        )
    )


def write_publishing_partitions(
    table: ReportTable,
    activity: DataFrame,
    qualified: DataFrame,
    days: Sequence[str],
    lookback_days: int = WEEK_LOOKBACK_DAYS,
) -> DataFrame:
    """Overwrite the partitions for a few report dates in a single write and read them back."""
    table.replace(build_publishing_summary(activity, qualified, days, lookback_days))
    return table.read(days)


def get_comparison_days(dt: str) -> list[str]:
    """Return the partition dates needed by the week-over-week comparison for ``dt``."""
    return [add_days(dt, offset) for offset in WEEK_LABELS.values()]


def week_comparison(
    publishing_df: DataFrame, dt: str, columns: Iterable[str]
) -> DataFrame:
    """Return labelled rows for the current and previous week, in that order. Weeks with no partition are omitted."""
    return union_labelled_periods(
        publishing_df, dt, WEEK_LABELS, list(columns), "week_flag"
    )


def _load_or_rebuild_partitions(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[str],
    out_dir: str | None,
    database: str | None,
    lookback_days: int,
    as_stored: bool = False,
) -> DataFrame:
    table = publishing_table(spark, resolve_output_dir(spark, out_dir), database)
    if as_stored:
        return table.read(days)
    return write_publishing_partitions(
        table, *read_inputs(spark, data_dir, *_INPUTS), days, lookback_days
    )


def run_report_publishing_build(
    spark: SparkSession,
    data_dir: str,
    dt: str = REPORT_DATE,
    out_dir: str | None = None,
    database: str | None = None,
    lookback_days: int = WEEK_LOOKBACK_DAYS,
) -> DataFrame:
    """Write weekly article totals and per-publisher averages to the report date's partition."""
    return _load_or_rebuild_partitions(
        spark, data_dir, [checked_day(dt)], out_dir, database, lookback_days
    )


def run_report_publishing_totals(
    spark: SparkSession,
    data_dir: str,
    dt: str = REPORT_DATE,
    out_dir: str | None = None,
    database: str | None = None,
    lookback_days: int = WEEK_LOOKBACK_DAYS,
    as_stored: bool = False,
) -> DataFrame:
    """Write the summaries for the current and previous week and return their article totals.

    With ``as_stored``, read the existing partitions instead of rebuilding them.
    """
    publishing_df = _load_or_rebuild_partitions(
        spark,
        data_dir,
        get_comparison_days(dt),
        out_dir,
        database,
        lookback_days,
        as_stored,
    )
    return week_comparison(publishing_df, dt, TOTAL_COLUMNS)


def run_report_publishing_per_capita(
    spark: SparkSession,
    data_dir: str,
    dt: str = REPORT_DATE,
    out_dir: str | None = None,
    database: str | None = None,
    lookback_days: int = WEEK_LOOKBACK_DAYS,
    as_stored: bool = False,
) -> DataFrame:
    """Write the summaries for the current and previous week and return their articles per publisher.

    With ``as_stored``, read the existing partitions instead of rebuilding them.
    """
    publishing_df = _load_or_rebuild_partitions(
        spark,
        data_dir,
        get_comparison_days(dt),
        out_dir,
        database,
        lookback_days,
        as_stored,
    )
    return week_comparison(publishing_df, dt, AVERAGE_COLUMNS)


def run_backfill_publishing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
    run_id: str | None = None,
    days_per_step: int = DAYS_PER_BATCH,
    lookback_days: int = WEEK_LOOKBACK_DAYS,
) -> DataFrame:
    """Backfill the publishing summary table for every date in the inputs."""
    table = publishing_table(spark, resolve_output_dir(spark, out_dir), database)
    input_dfs = read_inputs(spark, data_dir, *_INPUTS)
    build_range = partial(publishing_history, *input_dfs, lookback_days=lookback_days)
    backfill(
        table, collect_distinct_days(*input_dfs), build_range, run_id, days_per_step
    )
    return table.read()

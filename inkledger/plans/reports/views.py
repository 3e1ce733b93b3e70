"""View stored reports as originally built, without reading the inputs or modifying stored data."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.dates import add_days, checked_day
from inkledger.domain import REPORT_DATE, WEEK_LOOKBACK_DAYS
from inkledger.operators.combine import union_by_name
from inkledger.plans.reports import coverage, publishing
from inkledger.plans.reports.backfill import backfill, collect_distinct_days
from inkledger.sources.delimited import export_delimited
from inkledger.sources.frames import conform_to_schema, create_empty_df
from inkledger.sources.inputs import read_inputs
from inkledger.sources.schemas import DOUBLE, TEXT, build_schema
from inkledger.sources.tables import PartitionedTable
from inkledger.sources.workspace import resolve_output_dir

REPORT_METRICS_SCHEMA = build_schema(
    report=TEXT, dt=TEXT, row_label=TEXT, measure=TEXT, value=DOUBLE
)

_SCHEMAS = {
    coverage.COVERAGE_TABLE: coverage.COVERAGE_SCHEMA,
    publishing.PUBLISHING_TABLE: publishing.PUBLISHING_SCHEMA,
}
_COMPARISON_COLUMNS = {
    "report_publishing_totals": publishing.TOTAL_COLUMNS,
    "report_publishing_per_capita": publishing.AVERAGE_COLUMNS,
}


class ReportView(NamedTuple):
    """A report formatted for one date, with a label column followed by numeric columns."""

    report: str
    dt: str
    rows: DataFrame

    def figures(self) -> DataFrame:
        """Unpivot the view to :data:`REPORT_METRICS_SCHEMA`, with one row per value, including nulls."""
        label_col, *measure_cols = self.rows.columns
        unpivoted = self.rows.unpivot(
            label_col, measure_cols, "measure", "value"
        ).withColumnRenamed(label_col, "row_label")
        return conform_to_schema(
            unpivoted.withColumns({"report": F.lit(self.report), "dt": F.lit(self.dt)}),
            REPORT_METRICS_SCHEMA,
        )


def backfill_initial_builds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    database: str | None = None,
    lookback_days: int = WEEK_LOOKBACK_DAYS,
) -> None:
    """Backfill missing coverage and publishing partitions, using only the rows available when each was due.

    Existing partitions are left unchanged.
    """
    tiered_activity, *weekly_inputs = read_inputs(
        spark, data_dir, "tiered_activity", "activity", "qualified_activity"
    )
    for open_table, build_history, inputs in (
        (coverage.coverage_table, coverage.coverage_history, [tiered_activity]),
        (
            publishing.publishing_table,
            partial(publishing.publishing_history, lookback_days=lookback_days),
            weekly_inputs,
        ),
    ):
        table = open_table(spark, out_dir, database)
        missing_days = set(collect_distinct_days(*inputs)).difference(
            table.partitions()
        )
        backfill(
            table,
            missing_days,
            partial(build_history, *inputs, as_first_built=True),
            run_id="first-builds",
        )


def read_stored_reports(
    spark: SparkSession, out_dir: str, days: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Read both report tables, keyed by name and optionally filtered to ``days``.

    Missing tables or partitions return no rows and are not created.
    """
    return {
        name: PartitionedTable(spark, f"{out_dir}/{name}", schema).read(days)
        for name, schema in _SCHEMAS.items()
    }


def build_report_views(
    stored_reports: Mapping[str, DataFrame],
    coverage_days: Sequence[str],
    publishing_days: Sequence[str],
) -> list[ReportView]:
    """Build labelled coverage views for ``coverage_days`` and both week-over-week views for ``publishing_days``."""
    coverage_df = stored_reports[coverage.COVERAGE_TABLE]
    publishing_df = stored_reports[publishing.PUBLISHING_TABLE]
    return [
        ReportView(
            "report_user_coverage", dt, coverage.format_coverage_report(coverage_df, dt)
        )
        for dt in coverage_days
    ] + [
        ReportView(report, dt, publishing.week_comparison(publishing_df, dt, columns))
        for dt in publishing_days
        for report, columns in _COMPARISON_COLUMNS.items()
    ]


def export_report_views(
    spark: SparkSession,
    out_dir: str,
    coverage_days: Sequence[str] = (),
    publishing_days: Sequence[str] = (),
    delimiter: str = "\t",
) -> DataFrame:
    """Export each view to ``<out_dir>/views/<dt>/<report>`` and return the combined metrics.

    Only the partitions the views need are read. Missing partitions produce no rows.
    """
    required_days = [
        *coverage_days,
        *(day for dt in publishing_days for day in publishing.get_comparison_days(dt)),
    ]
    views = build_report_views(
        read_stored_reports(spark, out_dir, required_days),
        coverage_days,
        publishing_days,
    )
    for view in views:
        export_delimited(
            view.rows, f"{out_dir}/views/{view.dt}/{view.report}", delimiter
        )
    return union_by_name(
        [
            create_empty_df(spark, REPORT_METRICS_SCHEMA),
            *(view.figures() for view in views),
        ]
    )


def run_view_stored_reports(
    spark: SparkSession,
    data_dir: str,
    coverage_days: Sequence[str] = (
        add_days(REPORT_DATE, coverage.DISPLAY_DAY_OFFSET),
    ),
    publishing_days: Sequence[str] = (REPORT_DATE, add_days(REPORT_DATE, 7)),
    out_dir: str | None = None,
    database: str | None = None,
    lookback_days: int = WEEK_LOOKBACK_DAYS,
    delimiter: str = "\t",
    as_stored: bool = False,
) -> DataFrame:
    """Show and export coverage and publishing reports as originally built, excluding late-arriving rows.

    Missing dates are backfilled first. With ``as_stored``, the backfill is skipped and no input is read.
    """
    for dt in (*coverage_days, *publishing_days):
        checked_day(dt)
    out_dir = resolve_output_dir(spark, out_dir)
    if not as_stored:
        backfill_initial_builds(spark, data_dir, out_dir, database, lookback_days)
    return export_report_views(
        spark, out_dir, coverage_days, publishing_days, delimiter
    )

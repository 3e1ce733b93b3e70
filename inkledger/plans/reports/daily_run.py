"""Resumable nightly job that builds and exports all twelve reports for one date.

Writes the two report tables, ``exports/<dt>/<report>`` and ``manifests/<dt>`` under ``out_dir``.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from inkledger.dates import add_days, checked_day
from inkledger.domain import REPORT_DATE
from inkledger.operators.filters import scan_day
from inkledger.plans.reports import (
    active_users,
    audit,
    coverage,
    publishing,
    revenue,
    traffic,
)
from inkledger.sources.delimited import export_delimited
from inkledger.sources.inputs import validate_input_schemas, read_input, read_inputs
from inkledger.sources.journal import CommitLog, validate_file_name
from inkledger.sources.schemas import DAILY_SCHEMAS, LONG, TEXT, build_schema
from inkledger.sources.workspace import resolve_output_dir

MANIFEST_SCHEMA = build_schema(report=TEXT, dt=TEXT, row_count=LONG)

# Report builders that must run sequentially, keyed by report name.
ReportChain = dict[str, Callable[[], DataFrame]]


def build_report_chains(
    spark: SparkSession, data_dir: str, dt: str, out_dir: str, database: str | None
) -> list[ReportChain]:
    """Group the twelve reports into dependency chains, ordering partition writers before their readers."""
    coverage_table = coverage.coverage_table(spark, out_dir, database)
    publishing_table = publishing.publishing_table(spark, out_dir, database)
    display_day = add_days(dt, coverage.DISPLAY_DAY_OFFSET)

    def build_coverage() -> DataFrame:
        coverage_df = coverage.coverage_history(
            read_input(spark, data_dir, "tiered_activity"), display_day, dt
        )
        coverage_table.replace(coverage_df, covering=[display_day, dt])
        return coverage_table.read([dt])

    def build_publishing() -> DataFrame:
        input_dfs = read_inputs(spark, data_dir, "activity", "qualified_activity")
        return scan_day(
            publishing.write_publishing_partitions(
                publishing_table, *input_dfs, publishing.get_comparison_days(dt)
            ),
            dt,
        )

    def compare_weeks(columns: dict[str, str]) -> DataFrame:
        return publishing.week_comparison(publishing_table.read(), dt, columns)

    return [
        {
            "report_publishing_build": build_publishing,
            "report_publishing_totals": lambda: compare_weeks(publishing.TOTAL_COLUMNS),
            "report_publishing_per_capita": lambda: compare_weeks(
                publishing.AVERAGE_COLUMNS
            ),
        },
        {
            "report_user_coverage_build": build_coverage,
            "report_user_coverage": lambda: coverage.format_coverage_report(
                coverage_table.read(), display_day
            ),
        },
        {
            "report_revenue_delta_alert": lambda: revenue.run_report_revenue_delta_alert(
                spark, data_dir, dt
            )
        },
        {
            "report_traffic_share": lambda: revenue.run_report_traffic_share(
                spark, data_dir, dt
            )
        },
        {
            "report_revenue_overview": lambda: revenue.run_report_revenue_overview(
                spark, data_dir, dt
            )
        },
        {
            "report_audit_summary": lambda: audit.run_report_audit_summary(
                spark, data_dir, dt
            )
        },
        {
            "report_weekly_traffic": lambda: traffic.run_report_weekly_traffic(
                spark, data_dir, dt
            )
        },
        {
            "report_active_ratio_trend": lambda: active_users.run_report_active_ratio_trend(
                spark, data_dir, last=dt
            )
        },
        {
            "report_daily_active_users": lambda: active_users.run_report_daily_active_users(
                spark, data_dir, dt
            )
        },
    ]


def run_daily_reports(
    spark: SparkSession,
    data_dir: str,
    dt: str = REPORT_DATE,
    out_dir: str | None = None,
    database: str | None = None,
    run_id: str = "nightly",
    concurrent_reports: int = 5,
) -> DataFrame:
    """Build and export all twelve reports for one date and return the run manifest.

    A report is recorded in the manifest once its export completes, and a restarted run skips recorded
    reports. To reprocess a completed date, e.g. after late-arriving data, pass a new ``run_id``. A failed report
    blocks only the later reports in its chain; its error is raised after the other chains finish.
    """
    checked_day(dt)
    validate_input_schemas(spark, data_dir, [*DAILY_SCHEMAS, "work_calendar"])
    out_dir = resolve_output_dir(spark, out_dir)
    manifest = CommitLog(
        spark, f"{out_dir}/manifests/{dt}/{validate_file_name(run_id)}"
    )
    completed_reports = set(manifest.steps())

    @inheritable_thread_target(spark)
    def run_chain(chain: ReportChain) -> None:
        for report_name, build_report in chain.items():
            if report_name not in completed_reports:
                row_count = export_delimited(
                    build_report(), f"{out_dir}/exports/{dt}/{report_name}"
                )
                manifest.record(
                    report_name, report=report_name, dt=dt, row_count=row_count
                )

    with ThreadPoolExecutor(concurrent_reports) as pool:
        futures = [
            pool.submit(run_chain, chain)
            for chain in build_report_chains(spark, data_dir, dt, out_dir, database)
        ]
    for future in futures:
        future.result()
    return spark.read.schema(MANIFEST_SCHEMA).json(manifest.folder)

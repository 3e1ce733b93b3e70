"""Tests for input validation, resumability and idempotency of the nightly run, backfills and other write jobs."""

import inspect
from collections import ChainMap
from pathlib import Path

import pytest

from inkledger.jobs import discover_jobs
from inkledger.plans.reports import coverage, publishing, refresh
from inkledger.plans.reports.backfill import backfill
from inkledger.plans.reports.daily_run import build_report_chains, run_daily_reports
from inkledger.plans.reports.refresh import run_refresh_stale_reports
from inkledger.sources.delimited import NULL_TEXT, read_delimited
from inkledger.sources.frames import create_empty_df
from inkledger.sources.inputs import InputSchemaError, read_inputs
from inkledger.sources.journal import CommitLog
from tests.support import (
    DAY,
    Stop,
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    append_input_file,
    load_time_after,
    records,
    collect_rows,
    fail_on_nth_call,
    write_inputs,
)

JOBS = discover_jobs()
DATE_PARAMETERS = [
    (name, parameter)
    for name, job in JOBS.items()
    for parameter in inspect.signature(job).parameters
    if parameter in ("dt", "first", "last", "as_of", "arrived_from")
]


@pytest.mark.parametrize(("name", "parameter"), DATE_PARAMETERS)
def test_invalid_date_is_rejected_before_writing(
    spark, messy_data, tmp_path, name, parameter
):
    output_kwargs = (
        {"out_dir": str(tmp_path)}
        if "out_dir" in inspect.signature(JOBS[name]).parameters
        else {}
    )
    with pytest.raises(ValueError, match="20180931"):
        JOBS[name](spark, messy_data, **{parameter: "20180931"}, **output_kwargs)
    assert not list(tmp_path.iterdir())


def test_nightly_run_validates_inputs_before_writing(spark, tmp_path):
    append_input_file(tmp_path / "in", "earnings", [])
    with pytest.raises(InputSchemaError, match="activity is missing"):
        run_daily_reports(spark, str(tmp_path / "in"), out_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_nightly_run_reruns_only_incomplete_reports(
    spark, messy_data, tmp_path, monkeypatch
):
    fail_on_nth_call(monkeypatch, publishing, "week_comparison", 1)
    with pytest.raises(Stop):
        run_daily_reports(spark, messy_data, out_dir=str(tmp_path))
    export_dir = tmp_path / "exports" / DAY
    assert len(list(export_dir.iterdir())) == 10
    completed_files = list_data_files(tmp_path)

    manifest = run_daily_reports(spark, messy_data, out_dir=str(tmp_path)).collect()
    assert completed_files < list_data_files(tmp_path)
    assert len(manifest) == 12
    for report, dt, row_count in manifest:
        standalone_df = JOBS[report](spark, messy_data)
        exported_rows = collect_rows(
            read_delimited(spark, str(export_dir / report), standalone_df.schema)
        )
        assert (dt, row_count) == (DAY, len(exported_rows))
        assert_rows_equal(standalone_df.replace(NULL_TEXT, None), exported_rows)


def test_nightly_run_builds_coverage_for_run_date_and_reports_previous_day(
    spark, tmp_path
):
    snapshots = records(
        "user_id dt audit_status", (1, "20180930", "3"), (2, "20181001", "4")
    )
    data_dir = write_inputs(tmp_path / "in", tiered_activity=snapshots)
    reports = ChainMap(
        *build_report_chains(spark, data_dir, "20181001", str(tmp_path), None)
    )
    assert collect_rows(
        reports["report_user_coverage_build"](), "audit_status", "dt"
    ) == [("4", "20181001")]
    assert collect_rows(reports["report_user_coverage"](), "audit_status") == [
        ("本月通过用户",)
    ]


def test_refresh_rebuilds_only_partitions_affected_by_new_late_rows(spark, tmp_path):
    days = ["20180930", "20181001", "20181002", "20181003"]
    on_time_rows = [{"user_id": 1, "dt": dt, "audit_status": "3"} for dt in days]
    processed_late_row = on_time_rows[0] | {"loaded_at": load_time_after(days[0], 3)}
    data_dir = write_inputs(
        tmp_path / "in", tiered_activity=[*on_time_rows, processed_late_row]
    )
    coverage.run_backfill_user_coverage(spark, data_dir, str(tmp_path))
    unaffected_files = set(sorted(list_data_files(tmp_path / "user_coverage"))[:2])

    append_input_file(
        tmp_path / "in",
        "tiered_activity",
        [on_time_rows[2] | {"user_id": 2, "loaded_at": load_time_after(DAY)}],
    )
    refreshed_df = run_refresh_stale_reports(
        spark, data_dir, str(tmp_path), arrived_from=DAY
    )
    assert_rows_equal(refreshed_df, [("user_coverage", dt, 1, 1) for dt in days[2:]])
    stored_df = coverage.coverage_table(spark, str(tmp_path)).read()
    assert_matches_sql(
        stored_df.toArrow(), coverage.run_backfill_user_coverage, data_dir
    )
    assert unaffected_files < list_data_files(tmp_path)


def test_refresh_aggregates_only_dates_near_new_rows(spark, tmp_path, monkeypatch):
    history = [
        {"user_id": 1, "dt": dt}
        for dt in ("20180831", "20180901", "20180902", "20180916", "20180917")
    ]
    rows = [
        *history,
        {"user_id": 1, "dt": "20180909", "loaded_at": load_time_after(DAY)},
    ]
    data_dir = write_inputs(tmp_path, tiered_activity=rows, activity=rows)
    captured_dfs = []
    original = refresh.stale_report_partitions
    monkeypatch.setattr(
        refresh,
        "stale_report_partitions",
        lambda *inputs: captured_dfs.extend(inputs) or original(*inputs),
    )
    refreshed_df = run_refresh_stale_reports(spark, data_dir, arrived_from=DAY)
    assert [df.count() for df in captured_dfs] == [5, 3, 0]
    assert_rows_equal(
        refreshed_df, collect_rows(run_refresh_stale_reports(spark, data_dir))
    )


def test_backfill_splits_distant_dates_into_separate_ranges(spark, tmp_path):
    report_table = publishing.publishing_table(spark, str(tmp_path))
    ranges = []
    days = ["20180801", "20180802", "20180810", "20180819", DAY]
    backfill(
        report_table,
        days,
        lambda *bounds: ranges.append(bounds)
        or create_empty_df(spark, report_table.schema),
    )
    assert ranges == [("20180801", "20180810"), ("20180819", "20180819"), (DAY, DAY)]


def test_stored_reports_support_read_only_viewing_and_seven_day_window(spark, tmp_path):
    rows = records(
        "user_id audit_status dt published_paper_num",
        (1, "3", "20181008", 1),
        (1, "3", DAY, 10),
    )
    data_dir = write_inputs(tmp_path / "in", activity=rows, tiered_activity=rows)
    out_dir = str(tmp_path / "out")
    totals = collect_rows(
        publishing.run_report_publishing_totals(
            spark, data_dir, DAY, out_dir, lookback_days=6
        )
    )
    assert sorted(row[1] for row in totals) == [1, 10]
    coverage_rows = collect_rows(
        coverage.run_report_user_coverage(spark, data_dir, DAY, out_dir)
    )
    files_before = list_data_files(out_dir)

    view_kwargs = {
        "spark": spark,
        "data_dir": str(tmp_path / "none"),
        "dt": DAY,
        "out_dir": out_dir,
        "as_stored": True,
    }
    assert_rows_equal(publishing.run_report_publishing_totals(**view_kwargs), totals)
    assert publishing.run_report_publishing_per_capita(**view_kwargs).count() == 2
    assert_rows_equal(coverage.run_report_user_coverage(**view_kwargs), coverage_rows)
    assert list_data_files(out_dir) == files_before


def test_report_tables_are_registered_in_named_database(spark, messy_data, tmp_path):
    spark.sql("CREATE DATABASE reporting")
    for dt in ("20181014", DAY, DAY):
        publishing.run_report_publishing_build(
            spark, messy_data, dt, str(tmp_path), "reporting"
        )
    assert_rows_equal(
        spark.sql("SELECT dt FROM reporting.publishing"), [("20181014",), (DAY,)]
    )
    assert all(
        column.description
        for column in spark.catalog.listColumns("reporting.publishing")
    )


@pytest.mark.parametrize(
    "job", [coverage.run_backfill_user_coverage, publishing.run_backfill_publishing]
)
def test_backfill_resumes_after_failure(spark, messy_data, tmp_path, monkeypatch, job):
    options = {"out_dir": str(tmp_path), "run_id": "autumn", "days_per_step": 20}
    fail_on_nth_call(monkeypatch, CommitLog, "record", 2)
    with pytest.raises(Stop):
        job(spark, messy_data, **options)
    first_step_files = set(sorted(list_data_files(tmp_path))[:20])
    assert_matches_sql(job(spark, messy_data, **options).toArrow(), job, messy_data)
    assert first_step_files < list_data_files(tmp_path)


def test_backfill_clears_partition_when_result_becomes_empty(spark, tmp_path):
    for i, level in enumerate([1, 5]):
        data_dir = write_inputs(
            tmp_path / f"in{i}", tiered_activity=[{"user_id": 1, "level": level}]
        )
        assert coverage.run_backfill_user_coverage(
            spark, data_dir, str(tmp_path)
        ).count() == (level == 1)


def test_backfill_matches_nightly_run_with_custom_lookback(spark, messy_data):
    inputs = read_inputs(spark, messy_data, "activity", "qualified_activity")
    nightly_df = publishing.build_publishing_summary(*inputs, [DAY], lookback_days=6)
    assert_rows_equal(
        publishing.publishing_history(*inputs, DAY, DAY, lookback_days=6),
        collect_rows(nightly_df),
    )


@pytest.mark.parametrize(
    "name",
    [
        "audit_status_history",
        "monthly_payout_statement",
        "earnings_quality_checks",
        "export_earnings",
    ],
)
def test_rerun_fully_overwrites_previous_output(
    spark, sample_data, tmp_path: Path, name
):
    stale_row = {"user_id": 1, "dt": "20170101", "audit_status": "6"}
    JOBS[name](
        spark,
        write_inputs(tmp_path / "in", earnings=[stale_row], activity=[stale_row]),
        str(tmp_path),
    )
    data_dir = str(sample_data / "sf0.001")
    assert_matches_sql(
        JOBS[name](spark, data_dir, str(tmp_path)).toArrow(), JOBS[name], data_dir
    )

"""Tests for point-in-time report builds and for viewing stored reports without their inputs."""

import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from inkledger.dates import add_days, parse_day
from inkledger.operators.combine import union_by_name
from inkledger.plans.reports.adhoc import query, run_report_sql
from inkledger.plans.reports.coverage import coverage_history
from inkledger.plans.reports.publishing import (
    publishing_history,
    build_publishing_summary,
)
from inkledger.plans.reports.views import (
    run_view_stored_reports,
    backfill_initial_builds,
    export_report_views,
)
from inkledger.sources.inputs import read_inputs
from tests.support import (
    DAY,
    assert_rows_equal,
    list_data_files,
    load_time_after,
    records,
    collect_rows,
    write_inputs,
)

DATES = ("20180930", "20181001", "20181009", "20181021")


def filter_arrived_by(df, dt: str):
    return df.where(F.col("loaded_at").cast("date") <= parse_day(add_days(dt, 1)))


def test_initial_builds_match_per_date_point_in_time_builds(spark, sample_data):
    tiered_df, *weekly_dfs = read_inputs(
        spark,
        f"{sample_data}/sf0.01",
        "tiered_activity",
        "activity",
        "qualified_activity",
    )
    date_filter = F.col("dt").isin(*DATES)
    assert_rows_equal(
        coverage_history(tiered_df, DATES[0], DATES[-1], as_first_built=True).where(
            date_filter
        ),
        collect_rows(
            union_by_name(
                coverage_history(filter_arrived_by(tiered_df, dt), dt, dt)
                for dt in DATES
            )
        ),
    )
    assert_rows_equal(
        publishing_history(
            *weekly_dfs, DATES[0], DATES[-1], 3, as_first_built=True
        ).where(date_filter),
        collect_rows(
            union_by_name(
                build_publishing_summary(
                    *(filter_arrived_by(df, dt) for df in weekly_dfs), [dt], 3
                )
                for dt in DATES
            )
        ),
    )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> str:
    """Return the output directory of reports where week 1 has no on-time rows and week 2 omits a row two days late."""
    base_dir = tmp_path_factory.mktemp("views")
    activity = records(
        "user_id dt published_paper_num loaded_at",
        (1, "20181008", 1, load_time_after(DAY)),
        (1, DAY, 10, load_time_after(DAY, hour=23)),
        (2, DAY, 100, load_time_after(DAY, days=2, hour=0)),
    )
    backfill_initial_builds(
        spark, write_inputs(base_dir / "in", activity=activity), str(base_dir / "out")
    )
    return str(base_dir / "out")


def test_view_exports_delimited_files_without_reading_inputs_or_modifying_table(
    spark, stored
):
    files_before = list_data_files(f"{stored}/publishing")
    metrics_df = run_view_stored_reports(
        spark, "/nowhere", out_dir=stored, delimiter=";", as_stored=True
    )
    assert_rows_equal(
        metrics_df.where(F.col("measure") == "dapan_paper_num").select(
            "dt", "row_label", "value"
        ),
        [(DAY, "本周", 11.0), (DAY, "上周", None), ("20181022", "上周", 11.0)],
    )
    exported_files = sorted(
        list_data_files(f"{stored}/views/{DAY}/report_publishing_totals")
    )
    assert (
        "".join(file.read_text("utf-8") for file in exported_files)
        == "本周;11;0;0\n上周;NULL;NULL;NULL\n"
    )
    assert list_data_files(f"{stored}/publishing") == files_before


def test_initial_build_backfill_skips_existing_partitions(spark, stored, tmp_path):
    files_before = list_data_files(f"{stored}/publishing")
    backfill_initial_builds(
        spark,
        write_inputs(tmp_path, activity=[{"user_id": 3, "published_paper_num": 5}]),
        stored,
    )
    assert list_data_files(f"{stored}/publishing") == files_before


def test_view_export_is_empty_without_stored_reports_and_rejects_invalid_date(
    spark, tmp_path
):
    assert export_report_views(spark, str(tmp_path), [DAY], [DAY]).isEmpty()
    assert [path.name for path in tmp_path.iterdir()] == ["views"]
    with pytest.raises(ValueError, match="20180231"):
        export_report_views(spark, str(tmp_path), ["20180231"])


def test_adhoc_sql_reads_stored_reports_and_rejects_writes(spark, stored, tmp_path):
    select_statement = "WITH weeks AS (SELECT dt, dapan_paper_num FROM publishing) SELECT * FROM weeks ORDER BY dt DESC;\n"
    lines_df = run_report_sql(
        spark, "/nowhere", select_statement, DAY, stored, delimiter=",", as_stored=True
    )
    assert collect_rows(lines_df) == [(f"{DAY},11",), ("20181008,NULL",)]
    target_dir = tmp_path / "written"
    write_statements = (
        f"INSERT OVERWRITE DIRECTORY '{target_dir}' USING csv SELECT 1",
        "INSERT INTO publishing TABLE publishing",
    )
    for write_statement in write_statements:
        with pytest.raises(ParseException):
            query(
                spark, "/nowhere", write_statement, DAY, out_dir=stored, as_stored=True
            )
    assert not target_dir.exists()

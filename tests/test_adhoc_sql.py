"""Tests for running ad hoc SQL from Python and the CLI."""

import pytest
from pyspark.errors import ArithmeticException

from inkledger.cli import build_parser, main
from inkledger.jobs import discover_jobs
from inkledger.plans.reports.adhoc import query, run_report_sql
from inkledger.plans.reports.publishing import run_report_publishing_build
from tests.support import (
    DAY,
    list_data_files,
    append_input_file,
    records,
    collect_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("inputs"),
        earnings=records(
            "dt user_id amount",
            ("20181007", 1, 1),
            ("20181008", 1, 0.5),
            ("20181013", None, -1200),
            (DAY, 2, 350),
        ),
        work_calendar=records("dt is_workday", ("20181008", 0), ("20181013", 1)),
    )


@pytest.mark.parametrize("date", [":dt", "${dt}", "'${dt}'"])
@pytest.mark.parametrize(
    ("shift", "works"), [("shift_day", "is_workday"), ("dateOpts", "WorkDayFun")]
)
def test_supports_all_date_placeholders_and_function_aliases(
    spark, data_dir, date, shift, works
):
    statement = f"""
        SELECT sum(amount), sum(CASE {works}(dt) WHEN 1 THEN amount END)
        FROM paid WHERE dt BETWEEN {shift}({date}, -7) AND {date};"""
    assert collect_rows(
        query(spark, data_dir, statement, DAY, aliases={"paid": "earnings"})
    ) == [(-849.5, -850)]


def test_sql_functions_work_in_group_by(spark, data_dir):
    statement = "SELECT is_workday(dt) AS works, count(*) FROM earnings GROUP BY is_workday(dt) ORDER BY works"
    assert collect_rows(query(spark, data_dir, statement, DAY)) == [(0, 2), (1, 2)]


def test_workdays_default_to_weekdays_without_calendar(spark, tmp_path):
    append_input_file(tmp_path, "earnings", [])
    statement = "SELECT is_workday('20181008'), is_workday('20181013'), is_workday('x'), shift_day('20180230', 1)"
    assert collect_rows(query(spark, str(tmp_path), statement, DAY)) == [
        (1, 0, None, None)
    ]


@pytest.mark.parametrize(
    "placeholder", ["${day}", "{dt}", "'${day}'", "${dt", ":day", "?"]
)
def test_rejects_unbound_placeholder(spark, data_dir, placeholder):
    with pytest.raises(ValueError, match="unfilled placeholder"):
        query(spark, data_dir, f"SELECT * FROM earnings WHERE dt = {placeholder}", DAY)


def test_braces_in_string_literals_and_comments_are_not_placeholders(spark, data_dir):
    statement = (
        "SELECT :dt RLIKE '^[0-9]{8}$', 'as of ${dt}' -- it's not {dt}\n /* {x} */"
    )
    assert collect_rows(query(spark, data_dir, statement, DAY)) == [
        (True, f"as of {DAY}")
    ]


def test_invalid_arithmetic_returns_null_unless_strict_and_caller_session_is_unchanged(
    spark, data_dir
):
    original_conf = spark.conf.getAll
    statement = (
        "SELECT amount / 0, 'x' = user_id, '02' = user_id FROM earnings WHERE dt = :dt"
    )
    assert collect_rows(run_report_sql(spark, data_dir, statement)) == [
        ("NULL\tNULL\ttrue",)
    ]
    with pytest.raises(ArithmeticException):
        query(spark, data_dir, "SELECT 1 / 0", DAY, strict=True).collect()
    assert spark.conf.getAll == original_conf
    assert not spark.catalog.tableExists("earnings")


def test_output_lines_use_plain_decimals_and_null_marker(spark, data_dir):
    lines = sorted(line for (line,) in collect_rows(run_report_sql(spark, data_dir)))
    assert lines == [
        "1\t20181008\t0\t0.50",
        "2\t20181015\t1\t350.00",
        "NULL\t20181013\t1\t-1200.00",
    ]


def test_exports_duplicate_column_names_nested_values_and_untyped_nulls(
    spark, data_dir
):
    statement = "SELECT dt, dt, NULL, array(user_id, 3) FROM earnings WHERE dt = :dt"
    assert collect_rows(run_report_sql(spark, data_dir, statement)) == [
        (f"{DAY}\t{DAY}\tNULL\t[2,3]",)
    ]


def test_statements_can_create_table_and_overwrite_date_partition(
    spark, data_dir, tmp_path
):
    create_sql = f"CREATE TABLE takings (rows BIGINT) USING parquet PARTITIONED BY (dt STRING) LOCATION '{tmp_path}'"
    insert_sql = "INSERT OVERWRITE TABLE takings PARTITION (dt = ${dt}) SELECT count(*) FROM earnings WHERE dt <= ${dt}"
    for statement, dt in [
        (create_sql, DAY),
        (insert_sql, "20181007"),
        (insert_sql, DAY),
        (insert_sql, DAY),
    ]:
        assert run_report_sql(spark, data_dir, statement, dt).isEmpty()
    assert sorted(collect_rows(spark.table("takings"))) == [(1, "20181007"), (4, DAY)]


def test_statements_can_query_stored_reports(spark, data_dir, tmp_path):
    run_report_publishing_build(spark, data_dir, out_dir=str(tmp_path))
    lines_df = run_report_sql(
        spark,
        data_dir,
        "SELECT dt FROM weekly",
        DAY,
        str(tmp_path),
        {"weekly": "publishing"},
    )
    assert collect_rows(lines_df) == [(DAY,)]
    with pytest.raises(ValueError, match="alias of user_coverage"):
        run_report_sql(
            spark,
            data_dir,
            "SELECT 1",
            DAY,
            str(tmp_path),
            {"monthly": "user_coverage"},
        )


def test_every_job_is_a_documented_command():
    usage = build_parser().format_help()
    assert all(job.__doc__ and name in usage for name, job in discover_jobs().items())


def test_cli_passes_typed_options_and_exports_results(
    spark, data_dir, tmp_path, capsys
):
    main(
        [
            "high_earning_days",
            "--data-dir",
            data_dir,
            "--min-amount",
            "1",
            "--export",
            str(tmp_path),
        ]
    )
    assert capsys.readouterr().out.startswith("2 records")
    lines = [
        line
        for file in list_data_files(tmp_path)
        for line in file.read_text().splitlines()
    ]
    assert sorted(lines) == ["1\t20181007\t1.00", "2\t20181015\t350.00"]


def test_cli_runs_sql_file_with_table_aliases(spark, data_dir, tmp_path):
    (tmp_path / "report.sql").write_text(
        "SELECT user_id, amount\nFROM paid WHERE dt = ${dt};\n"
    )
    options = [
        "--dt",
        DAY,
        "--statement",
        f"@{tmp_path}/report.sql",
        "--aliases",
        "paid=earnings,fined=penalties",
    ]
    main(["report_sql", "--data-dir", data_dir, "--out-dir", str(tmp_path), *options])
    assert [file.read_text() for file in list_data_files(tmp_path)] == ["2\t350.00\n"]


@pytest.mark.parametrize("options", [[], ["--dt", "20180931"]])
def test_cli_requires_valid_report_date(data_dir, options):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["report_traffic_share", "--data-dir", data_dir, *options]
        )


def test_exports_results_with_custom_delimiter(spark, data_dir, tmp_path):
    assert collect_rows(
        run_report_sql(spark, data_dir, "SELECT 1, 'a,b'", delimiter=",")
    ) == [('1,"a,b"',)]
    main(
        [
            "high_earning_days",
            "--data-dir",
            data_dir,
            "--export",
            str(tmp_path),
            "--export-delimiter",
            "|",
        ]
    )
    assert (
        "".join(file.read_text() for file in list_data_files(tmp_path))
        == "2|20181015|350.00\n"
    )

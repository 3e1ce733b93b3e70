"""Tests for ingestion and incremental merges. Lines and phone numbers are synthetic, many deliberately malformed."""

import pyarrow.parquet as pq
import pytest

from inkledger.plans.ingest.daily_totals import run_merge_late_earnings
from inkledger.plans.ingest.deliveries import (
    SettlementStore,
    run_load_earning_lines,
    run_restate_earning_days,
)
from inkledger.plans.ingest.profiles import (
    read_current_profiles,
    get_profiles_table,
    run_publisher_profile_upsert,
    upsert_profiles,
)
from inkledger.plans.quality.earnings_rules import find_invalid_rows
from inkledger.sources.earning_lines import parse_lines
from inkledger.sources.inputs import read_input
from inkledger.sources.journal import CommitLog
from inkledger.sources.schemas import SETTLEMENT_COLUMNS
from tests.support import (
    DAY,
    Stop,
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    make_df,
    append_input_file,
    load_time_after,
    records,
    collect_rows,
    fail_on_nth_call,
    table,
    write_inputs,
    written_plans,
)


def line(**fields: str) -> str:
    return "\t".join(
        (dict.fromkeys(SETTLEMENT_COLUMNS, "1") | {"dt": DAY} | fields).values()
    )


def test_parse_lines_validates_type_boundaries(spark):
    valid = {
        "user_id": [2**63 - 1, -(2**63), 2**63 - 10**9, "0" * 30 + "7", "-0", "NULL"],
        "level": [2**31 - 1, -(2**31), 1_999_999_999],
        "amount": ["9" * 16 + ".99", "-0.5", "00012"],
        "user_name": ["", ' "quoted" ', "two\nlines"],
    }
    invalid = {
        "user_id": [
            2**63,
            -(2**63) - 1,
            10**19 - 1,
            "",
            "+1",
            " 1",
            "1\n",
            "1.0",
            "null",
        ],
        "level": [2**31, -(2**31) - 1],
        "amount": ["1" + "0" * 16, "1.", ".5", "1.005", "1e2", "NULL1"],
    }
    cases = {
        line(**{column: str(value)}): "loaded"
        for column in valid
        for value in valid[column]
    }
    cases |= {
        line(**{column: str(value)}): "bad_number"
        for column in invalid
        for value in invalid[column]
    }
    cases |= {
        line(dt="NULL"): "bad_date",
        line(dt="20180230", pv="x"): "bad_date",
        line() + "\r": "bad_date",
    }
    cases |= {
        None: "field_count",
        "": "field_count",
        line(user_name="a\tb"): "field_count",
    }
    parsed = parse_lines(make_df(spark, "line string", zip(cases))).collect()
    assert {row.line: row.verdict for row in parsed} == cases


def test_each_line_is_loaded_or_quarantined_exactly_once_across_reruns(
    spark, messy_data, tmp_path
):
    for _ in range(2):
        loaded = run_load_earning_lines(spark, messy_data, str(tmp_path))
    quarantined = SettlementStore(spark, str(tmp_path)).quarantine.read()
    lines = read_input(spark, messy_data, "earning_lines")
    assert loaded.count() + quarantined.count() == lines.count()
    assert_rows_equal(
        quarantined.select(lines.columns),
        collect_rows(lines.join(loaded, "line_id", "left_anti")),
    )
    assert set(collect_rows(quarantined, "reason")) == {
        ("field_count",),
        ("bad_date",),
        ("bad_number",),
    }


def test_load_preserves_previously_quarantined_rows(spark, tmp_path):
    for index, dt in enumerate(("20181014", DAY)):
        lines = records(
            "line_id file_name line",
            (2 * index, "f", line(dt=dt)),
            (2 * index + 1, "f", None),
        )
        append_input_file(tmp_path / dt, "earning_lines", lines)
    for dt in ("20181014", DAY, "20181014"):
        loaded = run_load_earning_lines(spark, str(tmp_path / dt), str(tmp_path))
    assert_rows_equal(loaded.select("line_id"), [(0,), (2,)])
    assert_rows_equal(
        SettlementStore(spark, str(tmp_path)).quarantine.read().select("line_id"),
        [(1,), (3,)],
    )


def test_restatement_does_not_rewrite_other_partitions(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "in",
        earnings=records(
            "dt user_id amount", ("20181014", 1, 5), (DAY, 1, 5), (DAY, 2, 5)
        ),
        earning_lines=records(
            "line_id file_name line",
            (1, "f", line()),
            (2, "f", line(dt="20181014", pv="x")),
        ),
    )
    files_per_run = []
    for _ in range(2):
        daily_summary = run_restate_earning_days(spark, data_dir, str(tmp_path))
        assert_rows_equal(
            daily_summary, [("20181014", False, 1, 1, 5, 0), (DAY, True, 1, 1, 1, 1)]
        )
        files_per_run.append(list_data_files(tmp_path / "settlements" / "dt=20181014"))
    assert files_per_run[0] == files_per_run[1] != set()


def test_merge_resumes_after_failure_and_is_idempotent(
    spark, messy_data, tmp_path, monkeypatch
):
    fail_on_nth_call(monkeypatch, CommitLog, "record", 2)
    with pytest.raises(Stop):
        run_merge_late_earnings(spark, messy_data, str(tmp_path))
    for _ in range(2):
        totals = run_merge_late_earnings(spark, messy_data, str(tmp_path))
        assert_matches_sql(totals.toArrow(), run_merge_late_earnings, messy_data)


def test_incremental_merge_processes_only_new_files_regardless_of_cutoffs(
    spark, tmp_path
):
    def run_merge(*cutoffs: str) -> list[tuple]:
        totals = run_merge_late_earnings(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), cutoffs
        )
        return collect_rows(totals, "amount", "row_count", "load_count")

    append_input_file(tmp_path / "in", "earnings", [{"amount": 1}])
    assert run_merge() == [(1, 1, 1)]
    append_input_file(
        tmp_path / "in",
        "earnings",
        [{"amount": 10, "loaded_at": load_time_after(DAY, 3)}],
    )
    assert run_merge() == [(11, 2, 2)]
    assert run_merge("20181017", "20181030") == [(11, 2, 2)]


@pytest.mark.parametrize(
    ("job", "name"),
    [(run_merge_late_earnings, "earnings"), (run_publisher_profile_upsert, "activity")],
)
def test_merge_of_equal_and_older_timestamps_matches_rebuild_after_crash(
    spark, tmp_path, monkeypatch, job, name
):
    data_dir = tmp_path / "in put"
    out_dir = str(tmp_path / "out")

    def assert_matches_full_rebuild(expected_count: int) -> None:
        merged, rebuilt = (
            collect_rows(job(spark, str(data_dir), target).drop("load_count"))
            for target in (out_dir, None)
        )
        assert_rows_equal(merged, rebuilt)
        assert len(merged) == expected_count

    append_input_file(data_dir, name, records("user_id amount level", (1, 1, 1)))
    job(spark, str(data_dir), out_dir)
    append_input_file(
        data_dir, name, records("user_id amount level", (1, 10, 2), (2, 100, 1))
    )
    # Simulate a crash after the load is applied but before it is recorded in the commit log.
    fail_on_nth_call(monkeypatch, CommitLog, "record", 3)
    with pytest.raises(Stop):
        job(spark, str(data_dir), out_dir)
    late_rows = records(
        "user_id amount loaded_at", (1, 1000, load_time_after(DAY, 0)), (3, 5, None)
    )
    pq.write_table(
        make_arrow_table(name, late_rows),
        data_dir / f"{name}.parquet" / "late [1] 100%.parquet",
    )
    assert_matches_full_rebuild(3)
    pq.write_table(
        make_arrow_table(name, [{"user_id": 4}] * 9), min(list_data_files(data_dir))
    )
    assert_matches_full_rebuild(4)


def test_snapshots_are_hash_aggregated_before_shuffle_and_sort(spark, messy_data):
    with written_plans() as plans:
        run_publisher_profile_upsert(spark, messy_data, cutoffs=())
    (operators,) = (operators for _, operators in plans)
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Sort")
    )


def test_late_arriving_snapshot_does_not_overwrite_newer_snapshot(spark, tmp_path):
    columns = "user_id dt loaded_at audit_status mobile user_active_state"
    newer_rows = records(columns, (1, DAY, load_time_after(DAY), None, None, "no"))
    late_rows = records(
        columns,
        *[
            (user, "20181001", load_time_after(DAY, 5), "3", "000000", "yes")
            for user in (1, 2)
        ],
    )
    profiles_table = get_profiles_table(spark, str(tmp_path))
    for load_id, rows in {
        "newer": newer_rows,
        "late": late_rows,
        "late-again": late_rows,
    }.items():
        upsert_profiles(profiles_table, load_id, table(spark, "activity", rows))
    assert_rows_equal(
        read_current_profiles(profiles_table),
        [
            (1, None, None, None, "20181001", DAY, "20181001"),
            (2, "3", None, "000000", *["20181001"] * 3),
        ],
    )


def test_invalid_rows_list_all_violated_rules(spark):
    valid = {
        "user_id": 1,
        "passport": "p",
        "fc_level": "a",
        "amount": 1,
        "pv": 3,
        "pc_pv": 1,
        "wap_pv": 1,
        "app_pv": 1,
    }
    rows = [valid, valid | {"user_id": None, "pv": -1}, valid | {"pc_pv": 2**63 - 1}]
    assert collect_rows(
        find_invalid_rows(table(spark, "earnings", rows)), "broken_rules"
    ) == [
        (["no_user", "bad_views", "devices_exceed_total"],),
        (["devices_exceed_total"],),
    ]

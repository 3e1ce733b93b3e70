"""Tests for compaction, erasure and the publisher-day mart: stored output, unaffected data and failure recovery."""

from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inkledger.operators import skew
from inkledger.plans.upkeep import erasure
from inkledger.plans.upkeep.compaction import (
    compact_partitions,
    get_partition_file_stats,
    run_compact_earning_partitions,
    write_by_load_date,
)
from inkledger.plans.upkeep.erasure import (
    run_erase_withdrawn_publishers,
    get_withdrawn_publishers,
)
from inkledger.plans.upkeep.mart import publisher_days, run_publisher_day_mart
from inkledger.sources import rewrites, tables
from inkledger.sources.inputs import read_input
from inkledger.sources.journal import CommitLog
from inkledger.sources.rewrites import PartitionRewriter
from inkledger.sources.schemas import DAILY_SCHEMAS
from inkledger.sources.tables import PartitionedTable
from tests.support import (
    DAY,
    Stop,
    assert_rows_equal,
    list_data_files,
    make_df,
    load_time_after,
    get_plan_operators,
    records,
    collect_rows,
    settings,
    count_shuffled_rows,
    spills,
    fail_on_nth_call,
    table,
    write_inputs,
)

PREVIOUS_DAY = "20181014"


@pytest.fixture
def loaded(spark, tmp_path):
    """Return an earnings table with one load for the first day and three for the second, plus its input rows."""
    rows = [{"user_id": 1, "dt": PREVIOUS_DAY, "amount": 1, "pv": 7}] + [
        {
            "user_id": user,
            "user_name": ' "a"\t\n',
            "amount": 2,
            "loaded_at": load_time_after(DAY, delay_days),
        }
        for user in (1, 1, None)
        for delay_days in (1, 2, 9)
    ]
    earnings_df = read_input(
        spark, write_inputs(tmp_path / "in", earnings=rows), "earnings"
    )
    earnings_table = PartitionedTable(
        spark, str(tmp_path / "out/earnings"), DAILY_SCHEMAS["earnings"]
    )
    write_by_load_date(earnings_table, earnings_df)
    return earnings_table, collect_rows(earnings_df)


def test_compaction_rewrites_only_fragmented_partitions(spark, tmp_path, loaded):
    earnings_table, rows = loaded
    original_files = list_data_files(earnings_table.location)
    assert all(
        len({ts.date() for ts in pq.read_table(file)["loaded_at"].to_pylist()}) == 1
        for file in original_files
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": 2}):
        report_df = run_compact_earning_partitions(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    assert_rows_equal(
        report_df.drop("bytes_before"),
        [(PREVIOUS_DAY, 1, 1, 1, 7, 1, 1), (DAY, 9, 3, 18, 0, 3, 1)],
    )
    assert_rows_equal(earnings_table.read(), rows)
    (unchanged_file,) = original_files & list_data_files(tmp_path / "out")
    assert (
        dict(collect_rows(report_df, "dt", "bytes_before"))[PREVIOUS_DAY]
        == unchanged_file.stat().st_size
    )
    assert len(list_data_files(tmp_path / "out")) == 2


def test_compaction_splits_large_partition_of_identical_rows_evenly(spark, tmp_path):
    rows = [
        {"user_id": 1, "loaded_at": load_time_after(DAY, delay_days)}
        for delay_days in range(6)
        for _ in range(4096)
    ]
    earnings_table = PartitionedTable(
        spark, str(tmp_path / "earnings"), DAILY_SCHEMAS["earnings"]
    )
    write_by_load_date(
        earnings_table,
        read_input(spark, write_inputs(tmp_path / "in", earnings=rows), "earnings"),
    )
    compact_partitions(
        earnings_table, get_partition_file_stats(earnings_table)[DAY].size // 2 + 1
    )
    assert [
        pq.read_metadata(file).num_rows
        for file in list_data_files(earnings_table.location)
    ] == [3 * 4096] * 2


def test_compaction_does_not_spill_when_partition_exceeds_memory(spark, tmp_path):
    rows = [
        {"pv": n, "dt": dt, "loaded_at": load_time_after(DAY, 1 + n % 2)}
        for n in range(1000)
        for dt in (PREVIOUS_DAY, DAY)
    ]
    with spills(spark, rows_in_memory=100) as count_spilled_stages:
        report_df = run_compact_earning_partitions(
            spark, write_inputs(tmp_path, earnings=rows)
        )
        assert_rows_equal(
            report_df.drop("bytes_before"),
            [(dt, 1000, 2, 0, 499_500, 2, 1) for dt in (PREVIOUS_DAY, DAY)],
        )
        assert count_spilled_stages() == 0


def test_compaction_preserves_nulls_and_duplicates_when_partitions_exceed_open_file_limit(
    spark, tmp_path
):
    days = [f"2018{month:02d}{day:02d}" for month in (8, 9) for day in range(1, 21)]
    rows = [
        {"dt": dt, "loaded_at": load_time_after(DAY, delay_days)}
        for delay_days in (1, 1, 2)
        for dt in days
    ]
    report_df = run_compact_earning_partitions(
        spark, write_inputs(tmp_path, earnings=rows)
    )
    assert_rows_equal(
        report_df.drop("bytes_before"), [(dt, 3, 2, 0, 0, 2, 1) for dt in days]
    )


def test_compaction_respects_session_config_without_modifying_it(spark, loaded):
    earnings_table, _ = loaded
    with settings(spark, {"spark.sql.parquet.compression.codec": "gzip"}):
        conf_before = spark.conf.getAll
        compact_partitions(earnings_table)
        assert spark.conf.getAll == conf_before
    (compacted_file,) = list_data_files(f"{earnings_table.location}/dt={DAY}")
    assert pq.read_metadata(compacted_file).row_group(0).column(0).compression == "GZIP"


@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [
        (CommitLog, "record", 1),
        (rewrites, "write_partitions", 1),
        (CommitLog, "record", 2),
    ],
)
def test_compaction_resumes_after_failure(monkeypatch, loaded, owner, step, call):
    earnings_table, rows = loaded
    stats_before = get_partition_file_stats(earnings_table)
    fail_on_nth_call(monkeypatch, owner, step, call)
    with pytest.raises(Stop):
        compact_partitions(earnings_table)
    assert compact_partitions(earnings_table) == stats_before
    assert_rows_equal(earnings_table.read(), rows)
    assert [
        stats.files for stats in get_partition_file_stats(earnings_table).values()
    ] == [1, 1]
    remaining_copy_dirs = {
        file.parents[1]
        for file in list_data_files(f"{earnings_table.location}/_copies")
    }
    assert remaining_copy_dirs == set(
        map(Path, PartitionRewriter(earnings_table).superseded_folders())
    )


def test_compaction_recovery_rejects_appended_partition_and_restores_partial_overwrite(
    monkeypatch, loaded
):
    earnings_table, rows = loaded
    fail_on_nth_call(monkeypatch, rewrites, "write_partitions", 1)
    with pytest.raises(Stop):
        compact_partitions(earnings_table)
    single_row_df = earnings_table.read([PREVIOUS_DAY]).withColumn("dt", F.lit(DAY))
    single_row_df.write.partitionBy("dt").mode("append").parquet(
        earnings_table.location
    )
    with pytest.raises(RuntimeError, match=DAY):
        compact_partitions(earnings_table)
    earnings_table.replace(single_row_df)
    compact_partitions(earnings_table)
    assert_rows_equal(earnings_table.read(), rows)


def test_withdrawal_is_reversed_only_by_later_application(spark):
    events = records(
        "user_id dt if_quit if_apply",
        *[(1, PREVIOUS_DAY, 1, 0), (1, DAY, 0, 1)],
        *[(2, PREVIOUS_DAY, 0, 1), (2, DAY, 1, None)],
        *[(3, DAY, 1, 1), (4, DAY, 2, 0), (5, DAY, 0, 1), (None, DAY, 1, 0)],
    )
    assert_rows_equal(
        get_withdrawn_publishers(table(spark, "user_stat", events)), [(2,), (3,)]
    )


@pytest.fixture
def leavers(tmp_path) -> str:
    # Names, logins and phone numbers are synthetic. Publisher 1 has withdrawn.
    earnings = records(
        "user_id dt user_name passport amount",
        *[
            (1, PREVIOUS_DAY, "Leaver", "gone", 1),
            (1, PREVIOUS_DAY, None, "", 2),
            (1, PREVIOUS_DAY, None, "shared", 3),
            (1, PREVIOUS_DAY, None, None, 4),
        ],
        *[
            (None, DAY, "Leaver", "gone", 5),
            (None, DAY, "Case", "Gone", 6),
            (None, DAY, "Blank", "", 7),
        ],
        *[
            (2, DAY, "Sharer", "shared", 8),
            (None, DAY, "Nameless", None, 9),
            (1, "20181016", None, None, 10),
        ],
    )
    activity = records(
        "user_id mobile",
        (1, "555010"),
        (1, "none"),
        (None, "555010"),
        (None, "none"),
        (2, "555010"),
    )
    return write_inputs(
        tmp_path / "in",
        earnings=earnings,
        activity=activity,
        user_stat=[{"user_id": 1, "if_quit": 1}],
    )


EXPECTED_ERASURE_ROWS = [
    ("earnings", PREVIOUS_DAY, 4, 3, 0, 0),
    ("earnings", DAY, 5, 1, 4, 3),
    ("earnings", "20181016", 1, 0, 0, 0),
    ("activity", DAY, 5, 3, 2, 2),
]


def count_stored_values(directory: Path) -> Counter:
    file_contents = (
        pq.ParquetFile(file).read().to_pydict() for file in list_data_files(directory)
    )
    return Counter(
        value
        for columns in file_contents
        for column in columns.values()
        for value in column
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_erasure_removes_withdrawn_publisher_pii_and_preserves_other_data(
    spark, tmp_path, monkeypatch, leavers, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    output_dir = tmp_path / "out"
    assert_rows_equal(
        run_erase_withdrawn_publishers(spark, leavers, str(output_dir)),
        EXPECTED_ERASURE_ROWS,
    )
    value_counts = count_stored_values(output_dir)
    assert [
        value_counts[value]
        for value in ("Leaver", "gone", "shared", "555010", "Gone", "Nameless")
    ] == [0, 0, 1, 1, 1, 1]
    output_df = PartitionedTable(
        spark, str(output_dir / "history/earnings"), DAILY_SCHEMAS["earnings"]
    ).read()
    input_df = read_input(spark, leavers, "earnings")
    assert_rows_equal(
        output_df.drop("user_name", "passport"),
        collect_rows(input_df.drop("user_name", "passport")),
    )
    assert count_stored_values(Path(leavers))["Leaver"] == 2

    files_after_erasure = list_data_files(output_dir)
    assert_rows_equal(
        run_erase_withdrawn_publishers(spark, leavers, str(output_dir)),
        EXPECTED_ERASURE_ROWS,
    )
    assert list_data_files(output_dir) == files_after_erasure


def test_erasure_scans_rows_once_each_for_lookup_copy_overwrite_and_summary(
    spark, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    original_read = tables.read_folders
    count_row_udf = F.udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        tables,
        "read_folders",
        lambda *args: original_read(*args).where(count_row_udf()),
    )
    # The login is synthetic.
    earnings = [{"user_id": user, "passport": "gone"} for user in (1, 2, None)]
    data_dir = write_inputs(
        tmp_path, earnings=earnings, user_stat=[{"user_id": 1, "if_quit": 1}]
    )
    assert_rows_equal(
        run_erase_withdrawn_publishers(spark, data_dir), [("earnings", DAY, 3, 2, 1, 1)]
    )
    assert rows_read.value == 4 * len(earnings)


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_erasure_handles_duplicate_rows_and_null_empty_or_long_logins(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    # Names and logins are synthetic.
    earnings = [
        {"user_id": user, "dt": dt, "user_name": "Name", "passport": login}
        for user, dt in [(1, PREVIOUS_DAY), (None, DAY), (2, "20181016")]
        for login in [None, "", "long" * 50] * 2
    ]
    data_dir = write_inputs(
        tmp_path, earnings=earnings, user_stat=[{"user_id": 1, "if_quit": 1}] * 2
    )
    expected = [
        ("earnings", PREVIOUS_DAY, 6, 6, 0, 0),
        ("earnings", DAY, 6, 2, 4, 1),
        ("earnings", "20181016", 6, 0, 6, 2),
    ]
    assert_rows_equal(run_erase_withdrawn_publishers(spark, data_dir), expected)


def test_erasure_unpersists_cached_identifiers_on_failure(spark, monkeypatch, leavers):
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    fail_on_nth_call(monkeypatch, PartitionRewriter, "rewrite", 1)
    with pytest.raises(Stop):
        run_erase_withdrawn_publishers(spark, leavers)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_erasure_resumed_after_partial_write_matches_rows_by_already_erased_login(
    spark, tmp_path, leavers
):
    def write_one_partition_then_fail(df, *args, **options):
        original_write(df.where(F.col("dt") == PREVIOUS_DAY), *args, **options)
        raise Stop

    output_dir = tmp_path / "out"
    original_write = rewrites.write_partitions
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        patch.setattr(rewrites, "write_partitions", write_one_partition_then_fail)
        run_erase_withdrawn_publishers(spark, leavers, str(output_dir))
    unchanged_files = list_data_files(output_dir / "history/earnings/dt=20181016")
    assert_rows_equal(
        run_erase_withdrawn_publishers(spark, leavers, str(output_dir)),
        EXPECTED_ERASURE_ROWS,
    )
    assert not count_stored_values(output_dir).keys() & {"Leaver", "gone"}
    assert unchanged_files and unchanged_files <= list_data_files(output_dir)


def test_erasure_limits_rows_sorted_per_write_task(spark, tmp_path, monkeypatch):
    def write_and_record_max_rows(df, *args, **options):
        max_partition_rows.append(
            max(collect_rows(df.groupBy(F.spark_partition_id()).count(), "count"))
        )
        return original_write(df, *args, **options)

    max_partition_rows = []
    original_write = tables.write_partitions
    for module in (tables, rewrites):
        monkeypatch.setattr(module, "write_partitions", write_and_record_max_rows)
    monkeypatch.setattr(erasure, "FILE_ROWS", 1024)
    monkeypatch.setattr(tables, "SORTED_TASK_BYTES", 2**20)
    # The logins are synthetic.
    earnings = [
        {"user_id": n % 4, "passport": f"login{n % 4}", "pv": n} for n in range(20_480)
    ]
    data_dir = write_inputs(
        tmp_path, earnings=earnings, user_stat=[{"user_id": 1, "if_quit": 1}]
    )
    assert_rows_equal(
        run_erase_withdrawn_publishers(spark, data_dir),
        [("earnings", DAY, 20_480, 5_120, 15_360, 3)],
    )
    assert max_partition_rows == [(1024,)] * 3


def test_mart_forward_fills_status_and_resets_running_total_each_month(spark, tmp_path):
    sep_29 = "20180929"
    sep_30 = "20180930"
    oct_1 = "20181001"
    oct_2 = "20181002"
    data_dir = write_inputs(
        tmp_path / "in",
        earnings=records(
            "user_id dt amount pv",
            *[(1, sep_29, 5, 10)] * 2,
            (1, oct_1, 4, None),
            (None, sep_29, 1, 1),
        ),
        penalties=records("user_id dt amount", (1, sep_30, 3), (None, sep_29, 2)),
        activity=records(
            "user_id dt audit_status user_active_state published_paper_num",
            *[
                (1, sep_30, "2", "yes", 2),
                (1, sep_30, "3", "no", -1),
                (1, oct_2, None, "YES", None),
            ],
        ),
        tiered_activity=records("user_id dt pv", (1, oct_1, 6)),
        qualified_activity=records("user_id dt", (1, oct_1)),
        user_stat=records("user_id dt if_apply", (1, sep_29, 1), (2, sep_29, 2)),
    )
    expected = [
        (1, sep_29, None, None, False, False, True, 0, 0, 20, 10, 0, 10),
        (1, sep_30, sep_30, "3", True, False, False, 1, 0, 0, 0, 3, 7),
        (1, oct_1, sep_30, "3", False, True, False, 0, 6, 0, 4, 0, 4),
        (1, oct_2, oct_2, None, False, False, False, 0, 0, 0, 0, 0, 4),
        (2, sep_29, None, None, False, False, False, 0, 0, 0, 0, 0, 0),
        (None, sep_29, None, None, False, False, False, 0, 0, 1, 1, 2, Decimal(-1)),
    ]
    for _ in range(2):
        assert_rows_equal(
            run_publisher_day_mart(spark, data_dir, str(tmp_path / "out")), expected
        )


def test_mart_hash_aggregates_before_shuffle_and_sort(spark, messy_data):
    operators = get_plan_operators(
        publisher_days(
            {name: read_input(spark, messy_data, name) for name in DAILY_SCHEMAS}
        )
    )
    assert operators.count("Exchange") == 2
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("Sort")
    )


def build_mart(spark, **rows_by_table):
    return publisher_days(
        {
            name: table(spark, name, rows_by_table.get(name, ()))
            for name in DAILY_SCHEMAS
        }
    )


def test_mart_shuffles_zero_metric_days_as_one_row_per_month(spark):
    month_rows = [{"user_id": 1, "dt": f"201810{day:02d}"} for day in range(1, 32)]
    inputs = {
        "user_stat": month_rows,
        "qualified_activity": month_rows,
        "tiered_activity": [row | {"pv": 0} for row in month_rows],
    }
    mart_df = publisher_days(
        {
            name: table(spark, name, inputs.get(name, ())).coalesce(2)
            for name in DAILY_SCHEMAS
        }
    )
    assert 0 < count_shuffled_rows(mart_df) < len(month_rows)
    assert_rows_equal(
        mart_df.select("dt", "is_qualified"), [(row["dt"], True) for row in month_rows]
    )


def test_mart_uses_single_sort_for_daily_rows_and_both_running_values(
    spark, messy_data
):
    operators = get_plan_operators(
        publisher_days(
            {name: read_input(spark, messy_data, name) for name in DAILY_SCHEMAS}
        )
    )
    assert operators.count("Sort") == 1


@pytest.mark.parametrize("user", [1, None])
def test_mart_aggregates_duplicate_daily_rows_with_and_without_metrics(spark, user):
    activity = records(
        "user_id dt audit_status user_active_state published_paper_num",
        *[(user, PREVIOUS_DAY, "9", "no", 0), (user, PREVIOUS_DAY, "10", "yes", 2)],
        *[(user, DAY, "", None, None), (user, DAY, None, "", -1)],
    )
    earnings = records(
        "user_id dt amount pv",
        (user, PREVIOUS_DAY, 0, 3),
        (user, DAY, 0.01, 0),
        (user, "20181031", None, None),
    )
    total_amount = Decimal("0.02")
    expected = [
        (user, PREVIOUS_DAY, PREVIOUS_DAY, "9", True, False, False, 4, 0, 6, 0, 0, 0),
        (
            user,
            DAY,
            DAY,
            "",
            False,
            False,
            False,
            -2,
            0,
            0,
            total_amount,
            0,
            total_amount,
        ),
        (user, "20181031", DAY, "", False, False, False, 0, 0, 0, 0, 0, total_amount),
    ]
    assert_rows_equal(
        build_mart(spark, activity=activity * 2, earnings=earnings * 2), expected
    )


def test_mart_preserves_malformed_dates(spark):
    days = [
        None,
        "",
        "201810",
        "201810 1",
        "20181000",
        "20181001",
        "201810010",
        "2018101",
        "20181032",
        "20181131",
        "x",
    ]
    inputs = {name: table(spark, name) for name in DAILY_SCHEMAS} | {
        "qualified_activity": make_df(
            spark, "user_id long, dt string", [(1, dt) for dt in days]
        ),
        "tiered_activity": make_df(
            spark, "user_id long, dt string, pv long", [(1, "201810", 5)]
        ),
    }
    expected = [(dt, True, 5 if dt == "201810" else 0) for dt in days]
    assert_rows_equal(
        publisher_days(inputs).select("dt", "is_qualified", "measured_pv"), expected
    )


def test_mart_is_empty_for_empty_inputs(spark):
    assert_rows_equal(build_mart(spark), [])

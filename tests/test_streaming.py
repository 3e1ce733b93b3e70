"""Tests that streaming jobs produce the same final result regardless of batching, row order or interruptions."""

import os
import random
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from inkledger.operators import copies, skew
from inkledger.sources.inputs import stream_input
from inkledger.sources.tables import BatchLog, PartitionedTable
from inkledger.sources.versioned import VersionedTable
from inkledger.streaming import alerts, daily_figures, ingest, penalties
from tests.messy import generate_messy_tables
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
)

# Each case lists a streaming job, its input tables and the write after which to inject a failure.
STREAM_CASES = [
    (ingest.run_stream_load_earning_lines, ["earning_lines"], (BatchLog, "append", 2)),
    (ingest.run_stream_dedup_earnings, ["earnings"], (BatchLog, "append", 2)),
    (daily_figures.run_stream_revenue_overview, ["earnings"], (BatchLog, "append", 1)),
    (daily_figures.run_stream_active_ratio, ["activity"], (BatchLog, "append", 1)),
    (
        daily_figures.run_stream_close_days,
        ["earnings"],
        (PartitionedTable, "replace", 1),
    ),
    (alerts.run_stream_high_earners, ["earnings"], (BatchLog, "append", 2)),
    (
        alerts.run_stream_revenue_delta_alert,
        ["earnings"],
        (PartitionedTable, "replace", 1),
    ),
    (
        penalties.run_stream_penalty_episodes,
        ["penalties"],
        (VersionedTable, "replace", 1),
    ),
    (
        penalties.run_stream_penalty_cover,
        ["penalties", "earnings"],
        (BatchLog, "append", 1),
    ),
]

_patch_lock = Lock()


def fail_after_nth_write(
    monkeypatch, base_dir: Path, table_cls: type, method_name: str, n: int
) -> None:
    """Raise :class:`Stop` after the ``n``-th write to the tables under ``base_dir``."""
    write_counter = count(1)

    def failing_write(table, *args, **kwargs):
        result = original(table, *args, **kwargs)
        if table.location.startswith(f"{base_dir}/") and next(write_counter) == n:
            raise Stop
        return result

    with _patch_lock:
        original = getattr(table_cls, method_name)
        monkeypatch.setattr(table_cls, method_name, failing_write)


def check_three_batches_and_a_crash(
    spark, tmp_path: Path, monkeypatch, job, inputs, crash
) -> None:
    tables = generate_messy_tables(seed=1)
    rows_by_input = {
        name: [row for row in tables[name] if row.get("dt", DAY) >= "20180926"]
        for name in inputs
    }
    for rows in rows_by_input.values():
        random.Random(0).shuffle(rows)
        if job is alerts.run_stream_high_earners:
            rows.sort(key=lambda row: row["loaded_at"])

    def append_batch(batch_index: int) -> None:
        for name, rows in rows_by_input.items():
            append_input_file(
                tmp_path / "in",
                name,
                rows[len(rows) * batch_index // 3 : len(rows) * (batch_index + 1) // 3],
            )

    def run_stream():
        return job(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), files_per_batch=1
        )

    append_batch(0)
    assert_matches_sql(run_stream().toArrow(), job, tmp_path / "in")
    append_batch(1)
    fail_after_nth_write(monkeypatch, tmp_path, *crash)
    with pytest.raises(StreamingQueryException, match="Stop"):
        run_stream()
    append_batch(2)
    assert_matches_sql(run_stream().toArrow(), job, tmp_path / "in")


@pytest.fixture(scope="module")
def crash_checks(spark, tmp_path_factory):
    """Return a completed future for each job's crash recovery check.

    The checks run concurrently because streams are mostly idle on tables this small.
    """
    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(
        len(STREAM_CASES)
    ) as pool:
        job_dirs = {
            job: tmp_path_factory.mktemp("stream") for job, _, _ in STREAM_CASES
        }
        return {
            job: pool.submit(
                check_three_batches_and_a_crash,
                spark,
                job_dirs[job],
                monkeypatch,
                job,
                inputs,
                crash,
            )
            for job, inputs, crash in STREAM_CASES
        }


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends one input file and runs a job until all available data is processed."""

    def append_and_process(job, columns: str, *rows, name: str = "earnings"):
        append_input_file(tmp_path, name, records(columns, *rows))
        return job.catch_up(stream_input(spark, str(tmp_path), name))

    return append_and_process


def test_alert_uses_load_total_across_batches_and_persists_after_later_clawback(
    spark, feed
):
    job = alerts.HighEarnerAlerts(spark)
    columns = "user_id loaded_at amount"
    first_ts = load_time_after(DAY)
    second_ts = load_time_after(DAY, 2)
    assert feed(job, columns, (1, first_ts, 300), (2, first_ts, 400)).count() == 2
    assert collect_rows(
        feed(job, columns, (1, first_ts, 5), (2, first_ts, -200)), "user_id"
    ) == [(1,)]
    assert collect_rows(feed(job, columns, (1, second_ts, -100))) == [
        (1, DAY, first_ts, 305, 205)
    ]
    assert collect_rows(job.alerts.read()) == [(1, DAY, first_ts, 305)]


def test_whole_loads_mode_logs_alert_immediately_and_exactly_once(spark, feed):
    job = alerts.HighEarnerAlerts(spark, whole_loads=True)
    columns = "user_id loaded_at amount"
    for days in (1, 2):
        feed(job, columns, (1, load_time_after(DAY, days), 300))
        assert collect_rows(job.alerts.read()) == [(1, DAY, load_time_after(DAY), 300)]


@pytest.mark.parametrize("options", [{}, {"whole_loads": True}])
def test_load_split_across_runs_leaves_no_false_alert(spark, tmp_path, options):
    columns = "user_id dt loaded_at amount"
    first_ts = load_time_after(DAY)
    second_ts = load_time_after(DAY, 2)
    rows_per_run = [
        [(1, DAY, first_ts, 400), (2, DAY, first_ts, 300)],
        [(1, DAY, first_ts, -200), (2, DAY, first_ts, 50)],
    ]
    for rows in (*rows_per_run, [(3, "20181016", second_ts, 1)]):
        append_input_file(tmp_path, "earnings", records(columns, *rows))
        result_df = alerts.run_stream_high_earners(
            spark, str(tmp_path), str(tmp_path / "out"), **options
        )
    assert collect_rows(result_df) == [(2, DAY, first_ts, 350, 350)]
    if not options:
        assert collect_rows(
            alerts.HighEarnerAlerts(spark, str(tmp_path / "out")).alerts.read()
        ) == [(2, DAY, first_ts, 350)]


@pytest.mark.parametrize("task_loads", [alerts.TASK_LOADS, 0])
def test_out_of_order_files_update_result_without_duplicate_alerts(
    spark, feed, monkeypatch, task_loads
):
    monkeypatch.setattr(alerts, "TASK_LOADS", task_loads)
    job = alerts.HighEarnerAlerts(spark)
    columns = "user_id dt loaded_at amount"
    previous_day = "20181014"
    first_ts, second_ts, third_ts = (
        load_time_after(previous_day, days) for days in (1, 2, 3)
    )
    assert (
        feed(
            job,
            columns,
            (1, previous_day, second_ts, 300),
            (2, previous_day, second_ts, 300),
            (3, DAY, third_ts, 1),
        ).count()
        == 2
    )
    assert collect_rows(
        feed(
            job,
            columns,
            (1, previous_day, first_ts, 400),
            (2, previous_day, first_ts, -1),
        )
    ) == [(1, previous_day, first_ts, 400, 700)]
    assert_rows_equal(
        job.alerts.read(),
        [(1, previous_day, second_ts, 300), (2, previous_day, second_ts, 300)],
    )


def test_late_row_retracts_next_day_alert(spark, feed):
    job = alerts.RevenueDeltaAlerts(spark)
    columns = "passport dt amount"
    assert collect_rows(feed(job, columns, ("", "20181014", None), ("", DAY, 250))) == [
        ("", DAY, 250, 0, 250)
    ]
    assert feed(job, columns, ("", "20181014", 0.01)).isEmpty()


def test_clawback_reranks_top10_and_drops_day_without_earners(spark, feed):
    job = daily_figures.LiveRevenueOverview(spark)
    columns = "user_id amount"
    assert collect_rows(
        feed(job, columns, *[(user_id, user_id) for user_id in range(1, 12)]),
        "top10_amount",
    ) == [(65,)]
    assert collect_rows(feed(job, columns, (11, -11)), "top10_amount") == [(55,)]
    assert feed(job, columns, *[(user_id, -20) for user_id in range(1, 11)]).isEmpty()


def test_late_penalty_merges_episodes_across_month_boundary(spark, feed):
    job = penalties.PenaltyEpisodes(spark)
    columns = "user_id dt amount"
    episodes_df = feed(
        job,
        columns,
        (1, "20180801", 1),
        (1, "20180926", 10),
        (1, "20181010", 20),
        name="penalties",
    )
    assert episodes_df.count() == 3
    assert_rows_equal(
        feed(job, columns, (1, "20181003", None), name="penalties"),
        [(1, "20180801", "20180801", 1, 1), (1, "20180926", "20181010", 3, 30)],
    )


def test_duplicates_are_detected_above_broadcast_threshold(spark, feed, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    job = ingest.EarningsDeduplicator(spark)
    columns = "user_id loaded_at amount"
    feed(job, columns, (None, load_time_after(DAY), 5), (None, load_time_after(DAY), 5))
    metrics_df = feed(
        job,
        columns,
        (None, load_time_after(DAY, 400), 5),
        (1, load_time_after(DAY, 400), 5),
    )
    assert collect_rows(metrics_df) == [(DAY, 2, 2, 10, 10)]
    assert_rows_equal(
        job.kept.read().select("user_id", "loaded_at"),
        [(None, load_time_after(DAY)), (1, load_time_after(DAY, 400))],
    )


def test_large_partition_is_deduplicated_and_written_by_many_small_tasks(
    spark, feed, tmp_path, monkeypatch
):
    monkeypatch.setattr(copies, "TASK_BYTES", 20_000)
    job = ingest.EarningsDeduplicator(spark, str(tmp_path / "out"))
    metrics_df = feed(
        job, "user_id pv amount", *[(1, n % 2_000, 1) for n in range(3_000)]
    )
    assert collect_rows(metrics_df) == [(DAY, 2_000, 1_000, 2_000, 1_000)]
    assert max(
        collect_rows(job.kept.read().groupBy(F.input_file_name()).count(), "count")
    ) < (250,)


def test_deduplicating_small_late_file_reads_only_its_date_partition(
    spark, feed, tmp_path
):
    job = ingest.EarningsDeduplicator(spark, str(tmp_path / "out"))
    columns = "dt amount"
    feed(job, columns, ("20181014", 1), (DAY, 5))
    for file in list_data_files(f"{job.kept.location}/dt=20181014"):
        # Corrupt the file so that any read of this partition fails.
        file.write_text("unreadable")
    assert_rows_equal(
        feed(job, columns, (DAY, 5), (DAY, 2)),
        [("20181014", 1, 0, 1, 0), (DAY, 2, 1, 7, 5)],
    )


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    job = daily_figures.LiveRevenueOverview(spark)
    append_input_file(tmp_path, "earnings", [{"amount": 1}])
    job.catch_up(stream_input(spark, str(tmp_path), "earnings"))
    append_input_file(tmp_path, "earnings", [{"amount": 2}])
    os.utime(max(list_data_files(tmp_path)), (load_time_after(DAY).timestamp(),) * 2)
    assert collect_rows(
        job.catch_up(stream_input(spark, str(tmp_path), "earnings")), "total_amount"
    ) == [(3,)]


def test_running_stream_processes_new_files_on_arrival(spark, tmp_path):
    job = daily_figures.DailyRevenueFinalizer(spark)
    append_input_file(
        tmp_path,
        "earnings",
        records(
            "loaded_at amount",
            (load_time_after(DAY), 1),
            (load_time_after(DAY, 3, 23), 2),
        ),
    )
    queries = job.follow(
        stream_input(spark, str(tmp_path), "earnings"), "100 milliseconds"
    )
    try:
        for query in queries:
            query.processAllAvailable()
        append_input_file(
            tmp_path,
            "earnings",
            records("loaded_at amount", (load_time_after(DAY, 4, 0), 4)),
        )
        for query in queries * 2:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert collect_rows(job.result()) == [(DAY, 1, 3, 2, 4, 1)]
    assert collect_rows(job.diverted(), "amount") == [(4,)]

"""Tests for the query plan properties that determine whether a job scales."""

import re

import pytest

from inkledger.jobs import discover_jobs
from inkledger.operators.graph import find_shared_tokens
from inkledger.plans.reports.adhoc import WEEKLY_EARNINGS_STATEMENT, query
from inkledger.sources.inputs import read_input, stream_input
from inkledger.streaming.daily_figures import LiveRevenueOverview
from tests.support import (
    DAY,
    assert_matches_sql,
    append_input_file,
    get_plan_operators,
    get_formatted_plan,
)

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def by_day(spark, messy_data, tmp_path_factory) -> str:
    """Write the input tables partitioned by dt, as in a warehouse, and return their root directory."""
    data_dir = tmp_path_factory.mktemp("by_day")
    for name in ("earnings", "activity"):
        read_input(spark, messy_data, name).write.partitionBy("dt").parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "days"),
    [
        ("report_traffic_share", [DAY]),
        ("report_revenue_overview", ["20181008", DAY]),
        ("report_active_ratio_trend", ["20181011", DAY]),
        ("channel_month_pace", ["20181001", DAY]),
    ],
)
def test_reports_prune_date_partitions(spark, by_day, name, days):
    scans = re.findall(
        r"PartitionFilters: (.*)", get_formatted_plan(JOBS[name](spark, by_day))
    )
    assert len(scans) == get_plan_operators(JOBS[name](spark, by_day)).count("Scan")
    assert all(re.findall(r"\b\d{8}\b", scan) == days for scan in scans)


def test_sql_function_bounds_are_constant_folded_into_partition_filters(spark, by_day):
    (scan,) = re.findall(
        r"PartitionFilters: (.*)",
        get_formatted_plan(query(spark, by_day, WEEKLY_EARNINGS_STATEMENT, DAY)),
    )
    assert re.findall(r"\b\d{8}\b", scan) == ["20181008", DAY]


@pytest.mark.parametrize(
    "name", ["export_earnings", "publishing_streaks", "stream_dedup_earnings"]
)
def test_partitioned_and_unpartitioned_inputs_give_same_results(
    spark, by_day, messy_data, name
):
    assert_matches_sql(JOBS[name](spark, by_day).toArrow(), JOBS[name], messy_data)


def test_overview_prunes_columns_and_applies_partial_top_n_before_shuffle(
    spark, by_day
):
    plan = get_formatted_plan(JOBS["report_revenue_overview"](spark, by_day))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "fc_level:string,amount:decimal(18,2)",
        "user_id:bigint,amount:decimal(18,2)",
    ]
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "name", ["revenue_cube", "daily_cohort_output", "publishing_week_over_week"]
)
def test_distinct_counts_avoid_expand_operator(spark, by_day, name):
    assert "Expand" not in get_plan_operators(JOBS[name](spark, by_day))


def test_cube_explodes_rows_only_after_last_publisher_shuffle(spark, by_day):
    operators = get_plan_operators(JOBS["revenue_cube"](spark, by_day))
    assert operators[operators.index("Generate") :].count("Exchange") == 1


@pytest.mark.parametrize("name", ["audit_status_transitions", "daily_active_change"])
def test_days_are_exploded_only_after_last_publisher_shuffle(spark, by_day, name):
    operators = get_plan_operators(JOBS[name](spark, by_day))
    assert (
        "Exchange"
        not in operators[operators.index("Generate") : operators.index("Window")]
    )


def test_reused_salted_input_is_scanned_once(spark, by_day, many_tasks):
    logins = read_input(spark, by_day, "earnings").selectExpr(
        "user_id AS node", "passport AS token"
    )
    shared_tokens = find_shared_tokens(logins)
    shared_tokens.collect()
    assert (
        get_formatted_plan(shared_tokens)
        .partition("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )


def test_streaming_query_prunes_columns(spark, tmp_path, capsys):
    append_input_file(tmp_path, "earnings", [{"amount": 1}])
    (streaming_query,) = LiveRevenueOverview(spark).follow(
        stream_input(spark, str(tmp_path), "earnings"), "1 second"
    )
    try:
        streaming_query.processAllAvailable()
        streaming_query.explain()
    finally:
        streaming_query.stop()
    (scan,) = re.findall(r"FileScan parquet \[(.*?)\]", capsys.readouterr().out)
    assert re.findall(r"(\w+)#", scan) == ["user_id", "fc_level", "amount", "dt"]

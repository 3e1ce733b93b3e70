"""Tests for payouts, rankings, accruals and revenue breakdowns on small, hand-calculated cases."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from inkledger.dates import add_days
from inkledger.operators import copies
from inkledger.plans.finance.accruals import (
    estimate_late_revenue_accrual,
    run_late_revenue_accrual,
)
from inkledger.plans.finance.breakdowns import (
    compute_revenue_bridge,
    compute_revenue_rate_volume_mix,
)
from inkledger.plans.finance.earners import rank_earners, compute_revenue_concentration
from inkledger.plans.finance.payouts import (
    build_monthly_statements,
    build_recovery_ledger,
    summarize_duplicate_payouts,
)
from tests.support import (
    DAY,
    assert_rows_equal,
    load_time_after,
    get_plan_operators,
    get_formatted_plan,
    records,
    collect_rows,
    table,
)


def test_penalty_is_carried_forward_until_earnings_cover_it(spark):
    earnings = records(
        "user_id dt amount",
        (1, "20181001", 50),
        (1, "20181003", 30),
        (1, "20181009", 100),
    )
    penalties = records("user_id dt amount", (1, "20181002", 100), (1, "20181003", -10))
    ledger_df = build_recovery_ledger(
        table(spark, "earnings", earnings), table(spark, "penalties", penalties)
    )
    assert collect_rows(ledger_df.orderBy("dt"), "payable", "debt") == [
        (50, 0),
        (0, 100),
        (0, 60),
        (40, 0),
    ]


def test_statements_include_null_publisher_and_sum_without_overflow(spark):
    max_amount = Decimal("9999999999999999.99")
    earnings = records(
        "dt amount",
        *[("20181031", max_amount)] * 10,
        ("20181001", 0.1),
        ("20181002", -5),
    )
    statements_df = build_monthly_statements(
        table(spark, "earnings", earnings), table(spark, "penalties", [{"amount": 7}])
    )
    assert collect_rows(statements_df) == [
        (None, "201810", 10**17, -5, 7, 10**17 - 12, 2)
    ]


def test_ranking_breaks_ties_by_user_id_with_nulls_first(spark):
    earnings_df = table(
        spark,
        "earnings",
        records("user_id amount", (2, 10), (None, 10), (3, 20), (4, 5), (4, -5)),
    )
    ranking_df = rank_earners(earnings_df).orderBy("position")
    assert collect_rows(ranking_df, "user_id", "cumulative_share") == [
        (3, 0.5),
        (None, 0.75),
        (2, 1.0),
    ]


def test_concentration_counts_only_tied_earners_needed_to_reach_threshold(spark):
    rows = [
        {"user_id": user_id, "amount": amount}
        for user_id, amount in enumerate([60, 10, 10, 10, 10])
    ]
    assert_rows_equal(
        compute_revenue_concentration(table(spark, "earnings", rows)),
        [(DAY, 5, 100, 10, 60, 60, 0.4, 3)],
    )


def test_revenue_bridge_reports_no_change_across_missing_weeks(spark):
    rows = records(
        "user_id dt amount", (1, "20180917", 9), (1, "20181001", 5), (2, "20181008", 7)
    )
    bridge_df = compute_revenue_bridge(table(spark, "earnings", rows))
    assert_rows_equal(
        bridge_df, [("20181008", "lost", 1, 5, 0, -5), ("20181008", "new", 1, 0, 7, 7)]
    )


def test_revenue_change_decomposes_into_rate_volume_and_mix_effects(spark):
    rows = records(
        "dt fc_level pv amount",
        ("20181001", "a", 100, 40),
        ("20181001", "x", 100, 10),
        ("20181008", "a", 300, 120),
        ("20181008", None, 100, 15),
    )
    assert_rows_equal(
        compute_revenue_rate_volume_mix(table(spark, "earnings", rows)).drop(
            "week_start"
        ),
        [
            ("a", 40, 120, 40.0, 40.0, 0.0, 0.0),
            ("other", 10, 15, 10.0, -10.0, 5.0, 0.0),
        ],
    )


def test_effects_sum_to_total_revenue_change_when_tiers_enter_and_exit(spark):
    previous_week = [
        ("20181001", "a", 100, 40),
        ("20181001", "b", 100, 470),
        ("20181001", "d", 0, 30),
    ]
    current_week = [
        ("20181008", "a", 50, 20),
        ("20181008", "c", 10, 7),
        ("20181008", "d", 5, 20),
    ]
    effects_df = compute_revenue_rate_volume_mix(
        table(
            spark,
            "earnings",
            records("dt fc_level pv amount", *previous_week, *current_week),
        )
    )
    assert_rows_equal(
        effects_df.select("tier", "volume_effect", "entry_exit_effect"),
        [("a", -20.0, 0.0), ("b", 0.0, -470.0), ("c", 0.0, 7.0), ("d", 0.0, -10.0)],
    )
    assert sum(sum(row[4:]) for row in collect_rows(effects_df)) == 47 - 540


def test_duplicate_payouts_count_only_extra_copies_of_a_settlement(spark):
    redelivered_at = load_time_after(DAY, 30)
    rows = [{"user_id": 1, "amount": 5}] * 2 + [
        {"user_id": 1, "amount": 5, "loaded_at": redelivered_at}
    ]
    rows += [{"user_id": 1, "amount": 5, "pv": 1}, *[{"user_id": 2, "amount": 0}] * 2]
    assert collect_rows(
        summarize_duplicate_payouts(table(spark, "earnings", rows))
    ) == [(1, "201810", 2, 10, redelivered_at)]


def test_duplicate_payout_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(copies, "TASK_BYTES", 20_000)
    partition_counts = []
    for size in (500, 5_000):
        rows = [{"user_id": 1, "amount": 2, "pv": n % size} for n in range(size + 7)]
        duplicates_df = summarize_duplicate_payouts(table(spark, "earnings", rows))
        operators = get_plan_operators(duplicates_df)
        assert operators.index("Exchange") < operators.index("HashAggregate")
        partition_counts.append(
            int(
                re.search(
                    r"hashpartitioning\(.*, (\d+)\)", get_formatted_plan(duplicates_df)
                )[1]
            )
        )
        assert collect_rows(duplicates_df) == [
            (1, "201810", 7, 14, load_time_after(DAY))
        ]
    assert partition_counts[1] >= 8 * partition_counts[0]


def test_stable_lag_pattern_is_accrued_exactly_without_lookahead(spark):
    days = [add_days(DAY, -age) for age in range(9)]
    amount_by_lag = {1: 100, 2: 10, 4: 1}
    rows = [
        {"dt": dt, "loaded_at": load_time_after(dt, lag), "amount": amount_by_lag[lag]}
        for dt in days
        for lag in amount_by_lag
    ]
    earnings_df = table(spark, "earnings", rows)
    expected = [
        (dt, 111 - late, late, float(late))
        for dt, late in zip(days, [11, 1, 1, 0, 0, 0, 0, 0, 0])
    ]
    assert_rows_equal(estimate_late_revenue_accrual(earnings_df, DAY), expected)

    as_of_close_df = earnings_df.where(
        F.to_date("loaded_at") <= load_time_after(DAY).date()
    )
    assert_rows_equal(
        estimate_late_revenue_accrual(as_of_close_df, DAY),
        [(dt, booked, 0, accrued) for dt, booked, _, accrued in expected],
    )


def test_accrues_typical_daily_revenue_when_entire_load_is_late(spark):
    lag_by_day = {DAY: 4, add_days(DAY, -6): 3}
    days = [add_days(DAY, -age) for age in range(9)]
    rows = [
        {
            "dt": dt,
            "loaded_at": load_time_after(dt, lag_by_day.get(dt, 1)),
            "amount": 11,
        }
        for dt in days
    ] * 10
    earnings_df = table(spark, "earnings", rows)
    complete_days = [(dt, 110, 0, 0.0) for dt in days[1:]]
    assert_rows_equal(
        estimate_late_revenue_accrual(earnings_df, DAY),
        [(DAY, 0, 110, 110.0), *complete_days],
    )
    as_of_close_df = earnings_df.where(
        F.to_date("loaded_at") <= load_time_after(DAY).date()
    )
    assert_rows_equal(
        estimate_late_revenue_accrual(as_of_close_df, DAY),
        [(DAY, 0, 0, 110.0), *complete_days],
    )


def test_weekly_revenue_with_accruals_is_within_one_percent_of_actual_at_each_close(
    spark, sample_data
):
    total_accrued = total_late = 0
    for close_dt in (add_days(DAY, -7 * weeks) for weeks in range(5)):
        accruals_df = run_late_revenue_accrual(
            spark, str(sample_data / "sf0.1"), close_dt
        )
        week_rows = collect_rows(
            accruals_df.where(F.col("dt") > add_days(close_dt, -7)).drop("dt")
        )
        booked, late, accrued = (float(sum(column)) for column in zip(*week_rows))
        assert booked + accrued == pytest.approx(booked + late, rel=0.01)
        total_accrued = total_accrued + accrued
        total_late = total_late + late
    assert total_accrued == pytest.approx(total_late, rel=0.35)

"""Tests for the recurring reports against small, hand-calculated cases. Logins and phone numbers are synthetic."""

from decimal import Decimal

import pytest

from inkledger.plans.reports.active_users import (
    compute_active_ratio_trend,
    compute_daily_active_users,
)
from inkledger.plans.reports.coverage import format_coverage_report, user_coverage
from inkledger.plans.reports.publishing import (
    TOTAL_COLUMNS,
    build_publishing_summary,
    week_comparison,
)
from inkledger.plans.reports.revenue import (
    detect_revenue_deltas,
    revenue_overview,
    compute_traffic_share,
)
from inkledger.plans.reports.traffic import summarize_weekly_traffic
from tests.support import DAY, assert_rows_equal, make_df, records, collect_rows, table

SETTLEMENTS = records(
    "dt user_id level fc_level amount pv pc_pv wap_pv app_pv",
    ("20240122", 1, 1, "a", "200.00", 100, 50, 30, 20),
    ("20240122", 1, 1, "b", "100.00", 100, 10, 10, 60),
    ("20240122", 2, 3, "c", "400.00", 0, 0, 0, 0),
    ("20240122", 3, 3, "d", "299.99", 10, 10, 0, 0),
    ("20240122", 4, 3, "a", "20.00", 10, 0, 10, 0),
    ("20240122", 4, 3, None, "-119.99", 10, 0, 0, 10),
    ("20240121", 1, 1, "a", "50.00", 40, 10, 10, 20),
    ("20240121", 2, 3, "c", "150.01", 5, 5, 0, 0),
    ("20240120", 4, 3, "a", "-5.00", 1, 1, 0, 0),
    ("20240115", 1, 1, "b", "10.00", 1, 1, 0, 0),
    ("20240114", 1, 1, "b", "99.00", 1, 1, 0, 0),
)

# 20240106 is a Saturday; the other two days are Mondays.
SNAPSHOTS = records(
    "dt user_id level audit_status user_active_state mobile fc_level pv published_paper_num",
    ("20240101", 1, 1, "3", "yes", "000000", "a", 80, 2),
    ("20240101", 1, 1, "3", "yes", "000000", "b", 40, 1),
    ("20240106", 1, 1, "3", "yes", "000000", "a", 40, 5),
    ("20240106", 2, 3, "3", "no", "00000", "c", 0, 0),
    ("20240108", 2, 3, "3", "no", "00000", "c", 0, 0),
    ("20240108", 3, 2, None, "yes", None, "d", 16, 4),
    ("20240108", 4, 4, None, "yes", "000000", "a", 8, 2),
    ("20240108", 5, 3, "6", "yes", None, "b", 8, 1),
)


@pytest.fixture(scope="module")
def earnings(spark):
    return table(
        spark,
        "earnings",
        [row | {"passport": f"p{row['user_id']}"} for row in SETTLEMENTS],
    )


@pytest.fixture(scope="module")
def activity(spark):
    return table(spark, "activity", SNAPSHOTS)


@pytest.fixture(scope="module")
def qualified(spark):
    return table(
        spark, "qualified_activity", [row for row in SNAPSHOTS if row["audit_status"]]
    )


def test_high_earners_use_inclusive_threshold_and_sort_descending(earnings):
    report_df = compute_traffic_share(earnings, "20240122")
    assert collect_rows(
        report_df,
        "passport",
        "base_amount",
        "pc_pv_ratio",
        "wap_pv_ratio",
        "app_pv_ratio",
    ) == [
        ("p2", 400, None, None, None),
        ("p1", 300, 0.3, 0.2, 0.4),
    ]


def test_alert_fires_at_threshold_but_not_below(earnings):
    alerts_df = detect_revenue_deltas(earnings, "20240122")
    delta_columns = ["amount_sub", "pv_sub", "pv_pc_sub", "pv_wap_pv", "pv_app_sub"]
    assert collect_rows(alerts_df, "passport", *delta_columns) == [
        ("p1", 250, 160, 50, 30, 60)
    ]
    assert detect_revenue_deltas(earnings, "20240122", offset_days=0).isEmpty()


def test_same_day_alert_self_join_is_symmetric_and_excludes_null_passports(spark):
    rows = records(
        "passport level amount",
        ("", 1, 10),
        ("", 2, 260),
        (None, 1, 10),
        (None, 2, 900),
    )
    alerts_df = detect_revenue_deltas(
        table(spark, "earnings", rows), DAY, offset_days=0
    )
    assert_rows_equal(
        alerts_df.select("level", "t_amount", "y_amount"), [(1, 10, 260), (2, 260, 10)]
    )


def test_overview_spans_eight_days_and_drops_days_without_earners(earnings):
    metrics_by_day = {
        row[0]: row[1:] for row in collect_rows(revenue_overview(earnings, "20240122"))
    }
    assert sorted(metrics_by_day) == ["20240115", "20240121", "20240122"]
    assert metrics_by_day["20240122"][:6] == (
        900,
        220,
        100,
        400,
        Decimal("299.99"),
        Decimal("999.99"),
    )
    assert metrics_by_day["20240122"][-1] == pytest.approx(1.1111)


def test_top10_amount_sums_only_ten_users_on_ties(spark):
    rows = [
        {"user_id": user_id, "amount": max(100 - 10 * user_id, 20)}
        for user_id in range(12)
    ]
    assert collect_rows(
        revenue_overview(table(spark, "earnings", rows), DAY), "top10_amount"
    ) == [(560,)]


def test_coverage_divides_by_day_of_month(spark):
    tiered_df = table(spark, "tiered_activity", SNAPSHOTS)
    columns = [
        "audit_status",
        "total_user_num",
        "ad_active_num",
        "average_pv",
        "average_paper_num",
    ]
    assert_rows_equal(
        user_coverage(tiered_df, "20240108").select(columns),
        [
            ("3", 2, 0.25, 20.0, 1.0),
            ("头部", 1, 0.125, 2.0, 0.5),
            ("6", 1, 0.125, 1.0, 0.125),
        ],
    )
    assert collect_rows(user_coverage(tiered_df, "20240101"), *columns) == [
        ("3", 1, 1.0, 120.0, 3.0)
    ]


def test_coverage_report_deduplicates_before_mapping_labels(spark):
    rows = [
        ("3", 2, DAY),
        ("3", 2, DAY),
        ("6", 1, DAY),
        ("x", 1, DAY),
        ("1", 9, "20181014"),
    ]
    coverage_df = make_df(
        spark, "audit_status string, total_user_num long, dt string", rows
    )
    assert_rows_equal(
        format_coverage_report(coverage_df, DAY),
        [("本月通过用户", 2), (None, 1), (None, 1)],
    )


def test_active_ratio_sorts_by_date_descending_and_drops_inactive_days(activity):
    trend_df = compute_active_ratio_trend(activity, "20240101", "20240108")
    assert collect_rows(trend_df) == [("20240106", 1, 2, 0.5), ("20240101", 1, 1, 1.0)]
    assert collect_rows(compute_daily_active_users(activity, "20240108")) == [
        ("20240106", 1, 0.5),
        ("20240101", 1, 1.0),
    ]


def test_weekly_traffic_counts_rows_and_splits_articles_by_day_type(qualified):
    count_columns = ["media_num", "active_media_num", "content_num"]
    day_type_columns = ["workday_paper_total_num", "week_flagend_paper_total_num"]
    assert_rows_equal(
        summarize_weekly_traffic(qualified, "20240108").select(
            "level", "audit_status", *count_columns, *day_type_columns
        ),
        [(1, "3", 3, 3, 8, 3, 5), (3, "3", 2, 0, 0, 0, 0), (3, "6", 1, 1, 1, 1, 0)],
    )


def test_publishing_summary_empty_cohort_average_is_null_except_for_removed_users(
    activity, qualified
):
    assert_rows_equal(
        build_publishing_summary(
            activity, qualified, ["20240108", "20240101", "20231201"]
        ),
        [
            (15, 10, 8, 3.0, 5.0, 8.0, 3.0, 4.0, 0.0, 3.0, "20240108"),
            (3, 3, 3, 3.0, 3.0, 3.0, 3.0, 3.0, 0.0, None, "20240101"),
            (None,) * 8 + (0.0, None, "20231201"),
        ],
    )


def test_week_comparison_omits_missing_weeks(activity, qualified):
    summary_df = build_publishing_summary(activity, qualified, ["20240108"])
    assert collect_rows(week_comparison(summary_df, "20240108", TOTAL_COLUMNS)) == [
        ("本周", 15, 10, 8)
    ]
    assert collect_rows(week_comparison(summary_df, "20240115", TOTAL_COLUMNS)) == [
        ("上周", 15, 10, 8)
    ]

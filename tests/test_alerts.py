"""Boundary tests for data quality and risk alerts. All logins are synthetic."""

from inkledger.dates import add_days
from inkledger.plans.quality.drift import detect_missing_value_drift
from inkledger.plans.quality.reconcile import find_unpaid_traffic
from inkledger.plans.risk.enforcement import find_unapproved_earnings
from inkledger.plans.risk.sudden_changes import (
    detect_device_mix_shifts,
    detect_revenue_spikes,
    detect_revenue_swings,
)
from tests.support import DAY, assert_rows_equal, records, collect_rows, table


def days_ago(days: int) -> str:
    return add_days(DAY, -days)


def test_missing_value_drift_alerts_once_and_ignores_low_volume_days(spark):
    amounts = {
        days_ago(3): [1] * 50,
        days_ago(2): [None] * 50,
        days_ago(1): [1] * 50,
        DAY: [None] * 2,
    }
    rows = [
        {"user_id": 1, "dt": dt, "amount": amount}
        for dt in amounts
        for amount in amounts[dt]
    ]
    alerts_df = detect_missing_value_drift(
        {"penalties": table(spark, "penalties", rows)}
    ).where("is_alert")
    assert collect_rows(alerts_df) == [
        ("penalties", "amount", days_ago(2), 50, 1.0, 0.0, True)
    ]


def test_zero_amount_counts_as_settled_but_null_amount_does_not(spark):
    activity = [
        {"user_id": user_id, "audit_status": "3", "fc_level": "a", "pv": 10}
        for user_id in (1, 2, 3)
    ]
    activity.append({"user_id": 4, "audit_status": "2", "fc_level": "a", "pv": 10})
    earnings_df = table(spark, "earnings", records("user_id amount", (1, 0), (2, None)))
    assert_rows_equal(
        find_unpaid_traffic(earnings_df, table(spark, "tiered_activity", activity)),
        [(2, DAY, 10, 0), (3, DAY, 10, 0)],
    )


def test_approval_does_not_apply_retroactively(spark):
    earnings = records(
        "user_id dt amount", (1, days_ago(400), 5), (1, days_ago(2), 5), (1, DAY, 5)
    )
    snapshots = records(
        "user_id dt audit_status",
        (1, days_ago(300), "03"),
        (1, days_ago(1), "3"),
        (1, days_ago(1), "5"),
    )
    unapproved_df = find_unapproved_earnings(
        table(spark, "earnings", earnings), table(spark, "activity", snapshots)
    )
    assert_rows_equal(
        unapproved_df,
        [(1, days_ago(400), 5, None, None), (1, days_ago(2), 5, days_ago(300), "03")],
    )


def test_spike_baseline_is_lower_median_of_previous_seven_days(spark):
    history = [(days_ago(8), 290), (days_ago(7), 100), (days_ago(1), 200)]
    rows = [(1, *day) for day in [*history, (DAY, 300)]] + [
        (2, *day) for day in [*history, (DAY, 299.99)]
    ]
    spikes_df = detect_revenue_spikes(
        table(spark, "earnings", records("user_id dt amount", *rows, (3, DAY, 900)))
    )
    assert collect_rows(spikes_df) == [(1, DAY, 300, 100, 2, 200)]


def test_detects_device_mix_shift_at_exact_threshold_without_float_error(spark):
    assert 35 / 100 - 10 / 100 < 0.25
    rows = records(
        "user_id dt amount pv pc_pv",
        (1, days_ago(1), 1, 100, 10),
        (1, DAY, 300, 100, 35),
    )
    assert collect_rows(detect_device_mix_shifts(table(spark, "earnings", rows))) == [
        (1, DAY, "pc", 300, 0.35, 0.1)
    ]


def test_revenue_swings_are_not_flagged_on_first_date_or_after_last_date(spark):
    rows = records(
        "passport dt amount",
        ("login", days_ago(3), 250),
        ("login", DAY, 300),
        (None, days_ago(1), 900),
    )
    swings_df = detect_revenue_swings(table(spark, "earnings", rows))
    assert_rows_equal(
        swings_df.select("dt", "amount_change", "kind"),
        [(days_ago(2), -250, "vanished"), (DAY, 300, "appeared")],
    )

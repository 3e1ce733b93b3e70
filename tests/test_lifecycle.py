"""Tests for applications, statuses and tenure, using small inputs with hand-computed expected results."""

from inkledger.dates import add_days
from inkledger.plans.lifecycle.applications import (
    compute_audit_backlog,
    compute_audit_turnaround,
)
from inkledger.plans.lifecycle.recruitment import find_recruitment_candidates
from inkledger.plans.lifecycle.statuses import build_status_history, project_status_mix
from inkledger.plans.lifecycle.tenure import estimate_approval_tenure
from tests.support import DAY, assert_rows_equal, records, collect_rows, table


def day(offset: int) -> str:
    return add_days("20180930", offset)


def make_user_stat_df(spark, *events: tuple[int, int, str]):
    rows = [
        {"user_id": user, "dt": day(offset), f"if_{event}": 1}
        for user, offset, event in events
    ]
    return table(spark, "user_stat", rows)


def make_activity_df(spark, *snapshots: tuple[int, int, str | None]):
    rows = [
        {"user_id": user, "dt": day(offset), "audit_status": status}
        for user, offset, status in snapshots
    ]
    return table(spark, "activity", rows)


def test_applications_stay_in_backlog_until_decided_on_later_day(spark):
    applications = make_user_stat_df(
        spark, (1, 1, "apply"), (1, 2, "apply"), (2, 2, "apply")
    )
    decisions = make_activity_df(
        spark, (1, 1, "4"), (1, 3, "4"), (1, 3, "3"), (2, 4, "03")
    )
    assert_rows_equal(
        compute_audit_turnaround(applications, decisions),
        [
            (1, day(1), day(3), "approved", 2),
            (1, day(2), day(3), "approved", 1),
            (2, day(2), None, "pending", None),
        ],
    )
    assert collect_rows(
        compute_audit_backlog(applications, decisions).orderBy("dt")
    ) == [
        (day(1), 1, 0, 1, 0.0, 0),
        (day(2), 2, 0, 3, 1 / 3, 1),
        (day(3), 0, 2, 1, 1.0, 1),
        (day(4), 0, 0, 1, 2.0, 2),
    ]


def test_missing_days_and_malformed_codes_do_not_end_status_period(spark):
    snapshots = make_activity_df(
        spark,
        (1, 1, None),
        (1, 2, "2"),
        (1, 2, "3"),
        (1, 3, "x"),
        (1, 4, "0"),
        (1, 90, "3"),
    )
    assert_rows_equal(
        build_status_history(snapshots),
        [(1, "0", day(1), day(2), 1), (1, "3", day(2), None, 2)],
    )


def test_status_projection_applies_daily_transition_probabilities(spark):
    snapshots = make_activity_df(
        spark, (1, 1, "2"), (1, 2, "2"), (2, 1, "2"), (2, 2, "3")
    )
    projected = project_status_mix(snapshots, days=2).where("expected_users > 0")
    assert_rows_equal(
        projected, [(1, "2", 0.5), (1, "3", 1.5), (2, "2", 0.25), (2, "3", 1.75)]
    )


def test_tenure_censors_recent_members_at_end_of_follow_up(spark):
    approvals = [(1, 1, "access"), (2, 1, "access"), (3, 1, "access"), (4, 8, "access")]
    exits = [
        (1, 2, "quit"),
        (2, 6, "quit"),
        (2, 6, "punish"),
        (4, 3, "quit"),
        (1, 10, "punish"),
    ]
    assert_rows_equal(
        estimate_approval_tenure(make_user_stat_df(spark, *approvals, *exits)).drop(
            "month_key"
        ),
        [
            (1, 1, 0, 4, 0.75),
            (2, 0, 0, 3, 0.75),
            (5, 0, 1, 2, 0.375),
            (9, 0, 0, 1, 0.375),
        ],
    )


def test_recruitment_candidates_are_filtered_by_latest_status_and_priced_by_tier(spark):
    earnings = records("fc_level pv amount", ("a", 100, 50), ("b", 100, 25))
    snapshots = records(
        "user_id dt audit_status fc_level pv",
        (1, day(1), "1", "b", 12),
        (2, day(1), "4", "a", 8),
        (2, day(2), "1", "c", 1),
        (3, day(1), "1", "a", 99),
        (3, day(2), "2", "a", 99),
        (4, day(1), "1", "a", 99),
        (4, day(1), None, "a", 99),
        (5, day(1), "1", "a", 0),
    )
    candidates = find_recruitment_candidates(
        table(spark, "tiered_activity", snapshots),
        table(spark, "earnings", earnings),
        DAY,
    )
    assert collect_rows(candidates, "user_id", "pv", "forgone_amount") == [
        (2, 9, 4.0),
        (1, 12, 3.0),
    ]

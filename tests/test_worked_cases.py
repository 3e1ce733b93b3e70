"""Test jobs on small inputs against hand-computed results. The phone numbers are synthetic.

October 2018 starts on a Monday, so its weeks begin on the 1st, 8th, 15th and 22nd.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from inkledger.jobs import discover_jobs
from tests.support import (
    DAY,
    assert_rows_equal,
    load_time_after,
    records,
    collect_rows,
    write_inputs,
)

JOBS = discover_jobs()
OCT = [None, *(f"201810{day:02d}" for day in range(1, 32))]


def application_funnel():
    """Approvals before application and earnings before approval are ignored; same-day events count."""
    user_stat = records(
        "user_id dt if_apply if_access if_quit",
        *[
            (1, OCT[1], 1, 0, 1),
            (1, OCT[3], 0, 1, 0),
            (1, OCT[9], 1, 0, 0),
            (2, OCT[7], 1, 1, 1),
        ],
        *[(3, OCT[7], 0, 1, 0), (3, OCT[8], 1, 0, 1), (None, OCT[1], 1, 1, 0)],
    )
    earnings = records(
        "user_id dt amount",
        (1, OCT[2], 5),
        (1, OCT[3], 0),
        (1, OCT[6], 5),
        (2, OCT[7], 1),
        (3, DAY, 1),
    )
    return {"user_stat": user_stat, "earnings": earnings}, [
        (OCT[1], 2, 2, 2, 1, 2.5),
        (OCT[8], 1, 0, 0, 0, None),
    ]


def approval_retention():
    """Publishers returning after an inactive week count as retained; cohorts after the last activity are omitted."""
    user_stat = records(
        "user_id dt if_access",
        (1, OCT[7], 1),
        (1, OCT[8], 1),
        (2, OCT[1], 1),
        (3, OCT[22], 1),
    )
    activity_rows = [(1, OCT[1], 1), (2, OCT[7], 3), (1, OCT[8], 0), (1, OCT[21], 2)]
    activity = records("user_id dt published_paper_num", *activity_rows)
    expected = [(OCT[1], 0, 2, 2, 1.0), (OCT[1], 1, 2, 0, 0.0), (OCT[1], 2, 2, 1, 0.5)]
    return {"user_stat": user_stat, "activity": activity}, expected


def audit_status_transitions():
    """A null status is treated as 0, each day uses its highest code, and malformed codes and date gaps are skipped."""
    activity = records(
        "user_id dt audit_status",
        *[
            (1, OCT[1], None),
            (1, OCT[2], "2"),
            (1, OCT[9], "2"),
            (1, OCT[9], "3"),
            (1, OCT[10], "3"),
        ],
        *[
            (2, OCT[1], "2"),
            (2, OCT[5], "03"),
            (2, OCT[9], "4"),
            (None, OCT[1], "1"),
            (None, OCT[2], "2"),
        ],
    )
    return {"activity": activity}, [
        (OCT[2], "0", "2", 1, 1.0),
        (OCT[9], "2", "3", 1, 0.5),
        (OCT[9], "2", "4", 1, 0.5),
    ]


def cumulative_approved_active_ratio():
    """A publisher stays approved regardless of later status changes or days without a row."""
    activity = records(
        "user_id dt audit_status user_active_state",
        *[
            (1, OCT[1], "2", "yes"),
            (1, OCT[2], "3", "no"),
            (2, OCT[2], "3", "YES"),
            *[(1, OCT[4], "7", "yes")] * 2,
        ],
    )
    return {"activity": activity}, [
        (OCT[1], 0, 0, 0, None),
        (OCT[2], 2, 2, 0, 0.0),
        (OCT[4], 0, 2, 1, 0.5),
    ]


def daily_active_change():
    """A publisher must be approved and active in the same row, and a missing calendar day breaks retention."""
    active_rows = [
        (user, OCT[day], "3", "yes")
        for user, day in ((1, 1), (2, 1), (1, 2), (1, 4), (3, 4))
    ]
    activity = records(
        "user_id dt audit_status user_active_state",
        *active_rows,
        (2, OCT[2], "3", "no"),
        (2, OCT[2], "4", "yes"),
    )
    return {"activity": activity}, [
        (OCT[1], 2, 2, 0, 0, 0),
        (OCT[2], 1, 0, 1, 0, 1),
        (OCT[4], 2, 1, 0, 1, 0),
    ]


def publishing_streaks():
    """Streaks can span months, ties go to the earlier streak, and a current streak must reach the table's last day."""
    publishing_rows = [
        (1, dt, 1) for dt in ("20180930", OCT[1], OCT[3], OCT[4], OCT[4], OCT[6])
    ]
    activity = records(
        "user_id dt published_paper_num",
        *publishing_rows,
        (1, OCT[2], 0),
        (2, OCT[5], 9),
        (3, OCT[6], -1),
    )
    return {"activity": activity}, [
        (1, 5, 3, 2, "20180930", 1),
        (2, 1, 1, 1, OCT[5], 0),
    ]


def weekly_publisher_traffic():
    """The work calendar overrides the defaults, marking a Monday as a holiday and a Sunday as a workday."""
    rows = records(
        "user_id dt published_paper_num pv",
        *[
            (1, OCT[1], 1, 10),
            (1, OCT[5], 2, None),
            (None, OCT[6], 4, 5),
            (1, OCT[7], 8, 0),
            (2, OCT[7], 0, 1),
        ],
        (None, OCT[8], 3, 0),
    )
    calendar = records("dt is_workday", (OCT[1], 0), (OCT[7], 1))
    expected = [
        (OCT[1], None, None, 2, 1, 15, 10, 5, 16, 7.5),
        (OCT[8], None, None, 0, 0, 3, 3, 0, 0, None),
    ]
    return {"qualified_activity": rows, "work_calendar": calendar}, expected


def publishing_week_over_week():
    """Cohorts overlap, empty cohorts report zeros, and week-over-week metrics are null after a missing week."""
    activity = records(
        "user_id dt mobile level audit_status published_paper_num",
        *[(1, OCT[7], "000000", 3, "3", 4), (2, OCT[7], "00000", 1, None, 1)],
        *[(1, OCT[8], "000000", 2, "3", 6), (None, OCT[22], None, 1, "3", 2)],
    )
    expected_by_week = {
        OCT[1]: [
            (*counts, None, None, None) for counts in ((5, 2), (4, 1), (0, 0), (1, 1))
        ],
        OCT[8]: [
            (6, 1, 5, 1, 0.2),
            (6, 1, 4, 2, 0.5),
            (6, 1, 0, 6, None),
            (0, 0, 1, -1, -1.0),
        ],
        OCT[22]: [(2, 0, None, None, None), *[(0, 0, None, None, None)] * 3],
    }
    cohorts = ("dapan", "self_dapan", "self_head", "non_qualified")
    return {"activity": activity}, [
        (week, cohort, *row)
        for week in expected_by_week
        for cohort, row in zip(cohorts, expected_by_week[week])
    ]


def tier_migration():
    """Ties between tiers are broken alphabetically, and a publisher who skips a week is excluded."""
    rows = records(
        "user_id dt fc_level published_paper_num",
        *[
            (1, OCT[1], "b", 2),
            (1, OCT[7], "a", 2),
            (1, OCT[8], "c", 1),
            (1, OCT[8], "e", 9),
        ],
        *[
            (2, OCT[2], "a", 1),
            (2, OCT[14], "a", 1),
            (3, OCT[7], "a", 1),
            (3, OCT[9], "a", 0),
            (3, OCT[15], "b", 1),
        ],
    )
    return {"tiered_activity": rows}, [
        (OCT[8], "a", "a", 1, 0.5),
        (OCT[8], "a", "c", 1, 0.5),
    ]


def daily_top_earners():
    """An eleven-way tie excludes the highest user ID, and the previous rank uses only the prior calendar day."""
    tied_rows = [(user, OCT[1], 5) for user in (None, *range(1, 11))]
    earnings = records(
        "user_id dt amount",
        *tied_rows,
        (10, OCT[2], 7),
        (1, OCT[2], 3),
        (2, OCT[2], 0),
        (1, OCT[4], 1),
    )
    expected_first_day = [
        (OCT[1], user + 1, user or None, 5, None, 1) for user in range(10)
    ]
    expected_later_days = [
        (OCT[2], 1, 10, 7, None, 1),
        (OCT[2], 2, 1, 3, 2, 2),
        (OCT[4], 1, 1, 1, None, 3),
    ]
    return {"earnings": earnings}, expected_first_day + expected_later_days


def channel_revenue_overview():
    """Clawbacks can raise the top ten's revenue share above 1, and channels with no earners are omitted."""
    earner_rows = [(None, user, "a", user) for user in range(1, 12)]
    edge_case_rows = [
        (None, 12, "e", -14),
        ("tech", None, "b", 4),
        ("tech", 1, "c", -4),
        ("Tech", 1, "a", 0),
    ]
    earnings = records(
        "mp_channel_id_desc user_id fc_level amount", *earner_rows, *edge_case_rows
    )
    expected = [
        (DAY, None, 52, 66, 0, 0, 0, 11, 65, 1.25),
        (DAY, "tech", 0, 0, 4, -4, 0, 1, 4, None),
    ]
    return {"earnings": earnings}, expected


def penalty_effect():
    """The before and after windows each span exactly seven days and exclude the penalty date."""
    activity_rows = [
        (1, OCT[day], 2**i, 10 * 2**i) for i, day in enumerate((1, 2, 8, 9, 10, 16, 17))
    ]
    boundary_rows = [(2, OCT[day], 1) for day in (7, 10, 11)]
    penalties = records(
        "user_id dt amount", (1, OCT[9], 5), (1, OCT[9], None), *boundary_rows
    )
    expected = [
        (1, OCT[9], 5, 6, 48, 60, 480, True),
        *((2, OCT[day], 1, 0, 0, 0, 0, day == 10) for day in (7, 10, 11)),
    ]
    return {
        "tiered_activity": records("user_id dt published_paper_num pv", *activity_rows),
        "penalties": penalties,
    }, expected


def partition_arrival_audit():
    """Rows loaded two or more days after their partition date are late, and every table is reported for every day."""
    on_time_ts = load_time_after(OCT[1], hour=23)
    late_ts = load_time_after(OCT[1], 2, hour=0)
    penalties = records(
        "user_id dt loaded_at",
        (None, OCT[1], on_time_ts),
        (None, OCT[1], late_ts),
        (1, OCT[1], on_time_ts),
    )
    partition_stats = {
        ("penalties", OCT[1]): (3, 1, 2, 1, late_ts),
        ("activity", OCT[3]): (1, 0, 0, 0, load_time_after(OCT[3])),
    }
    table_names = (
        "earnings",
        "user_stat",
        "penalties",
        "activity",
        "tiered_activity",
        "qualified_activity",
    )
    expected = [
        (name, dt, *partition_stats.get((name, dt), (0, 0, 0, 0, None)))
        for name in table_names
        for dt in OCT[1:4]
    ]
    return {
        "penalties": penalties,
        "activity": records("user_id dt", (1, OCT[3])),
    }, expected


def reconcile_article_counts():
    """Counts are summed across tiers, nulls count as 0, and absence from only the qualified table is not a mismatch."""
    columns = "user_id published_paper_num"
    tables = {
        "activity": records(columns, (1, 3), (2, None), (3, 1), (None, 1)),
        "tiered_activity": records(columns, (1, 1), (1, 2), (2, 0)),
        "qualified_activity": records(columns, (2, -1), (4, 0)),
    }
    expected_missing = [
        (3, DAY, 1, None, None, "missing"),
        (4, DAY, None, None, 0, "missing"),
    ]
    return tables, [(2, DAY, 0, 0, -1, "different"), *expected_missing]


def reconcile_paid_views():
    """A mismatch is reported only when paid views exceed measured views in a known tier."""
    settlements = [
        (1, "a", 6, 2),
        (1, "a", 6, 2),
        (1, "b", 5, 1),
        (2, "a", 1, None),
        (2, "A", 9, 9),
    ]
    paid_views = records("user_id fc_level pv amount", *settlements)
    measured_views = records(
        "user_id fc_level pv", (1, "a", 11), (1, "b", 5), (3, "a", 7)
    )
    return {"earnings": paid_views, "tiered_activity": measured_views}, [
        (1, DAY, "a", 12, 11, 1, 4),
        (2, DAY, "a", 1, None, 1, 0),
    ]


def status_code_census():
    """Valid codes with padding, leading zeros or a zero fractional part are variants; invalid values parse to null."""
    parsed_codes = {"3": 3, " 03.00 ": 3, "3.": None, "8": None, "": None, None: None}
    tables = {
        "activity": [
            {"user_id": user, "audit_status": raw_code}
            for raw_code in parsed_codes
            for user in (1, 1, None)
        ],
        "qualified_activity": [{"audit_status": "7.0"}],
    }
    expected = [
        ("activity", raw_code, 3, 1, parsed_code, raw_code == " 03.00 ")
        for raw_code, parsed_code in parsed_codes.items()
    ]
    return tables, [*expected, ("qualified_activity", "7.0", 1, 0, 7, True)]


def backfill_audit_summary():
    """Flag counts and profit are null for a day that contains only a refund."""
    tables = {
        "user_stat": records(
            "if_apply if_noaudit if_access if_punish", (1, 2, 1, None), (1, 0, 0, 1)
        ),
        "earnings": records("user_id amount", (1, 10), (1, -4), (None, 5), (2, 0)),
        "penalties": records(
            "user_id dt amount", (1, DAY, 3), (2, DAY, None), (None, OCT[1], -2)
        ),
    }
    return tables, [
        (DAY, 2, 0, 1, 0, 1, 15, 1, 2, 3, 12),
        (OCT[1], *[None] * 6, 0, 0, -2, None),
    ]


def heavy_accounts():
    """Accounts with at least 0.5% of monthly views qualify; null accounts and negative view counts are excluded."""
    rows = [
        ("big", OCT[1], 992),
        ("", OCT[1], 2),
        ("", OCT[31], 3),
        ("small", DAY, 3),
        ("", DAY, -9),
        (None, DAY, 99),
    ]
    earnings = records("passport dt pv", *rows, ("small", "20180930", 1))
    return {"earnings": earnings}, [
        ("201810", "big", 992, 1000),
        ("201810", "", 5, 1000),
        ("201809", "small", 1, 1),
    ]


CASES = {
    name: build_case() for name, build_case in list(globals().items()) if name in JOBS
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future for each case's output rows. Jobs run concurrently as they mostly wait on inputs this small."""
    input_dirs = {
        name: write_inputs(tmp_path_factory.mktemp(name), **tables)
        for name, (tables, _) in CASES.items()
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda job_name: collect_rows(
                    JOBS[job_name](spark, input_dirs[job_name])
                ),
                name,
            )
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_hand_computed_result(results, name):
    assert_rows_equal(results[name].result(), CASES[name][1])


def test_earners_are_sorted_by_revenue_descending_with_nulls_last(
    spark, many_tasks, tmp_path
):
    expected = [
        *((user, 40 - user) for user in range(1, 30)),
        (30, 11),
        (31, -1),
        (0, None),
    ]
    data_dir = write_inputs(
        tmp_path, earnings=records("user_id amount", *expected[::-1])
    )
    assert collect_rows(JOBS["earners_by_revenue"](spark, data_dir)) == expected

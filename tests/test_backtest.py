"""Tests for backtesting alert precision and recall against subsequent penalties."""

from inkledger.plans.risk.backtest import build_scored_cases, backtest_thresholds
from tests.support import assert_rows_equal, records, table


def test_backtest_accumulates_cases_hits_and_publishers_by_descending_score(
    spark, many_tasks
):
    earnings = records(
        "user_id dt amount",
        *[(1, "20181001", 200), (1, "20181001", 200), (1, "20181002", 100)],
        *[(2, "20181001", 100), (2, "20181003", None), (2, "20181004", 900)],
        (None, "20181010", 5000),
    )
    # Publisher 1 is penalized eight days after their first case and seven days after the second.
    penalties = records(
        "user_id dt amount",
        (1, "20181009", 1),
        (2, "20181001", 1),
        (2, "20181002", 0),
        (2, "20181010", 1),
    )
    cases_df = build_scored_cases(
        table(spark, "earnings", earnings), table(spark, "penalties", penalties)
    )
    assert_rows_equal(
        backtest_thresholds(cases_df),
        [
            ("high_earner", 400, 1, 0, 1, 0.0, 0.0),
            ("high_earner", 300, 1, 0, 1, 0.0, 0.0),
            ("high_earner", 100, 3, 1, 2, 1 / 3, 0.5),
            ("revenue_delta", 300, 1, 1, 1, 1.0, 0.5),
            ("revenue_delta", 250, 1, 1, 1, 1.0, 0.5),
        ],
    )

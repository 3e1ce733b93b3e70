"""Tests for reconciling redelivered data against settled earnings."""

from inkledger.plans.ingest.adjustments import (
    CHANGES_SCHEMA,
    run_redelivery_adjustments,
)
from inkledger.sources.tables import PartitionedTable
from tests.support import DAY, assert_rows_equal, records, write_inputs


def line(user_id: object, amount: str, pv: int, dt: str = DAY) -> str:
    return "\t".join([str(user_id), *["NULL"] * 6, amount, str(pv), *["NULL"] * 3, dt])


def test_matches_duplicates_one_to_one_on_delivered_dates_only(spark, tmp_path):
    earnings = records(
        "user_id dt amount pv",
        *[(1, DAY, 5, 10)] * 3,
        *[(2, DAY, 7, 1), (3, DAY, 9, 2), (None, DAY, None, 4), (1, "20181014", 99, 9)],
    )
    valid_lines = [
        line(1, "5.0", 10),
        line(1, "6", 11),
        line("02", "7.00", 1),
        *[line("NULL", "NULL", 4)] * 3,
    ]
    delivered_lines = [
        *valid_lines,
        line(4, "1", 1, "20181016"),
        line(1, "bad", 9, "20181014"),
    ]
    line_rows = [
        {"line_id": line_id, "file_name": "a", "line": text}
        for line_id, text in enumerate(delivered_lines)
    ]
    data_dir = write_inputs(tmp_path / "in", earnings=earnings, earning_lines=line_rows)
    assert_rows_equal(
        run_redelivery_adjustments(spark, data_dir, str(tmp_path)),
        [
            (1, DAY, 1, 2, 1, 15, 11, -4, -9),
            (3, DAY, 0, 1, 0, 9, 0, -9, -2),
            (None, DAY, 1, 0, 2, 0, 0, 0, 8),
            (4, "20181016", 0, 0, 1, 0, 1, 1, 1),
        ],
    )
    changes_df = PartitionedTable(
        spark, f"{tmp_path}/redelivery_changes", CHANGES_SCHEMA
    ).read()
    assert_rows_equal(
        changes_df.select("change", "copies", "user_id", "pv"),
        [
            ("removed", 2, 1, 10),
            ("added", 1, 1, 11),
            ("removed", 1, 3, 2),
            ("added", 2, None, 4),
            ("added", 1, 4, 1),
        ],
    )

"""Tests for the operators against brute-force references, covering hot keys, ties and nulls across many partitions."""

import random
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from inkledger.dates import add_days
from inkledger.functions.days import day_key
from inkledger.operators import distant_pairs, filters, skew
from inkledger.operators.aggregation import cube_with_distinct
from inkledger.operators.combine import left_join_optional_summary, merge_summaries
from inkledger.operators.distant_pairs import join_distant_snapshots
from inkledger.operators.ranking import running_totals, top_n_per_group
from inkledger.operators.skew import salted_join, with_group_totals
from inkledger.operators.timelines import (
    aggregate_daily_flags,
    join_as_of,
    next_non_null_value,
    count_rolling_distinct,
)
from inkledger.operators.workdays import add_workday_flag
from tests.support import assert_rows_equal, make_df, collect_rows, settings

pytestmark = pytest.mark.usefixtures("many_tasks")


def max_partition_fraction(df) -> float:
    sizes = [
        count
        for _, count in collect_rows(
            df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
        )
    ]
    return max(sizes) / sum(sizes)


def test_date_range_scans_have_inclusive_bounds(spark):
    days = make_df(spark, "dt string", [(add_days("20240220", n),) for n in range(20)])

    def get_date_bounds(df) -> tuple:
        return tuple(df.agg(F.min("dt"), F.max("dt")).first())

    assert get_date_bounds(filters.scan_trailing_window(days, "20240303")) == (
        "20240225",
        "20240303",
    )
    assert get_date_bounds(filters.scan_month_to_date(days, "20240303")) == (
        "20240301",
        "20240303",
    )
    assert get_date_bounds(filters.scan_offset_day(days, "20240301", -1)) == (
        "20240229",
        "20240229",
    )
    with pytest.raises(ValueError):
        filters.scan_date_range(days, "20240230", "20240301")


def test_calendar_overrides_the_weekday_rule(spark):
    days = make_df(
        spark, "dt string", [("20240105",), ("20240106",), ("20240107",), ("20240108",)]
    )
    calendar = make_df(
        spark, "dt string, is_workday int", [("20240106", 1), ("20240108", 0)]
    )
    assert [flag for _, flag in sorted(collect_rows(add_workday_flag(days)))] == [
        1,
        0,
        0,
        1,
    ]
    assert [
        flag for _, flag in sorted(collect_rows(add_workday_flag(days, calendar)))
    ] == [1, 1, 0, 0]


def test_summary_joins_match_null_keys_and_handle_missing_side(spark):
    left = make_df(spark, "k int, a int", [(1, 10), (None, 20)])
    right = make_df(spark, "k int, b int", [(None, 2), (3, 3)])
    assert_rows_equal(
        merge_summaries([left, right], ["k"]),
        [(1, 10, None), (None, 20, 2), (3, None, 3)],
    )
    left_only = left_join_optional_summary(
        left.agg(F.sum("a").alias("a")), right.where("k = 9").drop("k"), [], {"b": 0}
    )
    assert collect_rows(left_only) == [(30, 0)]


def test_cube_with_distinct_matches_built_in_cube(spark):
    rng = random.Random(1)
    rows = [[rng.choice([None, 1, 2, 3]) for _ in range(4)] for _ in range(200)]
    df = make_df(spark, "id int, a int, b int, n long", rows)
    expected = df.cube("a", "b").agg(
        F.grouping_id().alias("subset"),
        F.count_distinct("id").alias("ids"),
        F.sum("n").alias("n"),
    )
    assert_rows_equal(
        cube_with_distinct(df, ["a", "b"], "id", ["n"]),
        collect_rows(expected, "subset", "a", "b", "ids", "n"),
    )


@pytest.fixture(scope="module")
def scores() -> list[tuple]:
    """Return skewed (group, id, value) rows, with one dominant group and mostly tied values."""
    rng = random.Random(2)
    return [
        (rng.choice(["hot"] * 8 + ["cold", None]), n, rng.choice([5, 5, 5, n % 40]))
        for n in range(3000)
    ]


def rank_within_group(scores: list[tuple], group: str | None) -> list[tuple]:
    return sorted(
        (row for row in scores if row[0] == group), key=lambda row: (-row[2], row[1])
    )


def test_running_totals_accumulate_across_partitions(spark, scores):
    df = make_df(spark, "group string, id int, value int", scores)
    totals = running_totals(
        df, ["group"], [F.desc("value"), "id"], {"sum": F.col("value")}
    )
    expected = []
    for group in ("hot", "cold", None):
        prefix_sums = list(
            accumulate(value for _, _, value in rank_within_group(scores, group))
        )
        expected += [
            (*row, total, prefix_sums[-1])
            for row, total in zip(rank_within_group(scores, group), prefix_sums)
        ]
    assert_rows_equal(totals, expected)


@pytest.mark.parametrize("n", [10, 1500])
def test_top_n_per_group_matches_brute_force_for_small_and_large_n(spark, scores, n):
    df = make_df(spark, "group string, id int, value int", scores)
    groups = ("hot", "cold", None)
    expected = [
        (*row, rank)
        for group in groups
        for rank, row in enumerate(rank_within_group(scores, group)[:n], 1)
    ]
    assert_rows_equal(
        top_n_per_group(df, ["group"], [F.desc("value"), "id"], n), expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("few_rows", [None, 3])
def test_salted_join_matches_unsalted_join(spark, scores, how, few_rows):
    large_df = make_df(spark, "group string, id int, value int", scores)
    small_df = make_df(
        spark, "group string, tag int", [("hot", 1), ("hot", 2), (None, 3)]
    )
    assert_rows_equal(
        salted_join(large_df, small_df, ["group"], ["id"], how, few_rows),
        collect_rows(large_df.join(small_df, "group", how)),
    )


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(20_000).withColumn(
        "key", F.when(F.col("id") % 10 > 0, -1).otherwise(F.col("id"))
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 24}):
        totals = with_group_totals(df, ["key"], ["id"], {"size": (F.sum, F.lit(1))})
        assert_rows_equal(totals.groupBy("size").count(), [(1, 2000), (18_000, 18_000)])
        assert max_partition_fraction(totals) < 0.2
        assert (
            max_partition_fraction(
                salted_join(df, df.select("key").distinct(), ["key"], ["id"])
            )
            < 0.2
        )
        assert (
            max_partition_fraction(
                running_totals(df, ["key"], ["id"], {"position": F.lit(1)})
            )
            < 0.3
        )


@pytest.mark.parametrize(
    ("gap", "broadcast_rows"), [(250, skew.BROADCAST_ROWS), (Decimal("0.01"), 0)]
)
def test_distant_pairs_match_brute_force(spark, monkeypatch, gap, broadcast_rows):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(distant_pairs, "DIRECT_JOIN_ROWS", 64)
    rng = random.Random(3)
    amounts = [
        None,
        *map(
            Decimal,
            ["-250", "0", "0", "0", "0", "0.01", "249.99", "250", "250.01", "500"],
        ),
    ]

    def make_snapshot() -> list[tuple]:
        keys = ["crowded"] * 3 * distant_pairs.DIRECT_JOIN_ROWS + [
            rng.choice([None, *"abcdefgh"]) for _ in range(30)
        ]
        return [(key, rng.choice(amounts), rng.randrange(3)) for key in keys]

    today = make_snapshot()
    yesterday = make_snapshot()
    dfs = (
        make_df(spark, "key string, amount decimal(28,2), views int", rows)
        for rows in (today, yesterday)
    )
    expected = [
        (*curr, *prev[1:])
        for curr in today
        for prev in yesterday
        if None not in (curr[0], curr[1], prev[1])
        and curr[0] == prev[0]
        and abs(curr[1] - prev[1]) >= gap
    ]
    assert_rows_equal(
        join_distant_snapshots(*dfs, "key", ["amount", "views"], gap), expected
    )


def test_distant_pairs_on_hot_key_scale_with_output_size(spark):
    num_rows = 200_000
    amount = F.when(F.col("id") == 0, 1000).otherwise(F.col("id") % 200)
    snapshot = spark.range(num_rows).select(
        F.lit("").alias("key"), amount.alias("amount"), "id"
    )
    assert join_distant_snapshots(
        snapshot, snapshot, "key", ["amount"], 250
    ).count() == 2 * (num_rows - 1)


def test_as_of_join_includes_same_day_and_next_non_null_value_excludes_it(spark):
    events = make_df(spark, "id int, day int", [(1, 1), (1, 5), (1, 7), (1, 9), (2, 5)])
    facts = make_df(
        spark, "id int, day int, note string", [(1, 5, "first"), (1, 9, "second")]
    )
    as_of_df = join_as_of(events, facts, "id", ["note"]).withColumn(
        "note", F.col("fact.note")
    )
    next_value_df = events.join(facts, ["id", "day"], "left").withColumn(
        "note", next_non_null_value(F.col("note"), "id")
    )

    def collect_notes(df) -> list:
        return [note for (note,) in collect_rows(df.orderBy("id", "day"), "note")]

    assert collect_notes(as_of_df) == [None, "first", "first", "second", None]
    assert collect_notes(next_value_df) == ["first", "second", "second", None, None]


@pytest.fixture(scope="module")
def visits() -> list[tuple]:
    """Return (id, day offset, flag) rows spanning enough days to fill several bitsets."""
    rng = random.Random(4)
    return [
        (
            rng.choice([None, *range(12)]),
            rng.randrange(200),
            rng.choice([True, False, None]),
        )
        for _ in range(600)
    ]


def make_visits_df(spark, visits: list[tuple], origin: str):
    rows = [
        (visitor_id, add_days(origin, day), paid) for visitor_id, day, paid in visits
    ]
    return make_df(spark, "id int, dt string, paid boolean", rows)


@pytest.mark.parametrize("origin", ["20240201", "19691001"])
def test_aggregate_daily_flags_matches_group_by(spark, visits, origin):
    df = make_visits_df(spark, visits, origin)
    paid = F.col("paid")
    daily_flags = aggregate_daily_flags(df, "id", {"paid": paid, "free": ~paid})
    expected = df.dropna().groupBy("id", "dt").agg(F.bool_or(paid), F.bool_or(~paid))
    assert_rows_equal(
        daily_flags.select("id", day_key("day"), "paid", "free"), collect_rows(expected)
    )


@pytest.mark.parametrize(("origin", "longest"), [("20240201", 9), ("19691001", 150)])
def test_rolling_distinct_counts_match_brute_force(spark, visits, origin, longest):
    windows = {"all": (F.lit(True), longest), "payers": (F.col("paid"), 2)}
    counts = count_rolling_distinct(
        make_visits_df(spark, visits, origin), "id", windows
    )

    def count_visitors(end: int, lookback: int, only_paid: bool) -> int:
        return len(
            {
                visitor_id
                for visitor_id, day, paid in visits
                if 0 <= end - day <= lookback and (paid or not only_paid)
            }
            - {None}
        )

    expected = [
        (
            add_days(origin, end),
            count_visitors(end, longest, False),
            count_visitors(end, 2, True),
        )
        for end in range(400)
    ]
    assert_rows_equal(counts, [row for row in expected if row[1]])

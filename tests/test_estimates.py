"""Tests comparing estimates with exact results, including inputs too large for sketches to retain every value."""

import math
from bisect import bisect_left, bisect_right
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from inkledger.plans.estimates import earnings, publishers
from inkledger.sources.inputs import read_input
from tests.support import (
    assert_rows_equal,
    query_duckdb_rows,
    records,
    collect_rows,
    table,
)


@pytest.fixture(params=["sample", "messy"])
def data_dir(request, sample_data, messy_data) -> str:
    return str(sample_data / "sf0.1") if request.param == "sample" else messy_data


def test_coverage_estimates_are_within_tolerance_for_each_day_and_status(
    spark, data_dir
):
    exact_sql = """
        SELECT r.dt, audit_status, count(DISTINCT user_id)
        FROM (SELECT DISTINCT dt FROM tiered_activity) r JOIN tiered_activity t ON t.dt[:6] = r.dt[:6] AND t.dt <= r.dt
        WHERE user_id IS NOT NULL AND (audit_status IS NOT NULL OR level IN (1, 2)) GROUP BY ALL"""
    expected = {
        (dt, status): user_count
        for dt, status, user_count in query_duckdb_rows(data_dir, exact_sql)
    }
    estimates = collect_rows(publishers.run_approx_user_coverage(spark, data_dir))
    assert_rows_equal([row[:2] for row in estimates], expected)
    assert all(
        abs(user_count - expected[dt, status]) <= max(2, 0.03 * expected[dt, status])
        for dt, status, user_count in estimates
    )


def test_overlap_estimates_are_within_tolerance_for_each_month_and_tier_pair(
    spark, data_dir
):
    authors_sql = "SELECT DISTINCT dt[:6], fc_level, if(published_paper_num > 0, user_id, NULL) FROM tiered_activity"
    rows = query_duckdb_rows(data_dir, authors_sql)
    authors = {(month, tier): set() for month, _, _ in rows for tier in "abcd"}
    for month, tier, user_id in rows:
        authors.get((month, tier), set()).update({user_id} - {None})
    estimates = collect_rows(publishers.run_approx_tier_overlap(spark, data_dir))
    expected_pairs = {
        (month, *pair) for month, _ in authors for pair in combinations("abcd", 2)
    }
    assert_rows_equal([row[:3] for row in estimates], expected_pairs)
    for month, left_tier, right_tier, union_size, intersection_size in estimates:
        left = authors[month, left_tier]
        right = authors[month, right_tier]
        assert (union_size, intersection_size) == pytest.approx(
            (len(left | right), len(left & right)), abs=0.02 * len(left | right)
        )


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    tier = F.when(F.col("id") < 300_000, "a").otherwise("b")
    activity_df = spark.range(600_000).select(
        (F.col("id") % 500_000).alias("user_id"),
        F.when(tier == "a", "20181001").otherwise("20181002").alias("dt"),
        tier.alias("fc_level"),
        F.lit("3").alias("audit_status"),
        F.lit(1).alias("level"),
        F.lit(1).alias("published_paper_num"),
    )
    sketches_df = publishers.coverage_sketches(activity_df)
    assert sketches_df.agg(F.max(F.length("publishers"))).first()[0] < 17_000
    estimates = dict(
        collect_rows(
            publishers.estimate_month_to_date_publishers(sketches_df),
            "dt",
            "user_estimate",
        )
    )
    assert estimates == pytest.approx(
        {"20181001": 300_000, "20181002": 500_000}, rel=0.03
    )
    overlaps = {
        (row[1], row[2]): row[3:]
        for row in collect_rows(publishers.estimate_tier_overlap(activity_df))
    }
    assert overlaps["a", "b"] == pytest.approx((500_000, 100_000), abs=10_000)
    assert overlaps["c", "d"] == (0, 0)


def test_quantiles_are_observed_totals_within_rank_tolerance(spark, data_dir):
    sorted_totals_sql = """
        SELECT dt[:6], channel, list(total ORDER BY total) FROM (
            SELECT dt, mp_channel_id_desc AS channel, coalesce(sum(amount), 0) AS total
            FROM earnings WHERE user_id IS NOT NULL GROUP BY dt, channel, user_id
        ) GROUP BY ALL"""
    groups = {
        (month, channel): totals
        for month, channel, totals in query_duckdb_rows(data_dir, sorted_totals_sql)
    }
    estimates = collect_rows(earnings.run_approx_earning_quantiles(spark, data_dir))
    assert_rows_equal(
        [row[:3] for row in estimates],
        [(*key, len(totals)) for key, totals in groups.items()],
    )
    for month, channel, count, *quantiles in estimates:
        totals = groups[month, channel]
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in totals
            assert bisect_right(totals, value) >= (probability - 0.002) * count - 1
            assert bisect_left(totals, value) <= (probability + 0.002) * count + 1


def test_sample_matches_inclusion_probabilities(spark, data_dir):
    payouts_sql = """
        SELECT user_id, dt, sum(amount) AS total FROM earnings WHERE user_id IS NOT NULL
        GROUP BY ALL HAVING total > 0"""
    probabilities = {
        row: min(1.0, float(row[2]) / 3000)
        for row in query_duckdb_rows(data_dir, payouts_sql)
    }
    sample = collect_rows(earnings.run_payout_audit_sample(spark, data_dir))
    sampled_payouts = {row[:3] for row in sample}
    assert_rows_equal(
        sample, [(*row, 1 / probabilities[row]) for row in sampled_payouts]
    )
    assert {
        row for row, probability in probabilities.items() if probability == 1
    } <= sampled_payouts
    small_payouts = [row for row in probabilities if row[2] < 300]
    for subset in [
        list(probabilities),
        small_payouts,
        *(
            [row for row in probabilities if row[1] == dt]
            for dt in {row[1] for row in probabilities}
        ),
    ]:
        stddev = math.sqrt(
            sum(probabilities[row] * (1 - probabilities[row]) for row in subset)
        )
        assert (
            abs(
                len(sampled_payouts.intersection(subset))
                - sum(probabilities[row] for row in subset)
            )
            <= 3 + 4 * stddev
        )


def test_sample_depends_on_seed_but_not_on_partitioning(spark, sample_data):
    earnings_df = read_input(spark, str(sample_data / "sf0.01"), "earnings")
    sample = set(collect_rows(earnings.sample_payouts(earnings_df)))
    assert (
        set(collect_rows(earnings.sample_payouts(earnings_df.repartition(7)))) == sample
    )
    assert set(collect_rows(earnings.sample_payouts(earnings_df, seed=1))) != sample


def test_quantiles_preserve_totals_beyond_double_precision(spark):
    large_amount = Decimal("1234567890123456.78")
    rows = records(
        "user_id mp_channel_id_desc amount",
        (1, None, large_amount),
        (1, "news", -large_amount),
        (2, "news", 5),
    )
    quantiles_df = earnings.estimate_earning_quantiles(table(spark, "earnings", rows))
    assert_rows_equal(
        quantiles_df,
        [
            ("201810", None, 1, large_amount, large_amount, large_amount),
            ("201810", "news", 2, -large_amount, 5, 5),
        ],
    )

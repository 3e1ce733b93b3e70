"""Tests that duplicate aggregation matches a plain ``groupBy`` while keeping task sizes bounded."""

from pyspark.sql import functions as F

from inkledger.operators import copies
from inkledger.operators.copies import aggregate_duplicates
from tests.support import assert_rows_equal, make_df, get_plan_operators, collect_rows


def test_hash_collisions_do_not_merge_distinct_rows(spark):
    df = make_df(
        spark,
        "a string, b string",
        [("x", None), (None, "x"), ("x", None), (None, None), ("X", None)],
    )
    expected = [("x", None, 2), (None, "x", 1), (None, None, 1), ("X", None, 1)]
    for cluster_by in (None, "a"):
        assert_rows_equal(
            aggregate_duplicates(df, ["a", "b"], {"n": F.count("*")}, cluster_by),
            expected,
        )
        assert aggregate_duplicates(
            df.limit(0), ["a", "b"], {"n": F.count("*")}, cluster_by
        ).isEmpty()


def test_task_count_scales_with_input_and_aggregation_follows_single_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(copies, "TASK_BYTES", 16 * 500)
    for row_count in (2_000, 20_000):
        grouped_df = aggregate_duplicates(
            spark.range(row_count), ["id"], {"n": F.count("*")}
        )
        operators = get_plan_operators(grouped_df)
        assert operators.count("Exchange") == 1 and operators.index(
            "Exchange"
        ) < operators.index("HashAggregate")
        partition_sizes = [
            n
            for (n,) in collect_rows(
                grouped_df.groupBy(F.spark_partition_id()).agg(F.sum("n").alias("n")),
                "n",
            )
        ]
        assert sum(partition_sizes) == row_count and max(partition_sizes) < 600


def test_skewed_duplicates_are_partially_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(copies, "TASK_BYTES", 16 * 500)
    grouped_df = aggregate_duplicates(
        spark.range(10_000).select(F.least("id", F.lit(99)).alias("a")),
        ["a"],
        {"n": F.count("*")},
    )
    operators = get_plan_operators(grouped_df)
    assert operators.index("HashAggregate") < operators.index("Exchange")
    assert_rows_equal(grouped_df, [*((a, 1) for a in range(99)), (99, 9_901)])

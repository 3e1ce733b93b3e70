"""Approximate distinct publisher counts, using mergeable sketches to avoid shuffling publisher IDs."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkledger.domain import PAPER_COUNT_COLUMN, TIERS, is_head_publisher
from inkledger.functions.days import day_number, month_end_number, month_key
from inkledger.operators.timelines import explode_day_range
from inkledger.sources.inputs import read_input
from inkledger.sources.schemas import BINARY, TEXT, build_schema
from inkledger.sources.tables import Layout, PartitionedTable
from inkledger.sources.workspace import resolve_output_dir

# 2^14 HyperLogLog registers take at most 16 kB, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# 2^15 theta sketch entries take about 256 kB, for a standard error of 0.55% of the union.
_THETA_LG_NOM_ENTRIES = 15

_SKETCH_SCHEMA = build_schema(audit_status=TEXT, publishers=BINARY, dt=TEXT)


def coverage_sketches(tiered_activity: DataFrame) -> DataFrame:
    """Build an HLL sketch of covered publishers per day and audit status. Days with none get an empty sketch."""
    covered_user_id = F.when(
        F.col("audit_status").isNotNull() | is_head_publisher(), F.col("user_id")
    )
    sketch = F.hll_sketch_agg(covered_user_id, _HLL_LG_CONFIG_K)
    return tiered_activity.groupBy("dt", "audit_status").agg(sketch.alias("publishers"))


def estimate_month_to_date_publishers(sketches: DataFrame) -> DataFrame:
    """Estimate month-to-date distinct publishers per audit status for every day that has a sketch."""
    exploded_df = explode_day_range(
        sketches.withColumn("sketched", F.col("dt")), day_number(), month_end_number()
    )
    estimates = exploded_df.groupBy("dt", "audit_status").agg(
        F.hll_sketch_estimate(F.hll_union_agg("publishers")).alias("user_estimate"),
        F.max("sketched").alias("sketched"),
    )
    return (
        estimates.withColumn(
            "sketched", F.max("sketched").over(Window.partitionBy("dt"))
        )
        .where((F.col("sketched") == F.col("dt")) & (F.col("user_estimate") > 0))
        .drop("sketched")
    )


def estimate_tier_overlap(tiered_activity: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of active publishers per month and pair of tiers."""
    active_user_id = F.when(F.col(PAPER_COUNT_COLUMN) > 0, F.col("user_id"))
    monthly_sketches = tiered_activity.groupBy(month_key().alias("month_key")).agg(
        *(
            F.theta_sketch_agg(
                F.when(F.col("fc_level") == tier, active_user_id), _THETA_LG_NOM_ENTRIES
            ).alias(tier)
            for tier in TIERS
        )
    )

    def estimate_overlap(first_tier: str, second_tier: str):
        union_size = F.theta_sketch_estimate(
            F.theta_union(first_tier, second_tier, _THETA_LG_NOM_ENTRIES)
        )
        intersection_size = F.theta_sketch_estimate(
            F.theta_intersection(first_tier, second_tier)
        )
        return F.struct(
            F.lit(first_tier).alias("first_tier"),
            F.lit(second_tier).alias("second_tier"),
            union_size.alias("either_estimate"),
            F.least(intersection_size, union_size).alias("both_estimate"),
        )

    return monthly_sketches.select(
        "month_key",
        F.inline(
            F.array(*(estimate_overlap(*pair) for pair in combinations(TIERS, 2)))
        ),
    )


def run_approx_user_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an HLL sketch per day and audit status, then estimate month-to-date publishers from the sketches."""
    location = f"{resolve_output_dir(spark, out_dir)}/coverage_sketches"
    table = PartitionedTable(spark, location, _SKETCH_SCHEMA, layout=Layout.SUMMARY)
    table.replace(coverage_sketches(read_input(spark, data_dir, "tiered_activity")))
    return estimate_month_to_date_publishers(table.read())


def run_approx_tier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly publisher overlap between each pair of revenue tiers."""
    return estimate_tier_overlap(read_input(spark, data_dir, "tiered_activity"))

"""Detect null rate drift caused by an upstream job no longer populating a column.

Affected partitions arrive on time with all their rows, so they pass the arrival audit while reports silently undercount.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.functions.days import day_number
from inkledger.functions.numbers import safe_divide
from inkledger.operators.combine import union_by_name
from inkledger.operators.timelines import by_day
from inkledger.sources.inputs import read_input
from inkledger.sources.schemas import DAILY_SCHEMAS

_HISTORY_DAYS = 7
_MIN_RISE_PERCENT = 10

# A proportion of n rows has a standard error of at most 0.5 / sqrt(n), so 2.5 / sqrt(n) is at least five standard errors.
_Z_SCORE_THRESHOLD = 2.5


def _count_nulls(table_name: str, df: DataFrame) -> DataFrame:
    columns = df.drop("dt", "loaded_at").columns
    counts_df = df.groupBy(F.lit(table_name).alias("table_name"), "dt").agg(
        F.count("*").alias("row_count"),
        *((F.count("*") - F.count(column)).alias(column) for column in columns)
    )
    return counts_df.unpivot(
        ["table_name", "dt", "row_count"], columns, "column_name", "null_rows"
    )


def detect_missing_value_drift(
    tables: Mapping[str, DataFrame], min_rise_percent: int = _MIN_RISE_PERCENT
) -> DataFrame:
    """Compare the null rate per table, column and day with a baseline from the previous seven days.

    ``is_alert`` flags a statistically significant increase of at least ``min_rise_percent`` percentage points.
    """
    baseline_window = by_day("table_name", "column_name").rangeBetween(
        -_HISTORY_DAYS, -1
    )
    null_rates = {
        "null_share": safe_divide("null_rows", "row_count"),
        "usual_share": safe_divide(
            F.sum("null_rows").over(baseline_window),
            F.sum("row_count").over(baseline_window),
        ),
    }
    rate_increase = F.col("null_share") - F.col("usual_share")
    is_alert = rate_increase >= F.greatest(
        F.lit(min_rise_percent / 100), _Z_SCORE_THRESHOLD / F.sqrt("row_count")
    )
    return (
        union_by_name(_count_nulls(name, df) for name, df in tables.items())
        .withColumn("day", day_number())
        .withColumns(null_rates)
        .select(
            "table_name",
            "column_name",
            "dt",
            "null_rows",
            *null_rates,
            is_alert.eqNullSafe(True).alias("is_alert")
        )
    )


def run_missing_value_drift(
    spark: SparkSession, data_dir: str, min_rise_percent: int = _MIN_RISE_PERCENT
) -> DataFrame:
    """Check every column of the daily inputs for a sudden increase in null rate."""
    return detect_missing_value_drift(
        {name: read_input(spark, data_dir, name) for name in DAILY_SCHEMAS},
        min_rise_percent,
    )

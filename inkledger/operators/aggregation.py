"""Grouped sums, exact distinct counts and averages.

With several ``count_distinct`` calls in one aggregation, Spark expands every input row once per call. These
operators avoid that by first grouping on the counted id, with one flag per condition, and then counting the flags.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkledger.dates import parse_day
from inkledger.functions.aggregates import (
    any_row_matches,
    count_non_null_where,
    alias_columns,
    sum_where,
    sum_measures,
)
from inkledger.functions.numbers import safe_divide
from inkledger.operators.filters import scan_month_to_date
from inkledger.operators.skew import repartition_for_explode


def grouped_sums(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum each measure by key. Null keys form their own group."""
    return df.groupBy(*keys).agg(*alias_columns(sum_measures(measures)))


def reaggregate(
    df: DataFrame,
    fine_keys: Sequence[str],
    fine_measures: Mapping[str, Column],
    keys: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate to a fine grain, then roll the result up to a coarser one."""
    return (
        df.groupBy(*fine_keys)
        .agg(*alias_columns(fine_measures))
        .groupBy(*keys)
        .agg(*alias_columns(measures))
    )


def count_distinct_by_cohort(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    cohorts: Mapping[str, Column],
    additive_measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count the distinct non-null ids in each cohort by key, with one output column per cohort.

    Cohorts may overlap. ``additive_measures`` are sums or counts computed over all rows in the same pass.
    """
    additive_measures = dict(additive_measures or {})
    return reaggregate(
        df,
        [*keys, id_column],
        {name: any_row_matches(condition) for name, condition in cohorts.items()}
        | additive_measures,
        keys,
        {name: count_non_null_where(id_column, F.col(name)) for name in cohorts}
        | sum_measures(additive_measures),
    )


def cohort_totals(
    df: DataFrame,
    keys: Sequence[str],
    measure: str,
    id_column: str,
    cohorts: Mapping[str, Column],
) -> DataFrame:
    """Compute each cohort's distinct id count (``<cohort>_members``) and measure sum (``<cohort>_total``) by key.

    Rows with a null id contribute to the total but not to the member count.
    """
    return count_distinct_by_cohort(
        df,
        keys,
        id_column,
        {f"{name}_members": condition for name, condition in cohorts.items()},
        {
            f"{name}_total": sum_where(measure, condition)
            for name, condition in cohorts.items()
        },
    )


def per_capita(cohort: str, zero_if_empty: bool = False) -> Column:
    """Return the per-member average from :func:`cohort_totals`. Empty cohorts give null, or 0 if ``zero_if_empty``."""
    member_count = F.col(f"{cohort}_members")
    average = F.when(member_count > 0, safe_divide(f"{cohort}_total", member_count))
    return average.otherwise(0.0) if zero_if_empty else average


def distinct_share(
    df: DataFrame, keys: Sequence[str], id_column: str, condition: Column
) -> DataFrame:
    """Count distinct ids by key, both ``matching`` a condition and overall (``members``), with their ratio ``share``.

    Keys with no matching rows are dropped, because they indicate missing data rather than a true zero.
    """
    counts = count_distinct_by_cohort(
        df,
        keys,
        id_column,
        {"matching": condition, "members": F.lit(True)},
        {"matching_rows": F.count_if(condition)},
    )
    return counts.where(F.col("matching_rows") > 0).select(
        *keys, "matching", "members", safe_divide("matching", "members").alias("share")
    )


def month_to_date_daily_average(
    df: DataFrame, dt: str, keys: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    """Divide each key's month-to-date totals by the calendar days elapsed, including days with no data."""
    days_elapsed = F.lit(parse_day(dt).day)
    averages = {
        name: safe_divide(total, days_elapsed) for name, total in totals.items()
    }
    return scan_month_to_date(df, dt).groupBy(*keys).agg(*alias_columns(averages))


def cube_with_distinct(
    df: DataFrame, dimensions: Sequence[str], id_column: str, measures: Sequence[str]
) -> DataFrame:
    """Compute sums and exact distinct id counts (``members``) for every grouping set of the dimensions.

    Like ``grouping_id``, ``rolled_up`` has a bit set for each omitted dimension, with the first dimension as the
    most significant bit. ``DataFrame.cube`` would shuffle each id once per grouping set; this partitions by id
    once, then explodes and deduplicates within each partition.
    """
    sums_by_id = repartition_for_explode(
        grouped_sums(df, [id_column, *dimensions], measures), id_column
    )
    grouping_ids = F.explode(F.sequence(F.lit(0), F.lit(2 ** len(dimensions) - 1)))
    expanded = sums_by_id.withColumn("rolled_up", grouping_ids).withColumns(
        {
            dimension: F.when(F.bit_get("rolled_up", F.lit(bit)) == 0, F.col(dimension))
            for bit, dimension in enumerate(reversed(dimensions))
        }
    )
    return count_distinct_by_cohort(
        expanded,
        ["rolled_up", *dimensions],
        id_column,
        {"members": F.lit(True)},
        sum_measures(measures),
    )

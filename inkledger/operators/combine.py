"""Joins and unions of summary DataFrames. Inputs are expected to be aggregated already."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkledger.functions.numbers import default_if_null
from inkledger.operators.filters import scan_offset_day
from inkledger.operators.skew import shuffle_join


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled_periods(
    df: DataFrame,
    dt: str,
    periods: Mapping[str, int],
    columns: Sequence[str],
    label_column: str,
) -> DataFrame:
    """Union the rows of several days, labelling each day. ``periods`` maps each label to a day offset from ``dt``."""
    return union_by_name(
        scan_offset_day(df, dt, offset).select(
            F.lit(label).alias(label_column), *columns
        )
        for label, offset in periods.items()
    )


def merge_summaries(
    summaries: Iterable[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Merge summaries into one row per key with all their columns. Each input must have at most one row per key.

    This is equivalent to a null-safe full outer join, but takes a single shuffle for any number of inputs.
    With no keys, the result has exactly one row.
    """
    unioned = union_by_name(summaries)
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )


def join_daily_metrics(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join two daily summaries on ``dt``."""
    return left.join(right, "dt")


def left_join_optional_summary(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object],
) -> DataFrame:
    """Left join a summary, filling unmatched or null values from ``defaults``.

    With no keys, ``left`` must have exactly one row and ``right`` at most one.
    """
    joined = (
        shuffle_join(left, right, keys, "left")
        if keys
        else merge_summaries([left, right])
    )
    return joined.withColumns(
        {name: default_if_null(name, default) for name, default in defaults.items()}
    )


def join_snapshots(
    current: DataFrame,
    previous: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Inner join two snapshots on ``keys``, adding ``previous_<measure>`` columns. Null keys never match."""
    previous_measures = previous.select(
        *keys, *(F.col(name).alias(f"previous_{name}") for name in measures)
    )
    return shuffle_join(current, previous_measures, keys)

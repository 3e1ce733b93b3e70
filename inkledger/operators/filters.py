"""Row filters. Date scans compare ``dt`` with validated literals to enable partition pruning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkledger.dates import add_days, checked_day, first_of_month
from inkledger.functions.aggregates import alias_columns
from inkledger.functions.days import day_number


def scan_day(df: DataFrame, dt: str) -> DataFrame:
    """Return the rows for a single day."""
    return df.where(F.col("dt") == checked_day(dt))


def scan_offset_day(df: DataFrame, dt: str, offset_days: int = -7) -> DataFrame:
    """Return the rows for ``dt`` shifted by ``offset_days``."""
    return scan_day(df, add_days(dt, offset_days))


def scan_date_range(df: DataFrame, start_dt: str, end_dt: str) -> DataFrame:
    """Return the rows from ``start_dt`` to ``end_dt``, inclusive."""
    return df.where(F.col("dt").between(checked_day(start_dt), checked_day(end_dt)))


def scan_trailing_window(df: DataFrame, dt: str, lookback_days: int = 7) -> DataFrame:
    """Return the rows for ``dt`` and the preceding ``lookback_days`` days."""
    if lookback_days < 0:
        raise ValueError(f"lookback_days must not be negative, got {lookback_days}")
    return scan_date_range(df, add_days(dt, -lookback_days), dt)


def scan_month_to_date(df: DataFrame, dt: str) -> DataFrame:
    """Return the rows from the first of the month to ``dt``, inclusive."""
    return scan_date_range(df, first_of_month(dt), dt)


def scan_through(df: DataFrame, dt: str) -> DataFrame:
    """Return the rows on or before ``dt``."""
    return df.where(F.col("dt") <= checked_day(dt))


def min_day_number(df: DataFrame) -> Column:
    """Return the day number of the earliest ``dt`` as a scalar subquery."""
    return df.agg(day_number(F.min(F.col("dt").cast("int")))).scalar()


def last_day(df: DataFrame) -> Column:
    """Return the day number of the latest ``dt`` as a scalar subquery."""
    return df.agg(day_number(F.max(F.col("dt").cast("int")))).scalar()


def filter_null_aware(df: DataFrame, column: str, keep_null_if: Column) -> DataFrame:
    """Keep the rows where ``column`` is not null or ``keep_null_if`` is true."""
    return df.where(F.col(column).isNotNull() | keep_null_if)


def filter_aggregate_threshold(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    condition: Column,
) -> DataFrame:
    """Aggregate ``measures`` by key and keep the groups that satisfy ``condition``, like SQL ``HAVING``."""
    return df.groupBy(*keys).agg(*alias_columns(measures)).where(condition)

"""Classification of dates as working or non-working days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkledger.functions.days import is_weekday


def add_workday_flag(df: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Add ``is_workday``: 1 from Monday to Friday and 0 otherwise, unless overridden by the calendar.

    ``calendar`` holds the overrides as ``dt`` and ``is_workday``, with at most one row per day. Apply this to
    rows already aggregated by day, so that the join is small whichever join strategy Spark chooses.
    """
    default_flag = is_weekday().cast("int")
    if calendar is None:
        return df.withColumn("is_workday", default_flag)
    with_overrides = df.join(calendar.select("dt", "is_workday"), "dt", "left")
    return with_overrides.select(
        *df.columns, F.coalesce("is_workday", default_flag).alias("is_workday")
    )

"""Operations on per-entity daily time series.

Windows run over rows already aggregated to one per entity and day, so the size of a window partition is
bounded by the number of days, regardless of how many raw rows the entity has.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from inkledger.functions import day_sets
from inkledger.functions.aggregates import alias_columns
from inkledger.functions.days import day_key, day_number, day_number_sequence
from inkledger.operators.combine import union_by_name
from inkledger.operators.skew import repartition_for_explode, shuffle_join


def by_day(*entity_columns: str) -> WindowSpec:
    """Return a window partitioned by entity and ordered by ``day`` number."""
    return Window.partitionBy(*entity_columns).orderBy("day")


def aggregate_entity_days(
    df: DataFrame, entity: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate the measures to one row per non-null entity and ``dt``, and add the ``day`` number."""
    daily = (
        df.where(F.col(entity).isNotNull())
        .groupBy(entity, "dt")
        .agg(*alias_columns(measures))
    )
    return daily.withColumn("day", day_number())


def aggregate_daily_flags(
    df: DataFrame, entity: str, flags: Mapping[str, Column]
) -> DataFrame:
    """Return one row per non-null entity and ``day`` number on which any flag is true, with a boolean per flag.

    Days are shuffled as bitmaps and unpacked only after repartitioning by entity, so downstream windows and
    aggregations by entity need no further shuffle.
    """
    day = F.col("day")
    bitmap_start = F.col("_start")
    bit_position = F.col("_place")
    bitmaps = (
        df.where(F.col(entity).isNotNull() & reduce(or_, flags.values()))
        .withColumn("day", day_number())
        .withColumn("_start", day_sets.bitmap_start_day(day))
        .groupBy(entity, bitmap_start)
        .agg(
            *alias_columns(
                {
                    name: day_sets.bitmap_agg_where(day - bitmap_start, condition)
                    for name, condition in flags.items()
                }
            )
        )
    )
    return (
        repartition_for_explode(bitmaps, entity)
        .withColumn("_place", day_sets.explode_bit_positions())
        .select(
            entity,
            (bitmap_start + bit_position).alias("day"),
            *alias_columns({name: F.bit_get(name, bit_position) == 1 for name in flags})
        )
        .where(reduce(or_, map(F.col, flags)))
    )


def get_adjacent_value(
    value_column: str, window: WindowSpec, step: int, time_column: str = "day"
) -> Column:
    """Return the previous (negative ``step``) or next row's value if it is exactly ``step`` away in time, else null."""
    lag_or_lead = F.lag if step < 0 else F.lead
    return F.when(
        lag_or_lead(time_column).over(window) == F.col(time_column) + step,
        lag_or_lead(value_column).over(window),
    )


def join_previous_period(
    df: DataFrame,
    entity: str,
    value_column: str,
    time_column: str = "day",
    step: int = 1,
) -> DataFrame:
    """Return, per entity and period, the ``current`` value and the ``previous`` value from ``step`` earlier.

    ``df`` must have one non-null value per entity and period. This emulates a full outer join of each period with
    the previous one using a window: the period after an entity's last also gets a row, with a null current value.
    """
    window = Window.partitionBy(entity).orderBy(time_column)
    period = F.col(time_column)
    current = F.col(value_column)
    current_row = F.struct(
        period,
        get_adjacent_value(value_column, window, -step, time_column).alias("previous"),
        current.alias("current"),
    )
    lapsed_row = F.struct(
        (period + step).alias(time_column),
        current.alias("previous"),
        F.lit(None).alias("current"),
    )
    is_next_missing = get_adjacent_value(
        value_column, window, step, time_column
    ).isNull()
    periods = df.withColumn(
        "_periods",
        F.when(is_next_missing, F.array(current_row, lapsed_row)).otherwise(
            F.array(current_row)
        ),
    )
    return periods.select(entity, F.inline("_periods"))


def assign_run_ids(df: DataFrame, window: WindowSpec, continues: Column) -> DataFrame:
    """Add a ``run`` id that increments along the window at every row where ``continues`` is false or null."""
    with_start_flags = df.withColumn("run", F.when(continues, 0).otherwise(1))
    return with_start_flags.withColumn(
        "run", F.sum("run").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )


def next_non_null_value(value: Column, entity: str) -> Column:
    """Return the entity's first non-null ``value`` after the current day.

    Spark rescans a frame of following rows for every row, so this uses preceding rows in descending order instead.
    """
    later_days = (
        Window.partitionBy(entity)
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(value, ignorenulls=True).over(later_days)


def join_as_of(
    events: DataFrame, facts: DataFrame, entity: str, columns: Sequence[str]
) -> DataFrame:
    """Add a ``fact`` struct to each event, holding its entity's latest fact on or before the event's ``day``.

    Among facts on the same day, the greatest by ``columns`` is used. Instead of a join, both sides are unioned
    into one sorted timeline and the facts are forward-filled.
    """
    timeline = union_by_name(
        [
            events.withColumn("_is_event", F.lit(True)),
            facts.select(
                entity,
                "day",
                F.lit(False).alias("_is_event"),
                F.struct(*columns).alias("fact"),
            ),
        ]
    )
    entity_window = Window.partitionBy(entity).orderBy("day", "_is_event", "fact")
    cumulative_window = entity_window.rowsBetween(Window.unboundedPreceding, 0)
    forward_filled = timeline.withColumn(
        "fact", F.last("fact", ignorenulls=True).over(cumulative_window)
    )
    return forward_filled.where("_is_event").drop("_is_event")


def explode_day_range(df: DataFrame, start_day: Column, end_day: Column) -> DataFrame:
    """Repeat each row for day numbers ``start_day`` through ``end_day``, setting ``dt`` to each day's key.

    This turns daily aggregates into rolling or month-to-date ones without a window over all days.
    """
    return df.withColumn(
        "dt", F.explode(day_number_sequence(start_day, end_day))
    ).withColumn("dt", day_key("dt"))


def join_day_range(
    events: DataFrame,
    entity_days: DataFrame,
    entity: str,
    start_day: Column,
    end_day: Column,
) -> DataFrame:
    """Left join each event to its ``entity_days`` rows for day numbers ``start_day`` through ``end_day``.

    Both sides must have at most one row per entity and day. Including the day in the join key avoids comparing
    each event with its entity's entire history.
    """
    return shuffle_join(
        explode_day_range(events, start_day, end_day),
        entity_days,
        [entity, "dt"],
        "left",
    )


def count_rolling_distinct(
    df: DataFrame,
    entity: str,
    count_specs: Mapping[str, tuple[Column, int]],
    effective_day: Column | None = None,
) -> DataFrame:
    """Compute exact distinct entity counts over trailing windows for every ``dt``.

    ``count_specs`` maps an output column to a row condition and a lookback in days. Each row sets a bit for every
    day whose window contains it, and an entity's bitmaps are unioned so that it counts once per day, without
    duplicating rows per window. Days on which all counts are zero are omitted. ``effective_day`` is the day number
    of the first window that includes a row, for cases where that can be later than the row's own day.
    """
    day = F.col("day")
    bitmap_start = F.col("_start")
    bit_position = F.col("_place")
    max_lookback = max(lookback for _, lookback in count_specs.values())
    first_day = day if effective_day is None else effective_day
    bitmap_aggregates = {
        name: day_sets.bitmap_union_where(
            day_sets.bit_range_mask(
                F.col("_first") - bitmap_start, day - bitmap_start + lookback
            ),
            condition,
        )
        for name, (condition, lookback) in count_specs.items()
    }
    bitmaps = (
        df.where(F.col(entity).isNotNull())
        .withColumn("day", day_number())
        .withColumn("_first", first_day)
        .withColumn(
            "_start",
            F.explode(
                F.sequence(
                    day_sets.bitmap_start_day(day),
                    day + max_lookback,
                    F.lit(day_sets.BITMAP_BITS),
                )
            ),
        )
        .groupBy(entity, bitmap_start)
        .agg(*alias_columns(bitmap_aggregates))
    )
    return (
        bitmaps.withColumn("_place", day_sets.explode_bit_positions())
        .groupBy((bitmap_start + bit_position).alias("day"))
        .agg(
            *(F.sum(F.bit_get(name, bit_position)).alias(name) for name in count_specs)
        )
        .where(reduce(or_, (F.col(name) > 0 for name in count_specs)))
        .select(day_key("day").alias("dt"), *count_specs)
    )

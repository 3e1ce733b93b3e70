"""Ranks, running totals and top-N queries within groups of any size.

A plain window sorts each group in a single task, which fails for groups as large as a day of platform-wide data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkledger.functions.aggregates import alias_columns, sum_measures
from inkledger.functions.columns import ColumnOrName
from inkledger.functions.numbers import safe_divide
from inkledger.operators.aggregation import grouped_sums
from inkledger.operators.combine import merge_summaries, union_by_name
from inkledger.sources.workspace import materialize_with_metrics

_SLICE_COLUMN = "_slice"
_GROUP_START_COLUMN = "_opens"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's cumulative sum within the group (``<name>``) and its group total (``<name>_total``).

    Rows are range-partitioned into slices of similar size. Each slice is summed in its own task, starting from
    an offset row that holds the total of the preceding slices. Range boundaries are sampled, so the slices are
    materialized once for both consumers. ``order_by`` should be unique within a group; measures must not be null.
    """
    partitioned = (
        df.withColumns(dict(measures))
        .repartitionByRange(*keys, *order_by)
        .withColumn(_SLICE_COLUMN, F.spark_partition_id())
    )
    sliced, metrics = materialize_with_metrics(
        partitioned, "slices", last=F.max(_SLICE_COLUMN)
    )

    group_window = Window.partitionBy(*keys)
    preceding_slices = group_window.orderBy(_SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = grouped_sums(sliced, [*keys, _SLICE_COLUMN], list(measures)).select(
        *keys,
        _SLICE_COLUMN,
        F.lit(True).alias(_GROUP_START_COLUMN),
        *(F.sum(name).over(preceding_slices).alias(name) for name in measures),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )

    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(
        F.asc_nulls_last(_GROUP_START_COLUMN), *order_by
    )
    cumulative_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    running_sums = {name: F.sum(name).over(cumulative_window) for name in measures}
    totals = {
        f"{name}_total": F.first(f"{name}_total").over(cumulative_window)
        for name in measures
    }
    return (
        union_by_name([sliced, offsets])
        .repartitionById((metrics["last"] or 0) + 1, _SLICE_COLUMN)
        .withColumns(running_sums | totals)
        .where(F.col(_GROUP_START_COLUMN).isNull())
        .drop(_SLICE_COLUMN, _GROUP_START_COLUMN)
    )


def row_number_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    return running_totals(df, keys, order_by, {"position": F.lit(1)}).drop(
        "position_total"
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``position``.

    For small ``n``, Spark keeps only each task's top ``n`` rows per group before the shuffle, so a window is
    safe. Above the window group limit threshold, rows are numbered with :func:`row_number_per_group` instead.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    else:
        ranked = row_number_per_group(df, keys, order_by)
    return ranked.where(F.col("position") <= n).withColumn(
        "position", F.col("position").cast("int")
    )


def positive_totals(
    df: DataFrame, keys: Sequence[str], entity: str, measure: str
) -> DataFrame:
    """Sum a measure per key and entity, keeping only positive totals. Null entities form a single group."""
    return grouped_sums(df, [*keys, entity], [measure]).where(F.col(measure) > 0)


def top_n_share(
    df: DataFrame,
    keys: Sequence[str],
    entity: str,
    measure: str,
    n: int,
    extra_aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return, per key, a measure's ``total``, the ``top_total`` of its ``n`` largest entities, and ``top_share``.

    Only entities with a positive sum are ranked, and keys without any are dropped. The total includes all
    entities, so the share may exceed 1. ``extra_aggregates`` are computed over all rows of each key.
    """
    totals = df.groupBy(*keys).agg(
        F.sum(measure).alias("total"), *alias_columns(extra_aggregates or {})
    )
    top_entities = top_n_per_group(
        positive_totals(df, keys, entity, measure), keys, [F.desc(measure)], n
    )
    top_totals = (
        top_entities.groupBy(*keys)
        .agg(*alias_columns(sum_measures([measure])))
        .withColumnRenamed(measure, "top_total")
    )
    return (
        merge_summaries([totals, top_totals], keys)
        .where(F.col("top_total").isNotNull())
        .withColumn("top_share", safe_divide("top_total", "total"))
    )

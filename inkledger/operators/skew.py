"""Shuffles and joins that stay parallel under key skew.

Each key's rows are distributed across many salt values, and the other side is replicated only for the salts that
occur. Rare keys therefore add almost no overhead, and hot keys do not need to be known in advance.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkledger.functions.columns import ColumnOrName
from inkledger.functions.numbers import default_if_null

# Maximum number of rows to broadcast. With a few fixed-width columns, this is tens of megabytes.
BROADCAST_ROWS = 500_000

_SALT_COLUMN = "_salt"
_SALTS_PER_TASK = 4


def can_broadcast(narrow_row_count: int) -> bool:
    return narrow_row_count <= BROADCAST_ROWS


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames that both grow with the data and have a bounded number of rows per key.

    Without the hint, Spark would broadcast a side whose compressed files look small, regardless of its actual size.
    """
    return left.join(right.hint("merge"), list(keys), how)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_explode(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` across all shuffle partitions ahead of an explode.

    Adaptive query execution sizes partitions by shuffled bytes, which would make them far too large once
    exploded. The input must already be reduced to a bounded number of rows per key.
    """
    return df.repartition(get_shuffle_partitions(df), key)


def _add_salt(df: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
    """Add a deterministic salt hashed from ``salt_columns``, so a retried task partitions its rows the same way."""
    salt = F.pmod(
        F.xxhash64(*salt_columns), _SALTS_PER_TASK * get_shuffle_partitions(df)
    )
    # A nullable salt would add a null check to only one of the two consumers of `df`, preventing them from sharing work.
    return df.withColumn(_SALT_COLUMN, default_if_null(salt))


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    few_rows: int | None = None,
) -> DataFrame:
    """Inner or left join ``skewed_df`` (any number of rows per key) to ``lookup_df`` (a bounded number per key).

    ``salt_columns`` are columns of ``skewed_df`` that vary within a key. If ``lookup_df`` has narrow rows and a
    known upper bound on its row count, pass the bound as ``few_rows`` to use a broadcast join when it is small.
    """
    if few_rows is not None and can_broadcast(few_rows):
        return skewed_df.join(F.broadcast(lookup_df), list(keys), how)
    salted = _add_salt(skewed_df, salt_columns)
    replicated = shuffle_join(
        salted.select(*keys, _SALT_COLUMN).distinct(), lookup_df, keys
    )
    return shuffle_join(salted, replicated, [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    aggregates: Mapping[str, tuple[Callable[[ColumnOrName], Column], ColumnOrName]],
) -> DataFrame:
    """Add group-level aggregates to each row, like a window would, without shuffling a whole group to one task.

    ``aggregates`` maps an output name to a function and its argument. The function is reapplied to its own partial
    results, so it must support that, as ``sum``, ``min`` and ``max`` do. Rows with a null key are dropped.
    """
    salted = _add_salt(df, salt_columns)
    partial_totals = salted.groupBy(*keys, _SALT_COLUMN).agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    group_totals = partial_totals.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return shuffle_join(salted, group_totals, [*keys, _SALT_COLUMN]).drop(_SALT_COLUMN)

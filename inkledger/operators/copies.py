"""Aggregate duplicate rows with a task size that is independent of the input size.

Grouping by whole rows produces nearly as many groups as rows. A plain ``groupBy`` then holds every row a task
reads in memory, on both sides of the shuffle, and uses the same number of tasks regardless of table size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkledger.functions.aggregates import alias_columns
from inkledger.functions.numbers import default_if_null
from inkledger.operators.combine import union_by_name
from inkledger.operators.skew import get_shuffle_partitions

# Approximate upper bound on the uncompressed bytes aggregated per task.
TASK_BYTES = 48 * 2**20

# Small inputs are split into more tasks only while each task gets at least this many bytes.
_MIN_TASK_BYTES = 4 * 2**20

_DIGEST_COLUMN = "_digest"
_NUM_BUCKETS = 4096
_FIELD_BYTES = 8


def _estimate_row_bytes(df: DataFrame) -> Column:
    string_sizes = (
        default_if_null(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    return sum(string_sizes, F.lit(_FIELD_BYTES * len(df.columns)))


def aggregate_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    cluster_by: str | None = None,
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(...)``, optimised for wide, mostly unique keys.

    ``df`` is scanned once eagerly to size the tasks. Hashes are only used for partitioning; keys are compared in
    full. ``cluster_by`` names a key to range-partition on, so that each of its values lands in few tasks and the
    result can be written partitioned by it without another shuffle.
    """
    hashed = df.withColumn(_DIGEST_COLUMN, F.xxhash64(*keys))
    bucket = F.pmod(_DIGEST_COLUMN, _NUM_BUCKETS)
    bucket_sizes = dict(
        hashed.groupBy(bucket).agg(F.sum(_estimate_row_bytes(hashed))).collect()
    )
    skew_threshold = sum(bucket_sizes.values()) // _NUM_BUCKETS + TASK_BYTES
    parts = []
    if skewed_buckets := [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]:
        # Pre-aggregate heavily duplicated rows map-side, so that no single task receives all their duplicates.
        parts.append(hashed.where(bucket.isin(skewed_buckets)))
        hashed = hashed.where(~bucket.isin(skewed_buckets))
    unskewed_bytes = sum(
        size for size in bucket_sizes.values() if size <= skew_threshold
    )
    num_tasks = max(
        unskewed_bytes // TASK_BYTES + 1,
        min(unskewed_bytes // _MIN_TASK_BYTES, get_shuffle_partitions(df)),
    )
    if cluster_by is None:
        parts.append(hashed.repartition(num_tasks, _DIGEST_COLUMN))
    else:
        parts.append(hashed.repartitionByRange(num_tasks, cluster_by, _DIGEST_COLUMN))
    return union_by_name(
        part.groupBy(_DIGEST_COLUMN, *keys).agg(*alias_columns(measures))
        for part in parts
    ).drop(_DIGEST_COLUMN)

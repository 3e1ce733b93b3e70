"""Join two snapshots on a key, keeping the pairs whose values differ by at least a threshold.

A join followed by a filter evaluates every pair within a key, which is wasteful when millions of rows share a
placeholder key. Such hot keys use a range join on position instead: a row's matches are a prefix (head) and a
suffix (tail) of the other side sorted by value, so the cost scales with the output size.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkledger.functions.numbers import difference, integer_divide
from inkledger.operators.combine import join_snapshots, union_by_name
from inkledger.operators.ranking import running_totals
from inkledger.operators.skew import salted_join
from inkledger.sources.workspace import materialize, materialize_with_metrics

# Keys with more rows than this use a range join, with positions binned into blocks.
DIRECT_JOIN_ROWS = 512
_BLOCK_POSITIONS = 64

# Tie-break order of a row's two bounds and previous rows of equal value, chosen to make both bounds inclusive.
_TAIL_BOUND, _PREVIOUS_ROW, _HEAD_BOUND = 0, 1, 2


def join_distant_snapshots(
    current: DataFrame,
    previous: DataFrame,
    key: str,
    measures: Sequence[str],
    gap: int | Decimal,
) -> DataFrame:
    """Return the :func:`join_snapshots` pairs on ``key`` whose first measure differs by at least ``gap``."""
    if gap <= 0:
        raise ValueError(f"gap must be positive, got {gap}")
    unioned = union_by_name(
        [
            current.withColumn("_current", F.lit(True)),
            previous.withColumn("_current", F.lit(False)),
        ]
    )
    # Count keys by their fixed-width hash. At worst, a collision sends both keys through the range join.
    helper_columns = {"_id": F.monotonically_increasing_id(), "_hash": F.xxhash64(key)}
    rows = materialize(
        unioned.dropna(subset=[key, measures[0]]).withColumns(helper_columns),
        "snapshots",
    )
    key_stats = rows.groupBy("_hash").agg(
        (F.count("*") > DIRECT_JOIN_ROWS).alias("_crowded")
    )
    hot_keys, metrics = materialize_with_metrics(
        key_stats.where("_crowded"), "crowds", keys=F.count("*")
    )

    output_columns = [*current.columns, *(f"previous_{name}" for name in measures)]
    if not metrics["keys"]:
        return _match_directly(rows, key, measures, gap).select(output_columns)
    flagged = salted_join(rows, hot_keys, ["_hash"], ["_id"], "left", metrics["keys"])
    direct_pairs = _match_directly(
        flagged.where(F.col("_crowded").isNull()), key, measures, gap
    )
    hot_key_pairs = _match_by_position(flagged.where("_crowded"), key, measures, gap)
    return direct_pairs.select(output_columns).union(
        hot_key_pairs.select(output_columns)
    )


def _match_directly(
    rows: DataFrame, key: str, measures: Sequence[str], gap: int | Decimal
) -> DataFrame:
    pairs = join_snapshots(
        rows.where("_current"), rows.where(~F.col("_current")), [key], measures
    )
    return pairs.where(
        difference(measures[0], f"previous_{measures[0]}", absolute=True) >= gap
    )


def _match_by_position(
    rows: DataFrame, key: str, measures: Sequence[str], gap: int | Decimal
) -> DataFrame:
    kind = F.col("_kind")
    kinds = F.when(F.col("_current"), F.lit([_TAIL_BOUND, _HEAD_BOUND])).otherwise(
        F.lit([_PREVIOUS_ROW])
    )
    offset = (
        F.when(kind == _TAIL_BOUND, gap).when(kind == _HEAD_BOUND, -gap).otherwise(0)
    )
    exploded = rows.withColumn("_kind", F.explode(kinds)).withColumn(
        "_at", F.col(measures[0]) + offset
    )
    increments = {"_position": (kind == _PREVIOUS_ROW).cast("int")}
    ranked = materialize(
        running_totals(exploded, [key], ["_at", "_kind", "_id"], increments),
        "positions",
    )

    def block_index(position_column: str) -> Column:
        return integer_divide(position_column, _BLOCK_POSITIONS)

    previous_rows = ranked.where(kind == _PREVIOUS_ROW).select(
        key,
        block_index("_position").alias("_block"),
        F.col("_position").alias("_partner"),
        *(F.col(name).alias(f"previous_{name}") for name in measures),
    )
    is_head_bound = kind == _HEAD_BOUND
    current_ranges = (
        ranked.where(kind != _PREVIOUS_ROW)
        .withColumn(
            "_first", F.when(is_head_bound, 1).otherwise(F.col("_position") + 1)
        )
        .withColumn(
            "_last",
            F.when(is_head_bound, F.col("_position")).otherwise(
                F.col("_position_total")
            ),
        )
        .where(F.col("_first") <= F.col("_last"))
        .withColumn(
            "_block", F.explode(F.sequence(block_index("_first"), block_index("_last")))
        )
    )
    pairs = salted_join(current_ranges, previous_rows, [key, "_block"], ["_id"])
    return pairs.where(F.col("_partner").between(F.col("_first"), F.col("_last")))

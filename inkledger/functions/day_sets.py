"""Sets of up to 64 days, stored as ``bigint`` bitmaps.

Bitmaps are fixed-width, so Spark aggregates them in place before a shuffle, just like a sum. This shuffles one
row per entity for every 64 days instead of one per day. A day's *position* is its bit index in the bitmap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BITMAP_BITS = 64


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")


def bitmap_start_day(day: Column) -> Column:
    """Return the day number at position 0 of the bitmap containing ``day``."""
    return day - F.pmod(day, BITMAP_BITS)


def bit_range_mask(start: Column, end: Column) -> Column:
    """Return a mask with bits ``start`` through ``end`` set. Either bound may be outside the bitmap."""
    start_mask = F.call_function(
        "shiftleft", _long_literal(-1), F.greatest(start, F.lit(0))
    )
    end_mask = F.call_function(
        "shiftrightunsigned",
        _long_literal(-1),
        F.greatest(BITMAP_BITS - 1 - end, F.lit(0)),
    )
    return F.when(
        (start < BITMAP_BITS) & (end >= 0), start_mask.bitwiseAND(end_mask)
    ).otherwise(0)


def bitmap_union_where(bitmap: Column, condition: Column) -> Column:
    """Aggregate the bitmaps of the rows matching the condition with a bitwise OR."""
    return F.bit_or(F.when(condition, bitmap).otherwise(0))


def bitmap_agg_where(position: Column, condition: Column) -> Column:
    """Aggregate the bit positions of the rows matching the condition into a bitmap."""
    return bitmap_union_where(
        F.call_function("shiftleft", _long_literal(1), position), condition
    )


def explode_bit_positions() -> Column:
    """Generate one row per bit position."""
    return F.explode(F.sequence(F.lit(0), F.lit(BITMAP_BITS - 1)))

"""Array expressions whose cost stays near the array's length, however long it is."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once. A plain column that a lambda refers to may be computed anew for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, in a logarithmic number of passes over the array."""

    def widen(partial: Column, level: Column) -> Column:
        step = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            partial,
            lambda value, at: F.coalesce(
                combine(F.get(partial, at - step), value), value
            ),
        )

    def scan(array: Column) -> Column:
        last_level = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_level), array, widen)

    return let(values, scan)


def count_matching(values: Column, condition: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(values, condition)).cast("long")

"""Conditional aggregate expressions for computing many columns in a single pass over a table.

Helpers that produce several columns return a mapping from column name to expression. Mappings can be merged
and reordered freely, and :func:`alias_columns` converts one into arguments for ``agg`` or ``select``.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkledger.functions.columns import ColumnOrName, as_column
from inkledger.functions.numbers import default_if_null, to_money, safe_divide


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def sum_measures(measures: Iterable[str]) -> dict[str, Column]:
    """Sum each measure, keeping its column name. The sum is null if all values are null."""
    return {measure: F.sum(measure) for measure in measures}


def total(measure: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a measure, optionally over only the rows matching ``where``. Returns 0 instead of null."""
    return default_if_null(
        F.sum(measure if where is None else F.when(where, as_column(measure)))
    )


def money_total(amount: ColumnOrName = "amount", where: Column | None = None) -> Column:
    """Return :func:`total` cast to the standard money type."""
    return to_money(total(amount, where))


def sum_where(measure: ColumnOrName, condition: Column) -> Column:
    """Sum a measure, treating rows that do not match the condition as 0.

    Unlike :func:`total`, returns null when there are no rows, or when every row matches and has a null measure.
    """
    return F.sum(F.when(condition, as_column(measure)).otherwise(0))


def count_non_null_where(value: ColumnOrName, condition: Column) -> Column:
    """Count the non-null values in rows matching the condition, including duplicates."""
    return F.count(F.when(condition, as_column(value)))


def any_row_matches(condition: Column) -> Column:
    """Check whether any row in the group matches the condition, treating null as false."""
    return F.max(default_if_null(condition, False))


def flag_counts(flags: Mapping[str, Column]) -> dict[str, Column]:
    """Count the rows matching each condition. Empty input gives null, to distinguish missing data from zero."""
    return {name: sum_where(F.lit(1), condition) for name, condition in flags.items()}


def conditional_sum_pivot(
    measure: ColumnOrName, category: str, values: Iterable[str], name_template: str
) -> dict[str, Column]:
    """Build one :func:`sum_where` column per category value, named ``name_template.format(value)``.

    Unlike ``DataFrame.pivot``, a value with no rows gives 0, and other aggregates can run in the same pass.
    """
    return {
        name_template.format(value): sum_where(measure, F.col(category) == value)
        for value in values
    }


def conditional_sum_crosstab(
    measure: ColumnOrName,
    segments: Mapping[str, Column],
    category: str,
    values: Iterable[str],
    name_template: str,
) -> dict[str, Column]:
    """For each segment, build a subtotal followed by one sum per category value.

    Columns are named ``name_template.format(segment, value)``; the subtotal uses ``total`` as its value.
    """
    category_conditions = {"total": F.lit(True)} | {
        value: F.col(category) == value for value in values
    }
    return {
        name_template.format(segment, value): sum_where(
            measure, in_segment & in_category
        )
        for segment, in_segment in segments.items()
        for value, in_category in category_conditions.items()
    }


def share_of_total(
    measures: Iterable[str], total_column: str, name_template: str = "{}_ratio"
) -> dict[str, Column]:
    """Divide each measure's sum by the sum of ``total_column``. This is a ratio of sums, not a mean of ratios."""
    return {
        name_template.format(measure): safe_divide(F.sum(measure), F.sum(total_column))
        for measure in measures
    }

"""Exact money arithmetic, and ratios that return null instead of failing on division by zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from inkledger.functions.columns import ColumnOrName, as_column

# Standard type for all monetary totals.
MONEY = DecimalType(28, 2)

# Up to this magnitude a percentage can be computed in 64 bits, which is far cheaper than using wide decimals.
_NARROW_OPERAND_LIMIT = 10**14
_WIDE_OPERAND_TYPE = DecimalType(30, 2)


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to the standard money type; sums and differences would otherwise keep growing in precision."""
    return as_column(amount).cast(MONEY)


def default_if_null(value: ColumnOrName, default: object = 0) -> Column:
    return F.coalesce(value, F.lit(default))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero or either operand is null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def integer_divide(numerator: ColumnOrName, denominator: Column | int) -> Column:
    """Return the truncated quotient as a ``bigint``, avoiding the precision loss of double division."""
    return F.call_function("div", as_column(numerator), F.lit(denominator))


def difference(a: ColumnOrName, b: ColumnOrName, absolute: bool = False) -> Column:
    """Return ``a - b``, or its absolute value if ``absolute`` is set. Null if either operand is null."""
    delta = as_column(a) - as_column(b)
    return F.abs(delta) if absolute else delta


def format_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Format a ratio of counts or monetary amounts as a percentage string: ``50.0%``, ``12.5%``, ``33.33%``.

    The percentage is rounded to two decimals, half away from zero. Rounding uses integer division, because
    floating-point error would round values such as 1.005% in the wrong direction.
    """

    def build_rounding_operands(part: Column, whole: Column) -> tuple[Column, Column]:
        """Return a dividend and divisor whose quotient is the absolute ratio in basis points, plus 0.5."""
        two = F.lit(2).cast("long")
        return F.abs(part) * two * 10_000 + F.abs(whole), F.abs(whole) * two

    num = as_column(numerator)
    denom = as_column(denominator)
    fits_64_bits = num.between(
        -_NARROW_OPERAND_LIMIT, _NARROW_OPERAND_LIMIT
    ) & denom.between(-_NARROW_OPERAND_LIMIT, _NARROW_OPERAND_LIMIT)
    dividend, divisor = build_rounding_operands(
        num.cast(_WIDE_OPERAND_TYPE), denom.cast(_WIDE_OPERAND_TYPE)
    )
    wide_quotient = (dividend - dividend % divisor) / divisor
    basis_points = F.when(
        fits_64_bits, integer_divide(*build_rounding_operands(num, denom))
    ).otherwise(wide_quotient.cast("decimal(32,0)"))
    percent = (
        F.when((num < 0) != (denom < 0), Decimal("-0.01")).otherwise(Decimal("0.01"))
        * basis_points
    )
    formatted = F.concat(percent.cast("string"), F.lit("%"))
    return F.when(denom != 0, F.replace(formatted, F.lit("0%"), F.lit("%")))

"""Predicates and lookups for short string codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkledger.functions.columns import ColumnOrName, as_column

# Spark's cast to double also accepts Java literals such as "3d" and "0x3p0", which are not valid numeric codes.
_JAVA_LITERAL_LETTER_PATTERN = "[dDfFxX]"
_SINGLE_DIGIT_PATTERN = r"\A *0*([0-9])(?:\.0+)? *\z"


def decode_labels(code: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Map a code to its label, or to null if it has none."""
    lookup = F.create_map(*(F.lit(text) for pair in labels.items() for text in pair))
    return F.try_element_at(lookup, as_column(code))


def is_longer_than(text: ColumnOrName, length: int) -> Column:
    """Check whether the untrimmed string has more than ``length`` characters (not bytes)."""
    return F.length(text) > length


def code_equals(code: ColumnOrName, number: int) -> Column:
    """Check whether a string code numerically equals ``number``; ``3``, ``03``, ``3.0`` and `` 3`` all equal 3.

    Never returns null. Nearly all codes are a single character, so those take a fast path that skips parsing.
    """
    code = as_column(code)
    numeric_match = code.try_cast("double").eqNullSafe(number) & ~code.rlike(
        _JAVA_LITERAL_LETTER_PATTERN
    )
    return F.when(F.octet_length(code) > 1, numeric_match).otherwise(
        code.eqNullSafe(str(number))
    )


def parse_single_digit(code: ColumnOrName) -> Column:
    """Parse a code as a single digit, allowing leading zeros, zero decimals and surrounding spaces; null otherwise."""
    return F.regexp_extract(code, _SINGLE_DIGIT_PATTERN, 1).try_cast("int")

"""Validation and parsing of raw earnings lines, each with thirteen unquoted, tab-separated fields.

A single regex validates the whole line, including numeric ranges. This is much cheaper than splitting and
trying casts, and also stricter: a cast accepts padding, plus signs, exponents and a third decimal place.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkledger.functions.days import is_day_key
from inkledger.sources.delimited import NULL_TEXT
from inkledger.sources.schemas import (
    AMOUNT,
    INT,
    LONG,
    SETTLEMENT_COLUMNS,
    TEXT,
    build_schema,
)

LOADED = "loaded"

LOADED_SCHEMA = build_schema(line_id=LONG, **SETTLEMENT_COLUMNS)


def _build_int_range_pattern(max_value: int) -> str:
    """Build a regex for 0 to ``max_value``: fewer digits, a smaller digit after a common prefix, or the maximum."""
    digits = str(max_value)
    smaller_patterns = (
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    )
    return f"0*(?:[0-9]{{1,{len(digits) - 1}}}|{'|'.join(smaller_patterns)}|{digits})"


def _signed_int_pattern(bits: int) -> str:
    return f"{_build_int_range_pattern(2 ** (bits - 1) - 1)}|-{_build_int_range_pattern(2 ** (bits - 1))}"


_FIELD_PATTERNS = {
    TEXT: r"[^\t]*",
    INT: _signed_int_pattern(32),
    LONG: _signed_int_pattern(64),
    AMOUNT: r"-?0*[0-9]{1,16}(?:\.[0-9]{1,2})?",
}

# Each field is an atomic group, so an invalid line fails fast instead of backtracking into earlier fields.
_LINE_PATTERN = r"\A{}\z".format(
    r"\t".join(
        rf"(?>(?:{_FIELD_PATTERNS[data_type]}|{NULL_TEXT})(?=\t|\z))"
        for data_type in SETTLEMENT_COLUMNS.values()
    )
)


def is_loaded() -> Column:
    return F.col("verdict") == LOADED


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` of a batch or streaming DataFrame, adding typed settlement columns and a ``verdict``.

    The verdict is the first match among ``field_count``, ``bad_date``, ``bad_number`` and ``loaded``.
    The typed columns are only valid for loaded lines. Malformed lines never fail the job.
    """
    line = F.col("line")
    tab_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit("\t")))
    has_valid_date = is_day_key(F.substring_index(line, "\t", -1))
    validation_status = (
        F.when(line.rlike(_LINE_PATTERN) & has_valid_date, LOADED)
        .when(~tab_count.eqNullSafe(len(SETTLEMENT_COLUMNS) - 1), "field_count")
        .when(~has_valid_date, "bad_date")
        .otherwise("bad_number")
    )
    typed_columns = {
        name: F.nullif(F.get("fields", index), F.lit(NULL_TEXT)).try_cast(data_type)
        for index, (name, data_type) in enumerate(SETTLEMENT_COLUMNS.items())
    }
    return (
        lines_df.withColumn("fields", F.split(line, "\t"))
        .withColumns(typed_columns | {"verdict": validation_status})
        .drop("fields")
    )

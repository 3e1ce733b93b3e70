"""Tests for day key parameters and column expressions."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from inkledger.dates import add_days, first_of_month, parse_day, expand_days
from inkledger.functions import days
from inkledger.functions.aggregates import (
    any_row_matches,
    flag_counts,
    alias_columns,
    sum_where,
    total,
)
from inkledger.functions.codes import (
    code_equals,
    decode_labels,
    is_longer_than,
    parse_single_digit,
)
from inkledger.functions.hashing import fingerprint
from inkledger.functions.numbers import format_percent, safe_divide
from tests.support import assert_rows_equal, make_df, collect_rows

INVALID_DATES = [
    "20180229",
    "20181301",
    "00000101",
    "2018-10-15",
    "2018101",
    "20181015\n",
    " 20181015",
    "２0181015",
    "",
]


def applied(spark, data_type: str, values, expression) -> list:
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", zip(values))
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("text", [*INVALID_DATES, None, 20181015])
def test_parse_day_rejects_invalid_dates(text):
    with pytest.raises(ValueError):
        parse_day(text)


def test_date_arithmetic_handles_leap_days_and_year_boundaries():
    assert add_days("20240303", -7) == "20240225"
    assert add_days("20181231", 1) == "20190101"
    assert first_of_month("20181015") == "20181001"
    assert expand_days(["20181001", "20181002"], before=1, after=1) == [
        "20180930",
        "20181001",
        "20181002",
        "20181003",
    ]


def test_day_expressions_match_python_datetime(spark):
    dates = [date(1969, 12, 20) + timedelta(days=n) for n in range(0, 30_000, 13)] + [
        date(1582, 10, 10)
    ]
    actual_df = make_df(
        spark, "dt string", [(f"{day:%Y%m%d}",) for day in dates]
    ).select(
        days.to_date("dt"),
        days.shift_day("dt", -7),
        days.day_key(days.week_start_number()),
        days.month_start(),
        days.days_elapsed_in_month(),
        days.is_weekday(),
    )
    expected = (
        (
            day,
            f"{day - timedelta(days=7):%Y%m%d}",
            f"{day - timedelta(days=day.weekday()):%Y%m%d}",
            f"{day:%Y%m}01",
            day.day,
            day.weekday() < 5,
        )
        for day in dates
    )
    assert_rows_equal(actual_df, expected)


def test_is_day_key_validates_raw_strings_without_raising(spark):
    assert applied(
        spark, "string", [*INVALID_DATES, "15000229"], days.is_day_key("x")
    ) == [False] * (len(INVALID_DATES) + 1)
    assert applied(spark, "string", ["20200229", "00010101"], days.is_day_key("x")) == [
        True,
        True,
    ]


def test_safe_divide_returns_null_for_zero_divisor_or_null_input(spark):
    pairs_df = make_df(
        spark, "a long, b long", [(1, 4), (1, 0), (0, 0), (None, 2), (1, None)]
    )
    assert collect_rows(pairs_df.select(safe_divide("a", "b"))) == [
        (0.25,),
        (None,),
        (None,),
        (None,),
        (None,),
    ]


def test_format_percent_returns_expected_strings(spark):
    cases = {
        (1, 2): "50.0%",
        (1, 8): "12.5%",
        (1, 3): "33.33%",
        (0, 5): "0.0%",
        (3, 1): "300.0%",
        (1005, 100_000): "1.01%",
        (-1005, 100_000): "-1.01%",
        (1, -2): "-50.0%",
        (-1, 1_000_000): "0.0%",
        (10**9, 1): "100000000000.0%",
        (-(2**63), 3): "-307445734561825860266.67%",
        (1, 0): None,
        (None, 1): None,
    }
    formatted_df = make_df(spark, "a long, b long", cases).select(
        format_percent("a", "b")
    )
    assert [text for (text,) in collect_rows(formatted_df)] == list(cases.values())


@settings(max_examples=10, deadline=None, database=None, phases=[Phase.generate])
@given(
    st.lists(
        st.tuples(st.integers(-(10**14), 10**14), st.integers(1, 2**63 - 1)),
        min_size=50,
    )
)
def test_format_percent_matches_decimal_half_up_rounding(spark, pairs):
    formatted_rows = collect_rows(
        make_df(spark, "a long, b long", pairs).select(format_percent("a", "b"))
    )
    with localcontext() as context:
        context.prec = 60
        expected = [
            (Decimal(a * 100) / b).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for a, b in pairs
        ]
    assert [Decimal(text.removesuffix("%")) for (text,) in formatted_rows] == expected


def test_code_equals_compares_numerically(spark):
    assert all(
        applied(spark, "string", ["3", "03", "3.0", " 3", "+3"], code_equals("x", 3))
    )
    non_matching_codes = ["7", "33", "3.5", "x", "", "3d", "0x3p0", "头部", None]
    assert applied(spark, "string", non_matching_codes, code_equals("x", 3)) == [
        False
    ] * len(non_matching_codes)


def test_parse_single_digit_accepts_padding_and_rejects_other_formats(spark):
    cases = {
        "3": 3,
        "007": 7,
        " 3.00 ": 3,
        "3.": None,
        "30": None,
        "3\n": None,
        "+3": None,
        "": None,
        None: None,
    }
    assert applied(spark, "string", cases, parse_single_digit("x")) == list(
        cases.values()
    )


def test_unknown_codes_decode_to_null(spark):
    assert applied(
        spark, "string", ["1", "6", None], decode_labels("x", {"1": "one"})
    ) == ["one", None, None]


def test_length_counts_characters_and_spaces(spark):
    values = ["12345", "123456", "未填写", "123   ", None]
    assert applied(spark, "string", values, is_longer_than("x", 5)) == [
        False,
        True,
        False,
        True,
        None,
    ]


def test_conditional_sums_distinguish_null_from_zero(spark):
    df = make_df(
        spark,
        "k int, tier string, n long",
        [(1, "a", None), (2, "a", None), (2, None, 5), (3, "a", 4)],
    )
    in_tier = F.col("tier") == "a"
    aggregated_df = df.groupBy("k").agg(
        sum_where("n", in_tier), total("n", in_tier), any_row_matches(F.col("n") > 4)
    )
    assert_rows_equal(
        aggregated_df, [(1, None, 0, False), (2, 0, 0, True), (3, 4, 4, False)]
    )
    assert collect_rows(
        df.where("k = 9").agg(*alias_columns(flag_counts({"flagged": in_tier})))
    ) == [(None,)]


def test_fingerprint_changes_when_values_move_between_columns(spark):
    rows = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        (None, None),
        ("ab", "c"),
        ("a", "bc"),
    ]
    duplicated_df = make_df(spark, "a string, b string", rows * 2)
    assert duplicated_df.select(*fingerprint(["a", "b"])).distinct().count() == len(
        rows
    )

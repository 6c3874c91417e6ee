"""Number parsing, code padding and printing rules."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelwright.functions.text import (format_rounded, pad_code, parse_formatted_number,
                                        parse_plain_number, remove_first, round_half_even,
                                        signed_ratio, trim_cell)


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_formatted_numbers(spark):
    raw = ["-$1,200", "1e3", "(12)", "12f", "", None, "$4 ,100", "$ 4,100", "62.50%",
           "n/a", "0x1A", "Inf", ".5", " 7 "]
    got = [r[0] for r in one_col(spark, raw).select(parse_formatted_number(F.col("v"))).collect()]
    assert got == [-1200.0, 1000.0, None, None, None, None, 4100.0, 4100.0, 62.5,
                   None, None, None, 0.5, 7.0]


def test_plain_numbers_keep_commas_out(spark):
    raw = ["1,234", "*", "n/a", "12.5", "-3", "1E-2"]
    got = [r[0] for r in one_col(spark, raw).select(parse_plain_number(F.col("v"))).collect()]
    assert got == [None, None, None, 12.5, -3.0, 0.01]


def test_pad_and_trim(spark):
    got = [tuple(r) for r in one_col(spark, ["10", "1234", None, " 7 ", "  "]).select(
        pad_code(F.col("v")), trim_cell(F.col("v"))).collect()]
    assert got == [("010", "10"), ("1234", "1234"), (None, None), (" 7 ", "7"), ("0  ", None)]


def test_remove_first_county(spark):
    got = [r[0] for r in one_col(spark, ["north elm county", "state", "county county x",
                                         "a.b county"]).select(
        remove_first(F.col("v"), " county")).collect()]
    assert got == ["north elm", "state", "county x", "a.b"]


def test_round_half_even_printing(spark):
    vals = [2.5, 3.5, 0.0001, -0.00001, 2.2, 12345.5, -1.25005, None, 100.0]
    got = [r[0] for r in one_col(spark, vals, "double").select(format_rounded(F.col("v"))).collect()]
    assert got[:2] == ["2.5", "3.5"]
    assert got[2:7] == ["0.0001", "0", "2.2", "12345.5", "-1.25"]
    assert got[7] is None and got[8] == "100"
    whole = [r[0] for r in one_col(spark, [2.5, 3.5], "double")
             .select(format_rounded(F.col("v"), 0)).collect()]
    assert whole == ["2", "4"]


def test_round_half_even_ignores_summation_noise(spark):
    vals = [2.5, 3.5, -2.5, 5365.499999999999, 5365.5, 1103.3333333333333, None]
    got = [r[0] for r in one_col(spark, vals, "double").select(round_half_even(F.col("v"))).collect()]
    assert got == [2.0, 4.0, -2.0, 5366.0, 5366.0, 1103.0, None]


def test_signed_ratio(spark):
    rows = [(5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (None, 1.0), (3.0, 2.0)]
    got = [r[0] for r in spark.createDataFrame(rows, "a double, b double")
           .select(signed_ratio(F.col("a"), F.col("b"))).collect()]
    assert got[0] == math.inf and got[1] == -math.inf
    assert got[2] is None and got[3] is None and got[4] == 1.5


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=-10**9, max_value=10**9))
def test_format_then_parse_round_trip(spark, n):
    text = ("-" if n < 0 else "") + "$ " + f"{abs(n):,}"
    got = one_col(spark, [text]).select(parse_formatted_number(F.col("v"))).first()[0]
    assert got == pytest.approx(float(n))

"""Tests for column expressions, using known values and pure Python reference implementations."""

from __future__ import annotations

import datetime as dt
import math
from itertools import product

import pytest
from pyspark.sql import functions as F

from cytolake.functions.cells import (
    MISSING_MARKERS,
    is_integral,
    parse_id,
    parse_number,
    null_if_missing,
)
from cytolake.functions.dates import utc_date, utc_week_start
from cytolake.functions.percentages import round2
from cytolake.functions.predicates import (
    MISSING,
    equals,
    in_range,
    custom_sort_keys,
    isin_or_all,
)
from cytolake.functions.statistics import two_sided_p
from cytolake.schema import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from cytolake.session import create_small_dataframe
from tests.by_hand import id_of, number_of


def create_single_column_df(spark, values, data_type):
    return create_small_dataframe(
        spark, [(value,) for value in values], build_schema(x=data_type)
    )


def evaluate(spark, expression, values, data_type):
    return [
        row[0]
        for row in create_single_column_df(spark, values, data_type)
        .select(expression)
        .collect()
    ]


def test_round2_resolves_ties_on_scaled_double(spark):
    expected = {
        0.125: 0.12,
        0.545: 0.55,
        0.575: 0.57,
        1.015: 1.01,
        2.675: 2.68,
        -0.125: -0.12,
        None: None,
    }
    assert evaluate(spark, round2(F.col("x")), expected, DOUBLE) == list(
        expected.values()
    )


def test_null_if_missing_matches_only_exact_markers(spark):
    values = ["none", " NA", "na", "0", " "]
    actual = evaluate(
        spark, null_if_missing(F.col("x")), [None, *MISSING_MARKERS, *values], STRING
    )
    assert actual == [None] * (1 + len(MISSING_MARKERS)) + values


def test_parse_number_examples(spark):
    expected = {" 12 ": 12, "1e3": 1000, "61.": 61, ".5": 0.5, "5E-1": 0.5, "\t-7": -7}
    expected |= dict.fromkeys(
        [
            "abc",
            "1d",
            "7f",
            "1,000",
            "NaN",
            "inf",
            "1e999",
            "-1e999",
            "0x1F",
            "7\n",
            "",
            None,
        ]
    )
    assert evaluate(spark, parse_number(F.col("x")), expected, STRING) == list(
        expected.values()
    )


def test_parse_number_matches_reference_for_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product("70.e+- \nf", repeat=length)
    ]
    assert evaluate(spark, parse_number(F.col("x")), texts, STRING) == [
        number_of(text) for text in texts
    ]


def test_parse_id_matches_reference_for_all_short_names(spark):
    parts = ["sbj", "sb", "j", "0", "7", "+", "-", " ", "\t", "\n", "."]
    names = [
        "".join(combination)
        for length in range(5)
        for combination in product(parts, repeat=length)
    ]
    names += [
        f"sbj{number}" for number in (2**63 - 1, 2**63, -(2**63), -(2**63) - 1)
    ] + ["sbj" + "0" * 30 + "7"]
    assert evaluate(spark, parse_id(F.col("x"), "sbj"), names, STRING) == [
        id_of(name, "sbj") for name in names
    ]


def test_is_integral_requires_int64_range(spark):
    expected = {
        61.0: True,
        -0.0: True,
        60.5: False,
        -(2.0**63): True,
        2.0**63: False,
        1e30: False,
    }
    assert evaluate(spark, is_integral(F.col("x")), expected, DOUBLE) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    ("condition", "passing"),
    [
        (lambda: equals("x", None), [None, 49, 50, 79]),
        (lambda: equals("x", MISSING), [None]),
        (lambda: equals("x", 50), [50]),
        (lambda: isin_or_all("x", []), [None, 49, 50, 79]),
        (lambda: isin_or_all("x", [79, 79, 3]), [79]),
        (lambda: in_range("x", (50, 79)), [50, 79]),
        (lambda: in_range("x", (79, 50)), []),
        (lambda: in_range("x", None), [None, 49, 50, 79]),
    ],
)
def test_optional_filters(spark, condition, passing):
    assert [
        row.x
        for row in create_single_column_df(spark, [None, 49, 50, 79], LONG)
        .filter(condition())
        .collect()
    ] == passing


def test_custom_sort_puts_listed_values_first_in_given_order(spark):
    sorted_df = create_single_column_df(spark, [14, None, 0, 20, -7], LONG).orderBy(
        *custom_sort_keys("x", [20, 10, 0])
    )
    assert [row.x for row in sorted_df.collect()] == [20, 0, -7, 14, None]


def test_utc_date_and_week_start_ignore_session_time_zone(strained):
    timestamps = [
        dt.datetime(2025, 1, 12, 23, 59, 59, tzinfo=dt.UTC),
        dt.datetime(1969, 12, 31, 23, 59, 59, 5, dt.UTC),
    ]
    assert evaluate(strained, utc_date("x"), timestamps, TIMESTAMP) == [
        dt.date(2025, 1, 12),
        dt.date(1969, 12, 31),
    ]
    assert evaluate(strained, utc_week_start("x"), timestamps, TIMESTAMP) == [
        dt.date(2025, 1, 6),
        dt.date(1969, 12, 29),
    ]


def test_two_sided_p_keeps_precision_in_extreme_tail(spark):
    z_scores = [0.0, -1.959964, 8.0, 36.0]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores] + [0.0, 0.0]
    assert evaluate(
        spark, two_sided_p(F.col("x")), [*z_scores, 37.2, 500.0], DOUBLE
    ) == pytest.approx(expected, 1e-11, 0)

"""Test column expressions against hand-computed values."""

import datetime
import math

import pytest
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from halfstar.functions import numbers, text, times
from halfstar.runtime import literal_table


@pytest.fixture
def check(spark):
    """Assert that an expression maps each key of `cases`, of the given SQL type, to its value."""

    def assert_cases(expression, sql_type, cases):
        input_df = literal_table(spark, zip(cases), f"x {sql_type}")
        results = [row[0] for row in input_df.select(expression(col("x"))).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_release_year_extracts_first_parenthesised_number(check):
    cases = {
        "Paper Harbor (1995)": "1995",
        "Tin Sky (a.k.a. Lead Sky) (1988)": "1988",
        "Orbit: Part 2001 (1970)": "1970",
        "Gate (7) (1999)": "7",
        "Agent (007)": "007",
        "Saga (2001-2003)": None,
        "Saga ( 1999 )": None,
        "Digits (١٩٩٩)": None,
        "Untitled": None,
        None: None,
    }
    check(text.release_year, "STRING", cases)


def test_split_fixed_pads_short_lines_and_keeps_the_remainder(check):
    cases = {
        "2::x::y::z": ["2", "x", "y::z"],
        "3::short": ["3", "short", ""],
        "": ["", "", ""],
    }
    check(lambda line: text.split_fixed(line, "::", 3), "STRING", cases)


def test_delimiters_are_literal(check):
    check(
        lambda line: text.split_fields(line, ".|"), "STRING", {"a.|b.c": ["a", "b.c"]}
    )
    check(
        lambda line: text.replace_delimiter(line, "::", "\t"),
        "STRING",
        {"a:::b::": "a\t:b\t"},
    )


def test_integers_are_parsed_strictly(check):
    cases = {" +007 ": 7, "-9223372036854775808": -(2**63), "9223372036854775808": None}
    cases |= dict.fromkeys(["12.0", "NA", "", "\t1", "1 ", "١", "1e3", "+"])
    check(text.parse_integer, "STRING", cases)


def test_decimals_are_parsed_strictly(check):
    cases = {" 4.5": 4.5, "-1": -1.0} | dict.fromkeys(
        ["4,5", ".5", "4.", "NaN", "1e3", "4d"]
    )
    check(text.parse_decimal, "STRING", cases)


def test_genres_are_trimmed_and_deduplicated(check):
    cases = {" A |B|A||a|": ["A", "B", "a"], "": [], None: None}
    check(text.genre_list, "STRING", cases)


def test_epoch_conversion_uses_utc_and_returns_null_out_of_range(check):
    max_ts = times.MAX_EPOCH_SECONDS
    timestamp_cases = {
        946_684_800: 946_684_800,
        0: 0,
        max_ts: max_ts,
        -1: None,
        max_ts + 1: None,
        2**62: None,
    }
    check(
        lambda ts: unix_seconds(times.epoch_to_timestamp(ts)), "BIGINT", timestamp_cases
    )
    date_cases = {
        946_684_799: datetime.date(1999, 12, 31),
        946_684_800: datetime.date(2000, 1, 1),
    }
    check(times.epoch_to_date, "BIGINT", date_cases)
    check(lambda ts: times.utc_date(timestamp_seconds(ts)), "BIGINT", date_cases)


def test_bins_are_centred_and_right_closed(check):
    cases = {
        3.75: 3.5,
        3.76: 4.0,
        4.25: 4.0,
        0.25: 0.0,
        -0.25: -0.5,
        -0.24: 0.0,
        1e300: 1e300,
    }
    check(numbers.bin_center, "DOUBLE", cases)


def test_power_of_two_floor_is_exact(check):
    cases = {1: 1, 2: 2, 3: 2, 8: 8, 2**29: 2**29, 2**53 - 1: 2**52}
    check(numbers.power_of_two_floor, "BIGINT", cases)


def test_is_finite_and_is_on_scale(check):
    non_finite = dict.fromkeys([math.nan, math.inf, -math.inf], False)
    check(numbers.is_finite, "DOUBLE", {-1.0: True, None: False} | non_finite)
    check(
        numbers.is_on_scale,
        "DOUBLE",
        {0.5: True, 5.0: True, 0.0: False, 3.75: False} | non_finite,
    )


def test_rmse_is_null_if_any_prediction_is_missing(spark):
    rows = [
        ("whole", 4.0, 1.0),
        ("whole", 2.0, 6.0),
        ("holed", 4.0, 4.0),
        ("holed", 2.0, None),
    ]
    predictions = literal_table(
        spark, rows, "name STRING, rating DOUBLE, prediction DOUBLE"
    )
    scores = predictions.groupBy("name").agg(
        numbers.rmse(col("rating"), col("prediction"))
    )
    assert dict(scores.collect()) == {"whole": math.sqrt(12.5), "holed": None}

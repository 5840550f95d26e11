"""Tests for column expressions and time arithmetic. The malformed strings are synthetic."""

from datetime import datetime, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from ranlens.functions import clock, row_keys, text
from ranlens.functions.clock import HOUR_MS, TimeRange
from ranlens.functions.geometry import great_circle_m
from ranlens.functions.means import round_to_tenths, weighted_mean
from tests.builders import NINE_AM_MS


def evaluate(spark, expression, values, dtype="string"):
    """Evaluate an expression over column ``v`` and map each input value to its result."""
    df = spark.createDataFrame([(value,) for value in values], f"v {dtype}")
    return dict(df.select("v", expression).collect())


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "-90": -90,
        " 1.5\t": 1.5,
        "+.5": 0.5,
        "7.": 7,
        "-9.25E1": -92.5,
        "\x011": 1,
    }
    invalid = [
        None,
        "",
        "NIL",
        "NaN",
        "inf",
        "1e999",
        "1,5",
        "1d",
        "2F",
        "0x1p3",
        "−9",
        "٩",
        "1 2",
    ]
    expected = {**valid, **dict.fromkeys(invalid)}

    assert evaluate(spark, text.parse_number("v"), expected) == expected


def test_integer_parsers_accept_only_ascii_digits(spark):
    invalid = dict.fromkeys(
        [None, "", "NIL", " 7", "7\n", "-7", "7.0", "٧", "99999999999"]
    )
    expected = {"007": 7, "0000000007": 7, **invalid}

    assert evaluate(spark, text.parse_int("v"), expected) == expected
    assert evaluate(spark, text.parse_short_int("v"), expected) == {
        **expected,
        "0000000007": None,
    }


def test_extracts_tac_and_short_ecgi_from_trailing_segments(spark):
    areas = {"001-01-10": "10", "10": "10", "001-": "", None: None}
    cells = {"001-01-5-1": "5-1", "5-1 ": "5-1 ", "51": "51", None: None}

    assert evaluate(spark, text.extract_tracking_area_code("v"), areas) == areas
    assert evaluate(spark, text.to_short_ecgi("v"), cells) == cells


def test_rounds_half_away_from_zero_despite_float_error(spark):
    expected = {-95.15: -95.2, -95.14999999999999: -95.2, -95.1499: -95.1, 0.25: 0.3}
    weighted_df = spark.createDataFrame(
        [(-95.1, 3), (-95.2, 3)], "value double, weight long"
    )

    assert evaluate(spark, round_to_tenths(col("v")), expected, "double") == expected
    assert weighted_df.agg(weighted_mean("value", "weight")).first()[0] == -95.2


def test_great_circle_distance_from_zero_to_antipode(spark):
    distances = evaluate(
        spark, great_circle_m("0D", "0D", "v", "0D"), [0.0, 1.0, 180.0], "double"
    )

    assert distances == pytest.approx({0: 0, 1: 111_194.93, 180: 20_015_086.8})


@given(st.datetimes(datetime(1971, 1, 1), datetime(2200, 1, 1)))
def test_last_complete_hour_ended_less_than_an_hour_ago(now):
    hour = clock.get_last_complete_hour(now)

    assert hour == hour.whole_hours()
    assert hour.end_ms - hour.start_ms == HOUR_MS
    assert 0 <= clock.epoch_ms(now) - hour.end_ms < HOUR_MS


def test_last_complete_hour_just_after_midnight_is_in_previous_day():
    hour = clock.get_last_complete_hour(
        datetime(2018, 11, 4, 16, 5, tzinfo=timezone.utc)
    )

    assert clock.format_hour_labels(hour.start_ms) == ("2018-11-04", "23")
    assert clock.format_hour_labels(hour.end_ms) == ("2018-11-05", "0")


def test_time_range_rejects_end_before_start():
    with pytest.raises(ValueError):
        TimeRange(2, 1)


def test_date_and_hour_columns_match_python_labels(spark):
    times = [NINE_AM_MS + hours * HOUR_MS + ms for hours in range(24) for ms in (-1, 0)]
    labels = struct(clock.local_date("v"), clock.local_hour("v").cast("string"))

    assert evaluate(spark, labels, times, "long") == {
        t: clock.format_hour_labels(t) for t in times
    }


def test_event_key_requires_prefix_valid_salt_and_full_timestamp(spark):
    valid = ["hbase01-1541379600000", "hbase24-15413796000009-x"]
    invalid = [
        f"{prefix}-1541379600000"
        for prefix in ("hbase00", "hbase25", "HBASE01", " hbase01")
    ]
    expected = {
        **dict.fromkeys(valid, True),
        **dict.fromkeys([*invalid, "hbase01-154137", ""], False),
    }

    assert evaluate(spark, row_keys.is_event_key("v"), expected) == expected


def test_key_range_includes_start_and_excludes_end_for_every_salt(spark):
    in_range_by_offset = {-1: False, 0: True, HOUR_MS - 1: True, HOUR_MS: False}
    expected = {
        f"hbase{salt:02d}-{NINE_AM_MS + offset}{suffix}": in_range
        for salt in range(1, row_keys.NUM_SALT_BUCKETS + 1)
        for offset, in_range in in_range_by_offset.items()
        for suffix in ("", "-9")
    }
    hour = TimeRange(NINE_AM_MS, NINE_AM_MS + HOUR_MS)

    assert evaluate(spark, row_keys.key_in_time_range("v", hour), expected) == expected

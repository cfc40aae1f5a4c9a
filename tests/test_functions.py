"""Tests for column expressions. The malformed inputs are synthetic."""

import math
from datetime import date, datetime

import pytest

from kerbside.functions import clock, geo, parsing
from kerbside.plans import routes
from tests.support import (
    DAY,
    HOUR,
    NEW_YEAR_MS,
    assert_same_rows,
    encode_polyline,
    create_df,
    ms_to_datetime,
    rows,
)


def evaluate_column(spark, data_type, values, column):
    return [
        row[0]
        for row in create_df(
            spark, f"value {data_type}", [(value,) for value in values]
        )
        .select(column)
        .collect()
    ]


def documents(spark, *bodies):
    values = [
        (doc_id, "town", ms_to_datetime(0), body) for doc_id, body in enumerate(bodies)
    ]
    return create_df(
        spark, "doc_id bigint, feed string, landed_at timestamp, body string", values
    )


def test_integers_are_parsed_strictly(spark):
    valid_cases = {" +007 ": 7, "-9223372036854775808": -(2**63), "0" * 40 + "1": 1}
    invalid_inputs = [
        None,
        "",
        " ",
        "1.0",
        "1e3",
        "1,000",
        "9223372036854775808",
        "1\n",
        "\t1",
        "१२",
        "- 1",
        "1L",
    ]
    actual = evaluate_column(
        spark, "string", [*valid_cases, *invalid_inputs], parsing.as_integer("value")
    )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_decimals_are_parsed_strictly(spark):
    valid_cases = {
        "38.5": 38.5,
        " -1. ": -1.0,
        ".5": 0.5,
        "+3.8E+01": 38.0,
        "1e-999": 0.0,
        "1000": 1000.0,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "NaN",
        "inf",
        "-Infinity",
        "1e999",
        "9" * 400,
        "1,5",
        "1d",
        "0x1p3",
        "1.5\n",
        "1e",
    ]
    actual = evaluate_column(
        spark, "string", [*valid_cases, *invalid_inputs], parsing.as_decimal("value")
    )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_parse_csv_line_splits_fields_or_returns_null_if_malformed(spark):
    cases = {
        'a,,"b,""c"""': ["a", "", 'b,"c"'],
        "": [""],
        '"open,1': None,
        'a"b': None,
        '"a"b': None,
    }
    cases["x," * 50_000] = ["x"] * 50_000 + [""]
    assert evaluate_column(
        spark, "string", cases, parsing.parse_csv_line("value")
    ) == list(cases.values())


def test_date_functions_use_utc_and_handle_pre_epoch_timestamps(spark):
    timestamps = [-1, 0, NEW_YEAR_MS - 1, NEW_YEAR_MS]
    assert evaluate_column(spark, "bigint", timestamps, clock.utc_hour("value")) == [
        23,
        0,
        23,
        0,
    ]
    assert evaluate_column(spark, "bigint", timestamps, clock.is_weekend("value")) == [
        False,
        False,
        True,
        False,
    ]
    assert evaluate_column(
        spark, "bigint", [-1, 2**63 - 1], clock.utc_date("value")
    ) == [date(1969, 12, 31), None]
    assert evaluate_column(
        spark, "bigint", timestamps[2:], clock.week_start("value")
    ) == [date(2023, 12, 25), date(2024, 1, 1)]


def test_local_timestamp_handles_daylight_saving_time(spark):
    dst_start_ms = NEW_YEAR_MS + 90 * DAY + HOUR
    actual = evaluate_column(
        spark,
        "bigint",
        [dst_start_ms - 1000, dst_start_ms, 2**62],
        clock.to_local_timestamp("value", "Europe/Paris"),
    )
    assert actual == [datetime(2024, 3, 31, 1, 59, 59), datetime(2024, 3, 31, 3), None]


def test_haversine_edge_cases(spark):
    pairs = [
        (5.0, 5.0, 5.0, 5.0),
        (0.0, 179.5, 0.0, -179.5),
        (12.0, -94.0, -12.0, 86.0),
        (None, 0.0, 0.0, 0.0),
    ]
    actual = (
        create_df(spark, "a double, b double, c double, d double", pairs)
        .select(geo.haversine_km(*"abcd"))
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx(
        [0, 6371 * math.pi / 180, 6371 * math.pi, None]
    )


def test_valid_polylines_round_trip_and_malformed_ones_are_dropped(spark):
    points = [
        (-90.0, 180.0),
        (90.0, -180.0),
        (0.00001, -0.00001),
        (0.00001, -0.00001),
        (38.5, -120.2),
    ] * 2000
    encoded = encode_polyline(points)
    malformed = [
        None,
        "",
        encoded[:-1],
        encoded + "?",
        encoded + "é?",
        "_______??",
        encode_polyline([(0, 0), (0, 180.00001)]),
    ]
    shapes_df = create_df(
        spark,
        "route_id string, poly string",
        [(str(n), poly) for n, poly in enumerate([encoded, *malformed])],
    )
    expected_rows = [
        ("0", point_no, *point) for point_no, point in enumerate(points, 1)
    ]
    assert_same_rows(
        routes.decode_shape_points(shapes_df).drop("along_km").collect(), expected_rows
    )

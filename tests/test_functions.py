"""Tests for column expressions, using hand-picked and generated values."""

import math
from datetime import date
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, struct

from kerbline.functions.dates import (
    calendar_features,
    date_text,
    parse_date,
    parse_time,
    season_name,
)
from kerbline.functions.geometry import area_km2, point
from kerbline.functions.markers import marker_color, popup_text
from kerbline.functions.numbers import round_half_even, whole_number
from kerbline.functions.predicates import (
    all_present,
    any_present,
    none_in,
    not_all_equal,
    within_box,
)
from kerbline.functions.projections import STATE_PLANE_SRID, map_pixel
from kerbline.functions.severity import severity
from kerbline.sources.tables import create_small_df
from tests.tables import box


def evaluate_expression(spark, schema, inputs, expression):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in create_small_df(spark, rows, schema).select(expression).collect()
    ]


def assert_expression_results(spark, schema, expression, expected):
    assert (
        dict(zip(expected, evaluate_expression(spark, schema, expected, expression)))
        == expected
    )


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    valid = {
        "03/31/2021": date(2021, 3, 31),
        "1/2/2020": date(2020, 1, 2),
        "2020-02-29": date(2020, 2, 29),
        "1/1/1000": date(1000, 1, 1),
        "10/10/1582": date(1582, 10, 10),
        "9999-12-31": date(9999, 12, 31),
    }
    invalid = [
        None,
        "",
        "2/29/2021",
        "13/1/2020",
        " 1/2/2020",
        "1/2/2020\n",
        "2020-1-2",
        "1/2/0999",
        "١/٢/٢٠٢٠",
    ]
    assert_expression_results(
        spark, "text string", parse_date("text"), valid | dict.fromkeys(invalid)
    )


def test_strict_parse_date_raises_on_invalid_input_but_allows_null(spark):
    assert_expression_results(
        spark,
        "text string",
        parse_date("text", strict=True),
        {None: None, "1/2/2020": date(2020, 1, 2)},
    )
    with pytest.raises(PySparkException, match="Unreadable date: soon"):
        evaluate_expression(
            spark, "text string", ["soon"], parse_date("text", strict=True)
        )


def test_parse_time(spark):
    invalid = dict.fromkeys([None, "24:00", "12:60", "9.30", "7:05 ", "007:05"])
    well_formed = {
        "0:0": "00:00:00",
        "7:5": "07:05:00",
        "23:59": "23:59:00",
        "7:05:09": None,
    }
    assert_expression_results(
        spark, "text string", parse_time("text"), well_formed | invalid
    )
    assert_expression_results(
        spark,
        "text string",
        parse_time("text", with_seconds=True),
        {"7:5:9": "07:05:09", "7:05": None},
    )


def test_seasons_are_quarters_and_weeks_start_on_monday(spark):
    features = struct(
        *calendar_features("day").values(), season_name("day"), date_text("day")
    )
    expected = {
        date(2021, 3, 29): (2021, 3, 0, 0, 1, "Winter", "2021-03-29"),
        date(2021, 4, 2): (2021, 4, 4, 0, 2, "Spring", "2021-04-02"),
        date(2021, 7, 3): (2021, 7, 5, 1, 3, "Summer", "2021-07-03"),
        date(2021, 12, 26): (2021, 12, 6, 1, 4, "Fall", "2021-12-26"),
    }
    assert_expression_results(spark, "day date", features, expected)


def test_integer_conversion_truncates_and_defaults_to_zero(spark):
    in_range = {2.9: 2, -2.9: -2, 2147483647.0: 2147483647, -2147483648.0: -2147483648}
    assert_expression_results(
        spark,
        "x double",
        whole_number("x"),
        in_range | dict.fromkeys([None, math.nan, math.inf, 2147483648.0], 0),
    )
    assert_expression_results(
        spark, "x double", round_half_even("x"), {36.5: 36, 37.5: 38, 36.51: 37}
    )


def test_severity_returns_most_severe_matching_class(spark):
    expected = {
        (1, 5): "Fatal",
        (0, 3): "Major Injury",
        (0, 2): "Minor Injury",
        (-1, -1): "No Injury",
    }
    assert_expression_results(
        spark, "killed int, injured int", severity("killed", "injured"), expected
    )
    assert_expression_results(
        spark,
        "name string",
        marker_color("name"),
        {"Fatal": "red", "No Injury": "purple", "fatal": None},
    )


def test_predicates_are_null_safe(spark):
    columns = ["a", "b"]
    predicates = struct(
        all_present(columns),
        any_present(columns),
        not_all_equal(columns, "x"),
        none_in(columns, ["y"]),
    )
    expected = {
        (None, None): (False, False, True, True),
        ("x", None): (False, True, True, True),
        ("x", "x"): (True, True, False, True),
        ("x", "y"): (True, True, True, False),
    }
    assert_expression_results(spark, "a string, b string", predicates, expected)


def test_bounding_box_is_inclusive(spark):
    expected = {
        (40.5774, -73.7004): True,
        (45.01585, -74.2591): True,
        (40.5773, -74): False,
        (math.nan, -74): False,
    }
    assert_expression_results(
        spark, "latitude double, longitude double", within_box(), expected
    )


def _to_state_plane(longitude, latitude):
    """Project degrees to State Plane feet using the standard Lambert conformal conic formulas."""
    e = 0.0818191910428158

    def m(degrees):
        return math.cos(math.radians(degrees)) / math.sqrt(
            1 - (e * math.sin(math.radians(degrees))) ** 2
        )

    def t(degrees):
        sine = math.sin(math.radians(degrees))
        return math.tan(math.radians(45 - degrees / 2)) / (
            (1 - e * sine) / (1 + e * sine)
        ) ** (e / 2)

    parallel_1, parallel_2 = 40 + 40 / 60, 41 + 2 / 60
    n = math.log(m(parallel_1) / m(parallel_2)) / math.log(
        t(parallel_1) / t(parallel_2)
    )
    origin_radius, radius = (
        6378137 * m(parallel_1) / n * (t(lat) / t(parallel_1)) ** n
        for lat in (40 + 10 / 60, latitude)
    )
    angle = n * math.radians(longitude + 74)
    return (300_000 + radius * math.sin(angle)) * 3937 / 1200, (
        origin_radius - radius * math.cos(angle)
    ) * 3937 / 1200


def test_state_plane_projection_round_trip(spark):
    coordinates = [
        (-74.0, 40 + 10 / 60),
        (-74.25, 40.5),
        (-73.7, 40.92),
        (-72.0, 45.0),
        (-80.0, 30.0),
    ]
    projected = [_to_state_plane(*lon_lat) for lon_lat in coordinates]
    assert projected[0] == pytest.approx((984250, 0), abs=1e-6)
    actual = evaluate_expression(
        spark,
        "x double, y double",
        projected,
        array(*point("x", "y", STATE_PLANE_SRID)),
    )
    assert actual == [pytest.approx(lon_lat, abs=1e-11) for lon_lat in coordinates]
    with pytest.raises(ValueError, match="3857"):
        point("x", "y", 3857)


def test_origin_projects_to_map_center(spark):
    assert evaluate_expression(
        spark, "latitude double, longitude double", [(0.0, 0.0)], array(*map_pixel(1))
    ) == [[256, 256]]


def test_area_subtracts_holes_regardless_of_winding_order(spark):
    shell = box(-74, 40, -73, 41)
    hole = box(-73.75, 40.25, -73.25, 40.75)
    multipolygons = [[[shell]], [[shell[::-1], hole]], [[shell, hole], [hole]]]
    areas = evaluate_expression(
        spark,
        "outline array<array<array<array<double>>>>",
        multipolygons,
        area_km2("outline"),
    )
    assert areas == pytest.approx(
        [84.3 * 111.2 * fraction for fraction in (1, 0.75, 1)]
    )


def test_popup_text_escapes_html_and_uses_shortest_float_repr(spark):
    assert_expression_results(
        spark,
        "text string",
        popup_text("<b>{text}</b>"),
        {'a<b> &lt; "c"': '<b>a&lt;b&gt; &amp;lt; "c"</b>'},
    )
    rng = Random(1)
    numbers = [
        41.0,
        *(
            round(rng.choice([1, -1]) * rng.uniform(40, 75), rng.randint(1, 16))
            for _ in range(5000)
        ),
    ]
    assert_expression_results(
        spark,
        "x double",
        popup_text("{x}"),
        {number: repr(number) for number in numbers},
    )

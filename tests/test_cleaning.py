"""Tests for the cleaning rules, using one row per case, and for the tables and reports the cleaning jobs write."""

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException

from kerbline.errors import MissingInputError
from kerbline.operators.persons import person_detail
from kerbline.operators.profiling import get_distinct_values
from kerbline.operators.values import fill_defaults, recode
from kerbline.plans import inputs
from kerbline.plans.cleaning import (
    clean_crash_locations,
    clean_person_detail,
    merge_crash_persons,
)
from kerbline.plans.quality import cleaning_funnel, preview_merged_rows
from kerbline.sources.tables import create_small_df
from tests.comparison import collect_sorted_rows
from tests.tables import (
    BOROUGHS,
    OUTLINES,
    crash,
    create_input_df,
    person,
    write_tables,
)

CRASHES = [
    crash(
        1,
        hurt=(5, 1),
        factors=("Illnes", "Does Not Apply"),
        crash_date="03/31/2021",
        crash_time="2:39",
    ),
    crash(
        2, at=(40.75, -73.90), hurt=(3, 0), factors=("Unspecified", "Drugs (illegal)")
    ),
    crash(3, at=(40.73, -74.08), hurt=(2, None), crash_date="1/1/1000"),
    crash(4, at=(40.85, -73.85), hurt=(None, None)),
    crash(5, at=(40.5774, -73.7004), hurt=(1, 0)),  # on a corner of the bounding box
    crash(6, at=(40.70, -73.80)),  # at the same latitude as a vertex
    crash(7, location_text=None),
    crash(8, at=(0.0, 0.0)),
    crash(9, at=(40.575, -74.00)),  # in a borough but south of the bounding box
    crash(10, factors=("Glare", None)),
    crash(11, factors=("Unspecified", "Unspecified")),
    crash(12, factors=("80", "Glare")),
    crash(13, factors=("Glare", "1")),
    crash(14, at=(40.63, -73.96)),  # in a polygon hole
    crash(15, at=(40.60, -73.86)),  # on a shared edge
    crash(16, at=(40.80, -73.92)),  # on a vertex
    crash(17, at=(43.00, -73.90)),
    crash(18, crash_date="02/30/2021"),
    crash(19, crash_time=None),
]

# The mean age is 36.5, including rows that cleaning drops.
PERSONS = [
    person(
        1,
        1,
        person_age=20,
        person_type="Occupant",
        person_sex="M",
        bodily_injury="Head",
        ejection="Ejected",
    ),
    person(2, 1, person_type="None"),
    person(
        3, 2, person_age=30, person_sex="U", bodily_injury="Does Not Apply", ejection=""
    ),
    person(4, 2, person_age=90, bodily_injury="Unknown"),
    person(5, 999, person_age=6),
    person(6, None),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        crashes=CRASHES,
        persons=PERSONS,
        boroughs=BOROUGHS,
    )


def test_cleans_locations_and_writes_quarantine_and_null_report(
    spark, data_dir, warehouse
):
    locations_df = clean_crash_locations(spark, data_dir, warehouse.folder)
    assert collect_sorted_rows(
        locations_df.select("collision_id", "accident_severity", "borough")
    ) == [
        (1, "Fatal", "Lakeside"),
        (2, "Major Injury", "Elbow"),
        (3, "Minor Injury", "Île Double"),
        (4, "No Injury", "Northfield"),
        (5, "Minor Injury", "Elbow"),
        (6, "No Injury", "Elbow"),
    ]
    first_row, _, third_row, *_ = collect_sorted_rows(locations_df)
    assert first_row[1:9] == (
        date(2021, 3, 31),
        "02:39:00",
        40.6,
        -74.0,
        5,
        1,
        "Illness",
        "Does Not Apply",
    )
    assert third_row[1] == date(1000, 1, 1)
    quarantine_df = warehouse.read("unreadable_crashes").select(
        "collision_id", "reason"
    )
    assert collect_sorted_rows(quarantine_df) == [(18, "bad_date"), (19, "bad_time")]
    null_counts = warehouse.read_report("crash_nulls")
    assert null_counts["before_cleaning"]["number_of_persons_killed"] == 2
    assert not any(null_counts["after_cleaning"].values())


def test_funnel_counts_each_dropped_row_under_first_failed_rule(spark, data_dir):
    assert [
        row[3] for row in collect_sorted_rows(cleaning_funnel(spark, data_dir))
    ] == [1, 2, 1, 1, 2, 2, 4]


def test_person_detail_keeps_nulls_and_imputes_mean_age_rounded_half_to_even(
    spark, data_dir, warehouse
):
    detail_rows = collect_sorted_rows(
        clean_person_detail(spark, data_dir, warehouse.folder)
    )
    assert detail_rows == collect_sorted_rows(warehouse.read("person_detail"))
    assert detail_rows == [
        (1, 1, 20, "Occupant", "Male", "Head", "Ejected"),
        (2, 1, 36, "None", "UNKNOWN", None, None),
        (3, 2, 30, None, "Unknown", "Does Not Apply", ""),
        (5, 999, 6, None, "UNKNOWN", None, None),
        (6, None, 36, None, "UNKNOWN", None, None),
    ]
    assert warehouse.read_report("person_nulls")["person_age"] == 2


def test_age_defaults_to_zero_when_no_valid_age_exists(spark):
    assert (
        person_detail(create_input_df(spark, "persons", [person(1, 1, person_age=4e9)]))
        .first()
        .person_age
        == 0
    )


def test_merge_normalizes_unknown_values_and_overwrites_on_rerun(
    spark, data_dir, warehouse
):
    merge_crash_persons(spark, data_dir, warehouse.folder)
    merged_df = merge_crash_persons(spark, data_dir, warehouse.folder)
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        warehouse.read("merged_data")
    )
    columns = [
        "person_key",
        "contributing_factor_vehicle_2",
        "person_type",
        "person_sex",
        "bodily_injury",
        "ejection",
    ]
    assert collect_sorted_rows(merged_df.select(*columns)) == [
        (1, "Unknown", "Occupant", "Male", "Head", "Ejected"),
        (2, "Unknown", "None", "UNKNOWN", "Unknown", "Unknown"),
        (3, "Drugs (Illegal)", "Unknown", "Unknown", "Unknown", ""),
    ]
    assert warehouse.read_report("merge_rows") == {
        "location_data": 6,
        "person_detail": 5,
        "merged_data": 3,
    }


def test_preview_skips_crashes_without_matching_persons(spark, tmp_path):
    crashes = [crash(collision_id) for collision_id in range(50)]
    persons = [person(1, 49), person(2, 0), person(3, 48)]
    preview_df = preview_merged_rows(
        spark,
        write_tables(tmp_path, crashes=crashes, persons=persons, boroughs=BOROUGHS),
        2,
    )
    assert collect_sorted_rows(preview_df.select("row_no", "person_key")) == [
        (1, 2),
        (2, 3),
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="the table persons"):
        clean_person_detail(spark, str(tmp_path))


def _write_geojson_inputs(input_dir, outlines):
    features = [
        {
            "properties": {"boro_name": name},
            "geometry": {"type": "MultiPolygon", "coordinates": outline},
        }
        for name, outline in outlines.items()
    ]
    (input_dir / "boroughs.geojson").write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )
    return write_tables(input_dir, crashes=CRASHES)


def test_reads_boroughs_from_geojson(spark, data_dir, tmp_path):
    locations_df = inputs.locations(spark, _write_geojson_inputs(tmp_path, OUTLINES))
    assert collect_sorted_rows(locations_df) == collect_sorted_rows(
        inputs.locations(spark, data_dir)
    )


def test_invalid_borough_geometry_fails_job(spark, tmp_path):
    with pytest.raises(PySparkException, match="bad_geometry"):
        inputs.locations(
            spark,
            _write_geojson_inputs(tmp_path, OUTLINES | {"Open": [[[[0, 0], [1, 1]]]]}),
        )


def test_recode_and_fill_defaults_only_change_matching_values(spark):
    df = create_small_df(
        spark, [("a", "a b", None), ("b", "a", 1)], "x string, y string, n int"
    )
    assert collect_sorted_rows(recode(df, {"a": "b", "b": "c"})) == [
        ("b", "a b", None),
        ("c", "b", 1),
    ]
    assert collect_sorted_rows(
        fill_defaults(df, {"n": 0, "absent": "z"}).select("n")
    ) == [(0,), (1,)]


def test_distinct_values_include_null_in_order_of_appearance(spark):
    df = create_small_df(
        spark, [(3, "a"), (1, "z"), (2, None), (4, "z")], "id int, letter string"
    )
    distinct_df = get_distinct_values(df, ["letter"], ["id"]).select("seen_no", "value")
    assert collect_sorted_rows(distinct_df) == [(1, "z"), (2, None), (3, "a")]

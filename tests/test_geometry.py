"""Tests for point-in-polygon and nearest-shape joins against brute force, and for the geography jobs' output tables."""

import json
import math
from itertools import pairwise, product
from random import Random

import pytest

from kerbline.operators.containment import index_shapes
from kerbline.operators.nearest_shape import with_nearest_shape
from kerbline.plans.geography import (
    read_zone_geojson,
    recover_crash_positions,
    reproject_borough_outlines,
)
from kerbline.sources.tables import create_small_df
from tests.comparison import collect_sorted_rows
from tests.tables import box, crash, ring, write_tables

SHAPES_SCHEMA = "shape int, outline array<array<array<array<double>>>>"
POINTS_SCHEMA = "longitude double, latitude double"


def _classify_point_in_ring(x, y, vertices):
    crossings = 0
    for (x1, y1), (x2, y2) in pairwise(vertices):
        in_extent = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)
        if in_extent and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
            return "on"
        # Cast the ray north, a different direction from the implementation under test.
        crossings += (x1 > x) != (x2 > x) and y < y1 + (y2 - y1) * (x - x1) / (x2 - x1)
    return "in" if crossings % 2 else "out"


def _contains(multipolygon, x, y):
    positions = [
        [_classify_point_in_ring(x, y, vertices) for vertices in polygon]
        for polygon in multipolygon
    ]
    on_boundary = any("on" in polygon for polygon in positions)
    return not on_boundary and any(
        shell == "in" and "in" not in holes for shell, *holes in positions
    )


@pytest.mark.parametrize(
    "strategy", ["spark", "as_if_large"], ids=["broadcast", "shuffled"]
)
def test_containment_matches_brute_force_including_boundary_points(
    spark, request, strategy
):
    request.getfixturevalue(strategy)
    rng = Random(3)

    def make_random_ring():
        return ring(
            *(
                (rng.randint(-8, 8), rng.randint(-8, 8))
                for _ in range(rng.randint(3, 7))
            )
        )

    circle = ring(
        *(
            (round(7 * math.cos(n / 20) * 8) / 8, round(7 * math.sin(n / 20) * 8) / 8)
            for n in range(126)
        )
    )
    multipolygons = [
        [
            [make_random_ring() for _ in range(rng.randint(1, 3))]
            for _ in range(rng.randint(1, 2))
        ]
        for _ in range(12)
    ]
    multipolygons += [[[circle, box(-3, -3, 3, 3)], [box(-1, -1, 1, 1)]]] * 10
    grid_points = [(x / 2, y / 2) for x, y in product(range(-18, 19), repeat=2)] + [
        (0.5, 0.5)
    ] * 700
    expected = sorted(
        (*point, n)
        for point in grid_points
        for n, geometry in enumerate(multipolygons)
        if _contains(geometry, *point)
    )

    index = index_shapes(
        create_small_df(spark, list(enumerate(multipolygons)), SHAPES_SCHEMA), "shape"
    )
    points_df = create_small_df(spark, grid_points, POINTS_SCHEMA)
    contained = {(x, y) for x, y, _ in expected}
    assert collect_sorted_rows(index.locate(points_df)) == expected
    assert collect_sorted_rows(index.inside(points_df)) == sorted(
        point for point in grid_points if point in contained
    )
    assert collect_sorted_rows(index.outside(points_df)) == sorted(
        point for point in grid_points if point not in contained
    )


def test_broadcast_size_estimate_is_upper_bound_on_indexed_edges(spark):
    zigzag_ring = ring(*((n / 10, n % 2 * 5) for n in range(200)), (20, -1), (0, -1))
    index = index_shapes(
        create_small_df(
            spark, [(1, [[zigzag_ring]]), (2, [[box(0, 0, 900, 1)]])], SHAPES_SCHEMA
        ),
        "shape",
    )
    edge_count = sum(
        len(r.edges)
        for cell in index.cells.collect()
        for rings in cell["_polygons"] or []
        for r in rings
    )
    assert 0 < edge_count <= index.grid.max_edges


def _distance_to_ring_metres(x, y, vertices):
    def distance_to_edge(start, end):
        a, b = (
            complex((vx - x) * 84_300, (vy - y) * 111_200) for vx, vy in (start, end)
        )
        return (
            abs(a + (b - a) * min(max((-a / (b - a)).real, 0), 1)) if a != b else abs(a)
        )

    return min(distance_to_edge(*edge) for edge in pairwise(vertices))


def test_nearest_shape_matches_brute_force_for_near_and_distant_points(spark):
    rng = Random(5)

    def make_ring_around(x, y):
        radii = (rng.uniform(0.01, 0.03) for _ in range(90))
        return ring(
            *(
                (x + r * math.cos(n / 14.4), y + r * math.sin(n / 14.4))
                for n, r in enumerate(radii)
            )
        )

    rings = [make_ring_around(-74 + n / 15, 40.7 + n % 2 / 20) for n in range(5)] + [
        box(1, 1, 2, 2),
        box(2, 1, 3, 2),
    ]
    points = [
        (rng.gauss(-73.9, stddev), rng.gauss(40.7, stddev))
        for stddev in (0.1, 1, 15)
        for _ in range(100)
    ]
    points += [(2.0, 1.5), (2.0, 1.5), (2.0, 5.0)]
    shapes_df = create_small_df(
        spark, [(n, [[vertices]]) for n, vertices in enumerate(rings)], SHAPES_SCHEMA
    )
    actual = collect_sorted_rows(
        with_nearest_shape(
            create_small_df(spark, points, POINTS_SCHEMA), shapes_df, "shape"
        )
    )
    assert [row[:2] for row in actual] == sorted(points)
    for x, y, shape_id, distance_metres in actual:
        distances = [_distance_to_ring_metres(x, y, vertices) for vertices in rings]
        assert distance_metres == pytest.approx(min(distances), abs=1e-6)
        assert shape_id == next(
            n
            for n, distance in enumerate(distances)
            if distance <= min(distances) + 0.001
        )


def test_zones_are_stored_or_quarantined(spark, awkward_dir, warehouse):
    statuses = collect_sorted_rows(
        read_zone_geojson(spark, awkward_dir, warehouse.folder).select(
            "zone_id", "status"
        )
    )
    assert {status for _, status in statuses} == {
        "ok",
        "bad_json",
        "bad_geometry",
        "bad_srid",
    }
    assert collect_sorted_rows(warehouse.read("zones").select("zone_id")) == [
        row[:1] for row in statuses if row[1] == "ok"
    ]
    quarantined_df = warehouse.read("invalid_zones").select("zone_id", "status")
    assert collect_sorted_rows(quarantined_df) == [
        row for row in statuses if row[1] != "ok"
    ]


def test_boroughs_with_unsupported_srid_are_reported(
    spark, awkward_dir, warehouse, caplog
):
    reproject_borough_outlines(spark, awkward_dir, warehouse.folder)
    assert collect_sorted_rows(warehouse.read("unsupported_boroughs")) == [
        ("Unsupported", 3857)
    ]
    assert "unsupported coordinate system" in caplog.text


def test_geojson_feature_allows_duplicate_property_keys(spark, tmp_path):
    geometry = json.dumps({"type": "Polygon", "coordinates": [box(0, 0, 1, 1)]})
    feature = f'{{"properties": {{"note": 1, "note": 2, "zone_name": "Twice"}}, "geometry": {geometry}}}'
    data_dir = write_tables(
        tmp_path, zone_features=[{"zone_id": 1, "srid": 4326, "feature_json": feature}]
    )
    assert read_zone_geojson(spark, data_dir).first()[:3] == (1, "ok", "Twice")


def test_missing_coordinates_are_imputed_from_most_frequent_junction_position(
    spark, tmp_path
):
    locations = [
        *[
            ((40.7, -74.0), "Éla Road", "Bay St"),
            ((40.6, -73.9), " bay  st", "ÉLA ROAD"),
        ]
        * 2,
        ((40.58, -74.0), "Éla Road", "Bay St"),
        ((math.nan, -74.0), "BAY ST ", "éla road"),
        ((0.0, 0.0), "Bay St", "Hill St"),
        ((None, None), "Bay St", " N/A"),
    ]
    crashes = [
        crash(n, lat_lon, on_street_name=street, cross_street_name=cross)
        for n, (lat_lon, street, cross) in enumerate(locations)
    ]
    assert collect_sorted_rows(
        recover_crash_positions(spark, write_tables(tmp_path, crashes=crashes))
    ) == [
        (5, "recovered", 40.6, -73.9, 5, 2),
        (6, "unknown_junction", None, None, 0, 0),
        (7, "no_junction", None, None, 0, 0),
    ]

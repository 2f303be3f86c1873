"""Tests for the invariants of clustering, k-means centers, heatmap tiles and approximate aggregates."""

import struct
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from kerbline.models.centers import with_centers
from kerbline.operators import components
from kerbline.operators.components import find_component_roots
from kerbline.operators.heat_tiles import render_tiles
from kerbline.operators.leaders import with_leaders
from kerbline.operators.sketches import estimate_distinct_counts
from kerbline.plans import maps, maps_sql
from kerbline.plans.cleaning_sql import LOCATION_ROWS
from kerbline.plans.hotspots import kmeans_hotspot_centers
from kerbline.plans.inputs_sql import IS_SERIOUS, WITH_LABELLED, known
from kerbline.plans.reports import approx_age_quantiles, approx_distinct_crashes
from kerbline.sources.tables import create_small_df
from tests.comparison import assert_matches_sql, collect_sorted_rows, run_sql

COORDINATES_SCHEMA = "latitude double, longitude double"


def pixels(latitude, longitude, zoom=12):
    """Return Web Mercator pixel coordinates as complex numbers, so that ``abs`` gives distances."""
    x = (longitude + 180) / 360
    y = (1 - np.arcsinh(np.tan(np.radians(latitude))) / np.pi) / 2
    return np.asarray(256 * 2**zoom * (x + 1j * y))


def pixel_to_lat_lon(x, y, zoom):
    map_size = 256 * 2**zoom
    return (
        float(np.degrees(np.arctan(np.sinh(np.pi * (1 - 2 * y / map_size))))),
        x / map_size * 360 - 180,
    )


def assert_valid_leaders(clustered_df):
    pdf = clustered_df.toPandas()
    points = pixels(pdf.latitude, pdf.longitude)
    assigned_leaders = pixels(pdf.leader_latitude, pdf.leader_longitude)
    leaders, leader_indices, cluster_sizes = np.unique(
        assigned_leaders, return_inverse=True, return_counts=True
    )
    assert (abs(points - assigned_leaders) <= 80).all()
    assert (
        abs(leaders[:, None] - leaders)[np.triu_indices(len(leaders), 1)] > 80
    ).all()
    assert (
        np.isin(leaders, points).all()
        and (assigned_leaders == points)[np.isin(points, leaders)].all()
    )
    assert len(set(zip(points, assigned_leaders))) == len(set(points))
    assert (pdf.cluster_size == cluster_sizes[leader_indices]).all()


@pytest.mark.parametrize("data", ["sample_dir", "empty_dir"])
def test_radius_marker_clusters(spark, request, data):
    data_dir = request.getfixturevalue(data)
    clustered_df = maps.radius_marker_clusters(spark, data_dir)
    assert_matches_sql(
        clustered_df.select(clustered_df.columns[:4]), maps_sql.HEAT_POINTS, data_dir
    )
    assert_valid_leaders(clustered_df)


def test_leader_clustering_handles_dense_skewed_points(spark, as_if_large):
    points = (
        np.random.default_rng(2)
        .uniform((40.6, -74.1), (40.8, -73.8), (4000, 2))
        .tolist()
    )
    clustered_df = with_leaders(
        create_small_df(spark, points + [(40.7, -74.0)] * 2000, COORDINATES_SCHEMA)
    )
    assert clustered_df.count() == 6000
    assert_valid_leaders(clustered_df)


def test_connected_components_merge_across_all_grid_levels(spark, monkeypatch):
    monkeypatch.setattr(components, "SQUARE_BITS", 3)
    nodes = np.random.default_rng(4).permutation(600).tolist()
    edges = [(nodes[x], nodes[x + 1], x, 5, x + 1, 5) for x in range(599) if x != 99]
    edges_df = create_small_df(
        spark,
        edges,
        "a bigint, b bigint, a_x bigint, a_y bigint, b_x bigint, b_y bigint",
    )
    expected = [
        (node, min(component))
        for component in (nodes[:100], nodes[100:])
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_rows(find_component_roots(edges_df)) == sorted(expected)


def assert_converged_centers(pdf):
    points = (pdf.longitude * 84_300 + 1j * pdf.latitude * 111_200).to_numpy()
    assigned_centers = (
        pdf.center_longitude * 84_300 + 1j * pdf.center_latitude * 111_200
    ).to_numpy()
    centers = np.unique(assigned_centers)
    assert (
        sorted(set(pdf.center_no)) == list(range(1, len(centers) + 1))
        and len(centers) <= 20
    )
    assert (
        abs(points - assigned_centers) <= abs(points[:, None] - centers).min(axis=1) + 1
    ).all()
    assert all(
        abs(points[assigned_centers == center].mean() - center) <= 100
        for center in centers
    )
    return (abs(points - assigned_centers) ** 2).sum(), (
        abs(points - points.mean()) ** 2
    ).sum()


def test_kmeans_hotspot_centers(spark, sample_dir, empty_dir):
    pdf = kmeans_hotspot_centers(spark, sample_dir).toPandas()
    serious_crash_ids = run_sql(f"{LOCATION_ROWS} WHERE {IS_SERIOUS}", sample_dir)[
        "collision_id"
    ].to_pylist()
    assert sorted(pdf.collision_id) == sorted(set(serious_crash_ids))
    within_cluster_sse, total_sse = assert_converged_centers(pdf)
    assert within_cluster_sse <= 0.07 * total_sse
    assert kmeans_hotspot_centers(spark, empty_dir).count() == 0


@pytest.mark.parametrize("places", [1, 3])
def test_kmeans_with_fewer_distinct_points_than_centers(spark, places):
    pdf = with_centers(
        create_small_df(
            spark,
            [(40.6 + n / 10, -74.0) for n in range(places)] * 9,
            COORDINATES_SCHEMA,
        )
    ).toPandas()
    assert_converged_centers(pdf)
    assert pdf.center_no.nunique() == places


def decode_png(png):
    assert png[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = {}, 8
    while offset < len(png):
        (length,) = struct.unpack_from(">I", png, offset)
        type_and_data = png[offset + 4 : offset + 8 + length]
        assert struct.unpack_from(">I", png, offset + 8 + length) == (
            zlib.crc32(type_and_data),
        )
        chunks[bytes(type_and_data[:4])], offset = (
            type_and_data[4:],
            offset + length + 12,
        )
    assert list(chunks) == [b"IHDR", b"PLTE", b"tRNS", b"IDAT", b"IEND"]
    return np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(256, 257)[
        :, 1:
    ]


def test_stitched_tiles_match_sum_of_point_kernels(spark):
    origin_x, origin_y = 301 * 256, 385 * 256
    points = [(250, 260, 2), (270, 240, 3), (100, 100, 1)]
    rows = [
        (*pixel_to_lat_lon(origin_x + x + 0.5, origin_y + y + 0.5, 10), weight)
        for x, y, weight in points
    ]
    tiles = render_tiles(
        create_small_df(spark, rows, f"{COORDINATES_SCHEMA}, people int"),
        [],
        "people",
        zooms=[10],
    ).collect()
    assert len(tiles) == 4 and sum(tile.points for tile in tiles) == 6
    images = {
        (tile.tile_x - 301, tile.tile_y - 385): decode_png(tile.png) for tile in tiles
    }
    ys, xs = np.mgrid[:512, :512]
    falloffs = [
        (np.clip((40 - np.hypot(xs - x, ys - y)) / 30, 0, 1), weight)
        for x, y, weight in points
    ]
    expected = (
        sum(
            weight / 8 * (3 * falloff**2 - 2 * falloff**3)
            for falloff, weight in falloffs
        )
        * 255
    )
    assert (
        np.abs(
            np.block([[images[x, y] for x in (0, 1)] for y in (0, 1)]) - expected
        ).max()
        <= 0.51
    )


def test_heat_tiles_include_all_points_at_every_zoom_level(
    spark, awkward_dir, empty_dir
):
    tiles_df = maps.render_heat_tiles(spark, awkward_dir)
    point_count = run_sql(maps_sql.HEAT_POINTS, awkward_dir).num_rows
    assert collect_sorted_rows(tiles_df.groupBy("zoom").sum("points")) == [
        (zoom, point_count) for zoom in range(10, 15)
    ]
    assert maps.render_heat_tiles(spark, empty_dir).count() == 0


def test_read_layer_uses_partition_pruning(spark, awkward_dir, warehouse, capsys):
    points_df = maps.heat_points(spark, awkward_dir, warehouse.folder)
    for borough in ("Île Double", "Over/lap = 100%"):
        layer_df = maps.read_layer(warehouse, "heat_points", borough)
        assert (
            collect_sorted_rows(layer_df)
            == collect_sorted_rows(points_df.filter(col("borough") == borough))
            != []
        )
        layer_df.explain("formatted")
        assert "PartitionFilters: [isnotnull(layer" in capsys.readouterr().out


@pytest.mark.parametrize("data", ["large_dir", "awkward_dir", "empty_dir"])
def test_distinct_crash_estimates(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = f"""SELECT {known("person_type")}, {known("bodily_injury")}, count(*), count(DISTINCT collision_id)
        FROM persons WHERE collision_id IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    exact_counts = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    expected = [(*row[:3], pytest.approx(row[3], rel=0.05)) for row in exact_counts]
    assert collect_sorted_rows(approx_distinct_crashes(spark, data_dir)) == expected


def test_distinct_estimate_is_unaffected_by_duplicates_and_partitioning(spark):
    unique_df = spark.range(200_000, numPartitions=1)
    duplicated_df = unique_df.union(spark.range(0, 200_000, 3)).repartition(7)
    assert (
        len(
            {
                estimate_distinct_counts(df, [], "id").first().estimate
                for df in (unique_df, duplicated_df)
            }
        )
        == 1
    )


@pytest.mark.parametrize("data", ["large_dir", "awkward_dir", "empty_dir"])
def test_age_percentiles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = f"""{WITH_LABELLED} SELECT accident_severity, person_age
        FROM persons JOIN labelled USING (collision_id) WHERE isfinite(person_age)"""
    persons_pdf = run_sql(sql, data_dir).to_pandas()
    rows = collect_sorted_rows(approx_age_quantiles(spark, data_dir))
    assert len(rows) == 5 * persons_pdf.accident_severity.nunique()
    for severity, percentile, count, age in rows:
        ages = persons_pdf.person_age[persons_pdf.accident_severity == severity]
        assert count == len(ages) and (ages == age).any()
        assert (
            (ages < age).mean() - 0.01
            <= percentile / 100
            <= (ages <= age).mean() + 0.01
        )

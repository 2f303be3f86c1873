"""DuckDB SQL reference queries for the geospatial jobs."""

from kerbline.plans.inputs_sql import (
    BOROUGH_SHAPE_CTES,
    POINT_IN_POLYGON_CTES,
    IN_BOX,
    IS_SERIOUS,
    SHAPE_GEOMETRY_CTES,
    WITH_LABELLED,
)

_ZONE_SHAPE_CTES = f"""
features AS (
    SELECT zone_id, srid, TRY_CAST(feature_json AS JSON) AS feature,
        (feature -> '$.geometry.coordinates')::VARCHAR AS positions,
        CASE WHEN regexp_matches(positions, '["a-df-z]') THEN NULL
            WHEN (feature ->> '$.geometry.type') = 'Polygon' THEN [TRY_CAST(positions AS DOUBLE[][][])]
            WHEN (feature ->> '$.geometry.type') = 'MultiPolygon' THEN TRY_CAST(positions AS DOUBLE[][][][])
        END AS outline
    FROM zone_features
),
judged_features AS MATERIALIZED (
    SELECT zone_id, srid, outline, feature ->> '$.properties.zone_name' AS zone_name,
        CASE WHEN json_type(feature) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN (
                list_min([coalesce(len(polygon), 0) FOR polygon IN outline]) > 0
                AND list_bool_and([(len(r) >= 4 AND r[1] = r[-1]) IS TRUE FOR r IN flatten(outline)])
                AND list_bool_and([(len(v) = 2 AND list_count(v) = 2) IS TRUE FOR v IN flatten(flatten(outline))])
            ) IS NOT TRUE THEN 'bad_geometry'
            WHEN srid NOT IN (4326, 2263) THEN 'bad_srid'
            ELSE 'ok' END AS status
    FROM features
),
shapes AS (SELECT zone_id AS shape, zone_name, srid, outline FROM judged_features WHERE status = 'ok'),
{SHAPE_GEOMETRY_CTES}"""

BOROUGH_VERTICES = f"""WITH {BOROUGH_SHAPE_CTES}
SELECT shape AS boro_name, polygon_no::INT AS polygon_no, ring_no::INT AS ring_no,
    vertex_no::INT AS vertex_no, x AS longitude, y AS latitude
FROM vertices"""

ZONE_STATUS = f"""WITH {_ZONE_SHAPE_CTES},
extents AS (
    SELECT shape, count(DISTINCT polygon_no)::INT AS polygons,
        (count(*) FILTER (ring_no > 0 AND vertex_no = 0))::INT AS holes, count(*)::INT AS vertices,
        min(x) AS min_longitude, max(x) AS max_longitude, min(y) AS min_latitude, max(y) AS max_latitude
    FROM vertices GROUP BY shape
)
SELECT zone_id, status, if(status = 'ok', zone_name, NULL) AS zone_name, extents.* EXCLUDE (shape)
FROM judged_features LEFT JOIN extents ON shape = zone_id"""

CRASH_ZONES = f"""WITH reports AS (FROM crashes), {_ZONE_SHAPE_CTES}, {POINT_IN_POLYGON_CTES}
SELECT collision_id, shape AS zone_id, zone_name
FROM crashes JOIN containing USING (longitude, latitude) JOIN shapes USING (shape)"""

ZONE_DENSITY = f"""{WITH_LABELLED}, {_ZONE_SHAPE_CTES}, {POINT_IN_POLYGON_CTES},
ring_areas AS (
    SELECT shape, ring_no, abs(fsum((x2 - x1) * (y1 - y + y2 - y))) / 2 * 84.3 * 111.2 AS km2
    FROM edges JOIN vertices USING (shape, polygon_no, ring_no) WHERE vertex_no = 0
    GROUP BY shape, polygon_no, ring_no
),
areas AS (SELECT shape, sum(if(ring_no = 0, km2, -km2)) AS area_km2 FROM ring_areas GROUP BY shape),
placed AS (FROM labelled JOIN containing USING (longitude, latitude))
SELECT shape AS zone_id, zone_name, count(collision_id) AS crashes,
    count(*) FILTER ({IS_SERIOUS}) AS serious_crashes, area_km2,
    CASE WHEN area_km2 > 0 THEN count(collision_id) / area_km2 END AS crashes_per_km2
FROM shapes JOIN areas USING (shape) LEFT JOIN placed USING (shape)
GROUP BY shape, zone_name, area_km2"""

NEAREST_BOROUGHS = f"""WITH reports AS (FROM crashes WHERE {IN_BOX}), {BOROUGH_SHAPE_CTES}, {POINT_IN_POLYGON_CTES},
gaps AS (
    SELECT collision_id, shape, (x2 - x1) * 84300 AS ex, (y2 - y1) * 111200 AS ey,
        (longitude - x1) * 84300 AS px, (latitude - y1) * 111200 AS py,
        if(ex = 0 AND ey = 0, 0, least(greatest((px * ex + py * ey) / (ex * ex + ey * ey), 0), 1)) AS along,
        sqrt(pow(px - along * ex, 2) + pow(py - along * ey, 2)) AS metres
    FROM (FROM reports ANTI JOIN containing USING (longitude, latitude)), edges
),
closest AS (
    SELECT collision_id, shape, min(metres) AS own, min(min(metres)) OVER (PARTITION BY collision_id) AS best
    FROM gaps GROUP BY collision_id, shape
)
SELECT collision_id, min(shape) AS nearest_borough, if(best < 0.001, 0, best) AS distance_m
FROM closest WHERE own <= best + 0.001 GROUP BY collision_id, best"""

RECOVERED_POSITIONS = f"""
WITH named AS (
    SELECT collision_id, latitude, longitude, ({IN_BOX}) IS TRUE AS placed, list_sort(list_filter(
        [trim(regexp_replace(lower(street), ' +', ' ', 'g'), ' ') FOR street IN [on_street_name, cross_street_name]],
        lambda plain: plain NOT IN ('', 'n/a'))) AS streets
    FROM crashes
),
best AS (
    SELECT streets, latitude, longitude, count(*) AS agreeing, sum(count(*)) OVER (PARTITION BY streets) AS crashes
    FROM named WHERE placed AND len(streets) = 2 GROUP BY streets, latitude, longitude
    QUALIFY row_number() OVER (PARTITION BY streets ORDER BY count(*) DESC, latitude, longitude) = 1
)
SELECT collision_id,
    CASE WHEN len(streets) < 2 THEN 'no_junction' WHEN agreeing IS NULL THEN 'unknown_junction'
        ELSE 'recovered' END AS status,
    best.latitude, best.longitude, coalesce(crashes, 0)::BIGINT AS junction_crashes,
    coalesce(agreeing, 0) AS agreeing_crashes
FROM named LEFT JOIN best USING (streets) WHERE NOT placed"""

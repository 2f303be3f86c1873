"""DuckDB common table expressions (CTEs) for the cleaned input tables shared by most jobs.

These reference implementations use naive algorithms, such as testing every point against every edge at its latitude,
and share no code with the jobs. The cleaning CTEs read ``reports`` and ``people``, which can be bound to any source.
"""

# Parquet statistics exclude NaN, so DuckDB may skip a range predicate that NaN would fail; isfinite guards against it.
IN_BOX = """isfinite(latitude + longitude)
    AND latitude BETWEEN 40.5774 AND 45.01585 AND longitude BETWEEN -74.2591 AND -73.7004"""
IS_SERIOUS = "accident_severity IN ('Fatal', 'Major Injury')"
SEASON_NAME = "['Winter', 'Spring', 'Summer', 'Fall'][quarter(crash_date)]"

# Web Mercator coordinates normalized to [0, 1]; the map is 256 * 2^zoom pixels wide at a given zoom level.
MAP_X = "((longitude + 180) / 360)"
MAP_Y = "((1 - asinh(tan(radians(latitude))) / pi()) / 2)"
HEAT_CELL_COLUMNS = f"floor(1048576 * {MAP_X} / 20)::BIGINT AS cell_x, floor(1048576 * {MAP_Y} / 20)::BIGINT AS cell_y"


def severity_sql(killed: str, injured: str) -> str:
    """Build a CASE expression that derives severity from the killed and injured count expressions."""
    return f"""CASE WHEN {killed} > 0 THEN 'Fatal' WHEN {injured} >= 3 THEN 'Major Injury'
        WHEN {injured} > 0 THEN 'Minor Injury' ELSE 'No Injury' END"""


def nan_to_null_sql(column: str) -> str:
    """Build a select expression that replaces NaN with null."""
    return f"if(isnan({column}), NULL, {column}) AS {column}"


def known(column: str) -> str:
    """A category with null and 'Does Not Apply' as 'Unknown'."""
    return f"coalesce(nullif({column}, 'Does Not Apply'), 'Unknown')"


LABEL_REPORTS_CTES = rf"""
typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(crash_date, '\d\d?/\d\d?/[1-9]\d\d\d|[1-9]\d\d\d-\d\d-\d\d')
            THEN try_strptime(crash_date, ['%m/%d/%Y', '%Y-%m-%d'])::DATE END AS crash_date,
        CASE WHEN regexp_full_match(crash_time, '\d\d?:\d\d?')
            AND TRY_CAST(split_part(crash_time, ':', 1) AS INT) < 24
            THEN strftime(try_strptime(crash_time, '%H:%M'), '%H:%M:00') END AS crash_time,
        coalesce(TRY_CAST(trunc(number_of_persons_injured) AS INT), 0) AS number_of_persons_injured,
        coalesce(TRY_CAST(trunc(number_of_persons_killed) AS INT), 0) AS number_of_persons_killed)
    FROM reports
),
labelled AS (
    SELECT *, {severity_sql("number_of_persons_killed", "number_of_persons_injured")} AS accident_severity
    FROM typed
)"""

# Explode shapes (shape, srid, outline) into vertices and edges, reprojected to degrees. Latitude is solved iteratively.
SHAPE_GEOMETRY_CTES = """
cone AS (
    SELECT sqrt(2 / 298.257222101e0 - 1 / pow(298.257222101e0, 2)) AS e,
        [radians(40 + minutes / 60) FOR minutes IN [40, 62, 10]] AS parallels,
        [cos(p) / sqrt(1 - pow(e * sin(p), 2)) FOR p IN parallels] AS m,
        [tan(pi() / 4 - p / 2) / pow((1 - e * sin(p)) / (1 + e * sin(p)), e / 2) FOR p IN parallels] AS t,
        ln(m[1] / m[2]) / ln(t[1] / t[2]) AS n,
        6378137 * m[1] / (n * pow(t[1], n)) AS scale,
        scale * pow(t[3], n) AS origin
),
polygons AS (
    SELECT shape, srid, generate_subscripts(outline, 1) - 1 AS polygon_no, unnest(outline) AS polygon
    FROM shapes WHERE coalesce(srid, 2263) IN (2263, 4326)
),
rings AS (
    SELECT * EXCLUDE (polygon), generate_subscripts(polygon, 1) - 1 AS ring_no, unnest(polygon) AS ring
    FROM polygons
),
corners AS (
    SELECT * EXCLUDE (ring), generate_subscripts(ring, 1) - 1 AS vertex_no, unnest(ring) AS xy FROM rings
),
vertices AS MATERIALIZED (
    SELECT shape, polygon_no, ring_no, vertex_no,
        xy[1] * 1200 / 3937 - 300000 AS east,
        origin - xy[2] * 1200 / 3937 AS south,
        pow(sqrt(east * east + south * south) / scale, 1 / n) AS tangent,
        if(srid = 4326, xy[1], degrees(atan2(east, south) / n) - 74) AS x,
        if(srid = 4326, xy[2], degrees(list_reduce(
            [0.7e0 FOR step IN range(9)],
            lambda p, step: pi() / 2 - 2 * atan(tangent * pow((1 - e * sin(p)) / (1 + e * sin(p)), e / 2))
        ))) AS y
    FROM corners, cone
),
edges AS MATERIALIZED (
    SELECT a.shape, a.polygon_no, a.ring_no, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2,
        least(a.y, b.y) AS bottom, greatest(a.y, b.y) AS top
    FROM vertices a JOIN vertices b
        ON (a.shape, a.polygon_no, a.ring_no, a.vertex_no + 1) = (b.shape, b.polygon_no, b.ring_no, b.vertex_no)
)"""

# Use ray casting to find the shapes that strictly contain each point in reports.
POINT_IN_POLYGON_CTES = """
ring_tests AS (
    SELECT longitude, latitude, shape, polygon_no, ring_no,
        count(*) FILTER (latitude < top AND side * (y2 - y1) > 0) % 2 = 1 AS enclosed,
        bool_or(side = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_ring
    FROM (
        SELECT *, (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS side
        FROM (SELECT DISTINCT longitude, latitude FROM reports WHERE isfinite(longitude) AND isfinite(latitude))
        JOIN edges ON latitude BETWEEN bottom AND top
    )
    GROUP BY ALL
),
containing AS (
    SELECT longitude, latitude, shape
    FROM (
        SELECT longitude, latitude, shape, polygon_no, bool_or(on_ring) AS on_polygon,
            bool_or(enclosed AND ring_no = 0) AND NOT bool_or(enclosed AND ring_no > 0) AS in_polygon
        FROM ring_tests GROUP BY ALL
    )
    GROUP BY ALL HAVING bool_or(in_polygon) AND NOT bool_or(on_polygon)
)"""

BOROUGH_SHAPE_CTES = f"shapes AS (SELECT boro_name AS shape, srid, outline FROM boroughs), {SHAPE_GEOMETRY_CTES}"


def respelled(column: str) -> str:
    """Build a select expression that corrects known misspellings in a contributing factor column."""
    return f"""CASE WHEN {column} IN ('Cell Phone (hand-held)', 'Cell Phone (hand-Held)')
        THEN 'Cell Phone (Hand-Held)' WHEN {column} = 'Cell Phone (hands-free)' THEN 'Cell Phone (Hands-Free)'
        WHEN {column} = 'Drugs (illegal)' THEN 'Drugs (Illegal)' WHEN {column} = 'Illnes' THEN 'Illness'
        ELSE {column} END AS {column}"""


LOCATION_CTES = f"""{LABEL_REPORTS_CTES}, {BOROUGH_SHAPE_CTES}, {POINT_IN_POLYGON_CTES},
judged AS (
    SELECT *, [contributing_factor_vehicle_1, contributing_factor_vehicle_2] AS factors,
        CASE WHEN location_text IS NULL THEN 1
            WHEN ({IN_BOX}) IS NOT TRUE THEN 2
            WHEN list_count(factors) < 2 THEN 3
            WHEN factors = ['Unspecified', 'Unspecified'] THEN 4
            WHEN list_has_any(factors, ['80', '1']) THEN 5
            WHEN crash_date IS NULL OR crash_time IS NULL THEN 6 END AS failed_rule
    FROM labelled
),
locations AS MATERIALIZED (
    SELECT collision_id, crash_date, crash_time, latitude, longitude,
        number_of_persons_injured, number_of_persons_killed,
        {respelled("contributing_factor_vehicle_1")}, {respelled("contributing_factor_vehicle_2")},
        accident_severity, shape AS borough
    FROM judged JOIN containing USING (longitude, latitude) WHERE failed_rule IS NULL
)"""

PERSON_DETAIL_CTES = """
aged AS (SELECT *, TRY_CAST(trunc(person_age) AS INT) AS whole_age FROM people),
mean_age AS (
    SELECT coalesce(round_even(avg(person_age), 0), 0)::INT AS fill_age FROM aged WHERE whole_age IS NOT NULL
),
details AS (
    SELECT person_key, collision_id, coalesce(whole_age, fill_age) AS person_age, person_type,
        CASE person_sex WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' WHEN 'U' THEN 'Unknown'
            ELSE coalesce(person_sex, 'UNKNOWN') END AS person_sex,
        bodily_injury, ejection
    FROM aged, mean_age WHERE bodily_injury IS DISTINCT FROM 'Unknown'
)"""

MERGE_CTE = f"""
merged AS MATERIALIZED (
    SELECT locations.* REPLACE (
            {known("contributing_factor_vehicle_1")} AS contributing_factor_vehicle_1,
            {known("contributing_factor_vehicle_2")} AS contributing_factor_vehicle_2),
        person_key, person_age, {known("person_type")} AS person_type, {known("person_sex")} AS person_sex,
        {known("bodily_injury")} AS bodily_injury, {known("ejection")} AS ejection
    FROM locations JOIN details USING (collision_id)
)"""

WITH_LABELLED = f"WITH reports AS (FROM crashes), {LABEL_REPORTS_CTES}"
WITH_LOCATIONS = f"WITH reports AS (FROM crashes), {LOCATION_CTES}"
WITH_DETAILS = f"WITH people AS (FROM persons), {PERSON_DETAIL_CTES}"
WITH_MERGED = (
    f"{WITH_LOCATIONS}, people AS (FROM persons), {PERSON_DETAIL_CTES}, {MERGE_CTE}"
)

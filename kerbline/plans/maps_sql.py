"""DuckDB reference queries for the map jobs."""

from kerbline.plans.ingest_sql import ACCEPTED_CRASH_LINES, ACCEPTED_PERSON_LINES
from kerbline.plans.inputs_sql import (
    PERSON_DETAIL_CTES,
    HEAT_CELL_COLUMNS,
    IN_BOX,
    LOCATION_CTES,
    MAP_X,
    MAP_Y,
    MERGE_CTE,
    SEASON_NAME,
    IS_SERIOUS,
    WITH_LABELLED,
    WITH_MERGED,
    known,
)

_COLOR_COLUMN = """CASE accident_severity WHEN 'Fatal' THEN 'red' WHEN 'Major Injury' THEN 'blue'
    WHEN 'Minor Injury' THEN 'green' ELSE 'purple' END AS color"""

_MARKER_COLUMNS = f"""person_key, borough, collision_id, latitude, longitude, {_COLOR_COLUMN},
    accident_severity AS tooltip, [accident_severity] AS tags"""

WITH_MAP = f"""{WITH_MERGED},
serious AS (FROM merged WHERE {IS_SERIOUS}),
heat AS (
    SELECT borough, cell_x + dx AS cell_x, cell_y + dy AS cell_y, count(*) FILTER (dx = 0 AND dy = 0) AS points,
        sum([1e0, 0.75e0, 0.5e0][1 + abs(dx) + abs(dy)]) / 2 AS intensity
    FROM (SELECT borough, {HEAT_CELL_COLUMNS} FROM serious), range(-1, 2) x (dx), range(-1, 2) y (dy)
    GROUP BY 1, 2, 3
),
clusters AS (
    SELECT zoom::INT AS zoom, floor((256 << zoom) * {MAP_X} / 80)::BIGINT AS cell_x,
        floor((256 << zoom) * {MAP_Y} / 80)::BIGINT AS cell_y, count(*) AS markers,
        count(*) FILTER (accident_severity = 'Fatal') AS fatal_markers,
        avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM serious, range(10, 19) zooms (zoom) GROUP BY 1, 2, 3
)"""


def _escape_html_sql(column: str) -> str:
    return f"replace(replace(replace({known(column)}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


HEAT_POINTS = f"{WITH_MAP} SELECT person_key, borough, latitude, longitude FROM serious"

HEAT_DENSITY = f"{WITH_MAP} SELECT * FROM heat"

MARKER_CLUSTERS = f"{WITH_MAP} SELECT * FROM clusters"

_POPUP_COLUMN = f"""concat(
    'Accident Date: ', crash_date, ' <br>Accident Time: ', crash_time,
    ' <br>Accident Location: ', latitude, ', ', longitude, '<br>Season: ', {SEASON_NAME},
    '<br>Info on People Involved: <br> -----------<br>Person Type: ', {_escape_html_sql("person_type")},
    ' <br>Person Age: ', person_age, ' <br>Injury Type: ', {_escape_html_sql("person_injury")},
    ' <br>Bodily Injury: ', {_escape_html_sql("bodily_injury")},
    ' <br>Emotional Status: ', {_escape_html_sql("emotional_status")}, ' <br>---------------- <br>'
) AS popup"""

PERSON_MARKERS = f"""{WITH_MAP}
SELECT {_MARKER_COLUMNS}, {_POPUP_COLUMN}
FROM serious JOIN (SELECT person_key, person_injury, emotional_status FROM persons) USING (person_key)"""

# Exported person keys may be null or duplicated, so line_id serves as a surrogate key until the final select.
EXPORT_MARKERS = f"""
WITH reports AS MATERIALIZED ({ACCEPTED_CRASH_LINES}), lines AS MATERIALIZED ({ACCEPTED_PERSON_LINES}),
people AS (SELECT * REPLACE (line_id AS person_key) FROM lines), {LOCATION_CTES}, {PERSON_DETAIL_CTES}, {MERGE_CTE}
SELECT {_MARKER_COLUMNS}, {_POPUP_COLUMN}
FROM (
    SELECT merged.* REPLACE (lines.person_key AS person_key), person_injury, emotional_status
    FROM merged JOIN lines ON merged.person_key = line_id WHERE {IS_SERIOUS}
)"""

TAGGED_MARKERS = f"{WITH_MERGED} SELECT {_MARKER_COLUMNS} FROM merged WHERE accident_severity IN ('Fatal', 'Minor Injury')"

CRASH_MARKERS = f"""{WITH_MERGED}
SELECT collision_id, borough, latitude, longitude, accident_severity, {_COLOR_COLUMN},
    count(person_key) AS people, min(person_age) AS youngest, max(person_age) AS oldest,
    list_sort(list_distinct(list(person_type))) AS person_types,
    list_sort(list_distinct(list(bodily_injury))) AS bodily_injuries
FROM locations LEFT JOIN merged USING (collision_id, borough, latitude, longitude, accident_severity)
GROUP BY ALL"""

MAP_SUMMARY = f"""{WITH_MAP},
layers AS (SELECT borough, count(*) AS heat_cells, max(intensity) AS peak_intensity FROM heat GROUP BY ALL)
SELECT borough, count(*) AS markers, count(*) FILTER (accident_severity = 'Fatal') AS fatal_markers,
    count(*) FILTER (accident_severity = 'Major Injury') AS major_markers,
    count(DISTINCT collision_id) AS crashes, heat_cells, peak_intensity,
    min(latitude) AS min_latitude, max(latitude) AS max_latitude,
    min(longitude) AS min_longitude, max(longitude) AS max_longitude
FROM serious JOIN layers USING (borough) GROUP BY ALL"""

WEIGHTED_TILES = f"""{WITH_LABELLED},
weights (accident_severity, points) AS (
    VALUES ('No Injury', 4), ('Minor Injury', 6), ('Major Injury', 8), ('Fatal', 10)
)
SELECT zoom::INT AS zoom, floor((1 << zoom) * {MAP_X})::BIGINT AS tile_x,
    floor((1 << zoom) * {MAP_Y})::BIGINT AS tile_y, count(*) AS crashes, sum(points)::BIGINT AS weight,
    arg_max(accident_severity, points) AS worst_severity
FROM labelled JOIN weights USING (accident_severity), range(10, 19) zooms (zoom)
WHERE {IN_BOX} GROUP BY 1, 2, 3"""

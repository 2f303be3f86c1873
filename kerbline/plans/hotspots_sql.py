"""DuckDB reference queries for the hotspot jobs."""

from kerbline.plans.inputs_sql import (
    HEAT_CELL_COLUMNS,
    IN_BOX,
    MAP_X,
    MAP_Y,
    IS_SERIOUS,
    WITH_LABELLED,
    WITH_LOCATIONS,
)

TOP_CELLS = f"""{WITH_LOCATIONS},
placed AS (SELECT *, {HEAT_CELL_COLUMNS}, contributing_factor_vehicle_1 AS factor FROM locations WHERE {IS_SERIOUS}),
cells AS (
    SELECT borough, cell_x, cell_y, count(*) AS serious_crashes,
        sum(number_of_persons_killed)::BIGINT AS killed, sum(number_of_persons_injured)::BIGINT AS injured,
        first(factor ORDER BY mentions DESC, factor) AS top_factor
    FROM (SELECT *, count(*) OVER (PARTITION BY borough, cell_x, cell_y, factor) AS mentions FROM placed)
    GROUP BY ALL
)
SELECT borough,
    (row_number() OVER (PARTITION BY borough ORDER BY serious_crashes DESC, killed DESC, cell_x, cell_y))::INT
        AS hotspot_rank,
    * EXCLUDE (borough)
FROM cells QUALIFY hotspot_rank <= 10"""

HOT_CELL_SCORES = f"""{WITH_LABELLED},
cells AS (SELECT {HEAT_CELL_COLUMNS}, count(*) FILTER ({IS_SERIOUS}) AS serious FROM labelled WHERE {IN_BOX} GROUP BY 1, 2),
overall AS (SELECT count(*) AS n, avg(serious) AS m, stddev_pop(serious) AS s FROM cells),
blocks AS (
    SELECT own.cell_x, own.cell_y, own.serious, count(*) AS w, sum(near.serious)::BIGINT AS t
    FROM cells own JOIN cells near
        ON near.cell_x BETWEEN own.cell_x - 1 AND own.cell_x + 1
        AND near.cell_y BETWEEN own.cell_y - 1 AND own.cell_y + 1
    GROUP BY ALL
)
SELECT cell_x, cell_y, serious AS serious_crashes, w::INT AS near_cells, t AS near_serious,
    (t - m * w) / nullif(s * sqrt((n * w - w * w) / nullif(n - 1, 0)), 0) AS z_score,
    coalesce(z_score >= 1.96, false) AS hot
FROM blocks, overall"""

DENSITY_CLUSTERS = f"""
WITH RECURSIVE placed AS (
    SELECT collision_id, floor(2097152 * {MAP_X})::BIGINT AS x, floor(2097152 * {MAP_Y})::BIGINT AS y
    FROM crashes WHERE {IN_BOX}
),
pixels AS MATERIALIZED (SELECT x, y, count(*) AS crashes, min(collision_id) AS pixel FROM placed GROUP BY ALL),
steps AS (FROM range(-7, 8) a (dx), range(-7, 8) b (dy) WHERE dx * dx + dy * dy <= 49),
near AS MATERIALIZED (
    SELECT reached.pixel, other.pixel AS neighbor, other.crashes
    FROM (SELECT pixel, x + dx AS x, y + dy AS y FROM pixels, steps) reached JOIN pixels other USING (x, y)
),
core AS MATERIALIZED (SELECT pixel FROM near GROUP BY pixel HAVING sum(crashes) >= 5),
links AS MATERIALIZED (FROM near WHERE pixel IN (FROM core) AND neighbor IN (FROM core)),
lowest (pixel, cluster_id) USING KEY (pixel) AS (
    SELECT pixel, pixel FROM core
    UNION ALL
    SELECT links.neighbor, min(changed.cluster_id)
    FROM lowest changed JOIN links USING (pixel) JOIN recurring.lowest held ON held.pixel = links.neighbor
    WHERE changed.cluster_id < held.cluster_id GROUP BY links.neighbor
),
members AS (
    SELECT near.pixel, min(cluster_id) AS cluster_id FROM near JOIN lowest ON lowest.pixel = neighbor GROUP BY ALL
)
SELECT collision_id,
    CASE WHEN pixel IN (FROM core) THEN 'core' WHEN cluster_id IS NULL THEN 'noise' ELSE 'border' END AS role,
    cluster_id, nullif(count(cluster_id) OVER (PARTITION BY cluster_id), 0) AS cluster_size
FROM placed JOIN pixels USING (x, y) LEFT JOIN members USING (pixel)"""

SITE_HISTORIES = f"""{WITH_LABELLED},
used AS MATERIALIZED (SELECT *, {IS_SERIOUS} AS serious FROM labelled WHERE {IN_BOX} AND crash_date IS NOT NULL),
pairs AS (
    SELECT own.collision_id, other.serious AS was_serious, own.crash_date - other.crash_date AS days
    FROM used own JOIN used other ON other.latitude BETWEEN own.latitude - 0.001 AND own.latitude + 0.001
    WHERE own.serious AND days BETWEEN 1 AND 365
        AND pow((own.longitude - other.longitude) * 84300, 2) + pow((own.latitude - other.latitude) * 111200, 2)
            <= 10000
)
SELECT collision_id, crash_date, count(days) AS earlier_crashes,
    count(*) FILTER (was_serious) AS earlier_serious, min(days)::INT AS days_since_last
FROM used LEFT JOIN pairs USING (collision_id) WHERE serious GROUP BY ALL"""

FREQUENT_POSITIONS = """
WITH placed AS (FROM crashes WHERE isfinite(latitude) AND isfinite(longitude))
SELECT latitude, longitude, count(*) AS estimated_crashes
FROM placed GROUP BY ALL HAVING count(*) >= 0.0015 * (SELECT count(*) FROM placed)"""

"""DuckDB reference query for the row counts of the tables written by a full pipeline run."""

from kerbline.plans.maps_sql import WITH_MAP

STORED_ROW_COUNTS = f"""{WITH_MAP}
SELECT 'location_data' AS table_name, 1 AS stage_no, count(*) AS row_count FROM locations
UNION ALL SELECT 'person_detail', 1, count(*) FROM details
UNION ALL SELECT 'merged_data', 1, count(*) FROM merged
UNION ALL SELECT 'location_model_data', 2, coalesce(sum(drawn), 0)::BIGINT
    FROM (SELECT least(count(*), 50000) AS drawn FROM merged GROUP BY borough)
UNION ALL SELECT 'model_scores', 2, 3
UNION ALL SELECT 'heat_density', 3, count(*) FROM heat
UNION ALL SELECT 'map_markers', 3, count(*) FROM serious
UNION ALL SELECT 'marker_clusters', 3, count(*) FROM clusters"""

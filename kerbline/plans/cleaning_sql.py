"""DuckDB SQL reference queries for the cleaning jobs."""

from kerbline.plans.ingest_sql import ACCEPTED_CRASH_LINES, ACCEPTED_PERSON_LINES
from kerbline.plans.inputs_sql import (
    PERSON_DETAIL_CTES,
    LOCATION_CTES,
    MERGE_CTE,
    SEASON_NAME,
    WITH_DETAILS,
    WITH_LABELLED,
    WITH_LOCATIONS,
    WITH_MERGED,
)

LOCATION_ROWS = f"{WITH_LOCATIONS} SELECT * FROM locations"

PERSON_ROWS = f"{WITH_DETAILS} SELECT * FROM details"

MERGED_ROWS = f"{WITH_MERGED} SELECT * FROM merged"

MERGED_EXPORT_ROWS = f"""
WITH reports AS MATERIALIZED ({ACCEPTED_CRASH_LINES}), people AS MATERIALIZED ({ACCEPTED_PERSON_LINES}),
{LOCATION_CTES}, {PERSON_DETAIL_CTES}, {MERGE_CTE}
SELECT * FROM merged"""

SEVERITY_LABELS = f"""{WITH_LABELLED}
SELECT collision_id, crash_date, crash_time, number_of_persons_injured, number_of_persons_killed,
    accident_severity
FROM labelled"""

CALENDAR_FEATURES = f"""{WITH_LABELLED}
SELECT collision_id, crash_date::VARCHAR AS date_text, year(crash_date)::INT AS year,
    month(crash_date)::INT AS month, (isodow(crash_date) - 1)::INT AS day_of_week,
    (isodow(crash_date) > 5)::INT AS is_weekend, quarter(crash_date)::INT AS season,
    {SEASON_NAME} AS season_name
FROM labelled WHERE crash_date IS NOT NULL"""

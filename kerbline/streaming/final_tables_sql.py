"""DuckDB SQL for the expected contents of the streaming output tables once all input has been processed."""

from kerbline.plans.amendments_sql import AMENDED_CRASHES
from kerbline.plans.evaluation_sql import DECODE_LOG_CTES
from kerbline.plans.inputs_sql import (
    HEAT_CELL_COLUMNS,
    IN_BOX,
    LOCATION_CTES,
    IS_SERIOUS,
    WITH_LABELLED,
)
from kerbline.plans.reports_sql import CASUALTY_AGGREGATES

AMENDED_LOCATIONS = f"WITH reports AS MATERIALIZED ({AMENDED_CRASHES}), {LOCATION_CTES} SELECT * FROM locations"

CRASH_PERSON_PAIRS = f"""{WITH_LABELLED},
pairs AS (
    SELECT *, epoch_us(persons.received_at) - epoch_us(labelled.received_at) AS lag_us
    FROM persons JOIN labelled USING (collision_id)
)
SELECT person_key, collision_id, accident_severity, person_type, bodily_injury, lag_us // 1000000 AS lag_seconds
FROM pairs WHERE abs(lag_us) <= 720 * 3600e6"""

DAILY_SEVERITY_COUNTS = f"""{WITH_LABELLED}
SELECT crash_date, accident_severity, count(*) AS crashes, {CASUALTY_AGGREGATES},
    count(*) FILTER (received_at::DATE - crash_date > 7) AS late_reports
FROM labelled WHERE crash_date IS NOT NULL GROUP BY ALL"""

MOVING_HEAT_CELLS = f"""{WITH_LABELLED}
SELECT crash_date - back::INT AS window_start, {HEAT_CELL_COLUMNS}, count(*) AS serious_crashes,
    count(*) FILTER (accident_severity = 'Fatal') AS fatal_crashes
FROM labelled, range(28) days (back)
WHERE {IN_BOX} AND {IS_SERIOUS} AND isodow(window_start) = 1 GROUP BY 1, 2, 3"""

RUNNING_MODEL_SCORES = f"""WITH {DECODE_LOG_CTES}
SELECT model_name, name AS accident_severity, count(*) FILTER (actual = name) AS actual_cases,
    count(*) FILTER (predicted = name) AS predicted_cases, count(*) FILTER (correct) AS correct_cases,
    if(actual_cases = 0, 0, correct_cases / actual_cases) AS recall,
    if(predicted_cases = 0, 0, correct_cases / predicted_cases) AS precision
FROM usable JOIN severities ON name IN (actual, predicted) GROUP BY model_name, name"""

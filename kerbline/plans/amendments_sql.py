"""DuckDB SQL reference query for the crash table with all amendments applied."""

from kerbline.plans.inputs_sql import nan_to_null_sql

_REPORT_COLUMNS = f"""collision_id, crash_date, crash_time, {nan_to_null_sql("latitude")}, {nan_to_null_sql("longitude")},
    location_text, {nan_to_null_sql("number_of_persons_injured")}, {nan_to_null_sql("number_of_persons_killed")},
    contributing_factor_vehicle_1, contributing_factor_vehicle_2"""

AMENDED_CRASHES = f"""
WITH winners AS (
    SELECT DISTINCT ON (collision_id) * FROM crash_amendments WHERE change_kind IN ('upsert', 'delete')
    ORDER BY amended_at DESC, amendment_id DESC
)
SELECT {_REPORT_COLUMNS}, amendment_id FROM winners WHERE change_kind = 'upsert'
UNION ALL
SELECT {_REPORT_COLUMNS}, NULL FROM crashes ANTI JOIN winners USING (collision_id)"""

"""DuckDB SQL reference queries for the encoding jobs."""

from kerbline.plans.inputs_sql import WITH_MERGED

_CATEGORY_COLUMNS = (
    "contributing_factor_vehicle_1",
    "contributing_factor_vehicle_2",
    "borough",
    "person_type",
    "person_sex",
    "bodily_injury",
    "ejection",
)


def _category_code_sql(column: str) -> str:
    return f"(dense_rank() OVER (ORDER BY {column}) - 1)::INT"


CATEGORY_DICTIONARY = f"""{WITH_MERGED}
SELECT name AS column_name, value, (row_number() OVER (PARTITION BY name ORDER BY value) - 1)::INT AS code,
    count(*) AS row_count
FROM (UNPIVOT merged ON accident_severity, {", ".join(_CATEGORY_COLUMNS)}) GROUP BY name, value"""

FEATURE_VECTORS = f"""{WITH_MERGED}
SELECT person_key, borough, collision_id, accident_severity, {_category_code_sql("accident_severity")} AS label,
    [{", ".join(map(_category_code_sql, _CATEGORY_COLUMNS))}, person_age, (isodow(crash_date) > 5)::INT, quarter(crash_date)::INT]
        AS features
FROM merged"""

CLASS_BALANCE = f"""{WITH_MERGED}
SELECT accident_severity, {_category_code_sql("accident_severity")} AS label, n AS rows_before,
    n / sum(n) OVER () AS share_before, max(n) OVER () - n AS rows_added, max(n) OVER () AS rows_after,
    1 / count(*) OVER () AS share_after
FROM (SELECT accident_severity, count(*) AS n FROM merged GROUP BY ALL)"""

"""DuckDB reference queries for the data profiles and audits."""

from kerbline.plans.inputs_sql import (
    WITH_DETAILS,
    WITH_LABELLED,
    WITH_LOCATIONS,
    WITH_MERGED,
    respelled,
    severity_sql,
)


def _profile_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, (list_position(names, column_name) - 1)::INT AS position,
        CASE WHEN kind LIKE 'TIMESTAMP%' THEN 'timestamp' WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind = 'INTEGER' THEN 'int' ELSE lower(kind) END AS data_type,
        row_count, len(names)::INT AS column_count, row_count - present AS missing, present
    FROM (
        UNPIVOT (
            SELECT count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT LIKE '%nan', NULL, COLUMNS(*)))
            FROM {table}
        ) ON COLUMNS(*) INTO NAME column_name VALUE present
    )
    JOIN (
        SELECT column_name, column_type AS kind, list(column_name) OVER () AS names FROM (DESCRIBE {table})
    ) USING (column_name), (SELECT count(*) AS row_count FROM {table})"""


RAW_TABLE_PROFILE = f"{_profile_sql('crashes')} UNION ALL {_profile_sql('persons')}"

MERGED_PROFILE = (
    f"{WITH_MERGED} SELECT * EXCLUDE (table_name) FROM ({_profile_sql('merged')})"
)

_COUNT_UNPIVOTED_VALUES = """
SELECT name AS column_name, value, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY name) AS share,
    row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value) AS frequency_rank
FROM stacked GROUP BY name, value"""

CATEGORY_COUNTS = f"""
WITH stacked AS (
    FROM (UNPIVOT (SELECT COLUMNS('contributing_factor') FROM crashes) ON COLUMNS(*))
    UNION ALL
    FROM (UNPIVOT (
        SELECT person_type, person_sex, bodily_injury, ejection, person_injury, emotional_status,
            safety_equipment
        FROM persons
    ) ON COLUMNS(*))
){_COUNT_UNPIVOTED_VALUES}"""

MERGED_CATEGORY_COUNTS = f"""{WITH_MERGED},
stacked AS (
    UNPIVOT (
        SELECT accident_severity, COLUMNS('contributing_factor'), borough, person_type, person_sex,
            bodily_injury, ejection
        FROM merged
    ) ON COLUMNS(*)
){_COUNT_UNPIVOTED_VALUES}"""

FIRST_SEEN_VALUES = f"""{WITH_LOCATIONS},
numbered AS (SELECT *, row_number() OVER (ORDER BY collision_id, borough) AS row_no FROM locations)
SELECT name AS column_name, value, min(collision_id) AS first_collision_id,
    row_number() OVER (PARTITION BY name ORDER BY min(row_no)) AS seen_no
FROM (UNPIVOT numbered ON borough, accident_severity, COLUMNS('contributing_factor'))
GROUP BY name, value"""

MERGED_PREVIEW = f"""{WITH_MERGED}
SELECT (row_number() OVER (ORDER BY collision_id, person_key, borough))::INT AS row_no, *
FROM merged QUALIFY row_no <= 20"""

CLEANING_FUNNEL = f"""{WITH_LOCATIONS},
rules (step_no, rule) AS (
    VALUES (1, 'no_location'), (2, 'outside_box'), (3, 'missing_factor'), (4, 'both_unspecified'),
        (5, 'junk_factor'), (6, 'bad_date_or_time'), (7, 'no_borough')
),
fates AS (
    SELECT coalesce(failed_rule, if(collision_id IN (SELECT collision_id FROM locations), 8, 7)) AS ends_at
    FROM judged
)
SELECT step_no, rule, count(ends_at) AS rows_in, count(*) FILTER (ends_at = step_no) AS rows_dropped,
    count(*) FILTER (ends_at > step_no) AS rows_out
FROM rules LEFT JOIN fates ON ends_at >= step_no GROUP BY ALL"""

MERGE_RECONCILIATION = f"""{WITH_MERGED}
SELECT (SELECT count(*) FROM locations) AS location_rows,
    (SELECT count(*) FROM details) AS person_rows,
    (SELECT count(*) FROM merged) AS merged_rows,
    (SELECT count(*) FROM locations ANTI JOIN details USING (collision_id)) AS locations_without_persons,
    (SELECT count(*) FROM details WHERE collision_id IS NULL) AS persons_without_id,
    (SELECT count(collision_id) FROM details ANTI JOIN crashes USING (collision_id)) AS persons_unknown_crash,
    (SELECT count(*) FROM details SEMI JOIN crashes USING (collision_id)
        ANTI JOIN locations USING (collision_id)) AS persons_dropped_crash,
    (SELECT count(*) FROM details SEMI JOIN locations USING (collision_id)) AS persons_matched,
    (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM merged GROUP BY collision_id))
        AS largest_crash_rows"""

AGE_IMPUTATION = f"""{WITH_DETAILS}
SELECT person_type, count(*) AS people, count(*) - count(whole_age) AS missing_ages,
    avg(person_age) FILTER (whole_age IS NOT NULL) AS mean_before, fill_age,
    avg(coalesce(whole_age, fill_age)) AS mean_after
FROM aged, mean_age GROUP BY person_type, fill_age"""

# DuckDB's levenshtein counts bytes, so check for an edit distance of one by comparing single-character deletions.
SPELLING_VARIANTS = """
WITH factors AS (
    SELECT value, count(*) AS mentions,
        trim(regexp_replace(
            translate(value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'
        ), ' ') AS plain,
        [left(plain, i) || substring(plain, i + 2) FOR i IN range(length(plain))] AS shortened
    FROM (SELECT unnest([contributing_factor_vehicle_1, contributing_factor_vehicle_2]) AS value FROM crashes)
    WHERE value IS NOT NULL GROUP BY value
)
SELECT v.value AS variant, p.value AS preferred, (v.plain <> p.plain)::INT AS edits,
    v.mentions AS variant_mentions, p.mentions AS preferred_mentions
FROM factors p JOIN factors v ON (-p.mentions, p.value) < (-v.mentions, v.value)
WHERE v.plain = p.plain OR list_contains(p.shortened, v.plain) OR list_contains(v.shortened, p.plain)
    OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(p.shortened, v.shortened, true)])"""

RULE_IMPACT = f"""{WITH_LOCATIONS},
steps AS (
    SELECT variant, first(preferred ORDER BY preferred_mentions DESC, preferred) AS preferred
    FROM ({SPELLING_VARIANTS}) GROUP BY variant
),
ends AS (
    WITH RECURSIVE walk AS (
        FROM steps UNION SELECT walk.variant, steps.preferred FROM walk JOIN steps ON steps.variant = walk.preferred
    )
    FROM walk WHERE preferred NOT IN (SELECT variant FROM steps)
),
proposed AS (
    SELECT collision_id, shape AS borough, accident_severity, {respelled("first_factor")}, {respelled("second_factor")}
    FROM (
        SELECT judged.*, shape, coalesce(a.preferred, factors[1]) AS first_factor,
            coalesce(b.preferred, factors[2]) AS second_factor
        FROM judged JOIN containing USING (longitude, latitude)
        LEFT JOIN ends a ON a.variant = factors[1] LEFT JOIN ends b ON b.variant = factors[2]
    )
    WHERE location_text IS NOT NULL AND latitude BETWEEN 40.5 AND 41 AND longitude BETWEEN -74.3 AND -73.6
        AND list_count(factors) = 2 AND factors <> ['Unspecified', 'Unspecified']
        AND NOT list_has_any(factors, ['80', '1', 'Does Not Apply'])
        AND crash_date IS NOT NULL AND crash_time IS NOT NULL
)
SELECT collision_id, borough,
    CASE WHEN contributing_factor_vehicle_1 IS NULL THEN 'added' WHEN first_factor IS NULL THEN 'removed'
        WHEN first_factor = contributing_factor_vehicle_1 AND second_factor = contributing_factor_vehicle_2 THEN 'same'
        ELSE 'respelled' END AS change,
    accident_severity, coalesce(first_factor, contributing_factor_vehicle_1) AS contributing_factor_vehicle_1,
    coalesce(second_factor, contributing_factor_vehicle_2) AS contributing_factor_vehicle_2
FROM locations FULL JOIN proposed USING (collision_id, borough, accident_severity)"""

CASUALTY_MISMATCHES = f"""{WITH_LABELLED}
SELECT collision_id, number_of_persons_injured AS reported_injured,
    number_of_persons_killed AS reported_killed, accident_severity AS reported_severity,
    count(person_key) AS people, count(*) FILTER (person_injury = 'Injured') AS listed_injured,
    count(*) FILTER (person_injury = 'Killed') AS listed_killed,
    {severity_sql("listed_killed", "listed_injured")} AS listed_severity
FROM labelled LEFT JOIN persons USING (collision_id)
GROUP BY 1, 2, 3, 4 HAVING (reported_injured, reported_killed) <> (listed_injured, listed_killed)"""

"""DuckDB reference queries for the CSV jobs."""

from kerbline.plans.inputs_sql import WITH_LABELLED, nan_to_null_sql

_NULL_TOKENS = """('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#NA',
    '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'
_NUMBER_PATTERNS = {
    "BIGINT": r"[+-]?\d+",
    "DOUBLE": r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?",
}

# Schema of each export: column name -> (CSV header, SQL type, required).
_EXPORT_COLUMNS = {
    "crash": {
        "collision_id": ("COLLISION_ID", "BIGINT", True),
        "crash_date": ("CRASH_DATE", "VARCHAR", True),
        "crash_time": ("CRASH_TIME", "VARCHAR", True),
        "latitude": ("LATITUDE", "DOUBLE", True),
        "longitude": ("LONGITUDE", "DOUBLE", True),
        "location_text": ("LOCATION", "VARCHAR", True),
        "number_of_persons_injured": ("NUMBER_OF_PERSONS_INJURED", "DOUBLE", True),
        "number_of_persons_killed": ("NUMBER_OF_PERSONS_KILLED", "DOUBLE", True),
        "contributing_factor_vehicle_1": (
            "CONTRIBUTING_FACTOR_VEHICLE_1",
            "VARCHAR",
            True,
        ),
        "contributing_factor_vehicle_2": (
            "CONTRIBUTING_FACTOR_VEHICLE_2",
            "VARCHAR",
            True,
        ),
    },
    "person": {
        "person_key": ("PERSON_KEY", "BIGINT", False),
        "collision_id": ("COLLISION_ID", "BIGINT", True),
        "person_age": ("PERSON_AGE", "DOUBLE", True),
        "person_type": ("PERSON_TYPE", "VARCHAR", True),
        "person_sex": ("PERSON_SEX", "VARCHAR", True),
        "bodily_injury": ("BODILY_INJURY", "VARCHAR", True),
        "ejection": ("EJECTION", "VARCHAR", True),
        "person_injury": ("PERSON_INJURY", "VARCHAR", False),
        "emotional_status": ("EMOTIONAL_STATUS", "VARCHAR", False),
        "safety_equipment": ("SAFETY_EQUIPMENT", "VARCHAR", False),
    },
}


def _parse_export_sql(source: str) -> str:
    """Build the ``split``, ``headers`` and ``parsed`` CTEs for one export."""
    columns = _EXPORT_COLUMNS[source]
    required_headers = [header for header, _, required in columns.values() if required]
    raw_columns = ", ".join(
        f"cells[list_position(names, '{header}')] AS {name}"
        for name, (header, *_) in columns.items()
    )
    has_invalid_number = " OR ".join(
        f"""({name} IS NOT NULL AND NOT (
            regexp_full_match({name}, '{_NUMBER_PATTERNS[sql_type]}') AND TRY_CAST({name} AS {sql_type}) IS NOT NULL))"""
        for name, (_, sql_type, _) in columns.items()
        if sql_type in _NUMBER_PATTERNS
    )
    return f"""
    WITH split AS (
        SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
            CASE WHEN line_text <> '' AND regexp_full_match(line_text || ',', '(?:{_CSV_FIELD_PATTERN})+') THEN [
                if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1)
            ] ELSE [] END AS fields
        FROM {source}_csv_lines
    ),
    headers AS (
        SELECT file_name, fields AS raw_names, [replace(f, ' ', '_') FOR f IN fields] AS names, {required_headers} AS needed
        FROM split WHERE is_header
    ),
    parsed AS (
        SELECT line_id, file_name, line_text, [if(f IN {_NULL_TOKENS}, NULL, f) FOR f IN fields] AS cells, {raw_columns},
            CASE WHEN NOT list_has_all(names, needed) THEN 'missing_column'
                WHEN line_text = '' THEN 'blank_line'
                WHEN len(fields) <> len(names) THEN 'malformed'
                WHEN {has_invalid_number} THEN 'bad_number' END AS reason
        FROM split JOIN headers USING (file_name) WHERE NOT is_header
    )"""


def _accepted_lines_sql(source: str) -> str:
    typed_columns = ", ".join(
        f"TRY_CAST({name} AS {sql_type}) AS {name}"
        for name, (_, sql_type, _) in _EXPORT_COLUMNS[source].items()
    )
    return f"{_parse_export_sql(source)} SELECT line_id, {typed_columns} FROM parsed WHERE reason IS NULL"


def _union_exports_sql(select_sql: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS source, * FROM ({_parse_export_sql(name)} {select_sql})"
        for name in _EXPORT_COLUMNS
    )


ACCEPTED_CRASH_LINES = _accepted_lines_sql("crash")

ACCEPTED_PERSON_LINES = _accepted_lines_sql("person")

REJECTED_LINES = _union_exports_sql(
    "SELECT line_id, file_name, line_text, reason FROM parsed WHERE reason IS NOT NULL"
)

HEADER_CHECK = _union_exports_sql(
    """
    SELECT file_name, column_name, raw_names[list_position(names, column_name)] AS raw_name,
        list_position(names, column_name)::INT AS position,
        CASE WHEN position IS NULL THEN 'missing' WHEN column_name IN needed THEN 'needed' ELSE 'extra' END AS status
    FROM (SELECT *, unnest(list_distinct(names || needed)) AS column_name FROM headers)"""
)

INFERRED_COLUMNS = _union_exports_sql(f"""
    SELECT file_name, position, column_name,
        CASE WHEN count(line_id) = 0 THEN 'string'
            WHEN count(line_id) = count(TRY_CAST(cell AS BIGINT))
                FILTER (regexp_full_match(cell, '{_NUMBER_PATTERNS["BIGINT"]}')) THEN 'bigint'
            WHEN count(cell) = count(*) FILTER (regexp_full_match(cell, '{_NUMBER_PATTERNS["DOUBLE"]}')) THEN 'double'
            ELSE 'string' END AS inferred_type,
        count(line_id) AS row_count, count(line_id) - count(cell) AS missing, count(cell) AS present
    FROM (
        SELECT h.*, d.line_id, if(d.fields[position + 1] IN {_NULL_TOKENS}, NULL, d.fields[position + 1]) AS cell
        FROM (
            SELECT file_name, line_text, len(fields) AS width,
                (generate_subscripts(fields, 1) - 1)::INT AS position, unnest(fields) AS column_name
            FROM split WHERE is_header
        ) h LEFT JOIN split d ON d.file_name = h.file_name AND len(d.fields) = width AND d.line_text <> h.line_text
    )
    GROUP BY file_name, position, column_name""")

CRASHES_AFTER_CSV = f"""{WITH_LABELLED}
SELECT collision_id, crash_date, {nan_to_null_sql("latitude")}, {nan_to_null_sql("longitude")},
    list_filter(
        [COLUMNS('location_text|street_name|contributing_factor')], lambda text: text NOT IN {_NULL_TOKENS}
    )[1]
FROM labelled"""

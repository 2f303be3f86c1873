"""Helpers for building small input tables. All records are synthetic test data."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from kerbline.sources.tables import INPUT_SCHEMAS

NOON = datetime(2021, 7, 4, 12)


def ring(*vertices: tuple[float, float]) -> list[list[float]]:
    """Build a closed polygon ring from the given vertices."""
    return [[float(x), float(y)] for x, y in (*vertices, vertices[0])]


def box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    """Build a rectangular ring from bounding box coordinates."""
    return ring((west, south), (east, south), (east, north), (west, north))


# A triangle, a polygon with a hole, a concave polygon with a shared edge, a two-part multipolygon and a rectangle.
OUTLINES = {
    "Wedge": [[ring((-74.25, 40.56), (-74.05, 40.56), (-74.08, 40.68))]],
    "Lakeside": [
        [box(-74.04, 40.57, -73.86, 40.70), box(-73.98, 40.62, -73.95, 40.65)]
    ],
    "Elbow": [
        [
            ring(
                (-73.86, 40.57),
                (-73.70, 40.57),
                (-73.70, 40.79),
                (-73.93, 40.79),
                (-73.93, 40.70),
                (-73.86, 40.70),
            )
        ]
    ],
    "Île Double": [
        [ring((-74.03, 40.71), (-73.96, 40.71), (-73.93, 40.88), (-73.97, 40.88))],
        [box(-74.10, 40.72, -74.06, 40.75)],
    ],
    "Northfield": [[box(-73.92, 40.80, -73.77, 40.91)]],
}

BOROUGHS = [
    {"boro_name": name, "srid": 4326, "outline": outline}
    for name, outline in OUTLINES.items()
]


def crash(
    collision_id: int,
    at=(40.60, -74.00),
    hurt=(0.0, 0.0),
    factors=("Glare", "Unspecified"),
    **overrides,
) -> dict:
    """Build a crash record that passes cleaning by default; ``at`` is (lat, lon) and ``hurt`` is (injured, killed)."""
    return {
        "collision_id": collision_id,
        "crash_date": "07/04/2021",
        "crash_time": "12:00",
        "latitude": at[0],
        "longitude": at[1],
        "location_text": "somewhere",
        "number_of_persons_injured": hurt[0],
        "number_of_persons_killed": hurt[1],
        "contributing_factor_vehicle_1": factors[0],
        "contributing_factor_vehicle_2": factors[1],
        "received_at": NOON,
    } | overrides


def person(person_key: int, collision_id: int | None, **overrides) -> dict:
    """Build a minimal person record with any additional column values."""
    return {
        "person_key": person_key,
        "collision_id": collision_id,
        "received_at": NOON,
    } | overrides


def make_amendment(
    amendment_id: int, change_kind: str | None, day: int, crash_record: dict
) -> dict:
    """Build an amendment record dated on the given day of August 2021."""
    return crash_record | {
        "amendment_id": amendment_id,
        "change_kind": change_kind,
        "amended_at": datetime(2021, 8, day),
    }


def make_csv_lines(lines_by_file: dict[str, list[str]]) -> list[dict]:
    """Build one record per line of the given CSV files."""
    lines = [
        (file_name, text)
        for file_name, file_lines in lines_by_file.items()
        for text in file_lines
    ]
    return [
        {"line_id": 3 * n, "file_name": file_name, "line_text": text}
        for n, (file_name, text) in enumerate(lines)
    ]


def _to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table; missing columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table under ``data_dir`` and return the directory path."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(table_name, rows),
            table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)

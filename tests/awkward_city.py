"""A small city dataset with frequent edge cases. All of the data, including the corrupted text, is synthetic."""

import csv
import io
import json
import math
from datetime import datetime, timedelta
from random import Random

from kerbline.sources.csv_exports import CRASH_EXPORT, PERSON_EXPORT, ExportLayout
from tests.tables import (
    BOROUGHS,
    OUTLINES,
    make_amendment,
    box,
    crash,
    make_csv_lines,
    person,
    ring,
)

CATCH_ALL_ID = 1

EDGE_CASE_DATES = [
    None,
    "",
    "2/29/2021",
    "2/29/2020",
    "13/1/2020",
    "1/2/2020 ",
    "1/2/2020\n",
    "2020-1-2",
    "١/٢/٢٠٢٠",
]
EDGE_CASE_DATES += [
    "1/1/0999",
    "1/1/20",
    "2018-11-04",
    "2020-01-02T00:00",
    "0/1/2020",
    "+1/2/2020",
    "001/2/2020",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "24:00",
    "12:60",
    "9.30",
    "7:5",
    "07:05",
    "7:05 ",
    "7:05\n",
    "7:05:00",
    "٧:٠٥",
    "-1:00",
]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -1.0,
    -0.5,
    0.5,
    2.99,
    3e9,
    -3e9,
    999.0,
]
EDGE_CASE_COORDINATES = [
    (None, None),
    (math.nan, -74.0),
    (40.6, math.inf),
    (0.0, 0.0),
    (-0.0, 0.0),
    (-74.0, 40.6),
]
EDGE_CASE_COORDINATES += [
    (43.0, -73.9),
    (40.60, -73.86),
    (40.80, -73.92),
    (40.63, -73.96),
    (40.5774, -73.7004),
    (1e300, 1.0),
]

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "N/A",
    "None",
    "Does Not Apply",
    "Unknown",
    "unknown",
    'a "b", <c> & \\d',
    "#1 ",
]
EDGE_CASE_STRINGS += [
    "two\nlines",
    "two\r\nlines",
    "ends\r",
    "long " * 900,
    "long " * 899 + "lung ",
    "Ａ",
    "\U0001f697",
]

FACTORS = [
    "Unspecified",
    "Glare",
    "Unsafe Speed",
    "Illnes",
    "Illness",
    "Drugs (illegal)",
    "Cell Phone (hand-Held)",
]
EDGE_CASE_FACTORS = [
    *EDGE_CASE_STRINGS,
    "80",
    "1",
    "GLARE",
    " Unsafe  Speed",
    "Glaré",
    "Unspecified ",
    "Gale",
]


class _EdgeCaseRandom(Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.08):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for every input table."""
    rng = _EdgeCaseRandom(7)
    crashes = [
        crash(CATCH_ALL_ID, hurt=(3.0, 0.0)),
        *(_generate_crash(rng, collision_id) for collision_id in range(2, 700)),
    ]
    persons = [_generate_person(rng, person_key, crashes) for person_key in range(1500)]
    return {
        "crashes": crashes,
        "persons": persons,
        "boroughs": _generate_boroughs(),
        "zone_features": _generate_zones(),
        "crash_csv_lines": _generate_export_lines(rng, crashes[:200], CRASH_EXPORT),
        "person_csv_lines": _generate_export_lines(rng, persons[:500], PERSON_EXPORT),
        "crash_amendments": _generate_amendments(rng),
        "prediction_log": _generate_prediction_log(rng),
    }


def _generate_crash(rng: _EdgeCaseRandom, collision_id: int) -> dict:
    day = datetime(2022, 10, 1) + timedelta(days=rng.randrange(640))
    random_point = (
        round(rng.uniform(40.56, 40.92), 3),
        round(rng.uniform(-74.12, -73.69), 3),
    )
    street_point = (
        round(rng.gauss(40.69, 0.0004), 6),
        round(rng.uniform(-73.89, -73.84), 6),
    )
    return crash(
        collision_id,
        at=rng.mostly(
            rng.choice([random_point, random_point, street_point, (40.75, -73.9)]),
            EDGE_CASE_COORDINATES,
        ),
        hurt=(
            rng.mostly(rng.choice([0, 0, 0, 1, 2, 3]), EDGE_CASE_NUMBERS),
            rng.mostly(0, [1, 2, *EDGE_CASE_NUMBERS], 0.3),
        ),
        factors=[
            rng.mostly(rng.choice(FACTORS), EDGE_CASE_FACTORS, 0.15) for _ in range(2)
        ],
        crash_date=rng.mostly(
            day.strftime(rng.choice(["%m/%d/%Y", "%Y-%m-%d"])), EDGE_CASE_DATES
        ),
        crash_time=rng.mostly(
            f"{rng.randrange(24)}:{rng.randrange(60):02d}", EDGE_CASE_TIMES
        ),
        location_text=rng.mostly("(here, there)", EDGE_CASE_STRINGS),
        on_street_name=rng.choice(EDGE_CASE_STRINGS),
        received_at=rng.mostly(day + timedelta(hours=rng.randrange(300)), [None]),
    )


def _generate_person(
    rng: _EdgeCaseRandom, person_key: int, crashes: list[dict]
) -> dict:
    crash_row = rng.choice([crashes[0], rng.choice(crashes), rng.choice(crashes)])
    epsilon = timedelta(microseconds=1)
    max_lag = timedelta(days=30)
    lag = rng.choice([-1, 1]) * rng.mostly(
        timedelta(seconds=rng.uniform(0, 5000)),
        [max_lag, max_lag + epsilon, epsilon],
        0.2,
    )
    return person(
        person_key,
        rng.mostly(crash_row["collision_id"], [None, -5]),
        person_age=rng.mostly(rng.randrange(90), EDGE_CASE_NUMBERS),
        person_type=rng.mostly(
            rng.choice(["Occupant", "Pedestrian"]), EDGE_CASE_STRINGS
        ),
        person_sex=rng.mostly(
            rng.choice(["M", "F", "U", None]), ["m", "Male", *EDGE_CASE_STRINGS]
        ),
        bodily_injury=rng.mostly(
            rng.choice(["Head", "Back", "Unknown", None]), EDGE_CASE_STRINGS
        ),
        ejection=rng.mostly("Not Ejected", EDGE_CASE_STRINGS),
        person_injury=rng.mostly(
            rng.choice(["Injured", "Killed", "Unspecified"]), EDGE_CASE_STRINGS
        ),
        emotional_status=rng.choice(EDGE_CASE_STRINGS),
        received_at=rng.mostly(
            crash_row["received_at"] and crash_row["received_at"] + lag, [None]
        ),
    )


def _generate_boroughs() -> list[dict]:
    return [
        *BOROUGHS,
        {
            "boro_name": "Over/lap = 100%",
            "srid": 4326,
            "outline": [[box(-73.8875, 40.6805, -73.8505, 40.7605)]],
        },
        {
            "boro_name": "In Feet",
            "srid": None,
            "outline": [[box(950_000, 230_000, 970_000, 260_000)]],
        },
        {"boro_name": "Unsupported", "srid": 3857, "outline": OUTLINES["Elbow"]},
        {"boro_name": "No Outline", "srid": 4326, "outline": None},
        {"boro_name": "Empty Outline", "srid": 2263, "outline": [[], [[]]]},
    ]


def feature(
    coordinates, geometry_type: str = "Polygon", name: str | None = 'Café "Row"'
) -> str:
    """Build a GeoJSON feature string."""
    geometry = {"coordinates": coordinates, "type": geometry_type}
    return json.dumps(
        {
            "type": "Feature",
            "properties": {"zone_name": name} if name else {},
            "geometry": geometry,
        }
    )


def _generate_zones() -> list[dict]:
    square = box(-74.0, 40.6, -73.8, 40.8)
    overlapping_holes = [
        square,
        box(-73.95, 40.65, -73.88, 40.72),
        box(-73.92, 40.68, -73.85, 40.76),
    ]
    wgs84_features = [
        *(feature(outline, "MultiPolygon", name) for name, outline in OUTLINES.items()),
        feature([square[::-1]], name=None),
        feature(overlapping_holes),
        feature([[square], [box(-73.9, 40.7, -73.7, 40.9)]], "MultiPolygon"),
        feature([ring((-74, 40), (-74, 41), (-74, 42))]),
        *(
            feature(rings)
            for rings in (
                [],
                [[]],
                [square[:-1]],
                [square[:2] + square[:1]],
                [square, None],
                None,
            )
        ),
        feature([[[str(x), y] for x, y in square]]),
        feature([[[x, y, 0] for x, y in square]]),
        feature([square], "MultiPolygon"),
        feature([[]], "MultiPolygon"),
        feature([-74.0, 40.6], "Point"),
        *(
            None,
            "",
            "[]",
            "null",
            "7",
            "{}",
            "{'geometry': null}",
            feature([square])[:-9],
            feature([square]) + "]",
        ),
    ]
    state_plane_feature = feature([box(980_000, 180_000, 1_020_000, 220_000)])
    features = [
        *((4326, text) for text in wgs84_features),
        (2263, state_plane_feature),
        (None, state_plane_feature),
        (3857, state_plane_feature),
        (0, "{"),
    ]
    return [
        {"zone_id": n, "srid": srid, "feature_json": text}
        for n, (srid, text) in enumerate(features)
    ]


def _format_csv_line(values) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def _generate_export_lines(
    rng: _EdgeCaseRandom, records: list[dict], layout: ExportLayout
) -> list[dict]:
    bad_numbers = [
        "two",
        " 1",
        "1e3",
        "1d",
        "+.5",
        "5.",
        "0x1F",
        "9223372036854775808",
        "+7",
        "#N/A N/A",
        "٣",
    ]
    files = {
        "empty_header": ["", "a"],
        "broken_header": ['"COLLISION_ID', ""],
        "only_header": ["A,B b,B_b,,A"],
    }
    for file_index in range(3):
        columns = [
            name
            for name in layout.schema.names
            if file_index or name not in layout.optional
        ]
        rng.shuffle(columns)
        header = _format_csv_line(
            [
                layout.header(name).replace("_", " ", file_index)
                for name in [*columns, columns[0]]
            ]
        )
        lines = files[f"export_{file_index}"] = [header]
        for record in records[file_index::3]:
            line = _format_csv_line(
                [
                    *(
                        rng.mostly(record.get(name), bad_numbers, 0.02)
                        for name in columns
                    ),
                    "ignored",
                ]
            )
            malformed_lines = [
                "",
                header,
                line + ",",
                line + '"',
                f'"{line}',
                line.rpartition(",")[0],
                line + '"x"',
            ]
            lines += [rng.mostly(line, malformed_lines)] * rng.mostly(1, [2])
    return make_csv_lines(files)


def _generate_amendments(rng: _EdgeCaseRandom) -> list[dict]:
    amendments = [
        make_amendment(
            i,
            rng.mostly(rng.choice(["upsert", "upsert", "delete"]), [None, "UPSERT"]),
            rng.randint(1, 4),
            _generate_crash(
                rng,
                rng.choice(
                    [CATCH_ALL_ID, rng.randrange(620, 740), rng.randrange(620, 740)]
                ),
            ),
        )
        for i in range(400)
    ]
    return rng.sample(amendments + amendments[:60], 460)


def _generate_prediction_log(rng: _EdgeCaseRandom) -> list[dict]:
    runs = [
        ("full", "abc", range(4)),
        ("no fatal", "ab", range(1, 4)),
        ("one class", "ab", [3]),
        ("junk", "a", [9]),
    ]
    predictions = [
        (
            run,
            model,
            rng.randrange(40),
            rng.mostly(rng.choice(codes), [None]),
            rng.mostly(rng.choice(codes), [-1]),
        )
        for run, models, codes in runs
        for model in models
        for _ in range(70)
    ]
    predictions += [("nothing shared", "a", 1, 0, 1), ("nothing shared", "A", 2, 0, 0)]
    columns = (
        "log_id",
        "run_name",
        "model_name",
        "case_id",
        "actual_code",
        "predicted_code",
    )
    rows = [
        dict(zip(columns, (log_id, *prediction)))
        for log_id, prediction in enumerate(predictions)
    ]
    return rng.sample(rows + rows[::5], len(rows) + len(rows[::5]))

"""Schemas for the input tables and the intermediate tables passed between stages."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INJURED = "number_of_persons_injured"
KILLED = "number_of_persons_killed"
FACTOR_COLUMNS = ("contributing_factor_vehicle_1", "contributing_factor_vehicle_2")
SEVERITY_COLUMN = "accident_severity"

# A person appears once for each borough that contains their crash.
MERGED_KEY = ("person_key", "borough")

CATEGORICAL_FEATURES = (
    *FACTOR_COLUMNS,
    "borough",
    "person_type",
    "person_sex",
    "bodily_injury",
    "ejection",
)
FEATURE_COLUMNS = (*CATEGORICAL_FEATURES, "person_age", "is_weekend", "season")
LABEL_ENCODED_COLUMNS = (SEVERITY_COLUMN, *CATEGORICAL_FEATURES)
CALENDAR_COLUMNS = ("year", "month", "day_of_week", "is_weekend", "season")


def _build_schema(*base_fields: StructField, **column_types: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


def _drop_fields(schema: StructType, *names: str) -> StructType:
    return StructType([field for field in schema if field.name not in names])


CRASHES_SCHEMA = _build_schema(
    collision_id=LongType(),
    crash_date=StringType(),
    crash_time=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    location_text=StringType(),
    on_street_name=StringType(),
    cross_street_name=StringType(),
    number_of_persons_injured=DoubleType(),
    number_of_persons_killed=DoubleType(),
    contributing_factor_vehicle_1=StringType(),
    contributing_factor_vehicle_2=StringType(),
    received_at=TimestampNTZType(),
)

# The crash columns that are read by cleaning, included in CSV exports and overwritten by amendments.
CRASH_REPORT_SCHEMA = _drop_fields(
    CRASHES_SCHEMA, "on_street_name", "cross_street_name", "received_at"
)

PERSON_RECORD_SCHEMA = _build_schema(
    person_key=LongType(),
    collision_id=LongType(),
    person_age=DoubleType(),
    person_type=StringType(),
    person_sex=StringType(),
    bodily_injury=StringType(),
    ejection=StringType(),
    person_injury=StringType(),
    emotional_status=StringType(),
    safety_equipment=StringType(),
)

PERSONS_SCHEMA = _build_schema(*PERSON_RECORD_SCHEMA, received_at=TimestampNTZType())

# Nested as polygons > rings > vertices > [x, y]. Rings are closed; a polygon's first ring is its shell, the rest are holes.
MULTIPOLYGON_TYPE = ArrayType(ArrayType(ArrayType(ArrayType(DoubleType()))))

BOROUGHS_SCHEMA = _build_schema(
    boro_name=StringType(), srid=IntegerType(), outline=MULTIPOLYGON_TYPE
)

ZONE_FEATURES_SCHEMA = _build_schema(
    zone_id=LongType(), srid=IntegerType(), feature_json=StringType()
)

CSV_LINES_SCHEMA = _build_schema(
    line_id=LongType(), file_name=StringType(), line_text=StringType()
)

CRASH_AMENDMENTS_SCHEMA = _build_schema(
    *CRASH_REPORT_SCHEMA,
    amendment_id=LongType(),
    change_kind=StringType(),
    amended_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
)

PREDICTION_LOG_SCHEMA = _build_schema(
    log_id=LongType(),
    run_name=StringType(),
    model_name=StringType(),
    case_id=LongType(),
    actual_code=IntegerType(),
    predicted_code=IntegerType(),
    logged_at=TimestampNTZType(),
)

LOCATION_DATA_SCHEMA = _build_schema(
    collision_id=LongType(),
    crash_date=DateType(),
    crash_time=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    number_of_persons_injured=IntegerType(),
    number_of_persons_killed=IntegerType(),
    contributing_factor_vehicle_1=StringType(),
    contributing_factor_vehicle_2=StringType(),
    accident_severity=StringType(),
    borough=StringType(),
)

PERSON_DETAIL_SCHEMA = _build_schema(
    person_key=LongType(),
    collision_id=LongType(),
    person_age=IntegerType(),
    person_type=StringType(),
    person_sex=StringType(),
    bodily_injury=StringType(),
    ejection=StringType(),
)

MERGED_DATA_SCHEMA = _build_schema(
    *LOCATION_DATA_SCHEMA, *_drop_fields(PERSON_DETAIL_SCHEMA, "collision_id")
)

MODEL_DATA_SCHEMA = _build_schema(
    *MERGED_DATA_SCHEMA,
    **{f"{name}_encoded": IntegerType() for name in LABEL_ENCODED_COLUMNS},
    **{name: IntegerType() for name in CALENDAR_COLUMNS},
)

"""Cleaning stage: builds the location, person and merged tables from raw crash and person records."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from kerbline.functions.dates import calendar_features, date_text, season_name
from kerbline.functions.severity import is_serious
from kerbline.operators.containment import ShapeIndex
from kerbline.operators.crashes import (
    DEFAULT_RULES,
    CleaningRules,
    location_data,
    unreadable_crashes,
)
from kerbline.operators.markers import POPUP_EXTRA_COLUMNS
from kerbline.operators.persons import (
    person_detail_with_count,
    merged_data,
    person_detail,
)
from kerbline.operators.profiling import MissingValueObserver, missing_counts
from kerbline.plans import inputs
from kerbline.plans.ingest import EXPORTS, load_export
from kerbline.schemas import (
    CRASH_REPORT_SCHEMA,
    INJURED,
    KILLED,
    LOCATION_DATA_SCHEMA,
    MERGED_DATA_SCHEMA,
    SEVERITY_COLUMN,
)
from kerbline.session import run_concurrently
from kerbline.sources.csv_exports import read_export
from kerbline.sources.scratch import materialize, materialize_with_count, release
from kerbline.sources.tables import read_table
from kerbline.sources.warehouse import CSV, PARQUET, Warehouse

# Merged rows for serious crashes, including the popup-only person columns. Written alongside the merged table.
POPUP_TABLE = "serious_persons"


def _write_locations(
    warehouse: Warehouse, crashes: DataFrame, locations: DataFrame, file_format: str
) -> None:
    raw_observer = MissingValueObserver(crashes.select(*CRASH_REPORT_SCHEMA.names))
    clean_observer = MissingValueObserver(locations)
    run_concurrently(
        warehouse.spark,
        [
            partial(
                warehouse.replace,
                "unreadable_crashes",
                unreadable_crashes(raw_observer.table),
            ),
            partial(
                warehouse.replace, "location_data", clean_observer.table, file_format
            ),
        ],
    )
    warehouse.report(
        "crash_nulls",
        {
            "before_cleaning": raw_observer.missing,
            "after_cleaning": clean_observer.missing,
        },
    )


def _write_details(
    warehouse: Warehouse, persons: DataFrame, details: DataFrame, file_format: str
) -> None:
    write_fn = partial(warehouse.replace, "person_detail", details, file_format)
    _, null_counts = run_concurrently(
        warehouse.spark, [write_fn, partial(missing_counts, persons)]
    )
    warehouse.report("person_nulls", null_counts)


def _write_merged_with_popups(
    warehouse: Warehouse, merged: DataFrame, file_format: str
) -> int:
    merged, row_count = materialize_with_count(merged)
    run_concurrently(
        warehouse.spark,
        [
            partial(
                warehouse.replace,
                "merged_data",
                merged.drop(*POPUP_EXTRA_COLUMNS),
                file_format,
            ),
            partial(warehouse.replace, POPUP_TABLE, merged.filter(is_serious())),
        ],
    )
    release(merged)
    return row_count


def _write_merged_without_popups(
    warehouse: Warehouse, merged: DataFrame, file_format: str
) -> int:
    observation = Observation()
    warehouse.replace(
        "merged_data",
        merged.observe(observation, count("*").alias("rows")),
        file_format,
    )
    return observation.get["rows"]


def _merge_and_write(
    warehouse: Warehouse,
    locations: DataFrame,
    details: DataFrame,
    person_rows: int,
    file_format: str,
) -> None:
    """Join once and write ``merged_data``, plus the popup table if ``details`` has the popup columns."""
    write_fn = (
        _write_merged_with_popups
        if set(POPUP_EXTRA_COLUMNS) <= set(details.columns)
        else _write_merged_without_popups
    )
    merged = merged_data(locations, details)
    merged_rows, location_rows = run_concurrently(
        warehouse.spark,
        [partial(write_fn, warehouse, merged, file_format), locations.count],
    )
    warehouse.report(
        "merge_rows",
        {
            "location_data": location_rows,
            "person_detail": person_rows,
            "merged_data": merged_rows,
        },
    )


def _merge_tables(
    warehouse: Warehouse, data_dir: str, file_format: str, popups: bool
) -> None:
    spark = warehouse.spark
    locations, (details, person_rows) = run_concurrently(
        spark,
        [
            lambda: materialize(inputs.locations(spark, data_dir)),
            lambda: person_detail_with_count(
                read_table(spark, data_dir, "persons"),
                POPUP_EXTRA_COLUMNS if popups else (),
            ),
        ],
    )
    _merge_and_write(warehouse, locations, details, person_rows, file_format)
    release(locations)


def cleaning_stage(
    warehouse: Warehouse,
    crashes: DataFrame,
    persons: DataFrame,
    borough_index: ShapeIndex,
    file_format: str = CSV,
    rules: CleaningRules = DEFAULT_RULES,
) -> None:
    """Write ``location_data``, ``person_detail`` and ``merged_data``, plus popup rows, quarantined rows and reports."""
    locations = materialize(location_data(crashes, borough_index, rules))
    details, person_rows = person_detail_with_count(persons, POPUP_EXTRA_COLUMNS)
    run_concurrently(
        warehouse.spark,
        [
            partial(
                _merge_and_write,
                warehouse,
                locations,
                details,
                person_rows,
                file_format,
            ),
            partial(_write_locations, warehouse, crashes, locations, file_format),
            partial(
                _write_details,
                warehouse,
                persons,
                details.drop(*POPUP_EXTRA_COLUMNS),
                file_format,
            ),
        ],
    )
    release(locations)


def clean_exports(
    warehouse: Warehouse, data_dir: str, file_format: str, rules: CleaningRules
) -> None:
    """Load both CSV exports, quarantine malformed lines, and run the cleaning stage on the valid records."""
    spark = warehouse.spark
    exports = [(read_export(spark, data_dir, layout), layout) for layout in EXPORTS]
    borough_index = inputs.load_borough_index(spark, data_dir)
    crashes, persons = run_concurrently(
        spark, [partial(load_export, warehouse, *export) for export in exports]
    )
    cleaning_stage(warehouse, crashes, persons, borough_index, file_format, rules)


def get_or_build_cleaned_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None, popups: bool = False
) -> Warehouse:
    """Return the warehouse from which downstream stages read the merged table.

    If ``output_dir`` is given, it is assumed to contain the cleaning stage's output and is used as is. Otherwise
    the tables in ``data_dir`` are merged into scratch space first, with the map's popup table if ``popups`` is set.
    """
    warehouse = Warehouse(spark, output_dir)
    if output_dir is None:
        _merge_tables(warehouse, data_dir, PARQUET, popups)
    return warehouse


def read_merged(warehouse: Warehouse, sampled: bool = False) -> DataFrame:
    """Read the merged table with its schema applied, or the modelling stage's sample of it if ``sampled`` is set."""
    table_name, stage = (
        ("location_model_data", "modelling") if sampled else ("merged_data", "cleaning")
    )
    warehouse.require(table_name, f"the {stage} stage")
    return warehouse.read(table_name, MERGED_DATA_SCHEMA)


def run_cleaning_stage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the three cleaned CSV tables from the raw crash and person CSV exports and the borough boundaries.

    Returns the merged table as written. Rows are not deduplicated, and a rerun overwrites the tables.
    """
    warehouse = Warehouse(spark, output_dir)
    clean_exports(warehouse, data_dir, CSV, rules)
    return read_merged(warehouse)


def clean_crash_locations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean and label the valid crash reports, assign their boroughs, and write them to ``location_data``."""
    warehouse = Warehouse(spark, output_dir)
    crashes = read_table(spark, data_dir, "crashes")
    _write_locations(
        warehouse,
        crashes,
        location_data(crashes, inputs.load_borough_index(spark, data_dir), rules),
        CSV,
    )
    return warehouse.read("location_data", LOCATION_DATA_SCHEMA)


def clean_person_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write persons with an injury description to ``person_detail``, with ages imputed and sex codes expanded."""
    persons = read_table(spark, data_dir, "persons")
    details = person_detail(persons)
    _write_details(Warehouse(spark, output_dir), persons, details, CSV)
    return details


def merge_crash_persons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join cleaned persons to their located crashes and write ``merged_data``, the input for models and maps.

    If ``output_dir`` is given, the popup table is also written so that the map can be built from it later.
    """
    warehouse = Warehouse(spark, output_dir)
    _merge_tables(warehouse, data_dir, CSV, popups=output_dir is not None)
    return read_merged(warehouse)


def label_crash_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every crash report with its parsed date, time and casualty counts, and the derived severity label."""
    labelled = inputs.load_labelled_crashes(spark, data_dir)
    return labelled.select(
        "collision_id", "crash_date", "crash_time", INJURED, KILLED, SEVERITY_COLUMN
    )


def crash_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the year, month, day of week, weekend flag and season for every crash with a parseable date."""
    date_col = "crash_date"
    features = {
        "date_text": date_text(date_col),
        **calendar_features(date_col),
        "season_name": season_name(date_col),
    }
    dated_crashes = inputs.load_labelled_crashes(spark, data_dir).dropna(
        subset=date_col
    )
    return dated_crashes.withColumns(features).select("collision_id", *features)

"""Compare the output of every job that can be expressed in SQL with its reference query, row by row."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbline.plans import (
    amendments,
    amendments_sql,
    cleaning,
    cleaning_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    geography,
    geography_sql,
    hotspots,
    hotspots_sql,
    ingest,
    ingest_sql,
    maps,
    maps_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    stages,
    stages_sql,
)
from kerbline.streaming import final_tables_sql, locations, matching, totals
from tests.comparison import assert_tables_equal, run_sql

JOBS = [
    (ingest.ingest_crash_csv, ingest_sql.ACCEPTED_CRASH_LINES),
    (ingest.ingest_person_csv, ingest_sql.ACCEPTED_PERSON_LINES),
    (ingest.check_csv_headers, ingest_sql.HEADER_CHECK),
    (ingest.infer_csv_schema, ingest_sql.INFERRED_COLUMNS),
    (ingest.csv_rejected_lines, ingest_sql.REJECTED_LINES),
    (ingest.csv_round_trip, ingest_sql.CRASHES_AFTER_CSV),
    (cleaning.run_cleaning_stage, cleaning_sql.MERGED_EXPORT_ROWS),
    (cleaning.clean_crash_locations, cleaning_sql.LOCATION_ROWS),
    (cleaning.clean_person_detail, cleaning_sql.PERSON_ROWS),
    (cleaning.merge_crash_persons, cleaning_sql.MERGED_ROWS),
    (cleaning.label_crash_severity, cleaning_sql.SEVERITY_LABELS),
    (cleaning.crash_calendar_features, cleaning_sql.CALENDAR_FEATURES),
    (quality.profile_raw_tables, quality_sql.RAW_TABLE_PROFILE),
    (quality.profile_merged_table, quality_sql.MERGED_PROFILE),
    (quality.category_value_counts, quality_sql.CATEGORY_COUNTS),
    (quality.merged_value_counts, quality_sql.MERGED_CATEGORY_COUNTS),
    (quality.first_seen_values, quality_sql.FIRST_SEEN_VALUES),
    (quality.preview_merged_rows, quality_sql.MERGED_PREVIEW),
    (quality.cleaning_funnel, quality_sql.CLEANING_FUNNEL),
    (quality.merge_reconciliation, quality_sql.MERGE_RECONCILIATION),
    (quality.age_imputation_report, quality_sql.AGE_IMPUTATION),
    (quality.factor_spelling_variants, quality_sql.SPELLING_VARIANTS),
    (quality.cleaning_rule_impact, quality_sql.RULE_IMPACT),
    (quality.casualty_count_check, quality_sql.CASUALTY_MISMATCHES),
    (geography.reproject_borough_outlines, geography_sql.BOROUGH_VERTICES),
    (geography.read_zone_geojson, geography_sql.ZONE_STATUS),
    (geography.assign_crash_zones, geography_sql.CRASH_ZONES),
    (geography.zone_crash_density, geography_sql.ZONE_DENSITY),
    (geography.nearest_borough_for_unlocated, geography_sql.NEAREST_BOROUGHS),
    (geography.recover_crash_positions, geography_sql.RECOVERED_POSITIONS),
    (features.category_dictionary, features_sql.CATEGORY_DICTIONARY),
    (features.encode_features, features_sql.FEATURE_VECTORS),
    (features.smote_class_balance, features_sql.CLASS_BALANCE),
    (evaluation.decode_predictions, evaluation_sql.DECODED_PREDICTIONS),
    (evaluation.confusion_matrix, evaluation_sql.CONFUSION_CELLS),
    (evaluation.confusion_grid, evaluation_sql.CONFUSION_GRID),
    (evaluation.macro_scores, evaluation_sql.MACRO_SCORES),
    (evaluation.class_report, evaluation_sql.CLASS_REPORT),
    (evaluation.compare_models, evaluation_sql.MODEL_RANKING),
    (maps.build_hotspot_map, maps_sql.MAP_SUMMARY),
    (maps.heat_points, maps_sql.HEAT_POINTS),
    (maps.heat_density, maps_sql.HEAT_DENSITY),
    (maps.map_markers, maps_sql.PERSON_MARKERS),
    (maps.filter_markers_by_tag, maps_sql.TAGGED_MARKERS),
    (maps.crash_level_markers, maps_sql.CRASH_MARKERS),
    (maps.marker_clusters, maps_sql.MARKER_CLUSTERS),
    (maps.severity_weighted_tiles, maps_sql.WEIGHTED_TILES),
    (hotspots.top_hotspots_per_borough, hotspots_sql.TOP_CELLS),
    (hotspots.significant_hot_cells, hotspots_sql.HOT_CELL_SCORES),
    (hotspots.density_clusters, hotspots_sql.DENSITY_CLUSTERS),
    (hotspots.repeat_crash_sites, hotspots_sql.SITE_HISTORIES),
    (hotspots.approx_frequent_locations, hotspots_sql.FREQUENT_POSITIONS),
    (reports.borough_severity_summary, reports_sql.SEVERITY_BY_BOROUGH),
    (reports.season_severity_cube, reports_sql.SEVERITY_CUBE),
    (reports.factor_severity_rates, reports_sql.FACTOR_RATES),
    (reports.person_severity_profile, reports_sql.PERSON_PROFILE),
    (reports.monthly_borough_trend, reports_sql.MONTHLY_TREND),
    (reports.daily_rolling_crashes, reports_sql.DAILY_ROLLING_MEANS),
    (reports.weekday_hour_profile, reports_sql.WEEKLY_PROFILE),
    (amendments.upsert_crash_amendments, amendments_sql.AMENDED_CRASHES),
    (stages.run_all_stages, stages_sql.STORED_ROW_COUNTS),
    (stages.run_raw_exports_to_map, maps_sql.EXPORT_MARKERS),
    (locations.stream_clean_locations, cleaning_sql.LOCATION_ROWS),
    (locations.stream_refresh_locations, final_tables_sql.AMENDED_LOCATIONS),
    (matching.stream_join_crash_persons, final_tables_sql.CRASH_PERSON_PAIRS),
    (totals.stream_daily_severity_counts, final_tables_sql.DAILY_SEVERITY_COUNTS),
    (totals.stream_heat_cells, final_tables_sql.MOVING_HEAT_CELLS),
    (totals.stream_model_scores, final_tables_sql.RUNNING_MODEL_SCORES),
]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir, selected_jobs):
    """Run the selected jobs concurrently, since a single job on small tables leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(_run, job, spark, data_dir) for job in selected_jobs}


def _run(job, spark, data_dir):
    return job(spark, data_dir).toArrow()


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_reference_sql(results, data_dir, job, sql):
    assert_tables_equal(results[job].result(), run_sql(sql, data_dir))

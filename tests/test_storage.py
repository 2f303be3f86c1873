"""Tests for table storage, scratch space and resuming the pipeline after a failure."""

import json
import re
from collections import Counter
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from kerbline.__main__ import main
from kerbline.errors import MissingColumnsError, MissingInputError
from kerbline.functions.predicates import BoundingBox
from kerbline.operators import amendments
from kerbline.operators.crashes import CleaningRules
from kerbline.plans.amendments import upsert_crash_amendments
from kerbline.plans.cleaning import merge_crash_persons
from kerbline.plans.features import build_model_data
from kerbline.plans.maps import MAP_VIEW, build_hotspot_map, mapping_stage
from kerbline.plans.maps_sql import EXPORT_MARKERS
from kerbline.plans.modelling import run_severity_experiment
from kerbline.plans.stages import (
    STAGES,
    PipelineConfig,
    modelling_stage,
    run_all_stages,
    run_raw_exports_to_map,
    run_stage,
)
from kerbline.plans.stages_sql import STORED_ROW_COUNTS
from kerbline.sources import filesystem
from kerbline.sources.csv_exports import CRASH_EXPORT, PERSON_EXPORT
from kerbline.sources.scratch import materialize, create_scratch_folder
from kerbline.sources.tables import create_small_df
from kerbline.sources.warehouse import CSV, PARQUET, UpsertTable, Warehouse
from tests.comparison import assert_matches_sql, get_input_folders, collect_sorted_rows
from tests.tables import BOROUGHS, make_amendment, box, crash, person, write_tables

DOWNSTREAM_JOBS = (build_model_data, run_severity_experiment, build_hotspot_map)


@pytest.fixture
def village(tmp_path):
    """Return a minimal data directory with one fatal crash involving five persons."""
    persons = [person(key, 1, person_age=key) for key in range(5)]
    return write_tables(
        tmp_path / "data",
        crashes=[crash(1, hurt=(0, 1))],
        persons=persons,
        boroughs=BOROUGHS,
    )


@pytest.mark.parametrize("file_format", [CSV, PARQUET])
def test_failed_write_preserves_previous_table_version(spark, warehouse, file_format):
    warehouse.replace("numbers", spark.range(3), file_format)
    failing_df = spark.range(100).withColumn(
        "id", when(col("id") < 99, col("id")).otherwise(raise_error("stop"))
    )
    with pytest.raises(PySparkException, match="stop"):
        warehouse.replace("numbers", failing_df, file_format)
    assert warehouse.read("numbers").count() == 3
    warehouse.replace("numbers", spark.range(5), file_format)
    assert warehouse.read("numbers").count() == 5


def test_table_is_not_committed_until_schema_is_written(spark, warehouse, monkeypatch):
    monkeypatch.setattr(filesystem, "write_text", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        warehouse.replace("numbers", spark.range(3))
    assert warehouse.current("numbers") is None


def test_output_path_may_contain_glob_characters(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "run [1] {a}"))
    assert warehouse.replace_and_read("numbers", spark.range(3)).count() == 3


def test_upsert_table_keeps_latest_rows_per_key_and_compacts_batches(spark, tmp_path):
    schema_ddl = "key int, batch int"
    table = UpsertTable(spark, str(tmp_path), StructType.fromDDL(schema_ddl), ["key"])
    assert table.read().count() == 0
    for batch_id in range(50):
        batch_df = create_small_df(
            spark, [(-1, batch_id), (batch_id, batch_id)], schema_ddl
        )
        assert table.upsert(batch_df.coalesce(1), batch_id)
        assert len(get_input_folders(table.read())) == (batch_id + 1).bit_count() <= 5
    assert not table.upsert(batch_df, 49)
    assert collect_sorted_rows(table.read()) == [
        (-1, 49),
        *((batch_id, batch_id) for batch_id in range(50)),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(9)).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_downstream_stages_report_missing_upstream_stage(spark, village, warehouse):
    jobs = [partial(job, spark, village, warehouse.folder) for job in DOWNSTREAM_JOBS]
    for stage in (
        partial(modelling_stage, warehouse),
        partial(mapping_stage, warehouse),
        *jobs,
    ):
        with pytest.raises(MissingInputError, match="run the cleaning stage first"):
            stage()


def test_downstream_stages_read_merged_table_without_rewriting_it(
    spark, village, awkward_dir, warehouse
):
    merge_crash_persons(spark, village, warehouse.folder)
    merged_version = warehouse.current("merged_data")
    sample, scores, summary = (
        job(spark, awkward_dir, warehouse.folder).collect() for job in DOWNSTREAM_JOBS
    )
    assert (
        len(sample)
        == scores[0].train_rows + scores[0].test_rows
        == summary[0].markers
        == 5
    )
    assert warehouse.current("merged_data") == merged_version


def test_stages_validate_input_columns(spark, warehouse, tmp_path):
    warehouse.replace("merged_data", spark.range(1).toDF("collision_id"))
    with pytest.raises(MissingColumnsError, match="merged_data lacks .*crash_date"):
        mapping_stage(warehouse)
    data_dir = write_tables(tmp_path, persons=[], boroughs=BOROUGHS)
    pq.write_table(pa.table({"collision_id": [1]}), tmp_path / "crashes.parquet")
    with pytest.raises(MissingColumnsError, match="crashes lacks .*latitude"):
        run_all_stages(spark, data_dir, warehouse.folder)


def _inject_failure_at_markers(patch):
    original_replace = Warehouse.replace

    def replace_or_fail(self, name, *args, **kwargs):
        if name == "map_markers":
            raise InterruptedError
        original_replace(self, name, *args, **kwargs)

    patch.setattr(Warehouse, "replace", replace_or_fail)


def test_run_from_csv_and_geojson_resumes_and_builds_popup_per_row(
    spark, tmp_path, warehouse, monkeypatch
):
    crash_line = "1,07/04/2021,12:00,40.5,-74.0,somewhere,0,1,Glare,Unspecified"
    person_header = ",".join(PERSON_EXPORT.needed_headers)
    geometry = {"type": "Polygon", "coordinates": [box(-75, 40, -73, 41)]}
    files = {
        "crash_csv/a.csv": [
            ",".join(CRASH_EXPORT.needed_headers),
            crash_line,
            crash_line,
        ],
        "person_csv/a.csv": [
            f"{person_header},PERSON_KEY,PERSON_INJURY",
            "1,9,,,,,7,Killed",
            "1,9,,,,,7,Injured",
        ],
        "person_csv/b.csv": [person_header, "1,9,,,,", "damaged"],
        "boroughs.geojson": [
            json.dumps(
                {
                    "features": [
                        {"properties": {"boro_name": "All"}, "geometry": geometry}
                    ]
                }
            )
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines))
    data_dir = str(tmp_path)
    rules = CleaningRules(box=BoundingBox(40, 41, -75, -73))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        _inject_failure_at_markers(patch)
        run_all_stages(spark, data_dir, warehouse.folder, rules=rules)
    scores_version = warehouse.require("model_scores")
    markers = run_raw_exports_to_map(spark, data_dir, warehouse.folder, rules).collect()
    popup_counts = Counter(
        (row.person_key, re.search(r"Injury Type: (\w+)", row.popup)[1])
        for row in markers
    )
    assert popup_counts == {(7, "Killed"): 2, (7, "Injured"): 2, (None, "Unknown"): 2}
    assert (
        warehouse.current("model_scores") == scores_version
        and warehouse.read("model_scores").first().test_rows == 2
    )
    assert run_stage(PipelineConfig(warehouse, data_dir, from_exports=True), STAGES[0])
    assert warehouse.read("merged_data").count() == 0


def test_interrupted_run_resumes_at_incomplete_stage(
    spark, village, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        _inject_failure_at_markers(patch)
        run_all_stages(spark, village, warehouse.folder, CSV)
    committed_versions = {
        name: warehouse.require(name) for stage in STAGES[:2] for name in stage.outputs
    }
    assert_matches_sql(
        run_all_stages(spark, village, warehouse.folder, CSV),
        STORED_ROW_COUNTS,
        village,
    )
    assert {
        name: warehouse.current(name) for name in committed_versions
    } == committed_versions
    assert warehouse.read_report("map_view") == MAP_VIEW
    config = PipelineConfig(warehouse, village)
    assert not any(run_stage(config, stage) for stage in STAGES)

    write_tables(Path(village), crashes=[crash(2)])
    assert run_stage(config, STAGES[0]) and run_stage(config, STAGES[2])


def test_amendments_are_idempotent_and_do_not_reload_crashes(
    spark, tmp_path, warehouse
):
    def apply_amendments(*amendment_rows):
        write_tables(tmp_path, crash_amendments=list(amendment_rows))
        current_df = upsert_crash_amendments(spark, str(tmp_path), warehouse.folder)
        return collect_sorted_rows(
            current_df.select("collision_id", "crash_time", "amendment_id")
        )

    write_tables(tmp_path, crashes=[crash(1), crash(2), crash(3)])
    first_batch = [
        make_amendment(1, "delete", 5, crash(1)),
        make_amendment(2, "upsert", 5, crash(2, crash_time=None)),
    ]
    assert apply_amendments(*first_batch, make_amendment(3, "merge", 9, crash(3))) == [
        (2, None, 2),
        (3, "12:00", None),
    ]
    base_version = warehouse.current("current_crashes")
    assert apply_amendments(*first_batch, make_amendment(4, "upsert", 4, crash(1))) == [
        (2, None, 2),
        (3, "12:00", None),
    ]
    assert apply_amendments(make_amendment(5, "upsert", 5, crash(1)))[0] == (
        1,
        "12:00",
        5,
    )
    assert warehouse.current("current_crashes") == base_version
    assert collect_sorted_rows(
        warehouse.read("unknown_amendments").select("amendment_id")
    ) == [(3,)]


def test_amendments_are_stored_once_and_compacted_into_new_base(
    spark, tmp_path, warehouse, monkeypatch
):
    def apply_amendments(*amendment_rows):
        write_tables(tmp_path, crash_amendments=list(amendment_rows))
        current_df = upsert_crash_amendments(spark, str(tmp_path), warehouse.folder)
        change_folders = [
            folder for folder in get_input_folders(current_df) if "_changes" in folder
        ]
        return (
            collect_sorted_rows(current_df.select("collision_id", "amendment_id")),
            spark.read.parquet(*change_folders).count(),
        )

    monkeypatch.setattr(amendments, "BATCHES_PER_BASE", 1)
    write_tables(tmp_path, crashes=[crash(1), crash(2), crash(3)])
    assert apply_amendments(
        make_amendment(1, "delete", 5, crash(1)),
        make_amendment(2, "upsert", 5, crash(2)),
    ) == ([(2, 2), (3, None)], 2)
    assert apply_amendments(make_amendment(3, "upsert", 4, crash(1))) == (
        [(2, 2), (3, None)],
        0,
    )
    assert apply_amendments(make_amendment(4, "upsert", 6, crash(1))) == (
        [(1, 4), (2, 2), (3, None)],
        1,
    )


def test_cli_runs_stages_and_jobs(spark, awkward_dir, warehouse, capsys):
    output_args = ["--output", warehouse.folder]
    assert main(["model", *output_args]) == 1
    assert "run the cleaning stage first" in capsys.readouterr().err
    assert main(["clean", "--data", awkward_dir, *output_args]) == 0
    assert main(["map", "--sampled", *output_args]) == 1
    assert "run the modelling stage first" in capsys.readouterr().err
    assert main(["model", "--sampled", *output_args]) == 0
    assert main(["map", "--sampled", *output_args]) == 0
    assert_matches_sql(warehouse.read("map_markers"), EXPORT_MARKERS, awkward_dir)
    assert (
        main(
            [
                "job",
                "plans.reports.weekday_hour_profile",
                "--data",
                awkward_dir,
                *output_args,
            ]
        )
        == 0
    )
    assert warehouse.read("results/weekday_hour_profile").count() == 168


def test_unknown_job_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["job", "plans.reports.absent", "--data", "in", "--output", "out"])
    assert "there is no job plans.reports.absent" in capsys.readouterr().err

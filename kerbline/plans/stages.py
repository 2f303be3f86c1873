"""Orchestrate the cleaning, modelling and mapping stages as a resumable pipeline linked by stored tables."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from kerbline.operators.crashes import DEFAULT_RULES, CleaningRules
from kerbline.plans import inputs
from kerbline.plans.cleaning import POPUP_TABLE, clean_exports, cleaning_stage
from kerbline.plans.features import load_modelling_rows, store_model_data
from kerbline.plans.ingest import EXPORTS
from kerbline.plans.maps import mapping_stage
from kerbline.plans.modelling import store_experiment
from kerbline.schemas import CRASH_REPORT_SCHEMA, PERSON_DETAIL_SCHEMA
from kerbline.session import run_concurrently
from kerbline.sources import filesystem
from kerbline.sources.boundaries import resolve_boroughs_path, validate_boroughs_columns
from kerbline.sources.csv_exports import export_path
from kerbline.sources.tables import (
    validate_required_columns,
    has_table,
    read_table,
    table_path,
)
from kerbline.sources.warehouse import CSV, PARQUET, Warehouse

logger = logging.getLogger(__name__)

_RAW_COLUMNS = {
    "crashes": CRASH_REPORT_SCHEMA.names,
    "persons": PERSON_DETAIL_SCHEMA.names,
}


@dataclass(frozen=True)
class PipelineConfig:
    """Input and output locations and cleaning rules for a run. The source is either CSV exports or Parquet tables."""

    warehouse: Warehouse
    data_dir: str
    from_exports: bool = False
    file_format: str = PARQUET
    rules: CleaningRules = DEFAULT_RULES

    def raw_state(self) -> list[str]:
        """Return fingerprints of the cleaning rules and each raw input. Raises if an input is missing."""
        spark = self.warehouse.spark
        resolve_path, sources = (
            (export_path, EXPORTS) if self.from_exports else (table_path, _RAW_COLUMNS)
        )
        paths = [
            *(resolve_path(spark, self.data_dir, source) for source in sources),
            resolve_boroughs_path(spark, self.data_dir),
        ]
        return [
            self.rules.fingerprint(),
            *(filesystem.fingerprint(spark, path) for path in paths),
        ]


@dataclass(frozen=True)
class Stage:
    """A pipeline stage and its input and output tables. A stage with no ``inputs`` reads raw data."""

    name: str
    run: Callable[[PipelineConfig], object]
    inputs: Sequence[str]
    outputs: Sequence[str]
    side_outputs: Sequence[str] = ()


def modelling_stage(
    warehouse: Warehouse, file_format: str = CSV, sampled: bool = False
) -> DataFrame:
    """Write ``location_model_data`` and ``model_scores`` from the stored merged table and return the scores.

    Models use all merged rows by default. Set ``sampled`` to use only the sample for a quick trial run.
    """
    modelling_df = load_modelling_rows(warehouse)
    if sampled:
        store_model_data(warehouse, modelling_df, file_format)
        return store_experiment(warehouse, load_modelling_rows(warehouse, sampled))
    actions = [
        partial(store_experiment, warehouse, modelling_df),
        partial(store_model_data, warehouse, modelling_df, file_format),
    ]
    return run_concurrently(warehouse.spark, actions)[0]


def _run_cleaning(study: PipelineConfig) -> None:
    spark = study.warehouse.spark
    data_dir = study.data_dir
    validate_boroughs_columns(spark, data_dir)
    if study.from_exports:
        clean_exports(study.warehouse, data_dir, study.file_format, study.rules)
        return
    for name, columns in _RAW_COLUMNS.items():
        validate_required_columns(spark, data_dir, name, columns)
    crashes_df, persons_df = (
        read_table(spark, data_dir, name) for name in _RAW_COLUMNS
    )
    borough_index = inputs.load_borough_index(spark, data_dir)
    cleaning_stage(
        study.warehouse,
        crashes_df,
        persons_df,
        borough_index,
        study.file_format,
        study.rules,
    )


STAGES = (
    Stage(
        "cleaning",
        _run_cleaning,
        inputs=(),
        outputs=("location_data", "person_detail", "merged_data"),
        side_outputs=(POPUP_TABLE,),
    ),
    Stage(
        "modelling",
        lambda study: modelling_stage(study.warehouse, study.file_format),
        inputs=("merged_data",),
        outputs=("location_model_data", "model_scores"),
    ),
    Stage(
        "mapping",
        lambda study: mapping_stage(study.warehouse),
        inputs=("merged_data", POPUP_TABLE),
        outputs=("heat_density", "map_markers", "marker_clusters"),
    ),
)


def _get_completion_marker_path(
    study: PipelineConfig, stage: Stage, raw_fingerprints: Sequence[str]
) -> str:
    """Return the completion marker path, derived from a hash of the stage's input and output versions.

    Any change to an input or output changes the path, which invalidates the previous marker.
    """
    tables = (*stage.inputs, *stage.outputs, *stage.side_outputs)
    versions = [
        str(study.warehouse.current(name)).rpartition("/")[2] for name in tables
    ]
    state_hash = hashlib.sha256(
        "\n".join([*raw_fingerprints, *versions]).encode()
    ).hexdigest()
    return study.warehouse.path("finished_stages", f"{stage.name}-{state_hash}")


def run_stage(study: PipelineConfig, stage: Stage) -> bool:
    """Run a stage unless it has already completed with the same inputs and rules. Return whether it ran."""
    spark = study.warehouse.spark
    raw_fingerprints = [] if stage.inputs else study.raw_state()
    if filesystem.exists(
        spark, _get_completion_marker_path(study, stage, raw_fingerprints)
    ):
        logger.info("The %s stage is up to date", stage.name)
        return False
    stage.run(study)
    filesystem.touch(spark, _get_completion_marker_path(study, stage, raw_fingerprints))
    return True


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    file_format: str = PARQUET,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Run any stages that are out of date and return row counts for the eight output tables.

    Reads the ``crashes`` and ``persons`` tables, falling back to the CSV exports if neither table exists.
    """
    from_exports = not any(has_table(spark, data_dir, name) for name in _RAW_COLUMNS)
    config = PipelineConfig(
        Warehouse(spark, output_dir), data_dir, from_exports, file_format, rules
    )
    count_dfs = []
    for stage_no, stage in enumerate(STAGES, start=1):
        run_stage(config, stage)
        for name in stage.outputs:
            metadata_columns = (
                lit(name).alias("table_name"),
                lit(stage_no).alias("stage_no"),
            )
            count_dfs.append(
                config.warehouse.read(name).agg(
                    *metadata_columns, count("*").alias("row_count")
                )
            )
    return reduce(DataFrame.unionByName, count_dfs)


def run_raw_exports_to_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Run the full pipeline from the raw CSV exports and return ``map_markers``. Resumable like ``run_all_stages``.

    Each popup shows the injury type and emotional status from the same export line that produced its marker.
    """
    config = PipelineConfig(
        Warehouse(spark, output_dir),
        data_dir,
        from_exports=True,
        file_format=CSV,
        rules=rules,
    )
    for stage in STAGES:
        run_stage(config, stage)
    return config.warehouse.read("map_markers")

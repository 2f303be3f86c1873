"""Streaming inference on person records with a saved severity model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbline.models.saved import MODEL_NAME, SeverityModel
from kerbline.operators.persons import merged_data, person_detail
from kerbline.plans import inputs
from kerbline.plans.features import MODEL_INPUT_COLUMNS
from kerbline.plans.modelling import SCORING_START_DATE, train_model
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import read_table, stream_table
from kerbline.sources.warehouse import Warehouse
from kerbline.streaming.runner import for_each_batch

_PREDICTION_SCHEMA = "person_key bigint, borough string, collision_id bigint, actual string, predicted string"


def _prepare_scoring_artifacts(
    artifact_store: Warehouse, data_dir: str, score_from: date
) -> None:
    """Save the location table and a model trained on earlier crashes. The model is saved last to mark completion."""
    locations = artifact_store.replace_and_read(
        "location_data", inputs.locations(artifact_store.spark, data_dir)
    )
    persons = read_table(artifact_store.spark, data_dir, "persons")
    merged = materialize(
        merged_data(locations, person_detail(persons)).select(*MODEL_INPUT_COLUMNS)
    )
    train_model(merged, persons, learn_from=col("crash_date") < score_from).save(
        artifact_store
    )


def stream_score_severity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    score_from: date = SCORING_START_DATE,
) -> DataFrame:
    """Append severity predictions to ``arrived_predictions`` for persons in crashes on or after ``score_from``.

    The first run trains the model on crashes before that date. Later runs reuse it, along with its category
    encodings, mean age and location table, so identical records get the same prediction in every batch.
    """
    warehouse = Warehouse(spark, output_dir)
    artifact_store = Warehouse(spark, warehouse.path("scoring_setup"))
    if artifact_store.current(MODEL_NAME) is None:
        _prepare_scoring_artifacts(artifact_store, data_dir, score_from)
    model = SeverityModel.load(artifact_store)
    locations = artifact_store.read("location_data").filter(
        col("crash_date") >= score_from
    )
    predictions = warehouse.appendable("arrived_predictions", _PREDICTION_SCHEMA)

    def score_batch(persons: DataFrame, batch_id: int) -> None:
        merged = merged_data(locations, person_detail(persons, mean_age=model.mean_age))
        predictions.append(model.score(merged), batch_id)

    for_each_batch(
        stream_table(spark, data_dir, "persons"),
        warehouse,
        "arrived_predictions",
        score_batch,
    )
    return predictions.read()

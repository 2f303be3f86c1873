"""Tests for models on tiny and empty inputs, and for leakage of held-out rows into training."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import array, col, least, lit, when

from kerbline.models.classifiers import (
    fit_boosted_trees,
    fit_forest,
    fit_logistic,
    predict,
)
from kerbline.models.experiment import Examples, Holdout
from kerbline.models.forecast import forecast_holdout
from kerbline.models.saved import SeverityModel
from kerbline.models.training import training_set
from kerbline.plans import features, inputs, modelling
from kerbline.plans.reports import forecast_daily_crashes
from kerbline.sources.scratch import materialize
from kerbline.sources.tables import create_small_df
from kerbline.streaming.scoring import stream_score_severity
from tests.comparison import collect_sorted_rows
from tests.tables import BOROUGHS, crash, write_tables

KEY_COLUMNS = ["person_key", "borough"]


@pytest.mark.parametrize(
    ("single_rows", "instances", "heaviest"),
    [(None, 100, 8901), (10**6, 9000, 1), (900, 900, 1)],
)
def test_duplicate_rows_are_aggregated_into_weights_unless_learner_samples_rows(
    spark, single_rows, instances, heaviest
):
    df = spark.range(9000).select(
        lit(1).alias("label"), array(least("id", lit(99))).alias("features")
    )
    with training_set(df, single_rows) as training:
        weights = [row.weight for row in training.instances.collect()]
    assert training.rows == 9000 and max(weights) == heaviest
    assert len(weights) == pytest.approx(instances, abs=10 if single_rows == 900 else 0)
    assert sum(weights) == (9000 if single_rows is None else len(weights))


def test_risk_model_trains_on_earlier_crashes_only_and_handles_unseen_values(
    spark, tmp_path
):
    def predict_risks(name, *crashes):
        data_dir = write_tables(
            tmp_path / name, crashes=list(crashes), boroughs=BOROUGHS
        )
        return [
            row[3:]
            for row in collect_sorted_rows(
                modelling.crash_risk_probabilities(spark, data_dir)
            )
        ]

    unseen_crash = crash(
        9, at=(40.85, -73.8), factors=("Comet", "Comet"), crash_date="01/01/2024"
    )
    assert predict_risks("untrained", unseen_crash) == [(None,) * 4]
    (probabilities,) = predict_risks("alone", crash(1), crash(2), unseen_crash)
    assert (
        min(probabilities) > 0
        and sum(probabilities) == pytest.approx(1)
        and probabilities[3] == max(probabilities)
    )
    fatal_crash = unseen_crash | {"collision_id": 10, "number_of_persons_killed": 1.0}
    assert predict_risks(
        "with another", crash(1), crash(2), unseen_crash, fatal_crash
    ) == [probabilities, probabilities]


def test_model_is_independent_of_holdout_labels_and_partitioning(spark, awkward_dir):
    examples = features.examples(spark, awkward_dir)
    holdout = Holdout(examples)
    relabelled_df = examples.rows.withColumn(
        "label", when(holdout.split.is_test, 0).otherwise(col("label"))
    )
    relabelled_holdout = Holdout(
        Examples(materialize(relabelled_df.repartition(7)), examples.dictionary)
    )
    expected, actual = (
        collect_sorted_rows(h.all_rows(fit_forest(h.balanced, trees=5)))
        for h in (holdout, relabelled_holdout)
    )
    assert expected == actual


@pytest.mark.parametrize("fit", [fit_forest, fit_logistic, fit_boosted_trees])
def test_model_trained_on_single_class_predicts_that_class(spark, fit):
    train_df = create_small_df(
        spark, [(2, [1, 2, 3]), (2, [4, 2, 6])], "label int, features array<int>"
    )
    test_df = create_small_df(
        spark, [([9, 9, 9],), ([None, 9, 9],)], "features array<int>"
    )
    assert [
        row.predicted_label for row in predict(fit(train_df), test_df).collect()
    ] == [2, None]


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (features.build_model_data, 0),
        (features.split_by_collision, 0),
        (features.smote_neighbors, 0),
        (features.smote_oversample, 0),
        (modelling.boosted_trees_severity, 0),
        (modelling.logistic_coefficients, 0),
        (modelling.forest_feature_importance, 10),
        (modelling.cross_validate_forest, 0),
        (modelling.tune_forest, 4),
        (modelling.score_with_saved_model, 0),
        (modelling.crash_risk_probabilities, 0),
        (stream_score_severity, 0),
        (forecast_daily_crashes, 0),
    ],
)
def test_jobs_handle_empty_tables(spark, empty_dir, job, rows):
    assert len(job(spark, empty_dir).collect()) == rows


def test_save_load_round_trip_preserves_predictions(spark, awkward_dir, warehouse):
    merged_df = materialize(inputs.merged(spark, awkward_dir))
    train_examples = Examples.of(merged_df.filter(col("borough") != "Northfield"))
    model = SeverityModel(
        fit_forest(train_examples.rows, trees=5), train_examples.dictionary, mean_age=41
    )
    model.save(warehouse)
    loaded = SeverityModel.load(warehouse)
    before, after = (
        collect_sorted_rows(
            m.score(merged_df).select(*KEY_COLUMNS, "unseen", "predicted")
        )
        for m in (model, loaded)
    )
    assert before == after and loaded.mean_age == 41
    assert all(
        unseen == (borough == "Northfield") == (predicted is None)
        for _, borough, unseen, predicted in after
    )


@pytest.mark.parametrize(
    "earlier", [lambda day: 0, lambda day: max(300 - day, 0)], ids=["quiet", "falling"]
)
def test_forecast_is_independent_of_holdout_counts(spark, earlier):
    def run_forecast(held_out_count, days=728):
        rows = [
            (
                n,
                date(2020, 1, 1) + timedelta(n),
                earlier(n) if n < 364 else held_out_count,
            )
            for n in range(days)
        ]
        series_df = create_small_df(
            spark, rows, "day_no int, crash_date date, crashes bigint"
        )
        return [
            row[2] for row in collect_sorted_rows(forecast_holdout(series_df, days))
        ]

    predicted = run_forecast(0)
    assert len(predicted) == 364 and all(0 <= value < 1e6 for value in predicted)
    assert run_forecast(1000) == predicted
    assert run_forecast(0, days=727) == []

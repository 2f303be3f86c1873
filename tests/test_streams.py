"""Tests that streaming jobs produce the same final table regardless of input order, batching or restarts."""

from datetime import date
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from kerbline.plans.cleaning_sql import LOCATION_ROWS, SEVERITY_LABELS
from kerbline.sources.warehouse import AppendTable
from kerbline.streaming import final_tables_sql
from kerbline.streaming.locations import (
    stream_clean_locations,
    stream_refresh_locations,
)
from kerbline.streaming.matching import CrashPersonJoiner, stream_join_crash_persons
from kerbline.streaming.scoring import stream_score_severity
from kerbline.streaming.totals import (
    stream_daily_severity_counts,
    stream_heat_cells,
    stream_model_scores,
)
from tests.awkward_city import generate_edge_case_tables
from tests.comparison import (
    assert_matches_sql,
    get_input_folders,
    collect_sorted_rows,
    run_sql,
)
from tests.tables import BOROUGHS, crash, person, write_tables

NUM_BATCHES = 3


def write_input_batches(data_dir, stream_tables):
    """Write the static tables, then one shuffled batch of each streaming table per iteration, yielding its index."""
    tables = generate_edge_case_tables()
    rng = Random(9)
    shuffled = {
        name: rng.sample(tables[name], len(tables[name])) for name in stream_tables
    }
    write_tables(
        data_dir,
        **{name: rows for name, rows in tables.items() if name not in stream_tables},
    )
    for batch_index in range(NUM_BATCHES):
        write_tables(
            data_dir,
            **{name: rows[batch_index::NUM_BATCHES] for name, rows in shuffled.items()},
        )
        yield batch_index


def inject_failure_after_first_write(patch):
    """Simulate the worst-case failure: output is written, but Spark has not yet committed the micro-batch."""
    original_append = AppendTable.append

    def append_and_fail(self, rows, batch):
        original_append(self, rows, batch)
        raise InterruptedError("stopped on purpose")

    patch.setattr(AppendTable, "append", append_and_fail)


@pytest.mark.parametrize(
    ("job", "feeds", "sql"),
    [
        (
            stream_refresh_locations,
            ["crash_amendments"],
            final_tables_sql.AMENDED_LOCATIONS,
        ),
        (
            stream_join_crash_persons,
            ["crashes", "persons"],
            final_tables_sql.CRASH_PERSON_PAIRS,
        ),
        (
            stream_daily_severity_counts,
            ["crashes"],
            final_tables_sql.DAILY_SEVERITY_COUNTS,
        ),
        (stream_heat_cells, ["crashes"], final_tables_sql.MOVING_HEAT_CELLS),
        (
            stream_model_scores,
            ["prediction_log"],
            final_tables_sql.RUNNING_MODEL_SCORES,
        ),
    ],
    ids=["refresh", "join", "daily", "heat", "scores"],
)
def test_output_matches_sql_with_shuffled_batches_and_restart(
    spark, tmp_path, warehouse, monkeypatch, job, feeds, sql
):
    data_dir = str(tmp_path)
    for batch_index in write_input_batches(tmp_path, feeds):
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped on purpose"
            ):
                inject_failure_after_first_write(patch)
                job(spark, data_dir, warehouse.folder)
        else:
            assert_matches_sql(job(spark, data_dir, warehouse.folder), sql, data_dir)
    assert_matches_sql(job(spark, data_dir, warehouse.folder), sql, data_dir)


def test_locations_are_appended_exactly_once_when_boroughs_cannot_be_broadcast(
    spark, tmp_path, warehouse, monkeypatch, as_if_large
):
    data_dir = str(tmp_path)
    for batch_index in write_input_batches(tmp_path, ["crashes"]):
        if batch_index == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped on purpose"
            ):
                inject_failure_after_first_write(patch)
                stream_clean_locations(spark, data_dir, warehouse.folder)
        else:
            assert_matches_sql(
                stream_clean_locations(spark, data_dir, warehouse.folder),
                LOCATION_ROWS,
                data_dir,
            )
    unparseable_crashes = run_sql(
        f"{SEVERITY_LABELS} WHERE crash_date IS NULL OR crash_time IS NULL", data_dir
    )
    quarantine_df = warehouse.appendable(
        "arrived_unreadable_crashes", "collision_id bigint"
    ).read()
    assert [row[0] for row in collect_sorted_rows(quarantine_df)] == sorted(
        unparseable_crashes["collision_id"].to_pylist()
    )


def test_matched_persons_are_evicted_and_join_state_is_compacted(
    spark, tmp_path, warehouse
):
    # Each person arrives one batch before their crash.
    for batch_index in range(4):
        write_tables(
            tmp_path,
            crashes=[crash(batch_index)],
            persons=[person(batch_index, batch_index + 1)],
        )
        assert (
            stream_join_crash_persons(spark, str(tmp_path), warehouse.folder).count()
            == batch_index
        )
    joiner = CrashPersonJoiner(warehouse)
    assert collect_sorted_rows(joiner.waiting.read().select("person_key")) == [(3,)]
    assert (
        len(get_input_folders(joiner.waiting.read()))
        == len(get_input_folders(joiner.crashes.read()))
        == 1
    )


def test_new_persons_are_scored_exactly_once_with_model_from_first_run(
    spark, tmp_path, warehouse, monkeypatch
):
    def run_scoring():
        scored_df = stream_score_severity(
            spark, str(tmp_path), warehouse.folder, score_from=date(2022, 1, 1)
        )
        return collect_sorted_rows(scored_df.select("person_key", "predicted"))

    # Training labels are "Fatal" for older persons and "No Injury" for younger ones. The mean age, 62, is in the older group.
    crashes = [crash(1, hurt=(0, 1)), crash(2), crash(3, crash_date="07/03/2022")]
    training_persons = [person(age, 1, person_age=age) for age in range(60, 90)]
    training_persons += [person(age, 2, person_age=age) for age in range(18, 28)]
    write_tables(
        tmp_path,
        crashes=crashes,
        boroughs=BOROUGHS,
        persons=[*training_persons, person(100, 3)],
    )
    assert run_scoring() == [(100, "Fatal")]

    write_tables(tmp_path, persons=[person(101, 3), person(102, 3, person_age=20)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        inject_failure_after_first_write(patch)
        run_scoring()
    assert run_scoring() == [(100, "Fatal"), (101, "Fatal"), (102, "No Injury")]

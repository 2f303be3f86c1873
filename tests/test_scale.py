"""Tests that code paths for large or skewed tables return the same rows and that query plans have no quadratic steps."""

import re
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, spark_partition_id, when

from kerbline.operators import partitioning, site_history
from kerbline.operators.encoding import decode, encode, fit_category_codes
from kerbline.operators.skew import join_skewed
from kerbline.plans import (
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    geography,
    geography_sql,
    hotspots,
    hotspots_sql,
    ingest,
    ingest_sql,
    inputs,
    quality,
    quality_sql,
    reports,
)
from kerbline.session import overridden
from kerbline.sources.scratch import materialize, release
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.tables import crash, write_tables


def _capture_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key, a third have a null key and the rest are uniform."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 5000)
    return spark.range(30_000, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, skewed, how):
    right_df = spark.range(4000).select(
        (col("id") % 2000).cast("int").alias("key"), col("id").alias("detail")
    )
    salted_df = join_skewed(skewed, right_df, ["key"], how)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        skewed.join(right_df, "key", how).select(*salted_df.columns)
    )


@pytest.mark.parametrize("clustered", [False, True])
def test_hot_key_is_spread_across_partitions(spark, as_if_large, skewed, clustered):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        left_df = skewed.repartition("key") if clustered else skewed
        joined_df = join_skewed(left_df, spark.range(5000).toDF("key"), ["key"], "left")
        partition_counts_df = joined_df.groupBy(spark_partition_id(), "key").count()
        assert partition_counts_df.agg(F.max("count")).first()[0] <= 10_000 / 2


def test_small_batch_prefilters_large_side_with_broadcast_semi_join(spark):
    large_df = spark.range(5_000_000).select(
        col("id").alias("key"), (col("id") * 2).alias("detail")
    )
    joined_df = join_skewed(spark.range(-1, 3).toDF("key"), large_df, ["key"], "left")
    assert collect_sorted_rows(joined_df) == [(-1, None), (0, 0), (1, 2), (2, 4)]
    assert re.search(
        "BroadcastHashJoin.*LeftSemi",
        joined_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_release_deletes_files_of_released_scratch_tables_only(spark, sample_dir):
    released_df = materialize(spark.range(5))
    retained_df = materialize(spark.range(5))
    source_df = spark.read.parquet(f"{sample_dir}/boroughs.parquet")
    files = [
        Path(urlparse(df.inputFiles()[0]).path)
        for df in (released_df, retained_df, source_df)
    ]
    release(released_df, source_df)
    assert [file.exists() for file in files] == [False, True, True]


def test_salted_join_recovers_from_lost_shuffle_output(spark, as_if_large, skewed):
    sc = spark.sparkContext
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_rdd = (
            join_skewed(skewed, spark.range(5000).toDF("key"), ["key"], "left")
            .select("id")
            .rdd
        )
    before = sc.runJob(joined_rdd, list, range(4))
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    after = sc.runJob(joined_rdd, list, range(4, 8))
    assert sorted(row.id for row in before + after) == list(range(30_000))


def test_salted_join_rejects_unsupported_join_type(spark, skewed):
    with pytest.raises(ValueError, match="full"):
        join_skewed(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (ingest.ingest_person_csv, ingest_sql.ACCEPTED_PERSON_LINES),
        (cleaning.merge_crash_persons, cleaning_sql.MERGED_ROWS),
        (quality.category_value_counts, quality_sql.CATEGORY_COUNTS),
        (geography.assign_crash_zones, geography_sql.CRASH_ZONES),
        (geography.nearest_borough_for_unlocated, geography_sql.NEAREST_BOROUGHS),
        (features.encode_features, features_sql.FEATURE_VECTORS),
        (hotspots.density_clusters, hotspots_sql.DENSITY_CLUSTERS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_sql_with_broadcast_disabled(
    spark, awkward_dir, as_if_large, job, sql
):
    assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)


@pytest.mark.parametrize(
    "strategy", ["spark", "as_if_large"], ids=["broadcast", "shuffled"]
)
def test_encoding_round_trips_and_maps_unseen_values_to_null(spark, request, strategy):
    request.getfixturevalue(strategy)
    num_values = 200
    known_df = spark.range(num_values).select(
        format_string("v%03d", "id").alias("word")
    )
    dictionary = fit_category_codes(known_df, ["word"])
    encoded_df = encode(
        known_df.union(spark.sql("VALUES ('unseen'), (NULL)")), dictionary, ["word"]
    )
    expected = [(f"v{code:03d}", code, f"v{code:03d}") for code in range(num_values)]
    decoded_df = decode(encoded_df, dictionary, "word", "word_encoded", "again")
    assert collect_sorted_rows(decoded_df) == [
        (None, None, None),
        ("unseen", None, None),
        *expected,
    ]


@pytest.mark.parametrize(("entries_per_cell", "direct_entries"), [(1, 8), (10_000, 1)])
def test_site_histories_match_sql_for_any_cell_size(
    spark, awkward_dir, monkeypatch, entries_per_cell, direct_entries
):
    monkeypatch.setattr(site_history, "ENTRIES_PER_CELL", entries_per_cell)
    monkeypatch.setattr(site_history, "MAX_DIRECT_ENTRIES", direct_entries)
    monkeypatch.setattr(partitioning, "MAX_VISITORS", 5)
    assert_matches_sql(
        hotspots.repeat_crash_sites(spark, awkward_dir),
        hotspots_sql.SITE_HISTORIES,
        awkward_dir,
    )


def test_site_histories_match_sql_in_dense_hotspot_and_at_year_boundaries(
    spark, tmp_path
):
    rng = Random(8)
    dates = ["2020-01-01", "2020-12-30", "2020-12-31", "2021-01-01", "2021-01-02"]
    locations = [
        (rng.gauss(40.7, 0.0006), rng.gauss(-74, 0.0006)) for _ in range(2000)
    ] + [(40.7, -74.0)] * 1000
    crashes = [
        crash(n, location, hurt=(n % 4, 0), crash_date=rng.choice(dates))
        for n, location in enumerate(locations)
    ]
    data_dir = write_tables(tmp_path, crashes=crashes)
    assert_matches_sql(
        hotspots.repeat_crash_sites(spark, data_dir),
        hotspots_sql.SITE_HISTORIES,
        data_dir,
    )


def test_merge_plan_uses_only_equi_joins_and_no_python_udfs(spark, sample_dir, capsys):
    plan = _capture_query_plan(inputs.merged(spark, sample_dir), capsys)
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "Python")
    )


def test_summary_prunes_columns_and_pushes_down_bounding_box_filter(
    spark, sample_dir, capsys
):
    plan = _capture_query_plan(
        reports.borough_severity_summary(spark, sample_dir), capsys
    )
    assert "ReadSchema: struct<collision_id:bigint,bodily_injury:string>" in plan
    assert "GreaterThanOrEqual(latitude,40.5774)" in plan
    assert "on_street_name" not in plan

"""Tests that samples, splits and folds have exact sizes, are representative and do not depend on row order."""

import math
from collections import Counter
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, least, lit, nullif

from kerbline.operators.ranking import with_row_keys
from kerbline.operators.sampling import assign_folds, sample_per_group, split_rows
from kerbline.plans import inputs
from kerbline.plans.cleaning_sql import MERGED_ROWS
from kerbline.plans.features import (
    build_model_data,
    sample_per_borough,
    split_by_collision,
    train_test_split,
)
from kerbline.schemas import LABEL_ENCODED_COLUMNS, MERGED_DATA_SCHEMA
from kerbline.session import overridden
from kerbline.sources.tables import create_small_df
from tests.comparison import assert_matches_sql, collect_sorted_rows, run_sql

KEY_COLUMNS = ["person_key", "borough"]


@pytest.fixture(scope="module")
def merged(sample_dir):
    rows = run_sql(MERGED_ROWS, sample_dir).to_pandas()
    return rows.assign(year=pd.to_datetime(rows.crash_date).dt.year)


def assert_representative(sample, population, columns):
    for column in columns:
        observed, expected = (
            rows[column].value_counts(normalize=True) for rows in (sample, population)
        )
        assert observed.sub(expected, fill_value=0).abs().max() <= 3 / math.sqrt(
            len(sample)
        )


@pytest.mark.parametrize("rows", [0, 1, 2, 10, 11, 9999])
def test_split_has_exact_test_fraction(spark, as_if_large, rows):
    df = spark.range(rows)
    split = split_rows(df, ["id"])
    assert df.filter(split.is_test).count() == split.test_keys == -(-3 * rows // 10)
    assert split.train_keys + split.test_keys == rows


def test_sampling_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    df = spark.range(5000).withColumn("group", nullif(least(col("id"), lit(2)), lit(0)))

    def split_and_sample(input_df, seed):
        test_df = input_df.filter(
            split_rows(input_df, ["id"], Fraction(1, 10), seed).is_test
        )
        return collect_sorted_rows(test_df), collect_sorted_rows(
            sample_per_group(input_df, ["group"], ["id"], 50, seed)
        )

    split, sample = split_and_sample(df, 1)
    assert Counter(row[1] for row in sample) == {None: 1, 1: 1, 2: 50}
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert split_and_sample(df.orderBy(desc("id")).repartition(5), 1) == (
            split,
            sample,
        )
    other_split, other_sample = split_and_sample(df, 2)
    assert other_split != split and other_sample != sample


def test_folds_keep_groups_intact_and_balance_group_counts(spark):
    df = spark.range(900).withColumn("crash", least(col("id"), lit(102)))
    assignments = collect_sorted_rows(
        assign_folds(df, ["crash"], 5).select("crash", "fold").distinct()
    )
    assert len(assignments) == 103
    assert Counter(fold for _, fold in assignments) == {
        1: 21,
        2: 21,
        3: 21,
        4: 20,
        5: 20,
    }


def test_sample_per_borough(spark, sample_dir, merged):
    sampled = sample_per_borough(spark, sample_dir).toPandas()
    sampled = sampled.merge(merged, validate="many_to_one", how="left")
    assert (
        not sampled.duplicated(["cap", *KEY_COLUMNS]).any()
        and sampled.year.notna().all()
    )
    assert sampled.groupby(["cap", "borough"]).ngroups == 2 * merged.borough.nunique()
    for (cap, borough), sample in sampled.groupby(["cap", "borough"]):
        population = merged[merged.borough == borough]
        assert len(sample) == min(cap, len(population))
        assert set(sample.borough_rows) == {len(population)}
        assert_representative(sample, population, ["accident_severity", "year"])


def test_train_test_split(spark, sample_dir, merged):
    rows = (
        train_test_split(spark, sample_dir)
        .toPandas()
        .merge(merged, validate="one_to_one")
    )
    expected_test_size = -(-3 * len(merged) // 10)
    assert Counter(rows.split) == {
        "test": expected_test_size,
        "train": len(merged) - expected_test_size,
    }
    assert_representative(
        rows[rows.split == "test"], merged, ["accident_severity", "borough", "year"]
    )


def test_split_by_collision(spark, sample_dir, merged):
    rows = (
        split_by_collision(spark, sample_dir)
        .toPandas()
        .merge(merged, validate="one_to_one")
    )
    crashes = rows.drop_duplicates(["collision_id", "split"])
    assert len(rows) == len(merged) and crashes.collision_id.is_unique
    assert (crashes.split == "test").sum() == -(-3 * len(crashes) // 10)
    assert_representative(
        crashes[crashes.split == "test"], crashes, ["accident_severity", "year"]
    )


def test_model_data_keeps_all_rows_of_small_boroughs(spark, awkward_dir):
    assert_matches_sql(
        build_model_data(spark, awkward_dir).select(*MERGED_DATA_SCHEMA.names),
        MERGED_ROWS,
        awkward_dir,
    )


def test_model_data_caps_large_boroughs_and_encodes_sampled_rows(
    spark, large_dir, warehouse
):
    warehouse.replace("merged_data", inputs.merged(spark, large_dir))
    rows = build_model_data(spark, large_dir, warehouse.folder).toArrow().to_pandas()
    sizes = Counter(run_sql(MERGED_ROWS, large_dir)["borough"].to_pylist())
    assert max(sizes.values()) > 50_000 and not rows.duplicated(KEY_COLUMNS).any()
    assert Counter(rows.borough) == {
        borough: min(size, 50_000) for borough, size in sizes.items()
    }
    assert collect_sorted_rows(warehouse.read("drawn_per_borough")) == sorted(
        (b, min(n, 50_000), n) for b, n in sizes.items()
    )
    for column in LABEL_ENCODED_COLUMNS:
        assert (
            rows[f"{column}_encoded"] == pd.factorize(rows[column], sort=True)[0]
        ).all()
    dates = pd.to_datetime(rows.crash_date).dt
    expected = pd.concat(
        [dates.year, dates.month, dates.weekday, dates.weekday // 5, dates.quarter],
        axis=1,
    )
    assert (
        rows[["year", "month", "day_of_week", "is_weekend", "season"]].to_numpy()
        == expected.to_numpy()
    ).all()


def test_rows_with_null_or_duplicate_keys_get_surrogate_keys(spark, as_if_large):
    schema = "key bigint, borough string, age int"
    natural_key_df = with_row_keys(
        create_small_df(spark, [(7, "a", 1), (7, "b", 1)], schema), "key", ["borough"]
    )
    assert [row[-1] for row in collect_sorted_rows(natural_key_df)] == [7, 7]
    rows = [(None, "a", 1), (None, "a", 1), (7, "a", 1), (7, "a", 2)]
    surrogate_key_df = with_row_keys(
        create_small_df(spark, rows, schema), "key", ["borough"]
    )
    assert [row[-1] for row in collect_sorted_rows(surrogate_key_df)] == [1, 2, 3, 4]

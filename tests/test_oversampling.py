"""Tests for nearest-neighbour search against a brute-force reference, and for SMOTE oversampling."""

import math
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import array, col, desc, lit, pmod, xxhash64

from kerbline.operators import neighbors, partitioning
from kerbline.operators.neighbors import with_neighbors
from kerbline.operators.smote import class_balance, oversample
from kerbline.plans.features import (
    smote_neighbors,
    smote_neighbors_approx,
    smote_oversample,
)
from kerbline.plans.features_sql import FEATURE_VECTORS
from kerbline.session import overridden
from kerbline.sources.tables import create_small_df
from tests.comparison import collect_sorted_rows, run_sql

EXAMPLES_SCHEMA = "id int, label int, features array<int>"


def _squared_distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def _generate_edge_case_examples():
    """Generate random rows plus duplicates (a third of the data), extreme outliers and classes of 1, 2 and 7 rows."""
    rng = Random(11)
    labelled = [
        (0, [rng.randrange(-9, 9), rng.randrange(3), int(rng.expovariate(0.05))])
        for _ in range(600)
    ]
    labelled += [(0, [1, 1, 1])] * 300 + [
        (0, [0, 0, 2_000_000_000 + n]) for n in range(3)
    ]
    labelled += [
        (1, [5, 5, 5]),
        (2, [0, 0, 0]),
        (2, [-3, 4, 0]),
        *((3, [n * n, 0, 0]) for n in range(7)),
    ]
    return [(row_id, *row) for row_id, row in enumerate(labelled)]


@pytest.mark.parametrize("cell_size", [2, 16, 1024])
def test_neighbors_are_exact_for_any_cell_size(spark, monkeypatch, cell_size):
    monkeypatch.setattr(neighbors, "VECTORS_PER_CELL", cell_size)
    monkeypatch.setattr(partitioning, "SAMPLED_PER_CELL", 2)
    monkeypatch.setattr(partitioning, "MAX_VISITORS", 20)
    examples = _generate_edge_case_examples()
    results = with_neighbors(
        create_small_df(spark, examples, EXAMPLES_SCHEMA), ["id"]
    ).collect()
    assert len(results) == len(examples)
    for row in results:
        distances = {
            row_id: _squared_distance(row.features, vector)
            for row_id, label, vector in examples
            if label == row.label
        }
        del distances[row.id]
        assert [neighbor.squared_distance for neighbor in row.neighbors] == sorted(
            distances.values()
        )[:5]
        assert all(
            distances.pop(neighbor.id) == neighbor.squared_distance
            for neighbor in row.neighbors
        )


def test_oversized_cells_are_split_again_and_neighbors_stay_exact(spark, monkeypatch):
    examples_df = create_small_df(
        spark, _generate_edge_case_examples(), EXAMPLES_SCHEMA
    )
    expected = collect_sorted_rows(
        with_neighbors(examples_df, ["id"]).select("id", "neighbors.squared_distance")
    )
    original_closest = neighbors._closest

    def closest_with_size_check(queries, points, count):
        assert len(points) <= 64
        return original_closest(queries, points, count)

    monkeypatch.setattr(neighbors, "_closest", closest_with_size_check)
    monkeypatch.setattr(neighbors, "VECTORS_PER_CELL", 8)
    monkeypatch.setattr(partitioning, "MAX_SAMPLED_ROWS", 1)
    assert (
        collect_sorted_rows(
            with_neighbors(examples_df, ["id"]).select(
                "id", "neighbors.squared_distance"
            )
        )
        == expected
    )


def test_probe_limit_holds_when_many_cells_are_in_range():
    vectors = np.random.default_rng(3).integers(0, 40, (60_000, 10))
    tree = partitioning.build_kd_tree(vectors[::32])
    cells = partitioning.find_cells_in_range(tree, vectors)[1]
    queries = vectors[cells == cells[0]]
    search_bounds = np.full(len(queries), 300)
    pairs_in_range = set(
        zip(*partitioning.find_cells_in_range(tree, queries, search_bounds))
    )
    query_indices, probed_cells = partitioning.find_adjacent_cells(
        tree, queries, search_bounds, 1
    )
    assert len(pairs_in_range) > 10 * len(queries) and query_indices.tolist() == list(
        range(len(queries))
    )
    assert (
        set(zip(query_indices, probed_cells)) < pairs_in_range
        and cells[0] not in probed_cells
    )
    assert not len(
        partitioning.find_adjacent_cells(tree, queries, 0 * search_bounds, 1)[0]
    )


def test_approximate_search_meets_min_recall_on_uniform_random_vectors(spark):
    features = array(
        *(pmod(xxhash64("id", lit(axis)), lit(40)).cast("int") for axis in range(10))
    )
    df = spark.range(100_000).select(
        "id", lit(0).alias("label"), features.alias("features")
    )
    vectors = partitioning.to_matrix(df.toArrow()["features"])
    results = (
        with_neighbors(df, ["id"], visits=neighbors.APPROXIMATE_CELL_PROBES)
        .filter(col("id") < 300)
        .collect()
    )
    kth_distance = {
        row.id: np.partition(((vectors - row.features) ** 2).sum(axis=1), 5)[5]
        for row in results
    }
    assert (
        sum(
            neighbor.squared_distance <= kth_distance[row.id]
            for row in results
            for neighbor in row.neighbors
        )
        >= 0.8 * 5 * 300
    )


def test_class_balance_reports_actual_counts_when_oversampled_row_is_missing(spark):
    rows = [("a", 0, False)] * 3 + [("b", 1, False), ("b", 1, True)]
    balance_df = class_balance(
        create_small_df(spark, rows, "name string, label int, synthetic boolean"),
        "name",
    )
    assert collect_sorted_rows(balance_df) == [
        ("a", 0, 3, 0.75, 0, 3, 0.6),
        ("b", 1, 1, 0.25, 1, 2, 0.4),
    ]


def test_oversampling_sorts_by_high_cardinality_keys_and_interpolates_with_codegen(
    spark, as_if_large, capsys
):
    df = create_small_df(
        spark, [(n, int(n < 3), [n, 2 * n]) for n in range(10)], EXAMPLES_SCHEMA
    )
    balanced_df = oversample(df, ["id"])
    balanced_df.explain()
    plan = capsys.readouterr().out
    leading_keys = re.findall(
        r"(?:SortMergeJoin |ObjectHashAggregate\(keys=)\[(\w+)", plan
    )
    assert leading_keys and "label" not in leading_keys and "zip_with" not in plan
    assert Counter(row.label for row in balanced_df.collect()) == {0: 7, 1: 7}


def test_oversampling_balances_tiny_classes_and_is_independent_of_partitioning(
    spark, as_if_large
):
    examples_df = create_small_df(
        spark, _generate_edge_case_examples(), EXAMPLES_SCHEMA
    )
    balanced_df = oversample(examples_df, ["id"]).select(
        "label", "synthetic", "id", "neighbor_id", "gap", "features"
    )
    rows = collect_sorted_rows(balanced_df)
    assert Counter(row[0] for row in rows) == dict.fromkeys(range(4), 903)
    assert {(row[2], row[3], *row[5]) for row in rows if row[:2] == (1, True)} == {
        (903, 903, 5, 5, 5)
    }
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(
                oversample(examples_df.orderBy(desc("id")), ["id"]).select(
                    *balanced_df.columns
                )
            )
            == rows
        )


class KnnGroundTruth:
    """The dataset's examples, with brute-force squared distances to each minority-class row's 5 nearest neighbours."""

    def __init__(self, data_dir):
        rows = run_sql(FEATURE_VECTORS, data_dir).to_pylist()
        self.features = {
            (row["person_key"], row["borough"]): row["features"] for row in rows
        }
        self.severity = {
            (row["person_key"], row["borough"]): row["accident_severity"]
            for row in rows
        }
        self.sizes = Counter(self.severity.values())
        self.nearest = {}
        for minority_class, _ in self.sizes.most_common()[1:]:
            keys = [
                key
                for key, severity in self.severity.items()
                if severity == minority_class
            ]
            matrix = np.array([self.features[key] for key in keys])
            for key, vector in zip(keys, matrix):
                self.nearest[key] = np.sort(((matrix - vector) ** 2).sum(axis=1))[
                    1:6
                ].tolist()

    def distance(self, row):
        """Return the squared distance between a result's base and neighbour, which must be distinct rows of its class."""
        base_key = (row.person_key, row.borough)
        neighbor_key = (row.neighbor_person_key, row.neighbor_borough)
        assert (
            base_key != neighbor_key
            and self.severity[base_key]
            == self.severity[neighbor_key]
            == row.accident_severity
        )
        return _squared_distance(self.features[base_key], self.features[neighbor_key])


@pytest.fixture(scope="module")
def truth(sample_dir):
    return KnnGroundTruth(sample_dir)


def _get_reported_distances(result, truth):
    rows = result.orderBy("neighbor_no").collect()
    assert len(
        {
            (r.person_key, r.borough, r.neighbor_person_key, r.neighbor_borough)
            for r in rows
        }
    ) == len(rows)
    distances_by_key = defaultdict(list)
    for row in rows:
        distances = distances_by_key[row.person_key, row.borough]
        distances.append(row.squared_distance)
        assert row.squared_distance == truth.distance(row) == max(
            distances
        ) and row.neighbor_no == len(distances)
    return distances_by_key


def test_smote_neighbors(spark, sample_dir, truth):
    assert (
        _get_reported_distances(smote_neighbors(spark, sample_dir), truth)
        == truth.nearest
    )


def test_smote_neighbors_approx(spark, sample_dir, truth):
    distances_by_key = _get_reported_distances(
        smote_neighbors_approx(spark, sample_dir), truth
    )
    assert {
        key: len(distances) for key, distances in distances_by_key.items()
    } == dict.fromkeys(truth.nearest, 5)
    hits_by_class = defaultdict(list)
    for key, distances in distances_by_key.items():
        hits_by_class[truth.severity[key]] += [
            distance <= truth.nearest[key][-1] for distance in distances
        ]
    assert all(np.mean(hits) >= 0.8 for hits in hits_by_class.values())


def test_smote_oversample(spark, sample_dir, truth):
    rows = smote_oversample(spark, sample_dir).collect()
    assert Counter(row.accident_severity for row in rows) == dict.fromkeys(
        truth.sizes, max(truth.sizes.values())
    )
    originals = [
        ((r.person_key, r.borough), r.features, r.gap, r.neighbor_borough)
        for r in rows
        if not r.synthetic
    ]
    assert sorted(originals) == sorted(
        (key, features, None, None) for key, features in truth.features.items()
    )
    gaps_by_class = defaultdict(list)
    for row in (row for row in rows if row.synthetic):
        base_key, neighbor_key = (row.person_key, row.borough), (
            row.neighbor_person_key,
            row.neighbor_borough,
        )
        assert truth.distance(row) <= truth.nearest[base_key][-1] and 0 <= row.gap < 1
        assert row.features == [
            int(a + row.gap * (b - a))
            for a, b in zip(truth.features[base_key], truth.features[neighbor_key])
        ]
        gaps_by_class[row.accident_severity].append(row.gap)
    assert all(
        abs(np.mean(gaps) - 0.5) <= 2 / math.sqrt(len(gaps))
        for gaps in gaps_by_class.values()
    )
    fatal_base_keys = {
        (r.person_key, r.borough)
        for r in rows
        if r.synthetic and r.accident_severity == "Fatal"
    }
    assert len(fatal_base_keys) == truth.sizes["Fatal"]

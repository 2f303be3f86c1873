"""Tests for custom cleaning rules."""

import pytest

from kerbline.functions.predicates import BoundingBox
from kerbline.operators.crashes import DEFAULT_RULES, CleaningRules
from kerbline.operators.spelling import build_spelling_lookup
from kerbline.plans.quality import cleaning_rule_impact
from kerbline.sources.tables import create_small_df
from tests.comparison import collect_sorted_rows
from tests.tables import BOROUGHS, crash, write_tables


@pytest.fixture
def town(tmp_path):
    crashes = [
        crash(1),
        crash(2, at=(40.575, -74.0)),
        crash(3, at=(40.85, -73.8), factors=("Illnes", "Glare")),
        crash(4, factors=("Glair", "Glare")),
        crash(5, factors=("80", "Glare")),
    ]
    return write_tables(tmp_path, crashes=crashes, boroughs=BOROUGHS)


def test_rule_impact_with_custom_bounding_box_junk_factors_and_spellings(spark, town):
    rules = CleaningRules(
        BoundingBox(40.5, 40.8, -75, -73), junk_factors=(), spellings={"Glair": "Glare"}
    )
    impact_df = cleaning_rule_impact(spark, town, rules).select(
        "collision_id", "change", "contributing_factor_vehicle_1"
    )
    assert collect_sorted_rows(impact_df) == [
        (1, "same", "Glare"),
        (2, "added", "Glare"),
        (3, "removed", "Illness"),
        (4, "respelled", "Glare"),
        (5, "added", "80"),
    ]


def test_default_rules_report_no_changes(spark, town):
    impact_df = cleaning_rule_impact(spark, town, DEFAULT_RULES)
    assert collect_sorted_rows(impact_df.select("collision_id", "change")) == [
        (1, "same"),
        (3, "same"),
        (4, "same"),
    ]


def test_spelling_lookup_resolves_variants_transitively_then_applies_known_corrections(
    spark, as_if_large
):
    pairs = [
        ("a", "b", 2),
        ("a", "z", 2),
        ("b", "c", 3),
        ("c", "d", 4),
        ("d", "e", 9),
        ("d", "y", 5),
    ]
    variants_df = create_small_df(
        spark, pairs, "variant string, preferred string, preferred_mentions bigint"
    )
    lookup_df = build_spelling_lookup(variants_df, afterwards={"e": "E", "b": "unused"})
    assert collect_sorted_rows(lookup_df) == [(variant, "E") for variant in "abcde"]
    assert (
        CleaningRules(spellings=lookup_df).fingerprint()
        != CleaningRules(spellings=lookup_df.limit(1)).fingerprint()
    )

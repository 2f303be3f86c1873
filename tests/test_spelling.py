"""Tests for spelling variant detection against a brute-force comparison of all pairs."""

from itertools import product

from kerbline.plans.quality import factor_spelling_variants
from kerbline.plans.quality_sql import SPELLING_VARIANTS
from tests.comparison import assert_matches_sql
from tests.tables import crash, write_tables


def test_detects_every_edit_type_at_every_position(spark, tmp_path):
    # Synthetic data: all short strings over four characters, plus a sentence with each type of edit at each position.
    words = [
        "".join(chars)
        for length in range(4)
        for chars in product("aA \U0001f697", repeat=length)
    ]
    sentence = "the lorry turned wide at the café"
    splits = [(sentence[:pos], sentence[pos:]) for pos in range(len(sentence) + 1)]
    variants = [
        text
        for head, tail in splits
        for text in (head + tail[1:], f"{head}é{tail}", f"{head}é{tail[1:]}")
    ]
    crashes = [
        crash(collision_id, factors=(text, None))
        for collision_id, text in enumerate(words + variants)
    ]
    data_dir = write_tables(tmp_path, crashes=crashes)
    assert_matches_sql(
        factor_spelling_variants(spark, data_dir), SPELLING_VARIANTS, data_dir
    )

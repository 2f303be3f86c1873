"""Tests for the helpers shared by the corpus operators."""

import pytest
from pyspark.sql.functions import col, floor

from kerbline.llm.steps import select_most_frequent


@pytest.mark.parametrize(("at_most", "kept"), [(0, 0), (25, 20), (30, 30), (999, 100)])
def test_select_most_frequent_respects_row_limit(spark, at_most, kept):
    counts_df = spark.range(100).withColumn("count", floor(col("id") / 10) + 1)
    assert [
        row.id for row in select_most_frequent(counts_df, "count", at_most).collect()
    ] == list(range(100 - kept, 100))

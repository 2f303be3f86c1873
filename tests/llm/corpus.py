"""Small test corpora and helpers. All text is synthetic."""

import re
import string
from collections.abc import Sequence
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbline.sources.tables import create_small_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(seed: int, length: int) -> list[str]:
    """Generate a pseudo-random word sequence specific to the seed."""
    rng = Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(length)]


LONG_TEXT = " ".join(generate_words(-1, 120_000))

# Null, empty, blank, tiny, non-ASCII and very long texts, a duplicate row, a duplicate ID and nulls in every column.
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "One", "en", "b"),
    (5, "Ünï\u00a0cöde 日本語 😀 \x00 \x1c x\u2028y", "de", "b"),
    (6, LONG_TEXT, "en", "a"),
    (7, "the same row comes twice in this table", "en", "b"),
    (7, "the same row comes twice in this table", "en", "b"),
    (8, "one id", "en", "a"),
    (8, "for two different texts", "en", "a"),
    (None, "a row without an id", None, None),
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a ``(doc_id, text, lang, source)`` DataFrame, padding short rows with nulls."""
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns that collide with an operator's internal column names, plus one whose name needs quoting."""
    return df.withColumns(dict.fromkeys([*names, "odd.`name"], lit("clash")))


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan has an operator that runs in a Python worker."""
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )

"""Column expressions for text. Words are delimited by ASCII whitespace, and null is treated as an empty string."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    lit,
    lower,
    sequence,
    split,
    transform,
    when,
)

from kerbline.functions.columns import ColumnOrName, as_column

WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = r"[^\p{L}\p{M}\p{N}]+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(as_column(text), lit(""))


def words(text: ColumnOrName) -> Column:
    """Split text into words, preserving case and punctuation."""
    return array_remove(split(null_to_empty(text), WHITE_SPACE), "")


def normalized_words(text: ColumnOrName) -> Column:
    """Split text into lowercase alphanumeric tokens, so comparisons ignore case and punctuation."""
    return array_remove(split(lower(null_to_empty(text)), NOT_ALPHANUMERIC), "")


def indices(count: Column) -> Column:
    """Return the array 0 to ``count - 1``. Unlike ``sequence``, it is empty rather than descending if ``count < 1``."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element evaluation inside array lambdas."""
    return transform(array(value), body)[0]

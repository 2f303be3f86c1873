"""Small helpers for building column expressions."""

from collections.abc import Callable, Mapping
from functools import cache, wraps
from typing import Any, ParamSpec, TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import col, when

ColumnOrName = Column | str

P = ParamSpec("P")
T = TypeVar("T")


def reusable(build: Callable[P, T]) -> Callable[P, T]:
    """Memoize an expression builder, bypassing the cache when any argument is a ``Column``.

    Each operator in an expression is a JVM call, so rebuilding a large expression can take longer than
    running a small job. Expressions are immutable and session-independent, so they are safe to share.
    """
    cached_build = cache(build)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        has_column_args = any(
            isinstance(value, Column) for value in (*args, *kwargs.values())
        )
        return (build if has_column_args else cached_build)(*args, **kwargs)

    return wrapper


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def lookup(
    key: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up ``key`` in a small static ``mapping``, returning ``default`` for null or unmatched keys."""
    key = as_column(key)
    (first_key, first_value), *remaining_items = mapping.items()
    case_expr = when(key == first_key, first_value)
    for other_key, value in remaining_items:
        case_expr = case_expr.when(key == other_key, value)
    return case_expr.otherwise(default)

"""Filter predicates for data cleaning, with explicit null handling."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit

from kerbline.functions.columns import ColumnOrName, as_column
from kerbline.functions.numbers import is_finite


class BoundingBox(NamedTuple):
    """Inclusive latitude and longitude bounds, in degrees."""

    south: float
    north: float
    west: float
    east: float


# Coordinates outside these bounds are treated as recording errors. Exact clipping uses the borough outlines.
CITY_BBOX = BoundingBox(south=40.5774, north=45.01585, west=-74.2591, east=-73.7004)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def all_present(columns: Sequence[ColumnOrName]) -> Column:
    """Check that all columns are non-null."""
    return all_of(isnotnull(column) for column in columns)


def any_present(columns: Sequence[ColumnOrName]) -> Column:
    """Check that at least one column is non-null."""
    return any_of(isnotnull(column) for column in columns)


def differs_from(column: ColumnOrName, value: str) -> Column:
    """Check that the column differs from ``value``. Unlike ``!=``, this is null-safe and returns true for nulls."""
    return ~as_column(column).eqNullSafe(value)


def not_all_equal(columns: Sequence[ColumnOrName], value: str) -> Column:
    """Check that at least one column is null or differs from ``value``."""
    return any_of(differs_from(column, value) for column in columns)


def none_in(columns: Sequence[ColumnOrName], values: Sequence[str]) -> Column:
    """Check that no column equals any of ``values``. Nulls pass the check."""
    return all_of(
        [
            lit(True),
            *(differs_from(column, value) for column in columns for value in values),
        ]
    )


def has_finite_position() -> Column:
    """Check that ``latitude`` and ``longitude`` are both finite, without validating their range."""
    return is_finite("latitude") & is_finite("longitude")


def within_box(
    box: BoundingBox = CITY_BBOX,
    latitude: ColumnOrName = "latitude",
    longitude: ColumnOrName = "longitude",
) -> Column:
    """Check that coordinates are within the bounding box, inclusive. Null and NaN coordinates do not pass."""
    return as_column(latitude).between(box.south, box.north) & as_column(
        longitude
    ).between(box.west, box.east)

"""Numeric expressions that handle null, NaN, infinite and out-of-range values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, lit, nanvl, try_divide, when

from kerbline.functions.columns import ColumnOrName, as_column, reusable


def is_finite(number: ColumnOrName) -> Column:
    """Check whether a number is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(number) < math.inf


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    return nanvl(number, lit(None))


@reusable
def within_int_range(number: ColumnOrName) -> Column:
    """Return the number if its integer part fits in a 32-bit int, otherwise null."""
    number = as_column(number)
    return when((number > -(2.0**31) - 1) & (number < 2.0**31), number)


@reusable
def whole_number(number: ColumnOrName, default: Column | int = 0) -> Column:
    """Truncate toward zero to an int, returning ``default`` for null, NaN and out-of-range values."""
    return coalesce(within_int_range(number).cast("int"), lit(default))


def round_half_even(number: ColumnOrName) -> Column:
    """Round to the nearest int using banker's rounding, so 36.5 becomes 36."""
    return bround(number).cast("int")


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide, returning 0 for a zero denominator, as is conventional for classification metrics."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def squared_length(dx: Column, dy: Column) -> Column:
    """Return the squared length of a vector. Comparing squares keeps integer distances exact."""
    return dx * dx + dy * dy

"""The four crash severity classes and related column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import when

from kerbline.functions.columns import ColumnOrName, as_column, lookup, reusable
from kerbline.schemas import SEVERITY_COLUMN

FATAL = "Fatal"
MAJOR_INJURY = "Major Injury"
MINOR_INJURY = "Minor Injury"
NO_INJURY = "No Injury"

# Ordered from most to least severe. A class's index is its code in prediction logs and confusion matrices.
SEVERITIES = (FATAL, MAJOR_INJURY, MINOR_INJURY, NO_INJURY)

# Weight of each severity class on a map of all crashes.
SEVERITY_WEIGHTS = {NO_INJURY: 4, MINOR_INJURY: 6, MAJOR_INJURY: 8, FATAL: 10}

MAJOR_INJURY_COUNT = 3


@reusable
def severity(killed: ColumnOrName, injured: ColumnOrName) -> Column:
    """Classify a crash from its integer casualty counts, returning the most severe class that applies."""
    killed = as_column(killed)
    injured = as_column(injured)
    return (
        when(killed > 0, FATAL)
        .when(injured >= MAJOR_INJURY_COUNT, MAJOR_INJURY)
        .when(injured > 0, MINOR_INJURY)
        .otherwise(NO_INJURY)
    )


def is_fatal(severity_col: ColumnOrName = SEVERITY_COLUMN) -> Column:
    """Check whether a crash is fatal."""
    return as_column(severity_col) == FATAL


def is_serious(severity_col: ColumnOrName = SEVERITY_COLUMN) -> Column:
    """Check whether a crash is fatal or major-injury, the two classes shown on hotspot maps."""
    return as_column(severity_col).isin(FATAL, MAJOR_INJURY)


def severity_name(code: ColumnOrName) -> Column:
    """Return the severity class for a code, or null if the code is unknown."""
    return lookup(code, dict(enumerate(SEVERITIES)))


def severity_weight(severity_col: ColumnOrName = SEVERITY_COLUMN) -> Column:
    """Return the map weight for a severity class."""
    return lookup(severity_col, SEVERITY_WEIGHTS)


def severity_of_weight(weight: ColumnOrName) -> Column:
    """Return the severity class for a map weight."""
    return lookup(weight, {value: name for name, value in SEVERITY_WEIGHTS.items()})

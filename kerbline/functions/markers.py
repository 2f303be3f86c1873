"""Column expressions for map marker styles and popup content."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat, lit, replace

from kerbline.functions.columns import ColumnOrName, as_column, lookup, reusable
from kerbline.functions.severity import FATAL, MAJOR_INJURY, MINOR_INJURY, NO_INJURY
from kerbline.schemas import SEVERITY_COLUMN

# Marker colour for each severity class.
MARKER_COLORS = {
    FATAL: "red",
    MAJOR_INJURY: "blue",
    MINOR_INJURY: "green",
    NO_INJURY: "purple",
}

# HTML template for a person's popup. Placeholders are column names.
POPUP_TEMPLATE = (
    "Accident Date: {crash_date} <br>"
    "Accident Time: {crash_time} <br>"
    "Accident Location: {latitude}, {longitude}<br>"
    "Season: {season_name}<br>"
    "Info on People Involved: <br> -----------<br>"
    "Person Type: {person_type} <br>"
    "Person Age: {person_age} <br>"
    "Injury Type: {person_injury} <br>"
    "Bodily Injury: {bodily_injury} <br>"
    "Emotional Status: {emotional_status} <br>"
    "---------------- <br>"
)

# The ampersand must come first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def escape_html(text: Column) -> Column:
    """Escape text for safe use as HTML element content."""
    for char, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(char), lit(entity))
    return text


@reusable
def popup_text(template: str = POPUP_TEMPLATE) -> Column:
    """Render the template, replacing each placeholder with the HTML-escaped value of that column."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(lit(literal))
        if column:
            parts.append(escape_html(col(column).cast("string")))
    return concat(*parts)


def marker_color(severity: ColumnOrName = SEVERITY_COLUMN) -> Column:
    """Return the marker colour for a severity class, or null if the class is unknown."""
    return lookup(severity, MARKER_COLORS)


def marker_style(severity: ColumnOrName = SEVERITY_COLUMN) -> dict[str, Column]:
    """Return a marker's colour, tooltip and filter tag expressions, keyed by column name."""
    return {
        "color": marker_color(severity),
        "tooltip": as_column(severity),
        "tags": array(severity),
    }

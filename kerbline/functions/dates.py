"""Date and time parsing, and derived calendar features."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    lpad,
    month,
    quarter,
    raise_error,
    replace,
    split_part,
    substring,
    substring_index,
    weekday,
    when,
    year,
)

from kerbline.functions.columns import ColumnOrName, as_column, lookup, reusable

# Seasons are calendar quarters, so March is Winter and December is Fall.
SEASON_NAMES = {1: "Winter", 2: "Spring", 3: "Summer", 4: "Fall"}

SATURDAY = 5

_MONTH_DAY_YEAR = r"\A[0-9]{1,2}/[0-9]{1,2}/[1-9][0-9]{3}\z"
_ISO_DATE = r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"
_HOUR = "(?:[01]?[0-9]|2[0-3])"
_MINUTE_OR_SECOND = "[0-5]?[0-9]"


@reusable
def parse_date(text: ColumnOrName, strict: bool = False) -> Column:
    """Parse ``M/d/yyyy`` or ``yyyy-MM-dd``. Invalid input returns null, or fails the job if ``strict``.

    The regexes validate the format, since Spark's cast alone would accept padding and trailing text. The cast
    then rejects invalid calendar dates.
    """
    text = as_column(text)
    month_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    year_month_day = concat_ws("-", substring_index(text, "/", -1), month_day)
    date = (
        when(text.rlike(_MONTH_DAY_YEAR), year_month_day)
        .when(text.rlike(_ISO_DATE), text)
        .try_cast("date")
    )
    if not strict:
        return date
    parse_error = raise_error(concat(lit("Unreadable date: "), text))
    return when(text.isNotNull(), coalesce(date, parse_error))


def is_clock_time(text: ColumnOrName, with_seconds: bool = False) -> Column:
    """Check whether text is a valid 24-hour time in ``H:m`` format, or ``H:m:s`` if ``with_seconds``."""
    seconds_pattern = f":{_MINUTE_OR_SECOND}" if with_seconds else ""
    return as_column(text).rlike(rf"\A{_HOUR}:{_MINUTE_OR_SECOND}{seconds_pattern}\z")


@reusable
def parse_time(text: ColumnOrName, with_seconds: bool = False) -> Column:
    """Normalize a time string to ``HH:mm:ss``, returning null for invalid input."""
    hour = substring_index(text, ":", 1)
    last_part = substring_index(text, ":", -1)
    parts = [hour, last_part, lit("0")]
    if with_seconds:
        parts = [hour, split_part(text, lit(":"), lit(2)), last_part]
    return when(
        is_clock_time(text, with_seconds),
        concat_ws(":", *(lpad(part, 2, "0") for part in parts)),
    )


def hour_of_day(time: ColumnOrName) -> Column:
    """Extract the hour from an ``HH:mm:ss`` string."""
    return substring(time, 1, 2).cast("int")


def day_of_week(date: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(date)


def is_weekend(date: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days."""
    return (day_of_week(date) >= SATURDAY).cast("int")


def season(date: ColumnOrName) -> Column:
    """Return the season number (calendar quarter), from 1 to 4."""
    return quarter(date)


def season_name(date: ColumnOrName) -> Column:
    """Return the season name: Winter, Spring, Summer or Fall."""
    return lookup(season(date), SEASON_NAMES)


def date_text(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM-dd``. Unlike ``date_format``, a cast does not depend on the time zone."""
    return as_column(date).cast("string")


def calendar_features(date: ColumnOrName) -> dict[str, Column]:
    """Return year, month, weekday, weekend flag and season expressions, keyed by column name."""
    return {
        "year": year(date),
        "month": month(date),
        "day_of_week": day_of_week(date),
        "is_weekend": is_weekend(date),
        "season": season(date),
    }

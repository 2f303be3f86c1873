"""Column expressions for validating and parsing CSV lines.

Spark's ``from_csv`` silently repairs malformed quoting and binds fields by position. Quarantining bad records
requires strict quoting and binding by name, so lines are matched against RFC 4180 instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

from kerbline.functions.columns import reusable

# Field values that spreadsheets and data tools write for a missing value.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Possessive quantifiers never backtrack, so matching takes linear time and constant stack space for any line length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_UNTERMINATED_RECORD = rf'(?:{_FIELD},)*+"{_QUOTED_TEXT}'

_NUMBER_PATTERNS = {
    LongType(): r"\A[+-]?[0-9]++\z",
    DoubleType(): r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
}

INFERRED_TYPES = (LongType(), DoubleType(), StringType())


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the line is empty or its quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return (
        when(line == "", None)
        .when(~line.contains('"'), split(line, ","))
        .when(line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), quoted_fields)
    )


def opens_record(line: Column) -> Column:
    """Check whether a line starts a multiline record: it is well-formed but ends inside a quoted field."""
    return line.contains('"') & line.rlike(rf"\A{_UNTERMINATED_RECORD}\z")


def continues_record(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field also ends inside one."""
    return line.rlike(rf'\A{_QUOTED_TEXT}(?:",{_UNTERMINATED_RECORD})?\z')


def closes_record(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field is a well-formed final line of its record."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\z')


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a well-formed field and unescape doubled quotes."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


@reusable
def _null_token_literals() -> tuple[Column, ...]:
    return tuple(map(lit, NULL_TOKENS))


def null_if_token(text: Column) -> Column:
    """Replace values in ``NULL_TOKENS`` with null, leaving other values unchanged."""
    return when(~text.isin(*_null_token_literals()), text)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, or null if invalid. Numbers with padding, suffixes or words are rejected."""
    pattern = _NUMBER_PATTERNS.get(data_type)
    value = text.try_cast(data_type)
    return when(text.rlike(pattern), value) if pattern else value


def infer_type_index(text: Column) -> Column:
    """Return the index of the first type in ``INFERRED_TYPES`` that the text parses as, or null for null input."""
    return coalesce(
        *(
            when(parse_field(text, dtype).isNotNull(), i)
            for i, dtype in enumerate(INFERRED_TYPES)
        )
    )

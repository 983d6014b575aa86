"""Parsers for manually entered spreadsheet cells. Unparseable values return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_like,
    regexp_replace,
    regexp_substr,
    replace,
    trim,
    when,
)

# Date, number and boolean formats used in the sheets.
DOTTED_DATE_PATTERN = r"\A(\d{2})\.\s*(\d{1,2})\.\s*(\d{1,2})\z"
DASHED_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
CALENDAR_MONTH_PATTERN = r"\A\d{4}-(?:0[1-9]|1[0-2])\z"
INTEGER_PART_PATTERN = r"\A\s*[+-]?\d+(?=(?:\.\d*)?\s*\z)"
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")


def whole_number(cell: Column | str, data_type: str) -> Column:
    """Parse the integer part as `data_type`, e.g. `1,234.7` to 1234; return null on invalid input or overflow."""
    return regexp_substr(replace(cell, lit(",")), lit(INTEGER_PART_PATTERN)).try_cast(
        data_type
    )


def sheet_date(cell: Column | str) -> Column:
    """Parse a date formatted like `24. 3. 9` or `2024-3-9`."""
    normalized = regexp_replace(cell, DOTTED_DATE_PATTERN, "20$1-$2-$3")
    return regexp_substr(normalized, lit(DASHED_DATE_PATTERN)).try_cast("date")


def month_label(cell: Column | str) -> Column:
    """Normalise `25. 7. 31` or `2025-7` to `2025-07`. Other values pass through so their rows stay in the output."""
    return regexp_replace(
        regexp_replace(cell, DOTTED_DATE_PATTERN, "20$1-$2"), r"-(\d)\z", "-0$1"
    )


def is_calendar_month(label: Column | str) -> Column:
    """Check whether a month label is a valid `YYYY-MM`."""
    return regexp_like(label, lit(CALENDAR_MONTH_PATTERN))


def yes_or_no(cell: Column | str) -> Column:
    """Parse a yes/no value as a boolean, ignoring case and surrounding spaces."""
    normalized = lower(trim(cell))
    return when(normalized.isin(*TRUE_VALUES), True).when(
        normalized.isin(*FALSE_VALUES), False
    )


def trimmed_or_null(cell: Column | str) -> Column:
    """Trim surrounding spaces and convert empty strings to null."""
    return nullif(trim(cell), lit(""))

"""UTC date and time arithmetic that is independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    substring,
    timestamp_millis,
    trunc,
    unix_millis,
    when,
)

from lakelens.functions.numbers import integer_divide, rounded_ratio

DAY_MILLIS = 86_400_000
LOCAL_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, truncated to milliseconds. Assume UTC if it has no offset; null if invalid."""
    with_offset = when(
        text.rlike(rf"{LOCAL_TIMESTAMP_PATTERN}{UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{LOCAL_TIMESTAMP_PATTERN}\z"), concat(text, lit("Z")))
    return timestamp_millis(unix_millis(with_offset.try_cast("timestamp")))


def utc_midnight(day: date) -> Column:
    """Return 00:00 UTC on `day` as a timestamp literal."""
    return lit(datetime.combine(day, time(), UTC))


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(floor(unix_millis(timestamp) / DAY_MILLIS).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC month as `YYYY-MM`."""
    return substring(utc_date(timestamp).cast("string"), 1, 7)


def utc_quarter(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC quarter."""
    return trunc(utc_date(timestamp), "quarter")


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed milliseconds, negative if `end` is before `start`."""
    return unix_millis(end) - unix_millis(start)


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Count full 24-hour periods, truncating towards zero: 23:00 to 01:00 the next day is 0."""
    return integer_divide(millis_between(start, end), DAY_MILLIS)


def fractional_days(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed days, rounded to two decimals."""
    return rounded_ratio(millis_between(start, end), lit(DAY_MILLIS))


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `first` to `last`. A missing bound is open-ended, so `Period()` covers all time.

    For timestamps, the upper bound is 00:00 UTC on the last day unless `whole_last_day` is set.
    """

    first: date | None = None
    last: date | None = None
    whole_last_day: bool = False

    def __post_init__(self):
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"The period starts on {self.first}, after its last day {self.last}"
            )

    @classmethod
    def after(cls, day: date) -> "Period":
        """Create an open-ended period starting the day after `day`."""
        return cls(first=day + timedelta(days=1))

    @classmethod
    def year(cls, year: int) -> "Period":
        """Create a period covering the given calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)

    def holds_date(self, day: Column) -> Column:
        """Check whether a date column falls within the period."""
        meets_lower_bound = day >= self.first if self.first else lit(True)
        return (
            meets_lower_bound & (day <= self.last) if self.last else meets_lower_bound
        )

    def holds_instant(self, timestamp: Column) -> Column:
        """Check whether a timestamp column falls within the period."""
        meets_lower_bound = (
            timestamp >= utc_midnight(self.first) if self.first else lit(True)
        )
        if self.last is None:
            return meets_lower_bound
        if self.whole_last_day:
            return meets_lower_bound & (
                timestamp < utc_midnight(self.last + timedelta(days=1))
            )
        return meets_lower_bound & (timestamp <= utc_midnight(self.last))


ALL_TIME = Period()

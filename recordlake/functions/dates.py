"""Strict date parsing, partition date formatting and age calculations."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_add,
    date_format,
    date_from_unix_date,
    datediff,
    dayofmonth,
    floor,
    lit,
    make_date,
    month,
    regexp_replace,
    replace,
    timestamp_seconds,
    trunc,
    unix_seconds,
    weekofyear,
    when,
)

DAYS_PER_YEAR = 365.25

# ISO 8601 calendar and week dates in extended (all hyphens) or basic (no hyphens) format.
# Years range from 1 to 9999, and 9999 ends on the Friday of week 52.
_CALENDAR_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT_DATE = r"\A(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"
_WEEK_DATE = r"\A(?!0000|9999-?W52-?[67])[0-9]{4}(-?)W(?!00)[0-9]{2}(?:\1[1-7])?\z"


def parse_calendar_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date string, returning null if it is invalid."""
    return when(text.rlike(_CALENDAR_DATE), text.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse a trimmed ISO 8601 date string, returning null if it is invalid.

    A plain cast is unsuitable: it accepts ``2025`` and ``2025-3-7`` but rejects ``20250307`` and ``2025-W10-5``.
    """
    return (
        parse_calendar_date(text)
        .when(
            text.rlike(_COMPACT_DATE),
            regexp_replace(text, _COMPACT_DATE, "$1-$2-$3").try_cast("date"),
        )
        .when(text.rlike(_WEEK_DATE), _parse_week_date(text))
    )


def _parse_week_date(text: Column) -> Column:
    # Default to Monday when the weekday is omitted.
    compact = concat(replace(text, lit("-")), lit("1"))
    year = text.substr(1, 4).try_cast("int")
    week = compact.substr(6, 2).try_cast("int")
    weekday = compact.substr(8, 1).try_cast("int")
    # The first ISO week always contains 4 January, and the last always contains 28 December.
    first_monday = trunc(make_date(year, lit(1), lit(4)), "week")
    weeks_in_year = weekofyear(make_date(year, lit(12), lit(28)))
    return when(week <= weeks_in_year, date_add(first_monday, week * 7 + weekday - 8))


def format_partition_date(day: Column | str) -> Column:
    """Format a date column as a ``yyyyMMdd`` partition value."""
    return date_format(day, "yyyyMMdd")


def format_partition_date_str(day: date) -> str:
    """Format a Python date as a partition value, matching :func:`format_partition_date`."""
    return day.isoformat().replace("-", "")


def periods_since_epoch(moment: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods from the Unix epoch to the timestamp."""
    return floor(unix_seconds(moment) / period_seconds)


def utc_date(moment: Column | str) -> Column:
    """Return the timestamp's UTC date, regardless of the session time zone."""
    return date_from_unix_date(periods_since_epoch(moment, 86_400).cast("int"))


def utc_hour(moment: Column | str) -> Column:
    """Truncate the timestamp to the UTC hour, regardless of the session time zone."""
    return timestamp_seconds(periods_since_epoch(moment, 3_600) * 3_600)


def age_days(birth_date: Column | str, as_of: date) -> Column:
    """Return the age in days on ``as_of``, or null if the birth date is null or after ``as_of``."""
    days = datediff(lit(as_of), birth_date)
    return when(days >= 0, days)


def age_years(birth_date: Column | str, as_of: date) -> Column:
    """Return :func:`age_days` in fractional years, using the average year length."""
    return age_days(birth_date, as_of) / DAYS_PER_YEAR


def completed_years(birth_date: Column | str, as_of: date) -> Column:
    """Return the age in whole years, counting a birthday on ``as_of``. Null handling matches :func:`age_days`."""
    is_before_birthday = (
        month(birth_date) * 100 + dayofmonth(birth_date) > as_of.month * 100 + as_of.day
    )
    years = as_of.year - F.year(birth_date) - is_before_birthday.cast("int")
    return when(years >= 0, years)

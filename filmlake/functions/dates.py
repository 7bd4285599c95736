"""Date expressions for weekdays, week numbers and seasons.

Two different week numbering schemes are used. A report with no week number is assigned the
*Monday-based week* of its arrival date. Monthly aggregates interpret a stored week number as a
*Sunday-based week*, counted from the first Sunday of the year.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    date_sub,
    dayofweek,
    dayofyear,
    floor,
    get,
    lit,
    make_date,
    next_day,
    pmod,
    weekday,
    when,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SEASONS = ("Winter", "Spring", "Summer", "Autumn")

# The Gregorian calendar, including weekdays, repeats after this many years.
_CALENDAR_CYCLE_YEARS = 400


def timestamp_literal(timestamp: datetime.datetime | None = None) -> Column:
    """Return ``timestamp`` (default: now) as a literal that stays constant across all steps of a job."""
    return lit((timestamp or datetime.datetime.now()).isoformat()).cast("timestamp_ntz")


def weekday_name(date: Column | str) -> Column:
    """Return the full English weekday name, or null for a null date."""
    return get(lit(list(WEEKDAYS)), weekday(date))


def monday_week(date: Column | str) -> Column:
    """Return the Monday-based week (0-53) in the date's year. Week 1 is the first with at least four days in that year."""
    return floor((dayofyear(date) - weekday(date) + 9) / 7).cast("int")


def week_start_sunday(date: Column) -> Column:
    """Return the Sunday on or before ``date``, which starts its Sunday-based week."""
    return date_sub(date, dayofweek(date) - 1)


def week_tuesday(year: Column, week: Column) -> Column:
    """Return the Tuesday of a Sunday-based week, which may fall in the next year. Null outside weeks 1-53."""
    first_sunday = next_day(make_date(year - 1, lit(12), lit(31)), "Sunday")
    return when(week.between(1, 53), date_add(first_sunday, (week - 1) * 7 + 2))


def week_month(year: Column, week: Column) -> Column:
    """Return the month of ``week_tuesday``, even for a mistyped year outside the supported date range."""
    return F.month(week_tuesday(pmod(year, _CALENDAR_CYCLE_YEARS) + 2000, week))


def season(month: Column) -> Column:
    """Map a month to its season. December, January, February and null map to winter."""
    return (
        when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer")
        .when(month.isin(9, 10, 11), "Autumn")
        .otherwise("Winter")
    )


def utc_day(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone."""
    return date_from_unix_date(floor(epoch_seconds / 86400).cast("int"))

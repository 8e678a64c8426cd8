"""Column expressions shared by the warehouse builders and the reports.

Every calendar part is computed in UTC from the epoch value of the timestamp,
so results do not depend on the session time zone of whoever runs the job.
All of these are built-in Spark expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Separator between title and artist in a track label: space, em dash, space.
TRACK_SEPARATOR = " — "

# English day names indexed by Spark's dayofweek (1 = Sunday ... 7 = Saturday).
DAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, exact to the millisecond; null stays null."""
    return F.timestamp_millis(_c(ms))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of a timestamp in UTC."""
    in_day = F.pmod(F.unix_micros(_c(ts)), F.lit(MICROS_PER_DAY))
    return F.floor(in_day / F.lit(MICROS_PER_HOUR)).cast("int")


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """The six UTC calendar parts of the time dimension.

    ``week`` is the ISO 8601 week number and ``year`` the calendar year, so the
    last days of December can be labelled week 1 of the same year.  ``weekday``
    counts from Sunday = 1 to Saturday = 7.
    """
    day = utc_date(ts)
    return {
        "hour": utc_hour(ts),
        "day": F.dayofmonth(day),
        "week": F.weekofyear(day),
        "month": F.month(day),
        "year": F.year(day),
        "weekday": F.dayofweek(day),
    }


def iso_week_year(ts: Column | str) -> Column:
    """ISO 8601 week-numbering year of a timestamp in UTC."""
    return F.extract(F.lit("YEAROFWEEK"), utc_date(ts)).cast("int")


def day_name(ts: Column | str) -> Column:
    """Full English day name (Monday ... Sunday) of a timestamp in UTC; null stays null.

    The UTC date is formatted as a date, so the session time zone cannot shift it.
    """
    return F.date_format(utc_date(ts), "EEEE")


def weekday_position(day_name_col: Column | str) -> Column:
    """Position of a day name in a Monday-first week (Monday = 0)."""
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    # array_position is 1-based with Sunday first; shift so Monday comes first.
    return F.pmod(F.array_position(names, _c(day_name_col)) + F.lit(5), F.lit(7))


def track_label(title: Column | str, artist: Column | str) -> Column:
    """Title, em dash, artist; null when either part is null."""
    return F.concat(_c(title), F.lit(TRACK_SEPARATOR), _c(artist))


def user_label(first: Column | str, last: Column | str) -> Column:
    """First name, space, last name; null when either part is null."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def is_play(page: Column | str = "page") -> Column:
    """A play is a page event that is exactly ``NextSong`` (case and spaces matter).

    A null page gives null, which a filter treats as false; the plain equality
    is kept so that the predicate is pushed down into the file scan.
    """
    return _c(page) == F.lit("NextSong")

"""Date keys, labels and times of day.

Timestamps are timezone-naive and nothing here uses the session time zone, so a DST transition
can't shift a visit's time. Times of day are integer seconds since midnight.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    floor,
    hour,
    lit,
    lpad,
    month,
    regexp_extract,
    regexp_replace,
    substring,
    timestamp_add,
    to_date,
    when,
    year,
)

from starward.functions.text import is_full_match

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def month_id(date_col: Column | str) -> Column:
    """Return the month of a date or timestamp as a yyyymm integer."""
    return year(date_col) * 100 + month(date_col)


def date_key(date_col: Column | str) -> Column:
    """Compute the yyyymmdd date dimension key, so fact tables need no join to look it up."""
    return month_id(date_col) * 100 + dayofmonth(date_col)


def file_date(file_name: Column | str = "file_name") -> Column:
    """Parse a file name's yyyymmdd prefix as a date, or return null if missing or invalid."""
    digits = regexp_extract(file_name, r"\A(?!0000)[0-9]{8}", 0)
    iso_date = regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3")
    return iso_date.try_cast("date")


def timestamp_at_minute(date_col: Column | str, minute: Column) -> Column:
    """Return the timestamp `minute` minutes after midnight on `date_col`."""
    return timestamp_add("MINUTE", minute, to_date(date_col).cast("timestamp_ntz"))


def hour_start(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the hour."""
    return timestamp_at_minute(timestamp, hour(timestamp) * 60)


def second_of_day(timestamp: Column | str) -> Column:
    """Return a timestamp's time of day as integer seconds since midnight."""
    return (
        hour(timestamp) * SECONDS_PER_HOUR
        + F.minute(timestamp) * 60
        + F.second(timestamp)
    )


def parse_clock(text: Column | str) -> Column:
    """Parse HH:mm:ss (00:00:00 to 23:59:59) into seconds since midnight, or null if invalid."""
    hours, minutes, seconds = (
        substring(text, pos, 2).try_cast("int") for pos in (1, 4, 7)
    )
    is_valid = is_full_match(text, "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]")
    return when(is_valid, hours * SECONDS_PER_HOUR + minutes * 60 + seconds)


def clock_text(second: Column) -> Column:
    """Format seconds since midnight as HH:mm:ss."""
    parts = (hour_of_day(second), floor(second / 60) % 60, second % 60)
    hours, minutes, seconds = (lpad(part.cast("string"), 2, "0") for part in parts)
    return concat(hours, lit(":"), minutes, lit(":"), seconds)


def hour_of_day(second: Column) -> Column:
    """Convert seconds since midnight to the hour of the day."""
    return floor(second / SECONDS_PER_HOUR).cast("int")


def hours_worked(start: Column, end: Column, *, overnight: bool = False) -> Column:
    """Return the end hour minus the start hour, ignoring minutes: 09:30 to 17:00 gives 8.

    A shift from 22:00 to 06:00 gives -16, matching the warehouse's legacy behaviour. With
    `overnight`, an end before the start is treated as the next day and the same shift gives 8.
    """
    hours = hour_of_day(end) - hour_of_day(start)
    return hours + when(end < start, 24).otherwise(0) if overnight else hours

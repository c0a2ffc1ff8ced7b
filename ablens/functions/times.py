"""Parsing and bucketing of order timestamps, which are always timezone-naive (``TIMESTAMP_NTZ``)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    floor,
    lit,
    make_dt_interval,
    minute,
    to_date,
    trunc,
    unix_date,
)

DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

# Food delivery peaks from Friday evening, so Friday counts as weekend.
WEEKEND = ("Fri", "Sat", "Sun")

# yyyy-MM-ddTHH:mm:ss, optional fractional seconds, and an optional Z or offset (captured).
ISO_8601 = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|([+-]\d\d(?::?\d\d)?))?\z"


def parse_utc(col_name: str) -> Column:
    """Parse an ISO-8601 string column into a timezone-naive UTC timestamp. Invalid values become null.

    Spark's cast validates the date but accepts many other formats and ignores the offset, so the
    format is validated and the offset applied here. Values without an offset are treated as UTC. A fast
    path detects the export's usual format, ``2024-01-05T01:00:00.000Z``, by its delimiters and skips the regex.
    """
    return expr(f"""CASE
            WHEN startswith({col_name}, '0000') THEN NULL
            WHEN octet_length({col_name}) = 24 AND endswith({col_name}, '.000Z')
                AND instr({col_name}, '-') = 5 AND instr({col_name}, 'T') = 11
                THEN try_cast(left({col_name}, 23) AS TIMESTAMP_NTZ)
            WHEN {col_name} RLIKE r'{ISO_8601}' THEN convert_timezone(
                'UTC' || regexp_extract({col_name}, r'{ISO_8601}', 1), 'UTC', try_cast({col_name} AS TIMESTAMP_NTZ)
            )
        END""")


def date_literal(day: date) -> Column:
    """Build a date literal, passing it to Spark as a string to avoid time zone shifts."""
    return lit(day.isoformat()).cast("date")


def to_local_time(utc_time: Column, zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return (
        utc_time if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), utc_time)
    )


def is_weekend(weekday_no: Column, weekend_days: Sequence[str] = WEEKEND) -> Column:
    """Check whether a weekday number (Monday is 0) falls on one of ``weekend_days``."""
    return weekday_no.isin([DAY_NAMES.index(day) for day in weekend_days])


def hour_band_start(timestamp: Column | str, hours: int = 3) -> Column:
    """Return the hour of the day, rounded down to a multiple of ``hours``."""
    hour = F.hour(timestamp)
    return hour - hour % hours


def period_start(timestamp: Column | str, hours: int = 3) -> Column:
    """Truncate a timestamp to the start of its ``hours``-hour bucket."""
    midnight = to_date(timestamp).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour_band_start(timestamp, hours))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(to_date(timestamp), "week")


def time_slot(timestamp: Column | str, minutes: int) -> Column:
    """Return the index of the timestamp's ``minutes``-minute bucket, counting up from the Unix epoch."""
    epoch_minutes = (
        unix_date(to_date(timestamp)).cast("long") * 1440
        + F.hour(timestamp) * 60
        + minute(timestamp)
    )
    return floor(epoch_minutes / minutes)

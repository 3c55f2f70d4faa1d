"""Date and time expressions for local (wall-clock) timestamps.

None of them casts through the session time zone, so values are unaffected by daylight saving time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    floor,
    get,
    lit,
    lpad,
    make_dt_interval,
    weekday,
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
HOURS_PER_DAY = 24
MICROS_PER_SECOND = 1_000_000


def pad_two_digits(number: Column) -> Column:
    """Zero-pad ``number`` to two digits so that string order matches numeric order."""
    return lpad(number.cast("string"), 2, "0")


def format_hour(ts: Column) -> Column:
    """Format the hour as a string from "00" to "23"."""
    return pad_two_digits(F.hour(ts))


def weekday_name(ts: Column) -> Column:
    """Return the English name of the weekday."""
    return get(lit(list(WEEKDAYS)), weekday(ts.cast("date")))


def first_hour_of_bin(hour: Column, width: int) -> Column:
    """Return the start hour of the bin containing ``hour``, for ``width``-hour bins aligned to midnight."""
    if not 1 <= width <= HOURS_PER_DAY:
        raise ValueError(f"an hour bin is 1 to {HOURS_PER_DAY} hours wide, not {width}")
    return (floor(hour / width) * width).cast("int")


def bin_label(start_hour: Column, width: int) -> Column:
    """Return the label of the bin starting at ``start_hour``, such as "21~24"."""
    return concat(
        start_hour.cast("string"), lit("~"), (start_hour + width).cast("string")
    )


def bin_start(ts: Column, width: int) -> Column:
    """Return the start timestamp of the bin containing ``ts``."""
    midnight = ts.cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=first_hour_of_bin(F.hour(ts), width))


def wall_clock_micros(ts: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00:00."""
    seconds = (ts - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("decimal(20, 6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")

"""Season expressions: time of year on a cyclic scale from 0 to 100, regardless of year.

Timestamps are wall-clock values (`timestamp_ntz`), so nothing depends on the session time zone.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from geoseason.functions.columns import ColumnOrName, as_column, floor_div

# Milliseconds from the first to the last second of a leap year, which maps to season 100.
YEAR_MS = 31_622_399_000
DAYS_IN_LEAP_YEAR = 366
SEASON_PERIOD = 100.0
HALF_SEASON_PERIOD = SEASON_PERIOD / 2
SECONDS_PER_DAY = 86_400


def wall_clock_micros(timestamp: ColumnOrName) -> Column:
    """Return wall-clock microseconds since the Unix epoch, ignoring daylight saving time."""
    elapsed = as_column(timestamp) - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))


def year_ms(timestamp: ColumnOrName) -> Column:
    """Return whole milliseconds since the start of the timestamp's year."""
    timestamp = as_column(timestamp)
    elapsed = timestamp - F.trunc(timestamp.cast("date"), "year").cast("timestamp_ntz")
    return F.call_function("div", elapsed, F.expr("INTERVAL '0.001' SECOND"))


def day_index(timestamp: ColumnOrName) -> Column:
    """Return the zero-based day of the year, from 0 to 365."""
    return F.dayofyear(timestamp) - 1


def season_from_timestamp(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its time of year on the 0-100 scale."""
    return SEASON_PERIOD * year_ms(timestamp) / YEAR_MS


def wrap_season(season: Column) -> Column:
    """Wrap a season value into the range [0, 100)."""
    return F.pmod(season, F.lit(SEASON_PERIOD))


def season_offset(season: ColumnOrName, anchor: ColumnOrName) -> Column:
    """Return the shortest signed offset from `anchor`, from -50 (earlier) to 50 (later)."""
    return (
        wrap_season(as_column(season) - as_column(anchor) + HALF_SEASON_PERIOD)
        - HALF_SEASON_PERIOD
    )


def season_angle(season: ColumnOrName) -> Column:
    """Convert a season to radians, so that a circular mean can be computed from unit vectors."""
    return as_column(season) * (math.tau / SEASON_PERIOD)


def season_from_vector(cosine: ColumnOrName, sine: ColumnOrName) -> Column:
    """Convert a (cosine, sine) vector to a season; the inverse of `season_angle`."""
    return wrap_season(F.atan2(sine, cosine) * (SEASON_PERIOD / math.tau))


def day_label(day: ColumnOrName) -> Column:
    """Format a day index as '7 March', using a non-leap-year calendar."""
    date = F.date_from_unix_date(as_column(day).cast("int"))
    return F.date_format(date, "d MMMM")


def season_label(season: ColumnOrName, *, truncate: bool = False) -> Column:
    """Print a season as '7 March 04:05:09', on the calendar of a common year.

    Milliseconds go to the nearest whole, so a photo's season prints its own clock time. With
    `truncate` they are cut off as in legacy results, which can be a second earlier.
    """
    millis = as_column(season) / SEASON_PERIOD * YEAR_MS
    seconds = floor_div(F.floor(millis if truncate else millis + 0.5), 1000)
    time_of_day = F.format_string(
        " %02d:%02d:%02d",
        floor_div(seconds, 3600) % 24,
        floor_div(seconds, 60) % 60,
        seconds % 60,
    )
    return F.concat(day_label(floor_div(seconds, SECONDS_PER_DAY)), time_of_day)

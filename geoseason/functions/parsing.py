"""Parse fields, numbers and capture times from export text.

Malformed input yields null instead of raising an error. The regexes limit backtracking, so
parsing time is linear in line length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number in ASCII digits, optionally surrounded by whitespace or control characters.
DECIMAL_PATTERN = (
    r"^[\x00-\x20]*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?[\x00-\x20]*+\z"
)
# A camera capture time, yyyy:MM:dd HH:mm:ss. Padding is optional and trailing text is ignored.
CAPTURE_TIME_PATTERN = (
    r"^[ \t]*+(\d{1,4}:\d{1,2}:\d{1,2} ++\d{1,2}:\d{1,2}:\d{1,2})(?!\d)"
)


def split_on_commas(line: Column) -> Column:
    """Split on every comma, without quote handling or trimming, and drop trailing empty fields."""
    return F.split(
        F.when(line.endswith(","), F.rtrim(line, F.lit(","))).otherwise(line), ","
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double; null for literals such as NaN and other notations."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def split_capture_time(text: Column) -> Column:
    """Extract the leading capture time and split it on colons into five parts."""
    return F.split(F.regexp_extract(text, CAPTURE_TIME_PATTERN, 1), ":")


def parse_time_fields(parts: Column) -> Column:
    """Parse `split_capture_time` output into a struct of six integers, without date validation."""
    raw_fields = {
        "year": F.get(parts, 0),
        "month": F.get(parts, 1),
        "day": F.substring_index(F.get(parts, 2), " ", 1),
        "hour": F.substring_index(F.get(parts, 2), " ", -1),
        "minute": F.get(parts, 3),
        "second": F.get(parts, 4),
    }
    fields = [text.cast("int").alias(name) for name, text in raw_fields.items()]
    return F.when(F.size(parts) == 5, F.struct(*fields))


def to_lenient_timestamp(fields: Column) -> Column:
    """Convert a `parse_time_fields` struct to a wall-clock timestamp.

    Hour 24 is treated as hour 0 of the same day. All other out-of-range values roll over, so
    30 February becomes a date in March. Year 0 yields null.
    """
    year_start = F.make_date(fields["year"], F.lit(1), F.lit(1))
    month_start = F.add_months(year_start, fields["month"] - 1).cast("timestamp_ntz")
    hour = F.when(fields["hour"] == 24, 0).otherwise(fields["hour"])
    seconds = (((fields["day"] - 1) * 24 + hour) * 60 + fields["minute"]) * 60 + fields[
        "second"
    ]
    return F.when(fields["year"] > 0, F.timestamp_add("SECOND", seconds, month_start))


def null_if_year_out_of_range(timestamp: Column) -> Column:
    """Return the timestamp if its year is between 1 and 9999, otherwise null."""
    min_ts = F.lit("0001-01-01 00:00:00")
    max_ts = F.lit("9999-12-31 23:59:59")
    return F.when(
        timestamp.between(min_ts.cast("timestamp_ntz"), max_ts.cast("timestamp_ntz")),
        timestamp,
    )


def first_invalid_time_field(fields: Column) -> Column:
    """Return the name of the first out-of-range field in a `parse_time_fields` struct, or null."""
    month_start = F.make_date(fields["year"], fields["month"], F.lit(1))
    return (
        F.when(~fields["month"].between(1, 12), "month")
        .when(~fields["day"].between(1, F.dayofmonth(F.last_day(month_start))), "day")
        .when(fields["hour"] > 23, "hour")
        .when(fields["minute"] > 59, "minute")
        .when(fields["second"] > 59, "second")
    )

"""Parse and validate raw export lines into typed photo records.

Input rows have `line_no` and `line`; other columns pass through. No step shuffles, so all of them
also work on streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoseason.functions import parsing
from geoseason.functions.coordinates import (
    COORDINATE_COLUMNS,
    has_finite_coordinates,
    has_non_zero_coordinates,
    has_in_range_coordinates,
    has_valid_coordinates,
)

FIELDS = ("photo_id", "latitude_text", "longitude_text", "time_text")
# Placeholder capture time for photos that are clustered by location only.
PLACEHOLDER_TIME = "2000-01-01 00:00:00"


def is_header() -> Column:
    """Check whether a line is the header: the first line of its file, regardless of content."""
    return F.col("line_no") == 1


def has_usable_coordinates(*, check_range: bool = True) -> Column:
    """Check that a parsed line has three or four fields and two usable coordinates. Never null."""
    in_bounds = has_in_range_coordinates() if check_range else has_finite_coordinates()
    return F.coalesce(
        F.col("n_fields").isin(3, 4) & has_non_zero_coordinates() & in_bounds,
        F.lit(False),
    )


def has_time() -> Column:
    """Check that the row has a capture time."""
    return F.col("taken_at").isNotNull()


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on parsed columns without re-evaluating the parsing expressions.

    Predicate pushdown moves a plain `where` below the parsing, which is then repeated for every
    reference to a parsed column. A filter on the output of a generator is not pushed down.
    """
    return (
        df.withColumn("kept", F.explode(F.array(condition))).filter("kept").drop("kept")
    )


def skip_header(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file without inspecting it."""
    return lines.filter(~is_header())


def drop_empty_lines(lines: DataFrame) -> DataFrame:
    """Drop zero-length lines. Whitespace-only lines are kept and fail validation later."""
    return lines.filter(F.col("line") != "")


def split_fields(lines: DataFrame) -> DataFrame:
    """Add `n_fields` and the first four fields as raw strings, with null for missing fields."""
    fields = {name: F.get("fields", position) for position, name in enumerate(FIELDS)}
    return (
        lines.withColumn("fields", parsing.split_on_commas(F.col("line")))
        .withColumns({"n_fields": F.size("fields"), **fields})
        .drop("fields")
    )


def coerce_coordinates(df: DataFrame) -> DataFrame:
    """Add `latitude` and `longitude` to split lines, null where the text is not a valid decimal."""
    return df.withColumns(
        {
            axis: parsing.parse_decimal(F.col(f"{axis}_text"))
            for axis in COORDINATE_COLUMNS
        }
    )


def parse_timestamps(df: DataFrame) -> DataFrame:
    """Add the six date-time fields as `written` and a leniently parsed timestamp as `taken_at`."""
    return (
        df.withColumn("pieces", parsing.split_capture_time(F.col("time_text")))
        .withColumn("written", parsing.parse_time_fields(F.col("pieces")))
        .withColumn("taken_at", parsing.to_lenient_timestamp(F.col("written")))
        .withColumn("taken_at", parsing.null_if_year_out_of_range(F.col("taken_at")))
        .drop("pieces")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse all fields of every line without filtering any rows."""
    return parse_timestamps(coerce_coordinates(split_fields(lines)))


def parse_geotagged_photos(lines: DataFrame, *, check_range: bool = True) -> DataFrame:
    """Parse lines and keep those with usable coordinates. `taken_at` is null if unparseable.

    With `check_range=False`, any finite non-zero coordinate is accepted, matching legacy results.
    """
    parsed = coerce_coordinates(split_fields(drop_empty_lines(skip_header(lines))))
    return parse_timestamps(
        filter_without_pushdown(parsed, has_usable_coordinates(check_range=check_range))
    )


def parse_photos_2d(lines: DataFrame, *, check_range: bool = True) -> DataFrame:
    """Parse photos for clustering by location. The time field is ignored."""
    placeholder = F.lit(PLACEHOLDER_TIME).cast("timestamp_ntz")
    return parse_geotagged_photos(lines, check_range=check_range).withColumn(
        "taken_at", placeholder
    )


def parse_photos_3d(lines: DataFrame, *, check_range: bool = True) -> DataFrame:
    """Parse photos for clustering by location and season. Requires a parseable capture time."""
    return filter_without_pushdown(
        parse_geotagged_photos(lines, check_range=check_range), has_time()
    )


def filter_geotagged(photos: DataFrame) -> DataFrame:
    """Keep the typed rows that have valid coordinates."""
    return photos.filter(has_valid_coordinates())


def filter_geotagged_with_time(photos: DataFrame) -> DataFrame:
    """Keep the typed rows that have valid coordinates and a capture time."""
    return photos.filter(has_valid_coordinates() & has_time())

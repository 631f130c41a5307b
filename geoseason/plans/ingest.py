"""Ingestion jobs: individual cleaning stages, exposed for inspection, and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.operators import cleaning, quality
from geoseason.plans.inputs import Inputs
from geoseason.sources.tables import LINE_KEY


def skip_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the first line of each export file."""
    return cleaning.skip_header(Inputs(spark, data_dir).lines()).select(
        *LINE_KEY, "line"
    )


def drop_empty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty lines after the header."""
    return cleaning.drop_empty_lines(skip_header(spark, data_dir))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty line's field count and its first four fields as strings."""
    return cleaning.split_fields(drop_empty_lines(spark, data_dir)).drop("line")


def coerce_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each non-empty line's coordinates to numbers, using 0 (no GPS fix) if unparseable."""
    coerced = cleaning.coerce_coordinates(split_fields(spark, data_dir))
    return coerced.select(*LINE_KEY, *COORDINATE_COLUMNS).fillna(
        0.0, list(COORDINATE_COLUMNS)
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-empty line's raw and leniently parsed timestamp (null if unparseable)."""
    parsed = cleaning.parse_timestamps(split_fields(spark, data_dir))
    return parsed.select(*LINE_KEY, "time_text", "taken_at")


def filter_valid_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines that are valid for clustering by location."""
    return cleaning.parse_photos_2d(Inputs(spark, data_dir).lines()).select(
        *LINE_KEY, "line"
    )


def filter_valid_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines that are valid for clustering by location and season."""
    return cleaning.parse_photos_3d(Inputs(spark, data_dir).lines()).select(
        *LINE_KEY, "line"
    )


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines of each export file pass 2D and 3D validation."""
    return quality.summarise_file_quality(Inputs(spark, data_dir).lines())


def rolled_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find photos whose invalid capture time was silently rolled over by lenient parsing."""
    return quality.find_rolled_over_times(Inputs(spark, data_dir).lines())


def repeated_photo_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate photo IDs in the archive, which clustering would count more than once."""
    return quality.find_duplicate_ids(Inputs(spark, data_dir).table("photos"))

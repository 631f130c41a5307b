"""Data quality reports on the records that cleaning rejects, alters or leaves duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoseason.functions.coordinates import (
    COORDINATE_COLUMNS,
    has_non_zero_coordinates,
    has_in_range_coordinates,
    has_valid_coordinates,
)
from geoseason.functions.parsing import first_invalid_time_field
from geoseason.operators import cleaning
from geoseason.operators.joins import materialised_lookup_join

TIME_REJECT_REASONS = ("no_time", "bad_time")


def add_reject_reason(lines: DataFrame) -> DataFrame:
    """Parse each line and add its rejection `reason`, which is null for a valid dated photo.

    `kept_2d` flags rejected lines that are still usable for spatial clustering.
    """
    reason = (
        F.when(cleaning.is_header(), "header")
        .when(F.col("line") == "", "empty")
        .when(~F.col("n_fields").isin(3, 4), "field_count")
        .when(F.isnull("latitude") | F.isnull("longitude"), "bad_number")
        .when(~has_non_zero_coordinates(), "zero_coordinate")
        .when(~has_in_range_coordinates(), "out_of_range")
        .when(F.col("n_fields") == 3, "no_time")
        .when(~cleaning.has_time(), "bad_time")
    )
    return (
        cleaning.parse_lines(lines)
        .withColumn("reason", reason)
        .withColumn("kept_2d", F.col("reason").isin(*TIME_REJECT_REASONS))
    )


def summarise_file_quality(lines: DataFrame) -> DataFrame:
    """Report per-file line counts, rows kept per mode, and whether a photo was lost as a header."""
    flags = cleaning.parse_lines(lines).select(
        "file_id",
        "photo_id",
        (F.col("line") == "").alias("empty"),
        cleaning.is_header().alias("header"),
        cleaning.has_usable_coordinates().alias("placed"),
        cleaning.has_time().alias("timed"),
    )
    is_valid_2d = F.col("placed") & ~F.col("header")
    return flags.groupBy("file_id").agg(
        F.count("*").alias("n_lines"),
        F.count_if("empty").alias("n_empty"),
        F.count_if(is_valid_2d).alias("kept_2d"),
        F.count_if(is_valid_2d & F.col("timed")).alias("kept_3d"),
        F.count_distinct(F.when(is_valid_2d, F.col("photo_id"))).alias("distinct_ids"),
        F.bool_or(F.col("placed") & F.col("header")).alias("lost_first_line"),
    )


def find_rolled_over_times(lines: DataFrame) -> DataFrame:
    """Return photos whose invalid capture time rolled over when parsed, with the invalid field."""
    photos = cleaning.parse_photos_3d(lines).withColumn(
        "bad_field", first_invalid_time_field(F.col("written"))
    )
    return cleaning.filter_without_pushdown(
        photos, F.col("bad_field").isNotNull()
    ).select("file_id", "line_no", "time_text", "taken_at", "bad_field")


def find_duplicate_ids(photos: DataFrame) -> DataFrame:
    """Return each duplicated id with its counts of rows, distinct versions and valid places."""
    # Most ids are unique, so prefilter by hash to keep the shuffle and the distinct counts small.
    hashed = photos.withColumn("id_hash", F.xxhash64("photo_id"))
    duplicate_hashes = (
        hashed.groupBy("id_hash").count().filter(F.col("count") > 1).select("id_hash")
    )
    return (
        materialised_lookup_join(hashed, duplicate_hashes, ["id_hash"], "left_semi")
        .groupBy("photo_id")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct(F.struct(*COORDINATE_COLUMNS, "taken_at")).alias(
                "versions"
            ),
            F.count_distinct(
                F.when(has_valid_coordinates(), F.struct(*COORDINATE_COLUMNS))
            ).alias("places"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("n") > 1)
    )

"""Deduplicate photo records to their latest version and detect changes against the archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoseason.functions.coordinates import COORDINATE_COLUMNS

VALUE_COLUMNS = (*COORDINATE_COLUMNS, "taken_at")
# Deduplication keeps the version that sorts highest by these columns. Nulls sort lowest.
ARCHIVE_ORDER = ("received_at", "taken_at", *COORDINATE_COLUMNS)
DELIVERY_ORDER = ("received_at", "file_id", "line_no")


def get_latest_versions(photos: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the coordinates and timestamp of each `photo_id`'s latest version by `order_by`.

    Uses an aggregate instead of a window so that hot keys are reduced map-side before the shuffle.
    """
    version = F.struct(*dict.fromkeys([*order_by, *VALUE_COLUMNS]))
    latest = photos.groupBy("photo_id").agg(F.max(version).alias("version"))
    return latest.select("photo_id", *(f"version.{name}" for name in VALUE_COLUMNS))


def detect_changes(archive: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updates that are new or differ from the archive, with an `action` column.

    Both inputs must have one row per `photo_id`.
    """
    existing = archive.select("photo_id", F.struct(*VALUE_COLUMNS).alias("old"))
    old = F.col("old")
    changed = updates.join(existing, "photo_id", "left").filter(
        ~old.eqNullSafe(F.struct(*VALUE_COLUMNS))
    )
    action = F.when(old.isNull(), "inserted").otherwise("updated")
    return changed.select("photo_id", *VALUE_COLUMNS, action.alias("action"))

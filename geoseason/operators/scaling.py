"""Scale latitude, longitude and time of year to a common 0-100 range, and invert the scaling."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.functions.seasons import season_label, season_from_timestamp, year_ms

SCALED_COLUMNS = ("lat_s", "lon_s", "season")
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


@dataclass(frozen=True)
class Bounds:
    """The bounding box of `n` photos, used for min-max scaling. South and west map to 0."""

    lat_min: float = 0.0
    lat_max: float = 0.0
    lon_min: float = 0.0
    lon_max: float = 0.0
    n: int = 0

    @classmethod
    def of(cls, photos: DataFrame) -> "Bounds":
        """Compute the bounds in a single pass."""
        row = coordinate_bounds(photos).first()
        return cls(**row.asDict()) if row else cls()

    def flipped(self) -> "Bounds":
        """Return the bounds for the legacy scale, where north and east map to 0."""
        return Bounds(self.lat_max, self.lat_min, self.lon_max, self.lon_min, self.n)

    def contains(self) -> Column:
        """Return a predicate for coordinates within the bounding box, edges included."""
        within_latitudes = F.col("latitude").between(self.lat_min, self.lat_max)
        return within_latitudes & F.col("longitude").between(self.lon_min, self.lon_max)

    def scale(self, df: DataFrame) -> DataFrame:
        """Add `lat_s` and `lon_s`, without clamping. An axis with zero range scales to 0."""
        return df.withColumns(
            {
                "lat_s": _min_max_scale("latitude", self.lat_min, self.lat_max),
                "lon_s": _min_max_scale("longitude", self.lon_min, self.lon_max),
            }
        )

    def unscale(self, df: DataFrame) -> DataFrame:
        """Add `latitude` and `longitude` by inverting the scaling of `lat_s` and `lon_s`."""
        return df.withColumns(
            {
                "latitude": F.col("lat_s") * (self.lat_max - self.lat_min) / 100
                + self.lat_min,
                "longitude": F.col("lon_s") * (self.lon_max - self.lon_min) / 100
                + self.lon_min,
            }
        )

    def encode(self, photos: DataFrame) -> DataFrame:
        """Add `lat_s`, `lon_s`, `year_ms` and `season` to dated photos."""
        return with_time_of_year(self.scale(photos))

    def decode(self, centres: DataFrame) -> DataFrame:
        """Add `latitude`, `longitude` and a readable `season_label` to scaled centres."""
        return self.unscale(centres).withColumn("season_label", season_label("season"))


def _min_max_scale(axis: str, min_value: float, max_value: float) -> Column:
    return (
        100 * (F.col(axis) - min_value) / (max_value - min_value)
        if min_value != max_value
        else F.lit(0.0)
    )


def with_time_of_year(photos: DataFrame) -> DataFrame:
    """Add `year_ms` and `season`, which give the time of year regardless of the year."""
    return photos.withColumns(
        {"year_ms": year_ms("taken_at"), "season": season_from_timestamp("taken_at")}
    )


def select_seasonal_features(photos: DataFrame) -> DataFrame:
    """Select the features for a seasonal fit from dated photos: coordinates and `season`."""
    return photos.select(
        *COORDINATE_COLUMNS, season_from_timestamp("taken_at").alias("season")
    )


def scale_features(photos: DataFrame, *, compat: bool = False) -> DataFrame:
    """Scale dated photos using their own bounds. With `compat`, use the legacy scale."""
    bounds = Bounds.of(photos)
    return (bounds.flipped() if compat else bounds).encode(photos)


def coordinate_bounds(photos: DataFrame) -> DataFrame:
    """Return one row with the min and max coordinates and count `n`, or no rows for empty input."""
    return photos.agg(
        F.min("latitude").alias("lat_min"),
        F.max("latitude").alias("lat_max"),
        F.min("longitude").alias("lon_min"),
        F.max("longitude").alias("lon_max"),
        F.count("*").alias("n"),
    ).filter(F.col("n") > 0)


def find_extreme_photos(photos: DataFrame) -> DataFrame:
    """Return each compass direction's bound, the count of photos on it, and the first by id."""
    bounds = Bounds.of(photos)
    edges = {
        "north": ("latitude", bounds.lat_max),
        "south": ("latitude", bounds.lat_min),
        "east": ("longitude", bounds.lon_max),
        "west": ("longitude", bounds.lon_min),
    }
    edge_checks = [
        F.struct(
            F.lit(direction).alias("direction"),
            F.lit(bound).alias("bound"),
            (F.col(axis) == bound).alias("touches"),
        )
        for direction, (axis, bound) in edges.items()
    ]
    # This predicate is pushed down to the scan, which skips row groups strictly inside the box.
    boundary_photos = photos.filter(
        F.col("latitude").isin(bounds.lat_min, bounds.lat_max)
        | F.col("longitude").isin(bounds.lon_min, bounds.lon_max)
    )
    return (
        boundary_photos.select(
            "photo_id", *COORDINATE_COLUMNS, F.inline(F.array(*edge_checks))
        )
        .filter("touches")
        .groupBy("direction", "bound")
        .agg(
            F.count("*").alias("n_at_bound"),
            F.min(F.struct("photo_id", *COORDINATE_COLUMNS)).alias("photo"),
        )
        .select("direction", "bound", "n_at_bound", "photo.*")
    )


def estimate_robust_bounds(photos: DataFrame, tail_fraction: float = 0.01) -> DataFrame:
    """Return exact bounds per axis, and approximate ones trimming `tail_fraction` from each end."""
    axis_stats = [
        F.struct(
            F.lit(axis).alias("axis"),
            F.count("*").alias("n"),
            F.min(axis).alias("min_value"),
            F.max(axis).alias("max_value"),
            F.percentile_approx(
                axis, [tail_fraction, 1 - tail_fraction], QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        for axis in COORDINATE_COLUMNS
    ]
    return (
        photos.agg(F.array(*axis_stats).alias("axes"))
        .select(F.inline("axes"))
        .filter(F.col("n") > 0)
        .withColumns({"low": F.get("quantiles", 0), "high": F.get("quantiles", 1)})
        .drop("quantiles")
    )

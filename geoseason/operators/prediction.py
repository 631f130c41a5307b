"""Predict a label or a time of year from position."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoseason.functions.chance import DEFAULT_SEED, uniform
from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.functions.grid import Grid
from geoseason.functions.seasons import (
    season_angle,
    season_from_timestamp,
    season_from_vector,
)
from geoseason.operators.joins import materialised_lookup_join, lookup_join
from geoseason.operators.nearest_many import assign_nearest_at_scale
from geoseason.sources.scratch import materialise, materialise_with_count

HOLD_OUT_BUCKETS = 4096
# Grid resolutions in cells per degree, from regional to street level. Each divides the next.
SEASON_LEVELS = (1 / 4, 4, 64, 1024)
# Weight of the parent cell's estimate as a prior, expressed as a pseudo-count of places.
SEASON_PRIOR_PLACES = 1.0
# Vectors are summed as fixed-point integers at this scale, so leave-one-out subtraction is exact.
VECTOR_SCALE = 1_000_000
VOTE_COLUMNS = ("voters", "cosine", "sine")


def split_train_test(
    points: DataFrame, test_fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `role`: 'unlabelled', 'test' for a random fraction of labelled points, else 'train'.

    Points are hashed into buckets by `point_id`. The cutoff is derived from the actual bucket
    counts, so small inputs also get close to the requested fraction.
    """
    bucket = F.floor(uniform(seed, "point_id") * HOLD_OUT_BUCKETS)
    bucket_counts = sorted(
        points.filter(F.isnotnull("cluster_id")).groupBy(bucket).count().collect()
    )
    remaining = test_fraction * sum(count for _, count in bucket_counts)
    cutoff = 0
    for bucket_id, count in bucket_counts:
        if remaining <= count / 2:
            break
        remaining = remaining - count
        cutoff = bucket_id + 1
    role = F.when(F.isnull("cluster_id"), "unlabelled").when(bucket < cutoff, "test")
    return points.withColumn("role", role.otherwise("train"))


def fit_label_prototypes(train_df: DataFrame, cell_m: float = 1500.0) -> DataFrame:
    """Fit one prototype per grid cell: its most frequent `cluster_id` at that label's centroid.

    Majority voting suppresses label noise that a nearest-neighbour classifier would reproduce.
    """
    votes = train_df.groupBy(
        Grid(cell_m).cell(COORDINATE_COLUMNS).alias("cell"), "cluster_id"
    ).agg(
        F.count("*").alias("votes"),
        *(F.avg(axis).alias(axis) for axis in COORDINATE_COLUMNS),
    )
    prototype = F.min_by(
        F.struct("cluster_id", *COORDINATE_COLUMNS),
        F.struct(-F.col("votes"), "cluster_id"),
    )
    return votes.groupBy("cell").agg(prototype.alias("winner")).select("winner.*")


def predict_labels(points: DataFrame, prototypes: DataFrame) -> DataFrame:
    """Add `predicted_id`, the label of the nearest prototype, or null if there are none."""
    prototypes, prototype_count = materialise_with_count(prototypes)
    if not prototype_count:
        return points.withColumn("predicted_id", F.lit(None).cast("long"))
    nested_points = points.select(F.struct("*").alias("point"), *COORDINATE_COLUMNS)
    matched = assign_nearest_at_scale(nested_points, prototypes, count=prototype_count)
    return matched.select("point.*", F.col("cluster_id").alias("predicted_id"))


def predict_seasons(photos: DataFrame) -> DataFrame:
    """Return `n_dated`, `n_undated` and a leave-one-out `predicted_season` for each place.

    Each place with dated photos contributes one vote, the mean of its seasons as unit vectors. The
    estimate starts from the global mean and is refined at each finer grid level, using the parent
    cell's estimate as a prior, so cells with more votes have more influence. The place's own vote
    is excluded at every level.
    """
    places = materialise(_place_votes(photos)).withColumn(
        "cell", _cell(SEASON_LEVELS[-1])
    )
    with_totals = materialised_lookup_join(
        places, _aggregate_votes_by_level(places), ["cell"]
    )

    def leave_one_out_sum(level: int, name: str) -> Column:
        return F.col(f"{name}_{level}") - F.col(name)

    estimate = dict.fromkeys(("cosine", "sine"), F.lit(0.0))
    for level in range(len(SEASON_LEVELS) + 1):
        weight = leave_one_out_sum(level, "voters") + SEASON_PRIOR_PLACES
        estimate = {
            name: (leave_one_out_sum(level, name) + SEASON_PRIOR_PLACES * prior)
            / weight
            for name, prior in estimate.items()
        }
    season = F.when(leave_one_out_sum(0, "voters") > 0, season_from_vector(**estimate))
    return with_totals.select(
        *COORDINATE_COLUMNS, "n_dated", "n_undated", season.alias("predicted_season")
    )


def _place_votes(photos: DataFrame) -> DataFrame:
    """Return dated and undated photo counts per place, and `VOTE_COLUMNS` (0 if none are dated)."""
    angle = season_angle(season_from_timestamp("taken_at"))

    def fixed_point_mean(component: Column) -> Column:
        return F.coalesce(F.floor(F.avg(F.floor(component * VECTOR_SCALE))), F.lit(0))

    return photos.groupBy(*COORDINATE_COLUMNS).agg(
        F.count("taken_at").alias("n_dated"),
        F.count_if(F.isnull("taken_at")).alias("n_undated"),
        F.least(F.count("taken_at"), F.lit(1)).alias("voters"),
        fixed_point_mean(F.cos(angle)).alias("cosine"),
        fixed_point_mean(F.sin(angle)).alias("sine"),
    )


def _cell(cells_per_degree: float) -> Column:
    lat_cell, lon_cell = (
        F.floor(F.col(axis) * cells_per_degree) for axis in COORDINATE_COLUMNS
    )
    return lat_cell * 2**32 + lon_cell


def _aggregate_votes_by_level(places: DataFrame) -> DataFrame:
    """Return each finest-level cell with its vote totals at every level, where 0 is global."""

    def add_level_suffix(totals: DataFrame, level: int) -> DataFrame:
        return totals.withColumnsRenamed(
            {name: f"{name}_{level}" for name in VOTE_COLUMNS}
        )

    vote_sums = [F.sum(name).alias(name) for name in VOTE_COLUMNS]
    min_coords = [F.min(axis).alias(axis) for axis in COORDINATE_COLUMNS]
    cells = materialise(places.groupBy("cell").agg(*vote_sums, *min_coords))
    global_totals = cells.agg(*vote_sums).first()
    with_totals = cells.withColumns(
        {f"{name}_0": F.lit(global_totals[name]).cast("long") for name in VOTE_COLUMNS}
    )
    for level, cells_per_degree in enumerate(SEASON_LEVELS[:-1], start=1):
        totals = cells.groupBy(_cell(cells_per_degree).alias("enclosing")).agg(
            *vote_sums
        )
        keyed = with_totals.withColumn("enclosing", _cell(cells_per_degree))
        with_totals = lookup_join(
            keyed, add_level_suffix(totals, level), ["enclosing"]
        ).drop("enclosing")
    return add_level_suffix(with_totals, len(SEASON_LEVELS)).drop(*COORDINATE_COLUMNS)

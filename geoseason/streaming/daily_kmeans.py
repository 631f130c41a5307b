"""Sequential k-means that updates the centres with the photos received each day."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.operators import cleaning
from geoseason.operators.kmeans import KMeans, ClusterStats
from geoseason.operators.places import count_places
from geoseason.operators.spaces import Centres
from geoseason.sources.scratch import cached
from geoseason.sources.stored_table import VersionedTable
from geoseason.sources.tables import create_small_table
from geoseason.streaming.base import ForeachBatchJob

HISTORY_DDL = (
    "day date, cluster_id bigint, latitude double, longitude double, weight bigint"
)
PLACES_DDL = "day date, latitude double, longitude double, n bigint"


@dataclass(frozen=True)
class WeightedCentre:
    """A cluster centre, weighted by the number of photos assigned to it so far."""

    latitude: float
    longitude: float
    weight: int = 0

    def joined_by(self, stats: ClusterStats) -> "WeightedCentre":
        """Return the centre with the photos in `stats` added to its running mean."""
        weight = self.weight + stats.weight
        latitude_sum, longitude_sum = stats.sums
        return WeightedCentre(
            (self.weight * self.latitude + latitude_sum) / weight,
            (self.weight * self.longitude + longitude_sum) / weight,
            weight,
        )


WeightedCentres = dict[int, WeightedCentre]


class DailyKMeans(ForeachBatchJob):
    """Update the centres from each day's export lines and store a daily snapshot.

    Photos are assigned to the centres as of the start of their day. Counts by day and location are
    also stored, so that later days can be recomputed when a batch contains data for an earlier
    day. The history is therefore independent of batch size and order.
    """

    def __init__(self, spark: SparkSession, folder: str, start: Centres):
        super().__init__(spark, folder)
        self.initial = {
            cluster_id: WeightedCentre(*position)
            for cluster_id, position in start.items()
        }
        self.history = VersionedTable(
            spark, f"{folder}/history", HISTORY_DDL, ["day", "cluster_id"]
        )
        self.places = VersionedTable(
            spark, f"{folder}/places", PLACES_DDL, bucket_by="day"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        day = F.col("received_at").cast("date").alias("day")
        return cleaning.parse_photos_2d(stream_df).select(day, *COORDINATE_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            count_places(batch_df, "day").sortWithinPartitions("day")
        ) as new_places_df:
            self.places.append(new_places_df, batch_id)
            batch_days = {
                row.day for row in new_places_df.select("day").distinct().collect()
            }
            history = (
                self._replayed(new_places_df, batch_days, batch_id)
                if batch_days
                else {}
            )
        rows = [
            (day, cluster_id, centre.latitude, centre.longitude, centre.weight)
            for day, centres in history.items()
            for cluster_id, centre in centres.items()
        ]
        self.history.upsert(
            create_small_table(self.spark, rows, HISTORY_DDL).coalesce(1), batch_id
        )

    def result(self) -> DataFrame:
        return self.history.read()

    def _replayed(
        self, new_places_df: DataFrame, batch_days: set[date], batch_id: int
    ) -> dict[date, WeightedCentres]:
        """Recompute the end-of-day centres for the batch's earliest day and every later day."""
        first_day = min(batch_days)
        history_df = self.history.read(batch_id)
        stored_days = {row.day for row in history_df.select("day").distinct().collect()}
        previous_day = max(
            (day for day in stored_days if day < first_day), default=None
        )
        snapshots: dict[date, WeightedCentres] = {}
        for day, cluster_id, *centre in history_df.filter(
            F.col("day").isin(previous_day, first_day)
        ).collect():
            snapshots.setdefault(day, {})[cluster_id] = WeightedCentre(*centre)

        # The first day's starting centres are unchanged, so only its new photos need to be added.
        start_centres = snapshots.get(previous_day, self.initial)
        centres = _update_centres_for_day(
            start_centres,
            snapshots.get(first_day, start_centres),
            new_places_df,
            first_day,
        )
        history = {first_day: centres}
        for day in sorted(day for day in batch_days | stored_days if day > first_day):
            day_filter_df = create_small_table(self.spark, [(day,)], "day date")
            places_df = (
                self.places.read(matching=day_filter_df)
                if day in stored_days
                else new_places_df
            )
            history[day] = centres = _update_centres_for_day(
                centres, centres, places_df, day
            )
        return history


def _update_centres_for_day(
    start_centres: WeightedCentres,
    current_centres: WeightedCentres,
    places_df: DataFrame,
    day: date,
) -> WeightedCentres:
    """Assign the day's locations to the nearest of `start_centres` and update `current_centres`."""
    positions = {
        cluster_id: (centre.latitude, centre.longitude)
        for cluster_id, centre in start_centres.items()
    }
    cluster_stats = KMeans(weight="n").tally(
        places_df.filter(F.col("day") == day), positions
    )
    updated = {
        stats.cluster_id: current_centres[stats.cluster_id].joined_by(stats)
        for stats in cluster_stats
    }
    return current_centres | updated

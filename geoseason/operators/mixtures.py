"""Soft clustering of hotspots with mixture models fitted by expectation-maximisation (EM)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoseason.functions.chance import DEFAULT_SEED
from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.functions.seasons import (
    DAYS_IN_LEAP_YEAR,
    season_angle,
    season_from_timestamp,
    season_from_vector,
)
from geoseason.kernels.mixture import Mixture, expectation_step, features
from geoseason.operators.kmeans import DEFAULT_K
from geoseason.operators.nearest import CentreTrees
from geoseason.operators.places import count_places
from geoseason.operators.seeding import oversampled
from geoseason.operators.spaces import FLAT_MAP
from geoseason.sources.scratch import cached
from geoseason.sources.tables import create_small_table

# Iterations per round of successive halving: restarts share scans, then the worse half is dropped.
STEPS_PER_TEMPERATURE = 5
# Initial share of a background component spanning all photos, so outliers do not widen the others.
BACKGROUND_SHARE = 0.01

MIXTURE_DDL = (
    "component int, weight double, latitude double, longitude double, var_lat double, "
    "var_lon double, cov double, season_pull array<double>, kappa double, n bigint, total bigint, "
    "log_density double"
)


@dataclass(frozen=True)
class MixtureState:
    """A mixture and its E-step results: feature sums, component sizes and mean log density."""

    mixture: Mixture
    sums: np.ndarray
    sizes: np.ndarray
    log_density: float


@dataclass(frozen=True)
class HotspotMixtureEstimator:
    """Fits a mixture model of photo hotspots.

    Attributes:
        components: The number of components.
        min_variance: The minimum variance in any direction, in square degrees. It keeps a
            component from collapsing onto a single heavily photographed location.
        tolerance: The fit stops when the mean log density improves by less than this.
        max_steps: The maximum number of iterations.
        restarts: The number of random initialisations; the best one is kept.
        seed: The random seed for initialisation.
    """

    components: int = DEFAULT_K
    min_variance: float = 1e-4
    tolerance: float = 1e-3
    max_steps: int = 40
    restarts: int = 8
    seed: int = DEFAULT_SEED

    def by_place(self, photos: DataFrame) -> DataFrame:
        """Fit a Gaussian mixture to latitude and longitude in degrees.

        Each row has a component's weight, mean and covariance, and the number `n` of photos for
        which it is the most likely component. `total` and `log_density` describe all photos under
        the returned mixture.
        """
        return self._fit(count_places(photos)).drop("season_pull", "kappa")

    def by_place_and_season(self, photos: DataFrame) -> DataFrame:
        """Fit dated photos as in `by_place`, adding a von Mises season to each component.

        `season` is its mode, `kappa` its concentration and `season_spread_days` its circular
        standard deviation. The density is per square degree and radian of the year.
        """
        with_angle = photos.withColumn(
            "angle", season_angle(season_from_timestamp("taken_at"))
        )
        cosine = F.get("season_pull", 0)
        sine = F.get("season_pull", 1)
        std_days = (
            F.sqrt(F.abs(2 * F.log(F.hypot(cosine, sine))))
            * DAYS_IN_LEAP_YEAR
            / (2 * np.pi)
        )
        return (
            self._fit(count_places(with_angle, "angle"))
            .withColumns(
                {
                    "season": season_from_vector(cosine, sine),
                    "season_spread_days": std_days,
                }
            )
            .drop("season_pull")
        )

    def _fit(self, weighted_points: DataFrame) -> DataFrame:
        """Fit a mixture to a DataFrame of coordinate columns followed by a weight column."""
        with cached(weighted_points) as points:
            if not (active_sums := self._starts(points)):
                return create_small_table(points.sparkSession, [], MIXTURE_DDL)
            prev_log_density = -np.inf
            for step in range(1, self.max_steps + 1):
                mixtures = [
                    Mixture.from_sums(sums, self.min_variance) for sums in active_sums
                ]
                states = _scan(points, mixtures)
                states.sort(key=lambda state: -round(state.log_density, 9))
                if (
                    len(states) == 1
                    and states[0].log_density - prev_log_density < self.tolerance
                ):
                    break
                if step % STEPS_PER_TEMPERATURE == 0:
                    del states[(len(states) + 1) // 2 :]
                active_sums, prev_log_density = [
                    state.sums for state in states
                ], states[0].log_density
        return _mixture_to_dataframe(points.sparkSession, states[0])

    def _starts(self, points: DataFrame) -> list[np.ndarray]:
        """Return each restart's initial feature sums by randomly grouping well-spread candidates."""
        with cached(
            points.groupBy(*COORDINATE_COLUMNS).agg(F.sum("n").alias("n"))
        ) as places:
            if not (candidates := oversampled(places, self.components, self.seed)):
                return []
        x, y, *angles, n = map(F.col, points.columns)
        angle_terms = [trig_fn(angle) for angle in angles for trig_fn in (F.cos, F.sin)]
        sums = (
            F.sum(n * term)
            for term in (F.lit(1.0), x, y, x * x, x * y, y * y, *angle_terms)
        )
        members = CentreTrees(FLAT_MAP, [candidates]).match_all(points)
        candidate_sums = np.array(sorted(members.groupBy("slot").agg(*sums).collect()))[
            :, 1:
        ]
        weights = candidate_sums[:, 0]
        rng = np.random.default_rng(abs(self.seed))
        centroids = candidate_sums[:, 1:3] / weights[:, None]
        return [
            self._random_shares(centroids, weights, rng) @ candidate_sums
            for _ in range(self.restarts)
        ]

    def _random_shares(
        self, places: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Return random initial responsibilities, using k-means++ style seeding.

        Each place is assigned to its nearest seed, plus a small share to background component 0.
        """
        min_distances = np.full(len(places), 720.0)
        labels = np.zeros(len(places), dtype=int)
        for component in range(1, self.components):
            if not min_distances.any():
                break
            seed_point = places[
                rng.choice(
                    len(places), p=weights * min_distances / (weights @ min_distances)
                )
            ]
            seed_distances = np.linalg.norm(places - seed_point, axis=1)
            labels[seed_distances < min_distances] = component
            min_distances = np.minimum(min_distances, seed_distances)
        responsibilities = (labels == np.arange(self.components)[:, None]).astype(float)
        # Random shares break symmetry: EM could never separate component 0 from an identical one.
        responsibilities[0] += BACKGROUND_SHARE * rng.exponential(size=len(places))
        return responsibilities


def _scan(points: DataFrame, mixtures: list[Mixture]) -> list[MixtureState]:
    """Run one E-step for every mixture in a single scan."""
    models = np.array([mixture.coefficients() for mixture in mixtures])
    num_mixtures, num_components, num_features = models.shape
    stat_cols = ["n", "log_density", *(f"sum_{index}" for index in range(num_features))]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_mixtures, num_components, len(stat_cols)))
        for batch in batches:
            *coordinates, weights = map(np.asarray, batch.columns)
            feature_matrix = features(np.column_stack(coordinates))
            for total, coefficients in zip(totals, models, strict=True):
                sums, sizes, log_density = expectation_step(
                    coefficients, feature_matrix, weights
                )
                total += np.column_stack([sizes, log_density, sums])
        columns = totals.reshape(-1, len(stat_cols)).T
        yield pa.record_batch(
            [np.arange(num_mixtures * num_components), *columns],
            ["component", *stat_cols],
        )

    ddl = ", ".join(["component bigint", *(f"{name} double" for name in stat_cols)])
    totals_df = (
        points.mapInArrow(aggregate_partition, ddl).groupBy("component").sum(*stat_cols)
    )
    totals = np.array(sorted(totals_df.collect())).reshape(
        num_mixtures, num_components, -1
    )
    return [
        MixtureState(
            mixture,
            total[:, 3:],
            total[:, 1].astype(int),
            total[:, 2].sum() / total[:, 1].sum(),
        )
        for mixture, total in zip(mixtures, totals, strict=True)
    ]


def _mixture_to_dataframe(spark: SparkSession, state: MixtureState) -> DataFrame:
    mixture = state.mixture
    sizes = state.sizes
    log_density = state.log_density
    columns = (
        range(len(sizes)),
        mixture.weight,
        *mixture.mean.T,
        *mixture.covariance[:, [0, 1, 0], [0, 1, 1]].T,
        mixture.season_pull.tolist(),
        mixture.kappa,
        sizes,
    )
    rows = [(*row, sizes.sum(), log_density) for row in zip(*columns, strict=True)]
    return create_small_table(spark, rows, MIXTURE_DDL)

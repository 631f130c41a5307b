"""Tests for mixture models against reference densities and predictions against held-out data."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoseason.operators import prediction
from geoseason.operators.mixtures import HotspotMixtureEstimator
from geoseason.plans import features, learning
from tests import brute_force
from tests.brute_force import get_coordinates

DATED_DDL = "latitude double, longitude double, taken_at timestamp_ntz"


def log_weighted_densities(photos, components):
    """Return log weighted Gaussian densities, one column per (weight, mean, covariance) component."""
    columns = []
    for weight, mean, covariance in components:
        offsets = photos - mean
        mahalanobis_sq = (offsets @ np.linalg.inv(covariance) * offsets).sum(axis=1)
        peak_density = weight / (2 * np.pi * np.sqrt(np.linalg.det(covariance)))
        columns.append(np.log(peak_density) - mahalanobis_sq / 2)
    return np.column_stack(columns)


def to_gaussian_components(rows):
    return [
        (row.weight, row[2:4], [[row.var_lat, row.cov], [row.cov, row.var_lon]])
        for row in rows
    ]


def mean_log_density(scores):
    return np.logaddexp.reduce(scores, axis=1).mean()


def season_error(a, b):
    return np.minimum(abs(a - b), 100 - abs(a - b))


def test_mixture_log_density_is_correct_and_beats_supplied_centres(data, members):
    rows = learning.gaussian_hotspots(data.spark, data.data_dir).collect()
    photos = get_coordinates(members)
    components = to_gaussian_components(rows)
    assert [row.component for row in rows] == list(range(16))
    assert sum(row.weight for row in rows) == pytest.approx(1)
    assert (
        min(np.linalg.eigvalsh(covariance).min() for *_, covariance in components)
        >= 1e-4
    )
    scores = log_weighted_densities(photos, components)
    assert [row.n for row in rows] == list(
        np.bincount(scores.argmax(axis=1), minlength=16)
    )
    assert rows[0].log_density == pytest.approx(mean_log_density(scores), abs=1e-6)

    groups = [get_coordinates(group) for _, group in members.groupby("cluster_id")]
    baseline = [
        (
            len(group) / len(photos),
            group.mean(axis=0),
            np.cov(group.T, ddof=0) + 1e-4 * np.eye(2),
        )
        for group in groups
    ]
    assert rows[0].log_density > mean_log_density(
        log_weighted_densities(photos, baseline)
    )


def test_seasonal_mixture_log_density_is_correct_and_beats_uniform_seasons(data):
    rows = learning.seasonal_mixture_3d(data.spark, data.data_dir).collect()
    photos = features.scale_features(data.spark, data.data_dir).toArrow().to_pandas()
    spatial_scores = log_weighted_densities(
        get_coordinates(photos), to_gaussian_components(rows)
    )
    kappa, peak_season = np.array([(row.kappa, row.season) for row in rows]).T
    year_offsets = (photos.season.to_numpy()[:, None] - peak_season) / 100
    scores = (
        spatial_scores
        + kappa * np.cos(2 * np.pi * year_offsets)
        - np.log(2 * np.pi * np.i0(kappa))
    )
    assert [row.n for row in rows] == list(
        np.bincount(scores.argmax(axis=1), minlength=16)
    )
    assert rows[0].log_density == pytest.approx(mean_log_density(scores), abs=1e-6)
    assert rows[0].log_density > mean_log_density(spatial_scores - np.log(2 * np.pi))


def test_mixture_is_valid_for_single_place(table):
    rows = HotspotMixtureEstimator().by_place(table([(60.0, 25.0)] * 3)).collect()
    assert len(rows) == 16 and sum(row.n for row in rows) == 3
    assert rows[0].log_density == pytest.approx(-np.log(2 * np.pi * 1e-4), abs=1e-4)


def test_seasonal_mixture_recovers_seasons_across_year_boundary(table):
    rng = np.random.default_rng(0)
    true_components = {
        (68.0, 25.0): (datetime(2019, 1, 1), 8),
        (40.0, 3.0): (datetime(2019, 7, 3), 30),
    }
    photos = [
        (*rng.normal(place, 0.1), peak + timedelta(days=rng.normal(0, std_days)))
        for place, (peak, std_days) in true_components.items()
        for _ in range(1500)
    ]
    mixture_df = HotspotMixtureEstimator(components=2).by_place_and_season(
        table(photos, DATED_DDL)
    )
    summer, winter = mixture_df.orderBy("latitude").collect()
    assert season_error(winter.season, 0) < 0.5 and season_error(summer.season, 50) < 1
    assert (winter.season_spread_days, summer.season_spread_days) == pytest.approx(
        (8, 30), rel=0.1
    )
    assert (winter.n, summer.n) == (1500, 1500)


@pytest.mark.usefixtures("either_strategy")
def test_held_out_label_accuracy_is_comparable_to_nearest_neighbour(data):
    predictions = learning.predict_point_labels(data.spark, data.data_dir)
    points = predictions.join(
        data.table("labelled_points").drop("cluster_id"), "point_id"
    ).toPandas()
    points = points.sort_values("point_id")
    train = points[points.role == "train"]
    test = points[points.role == "test"]
    assert ((points.role == "unlabelled") == points.cluster_id.isna()).all()
    assert len(test) / (len(train) + len(test)) == pytest.approx(0.2, abs=0.01)
    assert set(points.predicted_id) <= set(train.cluster_id)
    assert points.groupby(["latitude", "longitude"]).predicted_id.nunique().max() == 1
    nearest = brute_force.metres(get_coordinates(test), get_coordinates(train)).argmin(
        axis=1
    )
    baseline_accuracy = (train.cluster_id.to_numpy()[nearest] == test.cluster_id).mean()
    assert (test.predicted_id == test.cluster_id).mean() >= baseline_accuracy - 0.02


def test_prediction_is_null_without_training_labels(table):
    ddl = "point_id bigint, cluster_id bigint, latitude double, longitude double"
    points = prediction.split_train_test(table([(1, None, 5.0, 5.0)], ddl))
    row = prediction.predict_labels(
        points, prediction.fit_label_prototypes(points.limit(0))
    ).first()
    assert (row.role, row.predicted_id) == ("unlabelled", None)


@pytest.mark.usefixtures("either_strategy")
def test_predicted_seasons_beat_best_constant_baseline(spark, medium_dir):
    predictions = learning.predict_place_season(spark, medium_dir)
    photos = features.scale_features(spark, medium_dir).join(
        predictions, ["latitude", "longitude"]
    )
    rows = photos.select("season", "predicted_season", "n_dated").collect()
    season, predicted_season, n_dated = np.transpose(rows)

    def mean_error(predicted):
        return np.average(season_error(season, predicted), weights=1 / n_dated)

    assert 0 <= predicted_season.min() and predicted_season.max() < 100
    assert mean_error(predicted_season) < 0.8 * min(
        map(mean_error, np.arange(0, 100, 0.25))
    )


def test_season_prediction_does_not_leak_own_timestamps(table):
    other_photos = [
        (60.0001, 25.0, datetime(2020, 4, 1)),
        (10.0, 10.0, datetime(2020, 9, 1)),
    ]

    def predict_with_timestamps(*timestamps):
        photos = table(
            [*other_photos, *((60.0, 25.0, taken_at) for taken_at in timestamps)],
            DATED_DDL,
        )
        return prediction.predict_seasons(photos).where(F.col("latitude") == 60).first()

    dated = predict_with_timestamps(datetime(2020, 1, 5), datetime(2021, 12, 1))
    undated = predict_with_timestamps(None)
    assert (
        dated.predicted_season == undated.predicted_season == pytest.approx(25, abs=2)
    )
    assert (dated.n_dated, dated.n_undated, undated.n_dated, undated.n_undated) == (
        2,
        0,
        0,
        1,
    )


def test_season_prediction_is_null_for_only_dated_place(table):
    photos = table([(60.0, 25.0, datetime(2020, 7, 2)), (10.0, 10.0, None)], DATED_DDL)
    predictions = prediction.predict_seasons(photos).select(
        "latitude", "predicted_season"
    )
    assert dict(predictions.collect()) == {60: None, 10: pytest.approx(50, abs=0.01)}

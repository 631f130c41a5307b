"""Tests for random sampling: sample size, bias and reproducibility."""

from collections import Counter

import pytest
from geoseason.plans import features, sampling
from geoseason.sources.tables import PHOTO_COLUMNS


def test_photos_are_sampled_without_replacement(data):
    photo_counts = Counter(map(tuple, data.photos().select(*PHOTO_COLUMNS).collect()))
    sample = sampling.sample_photos(data.spark, data.data_dir).collect()
    assert sorted(row.draw for row in sample) == list(range(16))
    assert {row.total for row in sample} == {photo_counts.total()}
    assert Counter(row[1:-1] for row in sample) <= photo_counts


def test_stratified_sample_has_up_to_100_weighted_rows_per_hotspot(data, members):
    sample = sampling.sample_per_hotspot(data.spark, data.data_dir).toPandas()
    columns = ["cluster_id", "photo_id", "latitude", "longitude"]
    sampled, population = (
        Counter(map(tuple, pdf[columns].values)) for pdf in (sample, members)
    )
    assert sampled <= population
    for cluster_id, size in members.cluster_id.value_counts().items():
        stratum = sample[sample.cluster_id == cluster_id]
        assert sorted(stratum.draw) == list(range(min(size, 100)))
        assert set(stratum.n) == {size} and stratum.weight.sum() == pytest.approx(size)


def test_2d_seeds_are_distinct_photo_locations(data, members):
    locations = set(zip(members.latitude, members.longitude, strict=True))
    seeds = sampling.seed_centroids_2d(data.spark, data.data_dir).collect()
    assert sorted(row.cluster_id for row in seeds) == list(range(16))
    assert len({row[1:3] for row in seeds} & locations) == 16
    assert {row.places for row in seeds} == {len(locations)}


def test_3d_seeds_use_observed_locations_and_seasons(data):
    points = features.scale_features(data.spark, data.data_dir).collect()
    seeds = sampling.seed_centroids_3d(data.spark, data.data_dir).collect()
    assert sorted(row.cluster_id for row in seeds) == list(range(16))
    assert (
        len({row[1:3] for row in seeds} & {(row.lat_s, row.lon_s) for row in points})
        == 16
    )
    assert {row.season for row in seeds} <= {row.season for row in points}
    assert {row.places for row in seeds} == {len({row[1:3] for row in points})}

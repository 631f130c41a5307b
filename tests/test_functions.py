"""Tests for calendar, distance, grid and scaling expressions."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoseason.functions import seasons
from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.functions.distance import metres_between, seasonal_distance
from geoseason.functions.grid import Grid
from geoseason.operators.neighbours import MOST_CELLS_IN_REACH
from geoseason.operators.scaling import Bounds, scale_features
from tests import brute_force


@pytest.mark.parametrize(
    ("time", "seconds", "season", "label"),
    [
        (datetime(2017, 1, 1), 0, 0, "1 January 00:00:00"),
        (datetime(2017, 4, 26, 2, 30), 9_945_000, 31.449227, "26 April 02:30:00"),
        (datetime(2017, 6, 5, 22, 19, 9), 13_472_349, 42.603817, "5 June 22:19:09"),
        (
            datetime(2017, 12, 31, 23, 59, 59),
            31_535_999,
            99.726776,
            "31 December 23:59:59",
        ),
        (datetime(2016, 2, 29, 12), 5_140_800, 16.256831, "1 March 12:00:00"),
        (datetime(2016, 12, 31, 23, 59, 59), 31_622_399, 100, "1 January 23:59:59"),
        (datetime(1958, 1, 2), 86_400, 0.273224, "2 January 00:00:00"),
    ],
)
def test_converts_timestamp_to_time_of_year(table, time, seconds, season, label):
    season_col = seasons.season_from_timestamp("time")
    result_df = table([(time,)], "time timestamp_ntz").select(
        seasons.year_ms("time"), season_col, seasons.season_label(season_col)
    )
    assert tuple(result_df.first()) == (
        seconds * 1000,
        pytest.approx(season, abs=1e-6),
        label,
    )


def test_truncated_label_can_be_one_second_early(table):
    season_df = table([(100 * 999.7 / seasons.YEAR_MS,)], "season double")
    labels = (
        seasons.season_label("season", truncate=truncate) for truncate in (False, True)
    )
    assert tuple(season_df.select(*labels).first()) == (
        "1 January 00:00:01",
        "1 January 00:00:00",
    )


@pytest.mark.parametrize(
    ("distance", "origin", "target", "expected"),
    [
        (metres_between, (60, 25), (61, 25), 111_194.926645),
        (metres_between, (60, 25), (60, 26), 55_597.463322),
        (metres_between, (10, 179.5), (10, -179.5), 39_312_519.682011),
        (seasonal_distance, (0, 0, 0), (3, 4, 12), 13),
        (seasonal_distance, (10, 10, 99), (10, 10, 1), 2),
    ],
)
def test_distances_are_correct_and_symmetric(spark, distance, origin, target, expected):
    a = tuple(map(F.lit, origin))
    b = tuple(map(F.lit, target))
    forward, reverse = spark.range(1).select(distance(a, b), distance(b, a)).first()
    assert forward == reverse == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize(
    ("middle", "spread"),
    [((0, 0), (0.03, 0.03)), ((70, -179.9), (0.03, 0.1)), ((-89.98, 0), (0.02, 180))],
)
def test_grid_cover_includes_cell_of_every_place_within_radius(table, middle, spread):
    points = middle + np.random.default_rng(0).uniform(-1, 1, (400, 2)) * spread
    grid = Grid(1000)
    cover_df = grid.cover(
        table(points.tolist()), COORDINATE_COLUMNS, COORDINATE_COLUMNS, 1000, "near"
    )
    rows = (
        cover_df.groupBy(*COORDINATE_COLUMNS, grid.cell(COORDINATE_COLUMNS))
        .agg(F.collect_set("near"))
        .collect()
    )
    places = [row[:2] for row in rows]
    for i, j in np.argwhere(brute_force.metres(places, places) <= 1000):
        assert rows[j][2] in rows[i][3]
    assert max(len(row[3]) for row in rows) <= MOST_CELLS_IN_REACH


def test_scaling_has_south_west_origin_and_is_invertible(table):
    photos = table([(-10.0, 20.0), (30.0, 25.0), (0.5, 40.0)])
    bounds = Bounds.of(photos)
    for scaler, expected in ((bounds, 0), (bounds.flipped(), 100)):
        scaled = scaler.scale(photos).select("lat_s", "lon_s")
        assert tuple(scaled.first()) == (expected, expected)
        assert np.allclose(
            scaler.unscale(scaled).select(*COORDINATE_COLUMNS).collect(),
            photos.collect(),
        )


def test_legacy_scaling_flips_coordinates_but_not_season(table):
    photos = table([(1.0, 1.0), (2.0, 2.0)]).withColumn(
        "taken_at", F.expr("TIMESTAMP_NTZ '2020'")
    )
    scaled = scale_features(photos, compat=True).select("lat_s", "lon_s", "season")
    assert scaled.collect() == [(100, 100, 0), (0, 0, 0)]


def test_constant_axis_scales_to_zero(table):
    photos = table([(60.0, 20.0), (60.0, 30.0)])
    scaled = Bounds.of(photos).scale(photos).select("lat_s", "lon_s")
    assert sorted(scaled.collect()) == [(0, 0), (0, 100)]

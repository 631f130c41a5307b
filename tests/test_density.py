"""Tests for density clustering with dense grid cells and links near the distance threshold."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from geoseason.functions.distance import METRES_PER_DEGREE
from geoseason.operators import linking
from geoseason.operators.density import density_hotspots, photo_events
from tests import brute_force
from tests.comparison import assert_same_rows

DATED_DDL = "latitude double, longitude double, taken_at timestamp_ntz"
MIDNIGHT = datetime(2021, 3, 14)


@pytest.fixture(params=["comparing points", "halving boxes"])
def either_way_to_link(request, monkeypatch):
    if request.param == "halving boxes":
        monkeypatch.setattr(linking, "FEW_POINTS", 3)


def make_blobs(
    seed: int, origin: tuple, spacing_m: float, radius_m: float
) -> np.ndarray:
    """Generate circular clusters on a rotated lattice, plus uniform noise points."""
    rng = np.random.default_rng(seed)
    lattice = (
        np.add.outer(np.arange(4), 1j * np.arange(4)).ravel() * spacing_m * np.exp(0.6j)
    )
    offsets = np.sqrt(rng.random((16, 40))) * np.exp(2j * np.pi * rng.random((16, 40)))
    noise = (rng.uniform(-4, 6, 30) + 1j * rng.uniform(-4, 6, 30)) * spacing_m
    degrees = (
        np.append(lattice[:, None] + offsets * radius_m, noise) / METRES_PER_DEGREE
    )
    return origin + np.column_stack(
        [degrees.real, degrees.imag / np.cos(np.radians(origin[0]))]
    )


@pytest.mark.usefixtures("either_way_to_link")
@pytest.mark.parametrize("middle", [(-0.004, -0.003), (89.97, 0.0)])
def test_hotspots_match_brute_force(table, middle):
    photos = make_blobs(1, middle, spacing_m=290, radius_m=55)
    photos = np.vstack([photos, photos[-1:].repeat(19, 0), photos[-2:-1].repeat(18, 0)])
    places, counts = np.unique(photos, axis=0, return_counts=True)
    distances = brute_force.metres(places, places)
    core_mask = (distances <= 200) @ counts >= 20
    labels = brute_force.components((distances <= 200) & core_mask & core_mask[:, None])
    core_distances = np.where(core_mask, distances, np.inf)
    expected = [
        (
            (
                *place,
                int(count),
                "core" if is_core else "border",
                *places[labels[dists.argmin()]],
            )
            if dists.min() <= 200
            else (*place, int(count), "noise", None, None)
        )
        for place, count, is_core, dists in zip(
            places, counts, core_mask, core_distances, strict=True
        )
    ]
    assert 2 < len(set(labels[core_mask])) < 16
    assert_same_rows(density_hotspots(table(photos.tolist())).collect(), expected)


@pytest.mark.usefixtures("either_way_to_link")
def test_events_match_brute_force(table):
    places = make_blobs(2, (60.0, 25.0), spacing_m=675, radius_m=100)
    seconds = np.random.default_rng(2).permutation(14_000)[: len(places)]
    adjacency = (brute_force.metres(places, places) <= 500) & (
        abs(seconds - seconds[:, None]) <= 3600
    )
    labels = brute_force.components(adjacency)
    times = [MIDNIGHT + timedelta(seconds=int(second)) for second in seconds]
    expected = []
    for members in (np.flatnonzero(labels == label) for label in set(labels)):
        first = members[seconds[members].argmin()]
        last = members[seconds[members].argmax()]
        if len(members) >= 10:
            centroid = places[members].mean(axis=0)
            expected.append(
                (times[first], *places[first], times[last], len(members), *centroid)
            )
    assert 2 < len(expected) < 16
    photos = table(
        [(*place, time) for place, time in zip(places, times, strict=True)], DATED_DDL
    )
    assert_same_rows(photo_events(photos).collect(), expected)


@pytest.mark.parametrize(("extra_microseconds", "events"), [(0, 1), (1, 0)])
def test_links_photos_at_most_one_wall_clock_hour_apart(
    table, extra_microseconds, events
):
    gap = timedelta(hours=1, microseconds=extra_microseconds)
    photos = table([(40.0, -74.0, MIDNIGHT + i * gap) for i in range(10)], DATED_DDL)
    assert photo_events(photos).count() == events

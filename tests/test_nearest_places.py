"""Tests for nearest-neighbour search across tile boundaries. All coordinates are synthetic."""

from collections import Counter

import numpy as np
import pytest

from geoseason import limits
from geoseason.operators import cleaning
from geoseason.operators.nearest_places import find_nearest_neighbours
from geoseason.operators.places import count_places
from tests import brute_force
from tests.comparison import assert_same_rows

TOWN_POINTS = np.random.default_rng(0).normal((50, 8), 0.01, (600, 2)).tolist()
LAYOUTS = {
    "town and strays": [
        *TOWN_POINTS,
        (-40.0, 170.0),
        (90.0, 1.0),
        (90.0, -179.0),
        (50.0, 9.0),
    ],
    "lattice of ties": [
        (1 + row / 64, 1 + col / 64) for row in range(20) for col in range(20)
    ],
    "within millimetres": [(10 + step * 1e-9, 20.0) for step in range(200)],
    "fewer than asked for": TOWN_POINTS[:4],
    "one place": TOWN_POINTS[:1],
}


@pytest.fixture(params=[40, 2000], ids=["tiny tiles", "roomy tiles"])
def several_tiles(request, spark):
    spark.conf.set(limits.ROWS_PER_SHARD.setting, request.param)
    yield
    spark.conf.unset(limits.ROWS_PER_SHARD.setting)


def brute_force_neighbours(photos: list, k: int) -> list[tuple]:
    photo_counts = Counter(map(tuple, photos))
    places, rows = list(photo_counts), []
    for place, distances in zip(
        places, brute_force.metres(places, places), strict=True
    ):
        pairs = zip(places, distances.tolist(), strict=True)
        candidates = sorted(
            (int(dist * 1000 + 0.5), other, dist)
            for other, dist in pairs
            if other != place
        )
        for rank, (_, neighbour, dist) in enumerate(candidates[:k], 1):
            rows.append((*place, rank, *neighbour, dist, photo_counts[neighbour]))
    return rows


@pytest.mark.usefixtures("several_tiles")
@pytest.mark.parametrize("layout", LAYOUTS)
def test_neighbours_match_brute_force_with_ties_duplicates_and_invalid_rows(
    table, layout
):
    photos = LAYOUTS[layout] + LAYOUTS[layout][::3]
    invalid_rows = [
        (None, 8.0),
        (50.0, None),
        (float("nan"), 8.0),
        (0.0, 8.0),
        (91.0, 8.0),
    ]
    places = count_places(cleaning.filter_geotagged(table(photos + invalid_rows)))
    assert_same_rows(
        find_nearest_neighbours(places).collect(), brute_force_neighbours(photos, 10)
    )


def test_neighbour_pairs_are_not_materialised(spark, table):
    neighbours_df = find_nearest_neighbours(count_places(table(TOWN_POINTS)))
    materialised_count = sum(
        spark.read.parquet(file).count() for file in neighbours_df.inputFiles()
    )
    assert materialised_count <= 2 * len(
        TOWN_POINTS
    ) and neighbours_df.count() == 10 * len(TOWN_POINTS)

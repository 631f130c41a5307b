"""End-to-end tests for the hotspot jobs, from export files to result files."""

from pathlib import Path

import numpy as np
import pytest

from geoseason import cli
from geoseason.operators import cleaning
from geoseason.operators.scaling import select_seasonal_features
from geoseason.sources.tables import read_table


@pytest.fixture(scope="module")
def places(spark, small_dir) -> np.ndarray:
    photos = cleaning.parse_photos_2d(read_table(spark, small_dir, "photo_lines"))
    return np.array(photos.select("latitude", "longitude").collect())


@pytest.fixture(scope="module")
def dated(spark, small_dir) -> np.ndarray:
    photos = cleaning.parse_photos_3d(read_table(spark, small_dir, "photo_lines"))
    return np.array(select_seasonal_features(photos).collect())


def scale_to_photo_bounds(photos: np.ndarray, rows) -> np.ndarray:
    low = np.r_[photos.min(axis=0)[:2], 0]
    high = np.r_[photos.max(axis=0)[:2], 100]
    return 100 * (np.array(rows) - low) / (high - low)


def read_csv_fields(path: Path) -> list[list[str]]:
    return [line.split(",") for line in path.read_text().splitlines()]


def test_no_header_option_keeps_first_line(spark, tmp_path):
    (tmp_path / "in.csv").write_text("id,1,2,2017:03:07 04:05:09\n")
    cli.main(
        ["hotspots", str(tmp_path / "in.csv"), str(tmp_path / "out"), "--no-header"]
    )
    assert read_csv_fields(tmp_path / "out") == [["1.0", "2.0", "7 March 04:05:09"]]

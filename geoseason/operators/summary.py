"""Summarise photos as a small set of weighted points (a coreset) for approximate clustering.

Spark aggregates the photos per grid cell. The driver then partitions the cells by repeatedly
bisecting the partition with the largest sum of squared errors (SSE). If that partition is a single
cell, another scan subdivides it on a finer grid. Each scan returns a bounded number of cells, and
individual photos are never shuffled.
"""

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoseason.functions.chance import DEFAULT_SEED, uniform
from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.kernels.weighted import WeightedPoints
from geoseason.operators.joins import lookup_join
from geoseason.sources.tables import create_small_table

SUMMARY_SIZE = 1000
# Cells start one degree wide, and each scan increases the resolution per axis by this factor.
GRID_REFINEMENT_FACTOR = 16
# Cell indices still fit in a bigint at this resolution.
MAX_CELLS_PER_DEGREE = GRID_REFINEMENT_FACTOR**13
CELL_COLUMNS = ["latitude_cell", "longitude_cell"]
CELL_DDL = "latitude_cell bigint, longitude_cell bigint"


@dataclass(frozen=True)
class Summary:
    """Representative points for spatial partitions of photos, weighted by photo count.

    Attributes:
        means: The mean position of each partition, which best preserves clustering cost.
        sample: One randomly chosen location per partition, forming a stratified sample.
    """

    means: WeightedPoints
    sample: WeightedPoints

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the means as a DataFrame of `latitude`, `longitude` and `weight`."""
        rows = np.column_stack([self.means.positions, self.means.weights]).tolist()
        return create_small_table(
            spark, rows, "latitude double, longitude double, weight double"
        )


def summarise(
    photos: DataFrame, size: int = SUMMARY_SIZE, seed: int = DEFAULT_SEED
) -> Summary:
    """Summarise photos as `size` compact partitions, or one per distinct location if fewer."""
    photos = photos.select(*COORDINATE_COLUMNS)
    cells_per_degree = 1
    cells = _collect_cell_totals(photos, cells_per_degree, seed)
    while True:
        partitions, coarse_indices = _partition_cells(cells, size)
        coarse = cells.iloc[coarse_indices]
        coarse = coarse[coarse.per_degree == cells_per_degree]
        if coarse.empty or cells_per_degree == MAX_CELLS_PER_DEGREE:
            return _build_summary(cells, partitions, seed)
        keys = create_small_table(
            photos.sparkSession, coarse[CELL_COLUMNS].to_numpy().tolist(), CELL_DDL
        )
        matched = lookup_join(
            _add_cell_columns(photos, cells_per_degree),
            keys,
            CELL_COLUMNS,
            "left_semi",
            len(coarse),
        )
        cells_per_degree *= GRID_REFINEMENT_FACTOR
        refined = _collect_cell_totals(matched, cells_per_degree, seed)
        cells = pd.concat([cells.drop(coarse.index), refined], ignore_index=True)


def _add_cell_columns(photos: DataFrame, cells_per_degree: int) -> DataFrame:
    return photos.withColumns(
        {
            f"{axis}_cell": F.floor(F.col(axis) * cells_per_degree)
            for axis in COORDINATE_COLUMNS
        }
    )


def _collect_cell_totals(
    photos: DataFrame, cells_per_degree: int, seed: int
) -> pd.DataFrame:
    aggregates = [F.count("*").alias("n")]
    for axis in COORDINATE_COLUMNS:
        aggregates += [
            F.least(F.greatest(F.avg(axis), F.min(axis)), F.max(axis)).alias(axis),
            F.var_pop(axis).alias(f"{axis}_variance"),
            F.min_by(axis, uniform(seed, *COORDINATE_COLUMNS)).alias(f"{axis}_drawn"),
            (F.min(axis) < F.max(axis)).alias(f"{axis}_varies"),
        ]
    cells = (
        _add_cell_columns(photos, cells_per_degree)
        .groupBy(*CELL_COLUMNS)
        .agg(*aggregates)
        .toArrow()
        .to_pandas()
    )
    return cells.sort_values(CELL_COLUMNS, ignore_index=True).assign(
        per_degree=cells_per_degree
    )


def _get_axis_values(cells: pd.DataFrame, suffix: str = "") -> np.ndarray:
    return cells[[axis + suffix for axis in COORDINATE_COLUMNS]].to_numpy()


def _partition_cells(
    cells: pd.DataFrame, size: int
) -> tuple[list[np.ndarray], list[int]]:
    """Return each partition's cell indices, and the cells that need a finer grid to be split."""
    points = WeightedPoints(_get_axis_values(cells), cells.n.to_numpy(float))
    variances = _get_axis_values(cells, "_variance")
    splittable = _get_axis_values(cells, "_varies").any(axis=1)
    heap, single_cells = [], []

    def push_partition(indices: np.ndarray) -> None:
        sse, split_mask = _compute_sse_and_split(points[indices], variances[indices])
        heapq.heappush(heap, (-sse, indices[0], indices, split_mask))

    if len(cells):
        push_partition(np.arange(len(cells)))
    while heap and len(heap) + len(single_cells) < size:
        *_, indices, split_mask = heapq.heappop(heap)
        if split_mask.any():
            push_partition(indices[split_mask])
            push_partition(indices[~split_mask])
        else:
            single_cells.append(indices)
    partitions = single_cells + [indices for *_, indices, _ in heap]
    coarse_indices = [indices[0] for indices in single_cells if splittable[indices[0]]]
    return sorted(partitions, key=min), coarse_indices


def _compute_sse_and_split(
    cells: WeightedPoints, variances: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return a partition's SSE and a mask of the cells above its mean on the split axis.

    The split axis is the one with the larger variance. Both sides of the split are non-empty
    unless the partition has only one cell.
    """
    centroid = cells.mean()
    offsets = cells.positions - centroid
    axis_scales = (1, np.cos(np.radians(centroid[0])) ** 2)
    axis_offsets = offsets[:, (cells.weights @ offsets**2 * axis_scales).argmax()]
    split_mask = (axis_offsets > axis_offsets.min()) & (
        (axis_offsets > 0) | (axis_offsets == axis_offsets.max())
    )
    return cells.weights @ (offsets**2 + variances) @ axis_scales, split_mask


def _build_summary(
    cells: pd.DataFrame, partitions: list[np.ndarray], seed: int
) -> Summary:
    points = WeightedPoints(_get_axis_values(cells), cells.n.to_numpy(float))
    sampling_keys = (
        np.random.default_rng(abs(seed)).exponential(size=len(cells)) / points.weights
    )
    sampled = _get_axis_values(cells, "_drawn")[
        [indices[sampling_keys[indices].argmin()] for indices in partitions]
    ]
    means = np.array([points[indices].mean() for indices in partitions]).reshape(-1, 2)
    weights = np.array([points.weights[indices].sum() for indices in partitions])
    return Summary(WeightedPoints(means, weights), WeightedPoints(sampled, weights))

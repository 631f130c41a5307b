"""Tests that joins and searches return the same rows with broadcasting, salting or tiling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoseason.operators.components import connected_components
from geoseason.operators.joins import HotKeySalter, lookup_join
from geoseason.operators.nearest_many import assign_nearest_at_scale
from geoseason.sources.tables import SCHEMAS
from tests import brute_force
from tests.comparison import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are duplicates with key 0 and some keys are null."""
    key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 50 != 1, F.col("id") % 100 + 1
    )
    return spark.range(0, 1500, numPartitions=32).select(
        key.alias("key"), (key * 2).alias("value")
    )


@pytest.mark.usefixtures("either_strategy")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(120).select(
        (F.col("id") % 60).alias("key"), F.col("id").alias("name")
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert_same_rows(joined_df.collect(), skewed.join(lookup_df, "key", how).collect())


@pytest.mark.usefixtures("tight_limits")
def test_salting_spreads_duplicate_hot_key_rows_across_shards(skewed):
    shard_sizes = (
        HotKeySalter(skewed, ["key"])
        .deal(skewed)
        .filter("key = 0")
        .groupBy("shard")
        .count()
        .collect()
    )
    assert sum(size for _, size in shard_sizes) == 500
    assert max(size for _, size in shard_sizes) < 125


@pytest.mark.usefixtures("either_strategy")
def test_assign_nearest_at_scale_matches_brute_force_at_any_distance(table):
    rng = np.random.default_rng(3)
    dense_centres = rng.normal((60, 25), 0.5, (300, 2))
    centres = np.vstack([dense_centres, [(60.0, 25.0)] * 150, [(89.9, 170.0)]])
    outliers = rng.uniform((-90, -180), (90, 180), (100, 2))
    points = np.vstack(
        [rng.normal((60, 25), 0.7, (300, 2)), outliers, [(60.0, 25.0)] * 200]
    )
    centre_rows = [
        (cluster_id, *centre) for cluster_id, centre in enumerate(centres.tolist())
    ]
    assigned_df = assign_nearest_at_scale(
        table(points.tolist()), table(centre_rows[::-1], SCHEMAS["fine_centres"])
    )
    nearest = brute_force.metres(points, centres).argmin(axis=1)
    expected = [
        (*point, *centre_rows[index])
        for point, index in zip(points, nearest, strict=True)
    ]
    assert_same_rows(assigned_df.collect(), expected)


def test_assign_nearest_at_scale_returns_no_rows_without_centres(table):
    assigned_df = assign_nearest_at_scale(
        table([(1.0, 2.0)]), table([], SCHEMAS["fine_centres"])
    )
    assert assigned_df.select("cluster_id").isEmpty()


@pytest.mark.usefixtures("either_strategy")
def test_connected_components_handles_long_chains(table):
    edges = [(node, node + 2) for node in range(-100, 300)] + [
        (900, 901),
        (901, 900),
        (950, 950),
    ]
    labels = connected_components(table(edges, "a bigint, b bigint")).collect()
    chain_labels = [(node, -100 + node % 2) for node in range(-100, 302)]
    assert sorted(labels) == [*chain_labels, (900, 900), (901, 900), (950, 950)]


@pytest.mark.usefixtures("tight_limits")
def test_connected_components_deduplicates_labels_across_tasks(table):
    star_edges = table([(0, node) for node in range(1, 100)], "a bigint, b bigint")
    assert sorted(connected_components(star_edges).collect()) == [
        (node, 0) for node in range(100)
    ]

"""Check that jobs produce the same results after executor loss."""

import numpy as np
import pytest

from geoseason.operators import neighbours
from geoseason.operators.kmeans import FitState, KMeans
from geoseason.plans import density, density_sql
from geoseason.plans.inputs import Inputs
from geoseason.sources.scratch import materialise_measured
from tests.comparison import assert_matches_sql


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as Spark does when their executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_kmeans_recovers_from_executor_loss_after_each_iteration(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    kmeans = KMeans(weight="n")
    with kmeans.prepared(inputs.places()) as places:
        baseline = kmeans.fit(places, inputs.centres_2d())
        for fit in kmeans.steps(places, FitState(inputs.centres_2d())):
            simulate_executor_loss(spark)
    assert (fit.sizes, fit.iterations) == (baseline.sizes, baseline.iterations)
    assert np.allclose(
        list(fit.centres.values()), list(baseline.centres.values()), rtol=1e-12
    )


@pytest.mark.usefixtures("either_strategy")
def test_density_peaks_recovers_from_executor_loss_after_each_write(
    spark, odd_dir, monkeypatch
):
    def materialise_then_lose_executor(df, **metrics):
        result = materialise_measured(df, **metrics)
        simulate_executor_loss(spark)
        return result

    monkeypatch.setattr(
        neighbours, "materialise_measured", materialise_then_lose_executor
    )
    assert_matches_sql(
        density.density_peaks(spark, odd_dir), density_sql.DENSITY_PEAKS, odd_dir
    )

"""Check that physical plans keep the properties needed to scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoseason.operators import cleaning
from geoseason.operators.nearest import SLOTS_PER_METHOD, CentreSets
from geoseason.operators.scaling import scale_features
from geoseason.operators.spaces import FLAT_MAP, SEASONAL
from geoseason.plans.catalogue import JOBS
from geoseason.plans.inputs import Inputs

# The JVM does not JIT-compile methods larger than this, which makes a scan about 100 times slower.
HUGE_METHOD_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["filter_valid_3d", "scale_features", "nearest_centroid_2d", "nearest_centroid_3d"],
)
def test_row_wise_jobs_have_no_shuffle_join_or_python_udf(
    spark, small_dir, plan_of, name
):
    assert not re.search("Exchange|Join|Python", plan_of(JOBS[name](spark, small_dir)))


def test_parsing_splits_each_line_once(spark, small_dir, plan_of):
    photos = cleaning.parse_photos_3d(Inputs(spark, small_dir).lines())
    assert (
        plan_of(photos.select("latitude", "longitude", "taken_at")).count("rtrim(") == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(JOBS["cluster_members_2d"](spark, small_dir), "formatted")
    assert "ReadSchema: struct<latitude:double,longitude:double>" in plan
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(longitude,180.0\)", plan)


def test_hotspot_ranking_applies_window_group_limit_before_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(JOBS["representative_photos"](spark, small_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("space", [FLAT_MAP, SEASONAL])
@pytest.mark.parametrize("k", [SLOTS_PER_METHOD, 24, 28, 64])
def test_centroid_assignment_codegen_stays_under_jit_limit(
    spark, small_dir, plan_of, space, k
):
    points = scale_features(Inputs(spark, small_dir).dated_photos()).select(*space.axes)
    centroids = {
        cluster_id: (float(cluster_id),) * len(space.axes) for cluster_id in range(k)
    }
    centroid_sets = CentreSets(space, [centroids])
    mean_exprs = (
        F.avg(F.expr(sql)) for sql in space.averaged(*centroid_sets.matched_terms())
    )
    means_df = centroid_sets.match_all(points).groupBy("slot").agg(*mean_exprs)
    means_df.collect()
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(means_df, "codegen"))
    assert 0 < max(map(int, method_sizes)) < HUGE_METHOD_LIMIT

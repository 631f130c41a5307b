"""Jobs that choose k, compare initialisations and evaluate cluster separation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoseason.functions.columns import weighted_mean
from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.operators import evaluation, selection
from geoseason.operators.bisecting import fit_bisecting_kmeans
from geoseason.operators.growth import grow_centres
from geoseason.operators.kmeans import DEFAULT_K
from geoseason.operators.nearest import assign, collect_centre_sets
from geoseason.operators.scaling import Bounds
from geoseason.operators.seasonal_model import SEASONAL_KMEANS
from geoseason.operators.spaces import FLAT_MAP, SEASONAL, Centres, Space
from geoseason.plans.fitting import BY_PLACE
from geoseason.plans.inputs import Inputs


def elbow_curve_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted cost for each supplied initialisation, to choose k by the elbow method."""
    inputs = Inputs(spark, data_dir)
    initial_centres = collect_centre_sets(
        inputs.table("start_sets"), "set_id", FLAT_MAP
    )
    with BY_PLACE.prepared(inputs.places()) as places:
        return selection.compute_cost_curve(BY_PLACE, places, initial_centres)


def best_of_restarts_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest-cost seasonal fit across the supplied 16-centre initialisations."""
    inputs = Inputs(spark, data_dir)
    bounds = Bounds.of(inputs.dated_photos())
    initial_centres = _get_restart_centres(
        bounds.scale(inputs.table("start_sets")), SEASONAL
    )
    with SEASONAL_KMEANS.prepared(bounds.encode(inputs.dated_photos())) as points:
        best_fit_df = bounds.decode(
            selection.select_best_fit(SEASONAL_KMEANS, points, initial_centres)
        )
    return best_fit_df.select(
        "cluster_id",
        *COORDINATE_COLUMNS,
        "season",
        "season_label",
        "n",
        "set_id",
        "cost"
    )


def restart_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between the fits from the supplied 16-centre initialisations."""
    inputs = Inputs(spark, data_dir)
    with BY_PLACE.prepared(inputs.places()) as places:
        fits = BY_PLACE.fit_starts(
            places, _get_restart_centres(inputs.table("start_sets"), FLAT_MAP)
        )
    return selection.compare_clusterings(
        inputs.photos(), {set_id: fit.centres for set_id, fit in fits.items()}
    )


def choose_k_automatically(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit spatial hotspots with an automatically chosen `k`, and report it with the silhouette."""
    inputs = Inputs(spark, data_dir)
    with BY_PLACE.prepared(inputs.places()) as places:
        fit = BY_PLACE.fit(places, grow_centres(places))
    scores_df = evaluation.silhouette(assign(inputs.photos(), fit.centres, FLAT_MAP))
    (silhouette,) = scores_df.agg(weighted_mean("silhouette")).first()
    summary_columns = {
        "k": F.lit(len(fit.centres)),
        "silhouette": F.lit(silhouette).cast("double"),
    }
    return BY_PLACE.table(spark, fit).drop("shift").withColumns(summary_columns)


def bisecting_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hotspot hierarchy with bisecting k-means, covering every k up to 16."""
    return fit_bisecting_kmeans(Inputs(spark, data_dir).photos())


def cluster_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotspot's scatter and most overlapping hotspot, with the Davies-Bouldin index."""
    inputs = Inputs(spark, data_dir)
    return evaluation.compute_davies_bouldin(inputs.in_hotspots(inputs.photos()))


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hotspot's mean silhouette score."""
    inputs = Inputs(spark, data_dir)
    return evaluation.silhouette(inputs.in_hotspots(inputs.photos()))


def _get_restart_centres(start_sets: DataFrame, space: Space) -> dict[int, Centres]:
    centre_sets = collect_centre_sets(start_sets, "set_id", space)
    return {
        set_id: centres
        for set_id, centres in centre_sets.items()
        if len(centres) == DEFAULT_K
    }

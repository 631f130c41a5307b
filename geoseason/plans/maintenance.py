"""Jobs that persist state between runs: checkpoints, models, the archive and quarantined lines."""

from collections.abc import Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoseason.functions.coordinates import COORDINATE_COLUMNS
from geoseason.operators import cleaning, quality, versions
from geoseason.operators.kmeans import FitState, KMeans
from geoseason.operators.scaling import Bounds, select_seasonal_features
from geoseason.operators.seasonal_model import SEASONAL_KMEANS, SeasonalModel
from geoseason.operators.spaces import Centres
from geoseason.plans.inputs import Inputs
from geoseason.sources.results import write_centres
from geoseason.sources.scratch import cached, materialise, scratch_path, scratch_scope
from geoseason.sources.stored_table import VersionedTable
from geoseason.sources.tables import LINE_KEY, LINE_KEY_DDL, PHOTO_COLUMNS, PHOTO_DDL


def fit_resumably(
    lines: DataFrame,
    start: Centres,
    checkpoint_dir: str,
    output_path: str,
    kmeans: KMeans = SEASONAL_KMEANS,
    stop_after: int | None = None,
) -> SeasonalModel:
    """Fit seasonal hotspots to export lines, checkpointing the model after every iteration.

    Each call resumes from the latest checkpoint in `checkpoint_dir` and runs at most `stop_after`
    more iterations. The centroids file is written once the fit has finished.
    """
    spark = lines.sparkSession
    model = SeasonalModel.load(spark, checkpoint_dir)
    if model is None or not kmeans.finished(model.fit):
        with cached(
            select_seasonal_features(cleaning.parse_photos_3d(lines))
        ) as photos:
            model = model or SeasonalModel(Bounds.of(photos), FitState(start))
            for state in islice(
                kmeans.steps(model.bounds.scale(photos), model.fit), stop_after
            ):
                model = SeasonalModel(model.bounds, state)
                model.save(spark, checkpoint_dir)
    if kmeans.finished(model.fit):
        write_centres(model.centres(spark), output_path)
    return model


def score_lines(
    lines: DataFrame, model_dir: str, key: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Assign each dated photo line, identified by its `key` columns, to a saved model's cluster."""
    scored = _load_model(lines.sparkSession, model_dir).score(
        cleaning.parse_photos_3d(lines)
    )
    return scored.select(*key, "photo_id", "cluster_id", "distance", "outside_bounds")


def _load_model(spark: SparkSession, folder: str) -> SeasonalModel:
    if (model := SeasonalModel.load(spark, folder)) is None:
        raise FileNotFoundError(f"No saved model in {folder}.")
    return model


class PhotoArchive:
    """A versioned table holding the latest record for each photo.

    A merge reads only the buckets containing the incoming IDs and writes only the changed rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        ddl = f"{PHOTO_DDL}, action string, version bigint"
        self.table = VersionedTable(
            spark, folder, ddl, ["photo_id"], bucket_by="photo_id"
        )

    def create(self, photos: DataFrame) -> None:
        """Initialise the archive from typed, unvalidated photos. Do nothing if it already exists."""
        if self.table.version() is None:
            latest = versions.get_latest_versions(
                cleaning.filter_geotagged(photos), versions.ARCHIVE_ORDER
            )
            self._store(latest.withColumn("action", F.lit("inserted")))

    def merge(self, lines: DataFrame) -> None:
        """Upsert the valid photos from export lines. An interrupted merge is safe to rerun."""
        updates = versions.get_latest_versions(
            cleaning.parse_geotagged_photos(lines), versions.DELIVERY_ORDER
        )
        with scratch_scope(lines.sparkSession):
            updates, footprint = self.table.stage(updates)
            existing = self.table.read(
                matching=updates.select("photo_id"), footprint=footprint
            )
            self._store(versions.detect_changes(existing, updates))

    def read(self) -> DataFrame:
        """Return the latest record for each photo, with the `action` applied by the last merge."""
        is_latest_version = F.col("version") == F.lit(self.table.version())
        action = F.when(is_latest_version, F.col("action")).otherwise("unchanged")
        return self.table.read().select(*PHOTO_COLUMNS, action.alias("action"))

    def _store(self, changes: DataFrame) -> None:
        version = (self.table.version() or 0) + 1
        self.table.upsert(
            changes.withColumn("version", F.lit(version).cast("long")), version
        )


class RefreshOutput:
    """The outputs of a refresh: a centroids file and each photo's old and new cluster assignment."""

    def __init__(self, spark: SparkSession, folder: str):
        ddl = f"{PHOTO_DDL}, old_cluster_id bigint, cluster_id bigint"
        self.members = VersionedTable(spark, f"{folder}/members", ddl)
        self.centres_path = f"{folder}/hotspots.csv"

    def turnover(self) -> DataFrame:
        """Count each cluster's previous (`n_before`), current (`n`) and retained (`n_stayed`) photos."""
        transitions = (
            self.members.read().groupBy("old_cluster_id", "cluster_id").count()
        )
        retained_expr = "if(old_cluster_id = cluster_id, count, 0L)"
        old_row = "old_cluster_id, count, 0L, 0L"
        new_row = f"cluster_id, 0L, count, {retained_expr}"
        count_columns = ("n_before", "n", "n_stayed")
        unpivoted = transitions.selectExpr(f"stack(2, {old_row}, {new_row})").toDF(
            "cluster_id", *count_columns
        )
        return unpivoted.groupBy("cluster_id").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )


def refresh(
    archive: PhotoArchive, lines: DataFrame, model_dir: str, output: RefreshOutput
) -> DataFrame:
    """Merge export lines into the archive, refit the saved seasonal model and publish the results.

    The new model is saved last, so an interrupted refresh leaves the old model in use and is safe
    to rerun. The old model is also kept if there are no dated photos. Returns one row per old
    centroid with its new position (null if it was dropped), its `turnover` counts, and the fit's
    `iterations` and `converged` values.
    """
    spark = lines.sparkSession
    old_model = _load_model(spark, model_dir)
    archive.merge(lines)
    with scratch_scope(spark):
        photos = materialise(
            cleaning.filter_geotagged_with_time(archive.read()).select(*PHOTO_COLUMNS)
        )
        new_model = old_model.refit(photos)
        old_assignments = old_model.score(photos).select(
            *PHOTO_COLUMNS, F.col("cluster_id").alias("old_cluster_id")
        )
        output.members.replace(new_model.score(old_assignments))
    write_centres(new_model.centres(spark), output.centres_path)
    if new_model.fit.centres:
        new_model.save(spark, model_dir)

    new_centroids = new_model.centres(spark).select(
        "cluster_id", *COORDINATE_COLUMNS, "season", "season_label"
    )
    old_ids = (
        old_model.centres(spark)
        .select("cluster_id")
        .filter(F.lit(bool(new_model.fit.centres)))
    )
    report = old_ids.join(new_centroids, "cluster_id", "left").join(
        output.turnover(), "cluster_id", "left"
    )
    convergence_columns = {
        "iterations": F.lit(new_model.fit.iterations),
        "converged": F.lit(new_model.fit.converged),
    }
    return report.fillna(0, ["n_before", "n", "n_stayed"]).withColumns(
        convergence_columns
    )


class IngestTables:
    """Output tables for an ingested batch: valid dated photos, and rejected lines with a reason."""

    def __init__(self, spark: SparkSession, folder: str):
        quarantine_ddl = f"{LINE_KEY_DDL}, line string, reason string, kept_2d boolean"
        self.photos = VersionedTable(
            spark, f"{folder}/photos", f"{LINE_KEY_DDL}, {PHOTO_DDL}"
        )
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine", quarantine_ddl)

    def sort(self, lines: DataFrame) -> None:
        """Route each line to exactly one of the photos and quarantine tables."""
        validated = quality.add_reject_reason(lines)
        self.photos.replace(
            cleaning.filter_without_pushdown(validated, F.isnull("reason"))
        )
        self.quarantine.replace(
            cleaning.filter_without_pushdown(validated, F.isnotnull("reason"))
        )


def hotspots_3d_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seasonal hotspots to the export lines, stopping after two iterations and then resuming."""
    inputs = Inputs(spark, data_dir)
    folder = scratch_path(spark, "resume")
    fit_args = (
        inputs.lines(),
        inputs.centres_3d(),
        f"{folder}/state",
        f"{folder}/hotspots.csv",
    )
    fit_resumably(*fit_args, stop_after=2)
    centroids = fit_resumably(*fit_args).centres(spark)
    return centroids.select(
        "cluster_id",
        *COORDINATE_COLUMNS,
        "season",
        "season_label",
        "n",
        "iterations",
        "converged",
    )


def score_new_files_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a seasonal model on the archive, then use it to score the export lines."""
    inputs = Inputs(spark, data_dir)
    folder = scratch_path(spark, "model")
    SeasonalModel.train(inputs.dated_photos(), inputs.centres_3d()).save(spark, folder)
    return score_lines(inputs.lines(), folder)


def merge_photo_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export lines into the archive and return the latest record for each photo."""
    inputs = Inputs(spark, data_dir)
    archive = PhotoArchive(spark, scratch_path(spark, "archive"))
    archive.create(inputs.table("photos"))
    archive.merge(inputs.lines())
    return archive.read()


def refresh_hotspots_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the archive's saved seasonal model after a merge and count cluster reassignments."""
    inputs = Inputs(spark, data_dir)
    folder = scratch_path(spark, "refresh")
    SeasonalModel.train(inputs.dated_photos(), inputs.centres_3d()).save(
        spark, f"{folder}/model"
    )
    archive = PhotoArchive(spark, f"{folder}/archive")
    archive.create(inputs.table("photos"))
    return refresh(
        archive,
        inputs.lines(),
        f"{folder}/model",
        RefreshOutput(spark, f"{folder}/output"),
    )


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every export line that is not a valid dated photo, with its rejection reason."""
    ingest_tables = IngestTables(spark, scratch_path(spark, "intake"))
    ingest_tables.sort(Inputs(spark, data_dir).lines())
    return ingest_tables.quarantine.read()

"""Command-line interface."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from geoseason.operators.nearest import collect_centres
from geoseason.operators.spaces import FLAT_MAP, SEASONAL
from geoseason.plans import hotspots, maintenance
from geoseason.plans.catalogue import JOBS
from geoseason.plans.hotspots import MODES, Settings
from geoseason.sources.exports import read_export_lines
from geoseason.streaming.base import read_stream
from geoseason.streaming.bursts import PlaceBursts
from geoseason.streaming.daily_kmeans import DailyKMeans
from geoseason.streaming.ingest import CleanAndAssign, DeduplicatePhotos
from geoseason.streaming.totals import CurrentCentres, DailyCounts

EXPORTS_HELP = "export files: a text file, a glob or a folder"
ARCHIVE_HELP = "the folder of the archive"
MAX_DISPLAYED_CENTRES = 256
CENTRES_FILE_HELP = "the file of centres to overwrite"
# Stream name -> (job class, source table, whether the job requires centres).
STREAMS = {
    "clean_and_assign": (CleanAndAssign, "photo_lines", True),
    "daily_kmeans": (DailyKMeans, "photo_lines", True),
    "daily_counts": (DailyCounts, "photos", True),
    "current_centres": (CurrentCentres, "photos", True),
    "distinct_photos": (DeduplicatePhotos, "photos", False),
    "place_bursts": (PlaceBursts, "photos", False),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active session, or in a new one configured by `spark-submit`."""
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="geoseason", description="Find photo hotspots."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, **positionals: str
    ) -> argparse.ArgumentParser:
        """Add a subcommand and its positional arguments, using the handler's docstring as help."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for arg_name, help_text in positionals.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    find = add_command(
        "hotspots", _find_hotspots, exports=EXPORTS_HELP, output=CENTRES_FILE_HELP
    )
    find.add_argument("--mode", choices=MODES, default=Settings.mode)
    _add_fit_options(find)

    export = add_command(
        "export", _export, exports=EXPORTS_HELP, output="the folder of the export"
    )
    export.set_defaults(mode="2d")
    _add_fit_options(export)

    resume = add_command(
        "resume", _resume, exports=EXPORTS_HELP, output=CENTRES_FILE_HELP
    )
    resume.add_argument(
        "--centres", required=True, help="a Parquet table of scaled start centres"
    )
    resume.add_argument(
        "--state", required=True, help="the folder that the model is saved in"
    )

    score = add_command(
        "score", _score, exports=EXPORTS_HELP, output="a new Parquet folder"
    )
    score.add_argument(
        "--model", required=True, help="a saved model, such as a state of 'resume'"
    )

    add_command(
        "intake",
        _intake,
        exports=EXPORTS_HELP,
        folder="the folder of the two stored tables",
    )

    merge = add_command("merge", _merge, exports=EXPORTS_HELP, folder=ARCHIVE_HELP)
    merge.add_argument(
        "--photos", help="a Parquet table of photos to start a new archive from"
    )

    refresh = add_command(
        "refresh",
        _refresh,
        exports=EXPORTS_HELP,
        folder=ARCHIVE_HELP,
        output="the folder to publish in",
    )
    refresh.add_argument(
        "--model", required=True, help="the saved model to bring up to date"
    )

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("landing", help="the folder that Parquet files land in")
    stream.add_argument("folder", help="the folder of the job's result and progress")
    stream.add_argument("--centres", help="a Parquet table of centres by place")
    stream.add_argument(
        "--every", help="keep running, such as '1 minute'; else catch up and stop"
    )

    run = add_command("run", _run_job)
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that 'list' shows"
    )
    run.add_argument("data_dir", help="the folder of Parquet tables")
    run.add_argument(
        "--output", help="a new Parquet folder for the result; else show some rows"
    )

    add_command("list", _list_jobs)
    return parser


def _add_fit_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--k", type=int, default=Settings.k, help="the number of start centres"
    )
    parser.add_argument(
        "--photos-per-centre", type=int, help="draw more starts from more photos"
    )
    parser.add_argument(
        "--threshold", type=float, help="metres in 2d, scaled units in 3d"
    )
    parser.add_argument(
        "--max-steps", type=int, default=Settings.max_steps, help="the step limit"
    )
    parser.add_argument(
        "--seed", type=int, default=Settings.seed, help="fixes the random starts"
    )
    parser.add_argument(
        "--compat", action="store_true", help="reproduce legacy results"
    )
    parser.add_argument(
        "--no-header", action="store_false", dest="header", help="read line 1 too"
    )
    parser.add_argument(
        "--centres", help="a Parquet table of start centres, instead of a draw"
    )


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("geoseason").getOrCreate()


def _build_fit_arguments(
    options: argparse.Namespace,
) -> tuple[SparkSession, str, str, Settings, DataFrame | None]:
    spark = _get_spark_session()
    settings = Settings(
        **{field.name: getattr(options, field.name) for field in fields(Settings)}
    )
    initial_centres = spark.read.parquet(options.centres) if options.centres else None
    return spark, options.exports, options.output, settings, initial_centres


def _find_hotspots(options: argparse.Namespace) -> None:
    """Cluster export files and write the centres."""
    report = hotspots.find_hotspots(*_build_fit_arguments(options))
    report.orderBy("cluster_id").show(MAX_DISPLAYED_CENTRES, truncate=False)


def _export(options: argparse.Namespace) -> None:
    """Cluster export files by place, and export every photo with its cluster."""
    hotspots.export_assignments(*_build_fit_arguments(options))


def _resume(options: argparse.Namespace) -> None:
    """Run or continue a seasonal fit that saves its model after every step."""
    spark = _get_spark_session()
    lines = read_export_lines(spark, options.exports)
    initial_centres = collect_centres(spark.read.parquet(options.centres), SEASONAL)
    model = maintenance.fit_resumably(
        lines, initial_centres, options.state, options.output
    )
    model.centres(spark).show(MAX_DISPLAYED_CENTRES, truncate=False)


def _score(options: argparse.Namespace) -> None:
    """Classify export files by a saved seasonal model."""
    lines = read_export_lines(_get_spark_session(), options.exports)
    maintenance.score_lines(lines, options.model, ("path", "line_no")).write.parquet(
        options.output
    )


def _intake(options: argparse.Namespace) -> None:
    """Sort export lines into typed photos and a quarantine."""
    spark = _get_spark_session()
    ingest_tables = maintenance.IngestTables(spark, options.folder)
    ingest_tables.sort(read_export_lines(spark, options.exports))
    ingest_tables.quarantine.read().groupBy("reason").count().show()


def _merge(options: argparse.Namespace) -> None:
    """Upsert export files into an archive with one current row per photo."""
    spark = _get_spark_session()
    archive = maintenance.PhotoArchive(spark, options.folder)
    if options.photos:
        archive.create(spark.read.parquet(options.photos))
    archive.merge(read_export_lines(spark, options.exports))
    archive.read().groupBy("action").count().show()


def _refresh(options: argparse.Namespace) -> None:
    """Merge export files into an archive, refit a saved model on it and publish the hotspots."""
    spark = _get_spark_session()
    archive = maintenance.PhotoArchive(spark, options.folder)
    lines = read_export_lines(spark, options.exports)
    output = maintenance.RefreshOutput(spark, options.output)
    report = maintenance.refresh(archive, lines, options.model, output)
    report.orderBy("cluster_id").show(MAX_DISPLAYED_CENTRES, truncate=False)


def _stream(options: argparse.Namespace) -> None:
    """Keep a stored table current as files land."""
    job_class, source_table, needs_centres = STREAMS[options.name]
    if needs_centres and not options.centres:
        raise SystemExit(f"{options.name} needs --centres.")
    spark = _get_spark_session()
    job_args = [spark, options.folder]
    if needs_centres:
        job_args.append(collect_centres(spark.read.parquet(options.centres), FLAT_MAP))
    job = job_class(*job_args)
    stream = read_stream(spark, options.landing, source_table)
    if options.every:
        job.start(stream, processingTime=options.every).awaitTermination()
    else:
        job.catch_up(stream)
        job.result().show(truncate=False)


def _run_job(options: argparse.Namespace) -> None:
    """Run a job on a data folder."""
    result = JOBS[options.job](_get_spark_session(), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs for 'run'."""
    for name, job in JOBS.items():
        print(f"{name:24}{job.__doc__}")

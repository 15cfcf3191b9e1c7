"""The command line: ``python -m pulseward <command>``, or ``spark-submit pulseward/__main__.py <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pulseward.domain import HOUR_SAMPLES, PLACEHOLDER_SERVICE
from pulseward.functions.qrs import adaptive_beats
from pulseward.functions.signals import threshold_beats
from pulseward.models.forest import ForestSettings
from pulseward.operators.results import ResultOptions, get_patient_hours
from pulseward.plans import (
    archive_tables,
    extraction,
    feature_files,
    incremental,
    prediction,
)
from pulseward.plans.extraction import ExtractionSettings
from pulseward.queries import (
    archive,
    features,
    files,
    mortality,
    rates,
    records,
    signals,
    streams,
)
from pulseward.session import build_session
from pulseward.sources.database import Database, open_results
from pulseward.sources.storage import read_parquet
from pulseward.sources.tables import TABLE_SCHEMAS
from pulseward.streaming import rate_feed, scoring, uploads
from pulseward.streaming.job import StreamJob

DETECTORS = {"threshold": threshold_beats, "adaptive": adaptive_beats}
PLAIN_STREAMS = {
    "segment-pairs": uploads.SegmentPairs,
    "rate-ingest": rate_feed.RateIngest,
    "stay-statistics": rate_feed.StayStatistics,
    "prefix-statistics": rate_feed.PrefixStatistics,
    "rate-windows": rate_feed.RateWindows,
    "signal-loss": rate_feed.SignalLoss,
}
SCORING_STREAMS = {"risk-scores": scoring.RiskScores, "feed-scores": scoring.FeedScores}
_ARCHIVE_HELP = "the folder that holds 1.0/, or a Parquet table of objects"

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

log = logging.getLogger(__name__)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of what it returns."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pulseward").setLevel(logging.INFO)
    rows = options.command(build_session(), options)
    if rows is not None:
        rows.show(options.show, truncate=False)


def extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Turn the archive into feature CSV folders. Run it again after a failure to finish the work."""
    extraction.extract_features(
        spark,
        options.archive,
        options.patients,
        options.output,
        options.batches,
        _extraction_settings(options),
        options.batches_per_pass,
    )
    return extraction.summarize_output(spark, options.output, options.batches).orderBy(
        "batch"
    )


def update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring a table of training features up to date, redoing only the folders with new uploads or outcomes."""
    n_folders = incremental.update_training_features(
        spark,
        options.archive,
        options.patients,
        options.output,
        _beat_settings(options),
    )
    log.info("%d folders were redone", n_folders)


def pack(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Pack the archive's segment files into the Parquet table that other commands read most cheaply."""
    return (
        archive_tables.pack_archive(spark, options.archive, options.output)
        .groupBy("batch")
        .count()
        .orderBy("batch")
    )


def predict(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fit the forest on feature files, score each patient's hours and append them to the result table."""
    return prediction.predict_from_features(
        spark,
        options.training,
        options.prediction,
        _resolve_results_target(options),
        options.output,
        _forest_settings(options),
        _result_options(options),
    )


def relabel(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rewrite training files with the outcomes that the patient sheet now states."""
    rows = feature_files.relabel_training_files(
        spark, options.training, options.patients, options.output
    )
    return rows.groupBy("action").count().orderBy("action")


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Do everything in one go, from the archive to the result table."""
    return prediction.predict_from_archive(
        spark,
        options.archive,
        options.patients,
        _resolve_results_target(options),
        options.output,
        _extraction_settings(options),
        _forest_settings(options),
        _result_options(options),
    )


def train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit the forest on the whole stays of a typed feature table and save it."""
    store = read_parquet(spark, TABLE_SCHEMAS["feature_store"], options.features)
    path = prediction.train_and_save(store, options.output, _forest_settings(options))
    if path is None:
        raise SystemExit(f"{options.features} holds no labelled whole stay")
    log.info("saved the model as %s", path)


def score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score the hours of a typed feature table with a saved forest and append them to the result table."""
    store = read_parquet(spark, TABLE_SCHEMAS["feature_store"], options.features)
    return prediction.predict_with_saved_model(
        store,
        options.model,
        _resolve_results_target(options),
        options.output,
        _result_options(options),
    )


def timeline(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show one patient's stored predictions hour by hour."""
    results = _resolve_results_target(options)
    if isinstance(results, Database):
        return get_patient_hours(open_results(spark, results), options.patient)
    return get_patient_hours(
        prediction.result_table(spark, results).read(), options.patient
    )


def stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a streaming job on a folder in which Parquet files arrive. It resumes where it last stopped."""
    job = _build_stream_job(spark, options)
    trigger = (
        {"availableNow": True} if options.once else {"processingTime": options.every}
    )
    job.start(options.inbox, **trigger).awaitTermination()
    return job.result()


def query(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    """Run a ready-made query on a folder of Parquet tables, and show its rows or store them."""
    rows = named_queries()[options.name](spark, options.tables)
    return rows.write.parquet(options.output) if options.output else rows


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The ready-made queries by name."""
    return {
        name: function
        for module in (
            archive,
            features,
            files,
            mortality,
            rates,
            records,
            signals,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    parser = argparse.ArgumentParser(
        prog="pulseward", description="Early mortality prediction from heart signals."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=24,
        metavar="N",
        help="how many result rows to print",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *option_groups: Callable[[argparse.ArgumentParser], None]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    options = add(extract, _add_archive, _add_output, _add_beats, _add_hours)
    options.add_argument(
        "--batches", type=int, nargs="+", default=extraction.ALL_BATCHES
    )
    options.add_argument(
        "--batches-per-pass", type=int, default=extraction.BATCHES_PER_PASS
    )

    add(update, _add_archive, _add_output, _add_beats)
    add(pack, _add_output).add_argument("--archive", required=True, help=_ARCHIVE_HELP)

    options = add(
        predict, _add_training, _add_output, _add_results, _add_forest, _add_scores
    )
    options.add_argument(
        "--prediction",
        required=True,
        help="the PredictFeatures folder, or a glob of its folders",
    )
    add(relabel, _add_training, _add_patients, _add_output)

    add(
        run,
        _add_archive,
        _add_output,
        _add_beats,
        _add_hours,
        _add_results,
        _add_forest,
        _add_scores,
    )
    add(train, _add_features, _add_output, _add_forest)
    options = add(score, _add_features, _add_output, _add_results, _add_scores)
    options.add_argument("--model", required=True, help="a model that train saved")
    add(timeline, _add_results).add_argument(
        "patient", type=int, help="the patient's id"
    )

    options = add(stream, _add_output, _add_beats)
    options.add_argument(
        "job", choices=[*PLAIN_STREAMS, "train-features", *SCORING_STREAMS]
    )
    options.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    options.add_argument("--patients", help="the patient sheet, for train-features")
    options.add_argument(
        "--model", help="a saved model, for risk-scores and feed-scores"
    )
    options.add_argument(
        "--every", default="1 minute", help="the time between deliveries"
    )
    options.add_argument(
        "--once", action="store_true", help="take what has arrived, then stop"
    )

    options = add(query)
    options.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    options.add_argument(
        "--tables", required=True, help="the folder that holds <table>.parquet"
    )
    options.add_argument("--output", help="a new Parquet table for the rows")
    return parser


def _add_archive(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--archive", required=True, help=_ARCHIVE_HELP)
    _add_patients(parser)


def _add_patients(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--patients", required=True, help="the patient sheet, as CSV or Parquet"
    )


def _add_training(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--training",
        required=True,
        help="a folder of training files or batch folders, or a glob",
    )


def _add_beats(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--detector", choices=DETECTORS, default="threshold", help="how beats are found"
    )
    parser.add_argument(
        "--prefer-ecg",
        action="store_true",
        help="use the first ECG lead rather than channel 0",
    )


def _add_features(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--features", required=True, help="a typed feature table")


def _add_output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="the folder for what the job writes"
    )


def _add_hours(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--hour-samples", type=int, default=HOUR_SAMPLES, help="the samples in an hour"
    )
    parser.add_argument(
        "--require-labels",
        action="store_true",
        help="stop if a patient to predict has no sole label",
    )


def _add_results(parser: argparse.ArgumentParser) -> None:
    place = parser.add_mutually_exclusive_group(required=True)
    place.add_argument(
        "--database",
        metavar="INI",
        help="an ini file with the database's url and credentials",
    )
    place.add_argument(
        "--results", help="a Parquet result table, in place of a database"
    )
    parser.add_argument(
        "--section", default="postgresql", help="the section of the ini file"
    )


def _add_forest(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--trees", type=int, default=ForestSettings.n_trees)
    parser.add_argument("--depth", type=int, default=ForestSettings.max_depth)
    parser.add_argument("--seed", type=int, default=ForestSettings.seed)


def _add_scores(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--score", choices=("survival", "mortality"), default="survival"
    )
    parser.add_argument(
        "--service",
        default=PLACEHOLDER_SERVICE,
        help="the hospital service to note in each row",
    )
    parser.add_argument(
        "--skip-unfilled",
        action="store_true",
        help="give no score to hours that were not recorded",
    )


def _resolve_results_target(options: argparse.Namespace) -> Database | str:
    return (
        Database.from_ini(options.database, options.section)
        if options.database
        else options.results
    )


def _beat_settings(options: argparse.Namespace) -> ExtractionSettings:
    return ExtractionSettings(
        detector=DETECTORS[options.detector], prefer_ecg=options.prefer_ecg
    )


def _extraction_settings(options: argparse.Namespace) -> ExtractionSettings:
    return replace(
        _beat_settings(options),
        hour_samples=options.hour_samples,
        require_labels=options.require_labels,
    )


def _forest_settings(options: argparse.Namespace) -> ForestSettings:
    return ForestSettings(options.trees, options.depth, options.seed)


def _result_options(options: argparse.Namespace) -> ResultOptions:
    return ResultOptions(options.score, options.service, not options.skip_unfilled)


def _build_stream_job(spark: SparkSession, options: argparse.Namespace) -> StreamJob:
    if options.job in PLAIN_STREAMS:
        return PLAIN_STREAMS[options.job](spark, options.output)
    if options.job == "train-features" and options.patients:
        return uploads.TrainingFeatures(
            spark, options.output, options.patients, _beat_settings(options)
        )
    if options.job in SCORING_STREAMS and options.model:
        return SCORING_STREAMS[options.job](spark, options.output, options.model)
    raise SystemExit(
        "train-features needs --patients, and the jobs that score need --model"
    )

"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import datetime
import logging
from collections.abc import Callable, Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from creditloom.catalog import (
    CSV_FILES_TABLE,
    CSV_LINES_TABLE,
    FEED_TABLE,
    MESSAGE_COLUMNS,
    OUTCOMES_TABLE,
    TEST_TABLE,
    TRAIN_TABLE,
)
from creditloom.jobs.daily import RETRY_DELAY_SECONDS, run_daily
from creditloom.jobs.features import export_vectors
from creditloom.jobs.forests import SETTINGS, select_forest
from creditloom.jobs.ingest import (
    build_reconciliation_report,
    convert_csv,
    validate_export,
)
from creditloom.jobs.maintenance import ApplicationTable, stage_next_training_table
from creditloom.jobs.profiling import DailyProfile, profile_table
from creditloom.jobs.promotion import ModelRegistry, run_champion_challenger
from creditloom.jobs.scoring import score_with_saved_models, train_and_save
from creditloom.jobs.training import run_model_job
from creditloom.models.boosting import Settings
from creditloom.models.forest import ForestSettings
from creditloom.models.learners import LEARNERS
from creditloom.operators.preparation import SAMPLE_FRACTION, SUBSET
from creditloom.operators.roles import ColumnRoles
from creditloom.plans.inputs import load_logistic_model, load_tree_ensemble
from creditloom.plans.registry import discover_reports
from creditloom.session import build_session
from creditloom.sources.tables import publish, read_table, write_table
from creditloom.streaming.landing import ingest_feed
from creditloom.streaming.learning import OnlineModel
from creditloom.streaming.monitoring import (
    DailyIntakeMonitor,
    DriftMonitor,
    PerformanceMonitor,
)
from creditloom.streaming.runtime import await_queries, stream_table
from creditloom.streaming.scoring import CurrentScores

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

FOLDER_OPTIONS = {
    "staging": "the folder of staged Parquet tables",
    "data-root": "the folder of published tables",
    "output": "the folder to write to",
    "models": "the folder of saved models",
}
STREAM_JOBS = ("land", "score", "intake", "drift", "metrics", "learn")
MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("creditloom").setLevel(logging.INFO)
    spark = build_session(
        f"creditloom {args.command}",
        dict(setting.split("=", 1) for setting in args.conf),
    )
    result = args.run(spark, args)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `run` to its handler."""
    parser = argparse.ArgumentParser(
        prog="creditloom", description="Credit-risk modelling on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *folders: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder in folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=FOLDER_OPTIONS[folder]
            )
        return subparser

    convert_parser = add_command("convert", _convert, "staging")
    convert_parser.add_argument(
        "files",
        nargs="+",
        help="CSV files with a header; each table is named after its file",
    )
    convert_parser.add_argument(
        "--multi-line", action="store_true", help="allow line breaks inside quotes"
    )
    add_command("publish", _publish, "staging", "data-root")
    add_command("profile", _profile, "data-root", "output")
    evaluate_parser = add_command("evaluate", _evaluate, "data-root")
    evaluate_parser.add_argument("model", choices=LEARNERS)
    evaluate_parser.add_argument(
        "--fraction",
        type=float,
        default=SAMPLE_FRACTION,
        help="the share of the rows to use",
    )
    train_parser = add_command("train", _train, "data-root", "models")
    forest_parser = add_command("select-forest", _select_forest, "data-root", "models")
    forest_parser.add_argument(
        "--forest",
        type=int,
        nargs=2,
        action="append",
        metavar=("TREES", "DEPTH"),
        help="a candidate; may be repeated",
    )
    vectors_parser = add_command(
        "export-vectors", _export_vectors, "data-root", "output"
    )
    vectors_parser.add_argument(
        "--keep-encoding",
        action="store_true",
        help="use the encoding that is stored in the output",
    )
    add_command("score", _score, "data-root", "models", "output")
    add_command("promote", _promote, "data-root", "models")
    daily_parser = add_command("daily", _run_daily, "staging", "data-root")
    daily_parser.add_argument(
        "--date",
        type=datetime.date.fromisoformat,
        default=datetime.date.today(),
        help="the run date",
    )
    daily_parser.add_argument(
        "--retry-delay",
        type=float,
        default=RETRY_DELAY_SECONDS,
        help="seconds before a retry",
    )
    daily_parser.add_argument(
        "--csv",
        nargs="+",
        default=[],
        metavar="FILE",
        help="convert these files into staging first",
    )
    daily_parser.add_argument(
        "--fraction",
        type=float,
        default=SAMPLE_FRACTION,
        help="the share of the rows to use",
    )
    for subparser in (evaluate_parser, train_parser, daily_parser):
        subparser.add_argument(
            "--trees",
            type=int,
            default=ForestSettings.trees,
            help="the trees of the forest",
        )
        subparser.add_argument(
            "--depth",
            type=int,
            default=ForestSettings.max_depth,
            help="the depth of the forest",
        )
        subparser.add_argument(
            "--rounds", type=int, default=Settings.rounds, help="the rounds of boosting"
        )
        subparser.add_argument(
            "--max-bins",
            type=int,
            default=Settings.max_bins,
            help="the bins of a number in boosting",
        )
    add_command("validate", _validate, "data-root", "staging")
    add_command("refresh", _refresh, "data-root", "staging")
    yesterday = datetime.datetime.now(datetime.UTC).date() - datetime.timedelta(days=1)
    for name, handler in (("merge-feed", _merge_feed), ("profile-feed", _profile_feed)):
        subparser = add_command(name, handler, "data-root", "output")
        subparser.add_argument(
            "--through",
            type=datetime.date.fromisoformat,
            default=yesterday,
            help="the last day to load",
        )
    stream_parser = add_command("stream", _run_stream, "data-root", "output")
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    report_parser = add_command("report", _report, "data-root")
    report_parser.add_argument(
        "name",
        choices=discover_reports(),
        metavar="name",
        help=f"one of: {', '.join(discover_reports())}",
    )
    report_parser.add_argument(
        "--output", help="also store the whole result as a table in this folder"
    )
    return parser


def _map_paths_by_table(paths: Sequence[str]) -> dict[str, str]:
    paths_by_table = {PurePosixPath(path).name.split(".")[0]: path for path in paths}
    if len(paths_by_table) < len(paths):
        raise SystemExit("two files would become the same table")
    return paths_by_table


def _build_tree_settings(
    args: argparse.Namespace,
) -> dict[str, Settings | ForestSettings]:
    boosting = Settings(rounds=args.rounds, max_bins=args.max_bins)
    return {"boosting": boosting, "forest": ForestSettings(args.trees, args.depth)}


def _convert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert CSV files into staged Parquet tables."""
    paths_by_table = _map_paths_by_table(args.files)
    convert_csv(spark, paths_by_table, args.staging, multi_line=args.multi_line)
    return build_reconciliation_report(spark, args.staging, list(paths_by_table))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish all staged tables under the data root."""
    publish(spark, args.staging, args.data_root)


def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile the training table and write the data for its charts."""
    return profile_table(spark, args.data_root, args.output)


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train one model on a sample and report its hold-out metrics."""
    return run_model_job(
        spark, args.data_root, args.model, args.fraction, **_build_tree_settings(args)
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train all three models on all labelled applications and save them."""
    train_and_save(spark, args.data_root, args.models, **_build_tree_settings(args))


def _select_forest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train random forests on all labelled applications and save the one with the lowest out-of-bag error."""
    candidates = (
        [ForestSettings(*params) for params in args.forest]
        if args.forest
        else [ForestSettings()]
    )
    select_forest(spark, args.data_root, args.models, candidates)
    return read_table(spark, args.models, SETTINGS)


def _export_vectors(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the feature encoding, and write all applications as MLlib vectors."""
    vectors_df = export_vectors(
        spark, args.data_root, args.output, refit=not args.keep_encoding
    )
    return vectors_df.groupBy(SUBSET).count()


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score the new applications with the saved models."""
    return score_with_saved_models(spark, args.data_root, args.models, args.output)


def _promote(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Retrain the boosted model and promote it if it clearly outperforms the champion on known outcomes."""
    registry = ModelRegistry(
        spark,
        f"{args.models}/registry",
        load_tree_ensemble(spark, args.data_root, "boosted"),
    )
    run_champion_challenger(spark, args.data_root, registry)
    return registry.decisions.read().sort("challenger")


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Convert any CSV files, publish, profile and evaluate all three models; a restart skips completed steps."""
    return run_daily(
        spark,
        args.staging,
        args.data_root,
        args.date,
        retry_delay=args.retry_delay,
        csv_files=_map_paths_by_table(args.csv),
        fraction=args.fraction,
        **_build_tree_settings(args),
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stage the export's valid lines as typed tables and quarantine the invalid ones."""
    files_df, lines_df, train_df = (
        read_table(spark, args.data_root, name)
        for name in (CSV_FILES_TABLE, CSV_LINES_TABLE, TRAIN_TABLE)
    )
    return (
        validate_export(files_df, lines_df, train_df.schema, args.staging)
        .groupBy("file_name", "reason")
        .count()
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the next training table with the latest corrections and outcomes."""
    stage_next_training_table(spark, args.data_root, args.staging)


def _merge_feed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally merge new feed messages into the table of applications to score."""
    table = ApplicationTable(
        spark, args.output, read_table(spark, args.data_root, TEST_TABLE)
    )
    table.merge(read_table(spark, args.data_root, FEED_TABLE), args.through)


def _profile_feed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update the feed's cumulative profile."""
    profile = DailyProfile(spark, args.output)
    profile.load(read_table(spark, args.data_root, FEED_TABLE), args.through)
    return profile.read().sort("load_date", "column_name", ascending=[False, True])


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute a named report."""
    result = discover_reports()[args.name](spark, args.data_root)
    return write_table(result, args.output, args.name) if args.output else result


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the application feed; a restart resumes from the checkpoint in the output folder."""
    await_queries(
        _start_stream(spark, args.job, args.data_root, args.output, args.every)
    )


def _start_stream(
    spark: SparkSession,
    job: str,
    data_root: str,
    output_dir: str,
    trigger_interval: str | None,
) -> list[StreamingQuery]:
    feed = stream_table(spark, data_root, FEED_TABLE)
    if job == "land":
        return ingest_feed(feed, output_dir, trigger_interval)
    if job == "score":
        return [
            CurrentScores(spark, output_dir).start(
                feed, load_logistic_model(spark, data_root), trigger_interval
            )
        ]
    if job == "intake":
        return [DailyIntakeMonitor(spark, output_dir).start(feed, trigger_interval)]
    if job == "drift":
        return [
            DriftMonitor(spark, output_dir).start(
                feed, read_table(spark, data_root, TRAIN_TABLE), trigger_interval
            )
        ]
    outcomes = stream_table(spark, data_root, OUTCOMES_TABLE)
    if job == "metrics":
        return [
            PerformanceMonitor(spark, output_dir).start(
                feed, outcomes, trigger_interval
            )
        ]
    roles = ColumnRoles.of(feed.schema, ignore=MESSAGE_COLUMNS)
    return [
        OnlineModel(
            spark, output_dir, load_logistic_model(spark, data_root), roles
        ).start(feed, outcomes, trigger_interval)
    ]

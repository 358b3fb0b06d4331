"""The command line: ``python -m wearline <command>``, or the same arguments to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from wearline.jobs import (
    deliveries,
    end_to_end,
    exploration,
    features,
    loading,
    training,
    validation,
)
from wearline.jobs.archive import mirror_runs, restore_run
from wearline.jobs.conditions import compare_scalings
from wearline.jobs.folder_scoring import FolderScores, score_folder
from wearline.jobs.importances import report_importances
from wearline.jobs.ingestion import ingest_files
from wearline.jobs.intervals import train_with_intervals
from wearline.jobs.runs import Run
from wearline.layout import ENGINES, TRAIN
from wearline.ml.conditions import ConditionFinder
from wearline.ml.families import (
    FULL_GRID,
    LIGHT_GRID,
    QUICK_GRID,
    RANDOM_FOREST,
    Candidate,
    candidate,
    grid_candidates,
)
from wearline.ml.trials import stored_progress
from wearline.operators.columns import drop_null_columns, drop_duplicate_columns
from wearline.operators.drift import summarize
from wearline.operators.readings import clean_readings, filter_splits
from wearline.operators.runs import FAMILIES
from wearline.queries import drift, exchange, history, models, quality, updates
from wearline.queries import exploration as exploration_queries
from wearline.queries import features as feature_queries
from wearline.session import build_session
from wearline.sources.delimited import read_delimited, write_csv
from wearline.sources.deliveries import DELIVERY_ID_COLUMN, read_delivery_folders
from wearline.sources.documents import DOCUMENT, read_documents
from wearline.sources.files import Files
from wearline.streaming import arrivals

GRIDS = {"full": FULL_GRID, "light": LIGHT_GRID, "quick": QUICK_GRID}
QUERY_MODULES = (
    exchange,
    quality,
    feature_queries,
    exploration_queries,
    drift,
    history,
    updates,
    models,
)


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load(spark: SparkSession, args: argparse.Namespace) -> object:
    """Load folders of raw text files into a document store."""
    return loading.load_deliveries(
        read_delivery_folders(spark, args.deliveries), args.store
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> object:
    """Split JSON Lines files, or any other source of documents, into typed train, test and truth tables."""
    return dict(
        ingest_files(spark, args.documents, args.output, args.format)
        .groupBy("route")
        .count()
        .collect()
    )


def screen(spark: SparkSession, args: argparse.Namespace) -> object:
    """Report how far each folder of raw text files has drifted from the train readings."""
    lines = read_delivery_folders(spark, args.deliveries)
    report = deliveries.report_drift(lines, _table(spark, args.readings), args.output)
    return dict(
        summarize(report, [DELIVERY_ID_COLUMN]).groupBy("status").count().collect()
    )


def validate(spark: SparkSession, args: argparse.Namespace) -> object:
    """Check tables of readings and truth, and publish them with the findings."""
    readings = _table(spark, args.readings)
    truth = _table(spark, args.truth)
    outcome = validation.validate_and_publish(
        readings, truth, args.output, strict=args.strict
    )
    return {"status": outcome.status, "folder": outcome.folder}


def manifest(spark: SparkSession, args: argparse.Namespace) -> object:
    """Save the columns and types of a trusted table of readings."""
    validation.save_manifests(_table(spark, args.readings), args.manifests)
    return {"folder": args.manifests}


def conform(spark: SparkSession, args: argparse.Namespace) -> object:
    """Check a folder of JSON Lines documents against saved manifests."""
    findings = validation.validate_against_manifests(
        read_documents(spark, args.documents), args.manifests, args.output
    )
    return {"passed": dict(findings.select("dataset", "passed").distinct().collect())}


def explore(spark: SparkSession, args: argparse.Namespace) -> object:
    """Write the exploration report of a table of readings."""
    return [
        row.asDict()
        for row in exploration.explore(
            _table(spark, args.readings), args.output
        ).collect()
    ]


def conditions(spark: SparkSession, args: argparse.Namespace) -> object:
    """Find the operating conditions of the train readings, and save them with their sensor statistics."""
    found = ConditionFinder(count=args.count).fit(
        filter_splits(clean_readings(_table(spark, args.readings)), TRAIN)
    )
    found.save(args.output)
    return {"centres": found.centres}


def prepare(spark: SparkSession, args: argparse.Namespace) -> object:
    """Start a run from tables of readings and truth and take it as far as its features; resume finishes it."""
    run = Run.start(spark, args.root)
    features.build_features(
        _table(spark, args.readings), _table(spark, args.truth), run.features_folder
    )
    return {"run": run.folder}


def train(spark: SparkSession, args: argparse.Namespace) -> object:
    """Go from a document store, or any JSON Lines files, to a published model."""
    stored = loading.document_store(spark, args.documents).paths()
    # Unit numbers start again in every delivery, so a store's deliveries must be kept apart.
    layout = ENGINES.within(DELIVERY_ID_COLUMN, DOCUMENT) if stored else ENGINES
    documents = read_documents(spark, stored or args.documents)
    candidates = _candidates(spark, args)
    trained = end_to_end.train_from_documents(
        documents,
        args.root,
        candidates,
        args.archive,
        layout,
        args.strict,
        args.log,
        **_run_options(args),
    )
    return {**trained.metrics, "folder": trained.folder}


def resume(spark: SparkSession, args: argparse.Namespace) -> object:
    """Finish a run from its saved features, fitting only the trials that it has not stored yet."""
    trained = training.resume(
        spark,
        args.root,
        _candidates(spark, args),
        args.run,
        args.log,
        **_run_options(args),
    )
    return {**trained.metrics, "folder": trained.folder}


def progress(spark: SparkSession, args: argparse.Namespace) -> object:
    """Show which fits of a run's search are done, failed or pending, also while it goes on."""
    report = stored_progress(
        spark, args.trials or Run.find(spark, args.root, args.run).trials_folder
    )
    return [row.asDict() for row in sorted(report.collect())]


def calibrate(spark: SparkSession, args: argparse.Namespace) -> object:
    """Train a model whose predictions come with an interval."""
    readings = _table(spark, args.readings)
    truth = _table(spark, args.truth)
    trained = train_with_intervals(
        readings,
        truth,
        candidate(args.family, **args.settings),
        args.output,
        args.level,
    )
    return {**trained.metrics, "folder": trained.folder}


def rescale(spark: SparkSession, args: argparse.Namespace) -> object:
    """Train one model on features scaled per operating condition and one on the usual ones, and compare them."""
    readings = _table(spark, args.readings)
    truth = _table(spark, args.truth)
    return compare_scalings(
        readings,
        truth,
        candidate(args.family, **args.settings),
        args.output,
        args.count,
    ).errors


def mirror(spark: SparkSession, args: argparse.Namespace) -> object:
    """Copy what is new or changed in the runs of an artifact root to an archive."""
    report = mirror_runs(spark, args.root, args.archive)
    copied = report.selectExpr("coalesce(sum(n_copied), 0)").first()[0]
    return {
        "files_copied": copied,
        "artifacts": dict(report.groupBy("outcome").count().collect()),
    }


def restore(spark: SparkSession, args: argparse.Namespace) -> object:
    """Copy one run from an archive to an artifact root."""
    return {"run": restore_run(spark, args.archive, int(args.run), args.root)}


def explain(spark: SparkSession, args: argparse.Namespace) -> object:
    """Report which measures the model of a finished run relies on."""
    report = report_importances(spark, Run.find(spark, args.root, args.run))
    return dict(
        report.select("measure", "measure_importance")
        .orderBy("measure_importance", ascending=False)
        .collect()
    )


def evaluate(spark: SparkSession, args: argparse.Namespace) -> object:
    """Test a model on the test and truth files of each folder of raw text files."""
    predictions = deliveries.evaluate(
        read_delivery_folders(spark, args.deliveries), args.model, args.output
    )
    return (
        predictions.selectExpr(
            "count(*) AS scored_rows", "max(delivery_rmse) AS worst_rmse"
        )
        .first()
        .asDict()
    )


def score(spark: SparkSession, args: argparse.Namespace) -> object:
    """Score a folder of CSV or TSV files with the current model of an artifact root, or with a saved model."""
    if args.every:
        job = arrivals.score_arriving_files(
            spark, args.files, args.model, args.output, args.every, args.carry
        )
        job.query.awaitTermination()
    else:
        score_folder(spark, args.files, args.model, args.output, args.carry)
    totals = (
        "coalesce(sum(nvl2(scores, n_records, 0)), 0) AS scored_rows",
        "count(rejected_because) AS rejected_files",
    )
    return FolderScores(spark, args.output).files().selectExpr(*totals).first().asDict()


def export(spark: SparkSession, args: argparse.Namespace) -> object:
    """Write a table, such as a run's features, as CSV files with headers."""
    table = _table(spark, args.table)
    write_csv(drop_null_columns(table) if args.drop_empty else table, args.output)
    return {"folder": args.output}


def query(spark: SparkSession, args: argparse.Namespace) -> object:
    """Run one of the ready-made queries on a data folder."""
    result = available_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
        return {"folder": args.output}
    return [row.asDict() for row in result.take(args.show)]


def _table(spark: SparkSession, path: str) -> DataFrame:
    """One CSV or TSV file, or else Parquet."""
    is_text = path.lower().endswith((".csv", ".tsv", ".txt"))
    return (
        drop_duplicate_columns(read_delimited(spark, path))
        if is_text
        else spark.read.parquet(path)
    )


def _candidates(spark: SparkSession, args: argparse.Namespace) -> list[Candidate]:
    return grid_candidates(
        GRIDS.get(args.grid) or Files(spark).read_json(args.grid), args.families
    )


def _run_options(args: argparse.Namespace) -> dict[str, object]:
    return {
        "tags": dict(args.tag),
        "trial_location": args.trials,
        "tolerated_failures": args.tolerate,
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wearline", description="Remaining-useful-life analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *paths: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for path in paths:
            subparser.add_argument(path)
        return subparser

    command(load, "deliveries", "store")
    command(ingest, "documents", "output").add_argument(
        "--format", default="text", help="a Spark data source"
    )
    command(screen, "deliveries", "readings", "output")
    validating = command(validate, "readings", "truth", "output")
    command(manifest, "readings", "manifests")
    command(conform, "documents", "manifests", "output")
    command(explore, "readings", "output")
    command(conditions, "readings", "output").add_argument(
        "--count", type=int, default=ConditionFinder.count
    )
    command(prepare, "readings", "truth", "root")
    whole_run = command(train, "documents", "root")
    whole_run.add_argument("--archive", help="where to copy the run and its model")
    resuming = command(resume, "root")
    watching = command(progress, "root")
    watching.add_argument(
        "--trials", help="the shared store of trials, if the run was given one"
    )
    for subparser in (resuming, watching, command(explain, "root")):
        subparser.add_argument("--run", help="the run's folder; by default the newest")
    for subparser in (validating, whole_run):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="stop unless the data passes every check",
        )
    for subparser in (whole_run, resuming):
        subparser.add_argument(
            "--grid",
            default="full",
            help="full, light, quick, or the path of a JSON file",
        )
        subparser.add_argument(
            "--families", nargs="+", choices=FAMILIES, default=FAMILIES
        )
        subparser.add_argument(
            "--log", help="where to log the run; by default below the root"
        )
        subparser.add_argument(
            "--trials",
            help="a store of trials that runs share; by default each has its own",
        )
        subparser.add_argument(
            "--tolerate",
            type=int,
            default=0,
            metavar="N",
            help="go on after up to N failed fits",
        )
        subparser.add_argument(
            "--tag", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
        )
    calibrating, rescaling = (
        command(action, "readings", "truth", "output")
        for action in (calibrate, rescale)
    )
    calibrating.add_argument(
        "--level",
        type=float,
        default=0.9,
        help="the share of lives that intervals should hold",
    )
    rescaling.add_argument(
        "--count",
        type=int,
        default=ConditionFinder.count,
        help="the number of conditions",
    )
    for subparser in (calibrating, rescaling):
        subparser.add_argument("--family", choices=FAMILIES, default=RANDOM_FOREST)
        subparser.add_argument(
            "--settings",
            type=json.loads,
            default={},
            help='as JSON, e.g. {"depth": 20}',
        )
    command(mirror, "root", "archive")
    command(restore, "archive", "run", "root")
    command(evaluate, "deliveries", "model", "output")
    scores = command(score, "files", "model", "output")
    scores.add_argument("--every", help='keep watching the folder, e.g. "1 minute"')
    scores.add_argument(
        "--carry",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="columns to copy to the scores",
    )
    command(export, "table", "output").add_argument(
        "--drop-empty", action="store_true", help="leave out empty columns"
    )
    querying = command(query)
    querying.add_argument(
        "name",
        choices=sorted(available_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    querying.add_argument("data")
    querying.add_argument("--output", help="write the whole result here as Parquet")
    querying.add_argument(
        "--show", type=int, default=20, help="otherwise, print this many rows"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wearline").setLevel(logging.INFO)
    try:
        outcome = args.action(build_session(), args)
    except (
        AnalysisException,
        FileExistsError,
        FileNotFoundError,
        ValueError,
        validation.ValidationFailed,
    ) as error:
        raise SystemExit(f"wearline: {error}") from error
    print(json.dumps(outcome, indent=2, default=str))

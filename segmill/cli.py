"""The command line: segment a customer table, train and apply a model, or run a ready-made query."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from segmill import queries
from segmill.errors import NotFittedError, SegmentationError, SettingsError
from segmill.operators.clustering.settings import Settings
from segmill.operators.customers import CustomerBase
from segmill.operators.metrics.silhouette import MAX_ERROR, Accuracy
from segmill.operators.models import ScoringModel, live_model
from segmill.operators.personas import PersonaBook
from segmill.plans import deployment, experiments, ingest, segmentation
from segmill.queries.inputs import Inputs
from segmill.schema import CLUSTER_FEATURES
from segmill.sinks.artifacts import ModelStore
from segmill.sinks.files import write_parquet
from segmill.sources.customers import read_customers, read_new_records
from segmill.sources.uploads import read_upload_folder

_PATH_ARG_HELP = {
    "customers": "a customer table: a .csv path, or Parquet",
    "records": "new customer records, like a customer table but with optional ids",
    "inbox": "a folder of CSV files, each with its own header",
    "model": "the folder that holds the scoring model",
    "output": "the folder to publish the results in",
}

_SEGMENT_COLUMNS = (
    "segment",
    "persona_name",
    "customers",
    "percentage",
    "center_income",
    "center_spending",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show the first rows of its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        purposes = {
            name: query.__doc__.splitlines()[0]
            for name, query in get_available_queries().items()
        }
        sys.stdout.write(
            "".join(f"{name:28} {purposes[name]}\n" for name in sorted(purposes))
        )
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("segmill").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"segmill {args.command}")
    # Spark then frees each of the job's own checkpoints once nothing refers to it.
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()
    try:
        args.run(spark, args).show(args.show, truncate=False)
    except SegmentationError as error:
        print(f"segmill: {error}", file=sys.stderr)
        return 1
    return 0


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of ``segmill.queries`` that take a session and a table folder."""
    found = {}
    for entry in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(entry.name), inspect.isfunction
        ):
            is_own = function.__module__ == entry.name and not name.startswith("_")
            if is_own and "data_dir" in inspect.signature(function).parameters:
                found[name] = function
    return found


def _segment(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cluster a customer table, and publish its segments, scores, profiles and insights."""
    customers = read_customers(spark, args.customers)
    book = _load_personas(spark, args)
    accuracy = Accuracy(args.silhouette, args.max_error)
    segments = segmentation.run_segmentation(
        customers, book, _settings_from_args(args), args.output, args.features, accuracy
    )
    return segments.select(*_SEGMENT_COLUMNS).orderBy("segment")


def _compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit the standard candidates on a customer table and rank them."""
    base = CustomerBase.of(read_customers(spark, args.customers))
    return experiments.compare_candidates(base, args.output).ranking.orderBy(
        "score", ascending=False
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the new, sound CSV files of a folder, and set the unsound ones aside."""
    return ingest.load_csv_folder(spark, args.inbox, args.output)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Go from a folder of CSV files to segments, CSV exports and a text report."""
    segments = segmentation.segment_csv_folder(
        spark, args.inbox, _load_personas(spark, args), args.output
    )
    return segments.select(*_SEGMENT_COLUMNS).orderBy("segment")


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a scoring model on a customer table and save it."""
    customers = read_customers(spark, args.customers)
    model = deployment.train_model(
        customers, _load_personas(spark, args).rules, _settings_from_args(args)
    )
    saved = deployment.save_model(model, ModelStore(spark, args.model))
    return saved.select("algorithm", "personas", "original_centers")


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Give new customer records a segment, persona and strategy from the saved model."""
    book = _load_personas(spark, args)
    model = _load_saved_model(spark, args, book)
    return deployment.score_requests(
        read_new_records(spark, args.records), model, args.output, book.catalog
    )


def _score_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score each line of a folder of CSV files with the saved model, and set the unsound files aside."""
    book = _load_personas(spark, args)
    model = _load_saved_model(spark, args, book)
    return deployment.score_files(
        read_upload_folder(spark, args.inbox), model, book.catalog, args.output
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of Parquet tables."""
    query = get_available_queries().get(args.name)
    if query is None:
        raise SettingsError(
            f"There is no query {args.name}; 'segmill list' shows them all."
        )
    if args.output and "output_dir" not in inspect.signature(query).parameters:
        raise SettingsError(
            f"{args.name} publishes no files; keep its result with --save."
        )
    result = query(
        spark, args.data, **({"output_dir": args.output} if args.output else {})
    )
    return write_parquet(result, args.save) if args.save else result


def _load_saved_model(
    spark: SparkSession, args: argparse.Namespace, book: PersonaBook
) -> ScoringModel:
    def train():
        return deployment.train_model(
            read_customers(spark, args.retrain_on), book.rules
        )

    store = ModelStore(spark, args.model)
    model = live_model(
        deployment.load_or_retrain_models(store, train)
        if args.retrain_on
        else store.load()
    )
    if not model.can_score:
        raise NotFittedError(
            f"There is no usable model in {args.model}; train one first."
        )
    return model


def _settings_from_args(args: argparse.Namespace) -> Settings:
    return Settings(
        **{field.name: getattr(args, field.name) for field in fields(Settings)}
    )


def _load_personas(spark: SparkSession, args: argparse.Namespace) -> PersonaBook:
    return (
        Inputs(spark, args.personas).persona_book()
        if args.personas
        else PersonaBook.default(spark)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("segmill", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    personas = argparse.ArgumentParser(add_help=False)
    personas.add_argument(
        "--personas", help="a folder of persona tables to replace the built-in ones"
    )
    settings = argparse.ArgumentParser(add_help=False)
    for field in fields(Settings):
        kind = get_args(field.type)[0] if field.default is None else field.type
        flag = f"--{field.name.replace('_', '-')}"
        settings.add_argument(
            flag, type=kind, default=field.default, help="default: %(default)s"
        )

    def add(run, paths, options=()):
        command = commands.add_parser(
            run.__name__[1:].replace("_", "-"), help=run.__doc__, parents=options
        )
        for name in paths:
            command.add_argument(name, help=_PATH_ARG_HELP[name])
        command.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        command.set_defaults(run=run)
        return command

    segment = add(_segment, ["customers", "output"], [settings, personas])
    segment.add_argument(
        "--features",
        nargs="+",
        default=CLUSTER_FEATURES,
        help="numeric columns to cluster on",
    )
    segment.add_argument(
        "--silhouette", choices=["estimate", "exact"], default="estimate"
    )
    segment.add_argument(
        "--max-error", type=float, default=MAX_ERROR, help="of an estimated silhouette"
    )
    add(_compare, ["customers", "output"])
    add(_load, ["inbox", "output"])
    add(_report, ["inbox", "output"], [personas])
    add(_train, ["customers", "model"], [settings, personas])
    for run, source in ((_score, "records"), (_score_files, "inbox")):
        score = add(run, [source, "model", "output"], [personas])
        score.add_argument(
            "--retrain-on",
            help="a customer table to train on if the saved model is unusable",
        )
    query = add(_query, [])
    query.add_argument("name", help="one of the names that 'segmill list' shows")
    query.add_argument("data", help="the folder of Parquet tables")
    query.add_argument(
        "--output", help="where the query publishes its files, if it has any"
    )
    query.add_argument(
        "--save", help="a new path at which to keep the result as Parquet"
    )
    commands.add_parser("list", help="List the ready-made queries.")
    return parser

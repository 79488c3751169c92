"""The command line: run a job on archive files, or a ready-made query on a folder of tables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from starcast import queries
from starcast.factors import tuning
from starcast.factors.model import FactorModel
from starcast.operators.sampling import HOLDOUT_SHARE
from starcast.plans.ingest import ingest_archive
from starcast.plans.promotion import ModelRegistry
from starcast.plans.study import run_study
from starcast.plans.study_sets import prepare_study_sets
from starcast.session import build_session
from starcast.storage import Folder
from starcast.streaming.ingest import ingest_arriving_files


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the built-in queries and return them keyed by ``<topic>.<name>``."""
    queries_by_name = {}
    for topic in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{topic.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_public and "data_dir" in inspect.signature(function).parameters:
                queries_by_name[f"{topic.name}.{name}"] = function
    return queries_by_name


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    if options.command == "query" and options.name not in all_queries():
        parser.error(
            f"there is no query {options.name}; the command 'list' shows them all"
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.run(build_session(options.master), options).show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starcast", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit doesn't give one"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.add_argument("name", help="<topic>.<name>, as listed")
    query_parser.add_argument("data_dir", help="the folder of Parquet tables")
    query_parser.add_argument(
        "--output", help="the folder for the query's tables, or else for its result"
    )
    _add_search_options(query_parser, tuning.QUICK_SEARCH)
    query_parser.set_defaults(run=_run_query)

    archive_jobs = {
        "ingest": (_run_ingest, "load an archive into a table"),
        "split": (_run_split, "store an archive as study sets"),
        "study": (_run_study, "run the whole study on an archive, or resume it"),
    }
    for name, (job, help_text) in archive_jobs.items():
        job_parser = subparsers.add_parser(name, help=help_text)
        job_parser.add_argument(
            "ratings", help="the file, or folder of files, of rating lines"
        )
        job_parser.add_argument(
            "movies", help="the file, or folder of files, of movie lines"
        )
        job_parser.add_argument("output", help="the folder for the job's tables")
        job_parser.set_defaults(run=job)
    for job_parser in (subparsers.choices["split"], subparsers.choices["study"]):
        job_parser.add_argument(
            "--share",
            type=Fraction,
            default=HOLDOUT_SHARE,
            help="the share that each draw holds out",
        )
        job_parser.add_argument(
            "--seed", type=int, default=1, help="the seed of the draws"
        )
    _add_search_options(subparsers.choices["study"], tuning.FactorSearch())

    score_parser = subparsers.add_parser(
        "score", help="predict ratings from a stored factor model, without training"
    )
    score_parser.add_argument(
        "model",
        help="the folder of a stored model, or of releases, whose live model is then used",
    )
    score_parser.add_argument(
        "requests", help="a Parquet table with user_id and movie_id"
    )
    score_parser.add_argument("output", help="the folder for the table of predictions")
    score_parser.set_defaults(run=_run_score)

    ingest_new_parser = subparsers.add_parser(
        "ingest-new", help="load the rating files that have arrived since the last run"
    )
    ingest_new_parser.add_argument(
        "incoming", help="the folder in which the files arrive"
    )
    ingest_new_parser.add_argument(
        "output", help="the folder for the tables and the progress"
    )
    ingest_new_parser.set_defaults(
        run=lambda spark, options: ingest_arriving_files(
            options.incoming, Folder(spark, options.output)
        )
    )
    return parser


def _add_search_options(
    parser: argparse.ArgumentParser, defaults: tuning.FactorSearch
) -> None:
    priors = sorted({settings.prior for settings in defaults.grid})
    group = parser.add_argument_group("tuning the factor model")
    group.add_argument(
        "--factors",
        type=int,
        nargs="+",
        default=tuning.SIZES,
        help="the numbers of factors to try",
    )
    group.add_argument(
        "--penalties",
        type=float,
        nargs="+",
        default=tuning.PENALTIES,
        help="the penalties per rating",
    )
    group.add_argument(
        "--priors",
        type=float,
        nargs="+",
        default=priors,
        help="the penalties per user or movie",
    )
    group.add_argument(
        "--folds",
        type=int,
        default=defaults.n_folds,
        help="the folds of the cross-validation",
    )
    group.add_argument(
        "--trial-passes",
        type=int,
        default=defaults.trial_passes,
        help="the passes of each trial",
    )
    group.add_argument(
        "--passes",
        type=int,
        default=defaults.final_passes,
        help="the passes of the chosen setting",
    )


def _build_factor_search(options: argparse.Namespace) -> tuning.FactorSearch:
    grid = tuning.settings_grid(options.factors, options.penalties, options.priors)
    return tuning.FactorSearch(
        grid, options.folds, options.trial_passes, options.passes
    )


def _run_ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return ingest_archive(
        options.ratings, options.movies, Folder(spark, options.output)
    )


def _run_split(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    output = Folder(spark, options.output)
    return prepare_study_sets(
        options.ratings, options.movies, output, options.share, options.seed
    ).labelled()


def _run_study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    output = Folder(spark, options.output)
    return run_study(
        options.ratings,
        options.movies,
        output,
        _build_factor_search(options),
        options.share,
        options.seed,
    )


def _run_score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    model_store = Folder(spark, options.model)
    model = (
        FactorModel.load(model_store)
        if FactorModel.is_stored(model_store)
        else ModelRegistry(model_store).model()
    )
    return Folder(spark, options.output).write(
        "predictions", model.predict(spark.read.parquet(options.requests))
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = all_queries()[options.name]
    parameters = inspect.signature(query).parameters
    optional_kwargs = {
        "output": options.output,
        "search": _build_factor_search(options),
    }
    result = query(
        spark,
        options.data_dir,
        **{
            name: value for name, value in optional_kwargs.items() if name in parameters
        },
    )
    if options.output and "output" not in parameters:
        return Folder(spark, options.output).write("result", result)
    return result

"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matinee.jobs import (
    chain,
    dashboard,
    evaluation,
    features,
    ingest,
    recommend,
    training,
)
from matinee.plans import discover_queries
from matinee.session import session_builder
from matinee.sources.folders import MissingInputError
from matinee.sources.tables import write_table
from matinee.streaming import activity, feedback, movie_stats, recommendations

_OPTION_TYPES = {str: str, int: int, float: float, str | None: str, int | None: int}


def query(
    spark: SparkSession, name: str, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a named query on an export, and write its result if an output directory is given."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name!r}. The queries are: {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data_dir)
    return result if out_dir is None else write_table(result, out_dir)


COMMANDS = (
    ingest.convert_dat_to_csv,
    ingest.prepare_data,
    ingest.clean_export,
    ingest.merge_rating_events,
    features.build_content_features,
    features.featurize_movies,
    features.build_similarity_index,
    training.train_als,
    training.retrain_als,
    training.tune_als,
    recommend.recommend_hybrid,
    recommend.recommend_with_fallback,
    recommend.fold_in_new_users,
    recommend.publish_lists,
    evaluation.evaluate_recommendations,
    evaluation.compare_recommenders,
    evaluation.summarize_recommenders,
    evaluation.evaluate_hybrid_holdout,
    evaluation.evaluate_popularity_holdout,
    chain.run_batch_chain,
    dashboard.build_catalog,
    dashboard.answer_page_views,
    dashboard.update_poster_cache,
    dashboard.rebuild_poster_cache,
    activity.ingest_events,
    activity.record_new_users,
    activity.record_active_users,
    recommendations.score_new_users,
    recommendations.maintain_popular_lists,
    movie_stats.maintain_movie_stats,
    feedback.maintain_feedback_state,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command and show the first rows of its result."""
    parser = argparse.ArgumentParser(
        prog="matinee", description="Film recommendation jobs for Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    options = vars(parser.parse_args(argv))

    job = options["job"]
    try:
        result = job(
            session_builder(f"matinee {job.__name__}").getOrCreate(),
            **_build_arguments(job, options),
        )
    except MissingInputError as exc:
        raise SystemExit(str(exc)) from None
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(truncate=40)


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add an option for each scalar parameter and for each field of a dataclass parameter."""
    for name, parameter in inspect.signature(function).parameters.items():
        type_ = parameter.annotation
        flag = f"--{_to_kebab_case(name)}"
        if is_dataclass(type_):
            _add_options(parser, type_)
        elif type_ is bool:
            parser.add_argument(flag, action="store_true")
        elif type_ in _OPTION_TYPES and parameter.default is parameter.empty:
            parser.add_argument(flag, type=_OPTION_TYPES[type_], required=True)
        elif type_ in _OPTION_TYPES:
            parser.add_argument(
                flag,
                type=_OPTION_TYPES[type_],
                default=parameter.default,
                help="default: %(default)s",
            )


def _build_arguments(function: Callable, options: dict[str, Any]) -> dict[str, Any]:
    arguments = {}
    for name, parameter in inspect.signature(function).parameters.items():
        if is_dataclass(parameter.annotation):
            arguments[name] = parameter.annotation(
                **_build_arguments(parameter.annotation, options)
            )
        elif name in options:
            arguments[name] = options[name]
    return arguments


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")

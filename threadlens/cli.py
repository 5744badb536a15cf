"""The command line: rescue exports, build features, tune, predict and update scores, or query."""

import argparse
import inspect
import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from threadlens.errors import SearchPausedError
from threadlens.operators.embeddings import (
    Encoder,
    WordVectorEncoder,
    create_encoder_from_path,
)
from threadlens.operators.text import collect_stop_words
from threadlens.plans.features import (
    FeatureOptions,
    build_feature_table,
    csv_to_feature_table,
)
from threadlens.plans.ingest import salvage_csv
from threadlens.plans.modelling import ScoreModelling
from threadlens.plans.scoring import RecurringScoring, csv_to_predictions
from threadlens.queries import (
    features,
    loading,
    models,
    network,
    streams,
    text,
    threads,
    topics,
)
from threadlens.session import build_session
from threadlens.sources.feather import FEATHER, read_feather
from threadlens.sources.tables import VersionedTable

_ENCODERS = ("encoder", "word_vectors")


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in :mod:`threadlens.queries`, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            threads,
            text,
            network,
            topics,
            features,
            streams,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("threadlens").setLevel(logging.INFO)
    arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="threadlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    salvage_parser = subparsers.add_parser(
        "salvage", help="write OUTPUT/salvaged from damaged CSV exports"
    )
    salvage_parser.add_argument(
        "--csv", required=True, help="CSV export, or a folder of them"
    )
    salvage_parser.add_argument("--output", required=True)
    salvage_parser.set_defaults(run=_salvage)

    features_parser = subparsers.add_parser(
        "features", help="write OUTPUT/features from comments"
    )
    source_group = features_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--comments", help="Parquet table of comments")
    source_group.add_argument("--csv", help="CSV export, or a folder of them")
    features_parser.add_argument(
        "--feather", action="store_true", help="also write OUTPUT/feather"
    )
    _add_feature_arguments(features_parser, _build_features)

    run_parser = subparsers.add_parser(
        "run", help="write OUTPUT/predictions from CSV exports in one go"
    )
    run_parser.add_argument(
        "--csv", required=True, help="CSV export, or a folder of them"
    )
    _add_feature_arguments(run_parser, _run_from_csv)

    train_parser = subparsers.add_parser(
        "train", help="start a state in OUTPUT that update keeps current"
    )
    train_parser.add_argument(
        "--comments", required=True, help="Parquet table of comments"
    )
    _add_feature_arguments(train_parser, _train)

    update_parser = subparsers.add_parser(
        "update", help="merge a feed into OUTPUT and score it again"
    )
    update_parser.add_argument("--feed", required=True, help="Parquet table of fetches")
    _add_feature_arguments(update_parser, _update)

    predict_parser = subparsers.add_parser(
        "predict", help="write OUTPUT/predictions from a feature table"
    )
    source_group = predict_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--features", help="table that the features command wrote"
    )
    source_group.add_argument("--feather", help="Feather file, or a folder of them")
    predict_parser.add_argument(
        "--tune", action="store_true", help="search for tree settings first"
    )
    predict_parser.add_argument("--output", required=True)
    predict_parser.set_defaults(run=_predict)

    tune_parser = subparsers.add_parser(
        "tune", help="search for tree settings, or go on with the search"
    )
    tune_parser.add_argument(
        "--features", required=True, help="table that the features command wrote"
    )
    tune_parser.add_argument(
        "--minutes", type=float, default=math.inf, help="start no fit after these"
    )
    tune_parser.add_argument(
        "--assist", action="store_true", help="only add fits to another run's search"
    )
    tune_parser.add_argument("--output", required=True)
    tune_parser.set_defaults(run=_tune)

    query_parser = subparsers.add_parser("query", help="run a ready-made query")
    query_parser.add_argument("name", choices=get_queries_by_name(), metavar="NAME")
    query_parser.add_argument(
        "--tables", required=True, help="folder of Parquet tables"
    )
    query_parser.add_argument(
        "--output", help="where to store the result instead of showing it"
    )
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        run=_list_queries
    )
    return parser


def _add_feature_arguments(parser: argparse.ArgumentParser, run: Callable) -> None:
    parser.add_argument(
        "--vectors", help="Parquet table of saved vectors, by comment name"
    )
    encoder_group = parser.add_mutually_exclusive_group()
    encoder_group.add_argument(
        "--word-vectors", help="Parquet table to encode texts with"
    )
    encoder_group.add_argument(
        "--encoder", metavar="MODULE:FACTORY", help="makes a sentence model"
    )
    parser.add_argument("--stop-words", help="Parquet table with a word column")
    parser.add_argument("--time-zone", default="UTC", help="zone of weekday and hour")
    parser.add_argument("--output", required=True)
    parser.set_defaults(run=run)


def _load_feature_inputs(
    arguments: argparse.Namespace, require_any_of: Sequence[str] = ()
) -> tuple[SparkSession, DataFrame | None, Encoder | None, FeatureOptions]:
    if require_any_of and not any(getattr(arguments, name) for name in require_any_of):
        options = " or ".join(f"--{name.replace('_', '-')}" for name in require_any_of)
        raise SystemExit(f"threadlens: this command needs {options}")
    spark = build_session()
    vectors_df, word_vectors_df, stop_words_df = (
        spark.read.parquet(path) if path else None
        for path in (arguments.vectors, arguments.word_vectors, arguments.stop_words)
    )
    encoder = WordVectorEncoder(word_vectors_df) if word_vectors_df else None
    if arguments.encoder:
        encoder = create_encoder_from_path(arguments.encoder)
    options = FeatureOptions(
        collect_stop_words(stop_words_df) if stop_words_df else None,
        arguments.time_zone,
    )
    return spark, vectors_df, encoder, options


def _salvage(arguments: argparse.Namespace) -> None:
    salvaged_df = salvage_csv(
        build_session(), arguments.csv, f"{arguments.output}/salvaged"
    )
    salvaged_df.groupBy("status", "problem").count().orderBy("status", "problem").show()


def _build_features(arguments: argparse.Namespace) -> None:
    spark, vectors_df, encoder, options = _load_feature_inputs(arguments)
    output_dir = arguments.output
    if arguments.csv:
        features_df = csv_to_feature_table(
            spark, arguments.csv, encoder, output_dir, options, vectors_df
        )
    else:
        comments_df = spark.read.parquet(arguments.comments)
        features_df = build_feature_table(
            comments_df, vectors_df, output_dir, options, encoder
        )
    if arguments.feather:
        VersionedTable(spark, f"{output_dir}/feather", file_format=FEATHER).replace(
            features_df
        )


def _run_from_csv(arguments: argparse.Namespace) -> None:
    spark, vectors_df, encoder, options = _load_feature_inputs(arguments)
    csv_to_predictions(
        spark, arguments.csv, encoder, arguments.output, options, vectors_df
    )


def _train(arguments: argparse.Namespace) -> None:
    spark, vectors_df, _, options = _load_feature_inputs(arguments, ["vectors"])
    comments_df = spark.read.parquet(arguments.comments)
    RecurringScoring(spark, arguments.output, options).train(comments_df, vectors_df)


def _update(arguments: argparse.Namespace) -> None:
    spark, _, encoder, options = _load_feature_inputs(arguments, _ENCODERS)
    feed_df = spark.read.parquet(arguments.feed)
    RecurringScoring(spark, arguments.output, options).update(feed_df, encoder)


def _predict(arguments: argparse.Namespace) -> None:
    spark = build_session()
    if arguments.feather:
        modelling = ScoreModelling(
            read_feather(spark, [arguments.feather]), arguments.output
        )
    else:
        modelling = ScoreModelling.of_table(spark, arguments.features, arguments.output)
    if arguments.tune:
        modelling.predict_tuned()
    else:
        modelling.predict()


def _tune(arguments: argparse.Namespace) -> None:
    modelling = ScoreModelling.of_table(
        build_session(), arguments.features, arguments.output
    )
    run_search = modelling.run_trials if arguments.assist else modelling.tune
    try:
        run_search(time_limit=60 * arguments.minutes)
    except SearchPausedError as error:
        n_fits = modelling.search_progress().count()
        raise SystemExit(f"threadlens: {n_fits} fits are stored, but {error}") from None


def _run_query(arguments: argparse.Namespace) -> None:
    spark = build_session()
    result_df = get_queries_by_name()[arguments.name](spark, arguments.tables)
    if arguments.output:
        VersionedTable(spark, arguments.output).replace(result_df)
    else:
        result_df.show()


def _list_queries(_: argparse.Namespace) -> None:
    for name, function in get_queries_by_name().items():
        print(f"{name:34}{function.__doc__}")

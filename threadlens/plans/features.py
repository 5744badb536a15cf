"""Pipeline that builds and writes the table of thread, text, network and topic features."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadlens import schema
from threadlens.errors import SchemaError
from threadlens.functions.comments import special_author_flags
from threadlens.functions.text import clean_body
from threadlens.ml.predictors import Predictors
from threadlens.operators import network, threads
from threadlens.operators.ancestry import ReplyForest
from threadlens.operators.cleaning import validate_comments
from threadlens.operators.embeddings import Encoder
from threadlens.operators.kmeans import KMeansSettings
from threadlens.operators.language import language_features
from threadlens.operators.network import NETWORK_FEATURES
from threadlens.operators.text import TEXT_FEATURES, with_text_features
from threadlens.operators.threads import THREAD_FEATURES
from threadlens.operators.topics import TOPIC_SETTINGS
from threadlens.operators.voterank import DEFAULT_SEATS
from threadlens.plans.ingest import ingest_csv, set_conflicts_aside, with_extra_columns
from threadlens.plans.vectors import cluster_comments
from threadlens.sources.csv_files import get_valid_records
from threadlens.sources.tables import VersionedTable, bucketed_parquet
from threadlens.support.concurrency import run_concurrently
from threadlens.support.scratch import scratch_scope

FEATURES = (*THREAD_FEATURES, *TEXT_FEATURES, *NETWORK_FEATURES, "clusters")


@dataclass(frozen=True)
class FeatureOptions:
    """Configuration for feature generation.

    ``stop_words`` defaults to Spark's English list. Setting ``sentiment_lexicon`` adds two features
    and ``tag_lexicon`` adds six; models use these additional features as well.
    """

    stop_words: Collection[str] | None = None
    time_zone: str = "UTC"
    influential_seats: int = DEFAULT_SEATS
    topics: KMeansSettings = TOPIC_SETTINGS
    sentiment_lexicon: DataFrame | None = None
    tag_lexicon: DataFrame | None = None


def build_comment_features(
    comments: DataFrame, options: FeatureOptions = FeatureOptions()
) -> DataFrame:
    """Add thread, text and network features to a materialized table with one row per comment.

    The author, parent and thread lookups run on key columns only. Their results and the reply
    graph metrics are joined to the text at the end. This takes one shuffle on ``name``; the text
    is not shuffled at all if it is bucketed as :func:`validate_comments` writes it.
    """
    if conflicting_cols := [
        name for name in comments.columns if name.lower() in FEATURES
    ]:
        raise SchemaError(f"the columns {conflicting_cols} have the names of features")
    hot = threads.find_hot_comment_keys(comments)

    def build_context() -> DataFrame:
        author_influence = network.compute_author_influence(
            comments, options.influential_seats, hot
        )
        lookups = {
            "author": author_influence,
            "link_id": network.thread_sizes(comments),
        }
        return threads.build_thread_context(comments, hot, lookups)

    context, graph_metrics = run_concurrently(
        comments.sparkSession,
        build_context,
        lambda: network.comment_metrics(ReplyForest.of(comments, hot)),
    )
    enriched_df = (
        threads.with_row_level_features(comments, options.time_zone)
        .join(context, "name")
        .join(graph_metrics, "name")
        .withColumns(
            {"author_implication": col("author_count"), **special_author_flags()}
        )
        .fillna(0, network.AUTHOR_METRICS)
    )
    features = with_text_features(enriched_df, options.stop_words).select(
        *comments.columns, *THREAD_FEATURES, *TEXT_FEATURES, *NETWORK_FEATURES
    )
    lexicons = (options.sentiment_lexicon, options.tag_lexicon)
    if any(lexicon is not None for lexicon in lexicons):
        texts = comments.select("name", clean_body().alias("body"))
        features = features.join(language_features(texts, *lexicons), "name")
    return features


def build_feature_table(
    raw_comments: DataFrame,
    vectors: DataFrame | None,
    output_path: str,
    options: FeatureOptions = FeatureOptions(),
    encoder: Encoder | None = None,
) -> DataFrame:
    """Build and write the ``features`` table under ``output_path``, preserving extra columns.

    Topics are computed from the saved ``vectors``, using ``encoder`` for comments that have none.
    If neither is given, an encoder is fitted on the comments. ``raw_comments`` may contain
    duplicates. Missing columns, null or conflicting names and reply cycles raise an error before
    the table is modified.
    """
    with scratch_scope(raw_comments.sparkSession):
        return _build_and_write_features(
            validate_comments(raw_comments), vectors, encoder, output_path, options
        )


def csv_to_feature_table(
    spark: SparkSession,
    csv_folder: str,
    encoder: Encoder | None,
    output_path: str,
    options: FeatureOptions = FeatureOptions(),
    vectors: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`build_feature_table`, but read from CSV exports that each have their own header.

    Invalid records are quarantined in ``records`` and conflicting names in ``comments``. Extra
    columns are preserved, and those with only numeric values become predictors.
    """
    records = get_valid_records(ingest_csv(spark, csv_folder, f"{output_path}/records"))
    with scratch_scope(spark):
        comments = with_extra_columns(
            set_conflicts_aside(records, f"{output_path}/comments"), records
        )
        return _build_and_write_features(
            comments, vectors, encoder, output_path, options
        )


def write_features(
    features: DataFrame, topics: DataFrame, output_path: str
) -> DataFrame:
    """Add each comment's ``clusters`` and write the ``features`` table under ``output_path``."""
    joined_df = features.join(topics, "name", "left").select(
        *features.columns, "clusters"
    )
    return get_feature_table(features.sparkSession, output_path).replace(joined_df)


def get_feature_table(spark: SparkSession, output_path: str) -> VersionedTable:
    """Return the ``features`` table under ``output_path``, bucketed for joins on ``name``."""
    return VersionedTable(
        spark, f"{output_path}/features", file_format=bucketed_parquet("name")
    )


def require_features(df: DataFrame) -> DataFrame:
    """Validate that ``df`` has every feature table column and return it unchanged."""
    schema.require_columns(df, schema.COMMENTS)
    numeric, categorical = Predictors.of(df)
    if missing := [name for name in FEATURES if name not in numeric + categorical]:
        raise SchemaError(f"the feature table lacks the numeric columns {missing}")
    return df


def _build_and_write_features(
    comments: DataFrame,
    vectors: DataFrame | None,
    encoder: Encoder | None,
    output_path: str,
    options: FeatureOptions,
) -> DataFrame:
    settings = options.topics
    stop_words = options.stop_words
    features, topics = run_concurrently(
        comments.sparkSession,
        lambda: build_comment_features(comments, options),
        lambda: cluster_comments(
            comments, output_path, vectors, encoder, settings, stop_words
        ),
    )
    return write_features(features, topics, output_path)

"""Queries on the structure and timing of threads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide, zeroifnull

from threadlens.functions.clock import posting_time
from threadlens.functions.comments import flag, is_root
from threadlens.operators import history, reports, threads
from threadlens.operators.ancestry import FOREST_INPUT_COLUMNS, ReplyForest
from threadlens.operators.cleaning import validate_comments, distinct_comments
from threadlens.queries import inputs
from threadlens.support.scratch import materialize
from threadlens.support.skew import HotKeys

AUDIENCE_TIME_ZONE = "America/New_York"


def thread_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each comment with ten thread position, timing and author activity features."""
    return threads.thread_features(validate_comments(inputs.read_export(spark, sf_dir)))


def point_in_time_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return thread and author network features as of each comment's posting time."""
    comments_df = distinct_comments(
        inputs.read_export(spark, sf_dir), *history.HISTORY_INPUT_COLUMNS
    )
    return history.point_in_time_features(materialize(comments_df, "comments"))


def parent_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each comment's parent score, reply delay and sibling count, without imputing nulls."""
    export_df = inputs.read_export(spark, sf_dir)
    comments_df = distinct_comments(
        export_df, "parent_id", "link_id", "created_utc", "ups"
    )
    return threads.with_parent(
        comments_df, hot=HotKeys.find(export_df, "parent_id")
    ).select(
        "name",
        is_root().alias("is_root"),
        "parent_found",
        "parent_ups",
        "time_since_parent",
        "parent_id_count",
    )


def comment_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each comment's depth and whether its ancestor chain reaches a root comment."""
    chains_df = ReplyForest.of_export(inputs.read_export(spark, sf_dir)).chains()
    return chains_df.select(
        "name",
        "top_name",
        flag(col("depth").isNotNull()).alias("is_rooted"),
        zeroifnull("depth").alias("depth"),
    )


def chain_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each comment's score with aggregates of its ancestors' scores."""
    chains_df = ReplyForest.of_export(inputs.read_export(spark, sf_dir)).chains()
    mean_ancestor_ups = try_divide("sum_ups_above", "n_scored_above").alias(
        "mean_ups_above"
    )
    return chains_df.select(
        "name", "ups", "n_above", "n_scored_above", mean_ancestor_ups, "max_ups_above"
    )


def author_running_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the author's running and total comment counts for each comment."""
    export_df = inputs.read_export(spark, sf_dir)
    comments_df = distinct_comments(export_df, "author", "created_utc")
    ranked_df = threads.with_author_position(
        comments_df, HotKeys.find(export_df, "author")
    )
    return ranked_df.select("name", "author", "num_comments", "author_count")


def local_time_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each comment's weekday and hour in the audience's time zone."""
    comments_df = distinct_comments(inputs.read_export(spark, sf_dir), "created_utc")
    return comments_df.withColumns(posting_time(AUDIENCE_TIME_ZONE))


def thread_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each thread's size, participants, time span and top-scoring comment."""
    columns = ("parent_id", "link_id", "author", "created_utc", "ups")
    return reports.thread_summary(
        distinct_comments(inputs.read_export(spark, sf_dir), *columns)
    )


def author_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate comment counts, replies received and scores by author."""
    columns = ("parent_id", "link_id", "author", "ups")
    return reports.author_activity(
        distinct_comments(inputs.read_export(spark, sf_dir), *columns)
    )


def score_by_posting_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate comment counts and scores by UTC weekday and hour."""
    comments_df = distinct_comments(
        inputs.read_export(spark, sf_dir), "created_utc", "ups"
    )
    return reports.score_by_posting_time(comments_df)


def score_by_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate scores and reply delays by comment depth."""
    export_df = inputs.read_export(spark, sf_dir)
    hot_keys = HotKeys.find(export_df, "parent_id", "link_id")
    return reports.score_by_depth(
        distinct_comments(export_df, *FOREST_INPUT_COLUMNS), hot_keys
    )


def score_by_thread_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate scores by time elapsed since the thread's first comment."""
    export_df = inputs.read_export(spark, sf_dir)
    comments_df = distinct_comments(export_df, "link_id", "created_utc", "ups")
    return reports.score_by_thread_age(comments_df, HotKeys.find(export_df, "link_id"))


def approx_reply_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate reply delay quantiles by the parent comment's posting hour."""
    export_df = inputs.read_export(spark, sf_dir)
    comments_df = distinct_comments(export_df, "parent_id", "created_utc")
    return reports.reply_delay_quantiles(
        comments_df, HotKeys.find(export_df, "parent_id")
    )

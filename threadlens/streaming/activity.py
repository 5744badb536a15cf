"""Streaming jobs that aggregate author and thread activity and join replies to their parents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from threadlens.functions.clock import hour_start
from threadlens.functions.comments import is_root
from threadlens.operators import graphs
from threadlens.operators.threads import build_parent_lookup
from threadlens.streaming.runner import (
    StreamJob,
    merge_counts_into,
    append_to,
    merge_into,
)
from threadlens.streaming.state import await_match, first_arrivals


def track_authors(comments: DataFrame, output: str) -> StreamJob:
    """Maintain each author's ``author_count``, ``first_utc``, ``last_utc`` and ``mean_ups``."""
    authored_comments = comments.select("name", "author", "created_utc", "ups").dropna(
        subset=["author"]
    )
    author_stats = (
        first_arrivals(authored_comments, "name")
        .groupBy("author")
        .agg(
            count("*").alias("author_count"),
            F.min("created_utc").alias("first_utc"),
            F.max("created_utc").alias("last_utc"),
            avg("ups").alias("mean_ups"),
        )
    )
    return merge_into(author_stats, output, key=["author"])


def track_threads(comments: DataFrame, output: str) -> StreamJob:
    """Maintain each thread's ``n_comments`` and ``n_roots`` per clock hour.

    The cumulative ``link_popularity`` is computed at read time, so a late-arriving comment updates
    one stored row instead of every subsequent hour.
    """
    key = ["link_id", "hour_start_utc"]
    comments_with_hour = comments.select(
        "name",
        "link_id",
        hour_start(col("created_utc")).alias("hour_start_utc"),
        is_root().alias("is_root"),
    )
    hourly_counts = (
        first_arrivals(comments_with_hour, "name")
        .groupBy(*key)
        .agg(count("*").alias("n_comments"), F.sum("is_root").alias("n_roots"))
    )
    running_total = F.sum("n_comments").over(
        Window.partitionBy("link_id").orderBy("hour_start_utc")
    )
    job = merge_into(hourly_counts, output, key)
    return job.read_as(lambda df: df.withColumn("link_popularity", running_total))


def join_with_parents(comments: DataFrame, output: str) -> StreamJob:
    """Append each reply's ``parent_ups`` and ``time_since_parent`` once its parent has arrived."""
    projected_df = comments.select("name", "parent_id", "link_id", "created_utc", "ups")
    replies = first_arrivals(
        projected_df.filter(is_root() == 0).drop("link_id", "ups"), "name"
    )
    parents = first_arrivals(build_parent_lookup(projected_df), "parent_id")
    joined_df = await_match(replies, parents, "parent_id", spread_by="name").select(
        "name",
        "parent_id",
        "parent_ups",
        (col("created_utc") - col("parent_utc")).alias("time_since_parent"),
    )
    return append_to(joined_df, output)


def track_author_edges(comments: DataFrame, output: str) -> StreamJob:
    """Maintain the ``weight`` of every edge from ``author_from`` to ``author_to``."""
    reply_authors = first_arrivals(
        graphs.reply_authors(comments), "parent_id", "author_from"
    )
    parent_authors = first_arrivals(graphs.parent_authors(comments), "parent_id")
    edges = await_match(
        reply_authors, parent_authors, "parent_id", spread_by="author_from"
    )
    return merge_counts_into(
        edges, output, key=["author_from", "author_to"], total="weight"
    )

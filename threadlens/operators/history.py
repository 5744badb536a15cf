"""Compute point-in-time thread and author network features as of each comment's creation.

Only strictly earlier comments count, which prevents future data from leaking into training.
Events are aggregated per key and second, and cumulative sums are computed at two levels: across a
key's periods of about an hour, and across the seconds within each period. This limits skew by
spreading a key's comments over one window partition per period.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, lit, struct

from threadlens.functions.comments import has_regular_author
from threadlens.support.scratch import materialize
from threadlens.support.skew import HotKeys

HISTORY_INPUT_COLUMNS = ("parent_id", "link_id", "author", "created_utc")
NETWORK_HISTORY_FEATURES = (
    "replies_received_before",
    "in_degree_before",
    "out_degree_before",
)
HISTORY_FEATURES = (
    "thread_comments_before",
    "siblings_before",
    "thread_age",
    *NETWORK_HISTORY_FEATURES,
)
PERIOD_SECONDS = 4_096


def point_in_time_features(comments: DataFrame) -> DataFrame:
    """Return ``name`` and :data:`HISTORY_FEATURES` for a materialized table with one row per comment.

    Network features count replies between regular authors, starting when both the reply and its
    parent exist. They are 0 for all other authors.
    """
    thread_totals = _cumulative_totals_before(
        comments, "link_id", {"thread_comments_before": count("*")}
    )
    sibling_totals = _cumulative_totals_before(
        comments, "parent_id", {"siblings_before": count("*")}
    )
    network_aggs = {name: F.sum(name) for name in NETWORK_HISTORY_FEATURES}
    network_totals = _cumulative_totals_before(
        _network_events(comments), "author", network_aggs
    )
    return (
        comments.join(
            thread_totals.withColumnRenamed("age", "thread_age"),
            ["link_id", "created_utc"],
        )
        .join(sibling_totals, ["parent_id", "created_utc"])
        .join(network_totals, ["author", "created_utc"], "left")
        .select("name", *HISTORY_FEATURES)
        .fillna(0)
    )


def _cumulative_totals_before(
    events: DataFrame, key: str, aggs: dict[str, Column]
) -> DataFrame:
    """For each ``key`` and event second, sum ``aggs`` over all of that key's earlier seconds.

    ``age`` is the time since the key's first event.
    """
    event_time = col("created_utc")
    key_window = Window.partitionBy(key).orderBy("period")
    period_window = Window.partitionBy(key, "period").orderBy(event_time)

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(window) - col(name)

    per_second = (
        events.groupBy(key, event_time)
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .withColumn("period", floor(event_time / PERIOD_SECONDS))
    )
    opening_totals = struct(
        F.min(event_time).over(key_window).alias("first_utc"),
        *(sum_preceding(name, key_window).alias(name) for name in aggs),
    )
    per_period = (
        per_second.groupBy(key, "period")
        .agg(
            F.min(event_time).alias("created_utc"),
            *(F.sum(name).alias(name) for name in aggs),
        )
        .select(key, "period", opening_totals.alias("opening"))
    )
    return per_second.join(per_period, [key, "period"]).select(
        key,
        event_time,
        (event_time - col("opening.first_utc")).alias("age"),
        *(
            (col("opening")[name] + sum_preceding(name, period_window)).alias(name)
            for name in aggs
        ),
    )


def _network_events(comments: DataFrame) -> DataFrame:
    """Return timestamped increments to each author's counts, plus a zero-valued event per comment."""
    regular_comments = comments.filter(has_regular_author())
    parents = regular_comments.select(
        col("name").alias("parent_id"),
        col("author").alias("answered"),
        col("created_utc").alias("parent_utc"),
    )
    effective_time = greatest("created_utc", "parent_utc").alias("created_utc")
    replies = HotKeys.find(regular_comments, "parent_id").join(
        regular_comments, parents, "parent_id", "inner"
    )
    replies = materialize(
        replies.select("author", "answered", effective_time), "replies"
    )
    edges = replies.groupBy("author", "answered").agg(
        F.min("created_utc").alias("created_utc")
    )

    def to_events(df: DataFrame, author_col: str, feature: str | None) -> DataFrame:
        increments = (
            lit(int(name == feature)).alias(name) for name in NETWORK_HISTORY_FEATURES
        )
        return df.select(col(author_col).alias("author"), "created_utc", *increments)

    return (
        to_events(regular_comments, "author", None)
        .union(to_events(replies, "answered", "replies_received_before"))
        .union(to_events(edges, "answered", "in_degree_before"))
        .union(to_events(edges, "author", "out_degree_before"))
    )

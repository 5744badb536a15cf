"""Summaries of threads, authors, scores and reply delays. Input has one row per comment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from threadlens.functions import clock
from threadlens.functions.comments import (
    has_regular_author,
    is_labelled,
    is_root,
    special_author_flags,
)
from threadlens.operators.ancestry import ReplyForest
from threadlens.operators.threads import build_parent_lookup, find_hot_comment_keys
from threadlens.support.ordering import median_from_counts
from threadlens.support.skew import HotKeys

DELAY_QUANTILES = {"p50_delay": 0.5, "p90_delay": 0.9, "p99_delay": 0.99}
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# Lower bounds of the thread age bins, in seconds since the first comment, up to one week.
THREAD_AGE_BOUNDS = (0, 60, 300, 900, 3_600, 14_400, 43_200, 86_400, 604_800)


def thread_summary(comments: DataFrame) -> DataFrame:
    """Summarize each ``link_id``: size, roots, orphans, participants, time span and top comment."""
    top_comment = F.min(when(col("ups").isNotNull(), struct(-col("ups"), "name")))
    thread_stats = comments.groupBy("link_id").agg(
        count("*").alias("link_popularity"),
        F.sum(is_root()).alias("n_roots"),
        count_distinct(when(has_regular_author(), col("author"))).alias("n_authors"),
        F.min("created_utc").alias("first_utc"),
        F.max("created_utc").alias("last_utc"),
        avg("ups").alias("mean_ups"),
        top_comment["name"].alias("top_name"),
    )
    orphan_counts = (
        comments.groupBy("link_id", "parent_id")
        .count()
        .join(build_parent_lookup(comments), "parent_id", "left_anti")
        .groupBy("link_id")
        .agg(F.sum((1 - is_root()) * col("count")).alias("n_orphans"))
    )
    columns = thread_stats.columns
    columns.insert(columns.index("n_authors"), "n_orphans")
    return (
        thread_stats.join(orphan_counts, "link_id", "left")
        .fillna(0, ["n_orphans"])
        .select(*columns)
    )


def author_activity(comments: DataFrame) -> DataFrame:
    """Count comments, threads and replies received per ``author``, and compute the mean score."""
    reply_counts = comments.groupBy(col("parent_id").alias("name")).agg(
        count("*").alias("replies")
    )
    flags = special_author_flags()
    return (
        comments.join(reply_counts, "name", "left")
        .withColumns(flags)
        .groupBy("author", *sorted(flags))
        .agg(
            count("author").alias("author_implication"),
            count_distinct("link_id").alias("n_threads"),
            zeroifnull(F.sum("replies")).alias("n_replies_received"),
            avg("ups").alias("mean_ups"),
        )
        .filter(col("author_implication") > 0)
    )


def score_by_posting_time(comments: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Compute comment counts and the mean and exact median score per ``weekday`` and ``hour``."""
    time_cols = clock.posting_time(time_zone)
    counts = comments.withColumns(time_cols).groupBy(*time_cols, "ups").count()
    n_labelled = F.sum(when(is_labelled(), col("count")).otherwise(0))
    agg_exprs = [
        F.sum("count").alias("n_comments"),
        n_labelled.alias("n_labelled"),
        try_divide(F.sum(col("ups") * col("count")), n_labelled).alias("mean_ups"),
    ]
    return median_from_counts(counts, list(time_cols), "ups", "median_ups", agg_exprs)


def score_by_depth(comments: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Aggregate scores and mean reply delay by ``depth``, using -1 if no root is reachable."""
    hot = hot or find_hot_comment_keys(comments)
    depths = ReplyForest.of(comments, hot).chains().select("name", "depth")
    return (
        hot.join(comments, build_parent_lookup(comments), "parent_id")
        .join(depths, "name")
        .groupBy(coalesce("depth", lit(-1)).alias("depth"))
        .agg(
            count("*").alias("n_comments"),
            count("ups").alias("n_labelled"),
            avg("ups").alias("mean_ups"),
            avg(_reply_delay()).alias("mean_delay"),
        )
    )


def score_by_thread_age(comments: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Aggregate scores by seconds since the thread's first comment, in bins from ``min_age``."""
    hot = hot or HotKeys.find(comments, "link_id")
    thread_starts = comments.groupBy("link_id").agg(
        F.min("created_utc").alias("first_utc")
    )
    age = col("created_utc") - col("first_utc")
    age_bin = greatest(*(when(age >= bound, bound) for bound in THREAD_AGE_BOUNDS))
    return (
        hot.join(comments, thread_starts, "link_id", "inner")
        .groupBy(age_bin.alias("min_age"))
        .agg(
            count("*").alias("n_comments"),
            count("ups").alias("n_labelled"),
            avg("ups").alias("mean_ups"),
        )
    )


def reply_delay_quantiles(comments: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Estimate the :data:`DELAY_QUANTILES` by the UTC ``hour`` at which the parent was posted."""
    hot = hot or HotKeys.find(comments, "parent_id")
    quantiles = percentile_approx(
        _reply_delay(), list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    parents = comments.select(
        col("name").alias("parent_id"), col("created_utc").alias("parent_utc")
    )
    return (
        hot.join(comments, parents, "parent_id", "inner")
        .groupBy(clock.hour(col("parent_utc")).alias("hour"))
        .agg(
            count("*").alias("n_replies"),
            *(quantiles[i].alias(name) for i, name in enumerate(DELAY_QUANTILES)),
        )
    )


def _reply_delay() -> Column:
    return col("created_utc") - col("parent_utc")

"""Comment features based on thread position, timing and author activity.

All operators expect one row per comment. Pass ``hot`` to reuse precomputed hot (skewed) keys
across operators; otherwise each operator detects its own.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from threadlens.functions.clock import posting_time
from threadlens.functions.comments import (
    flag,
    is_labelled,
    is_root,
    mentions_deleted,
    visible_body,
)
from threadlens.operators.ancestry import ReplyForest
from threadlens.support.concurrency import run_concurrently
from threadlens.support.ordering import add_row_numbers
from threadlens.support.scratch import materialize
from threadlens.support.skew import HotKeys

THREAD_FEATURES = (
    "parent_ups",
    "time_since_parent",
    "is_root",
    "depth",
    "weekday",
    "hour",
    "num_comments",
    "deleted",
    "author_count",
    "parent_id_count",
)
# Columns needed for joins between comments. The body is excluded to keep it out of the shuffles.
THREAD_KEYS = ("name", "parent_id", "link_id", "author", "created_utc", "ups")


def find_hot_comment_keys(comments: DataFrame) -> HotKeys:
    """Find the authors, parents and threads with too many comments for a single task."""
    return HotKeys.find(comments, "author", "parent_id", "link_id")


def build_parent_lookup(comments: DataFrame) -> DataFrame:
    """Build a lookup table of ``parent_ups`` and ``parent_utc``, keyed by ``parent_id``."""
    return comments.select(
        col("name").alias("parent_id"),
        col("ups").alias("parent_ups"),
        col("created_utc").alias("parent_utc"),
    )


def with_parent(
    replies: DataFrame, comments: DataFrame | None = None, hot: HotKeys | None = None
) -> DataFrame:
    """Join each reply to its parent in ``comments``, which defaults to ``replies``.

    Adds ``parent_found``, ``parent_ups``, ``time_since_parent`` (both null when unknown) and
    ``parent_id_count``, the number of comments that reply to the same parent.
    """
    comments = replies if comments is None else comments
    hot = hot or HotKeys.find(replies, "parent_id")
    parents = (
        comments.groupBy("parent_id")
        .agg(count("*").alias("parent_id_count"))
        .join(build_parent_lookup(comments), "parent_id", "left")
    )
    return hot.join(replies, parents, "parent_id").select(
        *replies.columns,
        flag(col("parent_utc").isNotNull()).alias("parent_found"),
        "parent_ups",
        (col("created_utc") - col("parent_utc")).alias("time_since_parent"),
        "parent_id_count",
    )


def with_author_position(comments: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Add each author's running comment count (``num_comments``) and total (``author_count``).

    Both are null when the author is null. A window would sort all of a hot author's comments in
    one task, so those rows are numbered with a distributed sort instead.
    """
    hot = hot or HotKeys.find(comments, "author")
    if not hot.any_in("author"):
        return _position_by_window(comments)
    is_hot_author = hot.may_be_hot("author") & col("author").isNotNull()
    return _position_by_window(comments.filter(~is_hot_author)).unionByName(
        _position_by_sort(comments.filter(is_hot_author), hot)
    )


def _position_by_window(comments: DataFrame) -> DataFrame:
    has_author = col("author").isNotNull()
    # Give each null-author comment its own window partition to avoid skew on the null key.
    author_window = Window.partitionBy(
        "author", when(~has_author, col("name"))
    ).orderBy("created_utc", "name")
    unbounded_window = author_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return comments.withColumns(
        {
            "num_comments": when(
                has_author, row_number().over(author_window).cast("bigint")
            ),
            "author_count": when(has_author, count("*").over(unbounded_window)),
        }
    )


def _position_by_sort(hot_comments: DataFrame, hot: HotKeys) -> DataFrame:
    numbered_df = add_row_numbers(
        hot_comments, ["author", "created_utc", "name"], "_place"
    )
    author_ranges = numbered_df.groupBy("author").agg(
        F.min("_place").alias("_first"), count("*").alias("author_count")
    )
    return (
        hot.join(numbered_df, author_ranges, "author", "inner")
        .withColumn("num_comments", col("_place") - col("_first") + 1)
        .drop("_place", "_first")
    )


def fill_with_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in each of ``columns`` with its mode. Ties resolve to the smallest value."""

    def impute_column(column: str):
        counts = df.filter(col(column).isNotNull()).groupBy(column).count()
        mode = counts.agg(min_by(column, struct(-col("count"), column)))
        return coalesce(column, mode.scalar())

    return df.withColumns({column: impute_column(column) for column in columns})


def thread_features(
    comments: DataFrame,
    time_zone: str = "UTC",
    hot: HotKeys | None = None,
    forest: ReplyForest | None = None,
) -> DataFrame:
    """Add the :data:`THREAD_FEATURES` and blank out missing or removed bodies.

    Root comments get ``time_since_parent`` 0, and ``parent_ups`` 0 if they are labelled. Remaining
    nulls in these two columns are imputed with the mode. ``depth`` is 0 when no root is reachable.
    Features are computed on the key columns and joined back to the text once, at the end.
    """
    hot = hot or find_hot_comment_keys(comments)
    context, forest = run_concurrently(
        comments.sparkSession,
        lambda: build_thread_context(comments, hot),
        lambda: forest or ReplyForest.of(comments, hot),
    )
    depths = forest.chains().select("name", zeroifnull("depth").alias("depth"))
    enriched_df = (
        with_row_level_features(comments, time_zone)
        .join(context, "name")
        .join(depths, "name")
    )
    return enriched_df.select(*comments.columns, *THREAD_FEATURES)


def with_row_level_features(comments: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Blank out missing or removed bodies and add the thread features that need no join."""
    row_features = {
        "is_root": is_root(),
        "deleted": mentions_deleted(),
        **posting_time(time_zone),
    }
    return comments.withColumn("body", visible_body()).withColumns(row_features)


def build_thread_context(
    comments: DataFrame, hot: HotKeys, lookups: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Build a materialized table of parent and author features, keyed by ``name``.

    ``lookups`` maps a join key from :data:`THREAD_KEYS` to an additional lookup table whose
    columns are added to the result. Each lookup shuffles only the columns it needs, and the
    results are joined on ``name``.
    """
    keys_df = comments.select(*THREAD_KEYS)
    features_by_key = {
        "author": with_author_position(
            keys_df.select("name", "author", "created_utc"), hot
        ),
        "parent_id": with_parent(
            keys_df.select("name", "parent_id", "created_utc"), keys_df, hot
        ),
    }
    for join_key, lookup_df in (lookups or {}).items():
        features_by_key[join_key] = hot.join(
            features_by_key.get(join_key, keys_df), lookup_df, join_key
        )
    context = keys_df
    for features_df in features_by_key.values():
        context = context.join(features_df.drop(*THREAD_KEYS[1:]), "name")
    is_root_comment = is_root() == 1
    context = context.withColumns(
        {
            "parent_ups": when(is_root_comment & is_labelled(), 0.0).otherwise(
                col("parent_ups")
            ),
            "time_since_parent": when(is_root_comment, 0).otherwise(
                col("time_since_parent")
            ),
        }
    ).drop("parent_found", *THREAD_KEYS[1:])
    return fill_with_mode(
        materialize(context, "context"), ["parent_ups", "time_since_parent"]
    )

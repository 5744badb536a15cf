"""Network metrics that are fitted on one table of comments and can be applied to any other."""

from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from threadlens.functions.comments import special_author_flags
from threadlens.operators import graphs
from threadlens.operators.ancestry import ReplyForest
from threadlens.operators.threads import find_hot_comment_keys
from threadlens.operators.voterank import DEFAULT_SEATS, elect_authors
from threadlens.schema import DELETED_AUTHOR
from threadlens.sources.versions import VersionLog
from threadlens.support.buckets import read_bucketed, write_bucketed
from threadlens.support.concurrency import run_concurrently
from threadlens.support.scratch import materialize
from threadlens.support.skew import HotKeys

COMMENT_METRICS = (
    "n_ancestors",
    "n_descendants",
    "com_degree_centrality",
    "com_out_degree_centrality",
    "com_in_degree_centrality",
)
AUTHOR_METRICS = (
    "author_implication",
    "author_degree_centrality",
    "author_out_degree_centrality",
    "author_in_degree_centrality",
    "author_is_influential",
)
AUTHOR_FEATURES = ("author_is_moderator", "author_is_deleted", *AUTHOR_METRICS)
NETWORK_FEATURES = (*COMMENT_METRICS, *AUTHOR_FEATURES, "link_popularity")


@dataclass(frozen=True)
class NetworkMetrics:
    """Three tables of metrics, keyed by ``name``, ``author`` and ``link_id``.

    They grow with the data, so they stay distributed and are applied by joins.
    """

    comments: DataFrame
    authors: DataFrame
    threads: DataFrame

    @classmethod
    def fit(
        cls,
        comments: DataFrame,
        n_influencers: int = DEFAULT_SEATS,
        hot: HotKeys | None = None,
        forest: ReplyForest | None = None,
    ) -> "NetworkMetrics":
        """Fit on a table with one row per comment. Raises :class:`ReplyCycleError` on a cycle."""
        hot = hot or find_hot_comment_keys(comments)
        comment_stats, author_stats = run_concurrently(
            comments.sparkSession,
            lambda: comment_metrics(forest or ReplyForest.of(comments, hot)).drop(
                "depth"
            ),
            lambda: _author_metrics(comments, n_influencers, hot),
        )
        return cls(comment_stats, author_stats, thread_sizes(comments))

    @classmethod
    def fit_for_arrivals(
        cls, comments: DataFrame, n_influencers: int = DEFAULT_SEATS
    ) -> "NetworkMetrics":
        """Fit only author and thread metrics, for new comments that are not in the reply graph."""
        empty_stats = comments.select(
            "name", *(lit(0.0).alias(metric) for metric in COMMENT_METRICS)
        ).limit(0)
        author_stats = _author_metrics(
            comments, n_influencers, HotKeys.find(comments, "parent_id")
        )
        return cls(empty_stats, author_stats, thread_sizes(comments))

    def transform(
        self, df: DataFrame, row_key: str = "name", hot: HotKeys | None = None
    ) -> DataFrame:
        """Add the :data:`NETWORK_FEATURES` to ``df``, whose rows are identified by ``row_key``.

        Metrics are null for an unseen name or thread, and 0 for an unseen author.
        """
        hot = hot or HotKeys.find(df, "name", "author", "link_id")
        # Join on name first, before other joins repartition input that is bucketed by name.
        enriched = hot.join(df, self.comments, "name", spread_by=row_key)
        enriched = self.with_author_and_thread(enriched, row_key, hot)
        return enriched.select(*df.columns, *NETWORK_FEATURES)

    def with_author_and_thread(
        self, df: DataFrame, row_key: str = "name", hot: HotKeys | None = None
    ) -> DataFrame:
        """Add only the author and thread features, available before a comment has any replies."""
        hot = hot or HotKeys.find(df, "author", "link_id")
        df = hot.join(df, self.authors, "author", spread_by=row_key)
        df = hot.join(df, self.threads, "link_id", spread_by=row_key)
        return df.fillna(0, AUTHOR_METRICS).withColumns(special_author_flags())

    def without_deleted_author(self) -> "NetworkMetrics":
        """Return a copy in which deleted accounts get zeros instead of their combined activity."""
        authors = self.authors.filter(col("author") != DELETED_AUTHOR)
        return NetworkMetrics(self.comments, authors, self.threads)

    def save(self, path: str) -> None:
        """Publish the three tables as one version, replacing any previously saved at ``path``.

        The comments table is by far the largest, so it is bucketed to avoid shuffling it in joins.
        """
        spark = self.comments.sparkSession
        with VersionLog(spark, path).publish() as folder:
            run_concurrently(
                spark,
                partial(write_bucketed, self.comments, f"{folder}/comments", "name"),
                partial(self.authors.write.parquet, f"{folder}/authors"),
                partial(self.threads.write.parquet, f"{folder}/threads"),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NetworkMetrics":
        """Load the latest version written by :meth:`save`."""
        folder = VersionLog(spark, path).latest().folder
        return cls(
            *(read_bucketed(spark, f"{folder}/{field.name}") for field in fields(cls))
        )


def comment_metrics(forest: ReplyForest) -> DataFrame:
    """Compute ``depth`` and the :data:`COMMENT_METRICS` for every ``name`` in the reply graph."""
    vertices = materialize(graphs.reply_vertices(forest), "vertices")
    return graphs.with_centrality(vertices, "com").select(
        col("vertex").alias("name"), "depth", *COMMENT_METRICS
    )


def compute_author_influence(
    comments: DataFrame, n_influencers: int, hot: HotKeys
) -> DataFrame:
    """Compute and materialize centralities and an influence flag for each author in the graph."""
    edges = materialize(graphs.author_edges(comments, hot), "edges")
    influencers = elect_authors(edges, n_influencers).select(
        "author", lit(1).alias("author_is_influential")
    )
    centrality = graphs.with_centrality(graphs.author_degrees(edges), "author")
    influence = centrality.join(influencers, "author", "left").drop(
        "in_degree", "out_degree"
    )
    return materialize(influence.fillna(0), "authors")


def thread_sizes(comments: DataFrame) -> DataFrame:
    """Count the comments in each thread as ``link_popularity``."""
    return comments.groupBy("link_id").agg(count("*").alias("link_popularity"))


def _author_metrics(comments: DataFrame, n_influencers: int, hot: HotKeys) -> DataFrame:
    return (
        comments.filter(col("author").isNotNull())
        .groupBy("author")
        .agg(count("*").alias("author_implication"))
        .join(compute_author_influence(comments, n_influencers, hot), "author", "left")
        .select("author", *AUTHOR_METRICS)
        .fillna(0)
    )

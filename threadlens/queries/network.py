"""Queries on the reply graph and the author graph."""

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators import graphs
from threadlens.operators.ancestry import FOREST_INPUT_COLUMNS, ReplyForest
from threadlens.operators.cleaning import distinct_comments
from threadlens.operators.network import NETWORK_FEATURES, NetworkMetrics
from threadlens.operators.threads import find_hot_comment_keys
from threadlens.operators.voterank import elect_authors
from threadlens.queries import inputs
from threadlens.support.ordering import add_row_numbers
from threadlens.support.scratch import materialize, new_scratch_path
from threadlens.support.skew import HotKeys


def comment_centrality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the degree centrality of every comment, post with replies and missing parent."""
    edges = graphs.reply_edges(inputs.read_export(spark, sf_dir))
    vertices = graphs.degrees(edges, "name", "parent_id", "vertex")
    vertices = materialize(
        vertices.select("vertex", "in_degree", "out_degree"), "vertices"
    )
    return graphs.with_centrality(vertices, "com")


def comment_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the graph ancestors and descendants of every vertex in the reply graph.

    Edges point from reply to parent, so ``n_ancestors`` counts direct and indirect replies
    and ``n_descendants`` counts the IDs in the parent chain.
    """
    forest = ReplyForest.of_export(inputs.read_export(spark, sf_dir))
    return graphs.reply_vertices(forest).select(
        "vertex", "n_ancestors", "n_descendants"
    )


def author_reply_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build author-to-author reply edges, weighted by the number of comments replied to."""
    return graphs.author_edges(inputs.read_export(spark, sf_dir))


def author_edges_sorted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all author edges with row numbers in ascending order of weight."""
    edges = author_reply_edges(spark, sf_dir)
    numbered_edges = add_row_numbers(
        edges, ["weight", "author_from", "author_to"], "row_no"
    )
    return numbered_edges.select("row_no", *edges.columns)


def author_centrality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each author's in-degree, out-degree and degree centralities."""
    degrees = materialize(
        graphs.author_degrees(author_reply_edges(spark, sf_dir)), "authors"
    )
    return graphs.with_centrality(degrees, "author")


def author_reciprocity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each author's reciprocity, which distinguishes conversation from one-way replies."""
    return graphs.author_reciprocity(
        graphs.author_pairs(inputs.read_export(spark, sf_dir))
    )


def author_friend_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each author's mean score with those of their neighbours in the author graph."""
    export_df = inputs.read_export(spark, sf_dir)
    scores = distinct_comments(export_df, "author", "ups")
    return graphs.friend_scores(graphs.author_pairs(export_df), scores)


def approx_author_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate author degrees with cardinality sketches, without deduplicating the edges."""
    pairs = graphs.author_pairs(inputs.read_export(spark, sf_dir))
    return graphs.approx_degrees(pairs, "author_from", "author_to", "author")


def influential_authors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return up to 1,000 influential authors in VoteRank order."""
    return elect_authors(materialize(author_reply_edges(spark, sf_dir), "edges"))


def network_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save thirteen comment, author and thread metrics, and add them to each comment."""
    comments = _load_comment_keys(spark, sf_dir)
    hot = find_hot_comment_keys(comments)
    features_df = _fit_and_reload_metrics(comments, hot).transform(comments, hot=hot)
    return features_df.select("name", *NETWORK_FEATURES)


def network_features_new_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit metrics on the export, save and reload them, then apply them to every feed record."""
    metrics = _fit_and_reload_metrics(_load_comment_keys(spark, sf_dir))
    feed_df = inputs.table(spark, sf_dir, "comment_feed")
    fetches = feed_df.select("fetch_id", "name", "author", "link_id").distinct()
    features_df = metrics.transform(fetches, row_key="fetch_id")
    return features_df.select("fetch_id", "name", *NETWORK_FEATURES)


def missing_parents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find parent comments missing from the export and count the orphaned replies under each."""
    export_df = inputs.read_export(spark, sf_dir)
    return graphs.find_missing_parents(ReplyForest.of_export(export_df), export_df)


def _fit_and_reload_metrics(
    comments: DataFrame, hot: HotKeys | None = None
) -> NetworkMetrics:
    path = new_scratch_path(comments.sparkSession, "metrics")
    NetworkMetrics.fit(comments, hot=hot).save(path)
    return NetworkMetrics.load(comments.sparkSession, path)


def _load_comment_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    comments = distinct_comments(
        inputs.read_export(spark, sf_dir), "author", *FOREST_INPUT_COLUMNS
    )
    return materialize(comments, "comments")

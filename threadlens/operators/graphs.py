"""Build the comment reply graph and the author interaction graph, and compute their metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    stack,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from threadlens.functions.comments import has_regular_author
from threadlens.operators.ancestry import ReplyForest
from threadlens.support.scratch import materialize
from threadlens.support.skew import HotKeys

# 8,192 registers per HyperLogLog sketch give a relative standard error of about 1.1%.
SKETCH_BITS = 13


def reply_edges(comments: DataFrame) -> DataFrame:
    """Return one directed edge from each comment (``name``) to its parent (``parent_id``)."""
    return comments.select("name", "parent_id").distinct()


def degrees(edges: DataFrame, source: str, target: str, vertex: str) -> DataFrame:
    """Compute ``out_degree`` and ``in_degree`` for every vertex. A self-loop counts in both."""
    return (
        _explode_endpoints(edges, source, target, vertex)
        .groupBy(vertex)
        .agg(
            count_if("outgoing").alias("out_degree"),
            count_if(~col("outgoing")).alias("in_degree"),
        )
    )


def approx_degrees(
    pairs: DataFrame, source: str, target: str, vertex: str
) -> DataFrame:
    """Estimate :func:`degrees` with bounded-size HyperLogLog sketches. ``pairs`` may have duplicates."""

    def approx_count_neighbors(condition):
        sketch = hll_sketch_agg(when(condition, xxhash64("partner")), SKETCH_BITS)
        return hll_sketch_estimate(sketch)

    return (
        _explode_endpoints(pairs, source, target, vertex)
        .groupBy(vertex)
        .agg(
            approx_count_neighbors(col("outgoing")).alias("out_degree"),
            approx_count_neighbors(~col("outgoing")).alias("in_degree"),
        )
    )


def _explode_endpoints(
    edges: DataFrame, source: str, target: str, vertex: str
) -> DataFrame:
    def endpoint(vertex_col: str, neighbor_col: str, outgoing: bool):
        return struct(
            col(vertex_col).alias(vertex),
            col(neighbor_col).alias("partner"),
            lit(outgoing).alias("outgoing"),
        )

    return edges.select(
        inline(array(endpoint(source, target, True), endpoint(target, source, False)))
    )


def with_centrality(vertices: DataFrame, prefix: str) -> DataFrame:
    """Add total, out- and in-degree centrality: degree / (n - 1), or 1 for a single-vertex graph."""
    n_other_vertices = vertices.agg(count("*") - 1).scalar()
    degree_exprs = {
        f"{prefix}_degree_centrality": col("out_degree") + col("in_degree"),
        f"{prefix}_out_degree_centrality": col("out_degree"),
        f"{prefix}_in_degree_centrality": col("in_degree"),
    }
    centralities = {
        name: try_divide(degree, col("_others"))
        for name, degree in degree_exprs.items()
    }
    return (
        vertices.withColumn("_others", n_other_vertices)
        .withColumns(
            {name: coalesce(value, lit(1.0)) for name, value in centralities.items()}
        )
        .drop("_others")
    )


def reply_vertices(forest: ReplyForest) -> DataFrame:
    """Compute degrees and reachability counts for every ``vertex``.

    Vertices are comments, posts with replies and missing parents. Edges point from reply to
    parent, so ``n_ancestors`` counts the replies below a vertex and ``n_descendants`` the vertices
    above it. ``depth`` is 0 if no root is reachable.
    """
    reach = forest.reach()
    reply_stats = reach.select(
        col("name").alias("vertex"),
        lit(1).alias("out_degree"),
        (col("n_above") + 1).alias("n_descendants"),
        "depth",
    )
    parent_stats = reach.select(
        col("parent_id").alias("vertex"),
        lit(1).alias("in_degree"),
        (col("n_below") + 1).alias("n_ancestors"),
    )
    metrics = ("n_ancestors", "n_descendants", "in_degree", "out_degree", "depth")
    return (
        reply_stats.unionByName(parent_stats, allowMissingColumns=True)
        .groupBy("vertex")
        .agg(*(zeroifnull(F.sum(metric)).alias(metric) for metric in metrics))
    )


def find_missing_parents(forest: ReplyForest, comments: DataFrame) -> DataFrame:
    """Return each ``parent_id`` that matches no comment or post, as a candidate for refetching.

    ``n_replies`` counts its direct replies and ``n_cut_off`` all orphaned comments in its subtree.
    """
    posts = comments.select(col("link_id").alias("parent_id")).distinct()
    return (
        forest.reach()
        .filter(col("n_above") == 0)
        .groupBy("parent_id")
        .agg(
            count("*").alias("n_replies"), F.sum(col("n_below") + 1).alias("n_cut_off")
        )
        .join(posts, "parent_id", "left_anti")
    )


def reply_authors(comments: DataFrame) -> DataFrame:
    """Return ``parent_id`` and ``author_from`` for every reply by a regular author."""
    return comments.filter(has_regular_author()).select(
        "parent_id", col("author").alias("author_from")
    )


def parent_authors(comments: DataFrame) -> DataFrame:
    """Return comments by regular authors as ``parent_id`` and ``author_to``, for joining to replies."""
    return comments.filter(has_regular_author()).select(
        col("name").alias("parent_id"), col("author").alias("author_to")
    )


def author_pairs(comments: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return one row per comment (by ``author_to``) and ``author_from`` who replied to it.

    Only regular authors are included. Duplicate input rows do not affect the result.
    """
    hot = hot or HotKeys.find(comments, "parent_id")
    replies = reply_authors(comments).distinct()
    parents = parent_authors(comments).distinct()
    return hot.join(replies, parents, "parent_id", "inner", spread_by="author_from")


def aggregate_author_pairs(pairs: DataFrame) -> DataFrame:
    """Aggregate pairs into author edges whose ``weight`` is the number of comments replied to."""
    return pairs.groupBy("author_from", "author_to").agg(count("*").alias("weight"))


def author_edges(comments: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return the author graph as an edge list of ``author_from``, ``author_to`` and ``weight``."""
    return aggregate_author_pairs(author_pairs(comments, hot))


def author_degrees(edges: DataFrame) -> DataFrame:
    """Count how many authors each ``author`` replies to and receives replies from."""
    return degrees(edges, "author_from", "author_to", "author")


def author_reciprocity(pairs: DataFrame) -> DataFrame:
    """Count each author's neighbors in either direction and mutual neighbors, and compute the ratio.

    ``pairs`` may have duplicates. Self-replies are ignored, and authors without neighbors are
    omitted.
    """
    source = col("author_from")
    target = col("author_to")
    undirected_edges = (
        pairs.filter(source != target)
        .groupBy(
            least(source, target).alias("one"), greatest(source, target).alias("other")
        )
        .agg((bool_or(source < target) & bool_or(source > target)).alias("mutual"))
    )
    return (
        undirected_edges.select(
            explode(array("one", "other")).alias("author"), "mutual"
        )
        .groupBy("author")
        .agg(count("*").alias("n_partners"), count_if("mutual").alias("n_mutual"))
        .withColumn("reciprocity", col("n_mutual") / col("n_partners"))
    )


def friend_scores(pairs: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the mean score of each ``author`` with friends, and aggregates of their friends' means.

    Two different authors are friends if either has replied to the other in ``pairs``. Friends are
    weighted equally, and those without a scored comment count only in ``n_friends``. ``comments``
    must have one row per comment.
    """
    source = col("author_from")
    target = col("author_to")
    both_directions = stack(lit(2), source, target, target, source).alias(
        "author", "friend"
    )
    edges = materialize(
        pairs.filter(source != target).select(both_directions).distinct(), "friends"
    )
    mean_scores = (
        comments.filter(has_regular_author())
        .groupBy("author")
        .agg(avg("ups").alias("mean"))
    )
    friend_stats = (
        HotKeys.find(edges, "friend")
        .join(
            edges,
            mean_scores.withColumnRenamed("author", "friend"),
            "friend",
            spread_by="author",
        )
        .groupBy("author")
        .agg(
            count("*").alias("n_friends"),
            count("mean").alias("n_scored_friends"),
            avg("mean").alias("friends_mean_ups"),
            F.max("mean").alias("friends_max_ups"),
        )
    )
    return mean_scores.withColumnRenamed("mean", "mean_ups").join(
        friend_stats, "author"
    )

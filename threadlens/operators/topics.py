"""Topic clustering of comments based on their embeddings."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    row_number,
    struct,
)

from threadlens import schema
from threadlens.functions.comments import flag
from threadlens.functions.text import normalized_words
from threadlens.operators.embeddings import get_valid_vectors, get_comment_vectors
from threadlens.operators.kmeans import (
    Centroids,
    Clustering,
    KMeansSettings,
    fit_kmeans,
)
from threadlens.support.ordering import is_in_hash_sample
from threadlens.support.scratch import materialize

TOPIC_SETTINGS = KMeansSettings(k=10, starts=20)
SAMPLE_PER_TOPIC = 256


def assign_cluster_ids(vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Replace ``embedding`` with ``clusters``, the ID of the nearest centroid."""
    passthrough_cols = [column for column in vectors.columns if column != "embedding"]
    cluster_id = col("cluster_id").cast("int").alias("clusters")
    return centroids.assign(vectors).select(*passthrough_cols, cluster_id)


def fit_topics(
    comments: DataFrame,
    saved_vectors: DataFrame,
    settings: KMeansSettings = TOPIC_SETTINGS,
) -> tuple[DataFrame, Clustering]:
    """Cluster the vectors of ``comments``, ignoring vectors with no matching comment.

    Returns ``name`` and ``clusters`` for each comment that has a vector, and the fitted centroids.
    """
    vectors = materialize(get_comment_vectors(comments, saved_vectors), "vectors")
    clustering = fit_kmeans(vectors, settings)
    return assign_cluster_ids(vectors, clustering.centroids), clustering


def fit_topics_on_sample(
    saved_vectors: DataFrame,
    settings: KMeansSettings = TOPIC_SETTINGS,
    samples_per_topic: int = SAMPLE_PER_TOPIC,
) -> DataFrame:
    """Fit k-means on a uniform sample and assign every vector to a cluster.

    Returns ``name``, ``in_sample`` and ``clusters``. Vectors outside the sample are not shuffled.
    """
    non_null_df = saved_vectors.select(*schema.VECTORS).filter(
        col("embedding").isNotNull()
    )
    in_sample = is_in_hash_sample(
        non_null_df.select("name").distinct(),
        samples_per_topic * settings.k,
        settings.seed,
    )
    sample_df = materialize(get_valid_vectors(non_null_df.filter(in_sample)), "sample")
    flagged_df = non_null_df.withColumn("in_sample", flag(in_sample))
    return assign_cluster_ids(
        flagged_df, fit_kmeans(sample_df, settings).centroids
    ).distinct()


def nearest_centroids(saved_vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Return ``cluster_id`` and ``squared_distance`` per ``name``; both are null for null vectors.

    Rows are deduplicated only after each vector has been reduced to these two values.
    """
    assignments = centroids.assign(saved_vectors.select(*schema.VECTORS))
    return assignments.drop("embedding").dropDuplicates(["name"])


def topic_profile(
    comments: DataFrame, saved_vectors: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Summarize each cluster: comment and thread counts, scores, and the most central comment."""
    assignments = nearest_centroids(saved_vectors, Centroids.from_table(centroids))
    cluster_stats = (
        comments.join(assignments, "name")
        .groupBy("cluster_id")
        .agg(
            count("*").alias("n_comments"),
            count_distinct("link_id").alias("n_threads"),
            count("ups").alias("n_labelled"),
            avg("ups").alias("mean_ups"),
            F.min(struct("squared_distance", "name"))["name"].alias("closest_name"),
        )
    )
    return (
        centroids.select("cluster_id")
        .join(cluster_stats, "cluster_id", "left")
        .fillna(0, ["n_comments", "n_threads", "n_labelled"])
    )


def top_topic_words(
    texts: DataFrame,
    assignments: DataFrame,
    stop_words: Collection[str],
    words_per_topic: int = 10,
) -> DataFrame:
    """Return the most representative words per ``cluster_id``, with a 1-based ``word_rank``.

    A word's ``weight`` is its count in the topic (``n_uses``) times the topic's share of its total
    count, which favors words that are frequent in the topic and rare elsewhere.
    """
    word_counts = (
        texts.join(assignments.dropna(subset=["cluster_id"]), "name")
        .select("cluster_id", explode(normalized_words(col("body"))).alias("word"))
        .filter(~col("word").isin(sorted(stop_words)))
        .groupBy("cluster_id", "word")
        .agg(count("*").alias("n_uses"))
    )
    topic_share = col("n_uses") / F.sum("n_uses").over(Window.partitionBy("word"))
    # Spark applies the rank limit per input partition first, so no task sorts an entire topic.
    rank = row_number().over(
        Window.partitionBy("cluster_id").orderBy(desc("weight"), "word")
    )
    return (
        word_counts.withColumn("weight", col("n_uses") * topic_share)
        .select("cluster_id", rank.alias("word_rank"), "word", "n_uses", "weight")
        .filter(col("word_rank") <= words_per_topic)
    )

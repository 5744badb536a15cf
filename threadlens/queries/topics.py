"""Queries that embed comments and cluster them into topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadlens.operators import embeddings, kmeans, topics
from threadlens.operators.cleaning import cleaned_texts, distinct_comments
from threadlens.plans.vectors import VectorStore, cluster_comments
from threadlens.queries import inputs
from threadlens.sources.tables import VersionedTable
from threadlens.support.scratch import materialize, new_scratch_path


def attach_saved_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join each comment to its saved vector."""
    comments_df = distinct_comments(inputs.read_export(spark, sf_dir))
    return embeddings.attach_vectors(comments_df, _load_saved_vectors(spark, sf_dir))


def embed_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each cleaned text with the supplied word vectors and save the result."""
    vectors_df = inputs.load_word_encoder(spark, sf_dir).encode(
        cleaned_texts(inputs.read_export(spark, sf_dir))
    )
    return VersionedTable(
        spark, new_scratch_path(spark, "vectors"), key=["name"]
    ).replace(vectors_df)


def backfill_saved_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the saved vectors, encoding only the comments that lack one."""
    store = VectorStore(spark, new_scratch_path(spark, "vectors"))
    store.start_from(_load_saved_vectors(spark, sf_dir))
    return store.top_up(
        inputs.read_export(spark, sf_dir), inputs.load_word_encoder(spark, sf_dir)
    )


def topic_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the saved vectors into ten topics; comments without a vector get a null topic."""
    comments_df = distinct_comments(inputs.read_export(spark, sf_dir))
    assignments_df = cluster_comments(
        comments_df,
        new_scratch_path(spark, "topics"),
        _load_saved_vectors(spark, sf_dir),
    )
    return comments_df.join(assignments_df, "name", "left")


def topic_clusters_from_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode the texts, save the vectors, and cluster them into ten topics."""
    export_df = inputs.read_export(spark, sf_dir)
    encoder = inputs.load_word_encoder(spark, sf_dir)
    return cluster_comments(
        export_df, new_scratch_path(spark, "topics"), encoder=encoder
    )


def topic_clusters_from_trained_encoder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an encoder on the comments, save their vectors, and cluster them into ten topics."""
    output_path = new_scratch_path(spark, "topics")
    stop_words = inputs.stop_words(spark, sf_dir)
    assignments_df = cluster_comments(
        inputs.read_export(spark, sf_dir), output_path, stop_words=stop_words
    )
    vectors_df = VectorStore(spark, f"{output_path}/vectors").table.read()
    return vectors_df.select("name", "embedding").join(assignments_df, "name")


def sampled_topic_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign every saved vector to one of ten centroids fitted on a small sample."""
    return topics.fit_topics_on_sample(_load_saved_vectors(spark, sf_dir))


def topic_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit eight centroids on all saved vectors and return them with cluster sizes and inertia."""
    vectors_df = materialize(
        embeddings.get_valid_vectors(_load_saved_vectors(spark, sf_dir)), "vectors"
    )
    centroids_df = kmeans.fit_kmeans(vectors_df).to_table(spark)
    cluster_no = col("cluster_id").cast("int").alias("cluster_no")
    return centroids_df.select(cluster_no, "centroid", "n_vectors", "inertia")


def assign_nearest_centroid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each saved vector to the nearest supplied centroid."""
    return topics.nearest_centroids(
        _load_saved_vectors(spark, sf_dir), inputs.centroids(spark, sf_dir)
    )


def refine_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run k-means to convergence from the supplied centroids, preserving their cluster IDs."""
    vectors_df = embeddings.get_valid_vectors(_load_saved_vectors(spark, sf_dir))
    return kmeans.refine_kmeans(vectors_df, inputs.centroids(spark, sf_dir)).to_table(
        spark
    )


def topic_score_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the comment count, scores and closest comment for each supplied centroid."""
    comments_df = distinct_comments(inputs.read_export(spark, sf_dir), "link_id", "ups")
    centroids_df = inputs.table(spark, sf_dir, "start_centroids")
    return topics.topic_profile(
        comments_df, _load_saved_vectors(spark, sf_dir), centroids_df
    )


def topic_top_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most distinctive words in each supplied centroid's cluster."""
    texts_df = cleaned_texts(inputs.read_export(spark, sf_dir))
    assignments_df = assign_nearest_centroid(spark, sf_dir)
    return topics.top_topic_words(
        texts_df, assignments_df, inputs.stop_words(spark, sf_dir)
    )


def _load_saved_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return inputs.table(spark, sf_dir, "comment_vectors")

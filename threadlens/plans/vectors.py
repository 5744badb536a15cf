"""Incremental storage of comment embeddings to avoid re-encoding, and topic clustering on them."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from threadlens.errors import VectorLengthError
from threadlens.functions.text import clean_body
from threadlens.operators.cleaning import cleaned_texts
from threadlens.operators.embeddings import (
    Encoder,
    get_valid_vectors,
    get_embedding_dim,
)
from threadlens.operators.kmeans import Centroids, KMeansSettings
from threadlens.operators.latent import LatentEncoder
from threadlens.operators.topics import TOPIC_SETTINGS, fit_topics, assign_cluster_ids
from threadlens.sources.tables import VersionedTable
from threadlens.sources.versions import VersionLog
from threadlens.support.scratch import materialize, scratch_scope


class VectorStore:
    """A table of ``name``, a non-null ``embedding``, and its ``origin``: 'saved' or 'encoded'.

    Each vector is stored with a hash of its cleaned source text, which is used to detect edits.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, key=["name"])

    def start_from(
        self, saved_vectors: DataFrame, comments: DataFrame | None = None
    ) -> None:
        """Initialize the store from precomputed vectors. Does nothing if it already exists.

        If the source ``comments`` are given, only their vectors are imported. Otherwise the text
        hashes are null, and the imported vectors are never considered stale.
        """
        if self.table.exists():
            return
        vectors = get_valid_vectors(saved_vectors).withColumn("origin", lit("saved"))
        if comments is None:
            self.table.replace(
                vectors.withColumn("text_hash", lit(None).cast("bigint"))
            )
        else:
            self.table.replace(vectors.join(_text_hashes(comments), "name"))

    def top_up(self, comments: DataFrame, encoder: Encoder) -> DataFrame:
        """Encode comments with a missing or stale vector, upsert them, and return all stored rows."""
        if not self.table.exists():
            return self.table.replace(_encode(comments, encoder)).drop("text_hash")
        stored_vectors = self.table.read()
        stored_hashes = stored_vectors.select(
            col("name").alias("known"), col("text_hash").alias("known_hash")
        )
        is_unchanged = coalesce(col("text_hash") == col("known_hash"), lit(True))
        pending_keys = _text_hashes(comments).join(
            stored_hashes, (col("name") == stored_hashes.known) & is_unchanged, "anti"
        )
        with scratch_scope(comments.sparkSession):
            # Materialize the keys first so a small key set filters comments before any text is shuffled.
            pending_comments = comments.join(
                materialize(pending_keys.select("name"), "due"), "name", "semi"
            )
            new_vectors = materialize(_encode(pending_comments, encoder), "encoded")
            if embedding_dim := get_embedding_dim(new_vectors):
                if any(
                    len(row.embedding) != embedding_dim
                    for row in stored_vectors.take(1)
                ):
                    raise VectorLengthError(
                        f"the encoder's {embedding_dim} values do not fit the store"
                    )
                self.table.merge(new_vectors)
        return self.table.read().drop("text_hash")


def cluster_comments(
    comments: DataFrame,
    output_path: str,
    vectors: DataFrame | None = None,
    encoder: Encoder | None = None,
    settings: KMeansSettings = TOPIC_SETTINGS,
    stop_words: Collection[str] | None = None,
) -> DataFrame:
    """Return ``name`` and ``clusters`` for comments with a vector, and write the ``centroids`` table.

    ``encoder`` encodes the comments missing from the saved ``vectors``. Its results are stored in
    the ``vectors`` table under ``output_path``, so a restart does not re-encode them. If neither is
    given, the encoder comes from :func:`load_or_fit_encoder`, which excludes ``stop_words``.
    """
    spark = comments.sparkSession
    if vectors is None and encoder is None:
        encoder = load_or_fit_encoder(comments, output_path, stop_words)
    if encoder is not None:
        store = VectorStore(spark, f"{output_path}/vectors")
        if vectors is not None:
            store.start_from(vectors, comments)
        vectors = store.top_up(comments, encoder)
    topics, clustering = fit_topics(comments, vectors, settings)
    VersionedTable(spark, f"{output_path}/centroids").replace(
        clustering.to_table(spark).coalesce(1)
    )
    return topics


def load_or_fit_encoder(
    comments: DataFrame, output_path: str, stop_words: Collection[str] | None = None
) -> LatentEncoder:
    """Load the encoder under ``output_path``, fitting it on ``comments`` and saving it if missing."""
    spark = comments.sparkSession
    version_log = VersionLog(spark, f"{output_path}/encoder")
    if not version_log.current():
        with scratch_scope(spark), version_log.publish() as folder:
            LatentEncoder.fit(cleaned_texts(comments), stop_words).save(spark, folder)
    return LatentEncoder.load(spark, version_log.latest().folder)


def assign_learned_topics(comments: DataFrame, output_path: str) -> DataFrame:
    """Return ``name`` and ``clusters`` using the encoder and centroids under ``output_path``."""
    spark = comments.sparkSession
    encoder = LatentEncoder.load(
        spark, VersionLog(spark, f"{output_path}/encoder").latest().folder
    )
    centroids = Centroids.from_table(
        VersionedTable(spark, f"{output_path}/centroids").read()
    )
    return assign_cluster_ids(encoder.encode(cleaned_texts(comments)), centroids)


def _text_hashes(comments: DataFrame) -> DataFrame:
    return comments.select("name", xxhash64(clean_body()).alias("text_hash")).distinct()


def _encode(comments: DataFrame, encoder: Encoder) -> DataFrame:
    vectors = encoder.encode(cleaned_texts(comments)).select("name", "embedding")
    return vectors.withColumn("origin", lit("encoded")).join(
        _text_hashes(comments), "name"
    )

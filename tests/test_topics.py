import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from tests.helpers import (
    assert_same_rows,
    index_by_key,
    make_comment,
    make_df,
    override_spark_conf,
)
from tests.stand_ins import HashedWordsModel, FailOnEncodeModel
from threadlens.errors import VectorLengthError
from threadlens.operators.embeddings import (
    SentenceEncoder,
    attach_vectors,
    get_valid_vectors,
)
from threadlens.operators.kmeans import (
    Centroids,
    KMeansSettings,
    fit_kmeans,
    refine_kmeans,
)
from threadlens.plans.vectors import VectorStore, cluster_comments
from threadlens.queries import inputs, topics
from threadlens.support.limits import BLOCK_ROWS
from threadlens.support.small import create_small_dataframe


def make_vector_df(spark, points):
    rows = [(f"v{i}", point) for i, point in enumerate(points)]
    return create_small_dataframe(spark, rows, "name string, embedding array<float>")


def saved(spark, folder):
    return get_valid_vectors(inputs.table(spark, folder, "comment_vectors"))


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def evaluate_clustering(labels, vectors):
    """Return the inertia and the fraction of vectors assigned to their nearest cluster mean."""
    points = np.array([vectors[name] for name in labels])
    _, assignments = np.unique(list(labels.values()), return_inverse=True)
    distances = squared_distances(
        points,
        np.array(
            [points[assignments == i].mean(axis=0) for i in np.unique(assignments)]
        ),
    )
    return (
        distances[np.arange(len(assignments)), assignments].sum(),
        (distances.argmin(axis=1) == assignments).mean(),
    )


def reference_inertia(vectors, k=10, n_init=20):
    """Return the lowest inertia over ``n_init`` randomly initialized runs of Lloyd's algorithm."""
    points = np.array(list(vectors.values()))
    rng = np.random.default_rng(1)
    inertias = []
    for _ in range(n_init):
        labels, centroids = None, rng.choice(points, k, replace=False)
        while not np.array_equal(
            labels, labels := squared_distances(points, centroids).argmin(axis=1)
        ):
            centroids = np.array(
                [points[labels == i].mean(axis=0) for i in np.unique(labels)]
            )
        inertias.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(inertias)


def assert_well_clustered(labels, vectors):
    inertia, nearest_fraction = evaluate_clustering(labels, vectors)
    assert nearest_fraction >= 0.99
    assert inertia <= 1.1 * reference_inertia({name: vectors[name] for name in labels})


def test_finds_well_separated_clusters(spark):
    vectors_df = make_vector_df(spark, [[0, 0], [0, 2], [10, 0], [10, 2]])
    clustering = fit_kmeans(vectors_df, KMeansSettings(k=2))
    assert sorted(clustering.centroids.points.tolist()) == [[0, 1], [10, 1]]
    assert clustering.inertia.sum() == 4


def test_rare_vectors_get_centroids_and_extra_clusters_stay_empty(spark):
    vectors_df = make_vector_df(spark, [[0, 0]] * 3_000 + [[5, 0], [0, 5]])
    clustering = fit_kmeans(vectors_df, KMeansSettings(k=5, starts=2))
    assert sorted(clustering.sizes) == [0, 0, 1, 1, 3_000]


def test_initialization_seeds_small_distant_cluster(spark):
    vectors_df = spark.range(200_000).selectExpr(
        "string(id) AS name",
        "array(float(if(id % 10000 = 0, 1000, sin(id))), float(10 * (id % 2))) AS embedding",
    )
    init_only_settings = KMeansSettings(k=3, starts=1, max_iterations=0)
    clustering = fit_kmeans(vectors_df, init_only_settings)
    assert sorted(clustering.sizes) == [20, 99_980, 100_000]
    with override_spark_conf(spark, {BLOCK_ROWS.setting: 1_000}):
        repartitioned_clustering = fit_kmeans(
            vectors_df.repartition(3), init_only_settings
        )
    assert repartitioned_clustering.centroids.points == pytest.approx(
        clustering.centroids.points
    )


def test_initialization_keeps_sampling_when_duplicates_dominate(spark):
    vectors_df = make_vector_df(spark, [[100.0**n] for n in range(8)] * 200)
    clustering = fit_kmeans(vectors_df, KMeansSettings(k=8, starts=1, max_iterations=0))
    assert clustering.sizes.tolist() == [200] * 8


def test_empty_input_fits_no_centroids_and_leaves_existing_ones_unchanged(spark):
    empty_df = make_vector_df(spark, [])
    assert fit_kmeans(empty_df).to_table(spark).isEmpty()
    initial_centroids = Centroids(np.array([7]), np.array([[1.0, 2.0]]))
    assert refine_kmeans(empty_df, initial_centroids).to_table(spark).collect() == [
        (7, [1.0, 2.0], 0, 0.0)
    ]


def test_refinement_matches_lloyd_reference_including_ties(spark, odd_tables):
    points = np.array(
        list(index_by_key(saved(spark, odd_tables), "embedding").values())
    )
    initial_centroids = inputs.centroids(spark, odd_tables)
    centroids = initial_centroids.points.copy()
    for _ in range(300):
        labels = squared_distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    min_distances = squared_distances(points, centroids).min(axis=1)
    expected = [
        (
            cluster_id,
            centroids[i].tolist(),
            int((labels == i).sum()),
            float(min_distances[labels == i].sum()),
        )
        for i, cluster_id in enumerate(initial_centroids.ids.tolist())
    ]
    with override_spark_conf(spark, {BLOCK_ROWS.setting: 50}):
        assert_same_rows(topics.refine_centroids(spark, odd_tables), expected)


def test_inertia_is_comparable_to_spark_ml_kmeans(spark, medium_tables):
    vectors_df = saved(spark, medium_tables)
    points = np.array(list(index_by_key(vectors_df, "embedding").values()))
    centroid_rows = sorted(topics.topic_centroids(spark, medium_tables).collect())
    distances = squared_distances(
        points, np.array([row.centroid for row in centroid_rows])
    )
    inertia = sum(row.inertia for row in centroid_rows)
    assert [row.n_vectors for row in centroid_rows] == np.bincount(
        distances.argmin(axis=1)
    ).tolist()
    assert inertia == pytest.approx(distances.min(axis=1).sum())
    features_col = array_to_vector("embedding").alias("features")
    spark_ml_model = KMeans(k=8, seed=1).fit(vectors_df.select(features_col))
    assert inertia <= 1.01 * spark_ml_model.summary.trainingCost


def test_assigns_topics_only_to_comments_with_vectors(spark, odd_tables):
    vectors = index_by_key(saved(spark, odd_tables), "embedding")
    labels = index_by_key(topics.topic_clusters(spark, odd_tables), "clusters")
    non_null_labels = {
        name: label for name, label in labels.items() if label is not None
    }
    assert set(non_null_labels) == set(labels) & set(vectors)
    assert set(non_null_labels.values()) == set(range(10))
    assert_well_clustered(non_null_labels, vectors)


def test_topic_clusters_from_text_converge(spark, small_tables):
    vectors = index_by_key(topics.embed_comments(spark, small_tables), "embedding")
    labels = index_by_key(
        topics.topic_clusters_from_text(spark, small_tables), "clusters"
    )
    assert set(labels) == set(vectors)
    assert_well_clustered(labels, vectors)


def test_sampled_fit_inertia_is_close_to_full_fit(spark, medium_tables):
    vectors_df = saved(spark, medium_tables)
    result_df = topics.sampled_topic_clusters(spark, medium_tables)
    assert sum(index_by_key(result_df, "in_sample").values()) == 2_560
    inertia, _ = evaluate_clustering(
        index_by_key(result_df, "clusters"), index_by_key(vectors_df, "embedding")
    )
    assert (
        inertia
        <= 1.05 * fit_kmeans(vectors_df, KMeansSettings(k=10, starts=20)).inertia.sum()
    )


def test_rejects_mismatched_vector_lengths(spark):
    with pytest.raises(VectorLengthError):
        attach_vectors(
            make_df(spark, [make_comment("v0")]),
            make_vector_df(spark, [[1], [1, 2], None]),
        )


def test_sentence_encoder_uses_batch_size_of_80(spark):
    class BatchSizeModel:
        def encode(self, texts):
            return np.full((len(texts), 1), len(texts))

    texts_df = spark.range(0, 161, 1, 1).selectExpr("id AS name", "'text' AS body")
    batch_sizes = index_by_key(
        SentenceEncoder(BatchSizeModel).encode(texts_df), "embedding"
    )
    assert sorted(batch_sizes.values()) == [[1]] + [[80]] * 160


def test_batching_does_not_change_sentence_embeddings(spark, odd_tables):
    texts_df = topics.cleaned_texts(inputs.read_export(spark, odd_tables))
    batched = index_by_key(
        SentenceEncoder(HashedWordsModel).encode(texts_df), "embedding"
    )
    bodies = index_by_key(texts_df, "body")
    unbatched = {
        name: HashedWordsModel().encode([body])[0] for name, body in bodies.items()
    }
    assert batched == {
        name: np.float32(vector).tolist() for name, vector in unbatched.items()
    }


def test_backfill_encodes_each_missing_comment_once(spark, tmp_path):
    n_encoded = spark.sparkContext.accumulator(0)

    class CountingModel:
        def encode(self, texts):
            n_encoded.add(len(texts))
            return np.ones((len(texts), 2))

    store = VectorStore(spark, str(tmp_path))
    comments_df = make_df(
        spark, [make_comment(name) for name in ("v0", "v1", "new", "new")]
    )
    for _ in range(2):
        store.start_from(make_vector_df(spark, [[3, 4], None]))
        vectors_df = store.top_up(comments_df, SentenceEncoder(CountingModel))
    assert index_by_key(vectors_df, "embedding") == {
        "v0": [3, 4],
        "v1": [1, 1],
        "new": [1, 1],
    }
    assert (n_encoded.value, len(store.table.versions.latest().parts)) == (2, 2)
    with pytest.raises(VectorLengthError):
        store.top_up(
            make_df(spark, [make_comment("later")]), SentenceEncoder(HashedWordsModel)
        )


def test_topic_job_rerun_skips_encoding(two_threads, tmp_path):
    first_run, second_run = (
        index_by_key(
            cluster_comments(
                two_threads, str(tmp_path), encoder=SentenceEncoder(model)
            ),
            "clusters",
        )
        for model in (HashedWordsModel, FailOnEncodeModel)
    )
    assert second_run == first_run and len(first_run) == 10

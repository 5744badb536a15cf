import string
from collections import Counter

import numpy as np
import pytest

from tests.helpers import (
    assert_same_rows,
    index_by_key,
    make_comment,
    make_df,
    get_query_plan,
)
from tests.test_topics import assert_well_clustered
from threadlens.operators.cleaning import cleaned_texts
from threadlens.operators.latent import LatentEncoder
from threadlens.plans.features import build_feature_table
from threadlens.plans.vectors import assign_learned_topics, cluster_comments
from threadlens.queries import inputs, topics
from threadlens.support.small import create_small_dataframe


def make_text_df(spark, bodies):
    return create_small_dataframe(
        spark, list(enumerate(bodies)), "name int, body string"
    )


def reference_tfidf(bodies, stop_words=()):
    """Return the dense TF-IDF matrix with L2-normalized rows."""
    tokenized = (
        [word.lower().strip(string.punctuation) for word in body.split()]
        for body in bodies
    )
    term_counts = [
        Counter(word for word in words if word and word not in stop_words)
        for words in tokenized
    ]
    tf = np.array(
        [
            [counts[word] for counts in term_counts]
            for word in sorted(set().union(*term_counts))
        ]
    ).T
    weights = tf * np.log((len(term_counts) + 1) / ((tf > 0).sum(axis=0) + 1))
    return weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-300)


def encoded(encoder, texts_df):
    return np.array(
        [row.embedding for row in sorted(encoder.encode(texts_df).collect())]
    )


def test_query_embeddings_capture_same_variance_as_dense_decomposition(
    spark, small_tables
):
    bodies = index_by_key(
        cleaned_texts(inputs.read_export(spark, small_tables)), "body"
    )
    result_df = topics.topic_clusters_from_trained_encoder(spark, small_tables)
    vectors = index_by_key(result_df, "embedding")
    assert result_df.dtypes == [
        ("name", "string"),
        ("embedding", "array<float>"),
        ("clusters", "int"),
    ]
    assert_well_clustered(index_by_key(result_df, "clusters"), vectors)

    weights = reference_tfidf(bodies.values(), inputs.stop_words(spark, small_tables))
    actual = np.array([vectors[name] for name in bodies])
    top_eigenvalues = np.linalg.eigvalsh(weights @ weights.T)[:-33:-1]
    assert actual.shape == (len(vectors), 32)
    assert (
        0.995 * top_eigenvalues.sum()
        <= (actual**2).sum()
        <= 1.000001 * top_eigenvalues.sum()
    )
    assert (actual**2).sum(axis=0)[:8] == pytest.approx(top_eigenvalues[:8], rel=2e-3)
    assert not actual[~weights.any(axis=1)].any()
    text_vector_pairs = {
        (bodies[name], tuple(vector)) for name, vector in vectors.items()
    }
    assert len(text_vector_pairs) == len(set(bodies.values())) < len(bodies)


def test_small_vocabulary_is_encoded_losslessly_with_zero_padding(spark, tight_limits):
    bodies = [
        "Cat, cat! dog all",
        "dog (bird) all",
        "all the",
        "all été ÉTÉ x",
        *["all x"] * 40,
    ]
    texts_df = make_text_df(spark, bodies)
    weights = reference_tfidf(bodies, {"the"})
    actual = encoded(LatentEncoder.fit(texts_df, {"the"}), texts_df)
    assert actual @ actual.T == pytest.approx(weights @ weights.T, abs=1e-6)
    assert actual[:, :4].any(axis=0).all() and not actual[:, 4:].any()


def test_rare_and_unseen_words_only_affect_normalization(spark, tmp_path):
    bodies = ["common", "common", "common rare", "usual", "usual"]
    LatentEncoder.fit(make_text_df(spark, bodies), (), 4, max_slots=2).save(
        spark, str(tmp_path)
    )
    new_df = make_text_df(spark, ["common", "common rare", "common unseen", "rare", ""])
    norms = np.linalg.norm(
        encoded(LatentEncoder.load(spark, str(tmp_path)), new_df), axis=1
    )
    common_idf, *other_idfs = np.log(6 / np.array([4, 2, 1]))
    assert norms == pytest.approx(
        [1, *(common_idf / np.hypot(common_idf, other_idfs)), 0, 0]
    )


def test_weights_common_words_without_shuffle_and_rare_words_by_frequency(spark):
    bodies = ["the common common", "common rare the rare odd", "common", "rare", "the"]
    texts_df = make_text_df(spark, bodies)
    encoder = LatentEncoder.fit(texts_df, {"the", ""}, 1, max_slots=1)
    assert "hashpartitioning" not in get_query_plan(encoder.encode(texts_df))
    assert encoded(encoder, texts_df) == pytest.approx(
        reference_tfidf(bodies, {"the"})[:, :1]
    )


@pytest.mark.parametrize("bodies", [[], [None, "[deleted]", "..."]])
def test_comments_without_words_share_one_topic(spark, tmp_path, bodies):
    comments_df = make_df(
        spark, [make_comment(str(n), body=body) for n, body in enumerate(bodies)]
    )
    actual = index_by_key(cluster_comments(comments_df, str(tmp_path)), "clusters")
    assert list(actual.values()) == [0] * len(bodies)


def test_feature_table_builds_without_vectors_and_rerun_does_not_refit(
    two_threads, tmp_path, monkeypatch
):
    first_run_df = build_feature_table(two_threads, None, str(tmp_path)).select(
        "name", "clusters"
    )
    assert len(set(index_by_key(first_run_df, "clusters").values()) - {None}) > 5
    monkeypatch.delattr(LatentEncoder, "fit")
    assert_same_rows(assign_learned_topics(two_threads, str(tmp_path)), first_run_df)
    assert_same_rows(cluster_comments(two_threads, str(tmp_path)), first_run_df)
    assert len(list(tmp_path.glob("vectors/v*"))) == 1

import re

import pytest

from tests.helpers import (
    assert_matches_sql,
    index_by_key,
)
from tests.test_topics import assert_well_clustered
from threadlens.operators.embeddings import WordVectorEncoder
from threadlens.queries import features, features_sql, topics
from threadlens.support.limits import BROADCAST_BYTES
from threadlens.support.small import create_small_dataframe


def test_fitted_features_apply_to_known_and_new_comments(spark, odd_tables):
    result_df = features.featurise_unseen_comments(spark, odd_tables)
    reference_sql = features_sql.KNOWN_AND_NEW_FEATURES_WITHOUT_TOPICS
    assert_matches_sql(result_df.drop("clusters"), reference_sql, odd_tables)
    rows = index_by_key(result_df, "is_new", "clusters")
    assert {topic for _, topic in rows.values()} == set(range(10)) and max(
        rows.values()
    )[0] == 1
    known_labels = {name: topic for name, (is_new, topic) in rows.items() if not is_new}
    assert_well_clustered(
        known_labels,
        index_by_key(topics.embed_comments(spark, odd_tables), "embedding"),
    )


@pytest.fixture(scope="module")
def word_encoder(spark):
    dirty_rows = [
        ("fine", [None, 4.0]),
        ("it", None),
        (None, [9.0, 9.0]),
        ("why", [3.0, 0.7]),
    ]
    rows = [
        ("hello", [0.1, 2.0]),
        ("world", [0.3, -1.0]),
        ("why", [-5.0, 0.2]),
        *dirty_rows,
    ]
    return WordVectorEncoder(
        create_small_dataframe(spark, rows, "word string, embedding array<float>")
    )


@pytest.mark.parametrize("n_words", [0, 7])
def test_inline_embedding_matches_join_based_encoding(spark, word_encoder, n_words):
    encoder = WordVectorEncoder(word_encoder.word_vectors.limit(n_words))
    bodies = ["Hello, hello world!", "why is it fine?", "it", "unknown", ""]
    texts_df = create_small_dataframe(
        spark, list(enumerate(bodies)), "name int, body string"
    )
    inline_df = texts_df.withColumn("embedding", encoder.embedding_of(texts_df.body))
    assert index_by_key(inline_df, "embedding") == index_by_key(
        encoder.encode(texts_df), "embedding"
    )

"""Test reports against hand-computed values, so none relies solely on its reference SQL."""

import pytest

from tests.helpers import MONDAY_EPOCH_SECONDS, assert_same_rows, index_by_key, make_df
from threadlens import schema
from threadlens.ml.predictors import profile_predictors
from threadlens.ml.shift import distribution_shift
from threadlens.operators import graphs, history, language, reports, topics
from threadlens.operators.ancestry import ReplyForest
from threadlens.operators.cleaning import cleaned_texts
from threadlens.operators.embeddings import WordVectorEncoder
from threadlens.support.small import create_small_dataframe


def table(spark, table_schema, *rows):
    return create_small_dataframe(spark, rows, schema.to_ddl(table_schema))


def make_feed_df(spark, *rows):
    """Build a feed DataFrame where row n is fetched n days after the comments were created."""
    fetches = (
        {"fetch_id": n, "fetched_at": (MONDAY_EPOCH_SECONDS + n * 86_400) * 10**6}
        for n in range(len(rows))
    )
    return make_df(
        spark, [fetch | row for fetch, row in zip(fetches, rows)], schema.FEED
    )


def test_thread_summary(two_threads):
    expected = [
        ("p", 7, 2, 0, 3, MONDAY_EPOCH_SECONDS, MONDAY_EPOCH_SECONDS + 3_600, 3.2, "a"),
        (
            "q",
            3,
            1,
            1,
            1,
            MONDAY_EPOCH_SECONDS + 86_400,
            MONDAY_EPOCH_SECONDS + 86_490,
            8 / 3,
            "h",
        ),
    ]
    assert_same_rows(reports.thread_summary(two_threads), expected)


def test_author_activity(two_threads):
    expected = [
        ("u1", 0, 0, 2, 1, 4, 10.0),
        ("u2", 0, 0, 2, 1, 1, 2.0),
        ("u3", 0, 0, 4, 2, 1, 2.25),
        ("[deleted]", 1, 0, 1, 1, 0, None),
        ("AutoModerator", 0, 1, 1, 1, 0, 1.0),
    ]
    assert_same_rows(reports.author_activity(two_threads), expected)


def test_author_reciprocity(two_threads):
    expected = [("u1", 2, 1, 0.5), ("u2", 1, 1, 1.0), ("u3", 1, 0, 0.0)]
    assert_same_rows(
        graphs.author_reciprocity(graphs.author_pairs(two_threads)), expected
    )


def test_score_by_thread_age(two_threads):
    expected = [(0, 2, 2, 5.5), (60, 6, 5, 1.8), (300, 1, 1, 4.0), (3_600, 1, 0, None)]
    assert_same_rows(reports.score_by_thread_age(two_threads), expected)


def test_score_by_depth(two_threads):
    expected = [
        (-1, 2, 2, 3.5, 30.0),
        (0, 3, 2, 5.5, None),
        (1, 3, 3, 8 / 3, 140.0),
        (2, 1, 0, None, 120.0),
        (3, 1, 1, -2.0, 60.0),
    ]
    assert_same_rows(reports.score_by_depth(two_threads), expected)


def test_find_missing_parents(two_threads):
    missing_df = graphs.find_missing_parents(ReplyForest.of(two_threads), two_threads)
    assert missing_df.collect() == [("absent", 1, 2)]


def test_point_in_time_features_use_only_strictly_earlier_comments(two_threads):
    assert index_by_key(
        history.point_in_time_features(two_threads), *history.HISTORY_FEATURES
    ) == {
        "a": (0, 0, 0, 0, 0, 0),
        "b": (1, 0, 60, 0, 0, 0),
        "e": (1, 0, 60, 0, 0, 0),
        "c": (3, 0, 180, 2, 1, 0),
        "d": (4, 0, 240, 0, 0, 0),
        "j": (5, 2, 300, 0, 0, 1),
        "f": (6, 1, 3_600, 0, 0, 0),
        "g": (0, 0, 0, 0, 0, 0),
        "h": (1, 0, 60, 0, 0, 1),
        "i": (2, 0, 90, 0, 0, 1),
    }


def test_word_classes(spark, two_threads):
    lexicon_df = table(
        spark, schema.TAG_LEXICON, ("world", "NN"), ("deleted", "VBD"), ("why", "WRB")
    )
    word_classes_df = language.word_classes(cleaned_texts(two_threads), lexicon_df)
    actual = index_by_key(
        word_classes_df, "nouns", "verbs", "nouns_vs_length", "verbs_vs_words"
    )
    assert [actual[name] for name in "adhc"] == [
        (1, 0, 1 / 12, 0),
        (0, 1, 0, 1 / 3),
        (0, 0, 0, 0),
        (0, 0, None, None),
    ]


def test_mean_word_vectors(spark, two_threads):
    word_vectors_df = table(
        spark,
        schema.WORD_VECTORS,
        ("hello", [1, 0]),
        ("world", [0, 1]),
        ("why", [2, 2]),
    )
    actual = index_by_key(
        WordVectorEncoder(word_vectors_df).encode(cleaned_texts(two_threads)),
        "n_known",
        "embedding",
    )
    assert actual == dict.fromkeys("bcdefgij", (0, [0, 0])) | {
        "a": (2, [0.5, 0.5]),
        "h": (2, [2, 2]),
    }


def test_topic_profile(spark, two_threads):
    vectors_df = table(
        spark,
        schema.VECTORS,
        ("b", [1, 0]),
        ("a", [2, 0]),
        ("g", [0, 1]),
        ("c", [9, 9]),
    )
    centroids_df = table(
        spark, schema.CENTROIDS, (1, [0, 0]), (2, [9, 9]), (3, [50, 50])
    )
    expected = [
        (1, 3, 2, 3, 14 / 3, "b"),
        (2, 1, 1, 0, None, "c"),
        (3, 0, 0, 0, None, None),
    ]
    assert_same_rows(
        topics.topic_profile(two_threads, vectors_df, centroids_df), expected
    )


def test_top_topic_words(spark):
    texts_df = create_small_dataframe(
        spark, [("a", "the cat, cat pet"), ("b", "pet dog")], "name string, body string"
    )
    assignments_df = create_small_dataframe(
        spark, [("a", 0), ("b", 1)], "name string, cluster_id bigint"
    )
    expected = [
        (0, 1, "cat", 2, 2.0),
        (0, 2, "pet", 1, 0.5),
        (1, 1, "dog", 1, 1.0),
        (1, 2, "pet", 1, 0.5),
    ]
    assert_same_rows(
        topics.top_topic_words(texts_df, assignments_df, {"the"}), expected
    )


def test_predictor_correlations_with_score(spark):
    df = create_small_dataframe(
        spark,
        [(6, 1, 5), (4, 2, 5), (2, 3, None), (None, 9, 9)],
        "ups double, x int, flat int",
    )
    expected = [("x", 3, 1.0, 3.0, 2.0, -1.0), ("flat", 2, 5.0, 5.0, 5.0, None)]
    assert_same_rows(profile_predictors(df, ["x", "flat"]), expected)


@pytest.mark.usefixtures("tight_limits")
def test_distribution_shift(spark):
    rows = [(1, x, 7, None) for x in (1, 2, 2, 4)] + [
        (None, x, None, None) for x in (0, 2, 5, 5, None)
    ]
    df = create_small_dataframe(spark, rows, "ups double, x int, lone int, never int")
    expected = [
        ("x", 4, 4, 2.25, 3.0, 0.5, 3),
        ("lone", 4, 0, 7.0, None, None, None),
        ("never", 0, 0, None, None, None, None),
    ]
    assert_same_rows(distribution_shift(df, ["x", "lone", "never"]), expected)

import pytest

from tests.helpers import assert_same_rows, override_spark_conf
from threadlens.operators.embeddings import get_comment_vectors
from threadlens.support.limits import BROADCAST_BYTES
from threadlens.support.sieve import (
    find_duplicate_keys,
    split_by_bloom_filter,
    deduplicate_rows,
)
from threadlens.support.small import create_small_dataframe

DUPLICATE_ROWS = [("a", "x")] * 3 + [
    ("b", "x"),
    ("b", None),
    (None, "x"),
    (None, "x"),
    (None, "y"),
]
ROWS = [*DUPLICATE_ROWS, *((str(n), "x") for n in range(500))]


@pytest.mark.parametrize("room", [1, BROADCAST_BYTES.default])
def test_removes_only_exact_duplicates_regardless_of_broadcast_limit(spark, room):
    df = create_small_dataframe(spark, ROWS, "name string, body string")
    with override_spark_conf(spark, {BROADCAST_BYTES.setting: room}):
        assert_same_rows(deduplicate_rows(df, "name"), list(set(ROWS)))


def test_bloom_filter_excludes_unique_keys_from_duplicate_candidates(spark):
    df = create_small_dataframe(spark, ROWS, "name string, body string")
    assert_same_rows(
        split_by_bloom_filter(df, find_duplicate_keys(df, "name"), "name")[0],
        DUPLICATE_ROWS,
    )


@pytest.mark.parametrize("room", [1, BROADCAST_BYTES.default])
def test_keeps_one_vector_per_comment_and_drops_unmatched_names(spark, room):
    expected = [("a", [1.0]), ("b", [2.0]), ("c", [3.0])]
    edge_case_rows = [
        ("a", [1.0]),
        ("b", None),
        ("d", None),
        ("unknown", [4.0]),
        (None, [5.0]),
    ]
    vectors_df = create_small_dataframe(
        spark, expected + edge_case_rows, "name string, embedding array<float>"
    )
    comments_df = create_small_dataframe(
        spark, [(name,) for name in [*"abccde", None]], "name string"
    )
    with override_spark_conf(spark, {BROADCAST_BYTES.setting: room}):
        assert_same_rows(get_comment_vectors(comments_df, vectors_df), expected)

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, when

from tests.helpers import assert_same_rows, get_query_plan
from tests.llm.corpus import assert_matches_sql
from tests.llm.embeddings import INVALID_VECTORS, embeddings, random_gaussian
from threadlens.llm import queries, queries_sql, strassen
from threadlens.llm.hard_negatives import (
    TopKHeaps,
    MiningConfig,
    mine_hard_negatives,
    build_training_examples,
)
from threadlens.support.small import create_small_dataframe


def reference_triples(rows, anchor_ids, config):
    """Mine triples from (id, vector, label) rows by brute force, using exact Python integers."""
    quantized = {
        key: [math.floor(config.scale * x) for x in vector] for key, vector, _ in rows
    }
    labels = {key: label for key, _, label in rows}
    for anchor in anchor_ids:
        scores = {
            key: math.sumprod(quantized[anchor], quantized[key])
            for key in quantized
            if key != anchor
        }
        ranked = sorted(scores, key=lambda key: (-scores[key], key))
        positives = [key for key in ranked if labels[key] == labels[anchor]]
        negatives = [key for key in ranked if labels[key] != labels[anchor]]
        for positive in positives[: config.n_positives]:
            low = config.low_percent * scores[positive]
            high = config.high_percent * scores[positive]
            hard_negatives = [
                key for key in negatives if low <= 100 * scores[key] <= high
            ]
            for rank, key in enumerate(hard_negatives[: config.n_negatives], start=1):
                yield anchor, positive, rank, key, scores[positive], scores[key]


@pytest.mark.parametrize(
    "shape", [(1, 1, 1), (5, 64, 62), (33, 17, 9), (2, 0, 3), (0, 4, 4)]
)
def test_strassen_is_exact_despite_intermediate_overflow(monkeypatch, shape):
    monkeypatch.setattr(strassen, "LEAF_MULTIPLICATIONS", 8)
    (n_left, dim, n_right), rng = shape, np.random.default_rng(0)
    bound = math.isqrt((2**63 - 1) // max(dim, 1))
    left, right = (rng.choice([-bound, 1, bound], (n, dim)) for n in (n_left, n_right))
    expected = left.astype(object) @ right.astype(object).T
    assert strassen.inner_products(left, right).tolist() == expected.tolist()


def test_strassen_uses_seven_products_per_recursion_level(monkeypatch):
    shapes, original_product = [], strassen._product
    monkeypatch.setattr(
        strassen,
        "_product",
        lambda a, b: shapes.append(a.shape) or original_product(a, b),
    )
    strassen.inner_products(np.ones((64, 64), np.int64), np.ones((1_024, 64), np.int64))
    assert (shapes.count((32, 32)), shapes.count((16, 16))) == (7, 49)


def test_heaps_keep_top_k_in_score_range_regardless_of_tile_order():
    scores = np.random.default_rng(0).integers(0, 12, (3, 60))
    ids = np.arange(60) - 30
    lows = np.array([0, 4, 13])
    highs = np.array([11, 6, 20])
    heaps = TopKHeaps(lows, highs, size=7)
    for tile in (slice(40, 60), slice(0, 3), slice(3, 40)):
        heaps.offer(scores[:, tile], ids[tile])
    for heap, row_scores, low, high in zip(heaps.entries, scores, lows, highs):
        in_range = sorted(
            (score, -key) for score, key in zip(row_scores, ids) if low <= score <= high
        )
        assert sorted(heap) == in_range[-7:]


def test_training_triples_match_sql(spark, medium_tables):
    triples_df = queries.training_triples(spark, medium_tables)
    assert_matches_sql(triples_df, queries_sql.TRAINING_TRIPLES, medium_tables)
    assert triples_df.count() > 50
    assert "CartesianProduct" not in get_query_plan(
        triples_df
    ) and "NestedLoop" not in get_query_plan(triples_df)


@pytest.mark.parametrize(
    ("n_rows", "every", "mining"),
    [
        (9_000, 120, MiningConfig()),
        (300, 7, MiningConfig(2, 3, 50, 95, scale=2, block_bytes=1_000)),
    ],
)
def test_blocked_mining_matches_brute_force(spark, n_rows, every, mining):
    vectors = random_gaussian(0, n_rows, 5)
    ids = range(-40, n_rows - 40)
    # Skew the data: a third of the rows share one vector, and half share one label.
    vectors[::3] = vectors[0]
    labels = [0 if key % 2 else key % 11 for key in ids]
    df = embeddings(spark, vectors, vec_id=ids, label=labels)
    anchor_ids = [key for key in ids if key % every == 0]
    expected = list(
        reference_triples(list(zip(ids, vectors.tolist(), labels)), anchor_ids, mining)
    )
    assert len(expected) > 3 * len(anchor_ids)
    assert_same_rows(
        mine_hard_negatives(df, col("vec_id") % every == 0, mining), expected
    )


def test_score_bounds_are_inclusive_and_invalid_rows_are_ignored(spark):
    rows = [
        (0, [1.0, 0.0], 1),
        (0, [1.0, 0.0], 1),
        (1, [100.0], 1),
        (2, [-5.0, 0.0], 1),
        (3, [101.0, 0.0], 2),
        (4, [100.0, 9.0], 2),
        (5, [80.0, 0.0], 2),
        (5, [90.0, 0.0], 2),
        (6, [79.9, 0.0], 2),
        (7, [90.0, 0.0], None),
        (None, [90.0, 0.0], 2),
        *((10 + n, vector, 2) for n, vector in enumerate(INVALID_VECTORS)),
    ]
    ids, vectors, labels = zip(*rows)
    df = embeddings(spark, vectors, vec_id=ids, label=labels)
    df = df.withColumn("label", concat(lit("class "), col("label").cast("string")))
    triples_df = mine_hard_negatives(
        df, when(col("vec_id") == 0, True), MiningConfig(scale=1)
    )
    assert_same_rows(triples_df, [(0, 1, 1, 4, 100, 100), (0, 1, 2, 5, 100, 80)])


def test_empty_input_returns_no_triples(spark):
    assert queries.mine_standard_triples(embeddings(spark, [])).collect() == []


def test_raises_when_scores_could_overflow(spark):
    with pytest.raises(Exception, match="OverflowError"):
        queries.mine_standard_triples(embeddings(spark, [[1.0], [3e38]]))


@pytest.mark.usefixtures("tight_limits")
def test_training_examples_join_texts_and_order_negatives_by_rank(spark):
    # Half of the rows share one vector, so a few ids are the negatives of many anchors.
    vectors = random_gaussian(0, 60, 3)
    labels = [key % 3 for key in range(60)]
    vectors[::2] = vectors[0]
    triples_df = mine_hard_negatives(
        embeddings(spark, vectors, label=labels), lit(True)
    )
    texts = {key: f"text {key}" for key in range(60) if key != 4}
    rows = [*texts.items(), (2, "the larger"), (2, None), (None, "no id")]
    texts_df = create_small_dataframe(spark, rows, "vec_id int, text string")

    negatives = {}
    reference_rows = list(zip(range(60), vectors, labels))
    for anchor, positive, _, negative, *_ in reference_triples(
        reference_rows, range(60), MiningConfig()
    ):
        negatives.setdefault((anchor, positive), []).append(texts.get(negative))
    expected = {
        pair: (*map(texts.get, pair), negative_texts)
        for pair, negative_texts in negatives.items()
    }
    assert {
        row[:2]: row[2:]
        for row in build_training_examples(triples_df, texts_df).collect()
    } == expected
    assert build_training_examples(triples_df.limit(0), texts_df).collect() == []

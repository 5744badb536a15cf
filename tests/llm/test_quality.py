import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, nullif, octet_length, when

from tests.helpers import assert_same_rows, index_by_key, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_column_by_doc_id,
    with_conflicting_columns,
    copy_tables_with_override,
)
from threadlens.llm import convnet, quality, queries
from threadlens.llm.quality import QualityClassifier
from threadlens.llm.tables import sample_by_labels, sample_per_label


def corrupted_text(seed, n_words):
    """Return synthetic, deliberately corrupted text to use as a low-quality example."""
    return random_text(seed, n_words).upper().replace(" ", "$$ ")


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [(corrupted_text, random_text)[n % 2](n, 60) for n in range(60)] + [
        None,
        "ignored",
        "ignored",
    ]
    label = when(col("doc_id") < 61, col("doc_id") % 2).when(col("doc_id") == 61, 7)
    return QualityClassifier.fit(
        documents(spark, texts).withColumn("quality", label), steps=60
    )


def test_held_out_documents_are_classified_accurately(spark, medium_tables):
    labels = read_column_by_doc_id(medium_tables, "labels", "quality")
    actual = index_by_key(
        queries.quality_scores(spark, medium_tables),
        "held_out",
        "predicted",
        key="doc_id",
    )
    assert set(actual) == set(read_column_by_doc_id(medium_tables, "documents", "text"))
    for label in (0, 1):
        predictions = [
            actual[n][1] for n in labels if actual[n][0] and labels[n] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_held_out_labels_do_not_affect_scores(spark, small_tables, tmp_path):
    flip_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)"
    flipped_tables = copy_tables_with_override(
        spark, small_tables, str(tmp_path), "labels", "quality", flip_expr
    )
    assert_same_rows(
        *(
            queries.quality_scores(spark, tables_dir)
            for tables_dir in (flipped_tables, small_tables)
        )
    )


def reference_chunks(text):
    data = (text or "").encode().ljust(96, b"\xff")
    return [
        data[start : start + 96]
        for start in [*range(0, len(data) - 96, 88), len(data) - 96]
    ]


def reference_score(text, model):
    filters, hidden, hidden_bias, output, [output_bias] = model.network
    log_odds = []
    for chunk in reference_chunks(text):
        responses = [
            sum(filters[k, chunk[i + k]] for k in range(4)) for i in range(96 - 3)
        ]
        pooled = [max(feature_map) - 1 for feature_map in zip(*responses)]
        activations = [
            max(np.dot(pooled, unit) + bias, 0)
            for unit, bias in zip(hidden.T, hidden_bias)
        ]
        log_odds.append(np.dot(activations, output) + output_bias)
    return 1 / (1 + math.exp(-np.mean(log_odds) - model.prior))


def test_scores_match_reference_forward_pass(spark, classifier):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(random_text(n, 40) + corrupted_text(n, 8 * n) for n in range(9)),
    ]
    actual = index_by_key(
        classifier.score(documents(spark, texts)), "score", key="doc_id"
    )
    expected = {n: reference_score(text, classifier) for n, text in enumerate(texts)}
    assert actual == pytest.approx(expected, abs=1e-5)
    assert sum(0.05 < score < 0.95 for score in actual.values()) >= 3


def test_training_batches_cover_every_chunk_of_long_text(spark, monkeypatch):
    monkeypatch.setattr(quality, "STEPS_PER_FETCH", 40)
    texts = ["é short", random_text(0, 4_000) + "😀"]
    sample = documents(spark, texts).selectExpr(
        "int(doc_id) AS label", "1 AS place", "text"
    )
    index = sample.withColumn("n_bytes", octet_length("text")).toArrow()
    batches = list(
        quality.iter_training_batches(sample, index, 70, np.random.default_rng(0))
    )
    assert len(batches) == 70 and len(reference_chunks(texts[1])) > 200
    for label, text in enumerate(texts):
        seen = np.concatenate([chunks[labels == label] for chunks, labels in batches])
        assert set(map(bytes, seen.reshape(-1, 96))) == set(reference_chunks(text))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    template = convnet.ConvNet.untrained(rng)
    network = convnet.ConvNet(*(rng.normal(0, 0.2, array.shape) for array in template))
    chunks = rng.integers(0, 6, (4, 3, 20), np.uint8)
    labels = np.array([0, 1, 1, 0])

    def loss(weights):
        log_odds = (
            convnet.ConvNet(*weights)
            .log_odds(chunks.reshape(12, 20))
            .reshape(4, 3)
            .mean(1)
        )
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    for param_index, gradient in enumerate(network.gradient(chunks, labels)):
        step = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = [
            array + step if n == param_index else array
            for n, array in enumerate(network)
        ]
        assert loss(perturbed) - loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


@pytest.mark.parametrize("length", [0, 1, 95, 96, 97, 184, 185, 1_000])
def test_chunks_cover_every_convolution_window(length):
    text = np.random.default_rng(length).integers(32, 127, length, np.uint8).tobytes()
    chunks, offsets = quality.split_into_chunks(
        pa.array(["é" * 60, text.decode(), "é" * 60])
    )
    text_chunks = [
        chunk.tobytes().rstrip(b"\xff") for chunk in chunks[offsets[1] : offsets[2]]
    ]
    assert text_chunks and all(chunk in text for chunk in text_chunks)
    windows = (text[i : i + convnet.FILTER_BYTES] for i in range(length))
    assert all(any(window in chunk for chunk in text_chunks) for window in windows)


def test_end_of_long_text_affects_score(spark, classifier):
    prefix = random_text(1, 2_000)
    scores = index_by_key(
        classifier.score(
            documents(spark, [prefix, prefix + corrupted_text(2, 20_000)])
        ),
        "score",
        key="doc_id",
    )
    assert scores[0] > 0.9 and scores[1] < 0.1


def test_score_handles_edge_case_rows_and_preserves_columns(spark, classifier):
    ids = [None, 1] * len(EDGE_CASE_TEXTS)
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2, doc_id=ids))
    scored = classifier.score(docs.withColumn("score", lit("old")))
    scores = [row.score for row in scored.select("score").collect()]
    assert scored.columns == [
        *docs.columns,
        "score",
    ] and "Exchange" not in get_query_plan(scored)
    assert all(0 <= score <= 1 for score in scores) and scores[0] == pytest.approx(
        scores[1]
    )
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :]
    )
    assert classifier.score(docs.limit(0)).collect() == []


@pytest.mark.parametrize(("n_good", "expected"), [(0, 0.5), (3, 0.8)])
def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(
    spark, n_good, expected
):
    model = QualityClassifier.fit(
        documents(spark, ["a"] * n_good).withColumn("quality", lit(1))
    )
    assert model.score(documents(spark, ["any"])).first().score == pytest.approx(
        expected
    )


@pytest.mark.usefixtures("tight_limits")
def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    df = spark.range(900).selectExpr(
        "int(id < 5) AS label", "string(least(id, 600)) AS text"
    )
    sample = sorted(sample_per_label(df, 20, seed=1).collect())
    assert [sum(row.label == label for row in sample) for label in (0, 1)] == [20, 5]
    assert len({row.text for row in sample}) == 25
    assert sample == sorted(sample_per_label(df.repartition(3), 20, seed=1).collect())


def test_duplicates_do_not_displace_distinct_texts_from_sample(spark):
    df = spark.range(400_020).selectExpr("0 AS label", "string(least(id, 20)) AS text")
    sample = sample_per_label(df, 1_000, seed=0).collect()
    assert len(sample) == 21 and {row.n_examples for row in sample} == {400_020}


def test_sample_by_labels_matches_sampling_the_joined_table(spark):
    id_col = col("id")
    # A third of the rows share one text, which has both labels; some ids are duplicated, null or unlabelled.
    text = when(id_col % 3 == 0, "copy").otherwise(id_col.cast("string")).alias("text")
    docs = spark.range(3_000).select(
        nullif(id_col % 2_900, lit(7)).alias("doc_id"), text
    )
    label = (id_col % 60 == 0) | (id_col % 500 == 1)
    labels = spark.range(-5, 2_500).select(
        id_col.alias("doc_id"), label.cast("int").alias("label")
    )
    joined = docs.join(labels, "doc_id").select("label", "text")
    sample = sorted(sample_by_labels(docs, labels, 20, seed=1).collect())
    assert sample == sorted(sample_per_label(joined, 20, seed=1).collect())
    assert [row.text for row in sample[20:]] == [
        "1",
        "1001",
        "1501",
        "2900",
        "2960",
        "copy",
    ]

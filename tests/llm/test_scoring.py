import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    ascii_words,
    assert_matches_sql,
    documents,
    random_text,
    with_conflicting_columns,
)
from threadlens.llm import queries, queries_sql
from threadlens.llm.batches import PORTION_BYTES
from threadlens.llm.ppm import PpmModel, iter_ngram_keys
from threadlens.llm.scoring import score_texts
from threadlens.llm.unigram import UnigramModel, tokens

TRAINING_TEXTS = [
    "abracadabra",
    "abracadabra",
    None,
    "Été one ONE",
    random_text(0, 200),
    "y" * 40,
]
TEXTS = [*EDGE_CASE_TEXTS, *TRAINING_TEXTS, random_text(1, 100), "cadabra abra"]


def count_byte_ngrams(text, order):
    data = b"\xff" * order + (text or "").encode() + b"\xfe"
    return Counter(data[i : i + order + 1] for i in range(len(data) - order))


def reference_ppm(training_texts, order):
    """Return a log10 probability scorer using PPM method C with exclusion, backing off one order at a time."""
    trie = defaultdict(Counter)
    for text in training_texts:
        for ngram, n in count_byte_ngrams(text, order).items():
            for start in range(order + 1):
                trie[ngram[start:-1]][ngram[-1]] += n

    def probability(ngram):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (trie[ngram[start:-1]] for start in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            if ngram[-1] in counts:
                return escape_prob * counts[ngram[-1]] / total
            escape_prob, excluded = escape_prob * len(counts) / total, excluded | set(
                counts
            )
        return escape_prob / (256 - len(excluded))

    return lambda text: sum(
        n * math.log10(probability(ngram))
        for ngram, n in count_byte_ngrams(text, order).items()
    )


def reference_unigram_scores(text):
    counts = Counter(
        token for t in TRAINING_TEXTS for token in [*ascii_words(ascii_lower(t)), " "]
    )
    token_counts = [counts[token] for token in [*ascii_words(ascii_lower(text)), " "]]
    total = counts.total() + (len(counts) + 1) / 2
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        sum(math.log10((c + 0.5) / total) for c in token_counts),
    )


@pytest.mark.parametrize(("order", "common_events"), [(4, 10_000), (2, 300), (0, 1)])
def test_scores_match_reference_models_for_any_broadcast_size(
    spark, order, common_events
):
    training_docs = with_conflicting_columns(documents(spark, TRAINING_TEXTS))
    models = {
        "bytes": PpmModel.fit(training_docs, order),
        "words": UnigramModel.fit(training_docs),
    }
    docs = with_conflicting_columns(documents(spark, TEXTS))
    reference_scorer = reference_ppm(TRAINING_TEXTS, order)
    for text, row in zip(
        TEXTS, sorted(score_texts(docs, models, common_events).collect()), strict=True
    ):
        assert row.bytes.n_events == len((text or "").encode()) + 1
        assert row.bytes.log10_p == pytest.approx(reference_scorer(text), rel=1e-9)
        assert tuple(row.words) == pytest.approx(
            reference_unigram_scores(text), rel=1e-9
        )


def test_untrained_model_is_uniform_and_duplicate_rows_are_scored_separately(spark):
    empty_docs = documents(spark, [])
    models = {"bytes": PpmModel.fit(empty_docs), "words": UnigramModel.fit(empty_docs)}
    rows = score_texts(
        documents(spark, ["abc"] * 4, doc_id=[1, 1, None, None]), models
    ).collect()
    assert [row.bytes.log10_p for row in rows] == pytest.approx(
        [-4 * math.log10(256)] * 4
    )
    assert [tuple(row.words) for row in rows] == [(2, 0, 0)] * 4
    assert score_texts(empty_docs, models).collect() == []


def test_query_matches_sql_and_compresses_held_out_texts(spark, small_tables):
    scores = queries.language_model_scores(spark, small_tables).cache()
    assert_matches_sql(
        scores.drop("score", "bits_per_byte"), queries_sql.UNIGRAM_SCORES, small_tables
    )
    bits_per_byte = dict(scores.groupBy("held_out").avg("bits_per_byte").collect())
    assert bits_per_byte[False] < bits_per_byte[True] < 3.5
    scores.unpersist()


@pytest.mark.parametrize("piece_bytes", [1, 2, 7, 100])
def test_chunking_emits_each_ngram_and_token_exactly_once(piece_bytes):
    for text in [*EDGE_CASE_TEXTS[1:-2], random_text(2, 60)]:
        chunks = [
            events for events, _ in iter_ngram_keys(pa.array([text]), 3, piece_bytes)
        ]
        keys = Counter(
            key.to_bytes(5)[1:] for events in chunks for key in events.to_pylist()
        )
        assert (
            keys == count_byte_ngrams(text, 3) and max(map(len, chunks)) <= piece_bytes
        )

        chunks = [events for events, _ in tokens(pa.array([text]), piece_bytes)]
        words = [word.encode() for word in ascii_words(ascii_lower(text))]
        assert pa.concat_arrays(chunks).to_pylist() == [*words, b"\xff"]
        assert max(map(len, chunks)) <= piece_bytes


def test_scores_match_reference_when_models_have_different_chunk_counts(spark):
    texts = [
        "one",
        "y" * (PORTION_BYTES - 1) + "Y" * 9,
        "cadabra",
        "y" * 2 * PORTION_BYTES,
    ]
    training_docs = documents(spark, TRAINING_TEXTS)
    models = {
        "bytes": PpmModel.fit(training_docs, 1),
        "words": UnigramModel.fit(training_docs),
    }
    rows = sorted(score_texts(documents(spark, texts).coalesce(1), models).collect())
    for text, row in zip(texts, rows, strict=True):
        assert row.bytes.log10_p == pytest.approx(
            reference_ppm(TRAINING_TEXTS, 1)(text), rel=1e-9
        )
        assert tuple(row.words) == pytest.approx(
            reference_unigram_scores(text), rel=1e-9
        )

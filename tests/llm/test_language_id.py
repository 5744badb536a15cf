import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_column_by_doc_id,
    with_conflicting_columns,
    copy_tables_with_override,
)
from threadlens.llm import batches, ngrams, queries
from threadlens.llm.language_id import LanguageIdentifier
from threadlens.llm.ngrams import GramVectors

# Alphabets of synthetic languages; "bb" is written in two scripts.
SCRIPTS = [("aa", "etaoin"), ("bb", "kuszwy"), ("bb", "абвгде")]
EXAMPLES = [
    (lang, random_text(n, 5 * n, letters))
    for lang, letters in SCRIPTS
    for n in range(1, 21)
]


@pytest.fixture(scope="module")
def identifier(spark):
    langs, texts = zip(
        *EXAMPLES, (None, "unlabelled"), ("cc", None), ("cc", "123"), EXAMPLES[0]
    )
    return LanguageIdentifier.fit(
        with_conflicting_columns(documents(spark, texts, lang=langs))
    )


def test_predicts_language_of_held_out_documents(spark, medium_tables):
    true_langs = read_column_by_doc_id(medium_tables, "documents", "lang")
    high_quality_ids = {
        doc_id
        for doc_id, label in read_column_by_doc_id(
            medium_tables, "labels", "quality"
        ).items()
        if label
    }
    rows = queries.document_languages(spark, medium_tables).collect()
    assert len(rows) == len(true_langs) and all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
    assert (
        np.mean([row.rejected for row in rows if row.doc_id in high_quality_ids]) < 0.01
    )


def test_ngram_counts_match_reference():
    texts = ["", "Ab,  ab ÉTÉ", "1 2", "x", "😀 中文中文\x00a"]
    vectors = GramVectors.count(pa.array(["skipped", *texts])[1:])
    for text, counts in zip(texts, np.split(vectors.weights, vectors.offsets[1:-1])):
        normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        expected = Counter(
            normalized[i : i + n]
            for n in (2, 3)
            for i in range(len(normalized) - n + 1)
        )
        assert sorted(counts) == sorted(expected.values())
    assert vectors.n_letters.tolist() == [0, 7, 0, 1, 5]


@pytest.mark.parametrize("piece_bytes", [1, 2, 7])
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, piece_bytes):
    texts = [
        pa.array([text]) for text in (*EDGE_CASE_TEXTS[2:-2], random_text(0, 50) + "!")
    ]
    expected = [vars(GramVectors.count(text)) for text in texts]
    for module in (batches, ngrams):
        monkeypatch.setattr(module, "PORTION_BYTES", piece_bytes)
    np.testing.assert_equal([vars(GramVectors.count(text)) for text in texts], expected)


def test_ngram_counting_peak_memory_is_below_input_size():
    text = pa.array(["Ab cdé, " * 12_000_000])
    tracemalloc.start()
    vectors, (_, peak) = GramVectors.count(text), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert vectors.n_letters == [60_000_000] and peak < text.nbytes


def reference_counts(text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    counts = np.zeros(2**15)
    for ngram in (
        normalized[i : i + n] for n in (2, 3) for i in range(len(normalized) - n + 1)
    ):
        hash_value = 0
        for char in ngram:
            hash_value = (hash_value ^ ord(char)) * 0x9E3779B1 % 2**32
        counts[hash_value >> 17] += 1
    return counts


def test_tfidf_cosine_scores_and_rejection_match_reference(spark):
    mislabelled = [("aa", random_text(n, 40, "kuszwy")) for n in range(2)]
    rows = [*EXAMPLES, *mislabelled, *[EXAMPLES[6]] * 30]
    langs, texts = zip(*rows)
    model = LanguageIdentifier.fit(
        documents(spark, texts, lang=langs), centroids_per_language=1
    )
    idf = 1 + np.log(
        (1 + len(rows)) / (1 + sum(reference_counts(text) > 0 for text in texts))
    )

    def vectorize(text):
        counts = reference_counts(text)
        weights = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
        return weights / np.linalg.norm(weights)

    centroids = {
        label: sum(vectorize(text) for lang, text in set(rows) if lang == label)
        for label in set(langs)
    }

    def find_nearest_centroid(text):
        return max(
            (vectorize(text) @ centroid / np.linalg.norm(centroid), lang)
            for lang, centroid in centroids.items()
        )

    scores_by_length = defaultdict(list, {0: [0]})
    for lang, text in set(rows):
        cosine, predicted = find_nearest_centroid(text)
        if predicted == lang:
            scores_by_length[2 ** sum(map(str.isalpha, text)).bit_length()].append(
                math.floor(1_000 * cosine)
            )
    thresholds = [
        0.5 * np.quantile(scores_by_length[length], 0.1) / 1_000
        for length in sorted(scores_by_length)
    ]
    assert model.least_cosines == pytest.approx(thresholds, abs=1e-3)

    alphabets = ("etaoin", "etaoinxq", "etaxqj", "кусабв", "αβγδεζ")
    unseen_texts = [
        random_text(99, n_words, letters)
        for letters in alphabets
        for n_words in (3, 30, 300)
    ]
    predictions = model.identify(documents(spark, unseen_texts)).collect()
    assert {row.rejected for row in predictions} == {False, True}
    for row in predictions:
        cosine, lang = find_nearest_centroid(row.text)
        assert row.score == pytest.approx(cosine, abs=1e-5)
        assert row.lang_pred == (lang if cosine else "aa")
        assert row.rejected == (
            cosine < np.interp(row.n_letters, sorted(scores_by_length), thresholds)
        )


def test_held_out_labels_do_not_leak_into_predictions(spark, small_tables, tmp_path):
    mislabel_expr = "if(crc32(string(doc_id)) % 3 = 1, 'xx', lang)"
    mislabelled_tables = copy_tables_with_override(
        spark, small_tables, str(tmp_path), "documents", "lang", mislabel_expr
    )
    assert_same_rows(
        *(
            queries.document_languages(spark, folder)
            for folder in (mislabelled_tables, small_tables)
        )
    )


def test_learns_language_despite_duplicates_and_breaks_ties_alphabetically(spark):
    tied_examples = [(lang, text) for lang in ("zz", "aa") for _, text in EXAMPLES[:5]]
    langs, texts = zip(*tied_examples, *EXAMPLES[20:24], *[EXAMPLES[20]] * 20_000)
    model = LanguageIdentifier.fit(
        documents(spark, texts, lang=langs), documents_per_language=5
    )
    predictions = model.identify(
        documents(spark, [EXAMPLES[9][1], EXAMPLES[29][1]])
    ).collect()
    assert [row.lang_pred for row in predictions] == ["aa", "bb"]


def test_fits_centroid_per_script_and_rejects_unknown_script(spark, identifier):
    texts = [
        random_text(99, 80, letters)
        for letters in ("etaoin", "kuszwy", "абвгде", "αβγδεζ")
    ]
    *known_rows, unknown_row = identifier.identify(documents(spark, texts)).collect()
    assert [(row.lang_pred, row.rejected) for row in known_rows] == [
        (lang, False) for lang, _ in SCRIPTS
    ]
    # A single centroid shared by two scripts would cap the cosine similarity at sqrt(1/2).
    assert min(row.score for row in known_rows) > 0.75
    assert unknown_row.rejected and unknown_row.lang_pred in {"aa", "bb"}


def test_texts_without_letters_are_undetermined(spark, identifier):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2))
    predictions_df = identifier.identify(docs)
    assert predictions_df.columns[: len(docs.columns)] == docs.columns
    for text, row in zip(
        EDGE_CASE_TEXTS * 2, predictions_df.drop("text").collect(), strict=True
    ):
        has_letters = any(map(str.isalpha, text or ""))
        assert has_letters != (
            (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
        )
    assert identifier.identify(docs.limit(0)).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    row = (
        LanguageIdentifier.fit(documents(spark, []))
        .identify(documents(spark, ["abc"]))
        .first()
    )
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)

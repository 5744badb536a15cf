import re

import numpy as np
from pyspark.sql.functions import lit

from tests.helpers import index_by_key, get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_words,
    documents,
    random_text,
    with_conflicting_columns,
)
from threadlens.llm.sketches import BottomK, from_hex, to_hex
from threadlens.support.small import create_small_dataframe

SKETCHES = BottomK()


def reference_shingles(text):
    words = ascii_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def get_estimates_and_exact_values(spark, pairs):
    compared_df = SKETCHES.compare(
        create_small_dataframe(spark, pairs, "text string, x string"), ["x"]
    )
    assert not re.search("Python|Arrow|Exchange", get_query_plan(compared_df))
    shingle_sets = [
        (reference_shingles(left), reference_shingles(right)) for left, right in pairs
    ]
    exact_values = [
        (
            len(a),
            len(a & b) / len(a | b) if a | b else 1,
            len(a & b) / len(a) if a else 1,
        )
        for a, b in shingle_sets
    ]
    estimates = compared_df.select(
        "n_shingles", "x_resemblance", "x_containment"
    ).collect()
    return np.array(estimates), np.array(exact_values)


def test_estimates_are_exact_for_texts_with_few_shingles(spark):
    texts = [*EDGE_CASE_TEXTS[:-1], random_text(1, 50), random_text(1, 30), "WORDS Two"]
    pairs = [(left, right) for left in texts for right in texts] + [
        (EDGE_CASE_TEXTS[-1], EDGE_CASE_TEXTS[-1][:99])
    ]
    np.testing.assert_allclose(*get_estimates_and_exact_values(spark, pairs))


def test_estimates_for_long_texts_are_close_and_unbiased(spark):
    pairs = [
        (
            random_text(n, 2_000),
            f"{random_text(n, 50 * n)} {random_text(n + 99, 1_000)}",
        )
        for n in range(40)
    ]
    estimates, exact_values = get_estimates_and_exact_values(spark, pairs)
    errors = (estimates - exact_values) / np.maximum(exact_values, 1)
    assert np.abs(errors).max() < 0.3 and np.abs(errors.mean(axis=0)).max() < 0.04


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    words = random_text(0, 900).split()
    chunks = [" ".join(words[start : start + 304]) for start in (0, 300, 600)]
    docs_df = documents(
        spark, [" ".join(words), *chunks, *chunks, None], doc_id=[0, *[None] * 6, 2]
    )
    sketches_df = SKETCHES.fingerprint(with_conflicting_columns(docs_df))
    merged = index_by_key(
        SKETCHES.merge_groups(sketches_df, ["doc_id"]), "sketch", key="doc_id"
    )
    assert (
        merged[None] == merged[0] and len(merged[0]) == SKETCHES.k and merged[2] == []
    )

    first, second, third = (SKETCHES.sketch(lit(chunk)) for chunk in chunks)
    merged_pairwise = SKETCHES.merge(SKETCHES.merge(third, first), second)
    assert (
        spark.range(1).select(from_hex(to_hex(merged_pairwise))).first()[0] == merged[0]
    )


def test_containment_is_null_when_hash_ranges_do_not_overlap(spark):
    containment = BottomK(k=2).containment(lit([5, 6]), lit([1, 2]))
    assert spark.range(1).select(containment).first()[0] is None


def test_empty_input_produces_no_sketches(spark):
    assert SKETCHES.merge_groups(
        SKETCHES.fingerprint(documents(spark, [])), ["lang"]
    ).isEmpty()

import random
import string

import pytest
from pyspark.sql.functions import col

from tests.forum import random_edge_case_text
from tests.helpers import index_by_key, get_query_plan
from tests.stand_ins import tag_by_context
from threadlens.functions.text import clean_body, words
from threadlens.operators import language
from threadlens.operators.text import TEXT_FEATURES, with_text_features
from threadlens.queries import text
from threadlens.support.small import create_small_dataframe


def make_text_df(spark, bodies):
    return create_small_dataframe(
        spark, list(enumerate(bodies)), "name int, body string"
    )


def test_strips_url_and_preceding_character_except_at_line_start(spark):
    expected = {
        "see http://x.example now": "see  now",
        "[x](http://x.example)": "[x] ",
        "a\rhttp://x.example": "a ",
        "😀https://x.example\xa0b": " \xa0b",
        "http://x.example": "http://x.example",
        "a\nhttp://x.example": "a\nhttp://x.example",
        "a http b HTTP://X": "a http b HTTP://X",
        "[deleted]": "",
        None: "",
    }
    result_df = make_text_df(spark, expected).withColumn("cleaned", clean_body())
    assert index_by_key(result_df, "cleaned", key="body") == expected


def test_whitespace_tokenization_matches_python_split(spark):
    all_chars = "x".join(map(chr, range(0xD800)))
    [[tokens]] = make_text_df(spark, [all_chars]).select(words(col("body"))).collect()
    assert tokens == all_chars.split()


def test_counts_match_python_string_methods(spark):
    rng = random.Random(2)
    bodies = [random_edge_case_text(rng) for _ in range(300)]
    bodies += ["".join(rng.choices("aaAǅⅧⓐ𝐀ªß1'  \t", k=12)) for _ in range(1_500)]
    for row in with_text_features(
        make_text_df(spark, bodies), {"the", "été"}
    ).collect():
        tokens = row.body.split()
        assert row.body_char_count == len(row.body)
        assert row.num_unique_words == len(set(tokens))
        assert row.capitals == sum(map(str.isupper, row.body))
        assert row.upper_case_word_count == sum(map(str.isupper, tokens))
        assert row.count_words_title == sum(map(str.istitle, tokens))
        assert row.punctuation_count == sum(map(row.body.count, string.punctuation))
        assert row.mean_word_len * len(tokens) == pytest.approx(sum(map(len, tokens)))


def test_long_pathological_texts_are_not_truncated(spark):
    n = 200_000
    bodies = ["&" * n, "A." * n, "a " * n + "END", " " * n + "x", None]
    features_df = with_text_features(make_text_df(spark, bodies))
    columns = (
        "contains_html",
        "count_words_title",
        "upper_case_word_count",
        "stopword_count",
    )
    expected = [(0, 0, 0, 0), (0, 1, 1, 0), (0, 0, 1, n), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert index_by_key(features_df, *columns) == dict(enumerate(expected))
    assert set(index_by_key(features_df, *TEXT_FEATURES)[4]) == {0}


def test_text_features_use_no_python_udfs(spark, small_tables):
    assert "Python" not in get_query_plan(text.text_features(spark, small_tables))


def test_negation_applies_only_to_next_word(spark):
    lexicon_rows = [("good", 0.8, 0.5), ("good", 0.4, 0.7)]
    lexicon_df = create_small_dataframe(
        spark, lexicon_rows, "word string, polarity double, subjectivity double"
    )
    bodies = [
        "Good!",
        "not... -- (good)",
        "not very good",
        "never not good good",
        "nothing",
    ]
    polarity = index_by_key(
        language.sentiment(make_text_df(spark, bodies), lexicon_df), "polarity"
    )
    assert polarity == pytest.approx({0: 0.6, 1: -0.3, 2: 0.6, 3: 0.15, 4: 0.0})


def test_analyzer_failure_defaults_to_zero_and_tagger_uses_context(spark):
    def analyzer(bodies):
        return [(1 / len(body), 0.5) for body in bodies]

    comments_df = make_text_df(spark, ["the walk", "we walk!", ""])
    result_df = language.analyze_with(
        comments_df, lambda: analyzer, lambda: tag_by_context
    )
    columns = (
        "polarity",
        "subjectivity",
        "sentiment_failed",
        "nouns",
        "verbs",
        "verbs_vs_words",
    )
    assert index_by_key(result_df, *columns) == {
        0: (0.125, 0.5, 0, 1, 0, 0.0),
        1: (0.125, 0.5, 0, 0, 1, 0.5),
        2: (0.0, 0.0, 1, 0, 0, None),
    }


def test_full_text_features_plan_has_one_explode_and_no_sort(spark, small_tables):
    plan = get_query_plan(text.text_features_full(spark, small_tables))
    assert "Sort" not in plan and plan.count(") Generate") == 1

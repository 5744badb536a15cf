import os
import random
from collections import Counter

import pytest

from tests.helpers import assert_same_rows, index_by_key, make_comment, make_df
from threadlens.operators.tagging import SuffixTagger
from threadlens.plans.tagging import tag_vocabulary
from threadlens.sources.tables import VersionedTable
from threadlens.support.small import create_small_dataframe


def make_lexicon_df(spark, tags):
    return create_small_dataframe(spark, list(tags.items()), "word string, tag string")


def make_word_df(spark, words):
    return create_small_dataframe(spark, [[word] for word in words], "word string")


def reference_tagging(word, tags):
    """Compute the expected row by comparing the word's suffix with every other lexicon word."""
    reversed_suffixes = {
        other: os.path.commonprefix([word[::-1], other[::-1]])
        for other in tags
        if other != word
    }
    if not reversed_suffixes:
        return word, int(word in tags), None, None, tags.get(word)
    longest_match = max(reversed_suffixes.values(), key=len)
    tag_counts = Counter(
        tags[other]
        for other in reversed_suffixes
        if reversed_suffixes[other] == longest_match
    )
    predicted_tag = min(tag_counts, key=lambda tag: (-tag_counts[tag], tag))
    return (
        word,
        int(word in tags),
        longest_match[::-1],
        predicted_tag,
        tags.get(word, predicted_tag),
    )


def test_predicted_tags_match_brute_force_reference(spark, tight_limits):
    rng = random.Random(0)
    words = sorted(
        {"".join(rng.choices("ab😀é", k=rng.randint(1, 6))) for _ in range(900)}
    )
    tags = {word: rng.choice(["NN", "VB", "JJ", "nn", "𝐀", "￮"]) for word in words[::2]}
    words += ["unlike", "12\n3", "x" * 50_000 + words[0]]
    tagged_df = SuffixTagger.fit(make_lexicon_df(spark, tags)).tag(
        make_word_df(spark, words)
    )
    assert_same_rows(tagged_df, [reference_tagging(word, tags) for word in words])


@pytest.mark.parametrize("tags", [{}, {"cat": "NN"}])
def test_prediction_is_null_without_other_lexicon_words(spark, tags):
    tagged_df = SuffixTagger.fit(make_lexicon_df(spark, tags)).tag(
        make_word_df(spark, ["cat", "dog"])
    )
    assert_same_rows(
        tagged_df, [reference_tagging(word, tags) for word in ("cat", "dog")]
    )


def test_tagging_job_reports_held_out_accuracy_and_saves_tagger(spark, tmp_path):
    tags = {"walking": "VBG", "talking": "VBG", "king": "NN", "slowly": "RB"}
    comments_df = make_df(
        spark, [make_comment("a", body="Walking, walking KING oddly")] * 2
    )
    vocabulary_df = tag_vocabulary(
        comments_df, make_lexicon_df(spark, tags), str(tmp_path)
    )
    assert index_by_key(
        vocabulary_df, "n_occurrences", "ending", "guessed_tag", "tag", key="word"
    ) == {
        "walking": (2, "alking", "VBG", "VBG"),
        "king": (1, "king", "VBG", "NN"),
        "oddly": (1, "ly", "RB", "RB"),
    }
    accuracy_df = VersionedTable(spark, f"{tmp_path}/accuracy").read()
    assert index_by_key(accuracy_df, "accuracy", key="ending_length") == {
        None: 0.5,
        2: None,
        4: 0,
        6: 1,
    }
    loaded_tagger = SuffixTagger.load(spark, f"{tmp_path}/tagger")
    assert loaded_tagger.tag(make_word_df(spark, ["stalking"])).first().tag == "VBG"

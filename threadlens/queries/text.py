"""Text feature queries on comment bodies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadlens.functions import text as T
from threadlens.operators import language
from threadlens.operators.cleaning import (
    cleaned_texts,
    distinct_comments,
    visible_texts,
)
from threadlens.operators.tagging import SuffixTagger
from threadlens.operators.text import with_text_features
from threadlens.plans.tagging import tag_vocabulary
from threadlens.queries import inputs
from threadlens.sources.tables import VersionedTable
from threadlens.support.scratch import new_scratch_path
from threadlens.support.skew import repartition_to_cores


def clean_comment_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strip URLs from each body and flag HTML entities, remaining URLs and original URLs."""
    body = col("body")
    return (
        distinct_comments(inputs.read_export(spark, sf_dir), "body")
        .select("name", T.clean_body().alias("body"), T.has_link(body).alias("had_url"))
        .select(
            "name",
            "body",
            T.has_entity(body).alias("contains_html"),
            T.has_link_after_space(body).alias("contains_url"),
            "had_url",
        )
    )


def text_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cleaned body with 19 length, vocabulary, case and punctuation features."""
    texts_df = visible_texts(inputs.read_export(spark, sf_dir))
    return with_text_features(texts_df, inputs.stop_words(spark, sf_dir))


def word_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return length, vocabulary and stop word features for each comment."""
    return text_features(spark, sf_dir).select(
        "name",
        "body_char_count",
        "body_num_words",
        "num_unique_words",
        "stopword_count",
        "words_vs_unique",
        "mean_word_len",
        "word_density",
    )


def letter_case_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return Unicode-aware uppercase and title case features for each comment."""
    return with_text_features(
        visible_texts(inputs.read_export(spark, sf_dir)), stop_words=()
    ).select(
        "name",
        "capitals",
        "caps_vs_length",
        "upper_case_word_count",
        "count_words_title",
    )


def punctuation_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return punctuation and symbol features for each comment."""
    return with_text_features(
        visible_texts(inputs.read_export(spark, sf_dir)), stop_words=()
    ).select(
        "name",
        "num_exclamation_marks",
        "num_question_marks",
        "num_punctuation",
        "num_symbols",
        "punctuation_count",
        "punct_percent",
    )


def comment_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each comment's polarity and subjectivity using the sentiment lexicon."""
    texts_df = cleaned_texts(inputs.read_export(spark, sf_dir))
    return language.sentiment(
        texts_df, inputs.table(spark, sf_dir, "sentiment_lexicon")
    )


def part_of_speech_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each comment's nouns, adjectives and verbs using the part-of-speech (POS) lexicon."""
    texts_df = cleaned_texts(inputs.read_export(spark, sf_dir))
    return language.word_classes(texts_df, inputs.table(spark, sf_dir, "tag_lexicon"))


def tag_every_word(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign a POS tag to each distinct word, inferring it by suffix if not in the lexicon."""
    export_df = inputs.read_export(spark, sf_dir)
    lexicon_df = inputs.table(spark, sf_dir, "tag_lexicon")
    return tag_vocabulary(export_df, lexicon_df, new_scratch_path(spark, "tagging"))


def pos_tag_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the accuracy of inferred POS tags by matched suffix length."""
    output_path = new_scratch_path(spark, "tagging")
    tag_vocabulary(
        inputs.read_export(spark, sf_dir),
        inputs.table(spark, sf_dir, "tag_lexicon"),
        output_path,
    )
    return VersionedTable(spark, f"{output_path}/accuracy").read()


def inferred_part_of_speech(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each comment's nouns, adjectives and verbs, tagging unknown words by suffix."""
    texts_df = cleaned_texts(inputs.read_export(spark, sf_dir))
    tagger = SuffixTagger.fit(inputs.table(spark, sf_dir, "tag_lexicon"))
    return language.word_classes(texts_df, tagger.lexicon_for(texts_df))


def text_features_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all 27 text features: the 19 base features, sentiment and POS ratios."""
    return language.language_features(
        text_features(spark, sf_dir),
        inputs.table(spark, sf_dir, "sentiment_lexicon"),
        inputs.table(spark, sf_dir, "tag_lexicon"),
    )


def document_text_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 19 base text features on the ``text`` column of the documents table."""
    documents_df = repartition_to_cores(inputs.table(spark, sf_dir, "documents"))
    return with_text_features(
        documents_df, inputs.stop_words(spark, sf_dir), "text"
    ).drop("text")

"""Text features based on length, vocabulary, capitalization and punctuation."""

from collections.abc import Collection

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    size,
    try_divide,
)

from threadlens.functions import text as T
from threadlens.support.small import collect_at_most

MAX_STOP_WORDS = 100_000


def text_feature_names(column: str = "body") -> tuple[str, ...]:
    """Return the column names that :func:`with_text_features` adds for ``column``, in order."""
    return (
        f"{column}_char_count",
        f"{column}_num_words",
        "capitals",
        "caps_vs_length",
        "num_exclamation_marks",
        "num_question_marks",
        "num_punctuation",
        "num_symbols",
        "num_unique_words",
        "contains_html",
        "words_vs_unique",
        "word_density",
        "punctuation_count",
        "upper_case_word_count",
        "stopword_count",
        "count_words_title",
        "contains_url",
        "mean_word_len",
        "punct_percent",
    )


TEXT_FEATURES = text_feature_names()


def collect_stop_words(stop_words: DataFrame) -> frozenset[str]:
    """Collect the distinct non-null values of the ``word`` column to the driver."""
    rows = collect_at_most(stop_words.select("word"), MAX_STOP_WORDS, "stop words")
    return frozenset(row.word for row in rows if row.word is not None)


def stop_words_or_default(stop_words: Collection[str] | None) -> Collection[str]:
    """Return ``stop_words``, or Spark's default English list if it is None."""
    return (
        StopWordsRemover.loadDefaultStopWords("english")
        if stop_words is None
        else stop_words
    )


def with_text_features(
    df: DataFrame, stop_words: Collection[str] | None = None, column: str = "body"
) -> DataFrame:
    """Strip links from ``column`` and add 19 features computed on the full remaining text.

    Null text is treated as empty, and no feature is null. ``stop_words`` defaults to Spark's
    English list. This is a projection with no Python UDFs, so it also supports streaming.
    """
    text = col(column)
    stop_words = stop_words_or_default(stop_words)
    # Use separate projections so the text is tokenized and scanned once for all features.
    return (
        df.withColumn(column, T.strip_links(coalesce(text, lit(""))))
        .withColumns({"_words": T.words(text), "_marks": T.extract_punctuation(text)})
        .withColumn("_cased", T.capitalised_candidates(col("_words")))
        .withColumns(_count_columns(column, stop_words))
        .withColumns(_ratio_and_flag_columns(column))
        .select(*df.columns, *text_feature_names(column))
    )


def _count_columns(column: str, stop_words: Collection[str]) -> dict[str, Column]:
    words = col("_words")
    punctuation = col("_marks")
    cased_words = col("_cased")
    counts = {
        f"{column}_char_count": length(column),
        f"{column}_num_words": size(words),
        "_word_chars": length(concat_ws("", words)),
        "num_unique_words": size(array_distinct(words)),
        "stopword_count": T.count_words_in_list(words, stop_words),
        "capitals": T.count_capitals(cased_words),
        "upper_case_word_count": T.count_upper_words(cased_words),
        "count_words_title": T.count_title_words(cased_words),
        "punctuation_count": length(punctuation),
        "num_exclamation_marks": T.count_characters(punctuation, "!"),
        "num_question_marks": T.count_characters(punctuation, "?"),
        "num_punctuation": T.count_characters(punctuation, T.CLAUSE_PUNCTUATION),
        "num_symbols": T.count_characters(punctuation, T.SYMBOLS),
    }
    return {name: count.cast("bigint") for name, count in counts.items()}


def _ratio_and_flag_columns(column: str) -> dict[str, Column]:
    n_chars = col(f"{column}_char_count")
    n_words = col(f"{column}_num_words")

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return coalesce(try_divide(numerator, denominator), lit(0.0))

    return {
        "caps_vs_length": safe_divide(col("capitals"), n_chars),
        "words_vs_unique": safe_divide(col("num_unique_words"), n_words),
        "mean_word_len": safe_divide(col("_word_chars"), n_words),
        "punct_percent": safe_divide(100 * col("num_punctuation"), n_words),
        "word_density": n_chars / (n_words + 1),
        "contains_html": T.has_entity(col(column)),
        "contains_url": T.has_link_after_space(col(column)),
    }

"""Sentiment and part-of-speech features for cleaned texts, from lexicons or custom analyzers.

Input has one row per ``name`` and a non-null ``body``.
"""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    first,
    inline_outer,
    length,
    lower,
    pandas_udf,
    size,
    try_divide,
    when,
    zeroifnull,
)

from threadlens import schema
from threadlens.functions import text as T
from threadlens.support.skew import lookup_join
from threadlens.support.workers import ship_package

# Negation words, and the multiplier they apply to the next word's polarity.
NEGATIONS = ("no", "not", "never")
NEGATION_FACTOR = -0.5

# The Penn Treebank tags of each word class.
WORD_CLASSES = {
    "nouns": ("NN", "NNP", "NNPS", "NNS"),
    "adjectives": ("JJ", "JJR", "JJS"),
    "verbs": ("VB", "VBD", "VBG", "VBN", "VBP", "VBZ"),
}

# Maps a batch of texts to one (polarity, subjectivity) pair per text.
SentimentAnalyzer = Callable[[list[str]], Sequence[tuple[float, float]]]
# Maps a batch of tokenized texts to their part-of-speech tags.
Tagger = Callable[[list[list[str]]], Sequence[Sequence[str]]]


def sentiment(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute ``n_matches`` and the mean ``polarity`` and ``subjectivity`` of lexicon matches.

    Scores of a word with several senses are averaged first. Texts without a match get 0.
    """
    return _lexicon_features(texts.select("name", "body"), lexicon, None)


def word_classes(texts: DataFrame, tag_lexicon: DataFrame) -> DataFrame:
    """Count ``nouns``, ``adjectives`` and ``verbs``, with per-character and per-word ratios.

    Words missing from the lexicon belong to no class. A ratio is null if its denominator is 0.
    """
    return _lexicon_features(texts.select("name", "body"), None, tag_lexicon)


def language_features(
    texts: DataFrame,
    lexicon: DataFrame | None = None,
    tag_lexicon: DataFrame | None = None,
) -> DataFrame:
    """Replace ``body`` with two sentiment scores and six word-class ratios.

    Each group of features is added only if its lexicon is provided.
    """
    if lexicon is None and tag_lexicon is None:
        return texts.drop("body")
    return _lexicon_features(texts, lexicon, tag_lexicon).drop(
        "n_matches", *WORD_CLASSES
    )


def _lexicon_features(
    texts: DataFrame, lexicon: DataFrame | None, tag_lexicon: DataFrame | None
) -> DataFrame:
    """Compute sentiment and word-class features with a single explode and aggregation."""
    body, array_cols = col("body"), []
    if lexicon is not None:
        texts = texts.withColumn("_word", T.normalized_words(body))
        texts = texts.withColumn("_previous", array_prepend("_word", ""))
        array_cols += ["_word", "_previous"]
    if tag_lexicon is not None:
        texts = texts.withColumns(
            {**_text_length_columns(), "_token": T.tagger_tokens(body)}
        )
        array_cols += ["_token"]
    passthrough_cols = texts.drop("name", "body", *array_cols).columns
    words = texts.select(
        "name", *passthrough_cols, inline_outer(arrays_zip(*array_cols))
    )

    agg_exprs = [first(name).alias(name) for name in passthrough_cols]
    if lexicon is not None:
        words = lookup_join(words, _average_word_senses(lexicon), "_word")
        factor = when(col("_previous").isin(*NEGATIONS), NEGATION_FACTOR).otherwise(1.0)
        agg_exprs += [
            count("polarity").alias("n_matches"),
            zeroifnull(avg(col("polarity") * factor)).alias("polarity"),
            zeroifnull(avg("subjectivity")).alias("subjectivity"),
        ]
    if tag_lexicon is None:
        return words.groupBy("name").agg(*agg_exprs)

    tag_lookup = schema.require_columns(tag_lexicon, schema.TAG_LEXICON).select(
        "word", "tag"
    )
    words = lookup_join(words.withColumn("word", lower("_token")), tag_lookup, "word")
    agg_exprs += [
        count_if(col("tag").isin(*tags)).alias(word_class)
        for word_class, tags in WORD_CLASSES.items()
    ]
    return (
        words.groupBy("name")
        .agg(*agg_exprs)
        .withColumns(_word_class_ratios())
        .drop(*_text_length_columns())
    )


def _average_word_senses(lexicon: DataFrame) -> DataFrame:
    return (
        schema.require_columns(lexicon, schema.SENTIMENT_LEXICON)
        .groupBy(col("word").alias("_word"))
        .agg(
            avg("polarity").alias("polarity"), avg("subjectivity").alias("subjectivity")
        )
    )


def analyze_with(
    texts: DataFrame,
    load_analyzer: Callable[[], SentimentAnalyzer],
    load_tagger: Callable[[], Tagger],
) -> DataFrame:
    """Compute sentiment and word-class features with a user-supplied analyzer and tagger.

    The loaders run once per task, and the analyzer and tagger receive batches of whole texts. If
    the analyzer raises, the batch is bisected to isolate the failing text, which gets scores of 0
    and ``sentiment_failed`` set to 1. An error in the tagger fails the job.
    """
    ship_package(texts.sparkSession)
    score_schema = {
        "polarity": "double",
        "subjectivity": "double",
        "sentiment_failed": "int",
    }

    @pandas_udf(schema.to_ddl({**score_schema, "tags": "array<string>"}))
    def analyze(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        analyzer, tagger = load_analyzer(), load_tagger()
        for bodies, token_lists in batches:
            scores = pd.DataFrame(
                _scores_or_zero(analyzer, bodies.tolist()), columns=list(score_schema)
            )
            yield scores.assign(
                tags=pd.Series(tagger(token_lists.map(list).tolist()), dtype=object)
            )

    length_cols = _text_length_columns()
    count_cols = {
        word_class: _count_tags(tags) for word_class, tags in WORD_CLASSES.items()
    }
    return (
        texts.withColumns(
            {**length_cols, "_found": analyze("body", T.tagger_tokens(col("body")))}
        )
        .select("name", "_found.*", *length_cols)
        .withColumns(count_cols)
        .withColumns(_word_class_ratios())
        .drop("tags", *length_cols)
    )


def _scores_or_zero(analyzer: SentimentAnalyzer, texts: list[str]) -> list[tuple]:
    try:
        return [
            (float(polarity), float(subjectivity), 0)
            for polarity, subjectivity in analyzer(texts)
        ]
    except Exception:
        if len(texts) <= 1:
            return [(0.0, 0.0, 1)] * len(texts)
    mid = len(texts) // 2
    return _scores_or_zero(analyzer, texts[:mid]) + _scores_or_zero(
        analyzer, texts[mid:]
    )


def _count_tags(target_tags: Sequence[str]) -> Column:
    return size(F.filter("tags", lambda tag: tag.isin(*target_tags))).cast("bigint")


def _text_length_columns() -> dict[str, Column]:
    return {"_length": length("body"), "_words": size(T.words(col("body")))}


def _word_class_ratios() -> dict[str, Column]:
    return {
        f"{word_class}_vs_{unit}": try_divide(word_class, f"_{unit}")
        for unit in ("length", "words")
        for word_class in WORD_CLASSES
    }

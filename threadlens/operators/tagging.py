"""Part-of-speech tagging by lexicon lookup, falling back to the longest known suffix."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    least,
    length,
    lit,
    lower,
    right,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from threadlens import schema
from threadlens.functions.comments import flag
from threadlens.functions.text import tagger_tokens
from threadlens.sources.versions import VersionLog
from threadlens.support.scratch import materialize
from threadlens.support.skew import lookup_join

_SUFFIX_BYTES = 64


@dataclass(frozen=True)
class SuffixTagger:
    """Part-of-speech tagger backed by a ``lexicon`` (``word``, ``tag``) and a suffix table.

    ``endings`` has one row per suffix, with its word count, most frequent ``tag`` and that tag's
    count (``votes``). It also stores the ``runner_up`` tag, which is enough to compute
    leave-one-out predictions.
    """

    lexicon: DataFrame
    endings: DataFrame

    @classmethod
    def fit(cls, lexicon: DataFrame) -> "SuffixTagger":
        """Fit the tagger on a lexicon with one row per word. Ties resolve to the smallest tag."""
        lexicon = schema.require_columns(lexicon, schema.TAG_LEXICON).select(
            "word", "tag"
        )
        ranking = sort_array(
            collect_list(struct((-col("count")).alias("deficit"), "tag"))
        )
        first, second = (get("ranking", index) for index in (0, 1))
        suffix_stats = (
            lexicon.select(_explode_suffixes(col("word")), "tag")
            .groupBy("ending", "tag")
            .count()
            .groupBy("ending")
            .agg(F.sum("count").alias("n_words"), ranking.alias("ranking"))
            .withColumns({"tag": first["tag"], "votes": -first["deficit"]})
            .withColumns(
                {"runner_up": second["tag"], "runner_up_votes": -second["deficit"]}
            )
            .drop("ranking")
        )
        return cls(lexicon, materialize(suffix_stats, "endings"))

    def tag(self, words: DataFrame) -> DataFrame:
        """Add ``is_listed``, ``ending``, ``guessed_tag`` and ``tag`` to distinct ``words``.

        ``ending`` is the longest suffix (possibly empty) shared with another lexicon word, and
        ``guessed_tag`` is the most frequent tag among those other words. Both are null if there
        is no other word. ``tag`` is the lexicon tag, falling back to the prediction. A lexicon
        word is excluded from its own tag counts, so its prediction is a leave-one-out test.
        """
        [max_word_length] = self.lexicon.agg(zeroifnull(F.max(length("word")))).first()
        lexicon_tag = col("own_tag")
        joined_df = lookup_join(
            words, self.lexicon.toDF("word", "own_tag"), "word", spread_by="word"
        )
        joined_df = materialize(
            joined_df.withColumn("is_listed", flag(lexicon_tag.isNotNull())), "words"
        )
        # Suffixes longer than any lexicon word cannot match, so truncate to bound the exploded rows.
        truncated_df = joined_df.withColumn("tail", right("word", lit(max_word_length)))
        suffixes = truncated_df.select(
            *joined_df.columns, _explode_suffixes(col("tail"))
        )

        def build_sort_key(tag_col: str, votes_col: str) -> Column:
            negated_votes = flag(lexicon_tag == col(tag_col)) - zeroifnull(votes_col)
            return struct(negated_votes.alias("deficit"), col(tag_col).alias("tag"))

        predicted_tag = least(
            build_sort_key("tag", "votes"),
            build_sort_key("runner_up", "runner_up_votes"),
        )["tag"]
        match = struct(length("ending"), "ending", predicted_tag.alias("guessed_tag"))
        longest_match = F.max(when(col("n_words") > col("is_listed"), match)).alias(
            "best"
        )
        tag = coalesce(lexicon_tag, "best.guessed_tag").alias("tag")
        return (
            lookup_join(
                suffixes,
                self.endings,
                "ending",
                spread_by="word",
                value_bytes=_SUFFIX_BYTES,
            )
            .groupBy(*joined_df.columns)
            .agg(longest_match)
            .select(*words.columns, "is_listed", "best.ending", "best.guessed_tag", tag)
        )

    def lexicon_for(self, texts: DataFrame) -> DataFrame:
        """Build a tag lexicon covering every word in ``texts``, so tag counts are complete."""
        return materialize(self.tag(vocabulary(texts)).select("word", "tag"), "lexicon")

    def save(self, path: str) -> None:
        """Save both tables as a single version, replacing any tagger previously saved at ``path``."""
        with VersionLog(self.lexicon.sparkSession, path).publish() as folder:
            self.lexicon.write.parquet(f"{folder}/lexicon")
            self.endings.write.parquet(f"{folder}/endings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SuffixTagger":
        """Load the latest version written by :meth:`save`."""
        folder = VersionLog(spark, path).latest().folder
        return cls(
            spark.read.parquet(f"{folder}/lexicon"),
            spark.read.parquet(f"{folder}/endings"),
        )


def vocabulary(texts: DataFrame) -> DataFrame:
    """Count the lowercased tokens in cleaned ``texts``, returning ``word`` and ``n_occurrences``."""
    return (
        texts.select(explode(tagger_tokens(col("body"))).alias("token"))
        .groupBy(lower("token").alias("word"))
        .agg(count("*").alias("n_occurrences"))
    )


def evaluate_suffix_accuracy(tagged_words: DataFrame) -> DataFrame:
    """Compute prediction accuracy per ``ending_length``, with the overall total under null.

    ``accuracy`` is ``n_right / n_listed``, the fraction of lexicon words whose predicted tag
    matches their lexicon tag. ``n_guessed`` counts the out-of-vocabulary words.
    """
    in_lexicon = col("is_listed") == 1
    is_correct = col("guessed_tag") == col("tag")
    return (
        tagged_words.filter(col("ending").isNotNull())
        .withColumn("ending_length", length("ending"))
        .rollup("ending_length")
        .agg(
            count_if(in_lexicon).alias("n_listed"),
            count_if(in_lexicon & is_correct).alias("n_right"),
            count_if(~in_lexicon).alias("n_guessed"),
        )
        .withColumn("accuracy", try_divide("n_right", "n_listed"))
    )


def _explode_suffixes(word: Column) -> Column:
    """Explode ``word`` into one ``ending`` row per suffix, from empty to the whole word."""
    lengths = sequence(lit(0), length(word))
    return explode(transform(lengths, lambda n: right(word, n))).alias("ending")

"""Pipeline that fits and saves a part-of-speech tagger, then tags the comment vocabulary."""

import logging

from pyspark.sql import DataFrame

from threadlens.operators.cleaning import cleaned_texts
from threadlens.operators.tagging import (
    SuffixTagger,
    evaluate_suffix_accuracy,
    vocabulary,
)
from threadlens.sources.tables import VersionedTable
from threadlens.support.scratch import scratch_scope

log = logging.getLogger(__name__)


def tag_vocabulary(
    comments: DataFrame, tag_lexicon: DataFrame, output_path: str
) -> DataFrame:
    """Write ``tagger``, ``words`` and ``accuracy`` under ``output_path``; return the tagged words.

    Use ``SuffixTagger.load`` to reuse the saved tagger on other comments.
    """
    spark = comments.sparkSession
    with scratch_scope(spark):
        tagger = SuffixTagger.fit(tag_lexicon)
        tagger.save(f"{output_path}/tagger")
        tagged_words = tagger.tag(vocabulary(cleaned_texts(comments)))
        words = VersionedTable(spark, f"{output_path}/words").replace(tagged_words)
    accuracy = VersionedTable(spark, f"{output_path}/accuracy").replace(
        evaluate_suffix_accuracy(words)
    )
    for overall in accuracy.filter("ending_length IS NULL").collect():
        log.info(
            "%d of %d held-out words guessed right", overall.n_right, overall.n_listed
        )
    return words

"""A word unigram model with add-half smoothing, used as a baseline for stronger models."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, log10, zeroifnull

from threadlens.llm.batches import (
    PORTION_BYTES,
    WHITE_SPACE,
    Words,
    build_byte_class_table,
    byte_view,
    add_boundary_markers,
)
from threadlens.llm.scoring import Splitter, count_events
from threadlens.support.scratch import materialize
from threadlens.support.skew import HotKeys

WORD_ROLES = build_byte_class_table(WHITE_SPACE)
WORD_END = re.compile(rb"[%s]|\Z" % WHITE_SPACE)
# End-of-text token. This byte never occurs in valid UTF-8.
END = b"\xff"
# Longer words are always scored through the join, so a limit on word count also limits bytes.
MAX_COMMON_BYTES = 32


def tokens(
    texts: pa.Array, piece_bytes: int = PORTION_BYTES
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Split each text on ASCII whitespace, lowercasing A-Z and appending the end-of-text token.

    A single text is yielded in chunks, each ending at the first word to reach ``piece_bytes``.
    """
    marked = add_boundary_markers(pc.ascii_lower(texts), b"", b" " + END)
    for chunk in (
        _split_at_word_boundaries(marked, piece_bytes) if len(texts) == 1 else [marked]
    ):
        words = Words.split(chunk, WORD_ROLES)
        yield words.values.cast(pa.binary()), words.offsets


def _split_at_word_boundaries(text: pa.Array, piece_bytes: int) -> Iterator[pa.Array]:
    (data, _), start = byte_view(text), 0
    while start < len(data):
        stop = WORD_END.search(data, start + piece_bytes).start()
        yield pa.array([data[start:stop].tobytes()])
        start = stop


@dataclass(frozen=True)
class UnigramModel:
    """Assigns a token with count c the probability (c + 1/2) / (n_tokens + (n_distinct + 1) / 2).

    Score texts with :func:`threadlens.llm.scoring.score_texts`.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "UnigramModel":
        """Fit the model by counting the tokens in ``docs``, including those in duplicate rows."""
        counts = materialize(count_events(docs, tokens, "binary"), "unigrams")
        return cls(counts, *counts.agg(zeroifnull(F.sum("n")), count("*")).first())

    @property
    def splitter(self) -> Splitter:
        """The tokenizer used by this model."""
        return tokens

    def seen_events(self) -> DataFrame:
        """Return counts and log probabilities of training tokens up to ``MAX_COMMON_BYTES``."""
        short_tokens = self.counts.filter(length("event") <= MAX_COMMON_BYTES)
        return short_tokens.withColumn("log10_p", self._log10_p())

    def price(self, events: DataFrame) -> DataFrame:
        """Add each token's log probability and an in-vocabulary flag to ``events``."""
        joined = HotKeys.find(events, "event").join(
            events, self.counts, "event", spread_by="row"
        )
        return joined.withColumns(
            {"log10_p": self._log10_p(), "known": col("n").isNotNull()}
        )

    def _log10_p(self) -> Column:
        denominator = self.n_tokens + 0.5 * (self.n_distinct + 1)
        return log10(zeroifnull("n") + 0.5) - math.log10(denominator)

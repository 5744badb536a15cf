"""Pretrained byte-level model using prediction by partial matching (Cleary and Witten, 1984).

Each byte is coded in the longest context in which it was observed, after an escape from each longer
context. Escapes follow method C (Moffat, 1990): a context's escape count is its number of distinct
symbols. After an escape, the symbols of the escaped context are excluded from the shorter one.

The trie is a table with one row per context. A byte string is keyed by a long holding a sentinel 1
followed by the bytes, so a child's key is its parent's key with one more byte shifted in.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    log10,
    map_from_entries,
    map_keys,
    max_by,
    shiftleft,
    shiftright,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from threadlens.llm.batches import PORTION_BYTES, byte_view, add_boundary_markers
from threadlens.llm.scoring import Splitter, count_events
from threadlens.support.scratch import materialize
from threadlens.support.skew import HotKeys

# Start-of-text padding and end-of-text symbol. These bytes never occur in valid UTF-8.
START, END = b"\xff", b"\xfe"
N_SYMBOLS = 256
# A key fits seven bytes: the context plus one symbol.
MAX_ORDER = 6
# Broadcast contexts up to this depth: nearly every event looks them up, and there are at most 257.
BROADCAST_DEPTH = 1


def iter_ngram_keys(
    texts: pa.Array, order: int, piece_bytes: int = PORTION_BYTES
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield keys encoding each byte and end-of-text marker with its ``order`` preceding bytes.

    A single text is yielded in chunks of ``piece_bytes``, with context carried across chunks.
    """

    def encode_ngrams(data: np.ndarray) -> pa.Array:
        keys = np.ones(len(data) - order, np.int64)
        for position in range(order + 1):
            keys <<= 8
            keys |= data[position : position + len(keys)]
        return pa.array(keys[data[order:] != ord(START)])

    padded, offsets = byte_view(add_boundary_markers(texts, START * order, END))
    if len(texts) > 1:
        yield encode_ngrams(padded), offsets - order * np.arange(len(offsets))
        return
    for start in range(0, len(padded) - order, piece_bytes):
        events = encode_ngrams(padded[start : start + order + piece_bytes])
        yield events, np.array([0, len(events)])


@dataclass(frozen=True)
class PpmModel:
    """PPM model stored as a trie of all training contexts of up to ``order`` bytes.

    Each row has the ``context``, its ``depth``, the ``counts`` per symbol, their ``total``
    including the escape count, and ``log10_escape``: the log escape probability plus the
    renormalization term for excluding the context's symbols from the next shorter context. The
    model falls back to a uniform distribution after escaping the empty context, or if the trie is
    empty.

    Score texts with :func:`threadlens.llm.scoring.score_texts`.
    """

    trie: DataFrame
    order: int

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 4) -> "PpmModel":
        """Count every byte of ``docs`` in each of its contexts, without deduplicating rows."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be from 0 to {MAX_ORDER}")
        ngram_counts = count_events(
            docs, partial(iter_ngram_keys, order=order), "bigint"
        )
        contexts = (
            _expand_contexts(ngram_counts, range(order + 1))
            .groupBy("context", "depth", "symbol")
            .agg(F.sum("n").alias("n"))
            .groupBy("context", "depth")
            .agg(
                map_from_entries(collect_list(struct("symbol", "n"))).alias("counts"),
                (F.sum("n") + count("*")).alias("total"),
            )
        )
        return cls(
            materialize(_with_escapes(materialize(contexts, "contexts")), "trie"), order
        )

    @property
    def splitter(self) -> Splitter:
        """Function that splits texts into bytes, each with its longest context."""
        return partial(iter_ngram_keys, order=self.order)

    def seen_events(self) -> DataFrame:
        """Return the events that need no escape, with their counts and log probabilities."""
        longest_contexts = self.trie.filter(col("depth") == self.order)
        return longest_contexts.select(
            "context", "total", explode("counts").alias("symbol", "n")
        ).select(
            (shiftleft("context", 8) + col("symbol")).alias("event"),
            "n",
            log10(col("n") / col("total")).alias("log10_p"),
        )

    def price(self, events: DataFrame) -> DataFrame:
        """Add log probabilities to ``events``, looking up each distinct event in the trie once.

        A symbol observed in a context was also observed in all of its suffixes. The escaped
        contexts are therefore exactly those without the symbol, and all can be looked up at once.
        """
        distinct_events = events.select("event").distinct()
        depths = range(self.order + 1)
        shallow_trie = broadcast(self.trie.filter(col("depth") <= BROADCAST_DEPTH))
        matches = _expand_contexts(distinct_events, depths[: BROADCAST_DEPTH + 1]).join(
            shallow_trie, "context"
        )
        if remaining_depths := depths[BROADCAST_DEPTH + 1 :]:
            matches = matches.union(
                _expand_contexts(distinct_events, remaining_depths).join(
                    self.trie, "context"
                )
            )
        n = col("n")
        symbol_log_prob = max_by(
            log10(n / col("total")), when(n.isNotNull(), col("context"))
        )
        event_scores = (
            matches.withColumn("n", try_element_at("counts", "symbol"))
            .groupBy("event")
            .agg(
                F.sum(when(n.isNull(), col("log10_escape"))).alias("escapes"),
                symbol_log_prob.alias("coded"),
                (count(n) > self.order).alias("known"),
            )
        )
        log10_p = zeroifnull("escapes") + coalesce("coded", lit(-math.log10(N_SYMBOLS)))
        scored = HotKeys.find(events, "event").join(
            events, event_scores, "event", spread_by="row"
        )
        return scored.withColumn("log10_p", log10_p)


def _suffix(key: Column, n_bytes: Column) -> Column:
    """Return the key for the last ``n_bytes`` bytes encoded in ``key``."""
    sentinel = call_function("shiftleft", lit(1).cast("bigint"), 8 * n_bytes)
    return sentinel + key.bitwiseAND(sentinel - 1)


def _expand_contexts(events: DataFrame, depths: range) -> DataFrame:
    """Explode each event into one row per ``depth``, with its ``context`` and ``symbol``."""
    event = col("event")
    return events.withColumn("depth", explode(lit(list(depths)))).withColumns(
        {
            "context": _suffix(shiftright(event, 8), col("depth")),
            "symbol": (event % N_SYMBOLS).cast("smallint"),
        }
    )


def _with_escapes(contexts: DataFrame) -> DataFrame:
    """Add ``log10_escape`` by joining each context to its backoff (next shorter) context.

    Skew is bounded, since at most 256 other contexts share the same backoff context.
    """
    backoff_contexts = contexts.select(
        col("context").alias("shorter"),
        col("counts").alias("shorter_counts"),
        col("total").alias("shorter_total"),
    )
    is_root = col("depth") == 0
    n_distinct = size("counts")
    excluded_count = aggregate(
        map_keys("counts"),
        lit(0).cast("bigint"),
        lambda acc, symbol: acc + try_element_at("shorter_counts", symbol),
    )
    backoff_total = when(is_root, N_SYMBOLS).otherwise(col("shorter_total"))
    remaining_total = backoff_total - when(is_root, n_distinct).otherwise(
        excluded_count
    )
    log10_escape = log10(n_distinct / col("total") * backoff_total / remaining_total)
    suffix = when(~is_root, _suffix(col("context"), col("depth") - 1))
    return (
        contexts.withColumn("shorter", suffix)
        .join(backoff_contexts, "shorter", "left")
        .select(*contexts.columns, log10_escape.alias("log10_escape"))
    )

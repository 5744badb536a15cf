"""Detect and remove benchmark contamination in training documents.

A window is an n-gram of normalised words from a benchmark item. The windows are broadcast as a
hash index. Tasks hash the n-grams of their documents and verify each match word by word, so hash
collisions never cause false positives. The corpus is not shuffled.

A benchmark too large for a single broadcast is split into parts, each requiring one pass over the
corpus. Passes after the first materialize only their hits, which are joined back to the texts once.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_union,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from threadlens.llm import spans
from threadlens.llm.batches import (
    Words,
    build_byte_class_table,
    byte_view,
    enumerate_segments,
    map_texts,
    make_struct_array,
)
from threadlens.llm.tables import temp_column_name, with_struct_fields
from threadlens.support.scratch import materialize
from threadlens.support.skew import lookup_join

WINDOW_WORDS = 10
INDEX_BYTES = 128 * 2**20
# Words are runs of ASCII letters, digits and non-ASCII characters. Only A-Z is lowercased.
WORD_ROLES = build_byte_class_table(
    bytes(
        byte
        for byte in range(128)
        if chr(byte) not in string.ascii_letters + string.digits
    )
)
# Base of the polynomial window hash: an odd multiplier near 2**64 / golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
PASSAGE = "struct<first_word: int, end_word: int, start: int, end: int>"
PASSAGE_BYTES = 48
HITS = f"struct<n_words: bigint, passages: array<{PASSAGE}>, item_ids: array<string>>"


@dataclass(frozen=True)
class WindowSet:
    """An index of distinct windows, sorted by hash.

    ``words`` encodes each window as 1-based indices into ``vocabulary``, padded with 0.
    """

    vocabulary: pa.Array
    lengths: np.ndarray
    hashes: np.ndarray
    words: np.ndarray
    item_ids: pa.Array

    @classmethod
    def build(cls, windows: pa.Table) -> "WindowSet":
        """Build the index from a table of ``window`` (space-separated words) and ``item_ids``."""
        tokens = Words.split(windows["window"].combine_chunks(), WORD_ROLES)
        encoded = tokens.values.dictionary_encode()
        sizes = np.diff(tokens.offsets)
        words = np.zeros((len(sizes), sizes.max(initial=0) + 1), np.uint32)
        words[np.arange(words.shape[1]) < sizes[:, None]] = (
            encoded.indices.to_numpy() + 1
        )
        hashes = _hash_columns(words.T[::-1], len(words))
        order = np.argsort(hashes)
        item_ids = windows["item_ids"].combine_chunks().take(order)
        return cls(
            encoded.dictionary, np.unique(sizes), hashes[order], words[order], item_ids
        )

    def occurrences(self, words: Words) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield the matches in ``words`` per window length, as (starts, length, window indices)."""
        vocab_indices = (
            pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()
        )
        codes = (vocab_indices + 1).astype(np.uint32)
        # A match cannot extend past an out-of-vocabulary word or the end of its text.
        position = np.arange(len(codes))
        stops = np.where(
            codes == 0, position, np.repeat(words.offsets[1:], np.diff(words.offsets))
        )
        max_lengths = np.minimum.accumulate(stops[::-1])[::-1] - position
        for length in self.lengths:
            starts = np.flatnonzero(max_lengths >= length)
            reversed_columns = (
                codes[starts + offset] for offset in reversed(range(length))
            )
            starts, window_ids = self._same_hash(
                starts, _hash_columns(reversed_columns, len(starts))
            )
            is_match = self.words[window_ids, length] == 0
            for offset in range(length):
                is_match &= self.words[window_ids, offset] == codes[starts + offset]
            yield starts[is_match], length, window_ids[is_match]

    def _same_hash(
        self, starts: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lower_bounds = np.searchsorted(self.hashes, hashes)
        query_ids, offsets = enumerate_segments(
            np.searchsorted(self.hashes, hashes, "right") - lower_bounds
        )
        return starts[query_ids], lower_bounds[query_ids] + offsets


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against materialized benchmark windows, broadcast in ``n_parts`` parts."""

    windows: DataFrame
    n_parts: int

    @classmethod
    def of(
        cls,
        benchmark: DataFrame,
        window_words: int = WINDOW_WORDS,
        index_bytes: int = INDEX_BYTES,
    ) -> "Decontaminator":
        """Index the ``text`` of every ``item_id``, in parts of at most about ``index_bytes``.

        An item shorter than ``window_words`` produces one window; an item without words produces
        none. Rows that share an id are treated as one item. An item with a null id is still
        matched, but is not reported in ``item_ids``.
        """
        words = col("words")
        starts = sequence(lit(1), greatest(size(words) - window_words + 1, lit(1)))
        ngrams = transform(
            starts, lambda i: array_join(F.slice(words, i, window_words), " ")
        )
        windows = materialize(
            benchmark.select(
                "item_id", map_texts(_words, "array<string>", "text").alias("words")
            )
            .filter(size(words) > 0)
            .select(col("item_id").cast("string"), explode(ngrams).alias("window"))
            .groupBy("window")
            .agg(collect_set("item_id").alias("item_ids")),
            "windows",
        )
        row_bytes = (
            octet_length(concat_ws("    ", "window", "item_ids")) + 4 * window_words
        )
        [n_bytes] = windows.agg(zeroifnull(F.sum(row_bytes))).first()
        return cls(windows, max(math.ceil(n_bytes / index_bytes), 1))

    def find(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, ``passages``, ``item_ids`` and ``n_hit`` to ``docs``.

        ``passages`` are the spans covered by matching windows, as word and code point offsets.
        ``n_hit`` counts the words in those spans, and ``item_ids`` lists the matched benchmark
        items, sorted as strings. An empty or null text has no words.
        """
        hits_col = temp_column_name()
        annotated = with_struct_fields(self._scan(docs, hits_col), col(hits_col)).drop(
            hits_col
        )
        return annotated.withColumns(
            {
                "item_ids": sort_array("item_ids"),
                "n_hit": _count_covered_words(col("passages")),
            }
        )

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Drop the rows of ``docs`` that match any window. Empty and null texts are kept."""
        hits_col = temp_column_name()
        return (
            self._scan(docs, hits_col)
            .filter(size(col(hits_col)["passages"]) == 0)
            .drop(hits_col)
        )

    def remove_passages(self, docs: DataFrame, marker: str = "[removed]") -> DataFrame:
        """Replace each matched passage in ``text`` with ``marker``, keeping all rows.

        A marker that contains a word prevents the words on either side from forming a new match.
        """
        hits_col = temp_column_name()
        cleaned = spans.replace(col("text"), col(hits_col)["passages"], marker)
        return self._scan(docs, hits_col).withColumn("text", cleaned).drop(hits_col)

    def _scan(self, docs: DataFrame, output: str) -> DataFrame:
        scanned = docs.withColumn(output, self._hits(0))
        if self.n_parts == 1:
            return scanned
        join_key = temp_column_name()
        extra_col = temp_column_name()
        first, extra = col(output), col(extra_col)
        combined = first.withField(
            "passages", sort_array(concat(first.passages, extra.passages))
        )
        combined = combined.withField(
            "item_ids", array_union(first.item_ids, extra.item_ids)
        )
        id_bytes = octet_length(concat_ws(" " * 16, extra.item_ids))
        joined = lookup_join(
            scanned.withColumn(join_key, _text_digest()),
            self._further_hits(docs).toDF(join_key, extra_col),
            join_key,
            spread_by="doc_id",
            value_bytes=PASSAGE_BYTES * size(extra.passages) + id_bytes,
        )
        merged = when(extra.isNull(), first).otherwise(combined)
        return joined.withColumn(output, merged).drop(join_key, extra_col)

    def _further_hits(self, docs: DataFrame) -> DataFrame:
        """Return the hits from all parts after the first, aggregated by text digest.

        Each pass is materialized so that a task never holds two parts in memory at once.
        """

        def scan_part(part: int) -> DataFrame:
            hits = docs.select(
                _text_digest().alias("digest"), self._hits(part).alias("hits")
            )
            return materialize(
                hits.filter(size("hits.passages") > 0).distinct(), "hits"
            )

        agg_exprs = (
            flatten(collect_list(col("hits")[name])).alias(name)
            for name in ("passages", "item_ids")
        )
        all_hits = reduce(DataFrame.union, map(scan_part, range(1, self.n_parts)))
        return materialize(
            all_hits.groupBy("digest").agg(struct(*agg_exprs).alias("hits")), "hits"
        )

    def _hits(self, part: int) -> Column:
        windows = self.windows.filter(
            pmod(xxhash64("window"), lit(self.n_parts)) == part
        )
        return map_texts(_find_hits, HITS, "text", WindowSet.build(windows.toArrow()))


def _text_digest() -> Column:
    """Hash the text for use as a join key, since ids may be null or duplicated."""
    return sha2("text", 256)


def _count_covered_words(passages: Column) -> Column:
    """Count the words covered by sorted ``passages``; those from different parts may overlap."""

    def merge(acc: Column, passage: Column) -> Column:
        max_end = greatest(acc["reached"], passage["end_word"])
        n_added = max_end - greatest(acc["reached"], passage["first_word"])
        return struct((acc["n"] + n_added).alias("n"), max_end.alias("reached"))

    initial = struct(lit(0).cast("bigint").alias("n"), lit(0).alias("reached"))
    return aggregate(passages, initial, merge)["n"]


def _hash_columns(reversed_columns, n_rows: int) -> np.ndarray:
    """Hash rows of word codes from last column to first, so zero padding has no effect."""
    hashes = np.zeros(n_rows, np.uint64)
    for codes in reversed_columns:
        hashes = hashes * HASH_BASE + codes
    return hashes


def _split_words(texts: pa.Array) -> Words:
    return Words.split(pc.ascii_lower(texts), WORD_ROLES)


def _words(texts: pa.Array) -> pa.Array:
    words = _split_words(texts)
    return pa.ListArray.from_arrays(words.offsets, words.values)


def _find_hits(texts: pa.Array, index: WindowSet) -> pa.Array:
    words = _split_words(texts)
    matches = [
        (starts, starts + n, window_ids)
        for starts, n, window_ids in index.occurrences(words)
    ]
    hits = np.concatenate([np.zeros((3, 0), np.int64), *matches], axis=1)
    starts, ends, window_ids = hits[:, np.argsort(hits[0])]
    window_ids_by_text = np.split(
        window_ids, np.searchsorted(starts, words.offsets[1:-1])
    )
    item_ids = [
        (
            index.item_ids.take(np.unique(ids)).flatten().unique().to_pylist()
            if len(ids)
            else []
        )
        for ids in window_ids_by_text
    ]
    return make_struct_array(
        n_words=np.diff(words.offsets),
        passages=_merge_passages(texts, words, starts, ends),
        item_ids=pa.array(item_ids, pa.list_(pa.string())),
    )


def _merge_passages(
    texts: pa.Array, words: Words, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge sorted word spans that overlap and return their word and code point offsets per text."""
    max_ends = np.maximum.accumulate(ends)
    is_new_passage = starts >= np.concatenate([[0], max_ends])[:-1]
    starts = starts[is_new_passage]
    ends = max_ends[np.roll(is_new_passage, -1)]
    text_indices = np.searchsorted(words.offsets, starts, "right") - 1

    data, offsets = byte_view(texts)
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)
    end_bytes = (
        words.starts[ends - 1]
        + pc.binary_length(words.values.take(ends - 1)).to_numpy()
    )
    byte_offsets = np.array([offsets[text_indices], words.starts[starts], end_bytes])
    text_start, char_start, char_end = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    passages = make_struct_array(
        first_word=starts - words.offsets[text_indices],
        end_word=ends - words.offsets[text_indices],
        start=char_start - text_start,
        end=char_end - text_start,
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, words.offsets), passages)

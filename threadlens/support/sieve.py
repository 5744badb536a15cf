"""A Bloom filter on join keys, using only built-in functions, to prune rows before a shuffle.

Each key sets a few bits of a single 64-bit word (Putze, Sanders and Singler, 2007). The words are
stored in a small table, so the filter is built by an aggregation and probed by a broadcast join.
"""

import math
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from threadlens.support.limits import BROADCAST_BYTES
from threadlens.support.scratch import materialize

WORDS_PER_PAGE = 32
# Broadcast size of one page: its words plus the per-row overhead.
PAGE_BYTES = 8 * WORDS_PER_PAGE + 96
BITS_SET = 4
# These give false positive rates of about 1 in 100 and 1 in 6, respectively.
BITS_PER_KEY, FEWEST_BITS_PER_KEY = 12, 4


@dataclass(frozen=True)
class KeySieve:
    """Bloom filter over a table's ``key`` column. Keys are compared as strings."""

    key: str
    pages: DataFrame
    n_pages: int

    @classmethod
    def of(
        cls, df: DataFrame, key: str, n_keys: int, max_bytes: int
    ) -> "KeySieve | None":
        """Build a filter for ``n_keys`` keys, or return None if ``max_bytes`` is too small."""
        page_bits = 64 * WORDS_PER_PAGE
        n_pages = min(
            math.ceil(max(n_keys, 1) * BITS_PER_KEY / page_bits),
            max_bytes // PAGE_BYTES,
        )
        if n_pages * page_bits <= n_keys * FEWEST_BITS_PER_KEY:
            return None
        page_idx, word_idx, mask = _place(key, n_pages)
        words = (
            bit_or(when(word_idx == i, mask).otherwise(0))
            for i in range(WORDS_PER_PAGE)
        )
        pages_df = df.groupBy(page_idx.alias("page")).agg(array(*words).alias("words"))
        return cls(key, materialize(pages_df, "sieve"), n_pages)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the filter and definite non-matches."""
        page_idx, word_idx, mask = _place(self.key, self.n_pages)
        page_col, words_col = (
            f"_{name}_{uuid.uuid4().hex[:8]}" for name in self.pages.columns
        )
        pages_df = broadcast(self.pages.toDF(page_col, words_col))
        joined_df = df.join(pages_df, page_idx == col(page_col), "left")
        may_match = col(words_col)[word_idx].bitwiseAND(mask).eqNullSafe(mask)
        return joined_df.filter(may_match).drop(page_col, words_col), joined_df.filter(
            ~may_match
        ).drop(page_col, words_col)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Apply :meth:`KeySieve.split` using ``keys_df``. With too many keys, all rows pass."""
    keys_df = materialize(keys_df.select(key), "keys")
    bloom_filter = KeySieve.of(
        keys_df, key, keys_df.count(), BROADCAST_BYTES.of(df.sparkSession)
    )
    return bloom_filter.split(df) if bloom_filter else (df, df.limit(0))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key``, including null, that appear in more than one row."""
    return (
        df.groupBy(key).agg(count("*").alias("_rows")).filter("_rows > 1").select(key)
    )


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a materialized table. Rows with a unique ``key`` can skip the shuffle."""
    candidates_df, unique_df = split_by_bloom_filter(
        df, find_duplicate_keys(df, key), key
    )
    return unique_df.union(candidates_df.distinct())


def _place(key: str, n_pages: int) -> tuple[Column, Column, Column]:
    """Derive a key's page index, word index and bitmask from disjoint bits of one hash."""
    key_hash = xxhash64(col(key).cast("string"))
    word_idx, *bit_positions = (
        shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_SET + 1)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    )
    page_idx = shiftrightunsigned(key_hash, 6 * (BITS_SET + 1)) % n_pages
    return page_idx, word_idx % WORDS_PER_PAGE, reduce(Column.bitwiseOR, masks)

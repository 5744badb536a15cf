"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts are read once, and only ids and 64-bit fingerprints are shuffled. Fingerprints are
deduplicated before the search, so a large group of exact duplicates costs the same as one document.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct, when

from threadlens.llm.batches import PORTION_BYTES, map_texts
from threadlens.llm.components import connected_components
from threadlens.llm.tables import temp_column_name
from threadlens.llm.vantage import find_spanning_edges
from threadlens.support.scratch import materialize
from threadlens.support.skew import HotKeys, lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Matches a chunk of up to PORTION_BYTES bytes, extended to the next word boundary.
PIECE = re.compile(rb".{1,%d}\S*" % PORTION_BYTES, re.DOTALL)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of ``text`` as a long.

    The text is split on ASCII whitespace and ASCII letters are lowercased. Each shingle of
    ``shingle_words`` words is hashed with XXH64, and a bit is set if it is set in more than half of
    the hashes. A text with fewer words is a single shingle; a null text or one with no words has
    fingerprint 0.
    """
    return map_texts(_compute_fingerprints, "bigint", text, shingle_words)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_points: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the smallest id in the connected component. Texts with
    no words are linked like any others. Each id is assumed to identify one text; a row with a null
    id creates no links and has a null ``component_id``.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint")),
        "simhash",
    )
    has_id = col("doc_id").isNotNull()
    min_id = F.min("doc_id").cast("bigint").alias("id")
    points = materialize(
        fingerprints.filter(has_id).groupBy("fingerprint").agg(min_id), "points"
    )
    components = connected_components(
        find_spanning_edges(points, max_distance, shard_points)
    )
    groups = points.join(components, "id", "left").select(
        "fingerprint", coalesce("component_id", "id").alias("component_id")
    )
    return (
        HotKeys.find(fingerprints, "fingerprint")
        .join(fingerprints, groups, "fingerprint", spread_by="doc_id")
        .select(
            "doc_id",
            "fingerprint",
            when(has_id, col("component_id")).alias("component_id"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    If several rows share that id, one with the smallest text is kept. Rows with a null id are
    always kept.
    """
    keep = temp_column_name()
    join_key = temp_column_name()
    # Most ids are unique and kept, so listing only dropped or repeated ids keeps the lookup small.
    duplicates = materialize(
        near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(
            (F.min("component_id") == col("doc_id")).alias(keep),
            count("doc_id").alias("n"),
        )
        .filter(~col(keep) | (col("n") > 1))
        .select(col("doc_id").alias(join_key), keep),
        "duplicates",
    )
    keyed = docs.withColumn(join_key, col("doc_id"))
    flagged = lookup_join(keyed, duplicates, join_key, spread_by="text", few_match=True)
    unique_docs = flagged.filter(col(keep).isNull()).drop(join_key, keep)
    if duplicates.filter(keep).isEmpty():
        return unique_docs
    first_row = min_by(struct("*"), struct("text")).alias("first")
    deduplicated = (
        flagged.filter(keep).groupBy(join_key).agg(first_row).select("first.*")
    )
    return unique_docs.union(deduplicated.drop(join_key, keep))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    return pa.array([_simhash(text, shingle_words) for text in encoded_texts])


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles_by_chunk(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return int(np.packbits(bit_counts > n_shingles // 2).view(np.int64)[0])


def _iter_shingles_by_chunk(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[bytes]]:
    """Yield all shingles of ``text``, tokenizing one chunk at a time to bound memory use."""
    words, n_words = [], 0
    for chunk in PIECE.finditer(text):
        new_words = chunk[0].lower().split()
        words, n_words = words[
            max(len(words) + 1 - shingle_words, 0) :
        ] + new_words, n_words + len(new_words)
        yield map(b" ".join, zip(*(words[start:] for start in range(shingle_words))))
    if 0 < n_words < shingle_words:
        yield [b" ".join(words)]

"""Bottom-k sketches of word shingles, using only built-in Spark functions (Broder, 1997).

A sketch is the sorted array of the ``k`` smallest distinct shingle hashes of a text: a uniform
sample that is consistent across texts. Merging sketches gives the sketch of the union. Estimates
are exact when the texts have fewer than ``k`` shingles, and otherwise have a relative error of
about ``1 / sqrt(k)``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lpad,
    regexp_extract_all,
    row_number,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from threadlens.llm.tables import temp_column_name

MAX_HASH = 2**63 - 1


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), func)[0]


@dataclass(frozen=True)
class BottomK:
    """Column functions for sketches of ``k`` hashes over shingles of ``shingle_words`` words."""

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "a sketch needs two hashes or more, and a shingle one word or more"
            )

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of ``text``, splitting words on ASCII whitespace.

        A text shorter than a shingle is a single shingle. A null text or one with no words has an
        empty sketch. Hashing is case-sensitive; pass ``lower(text)`` to ignore case.
        """
        words = regexp_extract_all(coalesce(text, lit("")), lit(r"\S+"), 0)
        word_hashes = transform(words, lambda word: xxhash64(word))
        return self._smallest(array_distinct(_let(word_hashes, self._shingle_hashes)))

    def merge(self, left: Column, right: Column) -> Column:
        """Merge two sketches into the sketch of the union of their shingles.

        Merging chunks that overlap by ``shingle_words - 1`` words gives the full text's sketch.
        """
        return self._smallest(array_union(left, right))

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles.

        Uses the unbiased estimator based on the ``k``-th smallest hash (Beyer et al., 2007).
        """
        normalized_kth_hash = (get(sketch, self.k - 1) + 1.0) / float(MAX_HASH)
        return coalesce((self.k - 1) / normalized_kth_hash, size(sketch).cast("double"))

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts from their sketches; 1 if both are empty."""
        sample = self.merge(left, right)
        intersection = array_intersect(array_intersect(left, right), sample)
        n_sampled = least(size(array_union(left, right)), lit(self.k))
        return coalesce(try_divide(size(intersection), n_sampled), lit(1.0))

    def containment(self, part: Column, whole: Column) -> Column:
        """Estimate the fraction of shingles in ``part`` that also occur in ``whole``.

        Only hashes in the range covered by both sketches can be compared. Returns 1 if ``part`` is
        empty, and null if it is so much smaller than ``whole`` that it has no hashes in that range.
        """
        upper_bound = coalesce(get(whole, self.k - 1), lit(MAX_HASH))
        n_sampled = size(F.filter(part, lambda value: value <= upper_bound))
        fraction = try_divide(size(array_intersect(part, whole)), n_sampled)
        return when(size(part) == 0, 1.0).otherwise(fraction)

    def fingerprint(self, docs: DataFrame) -> DataFrame:
        """Add each text's ``sketch`` and estimated ``n_shingles`` to ``docs``."""
        sketched = docs.withColumn("sketch", self.sketch("text"))
        return sketched.withColumn("n_shingles", self.distinct_shingles(col("sketch")))

    def compare(self, docs: DataFrame, other_cols: Sequence[str]) -> DataFrame:
        """Apply :meth:`fingerprint` and compare each text with the text columns ``other_cols``.

        For each column ``x``, adds ``x_sketch``, ``x_resemblance`` and ``x_containment`` (the
        fraction of the text contained in ``x``).
        """
        text_sketch, metrics = col("sketch"), {}
        for name in other_cols:
            other_sketch = col(f"{name}_sketch")
            metrics[f"{name}_resemblance"] = self.resemblance(text_sketch, other_sketch)
            metrics[f"{name}_containment"] = self.containment(text_sketch, other_sketch)
        sketches = {f"{name}_sketch": self.sketch(name) for name in other_cols}
        return self.fingerprint(docs).withColumns(sketches).withColumns(metrics)

    def merge_groups(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Group by ``keys``, including nulls, and merge each group's sketches into one ``sketch``.

        Each task emits only its ``k`` smallest hashes per group, so groups can be arbitrarily
        large.
        """
        hash_col = temp_column_name()
        rank_col = temp_column_name()
        window = Window.partitionBy(*keys).orderBy(asc_nulls_last(hash_col))
        return (
            df.select(*keys, explode_outer("sketch").alias(hash_col))
            .distinct()
            .withColumn(rank_col, row_number().over(window))
            .filter(col(rank_col) <= self.k)
            .groupBy(*keys)
            .agg(sort_array(collect_list(hash_col)).alias("sketch"))
        )

    def _shingle_hashes(self, words: Column) -> Column:
        def hash_shingle(_: Column, start: Column) -> Column:
            # Positions past the end of a short text are null, which xxhash64 ignores.
            shingle = (
                get(words, start + offset) for offset in range(self.shingle_words)
            )
            return shiftrightunsigned(xxhash64(*shingle), 1)

        n_shingles = greatest(size(words) - (self.shingle_words - 1), lit(1))
        return transform(F.slice(words, 1, n_shingles), hash_shingle)

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(sort_array(hashes), 1, self.k)


def to_hex(sketch: Column | str) -> Column:
    """Serialize a sketch to a string with 16 hex digits per hash."""
    return array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")


def from_hex(text: Column | str) -> Column:
    """Parse a sketch serialized by :func:`to_hex`."""
    hex_hashes = regexp_extract_all(text, lit(".{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("bigint"))

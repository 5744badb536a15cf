"""Helpers for embedding tables, which have an integer ``vec_id`` and a float array ``embedding``."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    struct,
    zeroifnull,
)


def is_finite() -> Column:
    """Return whether ``embedding`` is non-null and has no null, NaN or infinite components."""
    # array_contains returns null, not false, when there is no match and the array contains a null.
    has_nan, has_inf, has_neg_inf = (
        array_contains("embedding", x) for x in (math.nan, math.inf, -math.inf)
    )
    return coalesce(~(has_nan | has_inf | has_neg_inf), lit(False))


def pad_embedding(width: int) -> Column:
    """Return ``embedding``, zero-padded if it is shorter than ``width``."""
    zeros = array_repeat(lit(0).cast("float"), width - array_size("embedding"))
    return concat("embedding", zeros)


@dataclass(frozen=True)
class UsableVectors:
    """A table of ``n_rows`` rows with unique ids and finite vectors of dimension ``width``."""

    rows: DataFrame
    n_rows: int
    width: int

    @classmethod
    def of(cls, vectors: DataFrame, *extra_cols: str) -> "UsableVectors":
        """Select the rows with a non-null id, a finite vector and no nulls in ``extra_cols``.

        Vectors are zero-padded to the maximum length. Rows are deduplicated by id, keeping the
        lexicographically smallest vector. Vectors are shuffled only if there are duplicate ids.
        """
        vec_id = col("vec_id").cast("bigint").alias("vec_id")
        size = array_size("embedding")
        valid_df = (
            vectors.select(vec_id, "embedding", *extra_cols)
            .dropna()
            .filter(is_finite())
        )
        n_rows, n_ids, min_width, width = valid_df.agg(
            count("*"), count_distinct("vec_id"), F.min(size), zeroifnull(F.max(size))
        ).first()
        if min_width != width:
            valid_df = valid_df.withColumn("embedding", pad_embedding(width))
        if n_ids < n_rows:
            min_row = F.min(struct("embedding", *extra_cols)).alias("first")
            valid_df = (
                valid_df.groupBy("vec_id").agg(min_row).select("vec_id", "first.*")
            )
        return cls(valid_df, n_ids, width)

"""Helpers for building small synthetic embedding DataFrames."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadlens.support.small import create_small_dataframe

INVALID_VECTORS = [
    None,
    [1.0, None],
    [math.nan, 1.0],
    [1.0, math.inf],
    [-math.inf, 1.0],
]
# Names that collide with the operators' temporary columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "id",
    "x",
    "asks",
    "block",
    "score",
    "rank",
    "core",
    "table",
    "first",
    "a.b",
    "a `b`",
)


def embeddings(
    spark: SparkSession, vectors: Sequence, **columns: Sequence
) -> DataFrame:
    """Build a DataFrame of ``vectors`` with ids from 0; ``columns`` override the defaults.

    ``CONFLICTING_COLUMNS`` are appended to expose column name collisions.
    """
    defaults = {
        "vec_id": range(len(vectors)),
        "embedding": [
            row.tolist() if isinstance(row, np.ndarray) else row for row in vectors
        ],
        "label": [0] * len(vectors),
    }
    rows = list(zip(*(defaults | columns).values(), strict=True))
    df = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<float>, label int"
    )
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def random_gaussian(seed: int, *shape: int) -> np.ndarray:
    """Return standard normal samples that are exactly representable as float32."""
    return (
        np.random.default_rng(seed).normal(size=shape).astype(np.float32).astype(float)
    )

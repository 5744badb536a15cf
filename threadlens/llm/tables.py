"""DataFrame helpers shared by the corpus operators."""

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from threadlens.support.scratch import materialize
from threadlens.support.skew import lookup_join

# Oversampling margin: keeps the probability of sampling too few texts below 1e-20 for any limit.
EXTRA_SAMPLES = 64


def temp_column_name() -> str:
    """Return a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``docs`` as a top-level column."""
    temp_col = temp_column_name()
    df = docs.withColumn(temp_col, struct_col)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def materialize_with_row_id(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` with a surrogate key ``row``, unique even when document ids are not."""
    return materialize(df.withColumn("row", monotonically_increasing_id()), label)


def sample_per_label(examples: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample ``limit`` distinct texts per ``label`` by hash, or all of them if there are fewer.

    Distinct texts are first counted by hash, so duplicates never affect the sample. Rows are then
    downsampled to about twice the limit as they are read, and only those texts are shuffled.
    ``n_examples`` is the label's row count before sampling.
    """
    return _sample_by_hash(examples, "text", xxhash64(lit(seed), "text"), limit)


def sample_by_labels(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Return the :func:`sample_per_label` sample of ``docs`` joined to ``labels`` on ``doc_id``.

    The join and the sampling run on text hashes. Only the sampled texts are then fetched, so no
    other text is shuffled, regardless of the size of ``labels``.
    """
    hashed = docs.select("doc_id", "text", xxhash64(lit(seed), "text").alias("digest"))
    examples = lookup_join(hashed.drop("text"), labels, "doc_id", "inner", "digest")
    examples = materialize(examples.select("label", "digest"), "examples")
    sampled = materialize(
        _sample_by_hash(examples, "digest", col("digest"), limit), "drawn"
    )
    digests = sampled.select("digest").distinct()
    return (
        lookup_join(
            hashed.drop("doc_id"), digests, "digest", "inner", "text", few_match=True
        )
        .distinct()
        .groupBy("digest")
        .agg(F.min("text").alias("text"))
        .join(sampled, "digest")
        .select("label", "text", "n_examples", "place")
    )


def _sample_by_hash(
    examples: DataFrame, content_col: str, digest: Column, limit: int
) -> DataFrame:
    counts = count("*").alias("n_examples"), count_distinct(digest).alias("n_texts")
    label_counts = materialize(examples.groupBy("label").agg(*counts), "labels")
    hash_fraction = shiftrightunsigned(digest, 11) / 2.0**53
    downsampled = (
        lookup_join(examples, label_counts, "label", spread_by="text")
        .filter(hash_fraction * col("n_texts") < 2 * limit + EXTRA_SAMPLES)
        .drop("n_texts")
        .distinct()
    )
    rank = row_number().over(
        Window.partitionBy("label").orderBy(hash_fraction, content_col)
    )
    return downsampled.withColumn("place", rank).filter(col("place") <= limit)

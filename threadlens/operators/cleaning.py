"""Deduplicate and validate a raw export to produce one row per comment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    first,
    isnan,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from threadlens import schema
from threadlens.errors import CommentKeyError
from threadlens.functions.comments import is_labelled, visible_body
from threadlens.functions.text import strip_links
from threadlens.support.scratch import materialize
from threadlens.support.sieve import deduplicate_rows

MAX_ERROR_EXAMPLES = 5


def distinct_comments(raw_df: DataFrame, *columns: str) -> DataFrame:
    """Return distinct rows of ``name`` and ``columns``. Other columns are not read or shuffled.

    Rows with a null in any selected id column are dropped. Filtering here rather than in each
    join lets all branches of a self-join reuse one shuffle.
    """
    df = raw_df.select("name", *columns)
    for key in ("name", "parent_id", "link_id"):
        if key in df.columns:
            df = df.filter(col(key).isNotNull())
    return df.distinct()


def visible_texts(raw_df: DataFrame) -> DataFrame:
    """Return distinct ``name`` and ``body`` rows, with missing and removed bodies left blank."""
    return raw_df.select("name", visible_body().alias("body")).distinct()


def cleaned_texts(raw_df: DataFrame) -> DataFrame:
    """Return :func:`visible_texts` with links stripped."""
    return visible_texts(raw_df).withColumn("body", strip_links(col("body")))


def cleaned_texts_by_name(raw_df: DataFrame) -> DataFrame:
    """Return :func:`cleaned_texts` for a materialized table, partitioned for grouping words by name."""
    texts = deduplicate_rows(
        raw_df.select("name", visible_body().alias("body")), "name"
    )
    return texts.repartition("name").withColumn("body", strip_links(col("body")))


def count_duplicates(raw_df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``copies``."""
    return raw_df.groupBy(*raw_df.columns).agg(count("*").alias("copies"))


def validate_comments(raw_df: DataFrame) -> DataFrame:
    """Deduplicate and materialize ``raw_df`` for reuse, checking that ``name`` is a unique key.

    Raises :class:`SchemaError` for missing or mistyped columns and :class:`CommentKeyError` for
    a null name or one shared by conflicting rows. NaN scores are converted to null.
    """
    schema.require_columns(raw_df, schema.COMMENTS)
    score_or_null = when(~isnan("ups"), col("ups"))
    return deduplicate_by_name(raw_df.withColumn("ups", score_or_null))


def materialize_by_name(df: DataFrame) -> DataFrame:
    """Write one row per ``name`` to a bucketed table, flagging conflicting rows in ``_differ``.

    A single shuffle handles deduplication, conflict detection and bucketing. Later joins on
    ``name`` do not need to shuffle these rows again.
    """
    columns = [df[i] for i in range(len(df.columns))]
    row_hash = xxhash64(*columns, *(column.isNull() for column in columns))
    has_conflict = (F.min(row_hash) < F.max(row_hash)).alias("_differ")
    deduplicated = df.groupBy("name").agg(
        first(struct("*")).alias("_row"), has_conflict
    )
    fields = (
        name if name == "name" else col("_row")[name].alias(name) for name in df.columns
    )
    return materialize(
        deduplicated.select(*fields, "_differ"), "comments", bucket_by="name"
    )


def deduplicate_by_name(df: DataFrame) -> DataFrame:
    """Materialize distinct rows bucketed by ``name``.

    Raises :class:`CommentKeyError` for a null name or one shared by conflicting rows.
    """
    materialized = materialize_by_name(df)
    invalid_keys = materialized.filter(col("name").isNull() | col("_differ")).select(
        "name"
    )
    if names := [row.name for row in invalid_keys.take(MAX_ERROR_EXAMPLES)]:
        raise CommentKeyError(
            f"comments with null or conflicting names, such as {names}"
        )
    return materialized.drop("_differ")


def split_by_label(comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split comments into labelled rows and unlabelled rows whose score is to be predicted."""
    return comments.filter(is_labelled()), comments.filter(~is_labelled())


def earliest_comments(raw_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` distinct comments by time and name, with a 1-based ``row_no``.

    Rows are ranked on the sort keys alone to avoid shuffling text for the rest of the table.
    """
    sort_columns = ["created_utc", "name"]
    earliest_keys = (
        distinct_comments(raw_df, "created_utc")
        .orderBy(*sort_columns)
        .limit(n)
        .withColumn(
            "row_no",
            row_number().over(Window.partitionBy(lit(0)).orderBy(*sort_columns)),
        )
    )
    return (
        raw_df.join(broadcast(earliest_keys), sort_columns)
        .select("row_no", *raw_df.columns)
        .distinct()
    )

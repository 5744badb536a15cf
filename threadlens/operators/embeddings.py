"""Encode cleaned texts as embeddings and join saved embeddings to comments by name."""

import pkgutil
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    col,
    count,
    explode_outer,
    expr,
    transform,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, FloatType

from threadlens import schema
from threadlens.errors import VectorLengthError
from threadlens.functions.comments import flag
from threadlens.functions.text import normalized_words
from threadlens.support import files
from threadlens.support.limits import BROADCAST_BYTES
from threadlens.support.sieve import find_duplicate_keys, split_by_bloom_filter
from threadlens.support.skew import (
    lookup_join,
    estimate_table_size,
    repartition_to_cores,
)
from threadlens.support.workers import from_matrix, ship_package, to_matrix

SENTENCE_BATCH_SIZE = 80


class Encoder(Protocol):
    """Interface for encoding texts as vectors.

    To be saved with a model, an encoder must also implement ``save(spark, folder)`` and a class
    method ``load(spark, folder)``.
    """

    def encode(self, texts: DataFrame) -> DataFrame:
        """Return ``name`` and ``embedding``, given one row per ``name`` with a non-null ``body``."""


class SentenceModel(Protocol):
    """A pretrained model that encodes whole texts."""

    def encode(self, texts: list[str]) -> np.ndarray:
        """Return a matrix with one fixed-length embedding per text."""


@dataclass(frozen=True)
class WordVectorEncoder:
    """Encodes a text as the mean vector of its in-vocabulary words, or zeros if it has none."""

    word_vectors: DataFrame

    def encode(self, texts: DataFrame) -> DataFrame:
        """Return ``name``, the in-vocabulary word count ``n_known``, and ``embedding``."""
        vocab = schema.require_columns(self.word_vectors, schema.WORD_VECTORS)
        dim = get_embedding_dim(vocab)
        mean_exprs = ", ".join(
            f"coalesce(sum(embedding[{i}]), 0) / greatest(count(embedding), 1)"
            for i in range(dim)
        )
        mean_vector = expr(f"array({mean_exprs})").cast("array<float>")
        tokens = texts.select(
            "name", explode_outer(normalized_words(col("body"))).alias("word")
        )
        return (
            lookup_join(
                tokens, vocab.select("word", "embedding"), "word", value_bytes=4 * dim
            )
            .groupBy("name")
            .agg(count("embedding").alias("n_known"), mean_vector.alias("embedding"))
        )

    def embedding_of(self, text: Column) -> Column | None:
        """Return a column that embeds a non-null ``text`` like :meth:`encode`, without a shuffle.

        This broadcasts the word vectors. Returns None if they exceed the broadcast size limit.
        """
        vocab = schema.require_columns(self.word_vectors, schema.WORD_VECTORS)
        spark = vocab.sparkSession
        dim = get_embedding_dim(vocab)
        if estimate_table_size(vocab, "word", 4 * dim)[1] > BROADCAST_BYTES.of(spark):
            return None
        ship_package(spark)
        values = transform("embedding", lambda value: zeroifnull(value).cast("double"))
        words, vectors = (
            vocab.select("word", values.alias("values")).dropna().toArrow().columns
        )
        words = words.combine_chunks().dictionary_encode()
        # One row per dimension and one column per word, plus a final row of per-word vector counts.
        totals = np.zeros((dim + 1, len(words.dictionary)))
        with_counts = np.column_stack(
            [to_matrix(vectors.combine_chunks(), dim), np.ones(len(words))]
        )
        np.add.at(totals.T, words.indices.to_numpy(), with_counts)
        broadcast_vocab = spark.sparkContext.broadcast((words.dictionary, totals))

        @arrow_udf("array<float>")
        def mean_vector(token_lists: pa.Array) -> pa.Array:
            return _mean_vectors(token_lists, *broadcast_vocab.value)

        return mean_vector(normalized_words(text))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write a copy of the word vectors to a new ``folder``."""
        self.word_vectors.write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "WordVectorEncoder":
        """Load an encoder written by :meth:`save`."""
        return cls(spark.read.parquet(folder))


def _mean_vectors(
    token_lists: pa.ListArray, vocab: pa.Array, totals: np.ndarray
) -> pa.ListArray:
    word_idx = (
        pc.index_in(token_lists.flatten(), value_set=vocab).fill_null(-1).to_numpy()
    )
    text_idx = np.repeat(np.arange(len(token_lists)), token_lists.value_lengths())[
        word_idx >= 0
    ]
    word_idx = word_idx[word_idx >= 0].astype(np.intp)
    sums = np.column_stack(
        [np.bincount(text_idx, row[word_idx], len(token_lists)) for row in totals]
    )
    return from_matrix((sums[:, :-1] / np.maximum(sums[:, -1:], 1)).astype(np.float32))


@dataclass(frozen=True)
class SentenceEncoder:
    """Runs a :class:`SentenceModel` on the executors; each worker process loads it once."""

    load_model: Callable[[], SentenceModel]
    batch_size: int = SENTENCE_BATCH_SIZE

    def encode(self, texts: DataFrame) -> DataFrame:
        """Return ``name`` and ``embedding`` for each text."""
        ship_package(texts.sparkSession)

        def load_predictor():
            model = self.load_model()
            return lambda batch: np.asarray(
                model.encode(batch.tolist()), dtype=np.float32
            )

        embed_udf = predict_batch_udf(
            load_predictor,
            return_type=ArrayType(FloatType()),
            batch_size=self.batch_size,
        )
        return texts.select("name", embed_udf("body").alias("embedding"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the batch size and the model factory's path, which must be importable. No code is stored."""
        metadata = f"{_get_import_path(self.load_model)} {self.batch_size}"
        files.write_bytes(spark, f"{folder}/factory.txt", metadata.encode())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SentenceEncoder":
        """Load an encoder by importing the factory recorded by :meth:`save`."""
        import_path, batch_size = (
            files.read_bytes(spark, f"{folder}/factory.txt").decode().split()
        )
        return cls(pkgutil.resolve_name(import_path), int(batch_size))


def save_encoder(spark: SparkSession, encoder: Encoder | None, folder: str) -> None:
    """Write an encoder of any class, or an empty marker for None, to a new ``folder``."""
    if encoder:
        encoder.save(spark, f"{folder}/state")
    class_path = _get_import_path(type(encoder)) if encoder else ""
    files.write_bytes(spark, f"{folder}/class.txt", class_path.encode())


def load_encoder(spark: SparkSession, folder: str) -> Encoder | None:
    """Load an encoder written by :func:`save_encoder`. This imports the module recorded in ``folder``."""
    class_path = files.read_bytes(spark, f"{folder}/class.txt").decode()
    return (
        pkgutil.resolve_name(class_path).load(spark, f"{folder}/state")
        if class_path
        else None
    )


def _get_import_path(obj: Callable) -> str:
    if "<" in getattr(obj, "__qualname__", "<unnamed>"):
        raise ValueError(
            f"{obj} cannot be saved, because it cannot be imported by name"
        )
    return f"{obj.__module__}:{obj.__qualname__}"


def create_encoder_from_path(import_path: str) -> Encoder:
    """Create an encoder from a ``module:factory`` path, which must also be importable on executors.

    The factory takes no arguments and returns a :class:`SentenceModel`. It is only called on the
    executors.
    """
    return SentenceEncoder(pkgutil.resolve_name(import_path))


def get_embedding_dim(vectors: DataFrame) -> int:
    """Return the common length of all non-null ``embedding`` values, or 0 if there are none."""
    length = array_size("embedding")
    min_dim, max_dim = vectors.agg(F.min(length), F.max(length)).first()
    if min_dim != max_dim:
        raise VectorLengthError(f"vectors have between {min_dim} and {max_dim} values")
    return max_dim or 0


def get_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop rows with a null ``embedding`` and deduplicate by ``name``."""
    schema.require_columns(vectors, schema.VECTORS)
    non_null = vectors.filter(col("embedding").isNotNull())
    return non_null.select(*schema.VECTORS).dropDuplicates(["name"])


def get_comment_vectors(comments: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return :func:`get_valid_vectors` restricted to the names in ``comments``.

    Keys are compared first, so vectors whose name is unique and matches a comment can skip the
    shuffle.
    """
    non_null = (
        schema.require_columns(vectors, schema.VECTORS).select(*schema.VECTORS).dropna()
    )
    unmatched_keys = non_null.select("name").join(comments, "name", "left_anti")
    invalid_keys = find_duplicate_keys(non_null, "name").union(unmatched_keys)
    maybe_invalid, valid = split_by_bloom_filter(
        repartition_to_cores(non_null), invalid_keys, "name"
    )
    return valid.union(
        get_valid_vectors(maybe_invalid).join(comments, "name", "left_semi")
    )


def attach_vectors(comments: DataFrame, vectors: DataFrame) -> DataFrame:
    """Validate vector lengths, then add each comment's saved ``embedding`` and a ``has_vector`` flag."""
    get_embedding_dim(schema.require_columns(vectors, schema.VECTORS))
    return comments.join(get_valid_vectors(vectors), "name", "left").withColumn(
        "has_vector", flag(col("embedding").isNotNull())
    )

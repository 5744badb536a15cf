"""A latent semantic analysis (LSA) encoder trained only on the comments (Deerwester et al., 1990).

Each text is represented as an L2-normalized TF-IDF vector. Its embedding is the projection of that
vector onto the top singular vectors of the document-term matrix, which capture word co-occurrence.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    ln,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from threadlens.functions.text import normalized_words
from threadlens.operators.svd import NO_SLOT, UnitRows, top_singular_vectors
from threadlens.operators.text import stop_words_or_default
from threadlens.support import files
from threadlens.support.ordering import add_row_numbers
from threadlens.support.scratch import materialize, scratch_scope
from threadlens.support.skew import lookup_join
from threadlens.support.workers import from_matrix, ship_package, to_matrix

EMBEDDING_DIM = 32
# At the default embedding dimension, this caps the broadcast singular vectors at about 20 MB.
MAX_SLOTS = 2**16
_ENTRY_BYTES = 32


@dataclass(frozen=True)
class LatentEncoder:
    """An LSA model fitted on ``n_texts`` texts.

    ``words`` is the full vocabulary and stays distributed. It holds each ``word`` and its document
    frequency, ``n_texts``. The most frequent words also have a ``slot``, which is their column
    index in ``directions``, the matrix of singular vectors.
    """

    words: DataFrame
    n_texts: int
    stop_words: Collection[str]
    directions: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        stop_words: Collection[str] | None = None,
        width: int = EMBEDDING_DIM,
        max_slots: int = MAX_SLOTS,
    ) -> "LatentEncoder":
        """Fit on all ``texts``, which must have one row per ``name`` and a non-null ``body``.

        The SVD uses the ``max_slots`` words with the highest document frequency. Rarer words still
        contribute to a text's L2 norm. ``stop_words`` defaults to Spark's English list.
        """
        stop_words = stop_words_or_default(stop_words)
        # Append an empty-string sentinel to every text to get the text count in the same pass.
        terms = array_append(array_distinct(normalized_words(col("body"))), "")
        doc_freqs = texts.select(explode(terms).alias("word")).groupBy("word").count()
        doc_freqs = doc_freqs.filter(~col("word").isin(sorted(set(stop_words) - {""})))
        doc_freqs = materialize(doc_freqs.withColumn("rarity", -col("count")), "words")
        n_texts, n_words = doc_freqs.agg(
            F.max("count"), count_if(col("word") != "")
        ).first()

        ranked = add_row_numbers(
            doc_freqs.filter(col("word") != ""), ["rarity", "word"], "rank"
        )
        slot = when(col("rank") <= max_slots, col("rank") - 1).cast("int")
        vocabulary = ranked.select(
            "word", col("count").alias("n_texts"), slot.alias("slot")
        )
        encoder = cls(
            materialize(vocabulary, "words"),
            n_texts or 0,
            stop_words,
            np.zeros((width, 0)),
        )
        with scratch_scope(texts.sparkSession):
            tfidf = materialize(encoder._weigh(texts).select("entries"), "weights")
            components = top_singular_vectors(tfidf, min(n_words, max_slots), width)
        return replace(encoder, directions=components)

    def encode(self, texts: DataFrame) -> DataFrame:
        """Return each text's ``name`` and ``embedding``; identical texts get identical embeddings.

        Out-of-vocabulary words only affect the L2 norm. A text without words gets a zero vector.
        """
        spark = texts.sparkSession
        ship_package(spark)
        components_bc = spark.sparkContext.broadcast(self.directions)

        @arrow_udf("array<float>")
        def project(entries: pa.Array) -> pa.Array:
            coordinates = list(map(UnitRows.of(entries).project, components_bc.value))
            return from_matrix(np.column_stack(coordinates).astype(np.float32))

        return self._weigh(texts).select("name", project("entries").alias("embedding"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the fitted model to a new ``folder``."""
        self.words.write.parquet(f"{folder}/words")
        columns = from_matrix(self.directions.T)
        by_slot = pa.table({"slot": np.arange(len(columns)), "values": columns})
        spark.createDataFrame(by_slot).write.parquet(f"{folder}/directions")
        settings = [self.n_texts, sorted(self.stop_words), len(self.directions)]
        files.write_bytes(
            spark, f"{folder}/settings.json", json.dumps(settings).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LatentEncoder":
        """Load a model written by :meth:`save`."""
        n_texts, stop_words, width = json.loads(
            files.read_bytes(spark, f"{folder}/settings.json")
        )
        by_slot = spark.read.parquet(f"{folder}/directions").toArrow().sort_by("slot")
        components = to_matrix(by_slot["values"].combine_chunks(), width).T.copy()
        return cls(
            spark.read.parquet(f"{folder}/words"), n_texts, stop_words, components
        )

    def _weigh(self, texts: DataFrame) -> DataFrame:
        """Compute sorted TF-IDF ``entries`` per ``name``, one (``slot``, ``weight``) per word.

        Words with a slot are few but account for most tokens, so they are weighted map-side. Only
        occurrences of the remaining words are shuffled, to join against the full vocabulary.
        """
        idf = ln((self.n_texts + 1) / (zeroifnull("n_texts") + 1))
        split_terms = texts.select("name", self._common_entries(idf).alias("parts"))
        split_terms = materialize(split_terms.select("name", "parts.*"), "entries")
        rare_tokens = split_terms.select("name", explode("others").alias("word"))
        weight = col("count") * idf
        entry = struct(lit(NO_SLOT).alias("slot"), weight.alias("weight"))
        rare_entries = (
            lookup_join(rare_tokens.groupBy("name", "word").count(), self.words, "word")
            .groupBy("name")
            .agg(sort_array(collect_list(entry)).alias("rare"))
        )
        rare_entries = materialize(rare_entries, "rare")
        rare_bytes = _ENTRY_BYTES * size("rare")
        joined = lookup_join(
            split_terms, rare_entries, "name", value_bytes=rare_bytes, few_match=True
        )
        entries = coalesce(concat("rare", "entries"), "entries")
        return joined.select("name", entries.alias("entries"))

    def _common_entries(self, idf: Column) -> Column:
        """Split ``body`` into TF-IDF ``entries`` for words with a slot and unweighted ``others``."""
        spark = self.words.sparkSession
        ship_package(spark)
        common = self.words.dropna(subset=["slot"]).select(
            "slot", "word", idf.alias("rarity")
        )
        stop_words = pa.array(sorted(self.stop_words), pa.string())
        lookups_bc = spark.sparkContext.broadcast(
            (common.toArrow().sort_by("slot"), stop_words)
        )

        @arrow_udf(
            "entries array<struct<slot: int, weight: double>>, others array<string>"
        )
        def compute_tfidf(token_lists: pa.Array) -> pa.Array:
            return _weight_common_terms(token_lists, *lookups_bc.value)

        return compute_tfidf(normalized_words(col("body")))


def _weight_common_terms(
    token_lists: pa.ListArray, common: pa.Table, stop_words: pa.Array
) -> pa.StructArray:
    def group_by_row(values: pa.Array, value_row_ids: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            value_row_ids.searchsorted(np.arange(len(token_lists) + 1)), values
        )

    words = token_lists.flatten()
    row_ids = np.repeat(np.arange(len(token_lists)), token_lists.value_lengths())
    slots = pc.index_in(words, value_set=common["word"]).fill_null(NO_SLOT).to_numpy()
    not_stop_word = ~pc.is_in(words, value_set=stop_words).to_numpy(
        zero_copy_only=False
    )
    is_common = not_stop_word & (slots != NO_SLOT)
    is_rare = not_stop_word & (slots == NO_SLOT)
    flat_indices, term_freqs = np.unique(
        row_ids[is_common] * len(common) + slots[is_common], return_counts=True
    )
    entry_row_ids, slots = np.divmod(flat_indices, len(common))
    weights = term_freqs * common["rarity"].to_numpy()[slots]
    entries = pa.StructArray.from_arrays(
        [slots.astype(np.int32), weights], ["slot", "weight"]
    )
    arrays = [
        group_by_row(entries, entry_row_ids),
        group_by_row(words.filter(is_rare), row_ids[is_rare]),
    ]
    return pa.StructArray.from_arrays(arrays, ["entries", "others"])

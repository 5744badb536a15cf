"""Nearest-centroid language identification with multiple centroids per language.

Texts are represented as L2-normalized TF-IDF vectors of letter n-grams and compared by cosine
similarity. Each language is clustered so that its scripts and registers get separate centroids. A
text is rejected if it is much farther from its nearest centroid than labelled texts of similar
length are.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log2, percentile, xxhash64

from threadlens.errors import TooManyRowsError
from threadlens.llm.batches import (
    map_texts,
    slice_by_bytes,
    make_struct_array,
    sanitize_text,
)
from threadlens.llm.ngrams import N_FEATURES, GramVectors
from threadlens.llm.tables import sample_per_label, with_struct_fields
from threadlens.support.workers import iter_consecutive_groups, ship_package

UNDETERMINED = "und"
# Caps the broadcast model at 128 MiB.
MAX_CENTROIDS = 1_024
KMEANS_ITERATIONS = 8
# Quantile of the labelled texts' cosine similarities used as the baseline for each length bucket.
OUTLIER_FRACTION = 0.1
# Number of equal-width histogram bins used to compute that quantile.
COSINE_STEPS = 1_000
# Similarities within this rounding tolerance are treated as tied.
TIE_TOLERANCE = 1e-6
PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, rejected: boolean, n_letters: bigint>"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language-labelled centroids, with minimum cosine similarity thresholds by text length."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    lengths: tuple[float, ...] = (0.0,)
    least_cosines: tuple[float, ...] = (0.0,)

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        label_col: str = "lang",
        centroids_per_language: int = 3,
        documents_per_language: int = 1_000,
        tolerance: float = 0.5,
        seed: int = 0,
    ) -> "LanguageIdentifier":
        """Fit the model on rows with a non-null ``label_col`` and at least one letter.

        Each language is clustered from at most ``documents_per_language`` distinct texts, so
        duplicates cannot crowd out a language. Document frequencies use all rows, including
        duplicates. The acceptance threshold is ``tolerance`` times the baseline similarity for a
        text's length, computed over all distinct texts that are classified correctly.
        """
        ship_package(labelled_df.sparkSession)
        examples = labelled_df.select(
            col(label_col).cast("string").alias("label"), "text"
        ).filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
        idf = _compute_idf(examples)
        sample = sample_per_label(examples, documents_per_language, seed)
        model = cls(idf, *_cluster_languages(sample, idf, centroids_per_language))
        baselines = model._usual_cosines(examples)
        return replace(
            model,
            lengths=(0.0, *(row.length for row in baselines)),
            least_cosines=(0.0, *(tolerance * row.cosine for row in baselines)),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``rejected`` and ``n_letters`` columns to ``docs``.

        ``lang_pred`` is the language of the nearest centroid, with ties broken alphabetically, and
        ``score`` is the cosine similarity to that centroid. Null texts and texts without letters
        are labelled ``und``, score 0 and are rejected, as are all texts if the model has no
        languages.
        """
        return with_struct_fields(
            docs, map_texts(_predict_languages, PREDICTION_SCHEMA, "text", self)
        )

    def accepted(self, docs: DataFrame, output_col: str) -> DataFrame:
        """Filter out rejected rows and write the predicted language to ``output_col``."""
        scored_df = docs.withColumn(
            output_col, map_texts(_predict_languages, PREDICTION_SCHEMA, "text", self)
        )
        prediction = col(output_col)
        return scored_df.filter(~prediction["rejected"]).withColumn(
            output_col, prediction["lang_pred"]
        )

    def _usual_cosines(self, examples: DataFrame) -> list:
        """Return the baseline similarity per power-of-two length bucket, using bounded histograms."""
        length_bucket = F.pow(2, ceil(log2(col("n_letters") + 1))).alias("length")
        return sorted(
            self.identify(examples)
            .filter(col("lang_pred") == col("label"))
            .groupBy(xxhash64("text"), length_bucket)
            .agg(floor(F.max("score") * COSINE_STEPS).alias("step"))
            .groupBy("length")
            .agg((percentile("step", OUTLIER_FRACTION) / COSINE_STEPS).alias("cosine"))
            .collect()
        )


def _compute_idf(examples: DataFrame) -> np.ndarray:
    doc_frequencies = (
        examples.select(sanitize_text())
        .mapInArrow(_count_document_frequencies, "feature bigint, n bigint")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(N_FEATURES + 1)
    counts[doc_frequencies["feature"].to_numpy()] = doc_frequencies["n"].to_numpy()
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's document frequencies, with its document count as an extra feature."""
    counts = np.zeros(N_FEATURES + 1, np.int64)
    for batch in batches:
        counts[-1] += batch.num_rows
        for texts in slice_by_bytes(batch[0]):
            counts += np.bincount(
                GramVectors.count(texts).features, minlength=len(counts)
            )
    nonzero_features = np.flatnonzero(counts)
    yield pa.record_batch({"feature": nonzero_features, "n": counts[nonzero_features]})


def _cluster_languages(
    sample: DataFrame, idf: np.ndarray, k: int
) -> tuple[np.ndarray, tuple[str, ...]]:
    # Vectorize and cluster in one step; a second Python step would double the number of workers.
    centroid_table = (
        sample.repartition("label")
        .sortWithinPartitions("label", "place")
        .select("label", sanitize_text().alias("text"))
        .mapInArrow(
            partial(_cluster_per_label, idf=idf, k=k),
            "label string, centroid array<float>",
        )
        .limit(MAX_CENTROIDS + 1)
        .toArrow()
        .sort_by("label")
    )
    if centroid_table.num_rows > MAX_CENTROIDS:
        raise TooManyRowsError(f"expected at most {MAX_CENTROIDS:,} language centroids")
    centroids = (
        centroid_table["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FEATURES)
    )
    # Column-major order keeps all centroids' weights for a feature contiguous in memory.
    return np.asfortranarray(centroids), tuple(centroid_table["label"].to_pylist())


def _cluster_per_label(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each label's centroids. Texts are streamed; only their vectors accumulate in memory."""
    for (label,), group in iter_consecutive_groups(batches, ["label"]):
        text_chunks = (
            texts for batch in group for texts in slice_by_bytes(batch["text"])
        )
        vectors = GramVectors.joined(
            [GramVectors.count(texts).tf_idf(idf) for texts in text_chunks]
        )
        if len(vectors.n_letters):
            centroids = _spherical_kmeans(vectors, k)
            yield pa.record_batch(
                {"label": [label] * len(centroids), "centroid": list(centroids)}
            )


def _spherical_kmeans(vectors: GramVectors, k: int) -> np.ndarray:
    """Return up to ``k`` unit-length centroids, initialized by round-robin cluster assignment."""
    centroids = vectors.directions(np.arange(len(vectors.n_letters)) % k)
    for _ in range(KMEANS_ITERATIONS):
        centroids = vectors.directions(vectors.dot(centroids).argmax(axis=1))
    return centroids


def _predict_languages(texts: pa.Array, model: LanguageIdentifier) -> pa.Array:
    vectors = GramVectors.count(texts).tf_idf(model.idf)
    similarities = (
        vectors.dot(model.centroids) if model.languages else np.zeros((len(texts), 1))
    )
    is_determined = (vectors.n_letters > 0) & bool(model.languages)
    nearest_idx = (
        similarities >= similarities.max(axis=1, keepdims=True) - TIE_TOLERANCE
    ).argmax(axis=1)
    language_idx = np.where(is_determined, nearest_idx, len(model.languages))
    score = np.clip(similarities.max(axis=1).astype(np.float64), 0, 1)
    threshold = np.interp(vectors.n_letters, model.lengths, model.least_cosines)
    return make_struct_array(
        lang_pred=pa.array([*model.languages, UNDETERMINED]).take(language_idx),
        score=score,
        rejected=~is_determined | (score < threshold),
        n_letters=vectors.n_letters,
    )

"""Quality scores from a byte-level convolutional network.

Reading bytes needs no tokenizer and works alike in every script. The network is fitted on a bounded
sample of labelled documents; scoring is a map over the corpus without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, octet_length, rpad, substring

from threadlens.llm import convnet
from threadlens.llm.batches import (
    byte_view,
    enumerate_segments,
    map_texts,
    sizes_to_offsets,
    sum_segments,
    sanitize_text,
)
from threadlens.llm.tables import sample_by_labels, sample_per_label
from threadlens.support.scratch import materialize, scratch_scope

CHUNK_BYTES = 96
# Chunks overlap by more than a filter's width, so every stretch that a filter can see is in one.
CHUNK_STRIDE = 88
# Fills the chunk of a short text. No UTF-8 text holds this byte.
PADDING = 0xFF
# One training step sees so many documents of each class, and so many chunks of each.
STEP_DOCUMENTS = 16
STEP_CHUNKS = 4
# Bounds the requests that are broadcast and the chunks that are collected at once, at about 6 MB.
STEPS_PER_FETCH = 500


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted network, and the log-odds of good quality before a text is seen."""

    network: convnet.ConvNet
    prior: float

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        label: str = "quality",
        documents_per_class: int = 2_000,
        steps: int = 500,
        seed: int = 0,
        labels: DataFrame | None = None,
    ) -> "QualityClassifier":
        """Learn from the rows whose ``label`` is 0 (poor) or 1 (good); others are ignored.

        The sample has at most ``documents_per_class`` distinct texts of each class, whole. It stays
        on the executors, and each step draws its chunks from anywhere in them. Repeated rows count
        only towards the prior. With fewer than two classes, every text gets the smoothed share of
        good labels as its score.

        Where the ``label`` is in a table of its own, by ``doc_id``, pass that as ``labels``. This
        spares the shuffle of all texts that a join would cost.
        """
        mark = col(label).cast("int").alias("label")
        text = sanitize_text().alias("text")
        usable = col("label").isin(0, 1)
        random = np.random.default_rng(seed)
        network = convnet.ConvNet.untrained(random)
        with scratch_scope(labelled.sparkSession):
            if labels is None:
                draw = partial(
                    sample_per_label, labelled.select(mark, text).filter(usable)
                )
            else:
                marks = labels.select("doc_id", mark).filter(usable)
                draw = partial(sample_by_labels, labelled.select("doc_id", text), marks)
            sample = materialize(draw(documents_per_class, seed), "sample")
            index = (
                sample.withColumn("n_bytes", octet_length("text"))
                .drop("text")
                .toArrow()
            )
            index = index.sort_by([("label", "ascending"), ("place", "ascending")])
            sizes = dict(
                zip(index["label"].to_pylist(), index["n_examples"].to_pylist())
            )
            if len(sizes) == 2:
                convnet.train(
                    network, iter_training_batches(sample, index, steps, random), steps
                )
        return cls(network, math.log((sizes.get(1, 0) + 1) / (sizes.get(0, 0) + 1)))

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``score``, the probability that the whole text is of good quality.

        An empty or null text is scored as one chunk of padding.
        """
        return docs.withColumn(
            "score", map_texts(_predict_probabilities, "double", "text", self)
        )


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks that cover all ``texts``, and the offsets of each text's chunks.

    The last chunk of a text ends where the text does. Only a text shorter than a chunk is padded.
    """
    data, offsets = byte_view(texts)
    lengths = np.diff(offsets)
    last_start = _last_chunk_start(lengths)
    counts = _n_chunks(last_start)
    owner, place = enumerate_segments(counts)
    starts = offsets[owner] + np.minimum(place * CHUNK_STRIDE, last_start[owner])
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= lengths[owner, None]] = PADDING
    return chunks, sizes_to_offsets(counts)


def iter_training_batches(
    sample: DataFrame, index: pa.Table, steps: int, random: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each step's chunks by document, and their labels; both classes come equally often.

    ``index`` has the ``label``, ``place`` and ``n_bytes`` of each text in ``sample``. Draws do not
    depend on the weights, so the chunks of many steps are asked for in one job.
    """
    labels = index["label"].to_numpy()
    last_start = _last_chunk_start(index["n_bytes"].to_numpy())
    classes = [np.flatnonzero(labels == label) for label in (0, 1)]
    n_chunks = _n_chunks(last_start)

    def draw() -> tuple[np.ndarray, np.ndarray]:
        texts = np.concatenate(
            [random.choice(members, STEP_DOCUMENTS) for members in classes]
        )
        places = random.integers(0, n_chunks[texts, None], (len(texts), STEP_CHUNKS))
        return texts, np.minimum(places * CHUNK_STRIDE, last_start[texts, None])

    for done in range(0, steps, STEPS_PER_FETCH):
        draws = [draw() for _ in range(min(STEPS_PER_FETCH, steps - done))]
        texts, starts = map(np.array, zip(*draws))
        wanted = index.select(["label", "place"]).take(np.repeat(texts, STEP_CHUNKS))
        chunks = _fetch_chunks(sample, wanted.append_column("start", [starts.ravel()]))
        yield from zip(chunks.reshape(*starts.shape, CHUNK_BYTES), labels[texts])


def _fetch_chunks(sample: DataFrame, wanted: pa.Table) -> np.ndarray:
    """The bytes of the chunk at each ``wanted`` start, in order."""
    numbered = wanted.append_column("number", [np.arange(len(wanted))])
    chunk = substring("text", col("start").cast("int") + 1, CHUNK_BYTES)
    fetched = (
        sample.withColumn("text", col("text").cast("binary"))
        .join(
            broadcast(sample.sparkSession.createDataFrame(numbered)), ["label", "place"]
        )
        .select(
            "number", rpad(chunk, CHUNK_BYTES, lit(bytes([PADDING]))).alias("chunk")
        )
        .toArrow()
    )
    return byte_view(fetched.sort_by("number")["chunk"].combine_chunks())[0]


def _last_chunk_start(lengths: np.ndarray) -> np.ndarray:
    return np.maximum(lengths - CHUNK_BYTES, 0)


def _n_chunks(last_start: np.ndarray) -> np.ndarray:
    return 1 + -(-last_start // CHUNK_STRIDE)


def _predict_probabilities(texts: pa.Array, model: QualityClassifier) -> pa.Array:
    chunks, offsets = split_into_chunks(texts)
    log_odds = sum_segments(model.network.log_odds(chunks), offsets) / np.diff(offsets)
    return pa.array(convnet.sigmoid(log_odds + model.prior))

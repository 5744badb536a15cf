"""A small convolutional network over chunks of raw bytes.

Each chunk goes through a 1D convolution and global max pooling. A hidden layer maps the pooled
features to the chunk's log-odds, and a document's log-odds are the mean over its chunks.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

FILTER_BYTES = 4
N_FILTERS = 48
N_HIDDEN = 16
# Chunks convolved at once; small enough for their feature maps to fit in the CPU cache.
CHUNKS_PER_BLOCK = 32
LEARNING_RATE = 0.01
# The filters hold most of the weights and would overfit a small sample at the full learning rate.
FILTER_LEARNING_RATE = 0.002
WEIGHT_DECAY = 0.05


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


class ConvNet(NamedTuple):
    """Model weights. ``filters[k, b]`` holds each filter's weight for byte ``b`` at offset ``k``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ConvNet":
        """Initialize with random filters and a zero output layer, which gives log-odds of 0.

        Each hidden unit's weights start around a mean shared by all filters. The mean of the pooled
        features measures how diverse a chunk is, so it detects repetition regardless of content.
        """
        hidden_means = rng.normal(0, 0.15, N_HIDDEN)
        weights = (
            rng.normal(0, 0.3, (FILTER_BYTES, 256, N_FILTERS)),
            rng.normal(hidden_means, 0.3 / np.sqrt(N_FILTERS), (N_FILTERS, N_HIDDEN)),
            np.full(N_HIDDEN, 0.5),
            np.zeros(N_HIDDEN),
            np.zeros(1),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def log_odds(self, chunks: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of the byte matrix ``chunks``."""
        blocks = (
            chunks[i : i + CHUNKS_PER_BLOCK]
            for i in range(0, len(chunks), CHUNKS_PER_BLOCK)
        )
        pooled = np.concatenate(
            [self._responses(block).max(axis=0) for block in blocks]
        )
        return (
            self._activations(pooled.astype(np.float64) - 1) @ self.output
            + self.output_bias
        )

    def gradient(self, documents: np.ndarray, labels: np.ndarray) -> "ConvNet":
        """Compute the gradient of the mean log loss.

        ``documents`` is a byte array of shape ``(n_documents, n_chunks, width)``.
        """
        n_documents, n_chunks, width = documents.shape
        chunks = documents.reshape(-1, width)
        feature_maps = self._responses(chunks)
        max_positions = feature_maps.argmax(axis=0)
        pooled = feature_maps.max(axis=0) - 1
        activations = self._activations(pooled)
        log_odds = (
            (activations @ self.output).reshape(n_documents, n_chunks).mean(axis=1)
        )

        error = np.repeat(
            sigmoid(log_odds + self.output_bias) - labels, n_chunks
        ) / len(chunks)
        grad_hidden = np.outer(error, self.output) * (activations > 0)
        grad_pooled = (grad_hidden @ self.hidden.T).ravel()
        grad_filters = np.empty_like(self.filters)
        for offset, offset_grad in enumerate(grad_filters):
            input_bytes = np.take_along_axis(
                chunks, max_positions + offset, axis=1
            ).astype(np.intp)
            flat_indices = (input_bytes * N_FILTERS + np.arange(N_FILTERS)).ravel()
            offset_grad.flat = np.bincount(flat_indices, grad_pooled, offset_grad.size)
        hidden_param_grads = pooled.T @ grad_hidden, grad_hidden.sum(axis=0)
        return ConvNet(
            grad_filters,
            *hidden_param_grads,
            error @ activations,
            error.sum(keepdims=True)
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output, indexed by position, chunk and filter."""
        columns = chunks.T.astype(np.intp, order="C")
        n_positions = len(columns) - FILTER_BYTES + 1
        feature_maps = self.filters[0].take(columns[:n_positions], axis=0)
        for offset in range(1, FILTER_BYTES):
            feature_maps += self.filters[offset].take(
                columns[offset : offset + n_positions], axis=0
            )
        return feature_maps

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def train(
    network: ConvNet, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int
) -> ConvNet:
    """Train ``network`` in place with AdamW on ``steps`` batches of ``(documents, labels)``."""
    first_moments, second_moments = (
        [np.zeros_like(array) for array in network] for _ in range(2)
    )
    for step, (documents, labels) in enumerate(batches, start=1):
        grads = network.gradient(documents, labels)
        lr_scale = min(1, 2 * (1 - (step - 1) / steps))
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-4)
            lr = FILTER_LEARNING_RATE if weights is network.filters else LEARNING_RATE
            weights -= lr_scale * lr * (update + WEIGHT_DECAY * weights)
    return network

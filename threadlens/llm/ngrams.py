"""Sparse vectors of hashed letter n-grams."""

import functools
import itertools
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadlens.llm.batches import (
    PORTION_BYTES,
    byte_view,
    add_boundary_markers,
    sizes_to_offsets,
    pieces,
    sum_segments,
)

FEATURE_BITS = 15
N_FEATURES = 2**FEATURE_BITS
LONGEST_GRAM = 3
# Fibonacci hashing multiplier (odd, near 2**32 / golden ratio); mixes input into the high bits.
MIXER = np.uint32(0x9E3779B1)
SPACE = np.uint32(ord(" "))


@functools.cache
def _letter_mask() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


@dataclass(frozen=True)
class GramVectors:
    """Sparse vectors in CSR layout: text ``i`` spans entries ``offsets[i]`` to ``offsets[i + 1]``."""

    features: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    n_letters: np.ndarray

    @classmethod
    def count(cls, texts: pa.Array) -> "GramVectors":
        """Count lowercased letter 2- and 3-grams, collapsing each run of non-letters to one space.

        A text without letters has no entries. A single text larger than ``PORTION_BYTES`` is
        processed in chunks.
        """
        if len(texts) == 1 and texts.nbytes > PORTION_BYTES:
            return cls._count_in_pieces(texts)
        code_points = _code_points(
            add_boundary_markers(pc.utf8_lower(texts), b" ", b" ")
        )
        padded_lengths = pc.utf8_length(texts).to_numpy() + 2
        text_offsets = sizes_to_offsets(padded_lengths)
        is_letter = _letter_mask().take(code_points)
        keep_mask = is_letter | np.roll(is_letter, 1)
        keep_mask[text_offsets[:-1]] = True
        code_points = np.where(is_letter, code_points, SPACE)[keep_mask]
        key_dtype = np.min_scalar_type((len(texts) + 1) * N_FEATURES)
        base_keys = np.arange(len(texts) + 1, dtype=key_dtype) * N_FEATURES
        text_keys = np.repeat(
            base_keys[:-1],
            np.add.reduceat(keep_mask, text_offsets[:-1], dtype=np.int64),
        )

        keys = [
            (text_keys[end_offset:] + features)[
                text_keys[end_offset:] == text_keys[:-end_offset]
            ]
            for end_offset, features in _ngram_features(code_points)
        ]
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        return cls(
            (unique_keys % N_FEATURES).astype(np.intp),
            counts.astype(np.float32),
            np.searchsorted(unique_keys, base_keys),
            np.add.reduceat(is_letter, text_offsets[:-1], dtype=np.int64),
        )

    @classmethod
    def _count_in_pieces(cls, text: pa.Array) -> "GramVectors":
        counts = np.zeros(N_FEATURES, np.int64)
        n_letters = 0
        overlap = np.array([SPACE])
        for chunk in itertools.chain(pieces(text), [pa.array([" "])]):
            code_points = _code_points(pc.utf8_lower(chunk))
            is_letter = _letter_mask().take(code_points)
            keep_mask = (
                is_letter | np.concatenate([overlap[-1:] != SPACE, is_letter])[:-1]
            )
            code_points = np.concatenate(
                [overlap, np.where(is_letter, code_points, SPACE)[keep_mask]]
            )
            for end_offset, features in _ngram_features(code_points):
                counts += np.bincount(
                    features[max(len(overlap) - end_offset, 0) :], minlength=N_FEATURES
                )
            n_letters = n_letters + is_letter.sum()
            overlap = code_points[1 - LONGEST_GRAM :]
        features = np.flatnonzero(counts)
        weights = counts[features].astype(np.float32)
        offsets = np.array([0, len(features)])
        return cls(features, weights, offsets, np.array([n_letters]))

    @classmethod
    def joined(cls, parts: Sequence["GramVectors"]) -> "GramVectors":
        """Concatenate ``parts`` in order, dropping the vectors of texts without letters."""
        fields = (
            (part.features, part.weights, np.diff(part.offsets), part.n_letters)
            for part in parts
        )
        features, weights, sizes, n_letters = map(np.concatenate, zip(*fields))
        return cls(
            features, weights, sizes_to_offsets(sizes[sizes > 0]), n_letters[sizes > 0]
        )

    def tf_idf(self, idf: np.ndarray) -> "GramVectors":
        """Return L2-normalized sublinear TF-IDF vectors, weighted by ``(1 + log(count)) * idf``."""
        weights = (1 + np.log(self.weights)) * idf.take(self.features)
        norms = np.sqrt(sum_segments(weights**2, self.offsets))
        return replace(self, weights=weights / np.repeat(norms, np.diff(self.offsets)))

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Return the dot product of each vector with each row of ``dense``, one row per vector."""
        dense_by_feature = np.ascontiguousarray(dense.T)
        products = np.empty((len(self.n_letters), len(dense)), dense.dtype)
        for out_row, (start, stop) in zip(
            products, itertools.pairwise(self.offsets.tolist())
        ):
            np.dot(
                self.weights[start:stop],
                dense_by_feature.take(self.features[start:stop], 0),
                out_row,
            )
        return products

    def directions(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the L2-normalized sum of each non-empty group, given one group id per vector."""
        unique_ids, group_ids = np.unique(group_ids, return_inverse=True)
        flat_indices = (
            np.repeat(group_ids, np.diff(self.offsets)) * N_FEATURES + self.features
        )
        sums = np.bincount(
            flat_indices, self.weights, len(unique_ids) * N_FEATURES
        ).reshape(-1, N_FEATURES)
        return (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(np.float32)


def _code_points(texts: pa.Array) -> np.ndarray:
    data, _ = byte_view(texts)
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)


def _ngram_features(code_points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram size, yield its last character's offset and every n-gram's feature index."""
    hashes = code_points * MIXER
    for end_offset in range(1, LONGEST_GRAM):
        hashes = (hashes[:-1] ^ code_points[end_offset:]) * MIXER
        yield end_offset, hashes >> 32 - FEATURE_BITS

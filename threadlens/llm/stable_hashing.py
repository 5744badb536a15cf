"""Locality-sensitive hashing with quantized Gaussian projections (Datar et al., 2004).

Each hash is ``floor((a . v + b) / w)`` for a Gaussian ``a`` and a uniform ``b``, so the collision
probability of two vectors depends only on their Euclidean distance. A vector's signature stores the
two lowest bits of 96 such hashes, and each table derives its bucket key from a subset of them. The
24-byte signature therefore determines all of the vector's buckets and approximates its distance to
other vectors.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, xxhash64

N_HASHES = 96
# A signature is two bit planes packed into 32-bit words: bit 0 of every hash, then bit 1.
PLANE_WORDS = N_HASHES // 32
SIGNATURE_WORDS = 2 * PLANE_WORDS
# Bucket width as a multiple of the search radius; roughly optimal for separating near from far.
BUCKET_WIDTH_RADII = 5
# Target upper bound on the number of unrelated vectors that share a bucket with a given vector.
TARGET_BUCKET_SIZE = 1_024
MAX_HASHES_PER_TABLE = 20
# Number of signatures compared against the rest of a bucket in one vectorized block.
BLOCK_ROWS = 64


@dataclass(frozen=True)
class HashTables:
    """LSH hash functions, per-table bit masks and the maximum differing hashes per candidate."""

    projections: np.ndarray
    shifts: np.ndarray
    masks: np.ndarray
    max_differing: int

    @classmethod
    def design(
        cls, width: int, n_vectors: int, min_cosine: float, recall: float, seed: int
    ) -> "HashTables":
        """Build hash tables tuned to keep buckets small for ``n_vectors`` unit vectors.

        A pair with similarity ``min_cosine`` becomes a candidate with probability ``recall``,
        regardless of ``n_vectors``. Closer pairs have a higher probability.
        """
        radius = math.sqrt(2 - 2 * min_cosine)
        bucket_width = BUCKET_WIDTH_RADII * radius
        p_near, p_far = (
            collision_probability(bucket_width / distance)
            for distance in (radius, math.sqrt(2))
        )
        required_hashes = math.log(TARGET_BUCKET_SIZE / max(n_vectors, 1), p_far)
        hashes_per_table = min(max(math.ceil(required_hashes), 2), MAX_HASHES_PER_TABLE)
        n_tables, max_differing = _choose_table_params(recall, p_near, hashes_per_table)

        rng = np.random.default_rng(seed)
        masks = rng.permuted(
            np.tile(np.arange(N_HASHES) < hashes_per_table, (n_tables, 1)), axis=1
        )
        projections = rng.standard_normal((width, N_HASHES)) / bucket_width
        return cls(projections, rng.random(N_HASHES), _words(masks), max_differing)

    def sign(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute the signature of each unit vector."""
        hashes = np.floor(unit_vectors @ self.projections + self.shifts).astype(
            np.int64
        )
        return _words(np.hstack([hashes & 1, hashes & 2]))

    def bucket(self, signature: Column, table: Column) -> Column:
        """Return the signature's bucket key in ``table``. Keys are distinct across tables."""
        masks = [lit(word.tolist())[table] for word in self.masks.view(np.int32).T]
        masked = (
            signature[n].bitwiseAND(masks[n % PLANE_WORDS])
            for n in range(SIGNATURE_WORDS)
        )
        return xxhash64(table, *masked)

    def candidates(
        self, table: int, signatures: np.ndarray, n_left: int | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of candidate pairs in one bucket of ``table``, block by block.

        Each pair is emitted only by the first table in which it collides, and is dropped if too
        many of its hashes differ. If ``n_left`` is set, the first ``n_left`` rows are paired only
        with the remaining rows.
        """
        planes = signatures.T.reshape(2, PLANE_WORDS, -1).copy()
        n_rows = len(signatures) if n_left is None else n_left
        for start in range(0, n_rows, BLOCK_ROWS):
            right_start = start if n_left is None else n_left
            block = planes[:, :, start : min(start + BLOCK_ROWS, n_rows), None]
            differing = np.bitwise_or(*(block ^ planes[:, :, None, right_start:]))
            counts = np.bitwise_count(differing).sum(axis=0, dtype=np.uint8)
            left, right = np.nonzero(counts <= self.max_differing)
            differing = differing[:, left, right]
            left = left + start
            right = right + right_start
            keep = left < right
            if keep.any():
                for mask in self.masks[:table]:
                    keep &= (differing & mask[:, None]).any(axis=0)
                yield left[keep], right[keep]


def collision_probability(width_ratio: float) -> float:
    """Return the probability that two vectors collide, given bucket width divided by distance."""
    p_tail = math.erfc(width_ratio / math.sqrt(2))
    return (
        1
        - p_tail
        + math.sqrt(2 / math.pi) / width_ratio * math.expm1(-(width_ratio**2) / 2)
    )


def _choose_table_params(
    recall: float, p_near: float, hashes_per_table: int
) -> tuple[int, int]:
    """Return the minimum table count that achieves ``recall`` and the limit on differing hashes.

    One tenth of the false negative budget is allocated to that limit.
    """
    counts = range(N_HASHES + 1)
    pmf = [
        math.comb(N_HASHES, n) * (1 - p_near) ** n * p_near ** (N_HASHES - n)
        for n in counts
    ]
    n_subsets = math.comb(N_HASHES, hashes_per_table)
    p_miss = [1 - math.comb(N_HASHES - n, hashes_per_table) / n_subsets for n in counts]
    max_differing = min(
        int(np.searchsorted(np.cumsum(pmf), 1 - (1 - recall) / 10)), N_HASHES
    )

    def expected_recall(n_tables: int) -> float:
        return sum(
            pmf[n] * (1 - p_miss[n] ** n_tables) for n in range(max_differing + 1)
        )

    return (
        next(n for n in itertools.count(1) if expected_recall(n) >= recall),
        max_differing,
    )


def _words(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint32)

"""Truncated SVD of a tall sparse matrix that stays distributed across the executors.

Each pass multiplies a thin block of vectors by the matrix and by its transpose. The block is
broadcast and tasks return only partial sums of the same size, so shuffle volume does not grow with
the row count. Each new block holds the residuals of the current best vectors. This is a block
Krylov method, which needs far fewer passes than power iteration (Musco and Musco, 2015).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadlens.support.workers import ship_package

# Sentinel column index for an entry that contributes to its row's norm but has no matrix column.
NO_SLOT = -1
# Extra vectors computed beyond those requested, so that the last requested ones also converge.
OVERSAMPLING_DIMS = 8
MAX_PASSES = 50
# Vectors whose eigenvalue is below this fraction of the largest are treated as rounding noise.
_NOISE_THRESHOLD = 1e-12


@dataclass(frozen=True)
class UnitRows:
    """A batch of L2-normalized sparse rows in coordinate (COO) format. Zero rows stay zero.

    ``owners``, ``slots`` and ``weights`` hold the row indices, column indices and values.
    """

    n_rows: int
    owners: np.ndarray
    slots: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, entries: pa.ListArray) -> "UnitRows":
        """Build normalized rows from one array of (``slot``, ``weight``) per row."""
        slots, weights = (field.to_numpy() for field in entries.flatten().flatten())
        row_ids = np.repeat(np.arange(len(entries)), entries.value_lengths())
        norms = np.sqrt(np.bincount(row_ids, weights**2, len(entries)))
        mask = (slots != NO_SLOT) & (weights != 0)
        row_ids = row_ids[mask]
        slots = slots[mask].astype(np.intp)
        return cls(len(entries), row_ids, slots, weights[mask] / norms[row_ids])

    def project(self, vector: np.ndarray) -> np.ndarray:
        """Return each row's dot product with ``vector``.

        Summation order depends only on the row's own entries, so batching does not affect results.
        """
        return np.bincount(self.owners, self.weights * vector[self.slots], self.n_rows)

    def combine(self, coefficients: np.ndarray, n_slots: int) -> np.ndarray:
        """Return the linear combination of the rows with the given ``coefficients``."""
        return np.bincount(
            self.slots, self.weights * coefficients[self.owners], n_slots
        )


def top_singular_vectors(
    rows: DataFrame,
    n_slots: int,
    n_components: int,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> np.ndarray:
    """Compute the top ``n_components`` right singular vectors of the row-normalized matrix.

    ``rows`` is a materialized table with ``entries`` in the format :class:`UnitRows` expects. The
    result has one vector per row, by descending singular value; those beyond the matrix's rank are
    zero. Iteration stops when a pass increases the sum of their squared singular values by less
    than the fraction ``tolerance``.
    """
    block_size = n_components + OVERSAMPLING_DIMS
    block = np.random.default_rng(seed).standard_normal((block_size, n_slots))
    basis = gram_products = np.zeros((0, n_slots))
    eigvals = np.zeros(0)
    for _ in range(MAX_PASSES):
        if not len(block := _orthonormalize_against(basis, block)):
            break
        basis = np.vstack([basis, block])
        gram_products = np.vstack([gram_products, _multiply_by_gram(rows, block)])
        previous_sum = eigvals[:n_components].sum()
        eigvals, eigvecs = np.linalg.eigh(basis @ gram_products.T)
        # Truncate the basis to the leading eigenvectors to bound memory use.
        eigvals = eigvals[::-1][: 2 * block_size]
        eigvecs = eigvecs.T[::-1][: 2 * block_size].copy()
        basis = eigvecs @ basis
        gram_products = eigvecs @ gram_products
        if eigvals[:n_components].sum() <= previous_sum * (1 + tolerance):
            break
        block = (
            gram_products[:block_size] - eigvals[:block_size, None] * basis[:block_size]
        )
    components = basis[eigvals > _NOISE_THRESHOLD * eigvals.max(initial=0)][
        :n_components
    ]
    signs = [np.sign(vector[np.abs(vector).argmax()]) for vector in components]
    return np.pad(
        components * np.reshape(signs, (-1, 1)),
        [(0, n_components - len(components)), (0, 0)],
    )


def _orthonormalize_against(basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Orthonormalize the rows of ``block`` against ``basis``, twice for numerical stability."""
    for _ in range(2):
        threshold = _NOISE_THRESHOLD * np.square(block).sum()
        block = block - block @ basis.T @ basis
        eigvals, eigvecs = np.linalg.eigh(block @ block.T)
        significant = eigvals > threshold
        block = (eigvecs[:, significant] / np.sqrt(eigvals[significant])).T @ block
    return block


def _multiply_by_gram(rows: DataFrame, block: np.ndarray) -> np.ndarray:
    """Compute ``block @ A.T @ A`` in one pass, where ``A`` is the matrix of normalized ``rows``."""
    sc = rows.sparkSession.sparkContext
    ship_package(rows.sparkSession)
    block_bc = sc.broadcast(block)
    col_names = [f"direction_{i}" for i in range(len(block))]

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros_like(block_bc.value)
        for batch in batches:
            unit_rows = UnitRows.of(batch["entries"])
            for total, vector in zip(totals, block_bc.value):
                total += unit_rows.combine(unit_rows.project(vector), len(total))
        slots = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch([slots, *totals[:, slots]], ["slot", *col_names])

    # Each task emits a full block, so scale the partition count with cores rather than data size.
    slots, *sums = (
        rows.select("entries")
        .coalesce(2 * sc.defaultParallelism)
        .mapInArrow(
            multiply,
            ", ".join(["slot bigint", *(f"{name} double" for name in col_names)]),
        )
        .groupBy("slot")
        .sum(*col_names)
        .toArrow()
        .columns
    )
    block_bc.destroy()
    product = np.zeros_like(block)
    product[:, slots.to_numpy()] = [column.to_numpy() for column in sums]
    return product

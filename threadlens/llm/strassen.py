"""Exact inner products of integer vectors by recursive block multiplication (Strassen, 1969)."""

import numpy as np

# Recursion cutoff: block products with at most this many multiplications are not worth splitting.
LEAF_MULTIPLICATIONS = 2**18


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left @ right.T`` for two int64 matrices using seven half-size products.

    Odd dimensions are zero-padded. Intermediate sums may overflow, but the wraparound cancels out,
    so the result is exact whenever it fits in 64 bits.
    """
    (a11, a12), (a21, a22) = _split_quadrants(left)
    (b11, b21), (b12, b22) = _split_quadrants(right)
    m1 = _product(a11 + a22, b11 + b22)
    m2 = _product(a21 + a22, b11)
    m3 = _product(a11, b12 - b22)
    m4 = _product(a22, b21 - b11)
    m5 = _product(a11 + a12, b22)
    m6 = _product(a21 - a11, b11 + b12)
    m7 = _product(a12 - a22, b21 + b22)
    result = np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])
    return result[: len(left), : len(right)]


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    if left.size * len(right) <= LEAF_MULTIPLICATIONS or 1 in (*left.shape, len(right)):
        return left @ right.T
    return inner_products(left, right)


def _split_quadrants(matrix: np.ndarray) -> np.ndarray:
    """Split ``matrix`` into four zero-padded blocks, indexed by block row and block column."""
    n_rows, n_columns = (-(-dim // 2) for dim in matrix.shape)
    padded = np.zeros((2 * n_rows, 2 * n_columns), np.int64)
    padded[: len(matrix), : matrix.shape[1]] = matrix
    return padded.reshape(2, n_rows, 2, n_columns).swapaxes(1, 2)

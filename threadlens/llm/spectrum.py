"""Eigendecomposition of an integer scatter matrix via its exact characteristic polynomial.

Floating-point solvers cannot distinguish a zero or repeated eigenvalue from a nearby one. This
module computes the characteristic polynomial modulo many primes and reconstructs it with the
Chinese remainder theorem, so ranks and multiplicities are exact. Each prime, root count and
eigenvalue is an independent task, and the caller's ``mapper`` determines where the tasks run.
"""

import decimal
import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np

# Rounds of splitting multi-root intervals in parallel before each is searched independently.
CUTTING_ROUNDS = 4
# Precision of the roots, in significant bits.
ROOT_BITS = 128
# Base decimal precision for inverse iteration; small eigenvalues get extra digits.
WORKING_DIGITS = 60
INVERSE_ITERATIONS = 3

# Like the built-in ``map``: applies a function to each item and returns the results in order.
Mapper = Callable[[Callable, Sequence], Iterable]


class Root(NamedTuple):
    """A polynomial root and its multiplicity."""

    value: Fraction
    multiplicity: int


class _Interval(NamedTuple):
    """The half-open interval (low, high], with the number of roots above each endpoint.

    Endpoints are dyadic rationals, so a polynomial can be scaled to them with bit shifts.
    """

    low: Fraction
    high: Fraction
    above_low: int
    above_high: int

    @property
    def n_roots(self) -> int:
        return self.above_low - self.above_high

    def cuts(self, max_roots: int) -> list[Fraction]:
        """Return evenly spaced split points, or none if the interval has a single root.

        The points produce more than ``min(n_roots, max_roots)`` subintervals.
        """
        n_parts = (
            2 ** min(self.n_roots, max_roots).bit_length() if self.n_roots > 1 else 1
        )
        return [
            self.low + (self.high - self.low) * step / n_parts
            for step in range(1, n_parts)
        ]

    def parts(
        self, cuts: Iterable[tuple[Fraction, int]], max_roots: int
    ) -> list["_Interval"]:
        """Return the subintervals containing any of the ``max_roots`` largest roots, ascending.

        ``cuts`` holds (split point, number of roots above it) pairs.
        """
        endpoints = [(self.low, self.above_low), *cuts, (self.high, self.above_high)]
        return [
            _Interval(low, high, above_low, above_high)
            for (low, above_low), (high, above_high) in itertools.pairwise(endpoints)
            if above_high < min(above_low, max_roots)
        ]


def leading_eigenpairs(
    matrix: np.ndarray, count: int, mapper: Mapper = map
) -> tuple[list[Fraction], np.ndarray]:
    """Return up to ``count`` largest positive eigenvalues and their unit eigenvectors as rows.

    ``matrix`` must be symmetric positive semi-definite and hold Python integers. The eigenvectors
    of a repeated eigenvalue are orthogonal. Each eigenvector's largest-magnitude entry is positive.
    """
    roots = largest_roots(characteristic_polynomial(matrix, mapper), count, mapper)
    eigenvalues = [root.value for root in roots for _ in range(root.multiplicity)]
    bases = mapper(partial(null_space, matrix), roots)
    return eigenvalues, np.vstack([np.zeros((0, len(matrix))), *bases])


def characteristic_polynomial(matrix: np.ndarray, mapper: Mapper = map) -> list[int]:
    """Return the coefficients of ``det(x I - matrix)``, highest degree first."""
    size = len(matrix)
    # The absolute coefficients sum to prod(1 + eigenvalue) <= (1 + mean eigenvalue) ** size.
    bound = (2 + int(matrix.trace()) // max(size, 1)) ** size
    # A full inner product of residues must fit in 63 bits, so it needs only one modular reduction.
    primes = _select_primes(2 * bound, math.isqrt(2**62 // (size + 1)))
    coefficients, modulus = np.zeros(size + 1, object), 1
    for prime, residues in zip(
        primes, mapper(partial(polynomial_modulo, matrix), primes)
    ):
        deltas = (residues.astype(object) - coefficients) % prime
        coefficients += modulus * (deltas * pow(modulus, -1, prime) % prime)
        modulus *= prime
    return [value - modulus if 2 * value > modulus else value for value in coefficients]


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Compute the characteristic polynomial modulo ``prime`` from the Hessenberg form's minors."""
    hessenberg = hessenberg_modulo(matrix, prime)
    size = len(matrix)
    # Row k is the characteristic polynomial of the leading k x k submatrix, lowest degree first.
    minors = np.zeros((size + 1, size + 1), np.int64)
    minors[0, 0] = 1
    # Entry i is the product of the subdiagonal entries from column i up to the current column.
    subdiag_products = np.ones(size, np.int64)
    for k in range(size):
        subdiag_products[:k] = subdiag_products[:k] * hessenberg[k, k - 1] % prime
        weights = hessenberg[: k + 1, k] * subdiag_products[: k + 1] % prime
        minors[k + 1, 1:] = minors[k, :-1]
        minors[k + 1, : k + 1] -= np.einsum("i,ij", weights, minors[: k + 1, : k + 1])
        minors[k + 1] %= prime
    return minors[size, ::-1]


def hessenberg_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Reduce ``matrix`` to upper Hessenberg form modulo ``prime`` using similarity transforms."""
    result = (matrix % prime).astype(np.int64)
    for row in range(1, len(result) - 1):
        nonzero = np.flatnonzero(result[row:, row - 1])
        if not len(nonzero):
            continue
        if (pivot := row + nonzero[0]) != row:
            result[[row, pivot]] = result[[pivot, row]]
            result[:, [row, pivot]] = result[:, [pivot, row]]
        factors = (
            result[row + 1 :, row - 1]
            * pow(int(result[row, row - 1]), -1, prime)
            % prime
        )
        submatrix = result[row + 1 :, row - 1 :]
        submatrix += np.outer(prime - factors, result[row, row - 1 :])
        # In NumPy, floor division by a constant is several times faster than modulo.
        submatrix -= submatrix // prime * prime
        result[:, row] = (result[:, row] + result[:, row + 1 :] @ factors) % prime
    return result


def largest_roots(
    coefficients: Sequence[int], count: int, mapper: Mapper = map
) -> list[Root]:
    """Find the largest positive roots of a monic polynomial with only real, non-negative roots.

    The multiplicities sum to at most ``count``. Intervals with multiple roots are first split in
    parallel for a few rounds, then each remaining subinterval is searched independently.
    """
    n_positive = max(index for index, value in enumerate(coefficients) if value)
    # The sum of the roots is an upper bound on each root.
    full_range = _Interval(
        Fraction(0), Fraction(-sum(coefficients[1:2])), n_positive, 0
    )
    intervals = full_range.parts([], count)
    for _ in range(CUTTING_ROUNDS):
        points = [point for interval in intervals for point in interval.cuts(count)]
        if not points:
            break
        n_above = dict(
            zip(points, mapper(partial(_count_roots_above, coefficients), points))
        )
        intervals = [
            part
            for interval in intervals
            for part in interval.parts(
                ((cut, n_above[cut]) for cut in interval.cuts(count)), count
            )
        ]
    roots_per_interval = mapper(
        partial(_isolate_roots, coefficients, count), intervals[::-1]
    )
    return [root for roots in roots_per_interval for root in roots]


def null_space(matrix: np.ndarray, root: Root) -> np.ndarray:
    """Return ``root.multiplicity`` orthonormal rows in the null space of ``matrix - root * I``.

    Uses inverse iteration: solving with the nearly singular shifted matrix amplifies the null space
    directions far more than any others.
    """
    extra_bits = math.ceil(matrix.trace() / root.value).bit_length()
    with decimal.localcontext(
        prec=WORKING_DIGITS + math.ceil(extra_bits * math.log10(2))
    ):
        # Shift slightly above the root so the matrix is never exactly singular.
        numerator, denominator = (
            root.value * (1 + Fraction(4, 2**ROOT_BITS))
        ).as_integer_ratio()
        shifted = matrix * decimal.Decimal(1)
        shifted[np.diag_indices(len(matrix))] -= (
            decimal.Decimal(numerator) / denominator
        )
        solve = _make_lu_solver(shifted)
        guess = np.random.default_rng(0).integers(
            -(2**40), 2**40, (root.multiplicity, len(matrix))
        )
        basis = guess.astype(object) * decimal.Decimal(1)
        for _ in range(INVERSE_ITERATIONS):
            basis = _orthonormalize(solve(basis.T).T)
    basis = basis.astype(np.float64)
    return (
        basis * np.sign(basis[range(len(basis)), np.abs(basis).argmax(axis=1)])[:, None]
    )


def _select_primes(min_product: int, max_prime: int) -> list[int]:
    """Select primes descending from ``max_prime`` until their product exceeds ``min_product``."""
    divisors = np.arange(3, math.isqrt(max_prime) + 1, 2)
    for factor in range(3, math.isqrt(divisors[-1]) + 1, 2):
        divisors = divisors[(divisors == factor) | (divisors % factor > 0)]
    primes_desc = (
        odd for odd in range((max_prime - 1) | 1, 0, -2) if (odd % divisors).all()
    )
    primes, product = [], 1
    while product <= min_product:
        primes.append(next(primes_desc))
        product *= primes[-1]
    return primes


def _shifted(coefficients: Sequence[int], point: Fraction) -> Iterator[int]:
    """Yield positive multiples of the coefficients of ``p(point + x)``, lowest degree first."""
    numerator, denominator = point.as_integer_ratio()
    n_bits = denominator.bit_length() - 1
    remaining = [value << (n_bits * index) for index, value in enumerate(coefficients)]
    while remaining:
        *remaining, value = itertools.accumulate(
            remaining, lambda acc, x: acc * numerator + x
        )
        yield value


def _count_roots_above(coefficients: Sequence[int], point: Fraction) -> int:
    """Count roots above ``point`` by Descartes' rule of signs (exact when all roots are real)."""
    signs = [value > 0 for value in _shifted(coefficients, point) if value]
    return sum(prev != curr for prev, curr in itertools.pairwise(signs))


def _isolate_roots(
    coefficients: Sequence[int], count: int, interval: _Interval
) -> list[Root]:
    """Return the roots in ``interval`` that are among the ``count`` largest, in descending order.

    Bisects until each subinterval contains one root or has converged on a repeated root.
    """
    roots, stack = [], [interval]
    while stack:
        part = stack.pop()
        midpoint = (part.low + part.high) / 2
        if part.n_roots == 1:
            roots.append(Root(_refine_root(coefficients, part), 1))
        elif _is_within_tolerance(part.low, part.high):
            roots.append(Root(midpoint, min(part.above_low, count) - part.above_high))
        else:
            stack += part.parts(
                [(midpoint, _count_roots_above(coefficients, midpoint))], count
            )
    return roots


def _refine_root(coefficients: Sequence[int], interval: _Interval) -> Fraction:
    """Refine the single root in ``interval`` by bisecting on the sign of the polynomial."""
    low, high, _, n_above = interval
    while not _is_within_tolerance(low, high):
        midpoint = (low + high) / 2
        is_below_root = next(_shifted(coefficients, midpoint)) * (-1) ** n_above < 0
        low, high = (midpoint, high) if is_below_root else (low, midpoint)
    return (low + high) / 2


def _is_within_tolerance(low: Fraction, high: Fraction) -> bool:
    return (high - low) * 2**ROOT_BITS <= low


def _make_lu_solver(matrix: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """LU-factorize ``matrix`` in place with partial pivoting and return a linear solver for it."""
    size = len(matrix)
    perm = np.arange(size)
    for k in range(size):
        pivot = k + np.abs(matrix[k:, k]).argmax()
        matrix[[k, pivot]], perm[[k, pivot]] = matrix[[pivot, k]], perm[[pivot, k]]
        matrix[k + 1 :, k] /= matrix[k, k]
        matrix[k + 1 :, k + 1 :] -= np.outer(matrix[k + 1 :, k], matrix[k, k + 1 :])

    def solve(rhs: np.ndarray) -> np.ndarray:
        result = rhs[perm]
        for k in range(size):
            result[k + 1 :] -= np.outer(matrix[k + 1 :, k], result[k])
        for k in reversed(range(size)):
            result[k] /= matrix[k, k]
            result[:k] -= np.outer(matrix[:k, k], result[k])
        return result

    return solve


def _orthonormalize(rows: np.ndarray) -> np.ndarray:
    for k, row in enumerate(rows):
        row /= (row @ row).sqrt()
        for later_row in rows[k + 1 :]:
            later_row -= (later_row @ row) * row
    return rows

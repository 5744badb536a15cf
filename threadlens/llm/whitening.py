"""PCA whitening of embeddings using exact arithmetic.

Vectors are quantized to integers, so their sums and products accumulate without rounding error and
the fitted model is independent of row order and partitioning. Tasks return only these partial sums.
The eigendecomposition of the resulting scatter matrix is also distributed across the executors,
parallelized over primes, intervals and eigenvalues. Applying the model requires no shuffle.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    floor,
    raise_error,
    when,
    zeroifnull,
)

from threadlens.errors import VectorLengthError
from threadlens.llm.batches import arrow_type, make_struct_array
from threadlens.llm.spectrum import leading_eigenpairs
from threadlens.llm.tables import with_struct_fields
from threadlens.llm.vectors import is_finite, pad_embedding
from threadlens.sources.versions import VersionLog
from threadlens.support.scratch import materialize, scratch_scope
from threadlens.support.workers import ship_package, to_matrix

N_COMPONENTS = 16
SCALE = 64
# Caps the scatter matrix, the only data collected to the driver, at about a million entries.
MAX_WIDTH = 1_024
# Below this bound, products of quantized values summed over 10**13 vectors fit in 38 digits.
GRID_BOUND = 2**40
_EXACT_DECIMAL_TYPE = "decimal(38,0)"
_RESULT_SCHEMA = "struct<whitened: array<double>, deviation: bigint>"


@dataclass(frozen=True)
class Quantizer:
    """Quantizes vectors of dimension ``width`` elementwise as ``floor(scale * c) + zero_point``."""

    width: int
    scale: int
    zero_point: int

    def of_embedding(self) -> Column:
        """Return the quantized ``embedding``, zero-padding short vectors first."""

        def quantize(component: Column) -> Column:
            scaled = component.cast("double") * self.scale
            return when(
                F.abs(scaled) < GRID_BOUND, floor(scaled) + self.zero_point
            ).otherwise(
                raise_error(f"a component is too large for the scale {self.scale}")
            )

        return F.transform(pad_embedding(self.width), quantize)


@dataclass(frozen=True)
class Whitener:
    """A PCA whitening model fitted to ``n`` distinct quantized vectors whose sum is ``sums``.

    ``components`` holds unit-length rows in descending order of ``variances``, and ``explained``
    holds their explained variance ratios. ``identity_error`` is the measured maximum absolute
    difference between the covariance of the whitened vectors and the identity matrix.
    """

    grid: Quantizer
    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        n_components: int = N_COMPONENTS,
        scale: int = SCALE,
        zero_point: int = 0,
    ) -> "Whitener":
        """Fit the model to every non-null ``embedding`` with no null or non-finite components.

        Quantized vectors are deduplicated so that duplicates do not bias the components.
        Zero-variance directions cannot be whitened and are dropped, so fewer than two distinct
        vectors yield no components. Components with equal variance form an arbitrary but
        deterministic orthogonal basis.
        """
        spark = vectors.sparkSession
        ship_package(spark)
        valid_df = vectors.select("embedding").filter(is_finite())
        [width] = valid_df.agg(zeroifnull(F.max(array_size("embedding")))).first()
        if width > MAX_WIDTH:
            raise VectorLengthError(
                f"expected vectors of at most {MAX_WIDTH:,} components"
            )
        quantizer = Quantizer(width, scale, zero_point)

        with scratch_scope(spark):
            points = materialize(
                valid_df.select(quantizer.of_embedding().alias("x")).distinct(),
                "points",
            )
            moments = _sum_symmetric_matrices(
                points,
                partial(_exact_moments, width=width),
                width + 1,
                _EXACT_DECIMAL_TYPE,
            )
            moments = np.vectorize(int, [object])(moments)
            n, sums = moments[0, 0], moments[0, 1:]
            # Equals n**2 times the covariance matrix, centred without rounding error.
            scatter = n * moments[1:, 1:] - np.outer(sums, sums)
            eigvals, eigvecs = leading_eigenpairs(
                scatter, n_components, partial(_map_on_executors, spark)
            )
            normalized = (
                [value / divisor for value in eigvals]
                for divisor in (n**2, scatter.trace())
            )
            model = cls(
                quantizer,
                n,
                sums,
                eigvecs,
                *(np.array(values, float) for values in normalized),
            )
            return replace(model, identity_error=model._distance_from_identity(points))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model losslessly as the next version of ``path``.

        Whitened vectors are comparable only within one model, so later data must reuse this one.
        """
        VersionLog(spark, path).publish_note(
            json.dumps(asdict(self), default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitener":
        """Load the latest model version saved to ``path``."""
        saved = json.loads(VersionLog(spark, path).latest().note)
        quantizer = Quantizer(**saved["grid"])
        sums = np.array(saved["sums"], object)
        variances, explained = (
            np.array(saved[name], float) for name in ("variances", "explained")
        )
        components = np.array(saved["components"], float).reshape(
            len(variances), quantizer.width
        )
        return cls(
            quantizer,
            saved["n"],
            sums,
            components,
            variances,
            explained,
            saved["identity_error"],
        )

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Add ``whitened`` and ``deviation`` columns, dropping rows without a finite ``embedding``.

        ``whitened`` is the centred vector's projection onto each component, in standard deviations.
        ``deviation`` is its exact squared distance from the mean times ``n`` squared, or null if
        that exceeds 63 bits. Duplicate rows, null ids and other columns are preserved, and empty
        input gives empty output. A vector longer than the fitted width raises an error.
        """
        spark = vectors.sparkSession
        ship_package(spark)

        @arrow_udf(_RESULT_SCHEMA)
        def whiten_udf(on_grid: pa.Array) -> pa.Array:
            points = to_matrix(on_grid, self.grid.width)
            offsets = np.arange(len(points) + 1) * len(self.components)
            whitened = pa.ListArray.from_arrays(offsets, self.whiten(points).ravel())
            return make_struct_array(
                whitened=whitened, deviation=self._deviations(points)
            )

        # Mark the UDF nondeterministic so Catalyst does not rerun it for a filter on its result.
        result = whiten_udf.asNondeterministic()(self.grid.of_embedding())
        return with_struct_fields(vectors.filter(is_finite()), result)

    def whiten(self, points: np.ndarray) -> np.ndarray:
        """Whiten quantized ``points``, subtracting the integer part of the mean exactly."""
        mean_floor, remainders = self._mean_in_parts()
        centred = (points - mean_floor) - remainders / max(self.n, 1)
        return centred @ (self.components.T / np.sqrt(self.variances))

    def _mean_in_parts(self) -> tuple[np.ndarray, np.ndarray]:
        n = max(self.n, 1)
        return (self.sums // n).astype(np.int64), (self.sums % n).astype(np.int64)

    def _deviations(self, points: np.ndarray) -> pa.Array:
        mean_floor, remainders = self._mean_in_parts()
        deltas = points - mean_floor
        if self.grid.width * (self.n * (_max_abs(deltas) + 1)) ** 2 >= 2**63:
            deltas = deltas.astype(object)
            remainders = remainders.astype(object)
        sq_distances = ((self.n * deltas - remainders) ** 2).sum(axis=1)
        overflow = sq_distances >= 2**63
        return pa.array(
            np.where(overflow, 0, sq_distances).astype(np.int64), mask=overflow
        )

    def _distance_from_identity(self, points: DataFrame) -> float:
        def compute_moments(on_grid: pa.Array) -> np.ndarray:
            augmented = _prepend_ones(self.whiten(to_matrix(on_grid, self.grid.width)))
            return augmented.T @ augmented

        size = len(self.components)
        moments = _sum_symmetric_matrices(
            points, compute_moments, size + 1, "double"
        ).astype(float) / max(self.n, 1)
        covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        return float(np.abs(covariance - np.eye(size)).max(initial=0))


def _sum_symmetric_matrices(
    points: DataFrame,
    matrix_fn: Callable[[pa.Array], np.ndarray],
    size: int,
    sql_type: str,
) -> np.ndarray:
    """Sum the symmetric matrices ``matrix_fn`` returns per batch of ``points``, as ``sql_type``."""
    value_type = arrow_type(sql_type)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.triu_indices(size)
        total = sum(matrix_fn(batch["x"])[upper] for batch in batches if len(batch))
        if np.ndim(total):
            yield pa.record_batch(
                {"cell": range(len(total)), "value": pa.array(total, value_type)}
            )

    partial_sums = points.mapInArrow(sum_partition, f"cell bigint, value {sql_type}")
    cells, totals = partial_sums.groupBy("cell").sum("value").toArrow().columns
    rows, columns = (indices[cells.to_numpy()] for indices in np.triu_indices(size))
    matrix = np.zeros((size, size), object)
    matrix[rows, columns] = matrix[columns, rows] = totals.to_pylist()
    return matrix


def _exact_moments(on_grid: pa.Array, width: int) -> np.ndarray:
    """Return the Gram matrix of a batch of points augmented as (1, point), in Python integers.

    Points are shifted by the first point, which usually keeps the sums exact in double precision.
    """
    points = to_matrix(on_grid, width)
    origin = np.array([0, *points[0].tolist()], object)
    deltas = _prepend_ones(points - points[0])
    if len(deltas) * _max_abs(deltas) ** 2 < 2**53:
        as_doubles = deltas.astype(float)
        gram = (as_doubles.T @ as_doubles).astype(np.int64).astype(object)
    else:
        gram = deltas.T.astype(object) @ deltas.astype(object)
    return (
        gram
        + np.outer(origin, gram[0])
        + np.outer(gram[0] + len(deltas) * origin, origin)
    )


def _prepend_ones(matrix: np.ndarray) -> np.ndarray:
    return np.insert(matrix, 0, 1, axis=1)


def _max_abs(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=0))


def _map_on_executors(spark: SparkSession, function: Callable, items: Sequence) -> list:
    """Map ``function`` over ``items`` as a Spark job.

    Uses an RDD because the few values involved are integers too large for any SQL type.
    """
    sc = spark.sparkContext
    n_tasks = max(min(sc.defaultParallelism, math.ceil(len(items) / 2)), 1)
    return sc.parallelize(items, n_tasks).map(function).collect()

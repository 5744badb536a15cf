"""Euclidean k-means that trains all random initializations in the same passes over the data.

Spark ML fits one initialization at a time and does not accept initial centroids, so twenty runs
would scan the data twenty times as often. Here vectors are packed once into matrices of bounded
size. In each pass, a task computes per-centroid partial sums for every run that has not converged
and emits only those sums. The runs also share the few passes that sample their initial centroids.
"""

import itertools
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrow_udf, col, lit, xxhash64

from threadlens import schema
from threadlens.errors import VectorLengthError
from threadlens.support.limits import BLOCK_ROWS
from threadlens.support.ordering import get_top_n
from threadlens.support.scratch import materialize, persisted
from threadlens.support.small import collect_at_most, create_small_dataframe
from threadlens.support.workers import from_matrix, rebatch, ship_package, to_matrix

MAX_CENTROIDS = 10_000
MAX_ITERATIONS = 300
OVERSAMPLING_ROUNDS = 2
LOCAL_REFINEMENT_ROUNDS = 8
# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_CONSTANTS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Rows per matrix product, small enough for the distances to fit in the CPU cache.
_CHUNK_ROWS = 512
# Summation order is nondeterministic, so a converged centroid can shift by this relative amount.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class KMeansSettings:
    """K-means hyperparameters.

    A run converges when a centroid update would reduce inertia by under the fraction ``tolerance``.
    """

    k: int = 8
    starts: int = 10
    max_iterations: int = MAX_ITERATIONS
    tolerance: float = 1e-5
    seed: int = 0


@dataclass(frozen=True)
class Centroids:
    """Cluster centroids, sorted by ascending id."""

    ids: np.ndarray
    points: np.ndarray

    @classmethod
    def from_table(cls, df: DataFrame) -> "Centroids":
        """Collect a table of ``cluster_id`` and ``centroid`` to the driver, with a row limit."""
        df = schema.require_columns(df, schema.CENTROIDS).select(*schema.CENTROIDS)
        rows = sorted(collect_at_most(df, MAX_CENTROIDS, "centroids"))
        return cls(
            np.array([row[0] for row in rows], np.int64),
            _stack_vectors([row[1] for row in rows]),
        )

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add the nearest ``cluster_id`` and its ``squared_distance``; ties use the smallest id.

        Both are null for a null ``embedding``. Requires no shuffle and supports streaming input.
        """
        nearest = self.nearest_to(vectors.sparkSession, col("embedding"))
        return vectors.withColumn("_nearest", nearest).select(
            *vectors.columns, "_nearest.*"
        )

    def nearest_to(self, spark: SparkSession, embedding: Column) -> Column:
        """Return the two columns of :meth:`assign` as a struct, for any vector column."""
        ship_package(spark)

        @arrow_udf("cluster_id bigint, squared_distance double")
        def nearest(embeddings: pa.Array) -> pa.Array:
            return self._nearest(embeddings)

        return nearest(embedding)

    def _nearest(self, embeddings: pa.ListArray) -> pa.StructArray:
        valid = embeddings.is_valid().to_numpy(zero_copy_only=False) & (
            len(self.ids) > 0
        )
        ids = np.zeros(len(valid), np.int64)
        min_distances = np.zeros(len(valid))
        if valid.any():
            distances = _squared_distances(
                to_matrix(embeddings, self.points.shape[1]), self.points
            )
            ids[valid], min_distances[valid] = self.ids[
                distances.argmin(axis=0)
            ], distances.min(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(ids, mask=~valid), pa.array(min_distances, mask=~valid)],
            ["cluster_id", "squared_distance"],
        )


@dataclass(frozen=True)
class Clustering:
    """Fitted centroids, with each cluster's size and inertia (sum of squared distances)."""

    centroids: Centroids
    sizes: np.ndarray
    inertia: np.ndarray

    @classmethod
    def from_table(cls, df: DataFrame) -> "Clustering":
        """Collect a table produced by :meth:`to_table` to the driver."""
        rows = sorted(collect_at_most(df, MAX_CENTROIDS, "centroids"))
        ids, points, sizes, inertia = ([row[i] for row in rows] for i in range(4))
        centroids = Centroids(np.array(ids, np.int64), _stack_vectors(points))
        return cls(centroids, np.array(sizes), np.array(inertia))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of ``cluster_id``, ``centroid``, ``n_vectors`` and ``inertia``."""
        columns = (
            self.centroids.ids,
            self.centroids.points,
            self.sizes.astype(int),
            self.inertia,
        )
        ddl = schema.to_ddl(
            {**schema.CENTROIDS, "n_vectors": "bigint", "inertia": "double"}
        )
        return create_small_dataframe(
            spark, list(zip(*(column.tolist() for column in columns))), ddl
        )


def fit_kmeans(
    vectors: DataFrame, settings: KMeansSettings = KMeansSettings()
) -> Clustering:
    """Fit k-means from several random initializations and return the lowest-inertia result.

    Uses all rows of ``vectors``, which must have ``name`` and a non-null ``embedding``. With fewer
    than ``k`` distinct vectors, the extra centroids are duplicates with empty clusters.
    """
    if not (first_rows := vectors.select(array_size("embedding")).take(1)):
        return Clustering(
            Centroids(np.arange(0), _stack_vectors([])), np.zeros(0), np.zeros(0)
        )
    [[width]], rng, ids = (
        first_rows,
        np.random.default_rng(settings.seed),
        np.arange(settings.k),
    )
    with _pack_vectors(vectors, width, xxhash64(lit(settings.seed), "name")) as blocks:
        points, weights = _sample_weighted_candidates(blocks, width, settings)
        inits = (
            _init_kmeans_plus_plus(points, weights, len(ids), rng)
            for _ in range(settings.starts)
        )
        initial_centroids = [
            Centroids(ids, _refine_locally(points, weights, init)) for init in inits
        ]
        results = _run_lloyd(
            blocks, initial_centroids, settings.max_iterations, settings.tolerance
        )
    return min(results, key=lambda result: result.inertia.sum())


def refine_kmeans(
    vectors: DataFrame,
    initial_centroids: Centroids,
    max_iterations: int = MAX_ITERATIONS,
) -> Clustering:
    """Run Lloyd's algorithm from the given centroids. Those of empty clusters stay unchanged."""
    if not len(initial_centroids.ids):
        return Clustering(initial_centroids, np.zeros(0), np.zeros(0))
    with _pack_vectors(vectors, initial_centroids.points.shape[1], lit(0)) as blocks:
        return _run_lloyd(blocks, [initial_centroids], max_iterations, tolerance=0.0)[0]


def _pack_vectors(
    vectors: DataFrame, width: int, row_seed: Column
) -> AbstractContextManager[DataFrame]:
    """Pack vectors into persisted ``matrix`` blocks, with per-row random seeds in ``tickets``."""
    ship_package(vectors.sparkSession)
    pack = partial(
        _pack_batches, width=width, block_rows=BLOCK_ROWS.of(vectors.sparkSession)
    )
    rows = vectors.select("embedding", row_seed.cast("bigint").alias("ticket"))
    blocks = rows.mapInArrow(pack, "matrix binary, tickets binary")
    return persisted(materialize(blocks, "matrices"))


def _sample_weighted_candidates(
    blocks: DataFrame, width: int, settings: KMeansSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Summarize the vectors as a few weighted candidates, using k-means|| (Bahmani et al., 2012).

    After a uniform sample, each round samples vectors in proportion to their squared distance from
    the nearest earlier sample. A small, distant cluster is therefore sampled regardless of the
    total row count. Each candidate is the mean of the vectors nearest to one sample, weighted by
    their count.
    """
    n_draws = settings.k * max(settings.starts, 2)
    drawn = np.zeros((0, width))
    for round_number in itertools.count():
        sample = partial(
            _sample_by_distance, drawn=drawn, n_draws=n_draws, round_number=round_number
        )
        task_samples = blocks.mapInArrow(sample, "time double, vector array<double>")
        new_samples = (
            get_top_n(task_samples, ["time"], n_draws)
            .toArrow()["vector"]
            .combine_chunks()
        )
        drawn = np.unique(np.vstack([drawn, to_matrix(new_samples, width)]), axis=0)
        if len(new_samples) < n_draws or (
            round_number >= OVERSAMPLING_ROUNDS and len(drawn) >= settings.k
        ):
            break
    [moments] = _compute_cluster_moments(blocks, drawn[None])
    moments = moments[moments[:, -2] > 0]
    return moments[:, :-2] / moments[:, -2:-1], moments[:, -2]


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose ``k`` of the weighted points by greedy k-means++ (Arthur and Vassilvitskii, 2007)."""
    chosen = [rng.choice(len(points), p=weights / weights.sum())]
    costs = weights * _squared_distances(points, points[chosen])[0]
    while len(chosen) < k:
        probabilities = costs / costs.sum() if costs.any() else None
        candidates = rng.choice(len(points), size=2 + int(np.log(k)), p=probabilities)
        candidate_costs = np.minimum(
            costs, weights * _squared_distances(points, points[candidates])
        )
        best = candidate_costs.sum(axis=1).argmin()
        chosen.append(candidates[best])
        costs = candidate_costs[best]
    return points[chosen]


def _refine_locally(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Run Lloyd iterations on the weighted points on the driver, saving full passes over the data."""
    for _ in range(LOCAL_REFINEMENT_ROUNDS):
        nearest = _squared_distances(points, centroids).argmin(axis=0)
        member_weights = (nearest == np.arange(len(centroids))[:, None]) * weights
        sizes = member_weights.sum(axis=1, keepdims=True)
        centroids = np.divide(
            member_weights @ points, sizes, out=centroids.copy(), where=sizes > 0
        )
    return centroids


def _run_lloyd(
    blocks: DataFrame,
    initial_centroids: list[Centroids],
    max_iterations: int,
    tolerance: float,
) -> list[Clustering]:
    results, active_runs = [], initial_centroids
    for iteration in range(max_iterations + 1):
        if not active_runs:
            break
        all_moments = _compute_cluster_moments(
            blocks, np.stack([run.points for run in active_runs])
        )
        steps = [
            _lloyd_step(run, moments) for run, moments in zip(active_runs, all_moments)
        ]
        active_runs = []
        for current, updated in steps:
            if (
                _has_converged(current, updated, tolerance)
                or iteration == max_iterations
            ):
                results.append(current)
            else:
                active_runs.append(updated)
    return results


def _has_converged(current: Clustering, updated: Centroids, tolerance: float) -> bool:
    shift = updated.points - current.centroids.points
    unchanged = np.abs(shift).max(initial=0) <= _ROUNDING_TOLERANCE * np.abs(
        updated.points
    ).max(initial=0)
    return (
        unchanged
        or current.sizes @ (shift**2).sum(axis=1) <= tolerance * current.inertia.sum()
    )


def _lloyd_step(
    centroids: Centroids, moments: np.ndarray
) -> tuple[Clustering, Centroids]:
    """Return the clustering for ``centroids`` and the updated centroids (the cluster means)."""
    sums = moments[:, :-2]
    sizes = moments[:, -2]
    squared_norms = moments[:, -1]
    points = centroids.points
    inertia = squared_norms + (points * (sizes[:, None] * points - 2 * sums)).sum(
        axis=1
    )
    means = np.divide(sums, sizes[:, None], out=points.copy(), where=sizes[:, None] > 0)
    return Clustering(centroids, sizes, np.maximum(inertia, 0.0)), Centroids(
        centroids.ids, means
    )


def _compute_cluster_moments(blocks: DataFrame, points: np.ndarray) -> np.ndarray:
    """Compute the vector sum, count and sum of squared norms for each run and centroid."""
    totals = (
        blocks.select("matrix")
        .mapInArrow(
            partial(_sum_by_centroid, points=points), "cell bigint, total double"
        )
        .groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    moments = np.zeros((*points.shape[:2], points.shape[2] + 2))
    moments.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return moments


def _pack_batches(
    batches: Iterable[pa.RecordBatch], width: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, block_rows):
        matrix = to_matrix(batch["embedding"], width).astype(np.float32, copy=False)
        row_seeds = batch["ticket"].to_numpy()
        yield pa.record_batch(
            {"matrix": [matrix.tobytes()], "tickets": [row_seeds.tobytes()]}
        )


def _sample_by_distance(
    batches: Iterable[pa.RecordBatch],
    drawn: np.ndarray,
    n_draws: int,
    round_number: int,
) -> Iterator[pa.RecordBatch]:
    """Reservoir-sample up to ``n_draws`` vectors from a partition, weighted by squared distance.

    Each vector gets an exponentially distributed sort key, ``time``. The smallest keys across all
    partitions form a fixed-size weighted sample without an extra pass to compute the total weight
    (Efraimidis and Spirakis, 2006). Duplicates of ``drawn`` vectors have zero weight and are skipped.
    """
    keys, reservoir = np.zeros(0), drawn[:0]
    for batch in batches:
        for matrix, row_seeds in zip(batch["matrix"], batch["tickets"]):
            uniforms = _deterministic_uniform(
                np.frombuffer(row_seeds.as_buffer(), np.uint64), round_number
            )
            rows = np.frombuffer(matrix.as_buffer(), np.float32).reshape(
                len(uniforms), -1
            )
            chunks = np.split(rows, range(_CHUNK_ROWS, len(rows), _CHUNK_ROWS))
            weights = np.concatenate(
                [
                    _min_squared_distances(chunk.astype(np.float64), drawn)
                    for chunk in chunks
                ]
            )
            eligible = weights > 0
            keys = np.concatenate(
                [keys, -np.log(uniforms[eligible]) / weights[eligible]]
            )
            selected = np.argsort(keys)[:n_draws]
            keys = keys[selected]
            reservoir = np.vstack([reservoir, rows[eligible]])[selected]
    yield pa.record_batch({"time": keys, "vector": from_matrix(reservoir)})


def _min_squared_distances(rows: np.ndarray, drawn: np.ndarray) -> np.ndarray:
    """Return each row's squared distance to the nearest ``drawn`` vector, or 1 if there are none."""
    if not len(drawn):
        return np.ones(len(rows))
    nearest = (rows @ (-2 * drawn.T) + (drawn**2).sum(axis=1)).argmin(axis=1)
    return np.square(rows - drawn[nearest]).sum(axis=1)


def _deterministic_uniform(row_seeds: np.ndarray, round_number: int) -> np.ndarray:
    """Return a uniform value in (0, 1] per seed and round, reproducible across task retries."""
    increment, *multipliers = _SPLITMIX_CONSTANTS
    bits = row_seeds + np.uint64(increment * round_number % 2**64)
    for shift, multiplier in zip((30, 27), multipliers):
        bits = (bits ^ bits >> shift) * np.uint64(multiplier)
    return ((bits >> 11) + 1) / 2**53


def _sum_by_centroid(
    batches: Iterable[pa.RecordBatch], points: np.ndarray
) -> Iterator[pa.RecordBatch]:
    n_runs, k, width = points.shape
    totals = np.zeros((n_runs * k, width + 2))
    for batch in batches:
        for packed in batch["matrix"]:
            block = np.frombuffer(packed.as_buffer(), np.float32).reshape(-1, width)
            for offset in range(0, len(block), _CHUNK_ROWS):
                rows = block[offset : offset + _CHUNK_ROWS].astype(np.float64)
                squared_norms = np.einsum("ij,ij->i", rows, rows)
                mask = _nearest_centroid_mask(rows, squared_norms, points).reshape(
                    len(totals), -1
                )
                totals += mask @ np.column_stack(
                    [rows, np.ones(len(rows)), squared_norms]
                )
    yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})


def _nearest_centroid_mask(
    rows: np.ndarray, squared_norms: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return a boolean (run, centroid, row) mask marking each row's nearest centroid.

    Centroids are ranked with a matrix product. Near-ties that rounding error could affect are
    resolved by computing the distances directly.
    """
    point_squared_norms = (points**2).sum(axis=2, keepdims=True)
    scores = (-2 * points.reshape(-1, rows.shape[1]) @ rows.T).reshape(
        *points.shape[:2], -1
    )
    scores += point_squared_norms
    error_margin = 1e-12 * (squared_norms + point_squared_norms.max())
    mask = scores <= scores.min(axis=1, keepdims=True) + error_margin
    if np.count_nonzero(mask) > len(points) * len(rows):
        for run_points, run_mask in zip(points, mask):
            tied = np.flatnonzero(run_mask.sum(axis=0) > 1)
            if len(tied):
                run_mask[:, tied] = False
                run_mask[
                    _squared_distances(rows[tied], run_points).argmin(axis=0), tied
                ] = True
    return mask


def _squared_distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return a (point, row) matrix of squared distances, each computed independently of the rest."""
    return np.stack([np.square(rows - point).sum(axis=1) for point in points])


def _stack_vectors(vectors: list[list[float]]) -> np.ndarray:
    lengths = {len(vector) for vector in vectors}
    if len(lengths) > 1:
        raise VectorLengthError(f"vectors have the lengths {sorted(lengths)}")
    return np.array(vectors, np.float64).reshape(len(vectors), max(lengths, default=0))

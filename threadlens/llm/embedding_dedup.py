"""Near-duplicate detection for embeddings, using Euclidean LSH and exact cosine similarity.

1. Each vector is normalised and hashed to a signature. Identical vectors are collapsed into one
   weighted point.
2. Signatures, not vectors, are shuffled to their bucket in every hash table. A point is shortlisted
   for a table if it is part of a candidate pair there.
3. Only shortlisted vectors are shuffled, to compute the cosine similarity of the candidate pairs.
   A bucket emits each point's link count and one spanning edge, never the full list of pairs.

An oversized bucket is split into slices, and each pair of slices is compared in its own group (a
*cell*), so no bucket is truncated. A very large cluster of near duplicates gets a *core*: a ball
small enough that the triangle inequality guarantees all vectors in it are linked. Links within a
core are counted directly, and its members are compared only with vectors outside it.
"""

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    map_entries,
    map_from_entries,
    min_by,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from threadlens.llm.components import connected_components, label_components
from threadlens.llm.stable_hashing import SIGNATURE_WORDS, HashTables
from threadlens.llm.tables import temp_column_name
from threadlens.llm.vectors import UsableVectors
from threadlens.support.limits import HOT_KEY_ROWS
from threadlens.support.scratch import materialize
from threadlens.support.skew import HotKeys, lookup_join
from threadlens.support.workers import iter_consecutive_groups, ship_package, to_matrix

MIN_COSINE = 0.95
RECALL = 0.995
SLICE_POINTS = 4_096
# Number of vectors sampled to detect cores, and the minimum number of samples per core.
CORE_SAMPLE_SIZE = 2_048
MIN_CORE_SAMPLES = 8
NO_CORE = 0
# Prevents floating-point error from assigning a vector to a core.
_MARGIN = 1e-9
_SIGNATURE_SCHEMA = "vec_id bigint, digest binary, signature array<int>, core int"
_CANDIDATE_SCHEMA = "id bigint, table int"
_VERIFIED_SCHEMA = "id bigint, n_links bigint, low bigint"
_CELL_KEYS = ["bucket", "table", "low_slice", "high_slice"]
_POINT_BYTES = 128

Pairs = Iterable[tuple[np.ndarray, np.ndarray]]


def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    slice_points: int = SLICE_POINTS,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Pairs with a double-precision cosine similarity below ``min_cosine`` are never linked. A pair at
    the threshold is found with probability ``recall``, a more similar pair with higher probability,
    and identical vectors always. ``n_links`` counts the other vectors linked directly, and
    ``component_id`` is the smallest id in the connected component. ``kept`` is true for that id.

    A vector that is null or zero, has a null or non-finite element or has a null id is never linked
    and is kept. A duplicated id counts once, using its smallest vector, and all its rows get the
    same result. Short vectors are zero-padded. Other columns are not read, and empty input produces
    an empty result.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie strictly between 0 and 1")
    ship_package(vectors.sparkSession)
    usable = UsableVectors.of(vectors)
    tables = HashTables.design(usable.width, usable.n_rows, min_cosine, recall, seed)
    centres = _estimate_core_centroids(usable, min_cosine, seed)
    signature_fn = partial(
        _compute_signatures, tables=tables, centres=centres, min_cosine=min_cosine
    )
    signatures = materialize(
        usable.rows.mapInArrow(signature_fn, _SIGNATURE_SCHEMA), "signatures"
    )
    signature_aggs = (
        min_by(name, "vec_id").alias(name) for name in ("signature", "core")
    )
    dedup_aggs = F.min("vec_id").alias("id"), count("*").alias("weight")
    points = materialize(
        signatures.groupBy("digest").agg(*dedup_aggs, *signature_aggs), "points"
    )

    verified_links = _find_verified_links(
        points, usable, tables, min_cosine, slice_points
    )
    members = signatures.select("vec_id", "digest")
    results = _linked_points(points, verified_links)
    linked = HotKeys.find(signatures, "digest").join(
        members, results, "digest", "inner", "vec_id"
    )
    component_id = coalesce("component_id", "vec_id")
    return (
        vectors.select("vec_id")
        .join(linked, "vec_id", "left")
        .select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def drop_duplicate_embeddings(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL
) -> DataFrame:
    """Return the rows of ``vectors`` that :func:`embedding_groups` keeps, with all their columns.

    Rows that share an id are kept or dropped together. Rows without an id or a usable vector are
    all kept.
    """
    join_key = temp_column_name()
    drop_col = temp_column_name()
    duplicates = embedding_groups(vectors, min_cosine, recall).filter("NOT kept")
    duplicates = duplicates.select(
        col("vec_id").alias(join_key), lit(True).alias(drop_col)
    ).distinct()
    keyed = vectors.withColumn(join_key, col("vec_id"))
    flagged = lookup_join(
        keyed,
        materialize(duplicates, "copies"),
        join_key,
        "left",
        "embedding",
        few_match=True,
    )
    return flagged.filter(col(drop_col).isNull()).drop(join_key, drop_col)


def _find_verified_links(
    points: DataFrame,
    usable: UsableVectors,
    tables: HashTables,
    min_cosine: float,
    slice_points: int,
) -> DataFrame:
    """Return rows of a point's ``id``, a partial ``n_links`` count and a connected id ``low``."""
    table_index = explode(sequence(lit(0), lit(len(tables.masks) - 1))).alias("table")
    exploded = points.select("id", "signature", "core", table_index)
    shortlist = materialize(
        _apply_per_bucket(
            exploded,
            exploded,
            tables,
            slice_points,
            _select_candidates,
            _CANDIDATE_SCHEMA,
        )
        .groupBy("id")
        .agg(collect_set("table").alias("tables"))
        .join(points.drop("digest"), "id"),
        "short-list",
    )
    vectors = usable.rows.withColumnRenamed("vec_id", "id")
    entry_bytes = _POINT_BYTES + 4 * size("tables")
    with_vectors = lookup_join(
        vectors, shortlist, "id", "inner", "id", entry_bytes, few_match=True
    )
    entries, keys = (
        df.withColumn("table", explode("tables")).drop("tables")
        for df in (with_vectors, shortlist)
    )
    verify = partial(_verify_candidates, width=usable.width, min_cosine=min_cosine)
    return materialize(
        _apply_per_bucket(
            entries, keys, tables, slice_points, verify, _VERIFIED_SCHEMA
        ),
        "links",
    )


def _linked_points(points: DataFrame, verified_links: DataFrame) -> DataFrame:
    """Return ``digest``, ``n_links`` and ``component_id`` for points with at least one link."""
    # Safe to broadcast: at most CORE_SAMPLE_SIZE / MIN_CORE_SAMPLES rows.
    cores = broadcast(
        points.filter(col("core") != NO_CORE)
        .groupBy("core")
        .agg(F.sum("weight").alias("core_weight"), F.min("id").alias("low"))
    )
    edges = verified_links.select("id", "low").union(
        points.join(cores, "core").select("id", "low")
    )
    components = connected_components(
        edges.filter("id != low").withColumnRenamed("id", "high")
    )
    n_links = zeroifnull("n_links") + coalesce("core_weight", "weight") - 1
    return (
        points.join(cores, "core", "left")
        .join(
            verified_links.groupBy("id").agg(F.sum("n_links").alias("n_links")),
            "id",
            "left",
        )
        .join(components, "id", "left")
        .withColumns(
            {"n_links": n_links, "component_id": coalesce("component_id", "id")}
        )
        .filter(col("n_links") > 0)
        .select("digest", "n_links", "component_id")
    )


def _apply_per_bucket(
    entries: DataFrame,
    keys: DataFrame,
    tables: HashTables,
    slice_points: int,
    kernel: Callable[[pa.RecordBatch, Pairs], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``kernel`` to the ``entries`` of each bucket and their candidate pairs.

    Bucket sizes are computed from ``keys``, which has the same rows but needs no vectors. The
    entries of each core, and those without a core, are split into slices of about ``slice_points``.
    Slices of the same core are never compared.
    """
    bucket = tables.bucket(col("signature"), col("table"))
    core = col("core")
    slice_counts = materialize(
        keys.groupBy(bucket.alias("bucket"), core)
        .agg(ceil(count("*") / slice_points).cast("int").alias("n"))
        .groupBy("bucket")
        .agg(map_from_entries(collect_list(struct(core, "n"))).alias("slices"))
        .filter(map_entries("slices") != map_entries(_default_slice_counts())),
        "buckets",
    )
    bucketed = entries.withColumn("bucket", bucket)
    own_slice = _encode_slice_id(core, pmod(F.hash("id"), col("slices")[core]))
    other_slice = _encode_slice_id(col("key"), col("place"))
    cells = (
        lookup_join(
            bucketed,
            slice_counts,
            "bucket",
            spread_by="id",
            value_bytes=16 * size("slices"),
        )
        .withColumn("slices", coalesce("slices", _default_slice_counts()))
        .select(*bucketed.columns, own_slice.alias("slice"), explode("slices"))
        .filter((core == NO_CORE) | (core != col("key")))
        .withColumn("place", explode(sequence(lit(0), col("value") - 1)))
        .withColumn("low_slice", least("slice", other_slice))
        .withColumn("high_slice", greatest("slice", other_slice))
        .drop("core", "key", "value", "place")
    )
    partitioned = cells.repartition(*_CELL_KEYS).sortWithinPartitions(
        *_CELL_KEYS, "slice", "id"
    )
    return partitioned.mapInArrow(
        partial(_map_cells, tables=tables, kernel=kernel), schema
    )


def _default_slice_counts() -> Column:
    return create_map(lit(NO_CORE), lit(1))


def _encode_slice_id(core: Column, slice_index: Column) -> Column:
    return shiftleft(core.cast("bigint"), 32) + slice_index


def _map_cells(
    batches: Iterable[pa.RecordBatch], tables: HashTables, kernel: Callable
) -> Iterator[pa.RecordBatch]:
    for (_, table, low_slice, high_slice), cell_batches in iter_consecutive_groups(
        batches, _CELL_KEYS
    ):
        cell = pa.concat_batches(list(cell_batches))
        n_left = (
            None
            if low_slice == high_slice
            else int(np.searchsorted(cell["slice"], high_slice))
        )
        signatures = to_matrix(cell["signature"], SIGNATURE_WORDS).view(np.uint32)
        if len(result := kernel(cell, tables.candidates(table, signatures, n_left))):
            yield result


def _select_candidates(cell: pa.RecordBatch, candidates: Pairs) -> pa.RecordBatch:
    is_candidate = np.zeros(len(cell), bool)
    for left, right in candidates:
        is_candidate[left] = is_candidate[right] = True
    return cell.select(["id", "table"]).filter(is_candidate)


def _verify_candidates(
    cell: pa.RecordBatch, candidates: Pairs, width: int, min_cosine: float
) -> pa.RecordBatch:
    unit_vectors = _normalize_vectors(cell["embedding"], width)
    ids = cell["id"].to_numpy()
    weights = cell["weight"].to_numpy()
    n_links = np.zeros(len(cell), np.int64)
    roots = np.arange(len(cell))
    for left, right in candidates:
        if not len(left):
            continue
        cosines = unit_vectors[left[0] : left[-1] + 1] @ unit_vectors.T
        edges = np.array([left, right])[:, cosines[left - left[0], right] >= min_cosine]
        np.add.at(n_links, edges.ravel(), weights[edges[::-1]].ravel())
        roots = label_components(len(cell), roots[edges])[roots]
    return pa.record_batch({"id": ids, "n_links": n_links, "low": ids[roots]}).filter(
        n_links > 0
    )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch],
    tables: HashTables,
    centres: np.ndarray,
    min_cosine: float,
) -> Iterator[pa.RecordBatch]:
    """Yield :data:`_SIGNATURE_SCHEMA` rows for all non-zero vectors. Core ids start at 1."""
    core_cosine = math.cos(math.acos(min_cosine) / 2) + _MARGIN
    for batch in batches:
        unit_vectors = _normalize_vectors(batch["embedding"], len(tables.projections))
        core_scores = np.column_stack(
            [np.full(len(unit_vectors), core_cosine), unit_vectors @ centres.T]
        )
        words = tables.sign(unit_vectors).view(np.int32).ravel()
        columns = {
            "vec_id": batch["vec_id"],
            "digest": [
                hashlib.blake2b(vector, digest_size=16).digest()
                for vector in unit_vectors
            ],
            "signature": pa.ListArray.from_arrays(
                range(0, len(words) + 1, SIGNATURE_WORDS), words
            ),
            "core": core_scores.argmax(axis=1).astype(np.int32),
        }
        yield pa.record_batch(columns).filter(unit_vectors.any(axis=1))


def _estimate_core_centroids(
    usable: UsableVectors, min_cosine: float, seed: int
) -> np.ndarray:
    """Estimate, from a bounded sample, the unit centroids of clusters as large as a hot key.

    A cluster that the sample misses is still searched in full, only at a higher cost.
    """
    hot_key_rows = HOT_KEY_ROWS.of(usable.rows.sparkSession)
    centres = np.zeros((0, usable.width))
    if usable.n_rows < hot_key_rows:
        return centres
    sample_interval = math.ceil(usable.n_rows / CORE_SAMPLE_SIZE)
    sample = usable.rows.filter(xxhash64(lit(seed), "vec_id") % sample_interval == 0)
    sample = sample.orderBy("vec_id").limit(CORE_SAMPLE_SIZE).toArrow()
    unit_vectors = _normalize_vectors(
        sample["embedding"].combine_chunks(), usable.width
    )
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    while (sizes := adjacency.sum(axis=1)).max(initial=0) >= max(
        hot_key_rows / sample_interval, MIN_CORE_SAMPLES
    ):
        members = adjacency[sizes.argmax()].copy()
        vector_sum = unit_vectors[members].sum(axis=0)
        centres = np.vstack([centres, vector_sum / np.linalg.norm(vector_sum)])
        adjacency[members] = adjacency[:, members] = False
    return centres


def _normalize_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalise the vectors in double precision. Zero vectors stay zero."""
    matrix = to_matrix(vectors, width).astype(np.float64)
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring.
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, initial=0, keepdims=True))
    matrix = np.ldexp(matrix, -exponents)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)

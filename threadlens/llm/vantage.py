"""Find all pairs of 64-bit fingerprints within a Hamming distance using vantage-point trees.

Each internal node splits its points by their distance to a vantage point (Yianilos, 1993). By the
triangle inequality, the distances of a query and its match to the vantage point differ by at most
``radius``, so a query descends into both subtrees only when it lies near the boundary.

The top levels form a routing tree that is built from a sample and whose leaves are shards. Each
fingerprint is assigned to one home shard and replicated, flagged as a ``visitor``, to the
higher-numbered shards that its Hamming ball overlaps. A task builds the remaining subtree over a
shard's own points and streams the replicas through it. The sample affects only shard balance; the
resulting pairs are exact.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from threadlens.llm.components import EDGE_SCHEMA, contract_edges
from threadlens.support.limits import SLICE_ROWS
from threadlens.support.workers import iter_consecutive_groups, rebatch, ship_package

LEAF_POINTS = 128
VANTAGE_CANDIDATES = 8
SAMPLE_PER_SHARD = 64
# Caps the sample collected to the driver, and therefore the size of the broadcast routing tree.
MAX_SAMPLE = 2**22
# Shards are sized to keep all cores busy, within these bounds.
MIN_SHARD_POINTS, MAX_SHARD_POINTS = 2**12, 2**20
QUERY_ROWS = 2**16
ROUTED_SCHEMA = "shard bigint, visitor boolean, id bigint, fingerprint bigint"
PAIRS_SCHEMA = "low bigint, high bigint, distance int"


@dataclass(frozen=True)
class Leaf:
    """A leaf node holding point indices. Leaves are numbered depth-first, inner subtree first."""

    number: int
    members: np.ndarray


@dataclass(frozen=True)
class Fork:
    """An internal node that splits points by their Hamming distance to ``vantage``.

    Points within ``boundary`` bits go to ``inner``; the rest go to ``outer``.
    """

    vantage: np.uint64
    boundary: int
    inner: "Fork | Leaf"
    outer: "Fork | Leaf"


def build_tree(points: np.ndarray, leaf_size: int) -> Fork | Leaf:
    """Build a vantage-point tree over distinct ``points``.

    Each node splits on the candidate whose distances to the node's points have the most variance.
    """
    leaf_ids = itertools.count()

    def build_node(indices: np.ndarray) -> Fork | Leaf:
        if len(indices) <= leaf_size:
            return Leaf(next(leaf_ids), indices)
        subset = points[indices]
        candidates = subset[:: math.ceil(len(subset) / VANTAGE_CANDIDATES)]
        distances = np.bitwise_count(candidates[:, None] ^ subset)
        best = distances.var(axis=1, dtype=np.float32).argmax()
        cumulative_counts = np.cumsum(np.bincount(distances[best]))[:-1]
        boundary = int(np.abs(2 * cumulative_counts - len(subset)).argmin())
        inner = distances[best] <= boundary
        return Fork(
            candidates[best],
            boundary,
            build_node(indices[inner]),
            build_node(indices[~inner]),
        )

    return build_node(np.arange(len(points)))


def reach(
    tree: Fork | Leaf, queries: np.ndarray, radius: int
) -> Iterator[tuple[Leaf, np.ndarray]]:
    """Yield each leaf with the indices of the ``queries`` that may lie within ``radius`` of it."""
    stack = [(tree, np.arange(len(queries)))]
    while stack:
        node, query_idx = stack.pop()
        if isinstance(node, Leaf):
            yield node, query_idx
            continue
        distance = np.bitwise_count(queries[query_idx] ^ node.vantage)
        inner_idx = query_idx[distance <= node.boundary + radius]
        outer_idx = query_idx[distance > node.boundary - radius]
        stack += [
            child
            for child in ((node.outer, outer_idx), (node.inner, inner_idx))
            if len(child[1])
        ]


def find_near_pairs(
    points: DataFrame, radius: int, shard_size: int | None = None
) -> DataFrame:
    """Return each pair of ``points`` within ``radius`` bits exactly once.

    The result has the two ids, ``low`` and ``high``, and their Hamming ``distance``.

    ``points`` must be a materialized table of ``id`` and ``fingerprint`` with unique fingerprints.
    This bounds a point's neighbours by the size of its Hamming ball, however many documents are
    similar. ``shard_size`` is the target number of points per shard.
    """
    search = partial(_search_shards, radius=radius)
    return _partition_by_shard(points, radius, shard_size).mapInArrow(
        search, PAIRS_SCHEMA
    )


def find_spanning_edges(
    points: DataFrame, radius: int, shard_size: int | None = None
) -> DataFrame:
    """Return about one edge per id, with the same connected components as :func:`find_near_pairs`.

    Edges are contracted in the task that finds them, so a dense cluster's pairs are never shuffled.
    """
    block_rows = SLICE_ROWS.of(points.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return contract_edges(_search_shards(batches, radius), block_rows)

    return _partition_by_shard(points, radius, shard_size).mapInArrow(
        search, EDGE_SCHEMA
    )


def _partition_by_shard(
    points: DataFrame, radius: int, shard_size: int | None
) -> DataFrame:
    spark = points.sparkSession
    ship_package(spark)
    routing_tree = spark.sparkContext.broadcast(_build_routing_tree(points, shard_size))
    return (
        points.select("id", "fingerprint")
        .mapInArrow(
            partial(_route_batches, top=routing_tree, radius=radius), ROUTED_SCHEMA
        )
        .repartition("shard")
        .sortWithinPartitions("shard", "visitor")
    )


def _build_routing_tree(points: DataFrame, shard_size: int | None) -> Fork | Leaf:
    n_points = points.count()
    points_per_core = n_points // points.sparkSession.sparkContext.defaultParallelism
    shard_size = shard_size or min(
        max(points_per_core, MIN_SHARD_POINTS), MAX_SHARD_POINTS
    )
    sample_modulus = math.ceil(
        max(shard_size / SAMPLE_PER_SHARD, 2 * n_points / MAX_SAMPLE)
    )
    sample_df = points.filter(xxhash64("fingerprint") % sample_modulus == 0).select(
        "fingerprint"
    )
    sample = np.sort(_unsigned_fingerprints(sample_df.limit(MAX_SAMPLE).toArrow()))
    return build_tree(sample, math.ceil(shard_size / sample_modulus))


def _unsigned_fingerprints(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _route_batches(
    batches: Iterator, top: Broadcast, radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, QUERY_ROWS):
        yield from rebatch(_route_block(batch, top.value, radius), QUERY_ROWS)


def _route_block(
    batch: pa.RecordBatch, top: Fork | Leaf, radius: int
) -> Iterator[pa.RecordBatch]:
    ids = batch["id"].to_numpy()
    fingerprints = _unsigned_fingerprints(batch)
    home_shard = np.empty(len(ids), np.int64)
    for shard, home_idx in reach(top, fingerprints, 0):
        home_shard[home_idx] = shard.number
    for shard, routed_idx in reach(top, fingerprints, radius):
        # A cross-shard pair is found only in the higher-numbered shard.
        routed_idx = routed_idx[home_shard[routed_idx] <= shard.number]
        yield pa.record_batch(
            {
                "shard": np.full(len(routed_idx), shard.number),
                "visitor": home_shard[routed_idx] != shard.number,
                "id": ids[routed_idx],
                "fingerprint": fingerprints[routed_idx].view(np.int64),
            }
        )


def _search_shards(batches: Iterator, radius: int) -> Iterator[pa.RecordBatch]:
    """Yield the near pairs in a partition. Each shard's own points must precede its replicas."""
    for (_, is_replica), group in iter_consecutive_groups(
        batches, ["shard", "visitor"]
    ):
        if not is_replica:
            indexed = pa.concat_batches(list(group))
            tree = build_tree(_unsigned_fingerprints(indexed), LEAF_POINTS)
            group = [indexed]
        for batch in rebatch(group, QUERY_ROWS):
            yield from rebatch(
                _find_matches(tree, indexed, batch, radius, is_replica), QUERY_ROWS
            )


def _find_matches(
    tree: Fork | Leaf,
    indexed: pa.RecordBatch,
    batch: pa.RecordBatch,
    radius: int,
    is_replica: bool,
) -> Iterator[pa.RecordBatch]:
    points = _unsigned_fingerprints(indexed)
    point_ids = indexed["id"].to_numpy()
    queries = _unsigned_fingerprints(batch)
    query_ids = batch["id"].to_numpy()
    for leaf, candidates in reach(tree, queries, radius):
        distances = np.bitwise_count(queries[candidates, None] ^ points[leaf.members])
        matches = np.flatnonzero(distances <= radius)
        query_idx = candidates[matches // len(leaf.members)]
        point_idx = leaf.members[matches % len(leaf.members)]
        # A shard's own points are self-joined, so drop self-matches and mirrored duplicates.
        keep = is_replica | (queries[query_idx] < points[point_idx])
        if keep.any():
            pair_ids = np.sort(
                [query_ids[query_idx[keep]], point_ids[point_idx[keep]]], axis=0
            )
            distance = distances.ravel()[matches[keep]].astype(np.int32)
            yield pa.record_batch(
                {"low": pair_ids[0], "high": pair_ids[1], "distance": distance}
            )

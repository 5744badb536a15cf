"""Compute ancestor and descendant statistics for comments in reply trees of any depth.

Traversing one level per join would need one shuffle per comment in the longest chain, and
enumerating all ancestor pairs is quadratic in chain length. Instead:

1. Comments are partitioned by thread in one shuffle, sorted by time and split into slices of
   bounded size. Each task resolves the parent links within a slice, aggregating each comment's
   ancestor chain up to its ``exit``, the first ancestor id outside the slice.
2. An exit that is itself a comment is a *boundary node*. Only boundary nodes go through
   join-based pointer doubling, which takes log2(n) iterations for a chain spanning n slices.
3. Every chain is extended with the resolved chain of its boundary node.

Partitioning by thread and sorting by time only reduce the number of boundary nodes. Results are
exact regardless of which slice contains a parent.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    zeroifnull,
)

from threadlens.errors import ReplyCycleError
from threadlens.functions.comments import is_root
from threadlens.operators.cleaning import distinct_comments
from threadlens.schema import to_ddl
from threadlens.support.limits import SLICE_ROWS
from threadlens.support.scratch import LoopTable, materialize
from threadlens.support.skew import HotKeys
from threadlens.support.workers import rebatch, ship_package

# Columns required to build a forest, in addition to ``name``.
FOREST_INPUT_COLUMNS = ("parent_id", "link_id", "created_utc", "ups")

_CHAIN_FIELDS = {
    "top_name": "string",
    "depth": "bigint",
    "n_above": "bigint",
    "n_scored_above": "bigint",
    "sum_ups_above": "double",
    "max_ups_above": "double",
}
_SEGMENT_FIELDS = {
    "name": "string",
    "parent_id": "string",
    "ups": "double",
    "slice": "string",
    "exit": "string",
    "n_below": "bigint",
    **_CHAIN_FIELDS,
}
_NO_PARENT = -1


@dataclass(frozen=True)
class ReplyForest:
    """Resolved parent links for a deduplicated comments table.

    ``segments`` holds the slice-local chains. ``gates`` holds the resolved boundary nodes, or None
    if there are none.
    """

    segments: DataFrame
    gates: DataFrame | None

    @classmethod
    def of(cls, comments: DataFrame, hot: HotKeys | None = None) -> "ReplyForest":
        """Eagerly resolve all parent links. Raises :class:`ReplyCycleError` if they form a cycle."""
        spark = comments.sparkSession
        ship_package(spark)
        resolve_chains = partial(_resolve_local_chains, slice_rows=SLICE_ROWS.of(spark))
        partitioned = _partition_threads(
            comments, hot or HotKeys.find(comments, "link_id")
        )
        segments = materialize(
            partitioned.mapInArrow(resolve_chains, to_ddl(_SEGMENT_FIELDS)), "segments"
        )

        exit_counts = segments.groupBy(col("exit").alias("name")).agg(
            count("*").alias("inflow")
        )
        boundary_nodes = segments.join(exit_counts, "name").select(
            "name",
            "ups",
            "exit",
            "inflow",
            col("top_name").alias("slice_top"),
            *_CHAIN_FIELDS,
        )
        boundary_nodes = materialize(boundary_nodes, "gates")
        n_boundary = boundary_nodes.count()
        return cls(
            segments,
            _resolve_boundary_nodes(boundary_nodes, n_boundary) if n_boundary else None,
        )

    @classmethod
    def of_export(cls, raw_df: DataFrame) -> "ReplyForest":
        """Like :meth:`of`, for a table that may contain duplicate rows."""
        return cls.of(
            distinct_comments(raw_df, *FOREST_INPUT_COLUMNS),
            HotKeys.find(raw_df, "link_id"),
        )

    def chains(self) -> DataFrame:
        """Return each comment's ``name`` and ``ups`` with aggregates over its ancestors.

        ``top_name`` is the topmost reachable comment and ``n_above`` is the distance to it.
        ``depth`` is the distance to a root, or null if the chain ends at a missing parent.
        ``n_scored_above``, ``sum_ups_above`` and ``max_ups_above`` aggregate the non-null scores.
        """
        chains = (
            self.segments
            if self.gates is None
            else _extend_chains(self.segments, self.gates)
        )
        return chains.select("name", "ups", *_CHAIN_FIELDS)

    def reach(self) -> DataFrame:
        """Return ``name``, ``parent_id``, ``depth`` and the comment counts ``n_above`` and ``n_below``."""
        columns = ["name", "parent_id", "depth", "n_above", "n_below"]
        if self.gates is None:
            return self.segments.select(*columns)
        # A boundary node's descendants in other slices also count for its slice-local ancestors.
        boundary_roots = self.gates.select(col("slice_top").alias("top_name"))
        external_counts = (
            self.segments.join(boundary_roots, "top_name", "left_semi")
            .join(self.gates.select("name", "inflow"), "name", "left")
            .select("slice", "name", "parent_id", "inflow")
            .groupBy("slice")
            .applyInArrow(_propagate_external_counts, "name string, inflow bigint")
        )
        return (
            _extend_chains(self.segments, self.gates)
            .join(external_counts, "name", "left")
            .withColumn("n_below", col("n_below") + coalesce("inflow", lit(0)))
            .select(*columns)
        )


def _partition_threads(comments: DataFrame, hot: HotKeys) -> DataFrame:
    """Partition by thread and sort by time, range-partitioning hot threads across tasks."""
    sort_columns = ["link_id", "created_utc", "name"]
    links = comments.select("name", *FOREST_INPUT_COLUMNS)
    if hot.any_in("link_id"):
        maybe_hot = hot.may_be_hot("link_id")
        cold_threads = links.where(~maybe_hot).repartition("link_id")
        partitioned = cold_threads.union(
            links.where(maybe_hot).repartitionByRange(*sort_columns)
        )
    else:
        partitioned = links.repartition("link_id")
    return partitioned.sortWithinPartitions(*sort_columns).select(
        "name", "parent_id", "ups", is_root().alias("is_root")
    )


def _resolve_boundary_nodes(boundary_nodes: DataFrame, n_unresolved: int) -> DataFrame:
    """Resolve boundary node chains by pointer doubling, propagating descendant counts upwards."""
    state = LoopTable("gates")
    while n_unresolved:
        inflows = boundary_nodes.groupBy(col("exit").alias("name")).agg(
            F.sum("inflow").alias("passed")
        )
        boundary_nodes = state.advance(
            _extend_chains(boundary_nodes, boundary_nodes)
            .join(inflows, "name", "left")
            .withColumn("inflow", col("inflow") + coalesce("passed", lit(0)))
            .drop("passed")
        )
        n_remaining, example = boundary_nodes.agg(count("exit"), F.min("exit")).first()
        # In an acyclic graph, every iteration resolves at least one chain.
        if n_remaining == n_unresolved:
            raise ReplyCycleError(f"parent links form a cycle at or above {example!r}")
        n_unresolved = n_remaining
    return boundary_nodes


def _extend_chains(chains: DataFrame, boundary_nodes: DataFrame) -> DataFrame:
    """Extend each chain with its exit's chain, or terminate it if the exit is not a boundary node."""
    exit_chains = boundary_nodes.select(
        col("name").alias("exit"), struct("exit", "ups", *_CHAIN_FIELDS).alias("up")
    )
    joined = HotKeys.find(chains, "exit").join(chains, exit_chains, "exit")
    steps_to_exit = col("n_above") + 1
    return joined.withColumns(
        {
            "exit": col("up.exit"),
            "top_name": coalesce("up.top_name", "top_name"),
            "depth": coalesce("depth", steps_to_exit + col("up.depth")),
            "n_above": coalesce(steps_to_exit + col("up.n_above"), "n_above"),
            "n_scored_above": col("n_scored_above")
            + col("up.ups").isNotNull().cast("bigint")
            + zeroifnull("up.n_scored_above"),
            "sum_ups_above": col("sum_ups_above")
            + zeroifnull("up.ups")
            + zeroifnull("up.sum_ups_above"),
            "max_ups_above": greatest("max_ups_above", "up.ups", "up.max_ups_above"),
        }
    ).drop("up")


def _resolve_local_chains(
    batches: Iterable[pa.RecordBatch], slice_rows: int
) -> Iterator[pa.RecordBatch]:
    """Compute each comment's ancestor aggregates and descendant count within its slice."""
    for rows in rebatch(batches, slice_rows):
        parents = _parent_positions(rows)
        ups = rows["ups"].to_numpy(zero_copy_only=False)
        max_ups = np.where(parents == _NO_PARENT, np.nan, ups[parents])
        n_scored = (~np.isnan(max_ups)).astype(np.int64)
        sum_ups = np.nan_to_num(max_ups)
        depth = np.where(rows["is_root"].to_numpy() == 1, 0.0, np.nan)
        chain_length = np.ones(len(parents), np.int64)
        top_idx = np.arange(len(parents))
        for node_idx, ancestor_idx in _iter_ancestor_jumps(parents):
            depth[node_idx] = np.fmin(
                depth[node_idx], chain_length[node_idx] + depth[ancestor_idx]
            )
            max_ups[node_idx] = np.fmax(max_ups[node_idx], max_ups[ancestor_idx])
            top_idx[node_idx] = top_idx[ancestor_idx]
            for accumulator in (chain_length, n_scored, sum_ups):
                accumulator[node_idx] += accumulator[ancestor_idx]
        yield pa.record_batch(
            {
                "name": rows["name"],
                "parent_id": rows["parent_id"],
                "ups": rows["ups"],
                "slice": pa.repeat(rows["name"][0], len(parents)),
                "exit": rows["parent_id"].take(top_idx),
                "n_below": _sum_subtrees(parents, np.ones(len(parents), np.int64)) - 1,
                "top_name": rows["name"].take(top_idx),
                "depth": pa.array(depth, from_pandas=True).cast(pa.int64()),
                "n_above": chain_length - 1,
                "n_scored_above": n_scored,
                "sum_ups_above": sum_ups,
                "max_ups_above": pa.array(max_ups, from_pandas=True),
            }
        )


def _propagate_external_counts(rows: pa.Table) -> pa.Table:
    inflow = _sum_subtrees(
        _parent_positions(rows), rows["inflow"].fill_null(0).to_numpy()
    )
    return pa.table({"name": rows["name"], "inflow": inflow}).filter(inflow > 0)


def _parent_positions(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the index of each row's parent in ``rows``.

    Links that lead into a cycle are dropped. Their targets become boundary nodes, so the cycle is
    reported when boundary nodes are resolved.
    """
    match_idx = pc.index_in(rows["parent_id"], value_set=rows["name"], skip_nulls=True)
    parents = match_idx.fill_null(_NO_PARENT).to_numpy().astype(np.intp)
    for iteration, (node_idx, _) in enumerate(_iter_ancestor_jumps(parents)):
        if 2**iteration >= len(parents):
            parents[node_idx] = _NO_PARENT
            break
    return parents


def _iter_ancestor_jumps(
    parents: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row and ancestor indices for the rows with an ancestor at distance 1, 2, 4, ..."""
    ancestors = parents.copy()
    node_idx = np.flatnonzero(ancestors != _NO_PARENT)
    while len(node_idx):
        ancestor_idx = ancestors[node_idx]
        yield node_idx, ancestor_idx
        ancestors[node_idx] = ancestors[ancestor_idx]
        node_idx = node_idx[ancestors[node_idx] != _NO_PARENT]


def _sum_subtrees(parents: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each row's weight plus the weights of all its descendants."""
    totals = weights.copy()
    for node_idx, ancestor_idx in _iter_ancestor_jumps(parents):
        np.add.at(totals, ancestor_idx, totals[node_idx])
    return totals

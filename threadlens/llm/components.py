"""Distributed connected components for graphs of any size.

Edges are rewritten, preserving connectivity, until each component is a star rooted at its smallest
id. Each iteration contracts edges within bounded blocks, then redirects every edge to its target's
smallest parent (pointer jumping), so long chains shrink geometrically.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from threadlens.support.limits import SLICE_ROWS
from threadlens.support.scratch import LoopTable
from threadlens.support.skew import HotKeys
from threadlens.support.workers import rebatch, ship_package

EDGE_SCHEMA = "high bigint, low bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component_id`` for every node except the component roots.

    A component's root is its smallest id, which serves as the ``component_id``. ``edges`` has the
    id columns ``low`` and ``high``. It is partitioned by ``high``, so the edges to the root of a
    large star never end up in a single task.
    """
    ship_package(edges.sparkSession)
    contract = partial(contract_edges, block_rows=SLICE_ROWS.of(edges.sparkSession))
    state = LoopTable("components")
    edges = edges.select("high", "low")
    while True:
        partitioned = edges.repartition("high").distinct().sortWithinPartitions("high")
        edges = state.advance(partitioned.mapInArrow(contract, EDGE_SCHEMA))
        if _is_star_forest(edges):
            return edges.toDF("id", "component_id").distinct()
        parents = edges.groupBy(col("high").alias("low")).agg(
            F.min("low").alias("onward")
        )
        edges = (
            HotKeys.find(edges, "low")
            .join(edges, parents, "low", spread_by="high")
            .select("high", coalesce("onward", "low").alias("low"))
        )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root: either its only parent or itself."""
    endpoints = edges.select(explode(array("high", "low")).alias("id"), "low")
    has_multiple_roots = (F.min("low") < F.max("low")).alias("undecided")
    return endpoints.groupBy("id").agg(has_multiple_roots).filter("undecided").isEmpty()


def contract_edges(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Replace each block of edges with star graphs that have the same connectivity."""
    # Overlap blocks by one edge. Otherwise two edges of the same node could land in different
    # blocks in every iteration and never be merged.
    overlap = []
    for block in rebatch(batches, block_rows):
        block, overlap = pa.concat_batches([*overlap, block]), [block[-1:]]
        ids, endpoints = np.unique([block["high"], block["low"]], return_inverse=True)
        roots = label_components(len(ids), endpoints.reshape(2, -1))
        non_root = roots != np.arange(len(ids))
        yield pa.record_batch({"high": ids[non_root], "low": ids[roots[non_root]]})


def label_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component. Each column of ``edges`` is an edge."""
    roots = np.arange(n_nodes)
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return roots

"""Hard negative mining for contrastive training: (anchor, positive, negative) triples.

A negative that outscores the positive is often a mislabelled positive, and one that scores far
below it gives no training signal. Negatives are therefore selected from a score range just below
each positive's score.

Scores are exact integer inner products. Anchors and candidates are both partitioned into blocks of
bounded size, and each block pair is processed as one cogroup, so nothing is broadcast and no label
or vector becomes a hot key. Each group runs a tiled matrix multiplication and keeps only a small
top-k heap per search; the heaps are then merged across groups. One pass finds the positives and a
second finds the negatives.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    create_map,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
)

from threadlens.llm import strassen
from threadlens.llm.vectors import UsableVectors
from threadlens.support.scratch import materialize
from threadlens.support.skew import HotKeys, lookup_join
from threadlens.support.workers import ship_package, to_matrix

SCALE = 256
# Target size of an anchor or candidate block when stored as 64-bit integers.
BLOCK_BYTES = 32 * 2**20
TILE_ANCHORS = 64
TILE_CANDIDATES = 1_024
# Exclusive upper bound on the absolute value of a score.
SCORE_BOUND = 2**62
_EMPTY_SCORE = np.iinfo(np.int64).min
_RESULT_COLUMNS = ("anchor_id", "search", "found_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Per-anchor settings for hard negative mining.

    Each vector component ``x`` is quantized to ``floor(scale * x)``. A negative's score must be
    between ``low_percent`` and ``high_percent`` of its positive's score, inclusive.
    """

    n_positives: int = 5
    n_negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: int = SCALE
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the percentages must rise from 0 to at most 100")
        if min(self.n_positives, self.n_negatives) < 1:
            raise ValueError("at least one positive and one negative must be asked for")


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id`` and both scores.

    ``vectors`` must have ``vec_id``, ``embedding`` and a ``label`` of any primitive type. An
    anchor's positives are the top-scoring other rows with the same label. Each positive's negatives
    are the top-scoring rows with a different label within its score range. Ties go to the lower id.

    Rows with a null id, label or vector, or with a null or non-finite component, are ignored. Rows
    are deduplicated by id, keeping the smallest vector, and short vectors are zero-padded. A
    positive with an empty score range, such as one with a negative score, produces no rows, and
    empty input gives empty output. Other columns are read only by ``is_anchor``. Raises
    ``OverflowError`` if components are so large that a score might not fit in 63 bits.
    """
    ship_package(vectors.sparkSession)
    anchor_flag = is_anchor.eqNullSafe(True).alias("asks")
    valid_vectors = UsableVectors.of(
        vectors.select("vec_id", "embedding", "label", anchor_flag), "label", "asks"
    )
    anchors = materialize(valid_vectors.rows.filter("asks").drop("asks"), "anchors")
    grid = _Grid.of(valid_vectors, anchors.count(), config)

    full_range = _make_search_range(lit(0), lit(-SCORE_BOUND), lit(SCORE_BOUND))
    queries = anchors.withColumn("searches", array(full_range))
    positives = materialize(
        grid.best(queries, config.n_positives, same_label=True), "positives"
    )

    decimal_score = col("score").cast("decimal(19,0)")
    low = ceil(decimal_score * config.low_percent / 100)
    high = floor(decimal_score * config.high_percent / 100)
    score_ranges = (
        positives.filter(low <= high)
        .groupBy(col("anchor_id").alias("vec_id"))
        .agg(
            collect_list(_make_search_range(col("found_id"), low, high)).alias(
                "searches"
            )
        )
    )
    negatives = grid.best(
        anchors.join(score_ranges, "vec_id"), config.n_negatives, same_label=False
    )
    pair_keys = ["anchor_id", "positive_id"]
    return (
        negatives.toDF(*pair_keys, "negative_id", "negative_score", "rank")
        .join(
            positives.drop("search", "rank").toDF(*pair_keys, "positive_score"),
            pair_keys,
        )
        .select(*pair_keys, "rank", "negative_id", "positive_score", "negative_score")
    )


def build_training_examples(
    triples: DataFrame, items: DataFrame, column: str = "text"
) -> DataFrame:
    """Return ``anchor``, ``positive`` and ranked ``negatives`` per (``anchor_id``, ``positive_id``).

    Each id in ``triples`` is resolved to its ``column`` value by joining ``items`` on ``vec_id``.
    Duplicate ids resolve to their minimum value and unmatched ids to null. Empty ``triples`` give
    an empty result.
    """
    pair_keys = ["anchor_id", "positive_id"]
    ids_by_position = create_map(
        lit(-1), "anchor_id", lit(0), "positive_id", "rank", "negative_id"
    )
    roles = triples.select(
        *pair_keys, explode(ids_by_position).alias("place", "vec_id")
    )
    roles = materialize(roles.distinct(), "roles")
    referenced_ids = materialize(roles.select("vec_id").distinct(), "named")
    values = items.select("vec_id", col(column).alias("value"))
    values = lookup_join(
        values, referenced_ids, "vec_id", "inner", "value", few_match=True
    )
    values = values.groupBy("vec_id").agg(F.min("value").alias("value"))
    sorted_values = sort_array(collect_list(struct("place", "value")))["value"]
    values_col = col("found")
    return (
        HotKeys.find(roles, "vec_id")
        .join(roles, values, "vec_id", spread_by="anchor_id")
        .groupBy(*pair_keys)
        .agg(sorted_values.alias("found"))
        .select(
            *pair_keys,
            values_col[0],
            values_col[1],
            F.slice(values_col, 3, F.size(values_col)),
        )
        .toDF(*pair_keys, "anchor", "positive", "negatives")
    )


def _make_search_range(search_id: Column, low: Column, high: Column) -> Column:
    fields = {"name": search_id, "low": low, "high": high}
    return struct(
        *(value.cast("bigint").alias(field) for field, value in fields.items())
    )


@dataclass(frozen=True)
class _Grid:
    """Block partitioning for the search: the candidates and the anchor and candidate block counts."""

    candidates: DataFrame
    n_anchor_blocks: int
    n_candidate_blocks: int
    width: int
    scale: int

    @classmethod
    def of(
        cls, vectors: UsableVectors, n_anchors: int, config: MiningConfig
    ) -> "_Grid":
        rows_per_block = max(config.block_bytes // (8 * (vectors.width + 1)), 1)
        parallelism = vectors.rows.sparkSession.sparkContext.defaultParallelism
        n_anchor_blocks = max(math.ceil(n_anchors / rows_per_block), 1)
        n_candidate_blocks = max(
            math.ceil(vectors.n_rows / rows_per_block), parallelism
        )
        candidates = vectors.rows.drop("asks")
        return cls(
            candidates, n_anchor_blocks, n_candidate_blocks, vectors.width, config.scale
        )

    def best(self, anchors: DataFrame, size: int, same_label: bool) -> DataFrame:
        """Return the top ``size`` candidates, with ``rank``, for each of the anchors' ``searches``."""
        width, scale = self.width, self.scale

        def search_group(anchor_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            return _search_block_pair(
                anchor_block, candidate_block, size, same_label, width, scale
            )

        block_specs = [
            ("anchor_block", self.n_anchor_blocks),
            ("block", self.n_candidate_blocks),
        ]
        local_top_k = (
            _replicate_across_blocks(anchors, *block_specs)
            .groupBy("anchor_block", "block")
            .cogroup(
                _replicate_across_blocks(
                    self.candidates, *reversed(block_specs)
                ).groupBy("anchor_block", "block")
            )
            .applyInArrow(
                search_group, ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS)
            )
        )
        rank_window = Window.partitionBy("anchor_id", "search").orderBy(
            desc("score"), "found_id"
        )
        return local_top_k.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= size
        )


def _replicate_across_blocks(
    df: DataFrame, hash_spec: tuple[str, int], replica_spec: tuple[str, int]
) -> DataFrame:
    """Hash each row into one ``hash_spec`` block and replicate it to every ``replica_spec`` block."""
    (hash_col, n_hash_blocks), (replica_col, n_replicas) = hash_spec, replica_spec
    return df.select(
        "*",
        pmod(F.hash("vec_id"), lit(n_hash_blocks)).alias(hash_col),
        explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
    )


class TopKHeaps:
    """One min-heap per search, holding the top ``size`` candidates seen so far."""

    def __init__(self, lower_bounds: np.ndarray, upper_bounds: np.ndarray, size: int):
        self.entries: list[list[tuple[int, int]]] = [[] for _ in lower_bounds]
        # Once a search's heap is full, its lower bound is raised to the heap's minimum score.
        self._lows = lower_bounds.copy()
        self._highs = upper_bounds
        self._size = size

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Add one row of ``scores`` per search. Tied scores must be in ascending id order."""
        in_range = (scores >= self._lows[:, None]) & (scores <= self._highs[:, None])
        active_searches = np.flatnonzero(in_range.any(axis=1))
        scores = np.where(
            in_range[active_searches], scores[active_searches], _EMPTY_SCORE
        )
        rows = range(len(active_searches))
        for _ in range(self._size):
            columns = scores.argmax(axis=1)
            top_scores, scores[rows, columns] = scores[rows, columns], _EMPTY_SCORE
            candidates = np.column_stack([active_searches, top_scores, ids[columns]])[
                top_scores > _EMPTY_SCORE
            ]
            for search_idx, score, candidate_id in candidates.tolist():
                self._push(search_idx, (score, -candidate_id))

    def _push(self, search_idx: int, entry: tuple[int, int]) -> None:
        heap = self.entries[search_idx]
        if len(heap) < self._size:
            heapq.heappush(heap, entry)
        else:
            heapq.heappushpop(heap, entry)
        if len(heap) == self._size:
            self._lows[search_idx] = heap[0][0]


class _Tile(NamedTuple):
    rows: pa.Table
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def _search_block_pair(
    anchors: pa.Table,
    candidates: pa.Table,
    size: int,
    same_label: bool,
    width: int,
    scale: int,
) -> pa.Table:
    """Return the top ``size`` matches per search for one anchor block and one candidate block."""
    labels = anchors["label"].unique()
    # Sorting by label leaves most tile pairs without a positive, so their product can be skipped.
    order = ["label", "vec_id"] if same_label else ["vec_id"]
    candidate_tiles = list(
        _iter_tiles(candidates, labels, order, TILE_CANDIDATES, width, scale)
    )
    results = [np.zeros((0, len(_RESULT_COLUMNS)), np.int64)]
    for anchor_tile in _iter_tiles(anchors, labels, order, TILE_ANCHORS, width, scale):
        searches = anchor_tile.rows["searches"].combine_chunks()
        anchor_indices = searches.value_parent_indices().to_numpy()
        search_ids, lower_bounds, upper_bounds = (
            field.to_numpy() for field in searches.flatten().flatten()
        )
        heaps = TopKHeaps(lower_bounds, upper_bounds, size)
        for candidate_tile in candidate_tiles:
            eligible = (
                anchor_tile.labels[:, None] == candidate_tile.labels
            ) == same_label
            eligible &= anchor_tile.ids[:, None] != candidate_tile.ids
            if eligible.any():
                scores = strassen.inner_products(
                    anchor_tile.vectors, candidate_tile.vectors
                )
                heaps.offer(
                    np.where(eligible, scores, _EMPTY_SCORE)[anchor_indices],
                    candidate_tile.ids,
                )
        top_k_rows = [
            (anchor_id, search_id, -negated_id, score)
            for anchor_id, search_id, heap in zip(
                anchor_tile.ids[anchor_indices], search_ids, heaps.entries
            )
            for score, negated_id in heap
        ]
        results.append(np.array(top_k_rows, np.int64).reshape(-1, len(_RESULT_COLUMNS)))
    return pa.table(list(np.concatenate(results).T), _RESULT_COLUMNS)


def _iter_tiles(
    block: pa.Table,
    labels: pa.Array,
    order: list[str],
    tile_size: int,
    width: int,
    scale: int,
) -> Iterator[_Tile]:
    """Yield tiles sorted by ``order``, with quantized vectors and labels as indices into ``labels``."""
    label_indices = pc.index_in(block["label"], labels).fill_null(-1)
    block = block.drop_columns("label").append_column("label", label_indices)
    block = block.sort_by([(name, "ascending") for name in order])
    for start in range(0, len(block), tile_size):
        rows = block.slice(start, tile_size)
        vectors = to_matrix(rows["embedding"].combine_chunks(), width).astype(
            np.float64
        )
        vectors = np.floor(scale * vectors)
        if np.abs(vectors).max(initial=0) >= math.sqrt(SCORE_BOUND / max(width, 1)):
            raise OverflowError(f"scores may not fit 63 bits at the scale {scale}")
        ids = rows["vec_id"].to_numpy()
        tile_labels = rows["label"].to_numpy()
        yield _Tile(
            rows.drop_columns("embedding"), ids, tile_labels, vectors.astype(np.int64)
        )

"""Select influential authors with VoteRank (Zhang, Chen, Dong and Zhao, 2016).

An author's score is the total voting ability of the authors they reply to. Each round elects the
highest-scoring author; the winner's ability drops to 0, and each of their voters loses the inverse
of the mean degree. Abilities are stored as multiples of 1/edges, so scores and ties are exact.

Rounds are sequential, but scores never increase, so a stale score is an upper bound. One
aggregation over the full graph therefore selects a few thousand *contenders*, and rounds run on
that subset for as long as the winner outranks the best excluded author. Likewise, an aggregation
over the contenders selects a *shortlist* with few enough edges to collect to the driver. The result
is identical to recomputing all scores in every round.
"""

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate, islice

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, zeroifnull

from threadlens.operators.graphs import author_degrees
from threadlens.support.limits import ELECTION_EDGES
from threadlens.support.ordering import get_top_n
from threadlens.support.scratch import LoopTable
from threadlens.support.skew import HotKeys
from threadlens.support.small import create_small_dataframe

DEFAULT_SEATS = 1_000
CONTENDERS_PER_SEAT = 4


@dataclass(frozen=True)
class _Standing:
    author: str
    score: int
    n_voters: int

    def __lt__(self, other: "_Standing") -> bool:
        return (-self.score, self.author) < (-other.score, other.author)


def elect_authors(edges: DataFrame, max_winners: int = DEFAULT_SEATS) -> DataFrame:
    """Return the winners in order: ``election`` (1-based), ``author`` and ``score`` when elected.

    ``edges`` has one row per (``author_from``, ``author_to``) pair. It is scanned several times, so
    pass a materialized table. Ties resolve to the smallest author, and the algorithm stops early
    when no positive score remains.
    """
    n_authors, n_edges = (
        author_degrees(edges).agg(count("*"), F.sum("out_degree")).first()
    )
    votes = edges.select(
        "author_from", "author_to", lit(n_edges).cast("bigint").alias("ability")
    )
    winners = islice(
        _iter_winners(votes, max_winners * CONTENDERS_PER_SEAT, loss=n_authors),
        max_winners,
    )
    rows = [
        (rank, winner.author, winner.score / n_edges)
        for rank, winner in enumerate(winners, 1)
    ]
    return create_small_dataframe(
        edges.sparkSession, rows, "election int, author string, score double"
    )


def _iter_winners(
    votes: DataFrame, n_contenders: int, loss: int
) -> Iterator[_Standing]:
    """Yield winners until no positive score remains."""
    # Most runs finish before the votes table is updated, so detect hot voter keys lazily.
    get_hot_keys = cache(partial(HotKeys.find, votes, "author_to"))
    votes_table = LoopTable("votes")
    while True:
        contenders = _tally_votes(votes, n_contenders + 1)
        best_excluded = contenders.pop() if len(contenders) > n_contenders else None
        winners = []
        for winner in _elect_from_contenders(
            contenders, best_excluded, votes, loss, get_hot_keys
        ):
            winners.append(winner)
            yield winner
        if best_excluded is None:
            return
        votes = votes_table.advance(
            _remaining_votes(votes, winners, loss, get_hot_keys())
        )


def _elect_from_contenders(
    contenders: list[_Standing],
    best_excluded: _Standing | None,
    all_votes: DataFrame,
    loss: int,
    get_hot_keys: Callable[[], HotKeys],
) -> Iterator[_Standing]:
    """Yield winners from ``contenders`` until ``best_excluded`` could win the next round."""
    max_edges = ELECTION_EDGES.of(all_votes.sparkSession)
    if sum(contender.n_voters for contender in contenders) <= max_edges:
        yield from _elect_from_shortlist(contenders, best_excluded, all_votes, loss)
        return

    votes_table = LoopTable("contenders")
    votes = votes_table.advance(_filter_votes_for_candidates(all_votes, contenders))
    while contenders and (best_excluded is None or contenders[0] < best_excluded):
        n_shortlisted = sum(
            total <= max_edges for total in accumulate(c.n_voters for c in contenders)
        )
        excluded = [
            *contenders[n_shortlisted:],
            *([best_excluded] if best_excluded else []),
        ]
        shortlist_winners = _elect_from_shortlist(
            contenders[:n_shortlisted], min(excluded, default=None), votes, loss
        )
        winners = []
        # If the top contender has too many voters to collect, elect it on its aggregated score.
        for winner in shortlist_winners if n_shortlisted else contenders[:1]:
            winners.append(winner)
            yield winner
        votes = votes_table.advance(
            _remaining_votes(votes, winners, loss, get_hot_keys())
        )
        contenders = _tally_votes(votes, len(contenders))


def _remaining_votes(
    votes: DataFrame, winners: list[_Standing], loss: int, hot: HotKeys
) -> DataFrame:
    """Drop votes for or by ``winners``, reduce their voters' ``ability``, and keep positive votes."""
    winners_df = _broadcast_authors(votes.sparkSession, winners)
    ability_losses = (
        _filter_votes_for_candidates(votes, winners)
        .groupBy("author_to")
        .agg(F.sum(lit(loss)).alias("spent"))
    )
    active_votes = votes.join(winners_df, "author_from", "left_anti").join(
        winners_df.toDF("author_to"), "author_to", "left_anti"
    )
    return (
        hot.join(active_votes, ability_losses, "author_to", spread_by="author_from")
        .withColumn("ability", col("ability") - zeroifnull("spent"))
        .where(col("ability") > 0)
        .drop("spent")
    )


def _filter_votes_for_candidates(
    votes: DataFrame, candidates: list[_Standing]
) -> DataFrame:
    return votes.join(
        _broadcast_authors(votes.sparkSession, candidates), "author_from", "left_semi"
    )


def _tally_votes(votes: DataFrame, top_n: int) -> list[_Standing]:
    total_ability = F.sum(col("ability").cast("decimal(19)")).alias("score")
    standings = votes.groupBy("author_from").agg(total_ability, count("*"))
    rows = get_top_n(standings, [desc("score"), "author_from"], top_n).collect()
    return [_Standing(author, int(score), n_voters) for author, score, n_voters in rows]


def _elect_from_shortlist(
    shortlist: list[_Standing], runner_up: _Standing | None, votes: DataFrame, loss: int
) -> Iterator[_Standing]:
    """Yield winners from ``shortlist`` until an excluded author could win the next round."""
    if not shortlist:
        return
    local_votes = _filter_votes_for_candidates(votes, shortlist).toArrow()
    voter_names = local_votes["author_to"].unique()
    voter_index_by_row = pc.index_in(local_votes["author_to"], voter_names).to_numpy()
    ability = np.zeros(len(voter_names), dtype=object)
    ability[voter_index_by_row] = local_votes["ability"].to_pylist()
    rows_by_candidate = (
        local_votes.select(["author_from"]).to_pandas().groupby("author_from").indices
    )
    candidates = [standing.author for standing in shortlist]
    voter_index_by_author = dict(
        zip(candidates, pc.index_in(candidates, voter_names).to_pylist())
    )

    # Scores in the heap are upper bounds and are recomputed lazily when popped.
    heap = list(shortlist)
    while heap and (runner_up is None or heap[0] < runner_up):
        top_candidate = heapq.heappop(heap)
        voter_indices = voter_index_by_row[rows_by_candidate[top_candidate.author]]
        score = ability[voter_indices].sum()
        if score == top_candidate.score:
            yield top_candidate
            ability[voter_indices] = np.maximum(ability[voter_indices] - loss, 0)
            if voter_index_by_author[top_candidate.author] is not None:
                ability[voter_index_by_author[top_candidate.author]] = 0
        elif score > 0:
            heapq.heappush(
                heap, _Standing(top_candidate.author, score, top_candidate.n_voters)
            )


def _broadcast_authors(spark: SparkSession, standings: list[_Standing]) -> DataFrame:
    """Build a broadcast DataFrame of authors, with at most a few rows per requested winner."""
    authors = [(standing.author,) for standing in standings]
    return broadcast(create_small_dataframe(spark, authors, "author_from string"))

import random
from fractions import Fraction

import pytest

from tests.helpers import (
    index_by_key,
    make_comment,
    make_df,
    run_sql,
    override_spark_conf,
)
from threadlens.operators import graphs, voterank
from threadlens.operators.network import (
    AUTHOR_FEATURES,
    NETWORK_FEATURES,
    NetworkMetrics,
)
from threadlens.operators.voterank import elect_authors
from threadlens.queries import network, network_sql
from threadlens.support.limits import ELECTION_EDGES
from threadlens.support.small import create_small_dataframe


@pytest.fixture(scope="module")
def metrics(two_threads):
    return NetworkMetrics.fit(two_threads)


def test_metrics_match_hand_computed_values(metrics, two_threads):
    features_df = metrics.transform(two_threads)
    columns = (
        "n_ancestors",
        "n_descendants",
        "com_in_degree_centrality",
        "link_popularity",
    )
    metrics_by_comment = index_by_key(features_df, *columns)
    assert [metrics_by_comment[name] for name in "adhi"] == [
        (5, 1, 3 / 12, 7),
        (0, 4, 0, 7),
        (1, 1, 1 / 12, 3),
        (0, 2, 0, 3),
    ]
    assert index_by_key(
        features_df.dropDuplicates(["author"]), *AUTHOR_FEATURES, key="author"
    ) == {
        "u1": (0, 0, 2, 1.5, 0.5, 1.0, 1),
        "u2": (0, 0, 2, 1.0, 0.5, 0.5, 0),
        "u3": (0, 0, 4, 1.5, 1.0, 0.5, 1),
        "[deleted]": (0, 1, 1, 0, 0, 0, 0),
        "AutoModerator": (1, 0, 1, 0, 0, 0, 0),
    }


def test_metrics_default_to_null_for_unseen_keys_and_zero_for_unseen_authors(
    spark, metrics
):
    new_df = make_df(spark, [make_comment("new", author="[deleted]")])
    features_df = metrics.without_deleted_author().transform(new_df)
    assert index_by_key(features_df, *NETWORK_FEATURES) == {
        "new": (*[None] * 5, 0, 1, *[0] * 5, None)
    }


def test_single_author_graph_has_centrality_one(spark):
    self_reply_df = make_df(
        spark, [make_comment("a", author="u"), make_comment("b", "a", author="u")]
    )
    edges_df = graphs.author_edges(self_reply_df)
    centrality_df = graphs.with_centrality(graphs.author_degrees(edges_df), "author")
    assert centrality_df.collect() == [("u", 1, 1, 1.0, 1.0, 1.0)]


def reference_election(edges, seats):
    voting_ability = {author: Fraction(1) for edge in edges for author in edge}
    candidates, winners = set(voting_ability), []
    while candidates and len(winners) < seats:
        scores = {
            author: sum(voting_ability[dst] for src, dst in edges if src == author)
            for author in candidates
        }
        winner = max(sorted(candidates), key=scores.get)
        if not scores[winner]:
            break
        winners.append((len(winners) + 1, winner, float(scores[winner])))
        candidates.remove(winner)
        for voter in (dst for src, dst in edges if src == winner):
            voting_ability[voter] = max(
                0, voting_ability[voter] - Fraction(len(voting_ability), len(edges))
            )
        voting_ability[winner] = 0
    return winners


@pytest.mark.parametrize(
    ("n_edges", "seats", "edge_budget", "per_seat"),
    [
        pytest.param(150, 1_000, 1_000, 4, id="everyone is shortlisted"),
        pytest.param(150, 1_000, 60, 4, id="several shortlists"),
        pytest.param(150, 10, 1_000, 1, id="several sets of contenders"),
        pytest.param(150, 10, 25, 1, id="several of both"),
        pytest.param(150, 3, 1, 4, id="no leader fits the budget"),
        pytest.param(0, 5, 10, 4, id="no edges"),
    ],
)
def test_batched_voterank_matches_sequential_reference(
    spark, monkeypatch, n_edges, seats, edge_budget, per_seat
):
    monkeypatch.setattr(voterank, "CONTENDERS_PER_SEAT", per_seat)
    rng = random.Random(seats + edge_budget)
    authors = [f"u{n}" for n in range(38)] + ["𝐀", "￮"]
    edges = sorted({(rng.choice(authors), rng.choice(authors)) for _ in range(n_edges)})
    edges_df = create_small_dataframe(
        spark, edges, "author_from string, author_to string"
    )
    with override_spark_conf(spark, {ELECTION_EDGES.setting: edge_budget}):
        assert elect_authors(edges_df, seats).collect() == reference_election(
            edges, seats
        )


def test_approx_degrees_are_within_tolerance_for_high_degree_node(spark):
    edges_df = spark.range(200_000).selectExpr("-1 AS fan", "id % 50000 AS star")
    [hub] = (
        graphs.approx_degrees(edges_df, "fan", "star", "who")
        .filter("who = -1")
        .collect()
    )
    assert (hub.out_degree, hub.in_degree) == (pytest.approx(50_000, rel=0.05), 0)


def test_approx_degrees_cover_same_authors_as_exact_degrees(spark, odd_tables):
    exact_rows = run_sql(network_sql.AUTHOR_CENTRALITY, odd_tables).to_pylist()
    approx_df = network.approx_author_degrees(spark, odd_tables)
    assert index_by_key(approx_df, "out_degree", "in_degree", key="author") == {
        row["author"]: pytest.approx((row["out_degree"], row["in_degree"]), rel=0.05)
        for row in exact_rows
    }

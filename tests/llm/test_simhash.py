import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.helpers import index_by_key
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    ascii_words,
    documents,
    random_text,
    read_column_by_doc_id,
    with_conflicting_columns,
)
from threadlens.llm import queries, simhash, vantage
from threadlens.llm.components import connected_components
from threadlens.llm.simhash import drop_near_duplicates, near_duplicate_groups
from threadlens.support.small import create_small_dataframe


def reference_simhash(text):
    words = ascii_words(ascii_lower(text))
    shingles = Counter(
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    )
    hashes = [
        (xxhash.xxh64_intdigest(shingle.encode(), 42), n)
        for shingle, n in shingles.items()
    ]
    bit_counts = (
        sum(n for value, n in hashes if value >> bit & 1) for bit in range(64)
    )
    return sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > shingles.total())


def reference_components(ids, edges):
    components = {n: {n} for n in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {n: min(component) for n, component in components.items()}


def reference_groups(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return {
        n: (fingerprints[n], component_id)
        for n, component_id in reference_components(fingerprints, edges).items()
    }


def clustered_points(n_clusters, n_dense):
    """Return sorted 64-bit fingerprints forming many small clusters and one dense cluster."""
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(n_clusters)]
    points = {
        c ^ sum(1 << b for b in rng.sample(range(64), n))
        for c in centres
        for n in range(4)
    }
    points |= {rng.getrandbits(12) << 52 for _ in range(n_dense)}
    return np.array(sorted(points), np.uint64)


def test_groups_match_brute_force_on_test_corpus(spark, small_tables):
    expected = reference_groups(
        read_column_by_doc_id(small_tables, "documents", "text")
    )
    actual = queries.simhash_groups(spark, small_tables)
    assert index_by_key(actual, "fingerprint", "component_id", key="doc_id") == {
        doc_id: (f"{bits:016x}", component_id)
        for doc_id, (bits, component_id) in expected.items()
    }


@pytest.mark.usefixtures("tight_limits")
def test_groups_match_brute_force_on_edge_cases_and_many_duplicates(spark):
    original = random_text(0, 300)
    texts = (
        EDGE_CASE_TEXTS
        + [original] * 60
        + [f"{original} {random_text(n, n % 4)}" for n in range(40)]
    )
    groups = near_duplicate_groups(documents(spark, texts), shard_points=4)
    actual = index_by_key(groups, "fingerprint", "component_id", key="doc_id")
    unsigned = {
        doc_id: (bits % 2**64, component_id)
        for doc_id, (bits, component_id) in actual.items()
    }
    assert unsigned == reference_groups(dict(enumerate(texts)))


@pytest.mark.parametrize(("radius", "shard_points"), [(2, 50), (3, 700), (0, 50)])
def test_sharded_vp_trees_find_each_pair_exactly_once(spark, radius, shard_points):
    points = clustered_points(400, 600)
    points_df = create_small_dataframe(
        spark, list(enumerate(points.view(np.int64))), "id long, fingerprint long"
    )
    distances = np.bitwise_count(points[:, None] ^ points)
    expected = [
        (a, b, distances[a, b]) for a, b in np.argwhere(distances <= radius) if a < b
    ]
    assert (
        sorted(vantage.find_near_pairs(points_df, radius, shard_points).collect())
        == expected
    )


def test_triangle_inequality_prunes_most_comparisons():
    points = clustered_points(10_000, 0)
    visited_leaves = vantage.reach(
        vantage.build_tree(points, vantage.LEAF_POINTS), points, radius=2
    )
    assert (
        sum(
            len(leaf.members) * len(query_points)
            for leaf, query_points in visited_leaves
        )
        < 0.06 * len(points) ** 2
    )


@pytest.mark.usefixtures("tight_limits")
def test_connected_components_handles_chains_and_stars_across_blocks(spark):
    shuffled = random.Random(0).sample(range(100, 160), 60)
    edges = [*zip(range(99), range(1, 100)), *zip(shuffled, shuffled[1:])]
    edges += [(n, 999) for n in range(200, 300)] + [
        (-5, n) for n in range(300, 400)
    ] * 2
    edges_df = create_small_dataframe(
        spark, [sorted(edge) for edge in edges], "low long, high long"
    )
    expected = reference_components({n for edge in edges for n in edge}, edges)
    actual = index_by_key(connected_components(edges_df), "component_id", key="id")
    assert actual == {
        n: component_id for n, component_id in expected.items() if n != component_id
    }


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    texts = [
        "a b c d",
        "A B  c d",
        "twice",
        "twice",
        None,
        "",
        "no id",
        "no id",
        "alone",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[7, 3, 1, 1, 4, 5, None, None, 9])
    )
    deduplicated = drop_near_duplicates(docs)
    rows = docs.collect()
    assert deduplicated.columns == docs.columns
    assert Counter(deduplicated.collect()) == Counter(
        rows[i] for i in (1, 2, 4, 6, 7, 8)
    )


@pytest.mark.parametrize("piece_bytes", [1, 9])
def test_fingerprint_is_independent_of_chunk_size(monkeypatch, piece_bytes):
    monkeypatch.setattr(simhash, "PIECE", re.compile(rb"(?s).{1,%d}\S*" % piece_bytes))
    texts = [*EDGE_CASE_TEXTS[1:-1], *(random_text(n, n) for n in range(1, 30))]
    actual = simhash._compute_fingerprints(pa.array(texts), 3).to_pylist()
    assert [bits % 2**64 for bits in actual] == list(map(reference_simhash, texts))

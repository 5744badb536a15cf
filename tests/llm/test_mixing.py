import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, explode, lit, xxhash64

from tests.helpers import get_query_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_words,
    documents,
    read_column_by_doc_id,
    with_conflicting_columns,
)
from threadlens.llm import queries
from threadlens.llm.mixing import Level, Recipe, allocate_budgets, budget_report, mix
from threadlens.support.small import create_small_dataframe

TREE_RECIPE = Recipe(
    [Level("domain", {"a": 3, "off": 0}), Level("lang"), Level("source")], max_epochs=1
)
LEAF_SIZES = {
    "a en x": 10,
    "a en y": 100,
    "a fr x": 200,
    "b en x": 1_000,
    "off en x": 500,
}


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        pytest.param(48, [9, 9, 18, 12, 0], id="no shortage"),
        pytest.param(160, [10, 50, 60, 40, 0], id="a sibling source helps"),
        pytest.param(400, [10, 100, 190, 100, 0], id="a sibling language helps"),
        pytest.param(800, [10, 100, 200, 490, 0], id="another domain helps"),
        pytest.param(9_000, [10, 100, 200, 1_000, 0], id="everything runs out"),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark, total, budgets):
    rows = [(path.split(), tokens) for path, tokens in LEAF_SIZES.items()]
    leaves = create_small_dataframe(spark, rows, "path array<string>, tokens long")
    actual = allocate_budgets(
        leaves, replace(TREE_RECIPE, total_tokens=total)
    ).collect()
    assert {" ".join(row.path): row.budget for row in actual} == dict(
        zip(LEAF_SIZES, budgets)
    )


@pytest.mark.usefixtures("tight_limits")
def test_mix_samples_shortest_prefix_that_meets_each_leaf_budget(spark):
    sources = ["hot"] * 300 + ["small"] * 40 + [None] * 10
    docs = documents(spark, ["word " * (n % 11) for n in range(350)], source=sources)
    recipe = Recipe([Level("source")], total_tokens=1_000, max_epochs=3, seed=5)
    budgets = {None: 3 * sum(n % 11 for n in range(340, 350))}
    budgets |= dict.fromkeys(("hot", "small"), (1_000 - budgets[None] + 1) // 2)

    doc_epochs = docs.withColumn("epoch", explode(lit([0, 1, 2])))
    sort_key = recipe.ticket(xxhash64("doc_id", "text"), col("epoch"))
    expected = []
    for row in doc_epochs.orderBy("epoch", sort_key).collect():
        if budgets[row.source] > 0 or row.source is None:
            expected.append((row.doc_id, row.epoch))
            budgets[row.source] -= len(row.text.split())
    mixed = mix(docs.repartition(5), recipe)
    assert sorted(mixed.select("doc_id", "epoch").collect()) == sorted(expected)


def test_source_mixture_matches_weights_without_python_udfs_or_shuffle(
    spark, medium_tables
):
    mixture = queries.source_mixture(spark, medium_tables)
    assert not re.search(r"Python|Arrow|\bExchange", get_query_plan(mixture))
    corpus_tokens = sum(
        len(ascii_words(t))
        for t in read_column_by_doc_id(medium_tables, "documents", "text").values()
    )
    rows = mixture.toPandas()
    assert 0.8 * corpus_tokens <= rows.n_tokens.sum() < 0.92 * corpus_tokens and set(
        rows.epoch
    ) == {0, 1}
    shares = (rows.groupby("domain").n_tokens.sum() / rows.n_tokens.sum()).to_dict()
    assert shares == pytest.approx({"web": 0.5, "books": 0.25, "news": 0.25}, abs=0.04)


def test_mix_samples_edge_case_rows_and_preserves_columns(spark):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, ""]
    n = 2 * len(EDGE_CASE_TEXTS)
    docs = documents(
        spark, texts, doc_id=[None, 1] * (n // 2) + [2], lang=[None] * n + ["mute"]
    )
    docs = with_conflicting_columns(docs)
    mixed = mix(docs, Recipe([Level("lang"), Level("source")], corpus_share=2))
    assert mixed.columns == [*docs.columns, "epoch", "ticket"]
    assert Counter(mixed.drop("epoch", "ticket").collect()) == Counter(
        docs.collect()[:n] * 2
    )


@pytest.mark.usefixtures("tight_limits")
def test_budget_report_shows_reallocated_shortfall(spark):
    sources = ["large"] * 50 + [None] * 2 + ["off", "blank"]
    docs = with_conflicting_columns(
        documents(spark, ["a b c"] * 53 + [None], source=sources)
    )
    recipe = Recipe([Level("source", {"off": 0})], total_tokens=100, max_epochs=2)
    assert {row.path[0]: row[1:] for row in budget_report(docs, recipe).collect()} == {
        "large": (50, 150, 50, 88, 90),
        None: (2, 6, 50, 12, 12),
        "off": (1, 3, 0, 0, 0),
        "blank": (1, 0, 0, 0, 0),
    }
    assert budget_report(docs.limit(0), recipe).collect() == []


def test_budget_report_matches_sampled_token_counts(spark, small_tables):
    sampled_tokens = Counter()
    for row in queries.source_mixture(spark, small_tables).collect():
        sampled_tokens[row.domain, row.lang, row.source] += row.n_tokens
    report = queries.mixture_budget_report(spark, small_tables).collect()
    assert Counter({row[:3]: row.played for row in report}) == sampled_tokens
    expected_total = pytest.approx(
        0.8 * sum(row.tokens for row in report), abs=len(report) / 2
    )
    assert (
        sum(row.target for row in report) == expected_total
        and sum(row.budget for row in report) == expected_total
    )


def test_level_rejects_negative_weights():
    with pytest.raises(ValueError, match="lang"):
        Level("lang", {"en": -1})


def reference_budgets(leaf_capacities, levels, budget, parent=()):
    """Recursively split the budget by weight, capping each child at capacity and redistributing the excess."""
    if len(parent) == len(levels):
        return {parent: budget}
    level, capacities = levels[len(parent)], Counter()
    for path, capacity in leaf_capacities.items():
        if path[: len(parent)] == parent and capacity:
            capacities[path[: len(parent) + 1]] += capacity
    weights = {node: level.weights.get(node[-1], level.other) for node in capacities}
    shares = {}
    while weights:
        rate = (budget - sum(shares.values())) / sum(weights.values())
        saturated = [
            node for node in weights if capacities[node] <= rate * weights[node]
        ]
        for node in saturated or list(weights):
            shares[node] = min(capacities[node], rate * weights.pop(node))
    subtree_budgets = (
        reference_budgets(leaf_capacities, levels, share, node)
        for node, share in shares.items()
    )
    return {
        path: share for budgets in subtree_budgets for path, share in budgets.items()
    }


@pytest.mark.parametrize("corpus_share", [0.3, 1.0])
def test_budgets_match_reference_on_random_tree(spark, corpus_share):
    rng = random.Random(1)
    names = ["a", "b", "c", "d", None]
    levels = [
        Level(column, {name: rng.uniform(0.1, 5) for name in "abc"}) for column in "xyz"
    ]
    sizes = (rng.choice([0, 7, 130, 2_900, 41_000]) for _ in range(90))
    tokens = {tuple(rng.choices(names, k=3)): size for size in sizes}
    rows = [(list(path), size) for path, size in tokens.items()]
    recipe = Recipe(levels, corpus_share=corpus_share, max_epochs=1.5)
    actual = allocate_budgets(
        create_small_dataframe(spark, rows, "path array<string>, tokens long"), recipe
    ).collect()

    leaf_capacities = {path: 1.5 * size for path, size in tokens.items()}
    expected = dict.fromkeys(tokens, 0)
    expected |= reference_budgets(
        leaf_capacities, levels, corpus_share * sum(tokens.values())
    )
    assert {tuple(row.path): row.budget for row in actual} == pytest.approx(
        expected, abs=0.501
    )


@pytest.mark.usefixtures("tight_limits")
def test_budgets_match_reference_with_many_sibling_sources(spark):
    rng = random.Random(2)
    # Most sources tie on size, and the budget cutoff falls among large sources similar enough to share a bucket.
    sizes = [rng.randrange(60) for _ in range(20_000)] + [
        10**7 + 3 * n for n in range(900)
    ]
    tokens = {("en", f"site{n}"): size for n, size in enumerate(sizes)} | {
        ("fr", None): 7
    }
    levels = [Level("lang"), Level("source", {"site0": 4, "site1": 0.01})]
    recipe = Recipe(levels, total_tokens=sum(tokens.values()) - 400_000, max_epochs=1)
    rows = [(list(path), size) for path, size in tokens.items()]
    actual = allocate_budgets(
        create_small_dataframe(spark, rows, "path array<string>, tokens long"), recipe
    ).collect()

    expected = dict.fromkeys(tokens, 0) | reference_budgets(
        tokens, levels, recipe.total_tokens
    )
    assert {tuple(row.path): row.budget for row in actual} == pytest.approx(
        expected, abs=0.501
    )
    assert 100 < sum(row.budget < row.tokens for row in actual) < 800

import random
from collections import Counter

import pytest

from tests.helpers import (
    MONDAY_EPOCH_SECONDS,
    index_by_key,
    make_comment,
    make_df,
    override_spark_conf,
)
from threadlens.errors import ReplyCycleError
from threadlens.operators.ancestry import ReplyForest
from threadlens.support.limits import HOT_KEY_ROWS, SLICE_ROWS


def test_reach_across_slices_matches_naive_ancestor_traversal(spark):
    rng = random.Random(1)
    parents = {f"c{n}": f"c{n - rng.randint(1, 6)}" for n in range(200)}
    rows = [
        make_comment(name, parent, link_id=f"post{rng.randrange(3)}")
        for name, parent in parents.items()
    ]

    ancestor_counts = Counter()
    descendant_counts = Counter()
    for name, ancestor in parents.items():
        while ancestor in parents:
            ancestor_counts[name] += 1
            descendant_counts[ancestor] += 1
            ancestor = parents[ancestor]

    with override_spark_conf(spark, {SLICE_ROWS.setting: 30}):
        forest = ReplyForest.of(make_df(spark, rows))
    assert forest.gates is not None
    expected = {
        name: (ancestor_counts[name], descendant_counts[name]) for name in parents
    }
    assert index_by_key(forest.reach(), "n_above", "n_below") == expected


def test_long_reply_chain_in_hot_thread_is_resolved_across_slices(spark):
    names = [f"c{n}" for n in range(2_000)]
    edges = enumerate(zip(names, ["post", *names]))
    rows = [
        make_comment(name, parent, created_utc=MONDAY_EPOCH_SECONDS + n)
        for n, (name, parent) in edges
    ]
    with override_spark_conf(
        spark, {SLICE_ROWS.setting: 300, HOT_KEY_ROWS.setting: 100}
    ):
        forest = ReplyForest.of(make_df(spark, rows))
        assert index_by_key(forest.chains(), "depth") == {
            name: n for n, name in enumerate(names)
        }
        assert index_by_key(forest.reach(), "n_below") == {
            name: n for n, name in enumerate(names[::-1])
        }


def test_depth_stops_at_root_when_post_id_collides_with_comment_name(spark):
    rows = [
        make_comment("a"),
        make_comment("b", "a", link_id="a"),
        make_comment("c", "b", link_id="a"),
    ]
    chains_df = ReplyForest.of(make_df(spark, rows)).chains()
    assert index_by_key(chains_df, "depth", "n_above") == {
        "a": (0, 0),
        "b": (0, 1),
        "c": (1, 2),
    }


@pytest.mark.parametrize(("length", "slice_rows"), [(1, 100), (2, 100), (7, 3)])
def test_reply_cycle_raises_error(spark, length, slice_rows):
    cycle_rows = [make_comment(f"c{i}", f"c{(i + 1) % length}") for i in range(length)]
    comments_df = make_df(
        spark, [make_comment("root"), make_comment("tail", "c0"), *cycle_rows]
    )
    with override_spark_conf(spark, {SLICE_ROWS.setting: slice_rows}), pytest.raises(
        ReplyCycleError
    ):
        ReplyForest.of(comments_df)

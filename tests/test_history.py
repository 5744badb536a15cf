import random

from tests.helpers import index_by_key, make_comment, make_df
from threadlens.operators.history import (
    HISTORY_FEATURES,
    PERIOD_SECONDS,
    point_in_time_features,
)


def reference_history(comment, rows):
    prior_comments = {
        row["name"]: row for row in rows if row["created_utc"] < comment["created_utc"]
    }
    thread_timestamps = [
        row["created_utc"]
        for row in prior_comments.values()
        if row["link_id"] == comment["link_id"]
    ]
    replies = [
        (row["author"], prior_comments[row["parent_id"]]["author"])
        for row in prior_comments.values()
        if row["parent_id"] in prior_comments
    ]
    replies = [pair for pair in replies if "[deleted]" not in pair]
    reply_authors = [
        author
        for author, parent_author in replies
        if parent_author == comment["author"]
    ]
    return (
        len(thread_timestamps),
        sum(
            row["parent_id"] == comment["parent_id"] for row in prior_comments.values()
        ),
        comment["created_utc"] - min([*thread_timestamps, comment["created_utc"]]),
        len(reply_authors),
        len(set(reply_authors)),
        len(
            {
                parent_author
                for author, parent_author in replies
                if author == comment["author"]
            }
        ),
    )


def test_running_totals_carry_across_period_boundaries_and_empty_periods(spark):
    rng, rows = random.Random(0), []
    for n in range(300):
        parent = f"c{rng.choice([0, rng.randrange(n)])}" if n else "post"
        columns = {
            "link_id": rng.choice(["post", "post", f"thread{n % 7}"]),
            "author": rng.choice(["hot", "[deleted]", f"user{n % 20}"]),
            "created_utc": rng.choice([-1, 0, 1, 2, 50]) * PERIOD_SECONDS
            + rng.randint(-2, 2),
        }
        rows.append(make_comment(f"c{n}", parent, **columns))
    actual = index_by_key(
        point_in_time_features(make_df(spark, rows)), *HISTORY_FEATURES
    )
    assert actual == {row["name"]: reference_history(row, rows) for row in rows}

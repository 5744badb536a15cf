"""DuckDB reference SQL for the thread queries."""

DISTINCT_COMMENTS = "SELECT DISTINCT * FROM forum_comments"
REGULAR_AUTHOR = "author NOT IN ('[deleted]', 'AutoModerator')"


def _weekday_and_hour_sql(timestamp_expr: str) -> str:
    return f"(isodow({timestamp_expr}) - 1)::INTEGER AS weekday, hour({timestamp_expr})::INTEGER AS hour"


_CREATED_TIMESTAMP = "make_timestamp(created_utc * 1000000)"

# Common table expressions over a table `c` of distinct comments.
_PARENTS_CTE = """
parents AS (
    SELECT c.*, (c.parent_id = c.link_id)::INTEGER AS is_root,
           (p.name IS NOT NULL)::INTEGER AS parent_found, p.ups AS parent_ups,
           c.created_utc - p.created_utc AS time_since_parent,
           count(*) OVER (PARTITION BY c.parent_id) AS parent_id_count
    FROM c LEFT JOIN c p ON p.name = c.parent_id
)"""
_DEPTHS_CTE = """
depths AS (
    SELECT name, 0::BIGINT AS depth FROM c WHERE parent_id = link_id
    UNION ALL
    SELECT c.name, d.depth + 1 FROM c JOIN depths d ON c.parent_id = d.name
    WHERE c.parent_id <> c.link_id
)"""
ANCESTOR_PAIRS_CTE = """
upward AS (
    SELECT name AS reply, parent_id AS above FROM c
    UNION ALL
    SELECT u.reply, c.parent_id FROM upward u JOIN c ON c.name = u.above
)"""


def build_thread_features_sql(comments_sql: str) -> str:
    """Build the thread features query over the deduplicated comments in ``comments_sql``."""
    return f"""
WITH RECURSIVE c AS ({comments_sql}), {_PARENTS_CTE}, {_DEPTHS_CTE},
zeroed AS (
    SELECT * REPLACE (
        if(body IS NULL OR body = '[deleted]', '', body) AS body,
        if(is_root = 1 AND ups IS NOT NULL, 0, parent_ups) AS parent_ups,
        if(is_root = 1, 0, time_since_parent) AS time_since_parent
    ) FROM parents
)
SELECT name, id, parent_id, link_id, subreddit_id, subreddit, author, created_utc, ups, body,
       coalesce(parent_ups, (
           SELECT parent_ups FROM zeroed GROUP BY 1 ORDER BY count(parent_ups) DESC, 1 LIMIT 1
       )) AS parent_ups,
       coalesce(time_since_parent, (
           SELECT time_since_parent FROM zeroed
           GROUP BY 1 ORDER BY count(time_since_parent) DESC, 1 LIMIT 1
       )) AS time_since_parent,
       is_root, coalesce(depth, 0) AS depth, {_weekday_and_hour_sql(_CREATED_TIMESTAMP)},
       if(author IS NULL, NULL, row_number() OVER (PARTITION BY author ORDER BY created_utc, name))
           AS num_comments,
       (concat(author, ' ', body) ILIKE '%deleted%')::INTEGER AS deleted,
       if(author IS NULL, NULL, count(*) OVER (PARTITION BY author)) AS author_count,
       parent_id_count
FROM zeroed LEFT JOIN depths USING (name)
"""


THREAD_FEATURES = build_thread_features_sql(DISTINCT_COMMENTS)

PARENT_CONTEXT = f"""
WITH c AS ({DISTINCT_COMMENTS}), {_PARENTS_CTE}
SELECT name, is_root, parent_found, parent_ups, time_since_parent, parent_id_count FROM parents
"""

COMMENT_DEPTH = f"""
WITH RECURSIVE c AS ({DISTINCT_COMMENTS}), {_DEPTHS_CTE},
tops AS (
    SELECT name, name AS top_name FROM c WHERE parent_id NOT IN (SELECT name FROM c)
    UNION ALL
    SELECT c.name, t.top_name FROM c JOIN tops t ON c.parent_id = t.name
)
SELECT name, top_name, (depth IS NOT NULL)::INTEGER AS is_rooted, coalesce(depth, 0) AS depth
FROM tops LEFT JOIN depths USING (name)
"""

CHAIN_SCORES = f"""
WITH RECURSIVE c AS ({DISTINCT_COMMENTS}), {ANCESTOR_PAIRS_CTE}
SELECT c.name, c.ups, count(a.name) AS n_above, count(a.ups) AS n_scored_above,
       avg(a.ups) AS mean_ups_above, max(a.ups) AS max_ups_above
FROM c JOIN upward u ON u.reply = c.name LEFT JOIN c a ON a.name = u.above
GROUP BY c.name, c.ups
"""

AUTHOR_RUNNING_COUNT = (
    f"SELECT name, author, num_comments, author_count FROM ({THREAD_FEATURES})"
)

LOCAL_TIME_FEATURES = f"""
SELECT DISTINCT name, created_utc,
       {_weekday_and_hour_sql("timezone('America/New_York', to_timestamp(created_utc))")}
FROM forum_comments
"""

THREAD_SUMMARY = f"""
WITH c AS ({DISTINCT_COMMENTS}), {_PARENTS_CTE}
SELECT link_id, count(*) AS link_popularity, count(*) FILTER (is_root = 1) AS n_roots,
       count(*) FILTER (is_root = 0 AND parent_found = 0) AS n_orphans,
       count(DISTINCT author) FILTER ({REGULAR_AUTHOR}) AS n_authors,
       min(created_utc) AS first_utc, max(created_utc) AS last_utc, avg(ups) AS mean_ups,
       first(name ORDER BY ups DESC, name) FILTER (ups IS NOT NULL) AS top_name
FROM parents GROUP BY link_id
"""

AUTHOR_ACTIVITY = f"""
WITH c AS ({DISTINCT_COMMENTS})
SELECT author, (author = '[deleted]')::INTEGER AS author_is_deleted,
       (author = 'AutoModerator')::INTEGER AS author_is_moderator,
       count(*) AS author_implication, count(DISTINCT link_id) AS n_threads,
       sum((SELECT count(*) FROM c r WHERE r.parent_id = c.name))::BIGINT AS n_replies_received,
       avg(ups) AS mean_ups
FROM c WHERE author IS NOT NULL GROUP BY author
"""

SCORE_BY_POSTING_TIME = f"""
SELECT {_weekday_and_hour_sql(_CREATED_TIMESTAMP)}, count(*) AS n_comments, count(ups) AS n_labelled,
       avg(ups) AS mean_ups, median(ups) AS median_ups
FROM ({DISTINCT_COMMENTS}) GROUP BY 1, 2
"""

SCORE_BY_DEPTH = f"""
WITH RECURSIVE c AS ({DISTINCT_COMMENTS}), {_PARENTS_CTE}, {_DEPTHS_CTE}
SELECT coalesce(depth, -1) AS depth, count(*) AS n_comments, count(ups) AS n_labelled,
       avg(ups) AS mean_ups, avg(time_since_parent) AS mean_delay
FROM parents LEFT JOIN depths USING (name) GROUP BY 1
"""

SCORE_BY_THREAD_AGE = f"""
WITH aged AS (
    SELECT ups, created_utc - min(created_utc) OVER (PARTITION BY link_id) AS age
    FROM ({DISTINCT_COMMENTS})
), phases AS (SELECT unnest([0, 60, 300, 900, 3600, 14400, 43200, 86400, 604800]) AS min_age)
SELECT min_age, count(*) AS n_comments, count(ups) AS n_labelled, avg(ups) AS mean_ups
FROM aged ASOF JOIN phases ON age >= min_age GROUP BY 1
"""

POINT_IN_TIME_FEATURES = f"""
WITH comments AS MATERIALIZED ({DISTINCT_COMMENTS}),
regular AS (SELECT * FROM comments WHERE {REGULAR_AUTHOR}),
replies AS MATERIALIZED (
    SELECT r.author AS writer, p.author AS answered, greatest(r.created_utc, p.created_utc) AS known
    FROM regular r JOIN regular p ON p.name = r.parent_id
)
SELECT name,
       rank() OVER (PARTITION BY link_id ORDER BY created_utc) - 1 AS thread_comments_before,
       rank() OVER (PARTITION BY parent_id ORDER BY created_utc) - 1 AS siblings_before,
       created_utc - min(created_utc) OVER (PARTITION BY link_id) AS thread_age,
       (SELECT count(*) FROM replies
        WHERE answered = author AND known < created_utc) AS replies_received_before,
       (SELECT count(DISTINCT writer) FROM replies
        WHERE answered = author AND known < created_utc) AS in_degree_before,
       (SELECT count(DISTINCT answered) FROM replies
        WHERE writer = author AND known < created_utc) AS out_degree_before
FROM comments
"""

"""DuckDB reference SQL for the final output tables of the streaming queries."""

from threadlens.queries.loading_sql import (
    COMMENT_COLUMNS,
    INGEST_COMMENT_CSV,
    LATEST_FETCHES,
)
from threadlens.queries.network_sql import AUTHOR_REPLY_EDGES
from threadlens.queries.text_sql import TEXT_FEATURES
from threadlens.queries.threads_sql import DISTINCT_COMMENTS
from threadlens.queries.topics_sql import ASSIGN_NEAREST_CENTROID

STREAM_COMMENT_CSV = f"SELECT DISTINCT {COMMENT_COLUMNS} FROM ({INGEST_COMMENT_CSV})"

STREAM_LATEST_COMMENTS = LATEST_FETCHES

STREAM_TEXT_FEATURES = TEXT_FEATURES

STREAM_AUTHOR_ACTIVITY = f"""
SELECT author, count(*) AS author_count, min(created_utc) AS first_utc,
       max(created_utc) AS last_utc, avg(ups) AS mean_ups
FROM ({DISTINCT_COMMENTS}) WHERE author IS NOT NULL GROUP BY author
"""

STREAM_THREAD_ACTIVITY = f"""
WITH hourly AS (
    SELECT link_id, floor(created_utc / 3600)::BIGINT * 3600 AS hour_start_utc,
           count(*) AS n_comments, count(*) FILTER (parent_id = link_id) AS n_roots
    FROM ({DISTINCT_COMMENTS}) GROUP BY ALL
)
SELECT *, sum(n_comments) OVER (PARTITION BY link_id ORDER BY hour_start_utc)::BIGINT
          AS link_popularity
FROM hourly
"""

STREAM_PARENT_CONTEXT = """
SELECT DISTINCT c.name, c.parent_id, p.ups AS parent_ups,
       c.created_utc - p.created_utc AS time_since_parent
FROM forum_comments c JOIN forum_comments p ON p.name = c.parent_id
"""

STREAM_AUTHOR_EDGES = AUTHOR_REPLY_EDGES

STREAM_TOPIC_ASSIGNMENT = (
    f"SELECT * FROM ({ASSIGN_NEAREST_CENTROID}) WHERE cluster_id IS NOT NULL"
)

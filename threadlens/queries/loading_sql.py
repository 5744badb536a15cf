"""DuckDB reference SQL for the loading queries."""

from threadlens.queries.threads_sql import (
    DISTINCT_COMMENTS,
    THREAD_FEATURES,
    build_thread_features_sql,
)
from threadlens.schema import COMMENTS

COMMENT_COLUMNS = ", ".join(COMMENTS)

_VALIDATED_RECORDS = r"""
WITH records AS (
    SELECT file_id, unnest(regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\n])+')[2:]) AS record
    FROM comment_files
), fields AS (
    SELECT file_id, list_transform(
        regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda x: nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '')
    ) AS f
    FROM records
)
SELECT file_id, f, CASE
    WHEN len(f) <> 10 THEN 'field_count'
    WHEN f[1] || f[4] || f[5] || f[7] || f[10] IS NULL THEN 'missing'
    WHEN NOT regexp_full_match(f[1], '[+-]?\d+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'time'
    WHEN NOT regexp_full_match(f[2], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
         OR NOT isfinite(TRY_CAST(f[2] AS DOUBLE)) THEN 'score'
    ELSE 'none' END AS problem
FROM fields
"""

INGEST_COMMENT_CSV = f"""
SELECT file_id, f[5] AS name, f[7] AS id, f[10] AS parent_id, f[4] AS link_id,
       f[3] AS subreddit_id, f[6] AS subreddit, f[8] AS author,
       TRY_CAST(f[1] AS BIGINT) AS created_utc, TRY_CAST(f[2] AS DOUBLE) AS ups, f[9] AS body
FROM ({_VALIDATED_RECORDS}) WHERE problem = 'none'
"""

CSV_QUARANTINE_REPORT = f"""
SELECT file_id, file_name, count(problem) AS n_records,
       count(*) FILTER (problem = 'none') AS n_good,
       count(*) FILTER (problem = 'field_count') AS n_wrong_field_count,
       count(*) FILTER (problem = 'missing') AS n_missing_value,
       count(*) FILTER (problem = 'time') AS n_bad_created_utc,
       count(*) FILTER (problem = 'score') AS n_bad_ups
FROM comment_files LEFT JOIN ({_VALIDATED_RECORDS}) USING (file_id)
GROUP BY file_id, file_name
"""

VALIDATE_COMMENT_FEED = f"""
WITH conflicts AS (
    SELECT name FROM (SELECT DISTINCT {COMMENT_COLUMNS} FROM comment_feed)
    GROUP BY name HAVING count(name) > 1
), checked AS (
    SELECT fetch_id, unnest([
        CASE WHEN name IS NULL THEN 'missing_name' END,
        CASE WHEN id IS NULL THEN 'missing_id' END,
        CASE WHEN parent_id IS NULL THEN 'missing_parent_id' END,
        CASE WHEN link_id IS NULL THEN 'missing_link_id' END,
        CASE WHEN created_utc IS NULL THEN 'missing_created_utc' END,
        CASE WHEN name = parent_id THEN 'own_parent' END,
        CASE WHEN name IN (SELECT name FROM conflicts) THEN 'conflicting_name' END
    ]) AS problem, name
    FROM comment_feed
)
SELECT DISTINCT * FROM checked WHERE problem IS NOT NULL
"""

DEDUP_COMMENTS = "SELECT *, count(*) AS copies FROM forum_comments GROUP BY ALL"

SPLIT_BY_LABEL = (
    "SELECT *, if(ups IS NULL, 'test', 'train') AS split FROM forum_comments"
)

PREVIEW_COMMENTS = f"""
SELECT row_number() OVER (ORDER BY created_utc, name)::INTEGER AS row_no, *
FROM ({DISTINCT_COMMENTS}) ORDER BY row_no LIMIT 5
"""

FEATHER_ROUND_TRIP = f"""
SELECT c.*, t.is_root, t.weekday, t.hour
FROM ({DISTINCT_COMMENTS}) c JOIN ({THREAD_FEATURES}) t USING (name)
"""

LATEST_FETCHES = f"""
SELECT {COMMENT_COLUMNS}, fetch_id FROM comment_feed
WHERE name <> parent_id AND id IS NOT NULL AND link_id IS NOT NULL AND created_utc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

MERGE_COMMENT_FEED = f"""
WITH winners AS ({LATEST_FETCHES})
SELECT *, if(name IN (SELECT name FROM forum_comments), 'updated', 'inserted') AS action
FROM winners
UNION ALL
SELECT DISTINCT *, NULL, 'kept' FROM forum_comments WHERE name NOT IN (SELECT name FROM winners)
"""

SCORE_DRIFT_BY_AGE = f"""
WITH changes AS (
    SELECT DISTINCT w.name, w.ups - c.ups AS change,
           floor((epoch(f.fetched_at) - w.created_utc) / 86400)::BIGINT AS age_days
    FROM ({LATEST_FETCHES}) w
    JOIN comment_feed f USING (fetch_id)
    JOIN forum_comments c ON c.name = w.name
)
SELECT age_days, count(*) AS n_comments, count(*) FILTER (change <> 0) AS n_changed,
       avg(change) AS mean_change, avg(abs(change)) AS mean_absolute_change
FROM changes WHERE change IS NOT NULL GROUP BY age_days
"""

REFRESH_THREAD_FEATURES = f"""
WITH earlier AS ({THREAD_FEATURES}),
fresh AS ({build_thread_features_sql(f"SELECT {COMMENT_COLUMNS} FROM ({MERGE_COMMENT_FEED})")}),
unchanged AS (SELECT * FROM fresh INTERSECT SELECT * FROM earlier)
SELECT *, CASE WHEN name IN (SELECT name FROM unchanged) THEN 'same'
               WHEN name IN (SELECT name FROM earlier) THEN 'changed'
               ELSE 'new' END AS status
FROM fresh
"""

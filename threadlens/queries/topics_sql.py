"""DuckDB reference SQL for the vector queries that do not depend on random initialization."""

from threadlens.queries.text_sql import NORMALIZED_WORDS, CLEANED_TEXTS
from threadlens.queries.threads_sql import DISTINCT_COMMENTS

_SAVED_VECTORS = "SELECT DISTINCT * FROM comment_vectors WHERE embedding IS NOT NULL"

ATTACH_SAVED_VECTORS = f"""
SELECT name, embedding, (embedding IS NOT NULL)::INTEGER AS has_vector
FROM ({DISTINCT_COMMENTS}) c LEFT JOIN ({_SAVED_VECTORS}) v USING (name)
"""

EMBED_COMMENTS = f"""
WITH known AS (
    SELECT name, unnest(embedding) AS value, generate_subscripts(embedding, 1) AS axis
    FROM (SELECT name, unnest({NORMALIZED_WORDS}) AS word FROM ({CLEANED_TEXTS})) occurrences
    JOIN word_vectors USING (word)
), means AS (
    SELECT name, n_known, list(mean::FLOAT ORDER BY axis) AS embedding
    FROM (SELECT name, axis, count(*) AS n_known, avg(value) AS mean FROM known GROUP BY ALL)
    GROUP BY ALL
), zeros AS (
    SELECT list_transform(any_value(embedding), lambda x: 0::FLOAT) FROM word_vectors
)
SELECT name, coalesce(n_known, 0) AS n_known,
       coalesce(embedding, (SELECT * FROM zeros)) AS embedding
FROM ({DISTINCT_COMMENTS}) c LEFT JOIN means USING (name)
"""

BACKFILL_SAVED_VECTORS = f"""
WITH saved AS ({_SAVED_VECTORS})
SELECT *, 'saved' AS origin FROM saved
UNION ALL
SELECT name, embedding, 'encoded' FROM ({EMBED_COMMENTS}) WHERE name NOT IN (SELECT name FROM saved)
"""

ASSIGN_NEAREST_CENTROID = """
WITH options AS (
    SELECT name, embedding, (SELECT list(s) FROM start_centroids s) AS centroids
    FROM (SELECT DISTINCT * FROM comment_vectors)
), chosen AS (
    SELECT name, if(embedding IS NULL, NULL, list_min(list_transform(centroids, lambda s: {
        distance: list_sum(list_transform(embedding, lambda x, i: (x - s.centroid[i]) ** 2)),
        id: s.cluster_id
    }))) AS best
    FROM options
)
SELECT name, best.id AS cluster_id, best.distance AS squared_distance FROM chosen
"""

TOPIC_SCORE_PROFILE = f"""
WITH assigned AS (
    SELECT * FROM ({DISTINCT_COMMENTS}) c JOIN ({ASSIGN_NEAREST_CENTROID}) a USING (name)
)
SELECT cluster_id, count(name) AS n_comments, count(DISTINCT link_id) AS n_threads,
       count(ups) AS n_labelled, avg(ups) AS mean_ups,
       first(name ORDER BY squared_distance, name) AS closest_name
FROM start_centroids LEFT JOIN assigned USING (cluster_id) GROUP BY cluster_id
"""

TOPIC_TOP_WORDS = f"""
WITH occurrences AS (
    SELECT cluster_id, unnest({NORMALIZED_WORDS}) AS word
    FROM ({CLEANED_TEXTS}) t JOIN ({ASSIGN_NEAREST_CENTROID}) a USING (name)
), weighted AS (
    SELECT cluster_id, word, count(*) AS n_uses,
           count(*) * (count(*) / sum(count(*)) OVER (PARTITION BY word)) AS weight
    FROM occurrences WHERE cluster_id IS NOT NULL AND word NOT IN (SELECT word FROM stop_words)
    GROUP BY cluster_id, word
)
SELECT cluster_id,
       row_number() OVER (PARTITION BY cluster_id ORDER BY weight DESC, word)::INTEGER AS word_rank,
       word, n_uses, weight
FROM weighted QUALIFY word_rank <= 10
"""

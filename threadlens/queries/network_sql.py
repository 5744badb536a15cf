"""DuckDB reference SQL for the network queries."""

from threadlens.queries.threads_sql import (
    DISTINCT_COMMENTS,
    REGULAR_AUTHOR,
    ANCESTOR_PAIRS_CTE,
)


def _centrality_sql(
    edge_table: str, src_col: str, dst_col: str, vertex_col: str, prefix: str
) -> str:
    n_other_vertices = "nullif(count(*) OVER () - 1, 0)"
    return f"""
    SELECT *, coalesce((out_degree + in_degree) / {n_other_vertices}, 1) AS {prefix}_degree_centrality,
           coalesce(out_degree / {n_other_vertices}, 1) AS {prefix}_out_degree_centrality,
           coalesce(in_degree / {n_other_vertices}, 1) AS {prefix}_in_degree_centrality
    FROM (
        SELECT {vertex_col}, coalesce(o.n, 0) AS out_degree, coalesce(i.n, 0) AS in_degree
        FROM (SELECT {src_col} AS {vertex_col}, count(*) AS n FROM {edge_table} GROUP BY 1) o
        FULL JOIN (SELECT {dst_col} AS {vertex_col}, count(*) AS n FROM {edge_table} GROUP BY 1) i
        USING ({vertex_col})
    )"""


def graph_ctes(comments_sql: str) -> str:
    """Build a WITH clause defining the reply graph, author graph and metrics for ``comments_sql``.

    VoteRank selects one author per iteration and recomputes all votes each time.
    """
    return f"""
WITH RECURSIVE c AS ({comments_sql}), {ANCESTOR_PAIRS_CTE},
comment_centrality AS ({_centrality_sql("c", "name", "parent_id", "vertex", "com")}),
reach AS (
    SELECT vertex, (SELECT count(*) FROM upward WHERE above = vertex) AS n_ancestors,
           (SELECT count(*) FROM upward WHERE reply = vertex) AS n_descendants
    FROM comment_centrality
), edges AS MATERIALIZED (
    SELECT r.author AS author_from, p.author AS author_to, count(DISTINCT p.name) AS weight
    FROM c r JOIN c p ON r.parent_id = p.name
    WHERE r.{REGULAR_AUTHOR} AND p.{REGULAR_AUTHOR} GROUP BY 1, 2
), author_centrality AS ({_centrality_sql("edges", "author_from", "author_to", "author", "author")}),
sizes AS MATERIALIZED (
    SELECT count(*) AS n_authors, sum(out_degree)::BIGINT AS n_edges FROM author_centrality
), elections AS (
    SELECT 0 AS election, author, (SELECT n_edges FROM sizes) AS ability, false AS elected,
           NULL::BIGINT AS votes
    FROM author_centrality
    UNION ALL (
        WITH winner AS (
            SELECT author_from, sum(voter.ability)::BIGINT AS votes
            FROM edges JOIN elections voter ON voter.author = author_to
            WHERE author_from IN (SELECT author FROM elections WHERE NOT elected)
            GROUP BY 1 HAVING sum(voter.ability) > 0 ORDER BY 2 DESC, 1 LIMIT 1
        )
        SELECT election + 1, author,
               CASE WHEN w.votes IS NOT NULL THEN 0
                    WHEN author IN (SELECT author_to FROM edges JOIN winner USING (author_from))
                    THEN greatest(ability - (SELECT n_authors FROM sizes), 0)
                    ELSE ability END,
               elected OR w.votes IS NOT NULL, w.votes
        FROM elections LEFT JOIN winner w ON author = w.author_from
        WHERE election < 1000 AND EXISTS (SELECT * FROM winner)
    )
), winners AS (
    SELECT election, author, votes / (SELECT n_edges FROM sizes) AS score
    FROM elections WHERE votes IS NOT NULL
)"""


def network_features_sql(
    comments_sql: str, relation: str = "c", key_cols: str = "r.name"
) -> str:
    """Build SQL selecting ``key_cols`` from ``relation`` with metrics fitted on ``comments_sql``."""
    return f"""{graph_ctes(comments_sql)}
SELECT {key_cols}, n_ancestors, n_descendants,
       com_degree_centrality, com_out_degree_centrality, com_in_degree_centrality,
       coalesce(r.author = 'AutoModerator', false)::INTEGER AS author_is_moderator,
       coalesce(r.author = '[deleted]', false)::INTEGER AS author_is_deleted,
       (SELECT count(*) FROM c WHERE c.author = r.author) AS author_implication,
       coalesce(author_degree_centrality, 0) AS author_degree_centrality,
       coalesce(author_out_degree_centrality, 0) AS author_out_degree_centrality,
       coalesce(author_in_degree_centrality, 0) AS author_in_degree_centrality,
       (w.author IS NOT NULL)::INTEGER AS author_is_influential,
       (SELECT nullif(count(*), 0) FROM c WHERE c.link_id = r.link_id) AS link_popularity
FROM {relation} r
LEFT JOIN reach ON reach.vertex = r.name
LEFT JOIN comment_centrality v ON v.vertex = r.name
LEFT JOIN author_centrality a ON a.author = r.author
LEFT JOIN winners w ON w.author = r.author
"""


_GRAPH_CTES = graph_ctes(DISTINCT_COMMENTS)

COMMENT_CENTRALITY = f"""{_GRAPH_CTES}
SELECT vertex, in_degree, * EXCLUDE (vertex, in_degree) FROM comment_centrality
"""

COMMENT_REACH = f"{_GRAPH_CTES} SELECT * FROM reach"

AUTHOR_REPLY_EDGES = f"{_GRAPH_CTES} SELECT * FROM edges"

AUTHOR_EDGES_SORTED = f"""{_GRAPH_CTES}
SELECT row_number() OVER (ORDER BY weight, author_from, author_to) AS row_no, * FROM edges
"""

AUTHOR_CENTRALITY = f"{_GRAPH_CTES} SELECT * FROM author_centrality"

INFLUENTIAL_AUTHORS = f"{_GRAPH_CTES} SELECT * FROM winners"

NETWORK_FEATURES = network_features_sql(DISTINCT_COMMENTS)

NETWORK_FEATURES_NEW_COMMENTS = network_features_sql(
    DISTINCT_COMMENTS, "(SELECT DISTINCT * FROM comment_feed)", "r.fetch_id, r.name"
)

MISSING_PARENTS = f"""{_GRAPH_CTES}
SELECT vertex AS parent_id, in_degree AS n_replies, n_ancestors AS n_cut_off
FROM reach JOIN comment_centrality USING (vertex)
WHERE out_degree = 0 AND vertex NOT IN (SELECT link_id FROM c)
"""

AUTHOR_RECIPROCITY = f"""
WITH c AS ({DISTINCT_COMMENTS}), answers AS (
    SELECT DISTINCT r.author, p.author AS partner FROM c r JOIN c p ON r.parent_id = p.name
    WHERE r.{REGULAR_AUTHOR} AND p.{REGULAR_AUTHOR} AND r.author <> p.author
), ties AS (
    SELECT author, partner, count(*) = 2 AS mutual
    FROM (SELECT author, partner FROM answers UNION ALL SELECT partner, author FROM answers)
    GROUP BY 1, 2
)
SELECT author, count(*) AS n_partners, count(*) FILTER (mutual) AS n_mutual,
       n_mutual / n_partners AS reciprocity
FROM ties GROUP BY 1
"""

AUTHOR_FRIEND_SCORES = f"""
WITH c AS ({DISTINCT_COMMENTS}), answers AS (
    SELECT r.author, p.author AS friend FROM c r JOIN c p ON r.parent_id = p.name
    WHERE r.{REGULAR_AUTHOR} AND p.{REGULAR_AUTHOR} AND r.author <> p.author
), means AS (SELECT author, avg(ups) AS ups FROM c GROUP BY author)
SELECT t.author, own.ups AS mean_ups, count(*) AS n_friends, count(other.ups) AS n_scored_friends,
       avg(other.ups) AS friends_mean_ups, max(other.ups) AS friends_max_ups
FROM (SELECT author, friend FROM answers UNION SELECT friend, author FROM answers) t
JOIN means own ON own.author = t.author JOIN means other ON other.author = t.friend
GROUP BY 1, 2
"""

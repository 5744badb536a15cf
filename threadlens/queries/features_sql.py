"""DuckDB reference SQL for the feature and encoding queries."""

from collections.abc import Sequence

from threadlens.ml.predictors import CATEGORICAL
from threadlens.plans.features import FEATURES
from threadlens.queries.loading_sql import (
    COMMENT_COLUMNS,
    INGEST_COMMENT_CSV,
    MERGE_COMMENT_FEED,
)
from threadlens.queries.network_sql import network_features_sql
from threadlens.queries.text_sql import build_cleaned_texts_sql, build_text_features_sql
from threadlens.queries.threads_sql import (
    DISTINCT_COMMENTS,
    PARENT_CONTEXT,
    THREAD_FEATURES,
    build_thread_features_sql,
)
from threadlens.queries.topics_sql import ASSIGN_NEAREST_CENTROID

_NUMERIC_PREDICTORS = [
    name for name in ("created_utc", *FEATURES) if name not in CATEGORICAL
]

# Per-column SQL templates: `{0}` is a column of table `t`, and `fitted` holds its labelled rows.
_SCALED_TEMPLATE = """(coalesce({0}, 0) - (
    SELECT if(min(v) = max(v), min(v), avg(v)) FROM (SELECT coalesce({0}, 0) AS v FROM fitted)
)) / (
    SELECT if(min(v) = max(v), 1, stddev_pop(v)) FROM (SELECT coalesce({0}, 0) AS v FROM fitted)
)"""
_IMPUTED_TEMPLATE = "coalesce({0}, (SELECT avg({0}) FROM fitted))"
_IMPUTED_LEVELS_TEMPLATE = f"(SELECT coalesce(list_sort(list_distinct(list({_IMPUTED_TEMPLATE}))), []) FROM fitted)"
_ORDINAL_TEMPLATE = f"coalesce(list_position({_IMPUTED_LEVELS_TEMPLATE}, {_IMPUTED_TEMPLATE}) - 1, len({_IMPUTED_LEVELS_TEMPLATE}))"
_LEVELS_TEMPLATE = "(SELECT coalesce(list_sort(list_distinct(list({0}))), []) FROM fitted) AS {0}_levels"
_ONE_HOT_TEMPLATE = (
    "list_transform({0}_levels, lambda level: coalesce(level = {0}, false)::INTEGER)"
)


def _format_columns(template: str, columns: Sequence[str]) -> str:
    return ", ".join(map(template.format, columns))


def _training_ctes(source_sql: str) -> str:
    return f"WITH t AS MATERIALIZED ({source_sql}), fitted AS (SELECT * FROM t WHERE ups IS NOT NULL)"


def _with_supplied_clusters(source_sql: str) -> str:
    return f"""
    SELECT f.*, cluster_id AS clusters
    FROM ({source_sql}) f LEFT JOIN ({ASSIGN_NEAREST_CENTROID}) a USING (name)"""


def _features_sql(comments_sql: str) -> str:
    return f"""
SELECT f.* REPLACE (x.body AS body), x.* EXCLUDE (name, body), n.* EXCLUDE (name)
FROM ({build_thread_features_sql(comments_sql)}) f
JOIN ({build_text_features_sql(build_cleaned_texts_sql(comments_sql))}) x USING (name)
JOIN ({network_features_sql(comments_sql)}) n USING (name)
"""


# Both feature tables omit the last column, `clusters`, because cluster IDs are arbitrary.
FEATURES_WITHOUT_TOPICS = _features_sql(DISTINCT_COMMENTS)
CSV_FEATURES_WITHOUT_TOPICS = _features_sql(f"""
    SELECT * FROM (SELECT DISTINCT {COMMENT_COLUMNS} FROM ({INGEST_COMMENT_CSV}))
    QUALIFY count(*) OVER (PARTITION BY name) = 1
""")

FEATURE_SCORE_CORRELATION = f"""{_training_ctes(FEATURES_WITHOUT_TOPICS)},
cells AS (
    SELECT unnest({_NUMERIC_PREDICTORS}) AS feature, unnest([{_format_columns("{0}::DOUBLE", _NUMERIC_PREDICTORS)}]) AS value, ups
    FROM fitted
)
SELECT feature, count(value) AS n_values, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value,
       if(min(value) < max(value) AND min(ups) < max(ups), corr(value, ups), NULL) AS correlation
FROM (SELECT unnest({_NUMERIC_PREDICTORS}) AS feature) names
LEFT JOIN (SELECT * FROM cells WHERE value IS NOT NULL) known USING (feature)
GROUP BY feature
"""

_RAW_NUMERIC_CTES = _training_ctes(f"""
    SELECT name, ups, created_utc, hour, p.parent_ups, p.time_since_parent
    FROM ({THREAD_FEATURES}) f JOIN ({PARENT_CONTEXT}) p USING (name)
""")
_SCALED_COLUMNS = ("created_utc", "hour", "parent_ups", "time_since_parent")
_RAW_CATEGORICAL_CTES = _training_ctes(_with_supplied_clusters(THREAD_FEATURES))
_ENCODED_COLUMNS = ("is_root", "weekday", "clusters")
_RAW_PREDICTOR_CTES = _training_ctes(_with_supplied_clusters(FEATURES_WITHOUT_TOPICS))

SCALE_NUMERIC_FEATURES = f"""{_RAW_NUMERIC_CTES}
SELECT name, {_format_columns(_SCALED_TEMPLATE + " AS {0}_scaled", _SCALED_COLUMNS)} FROM t
"""

ORDINAL_ENCODE_FEATURES = f"""{_RAW_CATEGORICAL_CTES}
SELECT name, {_format_columns(_ORDINAL_TEMPLATE + "::INTEGER AS {0}_code", _ENCODED_COLUMNS)} FROM t
"""

ONE_HOT_FEATURES = f"""{_RAW_CATEGORICAL_CTES}
SELECT name, {_format_columns(_ONE_HOT_TEMPLATE + " AS {0}_block", _ENCODED_COLUMNS)}
FROM (SELECT *, {_format_columns(_LEVELS_TEMPLATE, _ENCODED_COLUMNS)} FROM t)
"""

DENSE_DESIGN_MATRIX = f"""{_RAW_PREDICTOR_CTES}
SELECT name, ups, {_format_columns(_SCALED_TEMPLATE + " AS {0}", _NUMERIC_PREDICTORS)},
       {_format_columns(_ORDINAL_TEMPLATE + "::DOUBLE AS {0}", CATEGORICAL)}
FROM t
"""

SPARSE_DESIGN_MATRIX = f"""{_RAW_PREDICTOR_CTES},
vectors AS (
    SELECT name,
           flatten([[{_format_columns("{0}::DOUBLE", _NUMERIC_PREDICTORS)}], {_format_columns(_ONE_HOT_TEMPLATE, CATEGORICAL)}]) AS cells,
           flatten([{_NUMERIC_PREDICTORS}, {_format_columns("repeat(['{0}'], len({0}_levels))", CATEGORICAL)}]) AS names
    FROM (SELECT *, {_format_columns(_LEVELS_TEMPLATE, CATEGORICAL)} FROM t)
), entries AS (
    SELECT name, unnest(range(len(cells)))::INTEGER AS slot, unnest(names) AS feature,
           unnest(cells) AS value
    FROM vectors
)
SELECT * FROM entries WHERE value <> 0
"""

PREDICTOR_SHIFT = f"""
WITH cells AS (
    FROM (
        SELECT ups IS NOT NULL AS labelled,
               {_format_columns("{0}::DOUBLE AS {0}", ("created_utc", *FEATURES[:-1]))}
        FROM ({FEATURES_WITHOUT_TOPICS})
    ) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE labelled)))
), sides AS (
    SELECT feature, value, if(labelled, value, NULL) AS a, if(labelled, NULL, value) AS b FROM cells
), compared AS (
    SELECT *, b NOT BETWEEN min(a) OVER whole AND max(a) OVER whole AS outside,
           count(a) OVER so_far / nullif(count(a) OVER whole, 0)
           - count(b) OVER so_far / nullif(count(b) OVER whole, 0) AS gap
    FROM sides
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, count(a) AS n_labelled, count(b) AS n_unlabelled, avg(a) AS mean_labelled,
       avg(b) AS mean_unlabelled, max(abs(gap)) AS ks_distance,
       sum(outside::INTEGER)::BIGINT AS n_outside
FROM compared GROUP BY feature
"""

_KNOWN_AND_NEW_COMMENTS = f"""
SELECT DISTINCT name, author, link_id, body, 0 AS is_new FROM forum_comments
UNION ALL
SELECT name, author, link_id, body, 1 FROM ({MERGE_COMMENT_FEED}) WHERE action = 'inserted'
"""

KNOWN_AND_NEW_FEATURES_WITHOUT_TOPICS = f"""
SELECT * EXCLUDE (body)
FROM (SELECT name, is_new FROM ({_KNOWN_AND_NEW_COMMENTS})) k
JOIN ({build_text_features_sql(build_cleaned_texts_sql(_KNOWN_AND_NEW_COMMENTS))}) t USING (name)
JOIN ({network_features_sql(DISTINCT_COMMENTS, f"({_KNOWN_AND_NEW_COMMENTS})")}) n USING (name)
"""

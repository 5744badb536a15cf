"""DuckDB reference SQL for the fold and baseline queries."""

from threadlens.queries.threads_sql import DISTINCT_COMMENTS

# `training` has one row per labelled comment for each fold whose training set includes it.
_FOLD_CTES = f"""
WITH c AS ({DISTINCT_COMMENTS}), folded AS (
    SELECT *, (ntile(5) OVER (ORDER BY created_utc, name) - 1)::INTEGER AS fold
    FROM c WHERE ups IS NOT NULL
), training AS (
    SELECT author, link_id, ups, unnest(list_filter(range(5), lambda n: n <> fold)) AS fold
    FROM folded
),
overall AS (SELECT fold, avg(ups) AS mean, median(ups) AS median FROM training GROUP BY ALL),
by_author AS (SELECT fold, author, avg(ups) AS author_mean FROM training GROUP BY ALL),
by_thread AS (SELECT fold, link_id, avg(ups) AS thread_mean FROM training GROUP BY ALL)
"""

CONTIGUOUS_FOLDS = f"{_FOLD_CTES} SELECT name, fold FROM folded"

BASELINE_FOLD_MAE = f"""{_FOLD_CTES}, predictions AS (
    SELECT fold, ups, unnest(['mean', 'median', 'author_mean']) AS model,
           unnest([mean, median, coalesce(author_mean, mean)]) AS predicted
    FROM folded LEFT JOIN overall USING (fold) LEFT JOIN by_author USING (fold, author)
)
SELECT model, fold, count(*) AS n_test, avg(abs(ups - predicted)) AS mae
FROM predictions GROUP BY ALL
"""

FOLD_SCORE_SUMMARY = f"""
SELECT model, count(mae) AS n_folds, min(mae) AS min_mae, quantile_cont(mae, 0.25) AS q1_mae,
       median(mae) AS median_mae, quantile_cont(mae, 0.75) AS q3_mae, max(mae) AS max_mae,
       avg(mae) AS mean_mae
FROM ({BASELINE_FOLD_MAE}) GROUP BY model
"""

AVERAGE_FOLD_PREDICTIONS = f"""{_FOLD_CTES}, predictions AS (
    SELECT id, unnest([coalesce(thread_mean, mean), coalesce(author_mean, mean)]) AS predicted
    FROM (SELECT id, author, link_id, unnest(range(5)) AS fold FROM c WHERE ups IS NULL) unlabelled
    LEFT JOIN overall USING (fold)
    LEFT JOIN by_author USING (fold, author)
    LEFT JOIN by_thread USING (fold, link_id)
)
SELECT id, if(count(predicted) = 10, avg(predicted), NULL) AS predicted FROM predictions GROUP BY id
"""

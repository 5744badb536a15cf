"""Check that each deterministic query returns the same rows as its DuckDB reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.helpers import (
    LOW_LIMIT_OVERRIDES,
    assert_matches_sql,
    get_query_plan,
    override_spark_conf,
)
from threadlens.cli import get_queries_by_name

# Together, these queries cover every code path affected by hot keys or slice size limits.
SKEW_SENSITIVE_QUERIES = (
    "network_features_new_comments",
    "thread_features",
    "chain_scores",
    "point_in_time_features",
    "score_by_depth",
    "score_by_thread_age",
    "ingest_comment_csv",
    "validate_comment_feed",
    "text_features_full",
    "embed_comments",
    "author_edges_sorted",
    "baseline_fold_mae",
    "average_fold_predictions",
)
MAIN_FEATURES = (
    "ingest_comment_csv",
    "text_features_full",
    "embed_comments",
    "network_features",
)


def get_queries_with_sql():
    """Yield ``(name, (query, sql))`` for queries with a matching constant in their ``_sql`` module."""
    for name, query in get_queries_by_name().items():
        sql_module = import_module(f"{query.__module__}_sql")
        if hasattr(sql_module, name.upper()):
            yield name, (query, getattr(sql_module, name.upper()))


QUERIES_WITH_SQL = dict(get_queries_with_sql())


def check_query(spark, name, folder):
    query, reference_sql = QUERIES_WITH_SQL[name]
    result_df = query(spark, folder)
    assert_matches_sql(result_df, reference_sql, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result_df)
    )


def check_queries_concurrently(request, spark, folder):
    """Return a future, keyed by query name, for each selected test using the requesting fixture.

    A single query on small tables leaves most cores idle, so the checks run concurrently.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(check_query, spark, name, folder) for name in query_names
        }


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, odd_tables):
    return check_queries_concurrently(request, spark, odd_tables)


@pytest.fixture(scope="module")
def with_tight_limits(request, spark, odd_tables):
    with override_spark_conf(spark, LOW_LIMIT_OVERRIDES):
        return check_queries_concurrently(request, spark, odd_tables)


@pytest.fixture(scope="module")
def on_small_tables(request, spark, small_tables):
    return check_queries_concurrently(request, spark, small_tables)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_skewed_and_dirty_tables(on_odd_tables, name):
    on_odd_tables[name].result()


@pytest.mark.parametrize("name", SKEW_SENSITIVE_QUERIES)
def test_matches_sql_with_hot_key_splitting(with_tight_limits, name):
    with_tight_limits[name].result()


@pytest.mark.parametrize("name", MAIN_FEATURES)
def test_matches_sql_on_small_tables(on_small_tables, name):
    on_small_tables[name].result()


def test_supports_timezone_aware_fetch_timestamps(spark, odd_tables):
    with override_spark_conf(
        spark, {"spark.sql.parquet.inferTimestampNTZ.enabled": False}
    ):
        check_query(spark, "score_drift_by_age", odd_tables)

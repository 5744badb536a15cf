import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_same_rows,
    make_comment,
    make_df,
    get_query_plan,
    override_spark_conf,
)
from threadlens import schema
from threadlens.errors import CommentKeyError
from threadlens.operators.cleaning import validate_comments
from threadlens.operators.network import NetworkMetrics
from threadlens.operators.threads import find_hot_comment_keys, build_thread_context
from threadlens.plans.features import (
    build_comment_features,
    get_feature_table,
    write_features,
)
from threadlens.sources.csv_files import QUARANTINED
from threadlens.sources.tables import (
    VersionedTable,
    bucketed_parquet,
    partitioned_parquet,
)
from threadlens.support.scratch import materialize


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def get_shuffled_columns(df):
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(df)
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def test_body_is_not_shuffled_between_validation_and_feature_write(
    spark, two_threads, tmp_path
):
    features_df = build_comment_features(validate_comments(two_threads))
    topics_df = two_threads.selectExpr("name", "1 AS clusters")
    output_df = features_df.join(topics_df, "name", "left").repartition(8, "name")
    assert {"depth", "clusters"} <= get_shuffled_columns(output_df)
    assert "body" not in get_shuffled_columns(output_df)

    write_features(features_df, topics_df, str(tmp_path))
    scored_df = (
        get_feature_table(spark, str(tmp_path))
        .read()
        .join(topics_df.toDF("name", "score"), "name")
    )
    assert (
        get_shuffled_columns(scored_df) == {"name", "score"} and scored_df.count() == 10
    )


def test_lookups_do_not_shuffle_unrelated_join_keys(two_threads, monkeypatch):
    monkeypatch.setattr("threadlens.operators.threads.materialize", lambda df, _: df)
    context_df = build_thread_context(two_threads, find_hot_comment_keys(two_threads))
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_query_plan(context_df)
    )
    assert exchange_inputs and not any(
        "author#" in columns and "parent_id#" in columns for columns in exchange_inputs
    )


def test_tables_are_written_with_zstd_compression(spark, two_threads, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), file_format=partitioned_parquet("link_id")
    )
    stored_df = table.replace(two_threads)
    for df in (
        stored_df,
        materialize(two_threads, "plain"),
        validate_comments(two_threads),
    ):
        footers = map(pq.read_metadata, df.inputFiles())
        codecs = {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }
        assert codecs == {"ZSTD"}


def test_saved_comment_metrics_are_joined_without_shuffling_on_name(
    spark, two_threads, tmp_path
):
    comments_df = validate_comments(two_threads)
    fitted_metrics = NetworkMetrics.fit(comments_df)
    fitted_metrics.save(str(tmp_path))
    result_df = NetworkMetrics.load(spark, str(tmp_path)).transform(comments_df)
    assert set(re.findall(r"hashpartitioning\((\w+)", get_query_plan(result_df))) == {
        "author",
        "link_id",
    }
    assert_same_rows(result_df, fitted_metrics.transform(two_threads))


@pytest.mark.parametrize("n_rows", [0, 100])
def test_bucketed_table_survives_config_change_and_leaves_no_catalog_entries(
    spark, tmp_path, n_rows
):
    df = spark.range(n_rows).selectExpr(
        "string(id) AS name", "array(id) AS `odd, {name}`"
    )
    table = VersionedTable(
        spark, f"{tmp_path}/it's a table", file_format=bucketed_parquet("name")
    )
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": 3}):
        table.replace(df)
    joined_df = table.read().join(df.toDF("name", "other"), "name")
    assert_same_rows(joined_df, [(str(n), [n], [n]) for n in range(n_rows)])
    assert_same_rows(VersionedTable(spark, table.versions.path).read(), df)
    assert not spark.catalog.listTables(pattern="threadlens*")


def test_rows_differing_only_in_null_position_raise_key_conflict(spark):
    with pytest.raises(CommentKeyError):
        validate_comments(
            make_df(
                spark, [make_comment("a", subreddit="x"), make_comment("a", author="x")]
            )
        )


def make_feed_df(spark, day, bodies):
    fetch_metadata = {"fetched_at": datetime(2024, 2, day)}
    rows = [
        make_comment(name, body=body, fetch_id=100 * day + index, **fetch_metadata)
        for index, (name, body) in enumerate(bodies.items())
    ]
    return make_df(spark, rows, schema.FEED)

import re

import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    index_by_key,
    make_comment,
    make_df,
    get_query_plan,
    override_spark_conf,
)
from threadlens import schema
from threadlens.cli import main
from threadlens.errors import ReplyCycleError
from threadlens.plans.features import (
    FEATURES,
    FeatureOptions,
    build_feature_table,
    build_comment_features,
)
from threadlens.queries import features, features_sql
from threadlens.sources.feather import FEATHER
from threadlens.sources.tables import VersionedTable


def test_builds_feature_table_from_saved_vectors(spark, odd_tables):
    features_df = features.build_feature_table(spark, odd_tables)
    assert (
        features_df.columns == [*schema.COMMENTS, *FEATURES]
        and len(features_df.columns) == 53
    )
    assert_matches_sql(
        features_df.drop("clusters"), features_sql.FEATURES_WITHOUT_TOPICS, odd_tables
    )
    assert set(index_by_key(features_df, "clusters").values()) == {None, *range(10)}


def test_builds_feature_table_from_csv_files(spark, odd_tables):
    features_df = features.csv_to_feature_table(spark, odd_tables)
    assert_matches_sql(
        features_df.drop("clusters"),
        features_sql.CSV_FEATURES_WITHOUT_TOPICS,
        odd_tables,
    )
    topic_by_body = index_by_key(
        features_df.select("body", "clusters").distinct(), "clusters", key="body"
    )
    assert set(topic_by_body.values()) == set(range(10))


def test_feature_options_are_applied(spark, two_threads):
    lexicon_rows = [{"word": "fine", "polarity": 0.5, "subjectivity": 1.0}]
    lexicon_df = make_df(spark, lexicon_rows, schema.SENTIMENT_LEXICON)
    options = FeatureOptions(
        {"fine"}, "Asia/Tokyo", influential_seats=1, sentiment_lexicon=lexicon_df
    )
    columns = ("stopword_count", "hour", "author_is_influential", "polarity")
    actual = index_by_key(build_comment_features(two_threads, options), *columns)
    assert (actual["a"], actual["j"]) == ((0, 9, 0, 0.0), (1, 9, 1, 0.5))


def test_final_join_shuffles_each_of_three_inputs_once(spark, two_threads):
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_query_plan(build_comment_features(two_threads)).split(
            "===== Subqueries"
        )[0]
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["name"] * 3


def test_reply_cycle_fails_job_before_table_is_written(spark, tmp_path):
    cycle_df = make_df(spark, [make_comment("a", "b"), make_comment("b", "a")])
    with pytest.raises(ReplyCycleError):
        build_feature_table(cycle_df, make_df(spark, [], schema.VECTORS), str(tmp_path))
    assert not VersionedTable(spark, str(tmp_path / "features")).exists()


def test_cli_builds_and_exports_features_with_custom_encoder(
    spark, odd_tables, tmp_path
):
    comments_path = f"{odd_tables}/forum_comments.parquet"
    command = [
        "features",
        "--comments",
        comments_path,
        "--feather",
        "--output",
        str(tmp_path),
    ]
    main([*command, "--encoder", "tests.stand_ins:HashedWordsModel"])
    exported_df = VersionedTable(
        spark, str(tmp_path / "feather"), file_format=FEATHER
    ).read()
    assert_same_rows(
        exported_df, VersionedTable(spark, str(tmp_path / "features")).read()
    )
    assert exported_df.filter("clusters IS NULL").isEmpty()

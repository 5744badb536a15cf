from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit, nullif, when

from tests.helpers import LOW_LIMIT_OVERRIDES, get_query_plan, override_spark_conf
from threadlens.support.limits import BROADCAST_BYTES
from threadlens.support.sieve import PAGE_BYTES, KeySieve
from threadlens.support.skew import lookup_join


@pytest.mark.parametrize(("max_bytes", "share"), [(10**6, 0.02), (15_000, 0.2)])
def test_no_false_negatives_and_few_false_positives_within_size_limit(
    spark, max_bytes, share
):
    keys_df = spark.range(0, 200_000, 10).select(col("id").cast("int"))
    key_filter = KeySieve.of(keys_df, "id", 20_000, max_bytes)
    candidate_ids, rejected_ids = (
        df.toPandas().id for df in key_filter.split(spark.range(200_000))
    )
    assert (candidate_ids % 10 == 0).sum() == 20_000 and len(candidate_ids) + len(
        rejected_ids
    ) == 200_000
    assert len(candidate_ids) - 20_000 < share * 180_000
    assert key_filter.pages.count() * PAGE_BYTES <= max_bytes


def test_filter_is_skipped_when_false_positive_rate_is_too_high(spark):
    assert KeySieve.of(spark.range(20_000), "id", 20_000, max_bytes=10_000) is None


@pytest.mark.parametrize("how", ["left", "inner"])
def test_prefiltered_lookup_join_matches_plain_join(spark, how):
    id_col = col("id")
    # A third of the rows share one matching hot key, some keys are null, and every row is duplicated.
    join_key = when(id_col % 3 == 0, 70).when(id_col % 50 != 1, id_col)
    left_df = spark.range(3_000).select(
        id_col.alias("a.b"), join_key.alias("key"), id_col.alias("page")
    )
    left_df = left_df.withColumn("words", explode(lit([0, 0])))
    lookup_df = spark.range(0, 4_000, 7).select(
        nullif(id_col, lit(0)).alias("key"), -id_col
    )
    with override_spark_conf(
        spark, {**LOW_LIMIT_OVERRIDES, BROADCAST_BYTES.setting: 5_000}
    ):
        actual_df = lookup_join(
            left_df, lookup_df, "key", how, spread_by="page", few_match=True
        )
        plan = get_query_plan(actual_df)
        expected_df = left_df.join(lookup_df, "key", how)
        assert actual_df.columns == expected_df.columns
        assert Counter(actual_df.collect()) == Counter(expected_df.collect())
    assert "BroadcastHashJoin" in plan and ("Union" in plan) == (how == "left")

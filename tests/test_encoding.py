import math
import re

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import SparseVector

from tests.helpers import index_by_key, get_query_plan
from threadlens.ml import encoding
from threadlens.ml.predictors import Predictors
from threadlens.support.small import create_small_dataframe

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_METHOD_BYTES = 8_000


def values(spark, *xs):
    return create_small_dataframe(spark, list(enumerate(xs)), "name int, x double")


def encoded(encoder_cls, train_df, df):
    return [row[-1] for row in encoder_cls(["x"]).fit(train_df).transform(df).collect()]


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([1, 3], [-2, 3]),
        ([None, 4], [-1, 1.5]),
        ([0.1] * 3, [-0.1, 4.9]),
        ([], [None, None]),
    ],
)
def test_standardization(spark, training, expected):
    df = values(spark, None, 5)
    assert encoded(encoding.Standardizer, values(spark, *training), df) == expected


@pytest.mark.parametrize(
    ("training", "expected"),
    [([10, 2], [0, 1, 2, 2]), ([10, 2, None], [0, 2, 3, 1]), ([None], [0, 0, 0, 0])],
)
def test_ordinal_encoding(spark, training, expected):
    df = values(spark, 2, 10, 5, None)
    assert encoded(encoding.OrdinalEncoder, values(spark, *training), df) == expected


def test_one_hot_encoding(spark):
    df = values(spark, 2, 10, 5, None)
    expected = [[1, 0], [0, 1], [0, 0], [0, 0]]
    assert (
        encoded(encoding.OneHotArrayEncoder, values(spark, 10, 2, None), df) == expected
    )
    assert encoded(encoding.OneHotArrayEncoder, values(spark), df) == [[]] * 4


def test_high_cardinality_pipeline_codegen_stays_within_jit_limit(spark, capsys):
    df = spark.range(200).selectExpr("id AS name", "nullif(id, 0) AS kind")
    pipeline_model = encoding.build_sparse_pipeline(Predictors(["name"], ["kind"])).fit(
        df
    )
    vectors_df = pipeline_model.transform(df).select("name", "features")
    vectors_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_METHOD_BYTES
    actual = index_by_key(vectors_df, "features")
    assert actual[0] == SparseVector(200, {}) and actual[150] == SparseVector(
        200, {0: 150, 150: 1}
    )


def test_predictors_exclude_id_text_and_target_columns(two_threads):
    df = two_threads.selectExpr(
        "*", "1 AS weekday", "2.5 AS own_feature", "'x' AS note"
    )
    assert Predictors.of(df) == (["created_utc", "own_feature"], ["weekday"])


def test_saved_pipeline_produces_same_vectors(spark, tmp_path):
    df = values(spark, 1, 3).selectExpr("*", "name * 9 AS kind")
    encoding.build_dense_pipeline(Predictors(["x"], ["kind"])).fit(df).save(
        str(tmp_path / "design")
    )
    vectors = index_by_key(
        PipelineModel.load(str(tmp_path / "design")).transform(df), "features"
    )
    assert [list(vectors[n]) for n in (0, 1)] == [[-1, 0], [1, 1]]


def test_sparse_pipeline_stores_only_nonzero_values(spark):
    df = values(spark, *range(8)).selectExpr("*", "name AS kind")
    pipeline_model = encoding.build_sparse_pipeline(Predictors(["x"], ["kind"])).fit(df)
    vector = index_by_key(encoding.with_sparse_vectors(pipeline_model, df), "features")[
        3
    ]
    assert isinstance(vector, SparseVector)
    assert vector == SparseVector(9, {0: 3, 4: 1})


def test_row_without_zeros_still_yields_sparse_vector(spark):
    df = values(spark, 0.1).selectExpr("*", "name AS kind")
    pipeline_model = encoding.build_sparse_pipeline(Predictors(["x"], ["kind"])).fit(df)
    vector = encoding.with_sparse_vectors(pipeline_model, df).first().features
    assert isinstance(vector, SparseVector) and list(vector.values) == [0.1, 1]


@pytest.mark.parametrize("width", [1, 4, 61])
def test_dense_rows_of_any_width_convert_to_sparse_without_json_round_trip(
    spark, width
):
    feature_values = {f"x{n}": (n + 1) / 7 for n in range(width)}
    df = spark.range(1).selectExpr(
        *(f"{value}D AS {name}" for name, value in feature_values.items())
    )
    pipeline_model = encoding.build_sparse_pipeline(
        Predictors(list(feature_values), [])
    ).fit(df)
    vectors_df = encoding.with_sparse_vectors(pipeline_model, df)
    vector = vectors_df.first().features
    assert isinstance(vector, SparseVector) and list(vector.toArray()) == list(
        feature_values.values()
    )
    assert "json" not in get_query_plan(vectors_df).lower()
    assert encoding.with_sparse_vectors(pipeline_model, df.limit(0)).isEmpty()

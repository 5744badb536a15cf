"""Spark ML stages to impute, scale and encode predictors, plus dense and sparse feature pipelines.

Fit the stages on training data; the fitted models can transform any data and be saved and loaded.
Each stage names its output column by appending a suffix to the input column name. Expressions are
SQL strings because building hundreds of them from Column objects takes seconds per fold.
"""

from collections.abc import Sequence
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    concat,
    expr,
    lit,
    posexplode,
    stddev_pop,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from threadlens.ml.predictors import Predictors
from threadlens.support.small import collect_at_most
from threadlens.support.workers import ship_package, to_matrix

MAX_LEVELS = 10_000
FEATURE_ARRAY = "feature_array"


class _ColumnStage(HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, columns: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=list(columns))


class _ColumnModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    suffix: str
    statistics = Param(
        Params._dummy(), "statistics", "what was fitted, by input column"
    )

    def __init__(self, column_stats: dict[str, Any] | None = None):
        super().__init__()
        self._set(statistics=column_stats or {})

    def fitted(self) -> dict[str, Any]:
        """Return the fitted statistics, keyed by input column."""
        return self.getOrDefault(self.statistics)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded = [
            f"{self._encode(_as_double(name), **statistics)} AS {_quote_identifier(name + self.suffix)}"
            for name, statistics in self.fitted().items()
        ]
        return dataset.selectExpr("*", *encoded)

    def _encode(self, value: str, **statistics: Any) -> str:
        raise NotImplementedError


class StandardizerModel(_ColumnModel):
    """Fills nulls with 0, then subtracts the mean and divides by the standard deviation."""

    suffix = "_scaled"

    def _encode(self, value: str, mean: float | None, deviation: float) -> str:
        return f"(coalesce({value}, 0) - {_double_literal(mean)}) / {_double_literal(deviation)}"


class Standardizer(_ColumnStage, Estimator):
    """Fits means and population standard deviations. Constant columns are centred to exactly 0."""

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        names = self.getInputCols()
        column_stats = {name: {"mean": None, "deviation": 1.0} for name in names}
        stats_df = (
            _unpivot(dataset, names)
            .fillna(0, ["value"])
            .groupBy("column")
            .agg(F.min("value"), F.max("value"), avg("value"), stddev_pop("value"))
        )
        for col_idx, min_value, max_value, mean, stddev in stats_df.collect():
            if min_value == max_value:
                mean, stddev = min_value, 1.0
            column_stats[names[col_idx]] = {"mean": mean, "deviation": stddev}
        return StandardizerModel(column_stats)


class OrdinalEncoderModel(_ColumnModel):
    """Imputes nulls with the mean, then encodes each value as the index of its level.

    Unseen values are encoded as the number of levels.
    """

    suffix = "_code"

    def _encode(self, value: str, mean: float | None, levels: list[float]) -> str:
        position = f"array_position({_array_literal(levels)}, coalesce({value}, {_double_literal(mean)}))"
        return f"int(if({position} > 0, {position} - 1, {len(levels)}))"


class OrdinalEncoder(_ColumnStage, Estimator):
    """Fits means and sorted levels. If a column has nulls, the imputed mean is also a level."""

    def _fit(self, dataset: DataFrame) -> OrdinalEncoderModel:
        column_stats = {}
        for name, counts in _value_counts(dataset, self.getInputCols()).items():
            non_null = {value: n for value, n in counts.items() if value is not None}
            mean = (
                sum(v * n for v, n in non_null.items()) / sum(non_null.values())
                if non_null
                else None
            )
            levels = {mean if value is None else value for value in counts} - {None}
            column_stats[name] = {"mean": mean, "levels": sorted(levels)}
        return OrdinalEncoderModel(column_stats)


class OneHotArrayEncoderModel(_ColumnModel):
    """One-hot encodes each column as an array. Null and unseen values encode as all zeros."""

    suffix = "_block"

    def _encode(self, value: str, levels: list[float]) -> str:
        # A separate comparison per level would generate a method too large for the JVM to compile.
        return f"cast(transform({_array_literal(levels)}, _level -> {value} <=> _level) AS array<int>)"


class OneHotArrayEncoder(_ColumnStage, Estimator):
    """Fits the sorted non-null levels of each column."""

    def _fit(self, dataset: DataFrame) -> OneHotArrayEncoderModel:
        counts = _value_counts(dataset, self.getInputCols())
        return OneHotArrayEncoderModel(
            {
                name: {"levels": sorted(set(values) - {None})}
                for name, values in counts.items()
            }
        )


class FeatureAssembler(_ColumnStage, Transformer):
    """Concatenates numeric columns (nulls as 0) and numeric arrays into a dense ``features`` vector.

    :data:`FEATURE_ARRAY` holds the same values as a plain array, which is far cheaper to compute.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        array_cols = {
            field.name
            for field in dataset.schema
            if isinstance(field.dataType, ArrayType)
        }
        array_exprs = []
        for is_array, names in groupby(
            self.getInputCols(), key=array_cols.__contains__
        ):
            if is_array:
                array_exprs += [
                    f"cast({_quote_identifier(name)} AS array<double>)"
                    for name in names
                ]
            else:
                scalars = ", ".join(
                    f"coalesce({_as_double(name)}, 0)" for name in names
                )
                array_exprs.append(f"array({scalars})")
        values = concat(*map(expr, array_exprs))
        return dataset.withColumns(
            {FEATURE_ARRAY: values, "features": array_to_vector(values)}
        )


class PredictionAverager(_ColumnStage, Transformer):
    """Averages the input columns into ``predicted`` and drops them."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = self.getInputCols()
        mean = expr(" + ".join(map(_quote_identifier, names))) / len(names)
        return dataset.withColumn("predicted", mean).drop(*names)


def build_dense_pipeline(predictors: Predictors) -> Pipeline:
    """Build a ``features`` pipeline: standardised numerics, then ordinal-encoded categoricals."""
    output_cols = [name + StandardizerModel.suffix for name in predictors.numeric]
    output_cols += [
        name + OrdinalEncoderModel.suffix for name in predictors.categorical
    ]
    encoders = [
        Standardizer(predictors.numeric),
        OrdinalEncoder(predictors.categorical),
    ]
    return Pipeline(stages=[*encoders, FeatureAssembler(output_cols)])


def build_sparse_pipeline(predictors: Predictors) -> Pipeline:
    """Build a ``features`` pipeline: unscaled numerics, then one-hot-encoded categoricals."""
    one_hot_cols = [
        name + OneHotArrayEncoderModel.suffix for name in predictors.categorical
    ]
    assembler = FeatureAssembler([*predictors.numeric, *one_hot_cols])
    return Pipeline(stages=[OneHotArrayEncoder(predictors.categorical), assembler])


def get_slot_columns(model: PipelineModel) -> list[str]:
    """Return the source column of each vector slot in a fitted :func:`build_sparse_pipeline`."""
    encoder, assembler = model.stages
    one_hot_slots = {
        name + encoder.suffix: [name] * len(stats["levels"])
        for name, stats in encoder.fitted().items()
    }
    return [
        source
        for col in assembler.getInputCols()
        for source in one_hot_slots.get(col, [col])
    ]


def with_sparse_vectors(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add always-sparse ``features`` to ``df`` using a fitted :func:`build_sparse_pipeline`.

    ``VectorAssembler`` would emit dense vectors for rows with many nonzero values, so the vectors
    are built here instead, one Arrow batch at a time.
    """
    ship_package(df.sparkSession)
    n_features = len(get_slot_columns(model))

    @arrow_udf(VectorUDT())
    def to_sparse_udf(values: pa.Array) -> pa.Array:
        return _to_sparse_structs(to_matrix(values, n_features))

    return model.transform(df).withColumn("features", to_sparse_udf(FEATURE_ARRAY))


def nonzero_entries(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Explode the :func:`with_sparse_vectors` output into one row per nonzero entry.

    The result has columns ``name``, ``slot``, ``feature`` and ``value``.
    """
    source_col = lit(get_slot_columns(model))[F.col("slot")]
    return (
        with_sparse_vectors(model, df)
        .select("name", posexplode(vector_to_array("features")).alias("slot", "value"))
        .where(F.col("value") != 0)
        .select("name", "slot", source_col.alias("feature"), "value")
    )


def _to_sparse_structs(matrix: np.ndarray) -> pa.StructArray:
    (n_rows, n_cols), (row_idx, col_idx) = matrix.shape, np.nonzero(matrix)
    offsets = row_idx.searchsorted(np.arange(n_rows + 1))
    field_arrays = [
        np.zeros(n_rows, np.int8),
        np.full(n_rows, n_cols, np.int32),
        pa.ListArray.from_arrays(offsets, col_idx.astype(np.int32)),
        pa.ListArray.from_arrays(offsets, matrix[row_idx, col_idx]),
    ]
    struct_type = to_arrow_type(VectorUDT())
    return pa.StructArray.from_arrays(field_arrays, struct_type.names).cast(struct_type)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _as_double(name: str) -> str:
    return f"double({_quote_identifier(name)})"


def _double_literal(number: float | None) -> str:
    return "double(NULL)" if number is None else f"double('{number!r}')"


def _array_literal(numbers: list[float]) -> str:
    return f"cast(array({', '.join(map(_double_literal, numbers))}) AS array<double>)"


def _unpivot(dataset: DataFrame, names: list[str]) -> DataFrame:
    """Unpivot to (``column`` index, ``value``) rows, so one aggregation covers every column."""
    values = expr(f"array({', '.join(map(_as_double, names))})").cast("array<double>")
    return dataset.select(posexplode(values).alias("column", "value"))


def _value_counts(
    dataset: DataFrame, names: list[str]
) -> dict[str, dict[float | None, int]]:
    counts = {name: {} for name in names}
    counts_df = _unpivot(dataset, names).groupBy("column", "value").count()
    for col_idx, value, count in collect_at_most(
        counts_df, MAX_LEVELS, "categorical levels"
    ):
        counts[names[col_idx]][value] = count
    return counts

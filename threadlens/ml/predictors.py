"""Select the predictor columns of a feature table and profile them against the target score."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    stddev_pop,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from threadlens import schema
from threadlens.functions.comments import is_labelled

TARGET = "ups"

# The timestamp is the only raw input used as a predictor; the rest are ids, text and the target.
NON_PREDICTOR_COLUMNS = frozenset(schema.COMMENTS) - {"created_utc"}

# Categorical predictors, in the order of their one-hot blocks in the feature vector.
CATEGORICAL = (
    "is_root",
    "weekday",
    "deleted",
    "author_is_influential",
    "contains_url",
    "contains_html",
    "author_is_moderator",
    "clusters",
)


class Predictors(NamedTuple):
    """The names of the numeric and categorical predictor columns."""

    numeric: list[str]
    categorical: list[str]

    @classmethod
    def of(cls, df: DataFrame) -> "Predictors":
        """Infer predictors from the schema, so user-added numeric features are included."""
        numeric = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, NumericType)
            and field.name not in NON_PREDICTOR_COLUMNS
            and field.name not in CATEGORICAL
        ]
        return cls(numeric, [name for name in CATEGORICAL if name in df.columns])


def profile_predictors(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, range, mean and Pearson correlation with the score for each ``feature``.

    Only rows where both the feature and the score are non-null are used.
    """
    feature_cols = [col(name).cast("double") for name in columns]
    # An all-null row keeps every feature in the result when no comment is labelled.
    null_row = df.sparkSession.range(0, 1, numPartitions=1).select()
    value = col("value")
    score = when(col("value").isNotNull(), col(TARGET))
    has_variance = (F.min(value) < F.max(value)) & (F.min(score) < F.max(score))
    stddev_product = stddev_pop(value) * stddev_pop(score)
    return (
        df.filter(is_labelled())
        .select(TARGET, *feature_cols)
        .unionByName(null_row, allowMissingColumns=True)
        .unpivot(TARGET, list(columns), "feature", "value")
        .groupBy("feature")
        .agg(
            count(value).alias("n_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            when(
                has_variance, try_divide(covar_pop(value, score), stddev_product)
            ).alias("correlation"),
        )
    )

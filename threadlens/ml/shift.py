"""Measure feature distribution shift between labelled (training) and unlabelled comments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    least,
    try_divide,
    when,
)

from threadlens.functions.comments import is_labelled
from threadlens.ml.predictors import TARGET
from threadlens.support.ordering import add_running_sums
from threadlens.support.scratch import materialize
from threadlens.support.small import create_small_dataframe

_GROUPS = ("labelled", "unlabelled")


def distribution_shift(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare the counts, means and distributions of labelled and unlabelled values per ``feature``.

    ``ks_distance`` is the exact Kolmogorov-Smirnov statistic, and ``n_outside`` counts unlabelled
    values outside the labelled range; both are null if either group is empty. Nulls are ignored.
    Only distinct values are sorted, and the sort for each feature is distributed across tasks.
    """
    counts = (
        df.select(TARGET, *(col(name).cast("double") for name in columns))
        .unpivot(TARGET, list(columns), "feature", "value")
        .filter(col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(
            count(TARGET).alias("labelled"),
            count_if(~is_labelled()).alias("unlabelled"),
        )
    )
    counts = materialize(counts, "values")
    totals = counts.groupBy("feature").agg(
        *(F.sum(group).alias(f"n_{group}") for group in _GROUPS),
        *(
            try_divide(F.sum(col("value") * col(group)), F.sum(group)).alias(
                f"mean_{group}"
            )
            for group in _GROUPS
        ),
    )

    labelled_cdf, unlabelled_cdf = (
        col(f"{group}_so_far") / col(f"n_{group}") for group in _GROUPS
    )
    cum_labelled = col("labelled_so_far")
    out_of_range = (cum_labelled == 0) | (
        cum_labelled - col("labelled") == col("n_labelled")
    )
    # Safe to broadcast: there is only one row per feature.
    comparable_totals = broadcast(
        totals.filter(least("n_labelled", "n_unlabelled") > 0)
    )
    distances = (
        add_running_sums(counts, "feature", "value", _GROUPS)
        .join(comparable_totals, "feature")
        .groupBy("feature")
        .agg(
            F.max(F.abs(labelled_cdf - unlabelled_cdf)).alias("ks_distance"),
            F.sum(when(out_of_range, col("unlabelled")).otherwise(0)).alias(
                "n_outside"
            ),
        )
    )
    return (
        create_small_dataframe(
            df.sparkSession, [(name,) for name in columns], "feature string"
        )
        .join(totals, "feature", "left")
        .join(distances, "feature", "left")
        .fillna(0, [f"n_{group}" for group in _GROUPS])
    )

"""Top-N, row numbers, running sums and medians without a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from threadlens.support.scratch import materialize

# Each top-N task sends its own N rows to a single reducer, so the task count must be capped too.
MAX_TOP_N_TASKS = 1_000


def get_top_n(df: DataFrame, order: Sequence[str | Column], n: int) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order``. Intended for ``n`` in the thousands."""
    return df.coalesce(MAX_TOP_N_TASKS).orderBy(*order).limit(n)


def is_in_hash_sample(names_df: DataFrame, n: int, seed: int) -> Column:
    """Return a predicate that selects a uniform sample of ``n`` of the given distinct names.

    It picks the names with the smallest hashes, so it is independent of row order and partitioning.
    """
    name_hash = xxhash64(lit(seed), "name")
    name = col("name")
    sample_df = get_top_n(
        names_df.select(name_hash.alias("draw"), name), ["draw", "name"], n
    )
    [[cutoff]] = sample_df.agg(F.max(struct("draw", "name"))).collect()
    if cutoff is None:
        return lit(False)
    return (name_hash < cutoff.draw) | (
        (name_hash == cutoff.draw) & (name <= cutoff.name)
    )


def add_row_numbers(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a global, 1-based row number, sorted ascending by ``order``.

    Rows are range-partitioned, numbered within each partition, and offset by the row count of the
    preceding partitions. Range boundaries are nondeterministic, so the numbered rows are
    materialized before the partition sizes are computed.
    """
    partitioned_df = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partitioned_df = materialize(partitioned_df, "ranges")

    # One row per shuffle partition, regardless of table size.
    sizes = partitioned_df.groupBy("_range").agg(
        count("*").alias("size"), F.min("_serial").alias("low")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(lit(0)).orderBy("_range")
    ) - col("size")
    offsets = sizes.select("_range", (preceding_count + 1 - col("low")).alias("_shift"))
    return partitioned_df.join(broadcast(offsets), "_range").select(
        *df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )


def add_running_sums(
    df: DataFrame, group_col: str, order: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add an inclusive running sum ``<col>_so_far`` of each value column, by ``order`` per group.

    Groups may be arbitrarily large. As in :func:`add_row_numbers`, rows are range-partitioned and
    materialized, and each partition is offset by the totals of the preceding partitions.
    """
    partitioned_df = df.repartitionByRange(group_col, order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy(group_col, "_range")
        .agg(*(F.sum(c).alias(c) for c in value_cols))
        .select(
            group_col,
            "_range",
            *(F.sum(c).over(preceding_window).alias(f"{c}_so_far") for c in value_cols),
        )
    )
    local_window = Window.partitionBy(group_col, "_range").orderBy(order)
    sums = {
        f"{c}_so_far": zeroifnull(f"{c}_so_far") + F.sum(c).over(local_window)
        for c in value_cols
    }
    return (
        partitioned_df.join(offsets, [group_col, "_range"])
        .withColumns(sums)
        .drop("_range")
    )


def median_from_counts(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute each group's exact median of ``value_col``, weighted by ``count``, and ``extra_aggs``.

    Null values are ignored. Only the distinct values are sorted, never the underlying rows.
    """
    group_window = Window.partitionBy(*group_cols)
    non_null_count = F.sum(when(col(value_col).isNotNull(), col("count")))
    cumulative_count = non_null_count.over(group_window.orderBy(value_col))
    cumulative_df = counts.withColumn(
        "past_half", 2 * cumulative_count - non_null_count.over(group_window)
    )
    lower = F.min(when(col("past_half") >= 0, col(value_col)))
    upper = F.min(when(col("past_half") > 0, col(value_col)))
    return cumulative_df.groupBy(*group_cols).agg(
        *extra_aggs, ((lower + upper) / 2).alias(output_col)
    )

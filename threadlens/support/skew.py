"""Hot key detection and salted joins for skewed data."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from threadlens.support.limits import BROADCAST_BYTES, HOT_KEY_ROWS
from threadlens.support.sieve import KeySieve

# Maximum number of hot keys tracked per column.
MAX_HOT_KEYS = 1_000
MAX_SALTS = 4_096
# Expected number of sampled rows for a key whose row count is at the hot key threshold.
HOT_KEY_SAMPLE_HITS = 100
ROW_OVERHEAD_BYTES = 96


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values in selected columns of a table. The columns must share a type.

    Hot keys only affect how rows are distributed across tasks. An undetected hot key still joins
    correctly and falls back to Spark's adaptive skew handling. Windows and partitioning have no
    such fallback, so they use :meth:`may_be_hot`.
    """

    values: Mapping[str, list[str | None]]
    salts: int

    @classmethod
    def find(cls, df: DataFrame, *columns: str) -> "HotKeys":
        """Estimate the hot keys of all ``columns`` from a sample, in one scan with a tiny shuffle."""
        spark = df.sparkSession
        threshold = HOT_KEY_ROWS.of(spark)
        fraction = min(1.0, HOT_KEY_SAMPLE_HITS / threshold)
        rank = row_number().over(Window.partitionBy("column").orderBy(desc("count")))
        top_keys = (
            df.select(*columns)
            .sample(fraction=fraction, seed=0)
            .unpivot([], list(columns), "column", "key")
            .groupBy("column", "key")
            .count()
            .filter(col("count") >= threshold * fraction)
            .withColumn("place", rank)
            .filter(col("place") <= MAX_HOT_KEYS)
            .collect()
        )
        values = {
            name: [row.key for row in top_keys if row.column == name]
            for name in columns
        }
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(values, min(4 * n_partitions, MAX_SALTS))

    def any_in(self, column: str) -> bool:
        """Return whether any hot keys were detected in ``column``."""
        return bool(self.values.get(column))

    def is_hot(self, column: str) -> Column:
        """Return a null-safe predicate that is true where ``column`` holds a hot key."""
        values = self.values[column]
        in_hot_keys = col(column).isin([value for value in values if value is not None])
        return when(col(column).isNull(), None in values).otherwise(in_hot_keys)

    def may_be_hot(self, column: str) -> Column:
        """Like :meth:`is_hot`, but true for all rows if the hot key list may be truncated."""
        return (
            lit(True)
            if len(self.values[column]) >= MAX_HOT_KEYS
            else self.is_hot(column)
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        column: str,
        how: str = "left",
        spread_by: str | Column = "name",
    ) -> DataFrame:
        """Left or inner join ``df`` to ``lookup_df``, which must be unique on ``column``.

        Rows with a hot key are salted with the hash of ``spread_by``, which is deterministic
        across task retries. The matching row of ``lookup_df`` is replicated for each salt.
        """
        if not self.any_in(column):
            return df.join(lookup_df, column, how)
        is_hot = self.is_hot(column)
        salt = when(is_hot, pmod(F.hash(spread_by), lit(self.salts))).otherwise(0)
        all_salts = sequence(lit(0), when(is_hot, self.salts - 1).otherwise(0))
        salt_col = f"_salt_{uuid.uuid4().hex[:8]}"
        return (
            df.withColumn(salt_col, salt)
            .join(
                lookup_df.withColumn(salt_col, explode(all_salts)),
                [column, salt_col],
                how,
            )
            .drop(salt_col)
        )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    spread_by: str | Column = "name",
    value_bytes: int | Column = 16,
    few_match: bool = False,
) -> DataFrame:
    """Left or inner join ``df`` to ``lookup_df``, which must be unique on ``key``.

    The lookup table's size is estimated first, using ``value_bytes`` for each row's non-key
    columns. It is broadcast if small enough, and otherwise shuffled with hot keys salted.

    Set ``few_match`` for wide rows, such as text, that mostly have no match. If the lookup table
    is too large to broadcast but a Bloom filter of its keys fits, only rows that pass the filter
    are shuffled. A left join then reads ``df`` twice, so it must be deterministic.
    """
    n_keys, n_bytes = estimate_table_size(lookup_df, key, value_bytes)
    max_bytes = BROADCAST_BYTES.of(lookup_df.sparkSession)
    if n_bytes <= max_bytes:
        return df.join(broadcast(lookup_df), key, how)
    hot_keys = HotKeys.find(df, key)
    if not (
        few_match and (bloom_filter := KeySieve.of(lookup_df, key, n_keys, max_bytes))
    ):
        return hot_keys.join(df, lookup_df, key, how, spread_by)
    candidates_df, unmatched_df = bloom_filter.split(df)
    joined_df = hot_keys.join(candidates_df, lookup_df, key, how, spread_by)
    # Spark optimizes a join to an empty table into a null projection (left) or no rows (inner).
    return joined_df.union(unmatched_df.join(lookup_df.limit(0), key, how))


def estimate_table_size(
    df: DataFrame, key: str, value_bytes: int | Column
) -> tuple[int, int]:
    """Return a lookup table's row count and estimated broadcast size in bytes."""
    row_bytes = octet_length(col(key).cast("string")) + value_bytes + ROW_OVERHEAD_BYTES
    [[n_keys, n_bytes]] = df.agg(count("*"), zeroifnull(F.sum(row_bytes))).collect()
    return n_keys, n_bytes


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few files so that expensive per-row work runs on every core.

    Input that already has more partitions than there are cores is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= n_cores or df.rdd.getNumPartitions() > n_cores:
        return df
    return df.repartition(n_cores)

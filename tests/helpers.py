"""Helpers for building test DataFrames and comparing results."""

import io
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from threadlens import schema
from threadlens.support import limits
from threadlens.support.small import create_small_dataframe

MONDAY_EPOCH_SECONDS = 1_704_067_200

# Config overrides that force small tables through the code paths meant for very large ones.
LOW_LIMIT_OVERRIDES = {
    limits.HOT_KEY_ROWS.setting: 20,
    limits.BROADCAST_BYTES.setting: 1,
    limits.SLICE_ROWS.setting: 16,
    limits.ELECTION_EDGES.setting: 40,
    limits.BLOCK_ROWS.setting: 64,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def make_comment(key: str, parent: str = "post", **columns) -> dict:
    """Build a comment record in the thread "post", with defaults for unspecified columns."""
    defaults = {"name": key, "id": f"id-{key}", "parent_id": parent, "link_id": "post"}
    return (
        dict.fromkeys(schema.COMMENTS)
        | defaults
        | {"created_utc": MONDAY_EPOCH_SECONDS}
        | columns
    )


def make_df(
    spark: SparkSession, rows: Sequence[dict], column_types=schema.COMMENTS
) -> DataFrame:
    return create_small_dataframe(
        spark,
        [[row[name] for name in column_types] for row in rows],
        schema.to_ddl(column_types),
    )


def index_by_key(df: DataFrame, *columns: str, key: str = "name") -> dict:
    """Map each key to its value, or tuple of values, in ``columns``. Keys must be unique."""
    rows = df.select(key, *columns).collect()
    values_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_key) == len(rows), f"{key} is not unique"
    return values_by_key


@contextmanager
def override_spark_conf(
    spark: SparkSession, overrides: Mapping[str, object]
) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(query: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(actual: DataFrame, query: str, folder: str) -> None:
    expected = run_sql(query, folder)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, [tuple(row.values()) for row in expected.to_pylist()])


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Sequence[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point rounding error."""
    expected = expected.collect() if isinstance(expected, DataFrame) else expected
    actual_rows = actual.collect()
    assert len(actual_rows) == len(expected)
    for left, right in zip(
        sorted(actual_rows, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert _is_close(left, right), f"{left} != {right}"


def _row_sort_key(row: Sequence) -> tuple[str, list[float]]:
    exact_values = [value for value in row if not isinstance(value, float | list)]
    return repr(exact_values), [value for value in row if isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right

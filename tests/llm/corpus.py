"""Helpers for building synthetic corpora and reading the test datasets without Spark."""

import random
import re
import zlib
from collections.abc import Sequence

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tests.helpers import assert_same_rows
from threadlens.support.small import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Edge cases for the text column. The last one is longer than a chunk (PORTION_BYTES).
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "ÉTÉ İß 😀 中文 x\x00y\x0bz\x1c\x85",
    "123 456 !!!",
    "same " * 40,
    "x" * 5_000,
    ("A sentence that goes on, and on" + " " * 200) * 10_000,
]
# Names that collide with the operators' temporary columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "label",
    "id",
    "leaf",
    "first",
    "_salt",
    "path",
    "kind",
    "a.b",
    "odd `name`",
)


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Build a DataFrame of ``texts`` with ids from 0; ``columns`` override the defaults."""
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
        "n_chars": [None if text is None else len(text) for text in texts],
    }
    return create_small_dataframe(
        spark, list(zip(*(defaults | columns).values())), DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def random_text(seed: int, n_words: int, letters: str = "etaoinshrdlu") -> str:
    """Generate ``n_words`` space-separated random words from ``letters``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def ascii_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def read_column_by_doc_id(folder: str, table: str, column: str) -> dict:
    """Read one column of a Parquet table into a dict keyed by ``doc_id``."""
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    }


def copy_tables_with_override(
    spark: SparkSession,
    folder: str,
    target_dir: str,
    table: str,
    column: str,
    sql_expr: str,
) -> str:
    """Copy the documents and labels tables, setting ``column`` of ``table`` to ``sql_expr``."""
    for name in ("documents", "labels"):
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        df = df.withColumn(column, expr(sql_expr)) if name == table else df
        df.write.parquet(f"{target_dir}/{name}.parquet")
    return target_dir


def assert_matches_sql(actual: DataFrame, query: str, folder: str) -> None:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for name in ("documents", "benchmark", "embeddings"):
            if name in query:
                connection.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        expected = connection.sql(query).to_arrow_table()
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, [tuple(row.values()) for row in expected.to_pylist()])

"""Readers for the query input tables, each stored at ``<folder>/<table name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from threadlens import schema
from threadlens.functions.clock import to_utc_ntz
from threadlens.operators.embeddings import WordVectorEncoder
from threadlens.operators.kmeans import Centroids
from threadlens.operators.text import collect_stop_words
from threadlens.sources.csv_files import unpack_deliveries
from threadlens.streaming.runner import read_parquet_stream
from threadlens.support.scratch import new_scratch_path

TABLE_SCHEMAS: dict[str, schema.ColumnTypes] = {
    "forum_comments": schema.COMMENTS,
    "comment_files": schema.DELIVERIES,
    "comment_feed": schema.FEED,
    "comment_vectors": schema.VECTORS,
    "start_centroids": schema.CENTROIDS,
    "word_vectors": schema.WORD_VECTORS,
    "sentiment_lexicon": schema.SENTIMENT_LEXICON,
    "tag_lexicon": schema.TAG_LEXICON,
    "stop_words": {"word": "string"},
    "documents": {"doc_id": "bigint", "text": "string"},
}


def table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table, validate it against its schema and select the declared columns."""
    df = spark.read.parquet(f"{folder}/{table_name}.parquet")
    # UTC timestamps load as TIMESTAMP or TIMESTAMP_NTZ depending on the writer and the session.
    timestamp_cols = [column for column, dtype in df.dtypes if dtype == "timestamp"]
    df = df.withColumns({column: to_utc_ntz(df[column]) for column in timestamp_cols})
    return schema.require_columns(df, TABLE_SCHEMAS[table_name]).select(
        *TABLE_SCHEMAS[table_name]
    )


def read_stream(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a table as a stream with its declared schema."""
    return read_parquet_stream(
        spark, f"{folder}/{table_name}.parquet", TABLE_SCHEMAS[table_name]
    )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw comment export, including duplicates."""
    return table(spark, folder, "forum_comments")


def write_csv_folder(spark: SparkSession, folder: str) -> str:
    """Write the delivered exports as CSV files to a new scratch folder and return its path."""
    return unpack_deliveries(
        table(spark, folder, "comment_files"), new_scratch_path(spark, "csv")
    )


def stop_words(spark: SparkSession, folder: str) -> frozenset[str]:
    """Load the supplied stop words."""
    return collect_stop_words(table(spark, folder, "stop_words"))


def centroids(spark: SparkSession, folder: str) -> Centroids:
    """Load the supplied initial centroids."""
    return Centroids.from_table(table(spark, folder, "start_centroids"))


def load_word_encoder(spark: SparkSession, folder: str) -> WordVectorEncoder:
    """Create an encoder from the supplied word vectors."""
    return WordVectorEncoder(table(spark, folder, "word_vectors"))

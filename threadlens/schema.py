"""Input table schemas and schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from threadlens.errors import SchemaError

ColumnTypes = Mapping[str, str]

# The forum's placeholder for deleted content, and the name of its bot account.
DELETED_AUTHOR = "[deleted]"
MODERATOR_AUTHOR = "AutoModerator"

COMMENTS: ColumnTypes = {
    "name": "string",
    "id": "string",
    "parent_id": "string",
    "link_id": "string",
    "subreddit_id": "string",
    "subreddit": "string",
    "author": "string",
    "created_utc": "bigint",
    "ups": "double",
    "body": "string",
}

# Columns required to determine a comment's position in its thread.
KEY_COLUMNS = ("name", "id", "parent_id", "link_id", "created_utc")

FEED: ColumnTypes = {"fetch_id": "bigint", "fetched_at": "timestamp_ntz", **COMMENTS}
DELIVERIES: ColumnTypes = {
    "file_id": "bigint",
    "file_name": "string",
    "csv_text": "string",
}
VECTORS: ColumnTypes = {"name": "string", "embedding": "array<float>"}
CENTROIDS: ColumnTypes = {"cluster_id": "bigint", "centroid": "array<double>"}
WORD_VECTORS: ColumnTypes = {"word": "string", "embedding": "array<float>"}
SENTIMENT_LEXICON: ColumnTypes = {
    "word": "string",
    "polarity": "double",
    "subjectivity": "double",
}
TAG_LEXICON: ColumnTypes = {"word": "string", "tag": "string"}


def to_ddl(column_types: ColumnTypes) -> str:
    """Convert column types to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())


def require_columns(df: DataFrame, expected_types: ColumnTypes) -> DataFrame:
    """Validate that ``df`` has the expected columns and types, and return it.

    Extra columns are allowed.
    """
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} must be {dtype} but is {actual_types.get(name, 'missing')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df

"""Parquet directories bucketed by a join key, so that joins on that key avoid a shuffle.

Spark only reads bucketing metadata from its catalog. This module stores the bucket spec next to the
data and registers a table only while the directory is being written or opened. No persistent
metastore is required, and other tools still see plain Parquet files.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from threadlens.support import files

# Compresses text much better than Spark's default codec.
PARQUET_CODEC = "zstd"

_BUCKET_SPEC_FILE = "_buckets.json"
_CREATE_TABLE_SQL = """
CREATE TABLE {name} ({columns}) USING parquet
CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {n_buckets} BUCKETS LOCATION '{location}'
"""


def write_bucketed(rows: DataFrame, folder: str, key: str) -> None:
    """Write one sorted bucket per shuffle partition to the new directory ``folder``.

    The output of a join or aggregation on ``key`` is already partitioned by bucket and is not
    shuffled again.
    """
    spark = rows.sparkSession
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    n_buckets = min(int(spark.conf.get(conf_key)) for conf_key in conf_keys)
    writer = rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    with _temporary_table_name(spark) as table_name:
        path = files.qualify_path(spark, folder)
        writer.saveAsTable(table_name, "parquet", path=path, compression=PARQUET_CODEC)
    bucket_spec = {
        "key": key,
        "n_buckets": n_buckets,
        "columns": rows.schema.toNullable().toDDL(),
    }
    files.write_bytes(
        spark, f"{folder}/{_BUCKET_SPEC_FILE}", json.dumps(bucket_spec).encode()
    )


def read_bucketed(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder`` as a bucketed table, or as plain Parquet if it has no bucket spec."""
    if not files.is_file(spark, f"{folder}/{_BUCKET_SPEC_FILE}"):
        return spark.read.parquet(folder)
    bucket_spec = json.loads(files.read_bytes(spark, f"{folder}/{_BUCKET_SPEC_FILE}"))
    location = (
        files.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            _CREATE_TABLE_SQL.format(name=table_name, location=location, **bucket_spec)
        )
        df = spark.table(table_name)
    # Strip the columns' table qualifiers, which prevent a union from detecting matching buckets.
    return df.toDF(*df.columns)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit.

    Dropping an external table does not affect its files or existing scans of them.
    """
    table_name = f"threadlens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")

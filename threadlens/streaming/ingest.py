"""Streaming jobs that ingest comments into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct, to_json, unhex, when

from threadlens import schema
from threadlens.operators.feed import latest_fetches, unusable_fetches
from threadlens.sources import csv_files
from threadlens.sources.csv_records import read_lines
from threadlens.streaming.runner import (
    StreamJob,
    append_to,
    create_file_stream_reader,
    merge_into,
    read_parquet_stream,
)
from threadlens.streaming.state import first_arrivals
from threadlens.support import files
from threadlens.support.scratch import scratch_scope


def load_csv(
    spark: SparkSession,
    csv_folder: str,
    output: str,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Append the deduplicated valid records from CSV exports that land in ``csv_folder``.

    The first query parses new files into ``output/parsed`` using the batch parser, which splits
    large files across tasks. The second removes duplicates, including those from replayed batches,
    and keeps a SHA-256 digest per record in its state. Invalid records go to the table's quarantine
    partition, once per source file.
    """
    lines = read_lines(create_file_stream_reader(spark, files_per_batch), csv_folder)
    parsed_path = files.make_folder(spark, f"{output}/parsed/records")

    def parse_batch(batch_df: DataFrame) -> None:
        with scratch_scope(spark):
            csv_files.parse_exports(batch_df).write.parquet(parsed_path, mode="append")

    records = read_parquet_stream(spark, parsed_path, csv_files.RECORDS)
    origin = when(col("verdict") == csv_files.QUARANTINED, struct("file", "raw"))
    record_json = to_json(struct(*schema.COMMENTS, origin.alias("origin")))
    # Adding 0.0 normalizes -0.0 to 0.0, so that both produce the same digest.
    records = records.withColumn("ups", col("ups") + 0.0)
    hashed_df = records.withColumn("digest", unhex(sha2(record_json, 256)))
    deduplicated_df = first_arrivals(hashed_df, "digest").drop("digest")
    return (
        append_to(deduplicated_df, output, partition_by=["verdict"])
        .fed_by(lines, f"{output}/parsed", parse_batch)
        .read_as(lambda df: csv_files.get_valid_records(df).select(*schema.COMMENTS))
    )


def upsert_latest_comments(feed: DataFrame, output: str) -> StreamJob:
    """Upsert the latest valid fetch per ``name``; write invalid ones to ``output/quarantine``."""
    upsert_job = merge_into(latest_fetches(feed), output, key=["name"])
    invalid_df = first_arrivals(unusable_fetches(feed), "fetch_id")
    return upsert_job.alongside(append_to(invalid_df, f"{output}/quarantine"))

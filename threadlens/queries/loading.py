"""Queries that load, validate, store and update comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threadlens import schema
from threadlens.functions.clock import posting_time
from threadlens.functions.comments import is_root
from threadlens.operators import cleaning, feed
from threadlens.plans.ingest import ingest_csv, store_by_label
from threadlens.plans.updates import CommentStore, ThreadFeatureStore
from threadlens.queries import inputs
from threadlens.sources.csv_files import (
    parse_delivery_id,
    get_valid_records,
    build_quarantine_report,
)
from threadlens.sources.feather import FEATHER
from threadlens.sources.tables import VersionedTable
from threadlens.support.concurrency import run_concurrently
from threadlens.support.scratch import new_scratch_path


def ingest_comment_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw CSV files into a typed table, quarantining invalid records."""
    valid_df = get_valid_records(_ingest_delivered_csv(spark, sf_dir))
    return valid_df.select(
        parse_delivery_id(col("file")).alias("file_id"), *schema.COMMENTS
    )


def csv_quarantine_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the raw CSV files and count the valid and quarantined records per file."""
    counts = build_quarantine_report(_ingest_delivered_csv(spark, sf_dir))
    counts = counts.withColumn("file_id", parse_delivery_id(col("file"))).drop("file")
    files_df = inputs.table(spark, sf_dir, "comment_files").select(
        "file_id", "file_name"
    )
    return files_df.join(counts, "file_id", "left").fillna(0)


def validate_comment_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report feed records with missing keys, self-replies or conflicting rows for a ``name``."""
    return feed.fetch_problems(inputs.table(spark, sf_dir, "comment_feed"))


def dedup_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the export and count the occurrences of each comment."""
    return cleaning.count_duplicates(inputs.read_export(spark, sf_dir))


def split_by_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write labelled comments to a train table and the rest to a test table; return the union."""
    train_df, test_df = store_by_label(
        inputs.read_export(spark, sf_dir), new_scratch_path(spark, "split")
    )
    return train_df.withColumn("split", lit("train")).union(
        test_df.withColumn("split", lit("test"))
    )


def preview_comments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five earliest comments."""
    return cleaning.earliest_comments(inputs.read_export(spark, sf_dir))


def feather_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the comments and three features to Feather files and read them back."""
    comments = inputs.read_export(spark, sf_dir).distinct()
    features_df = comments.withColumns({"is_root": is_root(), **posting_time()})
    return VersionedTable(
        spark, new_scratch_path(spark, "feather"), file_format=FEATHER
    ).replace(features_df)


def merge_comment_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed into the stored comments and return each row with its merge action."""
    store = CommentStore(spark, new_scratch_path(spark, "merge"))
    store.start_from(inputs.read_export(spark, sf_dir))
    store.merge(inputs.table(spark, sf_dir, "comment_feed"))
    return store.table.read().select(*schema.COMMENTS, "fetch_id", "action")


def score_drift_by_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure score drift between the export and the latest fetch, grouped by comment age."""
    export_scores = cleaning.distinct_comments(inputs.read_export(spark, sf_dir), "ups")
    return feed.score_drift(inputs.table(spark, sf_dir, "comment_feed"), export_scores)


def refresh_thread_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the stored thread features from the feed and flag which rows changed."""
    output = new_scratch_path(spark, "refresh")
    comment_store = CommentStore(spark, output)
    feature_store = ThreadFeatureStore(spark, f"{output}/features")
    comment_store.start_from(inputs.read_export(spark, sf_dir))
    initial_comments = comment_store.comments()
    run_concurrently(
        spark,
        lambda: feature_store.start_from(initial_comments),
        lambda: comment_store.merge(inputs.table(spark, sf_dir, "comment_feed")),
    )
    return feature_store.refresh(comment_store.comments())


def _ingest_delivered_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ingest_csv(
        spark,
        inputs.write_csv_folder(spark, sf_dir),
        new_scratch_path(spark, "records"),
    )

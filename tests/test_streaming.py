"""Check that streaming jobs match the batch result regardless of batch boundaries or restarts."""

import os
import random

import pytest

from tests.forum import generate_forum_tables, write_table
from tests.helpers import MONDAY_EPOCH_SECONDS, assert_matches_sql, override_spark_conf
from threadlens import schema
from threadlens.queries import inputs, streams_sql
from threadlens.sources import csv_files
from threadlens.streaming import activity, ingest
from threadlens.streaming.runner import read_parquet_stream


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def delete_first_commit(output_dir):
    """Simulate a crash after a micro-batch is written but before its checkpoint commit."""
    commit_files = list(output_dir.glob("**/checkpoint/commits/*0*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.fixture
def run_with_a_crash(spark, tmp_path):
    """Return a runner that streams a table in two random halves, with a crash and restart between.

    The second file's modification time is years earlier than the first's.
    """

    def run(table_name, make_job):
        rows = generate_forum_tables()[table_name]
        table_schema = inputs.TABLE_SCHEMAS[table_name]
        random.Random(4).shuffle(rows)
        landing_dir = tmp_path / "landing"
        output_dir = tmp_path / "output"
        landing_dir.mkdir()

        def ingest_half(half):
            write_table(landing_dir / f"{half}.parquet", rows[half::2], table_schema)
            if half:
                os.utime(
                    landing_dir / f"{half}.parquet",
                    (MONDAY_EPOCH_SECONDS, MONDAY_EPOCH_SECONDS),
                )
            return make_job(
                read_parquet_stream(spark, str(landing_dir), table_schema),
                str(output_dir),
            ).catch_up()

        ingest_half(0)
        delete_first_commit(output_dir)
        return ingest_half(1)

    return run


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            activity.track_authors, streams_sql.STREAM_AUTHOR_ACTIVITY, id="authors"
        ),
        pytest.param(
            activity.track_threads, streams_sql.STREAM_THREAD_ACTIVITY, id="threads"
        ),
        pytest.param(
            activity.join_with_parents, streams_sql.STREAM_PARENT_CONTEXT, id="parents"
        ),
        pytest.param(
            activity.track_author_edges, streams_sql.STREAM_AUTHOR_EDGES, id="edges"
        ),
    ],
)
def test_activity_stream_matches_sql_after_restart(
    run_with_a_crash, odd_tables, job, statement
):
    assert_matches_sql(run_with_a_crash("forum_comments", job), statement, odd_tables)


def test_ingests_csv_files_across_micro_batches(spark, odd_tables, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    landing_dir.mkdir()

    def ingest_files(files):
        for file in files:
            (landing_dir / f"{file['file_id']}.csv").write_bytes(
                file["csv_text"].encode()
            )
        return ingest.load_csv(
            spark, str(landing_dir), str(output_dir), files_per_batch=3
        ).catch_up()

    files = generate_forum_tables()["comment_files"]
    ingest_files(files[4:])
    delete_first_commit(output_dir)
    assert_matches_sql(
        ingest_files(files[:4]), streams_sql.STREAM_COMMENT_CSV, odd_tables
    )
    assert not csv_files.get_invalid_records(
        spark.read.parquet(str(output_dir / "table"))
    ).isEmpty()


def test_large_csv_is_split_across_tasks_and_state_is_partitioned(
    spark, tmp_path, monkeypatch
):
    def spy_parse_exports(lines_df, original_parse=csv_files.parse_exports):
        partition_counts.append(lines_df.rdd.getNumPartitions())
        return original_parse(lines_df)

    partition_counts = []
    monkeypatch.setattr(csv_files, "parse_exports", spy_parse_exports)
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/one.csv").write_bytes(
        generate_forum_tables()["comment_files"][0]["csv_text"].encode()
    )
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        job = ingest.load_csv(spark, f"{tmp_path}/landing", f"{tmp_path}/output")
        assert job.catch_up(state_partitions=3).count() > 40
    assert partition_counts[0] > 2
    assert len(list(tmp_path.glob("output/checkpoint/state/0/[0-9]*"))) == 3

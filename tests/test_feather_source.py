from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyarrow import feather
from pyspark import TaskContext
from pyspark.sql.types import StructType

from tests.helpers import assert_same_rows
from threadlens.sources.feather import (
    FeatherSource,
    read_feather,
    register_feather,
    write_feather,
)
from threadlens.support.small import create_small_dataframe


@pytest.fixture(autouse=True)
def registered(spark):
    register_feather(spark)


def test_appended_rows_are_readable_with_spark_and_pyarrow(spark, tmp_path):
    rows = [
        ("é\n", datetime(2024, 3, 1, 2), [1.5, None]),
        (None, None, None),
        ("", None, []),
    ]
    df = create_small_dataframe(
        spark, rows, "name string, at timestamp_ntz, vector array<float>"
    )
    for _ in range(2):
        df.write.format("feather").mode("append").save(str(tmp_path))
    loaded_df = spark.read.format("feather").load(str(tmp_path))
    assert loaded_df.dtypes == df.dtypes
    assert_same_rows(loaded_df, rows * 2)
    assert sum(feather.read_table(path).num_rows for path in tmp_path.iterdir()) == 6

    projected_df = (
        spark.read.format("feather").option("columns", "at,name").load(str(tmp_path))
    )
    assert_same_rows(
        projected_df, [(timestamp, name) for name, timestamp, _ in rows] * 2
    )
    with pytest.raises(Exception, match="holds files"):
        df.write.format("feather").mode("overwrite").save(str(tmp_path))


def test_failed_write_job_leaves_no_partial_output(spark, tmp_path):
    write_feather(spark.range(3), str(tmp_path))
    files_before = set(tmp_path.rglob("*"))
    failing_df = spark.range(200_000, numPartitions=4).filter(
        "assert_true(id < 199999) IS NULL"
    )
    with pytest.raises(Exception, match="is not true"):
        write_feather(failing_df, str(tmp_path))
    assert set(tmp_path.rglob("*")) == files_before


def run_write_attempt(writer, monkeypatch, partition_id, attempt_id):
    task_context = SimpleNamespace(
        partitionId=lambda: partition_id, taskAttemptId=lambda: attempt_id
    )
    monkeypatch.setattr(TaskContext, "get", lambda: task_context)
    return writer.write(iter([pa.record_batch({"id": [attempt_id]})]))


@pytest.fixture
def writer(tmp_path):
    return FeatherSource({"path": str(tmp_path)}).writer(
        StructType.fromDDL("id bigint"), False
    )


def test_only_committed_task_attempt_is_published(writer, tmp_path, monkeypatch):
    _, commit_message, _ = (
        run_write_attempt(writer, monkeypatch, 0, attempt_id) for attempt_id in range(3)
    )
    assert not list(tmp_path.glob("*.feather"))
    writer.commit([commit_message])
    assert [
        feather.read_table(path)["id"].to_pylist() for path in tmp_path.iterdir()
    ] == [[1]]


def test_abort_rolls_back_partial_commit(writer, tmp_path, monkeypatch):
    commit_messages = [run_write_attempt(writer, monkeypatch, i, i) for i in range(2)]
    commit_messages[1].path += "-lost"
    with pytest.raises(FileNotFoundError):
        writer.commit(commit_messages)
    writer.abort(commit_messages)
    assert not list(tmp_path.iterdir())


def test_reads_glob_pattern_from_background_thread(spark, tmp_path):
    for name in ("a.ft", "b.ft", "c.txt"):
        feather.write_feather(pa.table({"name": [name]}), tmp_path / name)
    with ThreadPoolExecutor(1) as pool:
        rows = pool.submit(
            lambda: read_feather(spark, [f"{tmp_path}/*.ft"]).collect()
        ).result()
    assert sorted(rows) == [("a.ft",), ("b.ft",)]

import csv
import io

import pyarrow as pa
import pytest
from pyarrow import feather
from tests.helpers import assert_same_rows, index_by_key
from threadlens.errors import SchemaError
from threadlens.sources import csv_files
from threadlens.sources.feather import FEATHER, read_feather
from threadlens.sources.tables import PARQUET, VersionedTable
from threadlens.support import files
from threadlens.support.small import create_small_dataframe


def rows(spark, **values):
    return create_small_dataframe(
        spark, list(values.items()), "name string, value bigint"
    )


@pytest.mark.parametrize("file_format", [PARQUET, csv_files.CSV, FEATHER])
def test_replace_overwrites_table_and_round_trips_strings(spark, tmp_path, file_format):
    edge_case_rows = [
        (" a ", 1),
        ('"q",\r\n\\', 2),
        ("", None),
        (None, 4),
        ("😀\x1f", 5),
    ]
    table = VersionedTable(spark, str(tmp_path / "my table"), file_format=file_format)
    assert table.replace(rows(spark)).isEmpty()
    table.replace(rows(spark, old=1))
    stored_df = table.replace(
        create_small_dataframe(spark, edge_case_rows, "name string, value bigint")
    )
    assert_same_rows(stored_df, edge_case_rows)


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert not table.exists()
    table.replace(rows(spark, a=1))
    with pytest.raises(InterruptedError), table.versions.publish() as version_dir:
        rows(spark, b=2).write.parquet(version_dir)
        raise InterruptedError
    assert index_by_key(table.read(), "value") == {"a": 1}


def test_upserts_are_idempotent_and_reject_stale_batches(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), key=["name"])
    table.merge(rows(spark, a=1, b=1), batch_id=0)
    table.merge(rows(spark, b=2, c=2), batch_id=1)
    table.merge(rows(spark, b=None), batch_id=2)
    table.merge(rows(spark, b=None), batch_id=2)
    assert index_by_key(table.read(), "value") == {"a": 1, "b": None, "c": 2}

    table.merge(rows(spark, a=4), batch_id=3)
    assert index_by_key(table.read(), "value") == {"a": 4, "b": None, "c": 2}
    with pytest.raises(ValueError, match="ahead"):
        table.merge(rows(spark, a=0), batch_id=0)


def test_small_upserts_avoid_full_rewrite_and_version_listing(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), key=["name"])
    table.replace(
        spark.range(20_000).selectExpr("string(id) AS name", "xxhash64(id) AS value")
    )
    [base_part] = table.versions.latest().parts
    with monkeypatch.context() as patch:
        patch.delattr(files, "glob")
        for batch_id in range(10):
            table.merge(rows(spark, **{"7": batch_id}), batch_id)
    parts = table.versions.latest().parts
    assert (
        parts[0] == base_part
        and len(parts) < 7
        and len(table.versions.superseded()) == 11 - len(parts)
    )
    stored_values = index_by_key(table.read(), "value")
    assert (len(stored_values), stored_values["7"]) == (20_000, 9)


def test_large_feather_file_is_split_across_partitions(spark, tmp_path):
    path = str(tmp_path / "features.ft")
    feather.write_feather(pa.table({"name": range(1_000)}), path, chunksize=50)
    df = read_feather(spark, [path], bytes_per_task=1_000)
    partition_by_name = index_by_key(
        df.selectExpr("name", "spark_partition_id() AS task"), "task"
    )
    assert sorted(partition_by_name) == list(range(1_000))
    assert len(set(partition_by_name.values())) > 1


def test_feather_schema_mismatch_raises(spark, tmp_path):
    feather.write_feather(
        pa.table({"name": ["a"], "value": ["1"]}), tmp_path / "part.feather"
    )
    with pytest.raises(Exception, match="SchemaError"):
        read_feather(spark, [str(tmp_path)], rows(spark).schema).collect()

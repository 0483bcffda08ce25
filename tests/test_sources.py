"""Tests for table storage, CSV I/O and the shared checkpoint directory. All text is synthetic."""

import os
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from chartsift.sources.csv_files import read_csv, read_csv_if_present, write_csv
from chartsift.sources.schemas import LONG, TEXT, WAREHOUSE_TABLES, build_schema
from chartsift.sources.tables import Table
from chartsift.sources.workspace import (
    checkpoint_dataframe,
    new_work_folder,
    ensure_checkpoint_dir,
)
from tests.support import assert_same_rows, read_table

SPARK_ERRORS = (Py4JJavaError, PySparkException)


@pytest.fixture
def table(folder):
    return Table(folder, build_schema(id=LONG))


def read_sorted_ids(table):
    return sorted(row.id for row in table.read().collect())


def test_append_overwrites_part_with_same_name(spark, table):
    assert read_sorted_ids(table) == []
    table.append(spark.range(0, 2), "first")
    table.append(spark.range(2, 4), "second")
    table.append(spark.range(4, 5), "first")
    assert read_sorted_ids(table) == [2, 3, 4]
    table.withdraw("second")
    assert read_sorted_ids(table) == [4]


def test_replace_accepts_dataframe_derived_from_same_table(spark, table):
    original_df = table.create_if_absent(spark.range(3)).read()
    table.replace(original_df.select((col("id") + 10).alias("id")))
    assert read_sorted_ids(table.create_if_absent(spark.range(1))) == [10, 11, 12]
    assert_same_rows(original_df, [(0,), (1,), (2,)])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(2), "part")
    failing_df = spark.range(0, 100, numPartitions=4).filter(
        "assert_true(id < 99) IS NULL"
    )
    with pytest.raises(SPARK_ERRORS):
        table.append(failing_df, "part")
    with pytest.raises(SPARK_ERRORS):
        table.replace(failing_df)
    assert read_sorted_ids(table) == [0, 1]


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="id should be bigint but is string"):
        table.append(spark.range(1).select(lit("1").alias("id")))


@pytest.mark.parametrize("name", ["notes", "mentions", "patients", "instance_saves"])
def test_csv_round_trip_preserves_rows(spark, data, folder, name):
    write_csv(data[name].limit(3), folder.path)
    write_csv(data[name], folder.path)
    assert_same_rows(read_csv(spark, folder.path, WAREHOUSE_TABLES[name]), data[name])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_handles_line_endings_and_empty_fields(spark, folder, line_end):
    content = line_end.join(["id,text", '1,"a\r\nb\nc"', "2,plain", '3,""', "4,", ""])
    df = read_csv(
        spark, folder.write_file("sheet.csv", content), build_schema(id=LONG, text=TEXT)
    )
    assert_same_rows(df, [(1, "a\r\nb\nc"), (2, "plain"), (3, ""), (4, None)])


@pytest.mark.parametrize("content", ["text,id\n1,2\n", "id,text\nnot a number,x\n"])
def test_read_csv_rejects_schema_mismatch(spark, folder, content):
    path = folder.write_file("sheet.csv", content)
    with pytest.raises(SPARK_ERRORS):
        read_csv(spark, path, build_schema(id=LONG, text=TEXT)).collect()


def test_read_csv_if_present_returns_empty_for_missing_file(spark, folder):
    assert read_csv_if_present(
        spark, (folder / "absent.csv").path, build_schema(id=LONG)
    ).isEmpty()


def test_checkpoints_and_work_folders_use_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.rglob("rdd-*"))
    assert checkpoint_dataframe(spark.range(5)).count() == 5
    assert set(checkpoint_dir.rglob("rdd-*")) > checkpoints_before
    assert Path(new_work_folder(spark, "trial").path).parent == checkpoint_dir


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

"""Shared fixtures: a Spark session and three datasets (generated sample, edge cases and empty)."""

import os

import pytest
from pyspark.sql import SparkSession

from chartsift.models.classifier import Classifier
from chartsift.operators import sizing
from chartsift.plans.training import train_and_save_final_classifier
from chartsift.sources.folders import Folder
from chartsift.warehouse import Warehouse
from tests import awkward_tables
from tests.support import read_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "catalog"))
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Tokyo")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def model_files(sample):
    return {
        "model_files": [
            tuple(row.values()) for row in read_table(sample, "model_files")
        ]
    }


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, model_files):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables() | model_files
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory, model_files):
    return write_tables(tmp_path_factory.mktemp("empty"), model_files)


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data(spark, awkward):
    return Warehouse(spark, awkward)


@pytest.fixture(scope="session")
def codes(data):
    return data.codes()


@pytest.fixture(scope="session")
def lexicon(data):
    return data.lexicon()


@pytest.fixture(scope="session")
def classifier(spark, data):
    return Classifier.load(spark, train_and_save_final_classifier(data))


@pytest.fixture(scope="session")
def sample_data(spark, sample):
    return Warehouse(spark, sample)


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(settings, monkeypatch):
    """Force large-table query plans on small inputs: no partition coalescing or auto-broadcast."""
    monkeypatch.setattr(sizing, "MIN_HOT_ROWS", 1)
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )

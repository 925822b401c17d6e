"""Shared fixtures: the Spark session, sample data directories and an empty hospital data builder."""

import os
from pathlib import Path

import pytest

from tests.hospital import Hospital
from tests.scramble import write_fuzzed_copy
from wardbook import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def scrambled_dir(sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("scrambled")
    write_fuzzed_copy(sample_dir, output_dir, seed=1)
    return str(output_dir)


@pytest.fixture
def hospital(spark, tmp_path_factory):
    return Hospital(spark, tmp_path_factory.mktemp("hospital"))

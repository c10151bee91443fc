"""Tests that each task sorts a bounded input split, regardless of the session's split size."""

from pathlib import Path

import pyarrow.parquet as pq

from meterfold import schemas
from meterfold.jobs.upkeep import copy_measurements
from tests.builders import make_measurement, write_table

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_write_limits_split_size_and_preserves_session_config(spark, at, settings):
    for file_index in range(6):
        rows = [make_measurement(f"{file_index}-{i}", 1) for i in range(10)]
        write_table(at(f"source/{file_index}.parquet"), rows, schemas.MEASUREMENTS)
    # With a 16 MB open cost per file, the session's split size would pack all six into one task.
    settings({MAX_PARTITION_BYTES_KEY: "1GB", "spark.sql.files.openCostInBytes": "16m"})
    settings({"spark.sql.files.minPartitionNum": "1"})
    copy_measurements(spark, source=at("source"), target=at("table"))
    files = Path(at("table")).rglob("*.parquet")
    assert [pq.read_metadata(file).num_rows for file in files] == [10] * 6
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1GB"

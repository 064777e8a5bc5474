"""Tests for the scratch tables used by iterative algorithms."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error

from reelgap.sources.scratch import WorkingTable
from tests.support import assert_rows


def test_working_table_keeps_only_latest_version(spark):
    working_table = WorkingTable("counter")
    version_dirs = []
    df = spark.range(2)
    for _ in range(3):
        df = working_table.replace(df.withColumn("id", col("id") + 10))
        version_dirs.append(Path(urlparse(df.inputFiles()[0]).path).parent)
    assert [version_dir.exists() for version_dir in version_dirs] == [
        False,
        False,
        True,
    ]
    assert_rows(df, [(30,), (31,)])


def test_failed_replace_leaves_previous_version_readable(spark):
    working_table = WorkingTable("counter")
    df = working_table.replace(spark.range(2))
    with pytest.raises(Exception, match="step failed"):
        working_table.replace(
            df.select(raise_error("step failed").cast("long").alias("id"))
        )
    assert_rows(df, [(0,), (1,)])
